"""The wide sensor sheet: header removal, melt into readings, and typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import FLOAT_TEXT, parse_iso_utc

SENSOR_COLUMNS = [f"sensor_{i}" for i in range(1, 11)]


def drop_file_headers(sheet: DataFrame, file_col: str = "source_file",
                      order: str = "line_no") -> DataFrame:
    """Drop the first line of every file, whatever it holds.

    The first line per file comes from a grouped minimum (one row per file), so the
    anti-join is against a table that grows with the number of files, not lines;
    adaptive execution broadcasts it when it is small.
    """
    firsts = sheet.groupBy(file_col).agg(F.min(order).alias(order))
    return sheet.join(firsts, [file_col, order], "left_anti")


def melt_sensors(wide: DataFrame, columns: list[str] | None = None,
                 keep: tuple[str, ...] = ("line_no", "source_file", "date")) -> DataFrame:
    """One row per line and sensor column: ``sensor = 'sensor-i'`` and the raw text.

    Null readings are kept, so every line yields exactly ``len(columns)`` rows.
    """
    columns = columns or SENSOR_COLUMNS
    pairs = F.array(*[
        F.struct(F.lit(c.replace("_", "-")).alias("sensor"), F.col(c).alias("raw"))
        for c in columns
    ])
    return wide.select(*keep, F.inline(pairs))


def reading_value(raw: str) -> Column:
    """A reading as a 32-bit float (NaN and infinity included), null if it is no number."""
    text = F.regexp_replace(F.col(raw), r"^\s+|\s+\z", "")
    return F.when(text.rlike(FLOAT_TEXT), text.try_cast("float"))


def type_sheet(wide: DataFrame, columns: list[str] | None = None, date: str = "date") -> DataFrame:
    """The sheet with every sensor column as finite 32-bit floats; a line without a valid date has none."""
    columns = columns or SENSOR_COLUMNS
    staged = wide.withColumns({c: reading_value(c) for c in columns} | {"_dated": parse_iso_utc(F.col(date)).isNotNull()})
    return staged.select(*[c for c in wide.columns if c not in columns], *[
        F.when(F.col("_dated") & (F.abs(c) < float("inf")), F.col(c)).alias(c) for c in columns])


def type_readings(melted: DataFrame, date: str = "date", raw: str = "raw") -> DataFrame:
    """Type a reading as a UTC instant and a 32-bit float.

    If either the date or the value fails to parse, both become null and the reading
    is kept. A value that parses to NaN or infinity is null while the time is kept.
    """
    ts = parse_iso_utc(F.col(date))
    return (melted
            .withColumn("_ts", ts)
            .withColumn("_v", reading_value(raw))
            .select(*[c for c in melted.columns if c not in (date, raw)],
                    F.when(F.col("_ts").isNotNull() & F.col("_v").isNotNull(), F.col("_ts")).alias("ts"),
                    F.when(F.col("_ts").isNotNull() & F.col("_v").isNotNull()
                           & ~F.isnan("_v") & (F.abs("_v") != F.lit(float("inf"))), F.col("_v"))
                    .cast("float").alias("value")))
