"""Flight records as CSV lines in an 11-field or a 9-field layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import parse_plain_double, select_once, token_count

# Origin airports that carry models: the fifteen busiest, as listed by the feed's owners.
ALLOWED_ORIGINS = ["SLC", "SEA", "EWR", "MCO", "BOS", "CLT", "LAS", "PHX", "SFO", "IAH",
                   "LAX", "DEN", "DFW", "ORD", "ATL"]

TEXT_FIELDS = ["month", "day_of_week", "carrier", "fl_num", "origin", "dest", "crs_dep_time"]


def unquoted_fields(line: str = "line"):
    """Quote-free fields of a line, trailing empty fields dropped."""
    text = F.regexp_replace(F.regexp_replace(F.col(line), '"', ""), ",+\\z", "")
    return F.split(text, ",", -1)


def ingest_flights(raw: DataFrame, line: str = "line", keep_line: bool = False) -> DataFrame:
    """Parse flight lines into typed columns with ``layout`` and ``reject_reason``.

    Quotes are removed, the line is split at commas and trailing empty fields are
    dropped. With 11 fields the last four are departure delay, taxi time, arrival delay
    and distance; with 9 only the last two, and delay and taxi time are null. An empty
    departure delay or taxi time is 0.0 and an empty arrival delay is null; any other
    non-numeric number field rejects the line as ``number`` (header lines included).
    With ``keep_line`` the stored line and the arrival-delay text are kept as ``line``
    and ``arr_text``.
    """
    staged = raw.withColumn("_f", unquoted_fields(line))
    fields = F.col("_f")
    staged = staged.withColumn(
        "_n", F.when(F.col(line).isNotNull(), token_count(fields)).otherwise(F.lit(0)))
    eleven = F.col("_n") == 11
    nine = F.col("_n") == 9

    def at(i):
        return F.get(fields, i)

    staged = staged.withColumns({
        "_dep_t": F.when(eleven, at(7)),
        "_taxi_t": F.when(eleven, at(8)),
        "arr_text": F.when(eleven, at(9)).when(nine, at(7)),
        "_dist_t": F.when(eleven, at(10)).when(nine, at(8)),
    })

    def number_or(name, empty_value):
        text = F.col(name)
        return F.when(text == "", F.lit(empty_value).cast("double")).otherwise(parse_plain_double(text))

    staged = staged.withColumns({
        "_dep": number_or("_dep_t", 0.0),
        "_taxi": number_or("_taxi_t", 0.0),
        "_arr": number_or("arr_text", None),
        "_dist": parse_plain_double(F.col("_dist_t")),
    })
    bad_number = ((eleven & (F.col("_dep").isNull() | F.col("_taxi").isNull()))
                  | ((F.col("arr_text") != "") & F.col("_arr").isNull())
                  | F.col("_dist").isNull())
    staged = staged.withColumn(
        "reject_reason", F.when(~(eleven | nine), F.lit("fields")).when(bad_number, F.lit("number")))
    ok = F.col("reject_reason").isNull()
    cols = [
        "line_no", "received_ts",
        F.when(ok, F.col("_n")).cast("int").alias("layout"),
        *[F.when(ok, at(i)).alias(name) for i, name in enumerate(TEXT_FIELDS)],
        F.when(ok, F.col("_dep")).alias("dep_delay"),
        F.when(ok, F.col("_taxi")).alias("taxi_out"),
        F.when(ok, F.col("_arr")).alias("arr_delay_new"),
        F.when(ok, F.col("_dist")).alias("distance"),
        "reject_reason",
    ]
    if keep_line:
        cols += [F.col(line), F.when(ok, F.col("arr_text")).alias("arr_text")]
    return select_once(staged, [F.col(c) if isinstance(c, str) else c for c in cols])


def accepted(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def allowed_origin_flights(flights: DataFrame, origins: list[str] | None = None) -> DataFrame:
    """Accepted flights whose origin is one of ``origins`` (exact, case-sensitive)."""
    return accepted(flights).filter(F.col("origin").isin(origins or ALLOWED_ORIGINS))
