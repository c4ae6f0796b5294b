"""Ingest of keyed measurement points and gain-control messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import parse_finite_double, parse_long, select_once, token_count


def ingest_points(raw: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``"epoch_ms,key,value"`` messages into ``(ts, key, value)``.

    ``reject_reason`` is ``fields`` unless there are exactly three comma-separated
    fields, ``ts`` unless the first is a 64-bit integer within the timestamp range, ``value`` unless the third is
    a finite decimal number; rejected rows carry null ts, key and value.
    """
    staged = raw.withColumn("_f", F.split(F.col(line), ",", -1))
    fields = F.col("_f")
    ms = parse_long(F.get(fields, 0))
    # Epoch milliseconds beyond the timestamp range cannot become a time.
    staged = staged.withColumns({
        "_three": token_count(fields) == 3,
        "_ms": F.when(ms.between(-9_223_372_036_854_775, 9_223_372_036_854_775), ms),
        "_value": parse_finite_double(F.get(fields, 2)),
    })
    reason = (F.when(~F.col("_three"), F.lit("fields"))
              .when(F.col("_ms").isNull(), F.lit("ts"))
              .when(F.col("_value").isNull(), F.lit("value")))
    staged = staged.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    return select_once(staged, [
        F.col("offset_id"),
        F.when(ok, F.timestamp_millis(F.col("_ms"))).alias("ts"),
        F.when(ok, F.get(fields, 1)).alias("key"),
        F.when(ok, F.col("_value")).alias("value"),
        F.col("_reason").alias("reject_reason"),
    ])


def ingest_controls(raw: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``"key amplitude"`` control messages split at single spaces.

    Anything but exactly two tokens is ``fields``; a second token that is not a finite
    decimal number is ``amplitude``. Keys keep their case.
    """
    staged = raw.withColumn("_tok", F.split(F.col(line), " ", -1))
    tokens = F.col("_tok")
    staged = staged.withColumns({"_two": token_count(tokens) == 2,
                                 "_amp": parse_finite_double(F.get(tokens, 1))})
    staged = staged.withColumn("_reason", F.when(~F.col("_two"), F.lit("fields"))
                               .when(F.col("_amp").isNull(), F.lit("amplitude")))
    ok = F.col("_reason").isNull()
    return select_once(staged, [
        F.col("offset_id"), F.col("received_ts"),
        F.when(ok, F.get(tokens, 0)).alias("key"),
        F.when(ok, F.col("_amp")).alias("amplitude"),
        F.col("_reason").alias("reject_reason"),
    ])
