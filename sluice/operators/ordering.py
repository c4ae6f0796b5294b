"""Event-time order: bounded-delay watermarks over arrival order, late flags and
release order.

A watermark here is what a streaming source would hold just before a row arrives:
the greatest event time seen so far minus a delay, never moving back. Computing it
for every row is a prefix maximum over arrival order, done chunk by chunk (see
``sluice.operators.running``) so no single task scans the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import int_chunk
from sluice.operators.running import prefix_max_before, running_aggregates


def watermark_before(df: DataFrame, time_value: str, arrival: str, delay: int,
                     out: str = "watermark", chunk: Column | None = None,
                     chunk_rows: int = 1_000_000) -> DataFrame:
    """Add ``out`` = greatest ``time_value`` of rows arriving before this one, minus
    ``delay`` (in the units of ``time_value``); null for the first row."""
    chunk = chunk if chunk is not None else int_chunk(F.col(arrival), chunk_rows)
    with_max = prefix_max_before(df, time_value, arrival, chunk, out="_prior_max")
    return (with_max.withColumn(out, F.col("_prior_max") - F.lit(delay))
            .drop("_prior_max"))


def flag_late(df: DataFrame, time_value: str, watermark: str = "watermark",
              out: str = "is_late") -> DataFrame:
    """A row is late when its time is at or behind the watermark it arrived under."""
    return df.withColumn(out, F.coalesce(F.col(time_value) <= F.col(watermark), F.lit(False)))


def release_rank(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                 out: str = "rank") -> DataFrame:
    """Position of each row in release order (event time, then arrival) within keys."""
    return running_aggregates(df, keys, order, chunk, position=out)
