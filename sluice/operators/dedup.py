"""First-seen deduplication: each row's occurrence number within its key.

The first row of a key (by order) survives; every later one is a duplicate that
points at the first. Keys compare exactly, with null equal to null. Occurrence
numbers come from the chunked running count, so a car key that holds a large share
of all rows is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import int_chunk
from sluice.operators.running import running_aggregates


def mark_repeats(df: DataFrame, keys: list[str], order: str, chunk_rows: int = 1_000_000,
                 occurrence: str = "occurrence", first: str = "first_line_no") -> DataFrame:
    """Add ``occurrence`` (1 for the first row of its key) and the key's first ``order``
    value, plus ``is_duplicate``."""
    marked = running_aggregates(df, keys, [order], int_chunk(F.col(order), chunk_rows),
                                position=occurrence, key_first={first: order})
    return marked.withColumn("is_duplicate", F.col(occurrence) > 1)


def first_seen(marked: DataFrame) -> DataFrame:
    return marked.filter(~F.col("is_duplicate"))


def duplicates(marked: DataFrame) -> DataFrame:
    return marked.filter(F.col("is_duplicate"))
