"""Per-key caps, seeded samples and ordered splits.

``row_number() <= n`` filters are planned with a partial per-group limit before the
shuffle, so each task sends at most ``n`` rows of any key however hot it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import int_chunk
from sluice.operators.running import running_aggregates


def first_n_per_key(df: DataFrame, keys: list[str], order: list[str], n: int,
                    position: str = "position") -> DataFrame:
    """The first ``n`` rows of each key by ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


def seeded_sample_per_key(df: DataFrame, keys: list[str], record: str, n: int, seed: int,
                          carry: dict | None = None) -> DataFrame:
    """Up to ``n`` distinct ``record`` values per key, each equally likely; the same
    seed gives the same sample. ``carry`` maps output names to aggregates kept per
    distinct record (for example its smallest line number)."""
    carry = carry or {}
    distinct = df.groupBy(*keys, record).agg(*[agg.alias(name) for name, agg in carry.items()])
    rank = F.xxhash64(F.lit(seed), F.col(record))
    w = Window.partitionBy(*keys).orderBy(rank, F.col(record))
    return (distinct.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
            .drop("_r"))


def ordered_split(df: DataFrame, keys: list[str], order: str, train: float = 0.2,
                  part: str = "part", chunk_rows: int = 1_000_000) -> DataFrame:
    """The first ``floor(train * n)`` rows of each key by ``order`` are ``train``, the
    rest ``test``; no row is lost."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_aggregates(df, keys, [order], int_chunk(F.col(order), chunk_rows),
                                position="_pos")
    joined = ranked.join(counts, keys, "inner")
    cut = F.floor(F.col("_n") * F.lit(train))
    return (joined.withColumn(part, F.when(F.col("_pos") <= cut, F.lit("train")).otherwise(F.lit("test")))
            .drop("_n", "_pos"))
