"""Skew-safe running aggregates along an order within keys.

A plain ``Window.partitionBy(keys).orderBy(order)`` puts every row of a key into one
task, so a key holding a third of the data becomes a third of the job on one core.
Here the order is cut into chunks (time buckets or blocks of an integer sequence):

1. one partial aggregate per ``(key, chunk)`` gives chunk counts and sums;
2. a window over that small table gives each chunk the totals of earlier chunks;
3. a window within ``(key, chunk)`` finishes the running values, plus the carry.

Step 3 is partitioned by ``(key, chunk)``, so no task ever holds more than one chunk
of one key, and the join in between reuses that partitioning. Keys compare with null
equal to null (they are packed in a struct).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "_rk"
_CHUNK = "_rchunk"


def _with_key(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if not keys:
        return df, []
    return df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])), [_KEY]


def running_aggregates(df: DataFrame, keys: list[str], order: list[Column | str],
                       chunk: Column, sums: dict[str, str] | None = None,
                       position: str | None = "position",
                       key_first: dict[str, str] | None = None) -> DataFrame:
    """Add running values per key along ``order``.

    ``chunk`` must not decrease along ``order`` within a key. ``position`` is the
    1-based row number, ``sums`` maps an output name to the column summed up to and
    including the row, and ``key_first`` maps an output name to a column whose value
    at the key's first row (by ``order``) is attached to every row of the key.
    Rows tied in ``order`` are numbered in an arbitrary but consistent way.
    """
    sums = sums or {}
    key_first = key_first or {}
    d, kcols = _with_key(df, keys)
    d = d.withColumn(_CHUNK, chunk)
    group = kcols + [_CHUNK]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]

    chunk_aggs = [F.count(F.lit(1)).alias("_cn")]
    chunk_aggs += [F.sum(src).alias(f"_cs_{name}") for name, src in sums.items()]
    single = len(order) == 1 and isinstance(order[0], str)
    chunk_aggs += [(F.min(src) if single and src == order[0]
                    else F.min_by(F.col(src), F.struct(*order_cols))).alias(f"_cf_{name}")
                   for name, src in key_first.items()]
    per_chunk = d.groupBy(*group).agg(*chunk_aggs)

    before = (Window.partitionBy(*kcols) if kcols else Window.partitionBy())
    before = before.orderBy(_CHUNK)
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_cn").over(earlier), F.lit(0)).alias("_on")]
    carry_cols += [F.coalesce(F.sum(f"_cs_{name}").over(earlier), F.lit(0)).alias(f"_os_{name}")
                   for name in sums]
    carry_cols += [F.first(f"_cf_{name}").over(before.rowsBetween(Window.unboundedPreceding,
                                                                  Window.unboundedFollowing))
                   .alias(f"_of_{name}") for name in key_first]
    carry = per_chunk.select(*group, *carry_cols)

    joined = d.join(carry, group, "inner")
    within = Window.partitionBy(*group).orderBy(*order_cols)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    if position:
        out = out.withColumn(position, F.row_number().over(within) + F.col("_on"))
    for name, src in sums.items():
        out = out.withColumn(name, F.sum(src).over(upto) + F.col(f"_os_{name}"))
    for name in key_first:
        out = out.withColumn(name, F.col(f"_of_{name}"))
    carried = ["_on", *[f"_os_{n}" for n in sums], *[f"_of_{n}" for n in key_first]]
    return out.drop(*carried, _KEY, _CHUNK)


def prefix_max_before(df: DataFrame, value: str, order: str, chunk: Column,
                      keys: list[str] | None = None, out: str = "prior_max") -> DataFrame:
    """Greatest ``value`` over all earlier rows along ``order`` (null for the first).

    Used for watermarks: the per-chunk maxima form a small table whose running maximum
    is carried into each chunk, so the prefix maximum never needs one task for all rows.
    """
    keys = keys or []
    d, kcols = _with_key(df, keys)
    d = d.withColumn(_CHUNK, chunk)
    group = kcols + [_CHUNK]
    per_chunk = d.groupBy(*group).agg(F.max(value).alias("_cm"))
    before = (Window.partitionBy(*kcols) if kcols else Window.partitionBy()).orderBy(_CHUNK)
    carry = per_chunk.select(
        *group, F.max("_cm").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("_om"))
    joined = d.join(carry, group, "inner")
    within = (Window.partitionBy(*group).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    res = joined.withColumn(out, F.greatest(F.max(value).over(within), F.col("_om")))
    return res.drop("_om", _KEY, _CHUNK)
