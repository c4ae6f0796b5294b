"""As-of lookups: the latest right-side value per key at each left row's time.

Left and right rows are merged on one time line; at equal time right rows come first.
The time line is cut into chunks: the last right value of each chunk is carried
forward over later chunks of the key on a small table, and each chunk finishes its
own rows. A key with a large share of the rows is therefore spread over its chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import time_chunk


def _order_struct(cols: list[str], width: int):
    padded = [F.col(c).cast("bigint") for c in cols] + [F.lit(0).cast("bigint")] * (width - len(cols))
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(padded)])


def _chunk(seconds: int):
    """Time slice of a row; rows without a time share one before all others."""
    return F.coalesce(time_chunk(F.col("_t"), seconds).cast("bigint"), F.lit(-(1 << 62)))


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                left_order: list[str], right_order: list[str], values: list[str],
                out: str = "asof", chunk_seconds: int = 60) -> DataFrame:
    """Attach ``out`` = struct of ``values`` from the last right row with the same
    ``key`` at or before each left row (null when there is none).

    Order on the time line is ``(time, side, *order)`` with right rows before left
    rows at equal time. Right rows produce no output. Left rows without a key or time are
    kept and match nothing.
    """
    width = max(len(left_order), len(right_order), 1)
    l = left.withColumn("_t", F.col(left_time)).withColumn("_side", F.lit(1)) \
        .withColumn("_o", _order_struct(left_order, width)) \
        .withColumn("_val", F.lit(None).cast(right.select(F.struct(*values)).schema[0].dataType)) \
        .withColumn("_k", F.struct(F.col(key).alias("key")))  # equal to itself when null
    right = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    r = right.select(F.struct(F.col(key).alias("key")).alias("_k"), F.col(right_time).alias("_t"),
                     F.lit(0).alias("_side"), _order_struct(right_order, width).alias("_o"),
                     F.struct(*values).alias("_val"))
    for c in left.columns:
        if c not in r.columns:
            r = r.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    merged = l.unionByName(r.select(*l.columns)).withColumn("_chunk", _chunk(chunk_seconds))
    line = F.struct("_t", "_side", "_o")

    # Per chunk, the last right value: aggregated over the right side only, then
    # merged with the chunks the left side occupies (a hash aggregate of keys).
    right_last = (r.withColumn("_chunk", _chunk(chunk_seconds))
                  .groupBy("_k", "_chunk")
                  .agg(F.max_by(F.col("_val"), line).alias("_last")))
    left_chunks = (l.select("_k", _chunk(chunk_seconds).alias("_chunk"))
                   .distinct()
                   .withColumn("_last", F.lit(None).cast(right_last.schema["_last"].dataType))
                   .withColumn("_left", F.lit(True)))
    per_chunk = right_last.withColumn("_left", F.lit(False)).unionByName(left_chunks)
    # A chunk's marker row sorts before its right row, so it carries only earlier chunks.
    earlier = (Window.partitionBy("_k").orderBy("_chunk", F.col("_left").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (per_chunk.withColumn("_carry", F.last(F.col("_last"), ignorenulls=True).over(earlier))
             .filter(F.col("_left")).select("_k", "_chunk", "_carry"))
    # Within a chunk: the last right value so far, else the carried one.
    within = (Window.partitionBy("_k", "_chunk").orderBy("_t", "_side", "_o")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = merged.join(carry, ["_k", "_chunk"], "inner")
    seen = F.last(F.when(F.col("_side") == 0, F.struct(F.col("_val").alias("v"))), ignorenulls=True).over(within)
    result = (joined.withColumn("_seen", seen)
              .filter(F.col("_side") == 1)
              .withColumn(out, F.when(F.col("_seen").isNotNull(), F.col("_seen.v")).otherwise(F.col("_carry"))))
    return result.drop("_t", "_side", "_o", "_val", "_k", "_chunk", "_carry", "_seen")
