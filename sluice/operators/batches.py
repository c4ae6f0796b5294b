"""Training batches released at fixed ticks once a per-key buffer is large enough.

A row joins its key's buffer at the first tick strictly after its arrival. At each
tick a buffer holding at least ``min_rows`` releases everything and starts empty;
smaller buffers carry over. Whether a tick releases depends on earlier releases, so
the rule is a fold along the ticks. Rows are first reduced to one count per
``(key, tick)`` with Spark; the fold then runs per key over that reduced table,
whose size is bounded by the time span divided by the tick, not by the data volume.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tick_of(ts: str, every_seconds: int):
    """First multiple of ``every_seconds`` since the epoch strictly after ``ts``."""
    micros = F.lit(every_seconds * 1_000_000)
    return F.timestamp_micros((F.floor(F.unix_micros(F.col(ts)) / micros).cast("bigint") + 1) * micros)


def _fold(min_rows: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("tick")
        released = []
        pending = []
        held = 0
        for tick, n in zip(pdf["tick"], pdf["n"]):
            pending.append(tick)
            held += int(n)
            if held >= min_rows:
                released.extend((t, tick) for t in pending)
                pending = []
                held = 0
        released.extend((t, pd.NaT) for t in pending)
        out = pd.DataFrame(released, columns=["tick", "batch_tick"])
        out.insert(0, "key", pdf["key"].iloc[0] if len(pdf) else None)
        return out
    return fold


def assign_batches(df: DataFrame, key: str, ts: str, every_seconds: int = 10,
                   min_rows: int = 100) -> DataFrame:
    """Add ``tick`` and ``batch_tick`` (the tick that releases the row, or null)."""
    ticked = df.withColumn("tick", tick_of(ts, every_seconds))
    counts = ticked.groupBy(F.col(key).alias("key"), "tick").agg(F.count(F.lit(1)).alias("n"))
    plan = counts.groupBy("key").applyInPandas(
        _fold(min_rows), "key string, tick timestamp, batch_tick timestamp")
    plan = plan.withColumnRenamed("key", key)
    return ticked.join(plan, [key, "tick"], "inner")
