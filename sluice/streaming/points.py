"""Keyed points as streams: one-second rollups and gain-amplified points.

The rollup is a watermarked tumbling-window aggregation whose delay must cover the
feed's lateness (``lateness_of`` measures it on history). Gain control keeps one
amplitude per key as state: points and controls arrive as one time-ordered stream, and
inside a micro-batch a key's rows are applied in time order with controls first.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions.text import micros_to_time, time_to_micros
from sluice.operators.ordering import watermark_before
from sluice.sources.points import ingest_controls, ingest_points
from sluice.streaming.common import batch_writer, drain, read_feed_stream

# Points and controls merged into one message stream.
SIGNAL_SCHEMA = "offset_id bigint, kind string, t timestamp, line string"
AMPLIFIED_SCHEMA = ("offset_id bigint, key string, ts bigint, value double, gain double, "
                    "amplified double")


def lateness_of(points: DataFrame) -> DataFrame:
    """Greatest lag of a point's time behind the latest time seen before it (one row,
    ``behind_ms``)."""
    rows = points.withColumn("_ms", F.unix_millis("ts"))
    marked = watermark_before(rows, "_ms", "offset_id", 0, out="_max")
    return marked.agg(F.coalesce(F.max(F.col("_max") - F.col("_ms")), F.lit(0)).alias("behind_ms"))


def rollup_stream(raw: DataFrame, delay: str, seconds: int = 1) -> DataFrame:
    """One-second sums per key, stamped with the first-arriving point, once per window."""
    pts = ingest_points(raw).filter(F.col("reject_reason").isNull() & F.col("value").isNotNull())
    return (pts.withWatermark("ts", delay)
            .groupBy("key", F.window("ts", f"{seconds} seconds").alias("w"))
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("points"),
                 F.min_by("ts", "offset_id").alias("first_ts"))
            .select("key", F.col("w.start").alias("window_start"), "total", "points", "first_ts"))


def run_point_rollup(spark: SparkSession, source: str, output: str, checkpoint: str,
                     delay: str) -> None:
    """Window sums to ``output/sums``, written per micro-batch."""
    sums = rollup_stream(read_feed_stream(spark, source, "sensor_points"), delay)
    drain(sums.writeStream.outputMode("append").foreachBatch(batch_writer((f"{output}/sums", lambda b: b))),
          f"{checkpoint}/sums")


def _apply_gain(default_gain: float):
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(pdfs), ignore_index=True)
        if rows.empty:
            return
        rows = rows.sort_values(["t", "side", "offset_id"], kind="stable")
        gain = state.get[0] if state.exists else default_gain
        gains = []
        for side, amp in zip(rows["side"], rows["amplitude"]):
            if side == 0:
                gain = float(amp)
            gains.append(gain)
        state.update((gain,))
        rows = rows.assign(gain=gains)
        pts = rows[rows["side"] == 1]
        yield pd.DataFrame({"offset_id": pts["offset_id"], "key": pts["key"], "ts": pts["t"],
                            "value": pts["value"], "gain": pts["gain"],
                            "amplified": pts["value"] * pts["gain"]})
    return fn


def amplified_stream(signals: DataFrame, default_gain: float = 0.0) -> DataFrame:
    """Amplified points of a merged point-and-control stream."""
    pts = ingest_points(signals.filter(F.col("kind") == "point"))
    pts = pts.filter(F.col("reject_reason").isNull() & F.col("value").isNotNull()).select(
        "offset_id", "key", time_to_micros(F.col("ts")).alias("t"), F.lit(1).alias("side"), "value",
        F.lit(None).cast("double").alias("amplitude"))
    ctl = ingest_controls(signals.filter(F.col("kind") == "control")
                          .withColumnRenamed("t", "received_ts"))
    ctl = ctl.filter(F.col("reject_reason").isNull()).select(
        "offset_id", "key", time_to_micros(F.col("received_ts")).alias("t"), F.lit(0).alias("side"),
        F.lit(None).cast("double").alias("value"), "amplitude")
    return pts.unionByName(ctl).groupBy("key").applyInPandasWithState(
        _apply_gain(default_gain), AMPLIFIED_SCHEMA, "gain double", "append",
        GroupStateTimeout.NoTimeout).withColumn("ts", micros_to_time(F.col("ts")))


def run_amplified_points(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    """Amplified points to ``output/amplified``, written per micro-batch."""
    signals = spark.readStream.schema(SIGNAL_SCHEMA).parquet(source)
    drain(amplified_stream(signals).writeStream.foreachBatch(
        batch_writer((f"{output}/amplified", lambda b: b))), f"{checkpoint}/amplified")

