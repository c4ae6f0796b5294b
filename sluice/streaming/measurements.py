"""Sensor points and gain controls as one stream job with three measurements.

``sensors`` holds the points, ``summedSensors`` their sums per second and ``amplifiedSensors`` the
points times their key's gain. The output is a log of writes to a series store: a later write of
an equal point (measurement, key, time) overwrites the earlier one, and ``current_measurements``
gives what such a store then holds.

Nothing depends on which of the two streams is read first. A control that arrives after the points
it applies to, and a point that arrives after its second was summed, lead to corrected writes.
For these, accepted points and controls are kept by micro-batch, the points also by hour, so a
batch reads only the hours that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import floor_time, time_chunk
from sluice.operators.asof import asof_latest
from sluice.operators.series import last_write_wins, tumbling_window_stats
from sluice.sources.points import ingest_controls, ingest_points
from sluice.streaming.common import batch_path, drain, read_before, read_feed_stream

POINT = "offset_id bigint, ts timestamp, key string, value double"
CONTROL = "offset_id bigint, received_ts timestamp, key string, amplitude double"
WRITES = "measurement string, key string, time timestamp, value double"
_HOUR = 3600


def _points_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    return read_before(spark, f"{state}/points", f"{POINT}, hour bigint", batch_id)


def _summed(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Sums of every second that a new point falls into, over all of its points."""
    second = floor_time(F.col("ts"), 1)
    touched = new.select(F.struct("key").alias("k"), second.alias("second"), "hour").distinct()
    again = (earlier.withColumns({"k": F.struct("key"), "second": second})
             .join(touched, ["k", "second", "hour"], "left_semi"))
    sums = tumbling_window_stats(new.unionByName(again.select(*new.columns)), ["key"], "ts", "value", 1, "offset_id")
    return sums.select("key", F.col("first_ts").alias("time"), F.col("total").alias("value"))


def _amplified(new: DataFrame, earlier: DataFrame, new_controls: DataFrame, controls: DataFrame,
               default_gain: float) -> DataFrame:
    """New points with their gain, and earlier ones whose gain is a new control's."""
    since = new_controls.groupBy(F.struct("key").alias("k")).agg(F.min("received_ts").alias("since"))
    # The first hour concerned is one number; it keeps older hours from being read at all.
    first = new_controls.agg(time_chunk(F.min("received_ts"), _HOUR)).first()[0]
    changed = earlier.where(F.col("hour") >= first) if first is not None else earlier.where(F.lit(False))
    changed = (changed.withColumn("k", F.struct("key")).join(since, "k").where("ts >= since")
               .select(*new.columns, F.lit(False).alias("is_new")))
    points = new.withColumn("is_new", F.lit(True)).unionByName(changed)
    known = controls.withColumn("fresh", F.lit(False)).unionByName(new_controls.withColumn("fresh", F.lit(True)))
    joined = asof_latest(points, known, "key", "ts", "received_ts", ["offset_id"], ["offset_id"],
                         ["amplitude", "fresh"], out="gain").where("is_new or gain.fresh")
    gain = F.coalesce("gain.amplitude", F.lit(default_gain))
    return last_write_wins(joined.select("key", F.col("ts").alias("time"), (F.col("value") * gain).alias("value"),
                                         "offset_id"), ["key", "time"], ["offset_id"], ["value"])


def write_measurements(spark: SparkSession, batch: DataFrame, batch_id: int, output: str,
                       default_gain: float = 0.0) -> None:
    """Process one micro-batch of ``kind, offset_id, received_ts, line`` messages."""
    state = f"{output}/_state"
    batch = batch.persist()
    try:
        points = ingest_points(batch.where("kind = 'point'"))
        controls = ingest_controls(batch.where("kind = 'control'"))
        rejected = [parsed.where("reject_reason is not null").select("offset_id", "reject_reason")
                    .join(batch.where(F.col("kind") == kind).select("offset_id", "kind", "line"), "offset_id")
                    for kind, parsed in (("point", points), ("control", controls))]
        rejected[0].unionByName(rejected[1]).write.mode("overwrite").parquet(batch_path(f"{output}/quarantine", batch_id))
        (points.where("reject_reason is null").drop("reject_reason")
         # By range, a quiet hour is one file and a busy one is split: files do not multiply with keys.
         .withColumn("hour", time_chunk(F.col("ts"), _HOUR)).repartitionByRange("hour", "key")
         .write.mode("overwrite").partitionBy("hour").parquet(batch_path(f"{state}/points", batch_id)))
        (controls.where("reject_reason is null").drop("reject_reason")
         .write.mode("overwrite").parquet(batch_path(f"{state}/controls", batch_id)))
    finally:
        batch.unpersist()

    new = spark.read.schema(f"{POINT}, hour bigint").parquet(batch_path(f"{state}/points", batch_id))
    new_controls = spark.read.schema(CONTROL).parquet(batch_path(f"{state}/controls", batch_id))
    earlier = _points_before(spark, state, batch_id).drop("batch")
    known = read_before(spark, f"{state}/controls", CONTROL, batch_id).drop("batch")
    raw = last_write_wins(new.withColumnRenamed("ts", "time"), ["key", "time"], ["offset_id"], ["value"])
    measurements = {"sensors": raw, "summedSensors": _summed(new, earlier),
                    "amplifiedSensors": _amplified(new, earlier, new_controls, known, default_gain)}
    for name, rows in measurements.items():
        rows.select("key", "time", "value").write.mode("overwrite").parquet(
            f"{batch_path(f'{output}/series', batch_id)}/measurement={name}")


def current_measurements(spark: SparkSession, output: str) -> DataFrame:
    """The latest write of every point: ``measurement, key, time, value``."""
    writes = spark.read.schema(f"{WRITES}, batch bigint").parquet(f"{output}/series")
    return last_write_wins(writes, ["measurement", "key", "time"], ["batch"], ["value"])


def run_measurements(spark: SparkSession, points: str, controls: str, output: str, checkpoint: str) -> None:
    """Write the measurements of what is available in both feed folders to ``output/series``.

    Each stream is read in the order of its own offsets. Unusable lines go to ``output/quarantine``.
    Call again to go on from the checkpoint.
    """
    messages = read_feed_stream(spark, points, "sensor_points").select(
        F.lit("point").alias("kind"), "offset_id", F.lit(None).cast("timestamp").alias("received_ts"), "line")
    messages = messages.unionByName(read_feed_stream(spark, controls, "gain_controls").select(
        F.lit("control").alias("kind"), "offset_id", "received_ts", "line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_measurements(batch.sparkSession, batch, batch_id, output)

    drain(messages.writeStream.foreachBatch(write), f"{checkpoint}/measurements")
