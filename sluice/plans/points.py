"""Keyed sensor points: ingest, tumbling rollups, gain control, cycle features and
time-series output.

Points arrive as ``"epoch_ms,key,value"`` messages in bursts, a few of them late;
gain controls ``"key amplitude"`` set a per-key multiplier that applies to later
points (0 before the first control of a key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import point_line
from sluice.functions.text import floor_time, time_chunk
from sluice.functions.waves import cycle_phase, sine_wave, square_wave
from sluice.operators.asof import asof_latest
from sluice.operators.ordering import watermark_before
from sluice.operators.running import running_aggregates
from sluice.operators.series import last_write_wins, tumbling_window_stats
from sluice.plans.sensors import type_sensor_readings
from sluice.sources.points import ingest_controls, ingest_points
from sluice.sources.tables import read_table

CYCLE_STEPS = 10
LATE_DELAY_MS = 1000
# Width of the time slices that split a key's series across tasks.
CHUNK_SECONDS = 60


def ingest_sensor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point message typed, with ``reject_reason`` for unusable lines."""
    return ingest_points(read_table(spark, data_dir, "sensor_points"))


def ingest_gain_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every control message typed, with ``reject_reason`` for unusable lines."""
    return ingest_controls(read_table(spark, data_dir, "gain_controls"))


def accepted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (ingest_sensor_points(spark, data_dir)
            .filter(F.col("reject_reason").isNull() & F.col("value").isNotNull())
            .drop("reject_reason"))


def accepted_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    return (ingest_gain_controls(spark, data_dir).filter(F.col("reject_reason").isNull())
            .drop("reject_reason"))


def point_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second tumbling sums per key, stamped with the first-arriving point's time."""
    return tumbling_window_stats(accepted_points(spark, data_dir), ["key"], "ts", "value", 1,
                                 "offset_id")


def point_hourly_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tumbling sums, counts and extremes per key."""
    return tumbling_window_stats(accepted_points(spark, data_dir), ["key"], "ts", "value", 3600,
                                 "offset_id", extremes=True).select(
        "key", "window_start", "total", "points", "min_value", "max_value", "first_ts")


def late_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points at or behind a one-second bounded watermark when they arrived."""
    pts = accepted_points(spark, data_dir).withColumn("_ms", F.unix_millis("ts"))
    marked = watermark_before(pts, "_ms", "offset_id", LATE_DELAY_MS, out="_wm")
    return (marked.filter(F.col("_ms") <= F.col("_wm"))
            .select("offset_id", "key", "ts", F.timestamp_millis("_wm").alias("watermark")))


def point_cycle_phase(spark: SparkSession, data_dir: str, steps: int = CYCLE_STEPS) -> DataFrame:
    """Position of each point in a repeating cycle of ``steps`` along its key's series."""
    pts = accepted_points(spark, data_dir)
    numbered = running_aggregates(pts, ["key"], ["ts", "offset_id"],
                                  time_chunk(F.col("ts"), CHUNK_SECONDS), position="_pos")
    return numbered.select("offset_id", "key", "ts", (F.col("_pos") - 1).alias("n"),
                           cycle_phase(F.col("_pos") - 1, steps).alias("phase"))


def point_wave_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and square-wave encodings of each point's cycle phase."""
    phases = point_cycle_phase(spark, data_dir)
    return phases.select("offset_id", "key", "phase", sine_wave(F.col("phase")).alias("sine"),
                         square_wave(F.col("phase")).alias("square"))


def union_point_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed points and typed sheet readings as one series table, tagged by source."""
    pts = accepted_points(spark, data_dir).select(
        F.lit("points").alias("source"), "key", "ts", "value", F.col("offset_id").alias("ref"))
    sheet = (type_sensor_readings(spark, data_dir)
             .filter(F.col("ts").isNotNull() & F.col("value").isNotNull())
             .select(F.lit("sheet").alias("source"),
                     F.concat_ws("/", "source_file", "sensor").alias("key"), "ts",
                     F.col("value").cast("double").alias("value"),
                     (F.col("line_no") * 16
                      + F.regexp_extract("sensor", r"([0-9]+)\z", 1).cast("bigint")).alias("ref")))
    return pts.unionByName(sheet)


def amplify(points: DataFrame, controls: DataFrame, default_gain: float = 0.0) -> DataFrame:
    """Multiply each point by the latest amplitude of its key's controls received at or
    before it; ``default_gain`` before any control."""
    joined = asof_latest(points, controls, "key", "ts", "received_ts", ["offset_id"],
                         ["offset_id"], ["amplitude"], out="_gain")
    gain = F.coalesce(F.col("_gain.amplitude"), F.lit(default_gain))
    return (joined.withColumn("gain", gain)
            .select("offset_id", "key", "ts", "value", "gain",
                    (F.col("value") * F.col("gain")).alias("amplified")))


def amplified_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point scaled by the gain in force for its key."""
    return amplify(accepted_points(spark, data_dir), accepted_controls(spark, data_dir))


def amplified_point_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second tumbling sums of amplified points and the number of gains seen."""
    amp = amplified_points(spark, data_dir)
    return (amp.groupBy("key", floor_time(F.col("ts"), 1).alias("window_start"))
            .agg(F.sum("amplified").alias("total"), F.count(F.lit(1)).alias("points"),
                 F.count_distinct("gain").alias("gain_changes")))


def gain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted controls per key and the final gain in force."""
    ctl = accepted_controls(spark, data_dir)
    return (ctl.groupBy("key")
            .agg(F.count(F.lit(1)).alias("controls"),
                 F.min("received_ts").alias("first_ts"), F.max("received_ts").alias("last_ts"),
                 F.max_by("amplitude", F.struct("received_ts", "offset_id")).alias("final_amplitude")))


def point_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw points (measurement ``sensors``) and their one-second sums
    (``summedSensors``) as time-series points, later writes overwriting equal ones."""
    pts = accepted_points(spark, data_dir)
    raw = last_write_wins(pts.withColumn("time", F.date_trunc("millisecond", "ts")),
                          ["key", "time"], ["offset_id"], ["value"])
    sums = last_write_wins(point_rollup(spark, data_dir).withColumnRenamed("first_ts", "time")
                           .withColumnRenamed("total", "value"),
                           ["key", "time"], ["window_start"], ["value"])
    return (raw.select(F.lit("sensors").alias("measurement"), "key", "time", "value")
            .unionByName(sums.select(F.lit("summedSensors").alias("measurement"), "key", "time",
                                     "value")))


def export_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted points rendered back to ``epoch_ms,key,value`` lines."""
    pts = (ingest_sensor_points(spark, data_dir).filter(F.col("reject_reason").isNull()))
    return pts.select("offset_id", point_line(F.col("ts"), F.col("key"), F.col("value")).alias("line"))
