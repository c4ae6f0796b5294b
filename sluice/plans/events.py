"""Out-of-order events: late detection behind a 30-second bounded watermark and
release in event-time order.

Four emitting tasks interleave events whose times jitter around arrival; a few are
minutes old when they arrive. The watermark before each arrival is the greatest
event time seen so far minus the delay; an event at or behind it is late and dropped
from the release, but reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import event_text
from sluice.functions.text import int_chunk
from sluice.operators.ordering import flag_late, release_rank, watermark_before
from sluice.sources.tables import read_table

DELAY_MS = 30_000
# Release ranks are finished within 10-second slices of event time.
RANK_CHUNK_MS = 10_000
HOUR_MS = 3_600_000


def events_with_watermark(spark: SparkSession, data_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    events = read_table(spark, data_dir, "event_feed")
    marked = watermark_before(events, "time_ms", "seq", delay_ms, out="watermark_ms")
    return flag_late(marked, "time_ms", "watermark_ms")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events at or behind the watermark when they arrived, and by how much."""
    return (events_with_watermark(spark, data_dir).filter("is_late")
            .select("seq", "source_id", "time_ms", "watermark_ms",
                    (F.col("watermark_ms") - F.col("time_ms")).alias("behind_ms")))


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_with_watermark(spark, data_dir).filter(~F.col("is_late"))


def event_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events with their position in event-time release order."""
    kept = _kept(spark, data_dir)
    ranked = release_rank(kept, [], ["time_ms", "seq"], int_chunk(F.col("time_ms"), RANK_CHUNK_MS))
    return ranked.select("seq", "source_id", "time_ms", "some_data", "rank")


def reorder_events_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events ranked in event-time order within their emitting source."""
    kept = _kept(spark, data_dir)
    ranked = release_rank(kept, ["source_id"], ["time_ms", "seq"],
                          int_chunk(F.col("time_ms"), RANK_CHUNK_MS))
    return ranked.select("seq", "source_id", "time_ms", "rank")


def late_event_rate_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and late events per source and hour of event time."""
    marked = events_with_watermark(spark, data_dir)
    hour = F.timestamp_millis(F.floor(F.col("time_ms") / HOUR_MS).cast("bigint") * HOUR_MS)
    return (marked.groupBy("source_id", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.col("is_late").cast("bigint")).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("events")))


def export_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event rendered as ``Event(time_ms, some_data)``."""
    events = read_table(spark, data_dir, "event_feed")
    return events.select("seq", event_text(F.col("time_ms"), F.col("some_data")).alias("line"))
