"""Out-of-order events as a stream: late detection behind a bounded watermark and
release in event-time order, with global and per-source release positions.

Each micro-batch works as a batch job on its own rows plus three small carried
tables written under ``output/_state/<name>/batch=<id>``:

* ``carry``: the greatest event time seen so far and the number of events released
  (one row);
* ``pending``: kept events the watermark has not passed yet;
* ``counts``: events released so far per source.

An arriving event is late when its time is at or behind the watermark just before it
(greatest earlier event time minus the delay); within a batch that is a prefix
maximum over arrival order, seeded with the carried maximum. After the batch, every
pending or newly kept event at or behind the new watermark is released: no later
event can be kept with an earlier time, so releases across batches come out in
(event time, arrival) order and their positions equal a ranking of the whole feed.
Each batch reads only the state of the batch before it and overwrites its own
folders, so a replayed batch writes the same result. Events without a time cannot be
placed in event time and go to ``untimed``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import int_chunk
from sluice.operators.ordering import flag_late, release_rank, watermark_before
from sluice.sources.tables import SCHEMAS
from sluice.streaming.common import drain, read_feed_stream

DELAY_MS = 30_000
RANK_CHUNK_MS = 10_000

EVENT_COLS = ["seq", "source_id", "time_ms", "some_data"]
CARRY_SCHEMA = "max_ms bigint, released bigint, batch bigint"
COUNTS_SCHEMA = "source_id int, released bigint, batch bigint"
PENDING_SCHEMA = SCHEMAS["event_feed"] + ", batch bigint"


def _previous_state(spark: SparkSession, state: str, batch_id: int):
    """(max_ms, released, pending, counts) left by the latest batch before this one."""
    empty_pending = spark.createDataFrame([], SCHEMAS["event_feed"])
    empty_counts = spark.createDataFrame([], "source_id int, released bigint")
    if batch_id == 0:
        return None, 0, empty_pending, empty_counts
    # Micro-batch ids are consecutive, so the previous batch's folders are read
    # directly; listing all batch folders is only the fallback.
    last = batch_id - 1
    try:
        row = spark.read.schema(CARRY_SCHEMA).parquet(f"{state}/carry/batch={last}").first()
    except AnalysisException:
        carry = spark.read.schema(CARRY_SCHEMA).parquet(f"{state}/carry").filter(F.col("batch") < batch_id)
        last = carry.agg(F.max("batch").alias("b")).first()["b"]
        row = None if last is None else carry.filter(F.col("batch") == last).first()
    if row is None:
        return None, 0, empty_pending, empty_counts
    pending = (spark.read.schema(PENDING_SCHEMA).parquet(f"{state}/pending/batch={last}")
               .select(*EVENT_COLS))
    counts = (spark.read.schema(COUNTS_SCHEMA).parquet(f"{state}/counts/batch={last}")
              .select("source_id", "released"))
    return row["max_ms"], int(row["released"] or 0), pending, counts


def release_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str,
                  delay_ms: int = DELAY_MS) -> None:
    """Process one micro-batch of events (see the module docstring)."""
    state = f"{output}/_state"
    prior_max, released_before, pending, counts = _previous_state(spark, state, batch_id)
    rows = batch.select(*EVENT_COLS).persist()
    try:
        rows.filter(F.col("time_ms").isNull()).write.mode("overwrite").parquet(
            f"{output}/untimed/batch={batch_id}")
        timed = rows.filter(F.col("time_ms").isNotNull())
        marked = watermark_before(timed, "time_ms", "seq", delay_ms, out="watermark_ms")
        if prior_max is not None:
            marked = marked.withColumn(
                "watermark_ms", F.greatest("watermark_ms", F.lit(prior_max - delay_ms)))
        marked = flag_late(marked, "time_ms", "watermark_ms").persist()
        (marked.filter("is_late")
         .select("seq", "source_id", "time_ms", "watermark_ms",
                 (F.col("watermark_ms") - F.col("time_ms")).alias("behind_ms"))
         .write.mode("overwrite").parquet(f"{output}/late/batch={batch_id}"))

        batch_max = timed.agg(F.max("time_ms").alias("m")).first()["m"]
        maxima = [m for m in (prior_max, batch_max) if m is not None]
        new_max = max(maxima) if maxima else None
        candidates = pending.unionByName(marked.filter(~F.col("is_late")).select(*EVENT_COLS))
        if new_max is None:
            release = candidates.limit(0)
            waiting = candidates
        else:
            due = F.col("time_ms") <= F.lit(new_max - delay_ms)
            release = candidates.filter(due)
            waiting = candidates.filter(~due)
        release = release.persist()

        chunk = int_chunk(F.col("time_ms"), RANK_CHUNK_MS)
        ranked = release_rank(release, [], ["time_ms", "seq"], chunk, out="_pos")
        ranked = release_rank(ranked, ["source_id"], ["time_ms", "seq"], chunk, out="_src_pos")
        offsets = counts.select(F.col("source_id").alias("_src"), F.col("released").alias("_before"))
        ranked = (ranked.join(offsets, ranked["source_id"].eqNullSafe(offsets["_src"]), "left")
                  .select(*EVENT_COLS,
                          (F.col("_pos") + F.lit(released_before)).alias("rank"),
                          (F.col("_src_pos") + F.coalesce("_before", F.lit(0))).alias("source_rank")))
        ranked.write.mode("overwrite").parquet(f"{output}/released/batch={batch_id}")

        new_counts = (counts.unionByName(release.groupBy("source_id").agg(
            F.count(F.lit(1)).alias("released")))
            .groupBy("source_id").agg(F.sum("released").alias("released")))
        new_counts.write.mode("overwrite").parquet(f"{state}/counts/batch={batch_id}")
        waiting.write.mode("overwrite").parquet(f"{state}/pending/batch={batch_id}")
        released_now = release.count()
        spark.createDataFrame([(new_max, released_before + released_now)],
                              "max_ms bigint, released bigint").coalesce(1).write.mode(
            "overwrite").parquet(f"{state}/carry/batch={batch_id}")
        release.unpersist()
        marked.unpersist()
    finally:
        rows.unpersist()


def run_event_release(spark: SparkSession, source: str, output: str, checkpoint: str,
                      delay_ms: int = DELAY_MS) -> None:
    """Release the events of a feed folder in event-time order, one micro-batch per
    arriving file; outputs go to ``output/released``, ``output/late`` and
    ``output/untimed``."""
    events = read_feed_stream(spark, source, "event_feed")

    def write(batch: DataFrame, batch_id: int) -> None:
        release_batch(batch.sparkSession, batch, batch_id, output, delay_ms)

    drain(events.writeStream.foreachBatch(write), f"{checkpoint}/events")
