"""Score arriving flights, retrain their models and use the new models for later flights.

Flights arrive in the order of their time. Every micro-batch

1. adds its flights to the buffers of their origins and releases the buffers that are due at a tick;
   a tick is due once a flight has arrived at or after it, so no flight can be missing;
2. trains a model on each released batch and appends it to the published models, as the origin's next
   version, in force from its tick on;
3. scores its flights with the model in force when each arrived. A model only saw flights from
   before its tick, so none is scored by a model that was trained on it.

Releases depend on arrival times and counts alone. All batches that a micro-batch releases are
therefore known, and trained side by side, before its flights are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.asof import asof_latest
from sluice.operators.batches import assign_batches
from sluice.operators.models import predict, train_released_batches
from sluice.plans.flights import DIM, MIN_BATCH, TICK_SECONDS, features_of
from sluice.sources.flights import ALLOWED_ORIGINS, accepted, ingest_flights
from sluice.streaming.common import batch_path, drain, read_before, read_feed_stream

FLIGHT = "line_no bigint, received_ts timestamp, origin string, features array<double>, label int"
MODEL = "airport string, version bigint, weights array<double>, written_ts timestamp, rows bigint"


def score_and_retrain(spark: SparkSession, batch: DataFrame, batch_id: int, changelog: DataFrame, output: str,
                      every_seconds: int = TICK_SECONDS, min_rows: int = MIN_BATCH) -> None:
    """Process one micro-batch of flight lines (see the module docstring)."""
    flights = features_of(accepted(ingest_flights(batch))).select("line_no", "received_ts", "origin", "features", "label")
    flights.write.mode("overwrite").parquet(batch_path(f"{output}/training_input", batch_id))
    flights = spark.read.schema(FLIGHT).parquet(batch_path(f"{output}/training_input", batch_id))

    buffers = f"{output}/_state/buffers"
    waiting = read_before(spark, buffers, FLIGHT, batch_id).where(F.col("batch") == batch_id - 1).drop("batch")
    held = waiting.unionByName(flights.where(F.col("origin").isin(ALLOWED_ORIGINS)))
    # Without a new flight nothing is due, and everything stays in its buffer.
    latest = flights.agg(F.max("received_ts")).first()[0]
    due = F.coalesce(F.col("batch_tick") <= F.lit(latest).cast("timestamp"), F.lit(False))
    batched = assign_batches(held, "origin", "received_ts", every_seconds, min_rows).persist()
    try:
        (batched.where(~due).select("line_no", "received_ts", "origin", "features", "label")
         .write.mode("overwrite").parquet(batch_path(buffers, batch_id)))
        trained = train_released_batches(batched.where(due), ["origin", "batch_tick"])
        earlier = read_before(spark, f"{output}/models", MODEL, batch_id).drop("batch")
        newest = (changelog.select("airport", "version").unionByName(earlier.select("airport", "version"))
                  .groupBy("airport").agg(F.max("version").alias("newest")))
        place = F.row_number().over(Window.partitionBy("airport").orderBy("batch_tick"))
        (trained.withColumnRenamed("origin", "airport").join(newest, "airport", "left")
         .select("airport", (F.coalesce("newest", F.lit(0)) + place).cast("bigint").alias("version"), "weights",
                 F.col("batch_tick").alias("written_ts"), "rows")
         .write.mode("overwrite").parquet(batch_path(f"{output}/models", batch_id)))
    finally:
        batched.unpersist()

    new = spark.read.schema(MODEL).parquet(batch_path(f"{output}/models", batch_id))
    retrained = earlier.unionByName(new).select(
        F.col("airport").alias("origin"), "version", "weights", "written_ts", F.lit(0).cast("bigint").alias("change_id"),
        F.col("written_ts").alias("trained_at"))
    models = changelog.select(F.col("airport").alias("origin"), "version", "weights", "written_ts", "change_id",
                              F.lit(None).cast("timestamp").alias("trained_at")).unionByName(retrained)
    in_force = asof_latest(flights, models, "origin", "received_ts", "written_ts", ["line_no"],
                           ["version", "change_id"], ["version", "weights", "trained_at"], out="model")
    scored = predict(in_force.select("line_no", "origin", "features", "label", "model.*"), dim=DIM)
    (scored.where("p is not null").select("line_no", "origin", "version", "trained_at", "label", "p", "prediction")
     .write.mode("overwrite").parquet(batch_path(f"{output}/predictions", batch_id)))


def run_online_models(spark: SparkSession, source: str, changelog: str, output: str, checkpoint: str) -> None:
    """Process the flight lines that are available in ``source``.

    ``changelog`` is a dataset of models that others publish. Predictions go to
    ``output/predictions``, new models to ``output/models``, and the typed flights to
    ``output/training_input``. Call again to go on from the checkpoint; a repeated micro-batch
    overwrites its own folders, so no row or version is lost or doubled.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        score_and_retrain(spark_, batch, batch_id, spark_.read.parquet(changelog), output)

    drain(read_feed_stream(spark, source, "flight_lines").writeStream.foreachBatch(write), f"{checkpoint}/models")
