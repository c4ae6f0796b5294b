"""Running-total laundering alerts over the city topics as a stream.

State is one running total per directed pair and never expires. Each micro-batch runs the batch
job's running totals over its own transfers, adds what the pairs had before, and writes the totals
of all pairs for the next one. Within a micro-batch a pair's rows are applied in arrival order;
across batches the stream's own order holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import running_alert_text
from sluice.operators.alerts import above_threshold, running_pair_totals
from sluice.sources.transfers import ingest_city_transfers, valid_transfers
from sluice.streaming.common import batch_path, drain, read_feed_stream

PAIR = ["source", "target"]
TOTALS = "source bigint, target bigint, before decimal(38,0)"


def write_running_alerts(spark: SparkSession, batch: DataFrame, batch_id: int, output: str,
                         threshold: float = 10000) -> None:
    """Process one micro-batch of raw messages; a replayed batch writes the same again."""
    totals = f"{output}/_state/totals"
    # Without the totals of the batch before, this fails instead of starting again from zero.
    known = (spark.read.schema(TOTALS).parquet(batch_path(totals, batch_id - 1)) if batch_id
             else spark.createDataFrame([], TOTALS))
    parsed = ingest_city_transfers(batch, keep=("line",)).persist()
    try:
        (parsed.filter(F.col("reject_reason").isNotNull())
         .select("offset_id", "city", "ingest_ts", "line", "reject_reason")
         .write.mode("overwrite").parquet(batch_path(f"{output}/quarantine", batch_id)))
        accepted = valid_transfers(parsed).drop("line", "reject_reason")
        running = running_pair_totals(accepted, PAIR, ["ingest_ts", "offset_id"]).join(known, PAIR, "left")
        running = running.withColumn("total", F.col("total") + F.coalesce("before", F.lit(0)))
        (above_threshold(running, "total", threshold)
         .select("offset_id", "city", "ingest_ts", *PAIR, "amount", F.col("total").try_cast("bigint").alias("total"),
                 running_alert_text(F.col("source_token"), F.col("target_token"), F.col("total")).alias("alert"))
         .write.mode("overwrite").parquet(batch_path(f"{output}/alerts", batch_id)))
        added = accepted.select(*PAIR, F.col("amount").cast("decimal(28,0)").alias("before"))
        (known.unionByName(added).groupBy(*PAIR).agg(F.sum("before").cast("decimal(38,0)").alias("before"))
         .write.mode("overwrite").parquet(batch_path(totals, batch_id)))
    finally:
        parsed.unpersist()


def run_running_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                       threshold: float = 10000) -> None:
    """Process everything available in ``source``: alerts to ``output/alerts``, rejected
    lines to ``output/quarantine``. Call again after new files arrive to resume."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_running_alerts(batch.sparkSession, batch, batch_id, output, threshold)

    raw = read_feed_stream(spark, source, "city_transfers")
    drain(raw.writeStream.foreachBatch(write), f"{checkpoint}/alerts")
