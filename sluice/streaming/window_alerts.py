"""Sliding-window pair alerts over the timed transfer topic as a stream.

Each alerting window is written once, in the micro-batch after which the watermark (latest time seen
minus a delay) has passed its end. Transfers of windows that are still open are kept for the next
micro-batch, each once; sums and evidence come from the batch job's operator. The delay must cover
the feed's lateness, or late transfers would be missed; ``lateness_of`` measures it on history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import window_alert_text
from sluice.operators.alerts import window_alerts_with_evidence
from sluice.sources.transfers import ingest_fraud_feed
from sluice.streaming.common import batch_path, drain, read_feed_stream

PAIR = ["origin", "target"]
EVIDENCE = ["ts", "origin", "target", "amount", "offset_id"]
TRANSFER = "ts timestamp, origin int, target int, amount int, offset_id bigint"


def lateness_of(transfers: DataFrame) -> DataFrame:
    """Greatest lag of a transfer's time behind the latest time seen before it, as a
    one-row table (``behind_ms``), from the batch late-transfer report."""
    from sluice.operators.ordering import watermark_before
    rows = transfers.withColumn("_us", F.unix_micros("ts"))
    marked = watermark_before(rows, "_us", "offset_id", 0, out="_max")
    return marked.agg(F.coalesce(F.max((F.col("_max") - F.col("_us")) / 1000), F.lit(0))
                      .cast("bigint").alias("behind_ms"))


def write_window_alerts(spark: SparkSession, batch: DataFrame, batch_id: int, output: str, delay: str,
                        threshold: float = 10000, size: str = "10 minutes", slide: str = "2 minutes") -> None:
    """Process one micro-batch of raw lines; a replayed batch writes the same again."""
    state = f"{output}/_state"
    passed, waiting = None, spark.createDataFrame([], TRANSFER)
    if batch_id:
        passed = spark.read.schema("passed bigint").parquet(batch_path(f"{state}/watermark", batch_id - 1)).first()[0]
        waiting = spark.read.schema(TRANSFER).parquet(batch_path(f"{state}/open", batch_id - 1))
    parsed = ingest_fraud_feed(batch, keep=("line",)).persist()
    try:
        (parsed.filter(F.col("reject_reason").isNotNull()).select("offset_id", "ingest_ts", "line", "reject_reason")
         .write.mode("overwrite").parquet(batch_path(f"{output}/quarantine", batch_id)))
        accepted = parsed.filter(F.col("reject_reason").isNull()).select(*EVIDENCE)
        reached = accepted.agg(F.unix_micros(F.max("ts") - F.expr(f"INTERVAL {delay}"))).first()[0]
        now = max((w for w in (passed, reached) if w is not None), default=None)
        spark.createDataFrame([(now,)], "passed bigint").write.mode("overwrite").parquet(
            batch_path(f"{state}/watermark", batch_id))

        transfers = waiting.unionByName(accepted)
        after = lambda time, mark: F.lit(True) if mark is None else time > F.timestamp_micros(F.lit(mark))
        # The first and the last window of a transfer end one slide and one size after its pane began.
        pane = F.window("ts", slide)["start"]
        transfers = transfers.withColumns({"_first": pane + F.expr(f"INTERVAL {slide}"),
                                           "_last": pane + F.expr(f"INTERVAL {size}")})
        closing = transfers.filter(~after(F.col("_first"), now) & after(F.col("_last"), passed)).select(*EVIDENCE)
        alerts = window_alerts_with_evidence(closing, PAIR, EVIDENCE, ["ts", "offset_id"], "ts", "amount",
                                             size, slide, threshold)
        (alerts.filter(~after(F.col("window_end"), now) & after(F.col("window_end"), passed))
         .select(*PAIR, "window_start", "window_end", "amount", "first_ts", "last_ts", "transfers",
                 window_alert_text(F.col("first_ts"), F.col("last_ts"), F.col("amount"), F.col("transfers")).alias("message"))
         .write.mode("overwrite").parquet(batch_path(f"{output}/frauds", batch_id)))
        (transfers.filter(after(F.col("_last"), now)).select(*EVIDENCE)
         .write.mode("overwrite").parquet(batch_path(f"{state}/open", batch_id)))
    finally:
        parsed.unpersist()


def run_window_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                      delay: str, threshold: float = 10000) -> None:
    """Alerts to ``output/frauds`` and rejected lines to ``output/quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_window_alerts(batch.sparkSession, batch, batch_id, output, delay, threshold)

    drain(read_feed_stream(spark, source, "fraud_feed").writeStream.foreachBatch(write), f"{checkpoint}/alerts")
