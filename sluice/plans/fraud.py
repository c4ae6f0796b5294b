"""Timed transfer jobs: sliding-window pair alerts with their evidence.

The fraud topic carries ``"ts;origin;target;amount"`` lines. A pair whose transfers in
a 10-minute window (sliding by 2 minutes) sum above 10000 raises an alert carrying
every transfer of the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.render import window_alert_text
from sluice.operators.alerts import pair_window_totals as _pair_totals
from sluice.operators.alerts import window_alerts_with_evidence
from sluice.operators.components import connected_components
from sluice.operators.ordering import watermark_before
from sluice.session import cut_lineage
from sluice.sources.tables import read_table
from sluice.sources.transfers import ingest_fraud_feed as _parse

WINDOW = "10 minutes"
SLIDE = "2 minutes"
THRESHOLD = 10000
PAIR = ["origin", "target"]
EVIDENCE = ["ts", "origin", "target", "amount", "offset_id"]


def ingest_fraud_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud-topic line typed, with the first failing field as ``reject_reason``."""
    return _parse(read_table(spark, data_dir, "fraud_feed"))


def accepted_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_fraud_feed(spark, data_dir).filter(F.col("reject_reason").isNull())


def pair_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and first and last time per directed pair and sliding window."""
    return _pair_totals(accepted_transfers(spark, data_dir), PAIR, "ts", "amount", WINDOW, SLIDE)


def window_alerts(transfers: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Alerting windows of typed transfers, with evidence and the alert message."""
    alerts = window_alerts_with_evidence(transfers, PAIR, EVIDENCE, ["ts", "offset_id"], "ts",
                                         "amount", WINDOW, SLIDE, threshold)
    return alerts.select(
        "origin", "target", "window_start", "window_end", "amount", "first_ts", "last_ts",
        "transfers",
        window_alert_text(F.col("first_ts"), F.col("last_ts"), F.col("amount"),
                          F.col("transfers")).alias("message"))


def window_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose sliding-window sum exceeds the threshold, with the evidence."""
    return window_alerts(accepted_transfers(spark, data_dir))


def pair_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how strongly each pair's windows alerted, from one aggregation over
    the alerts' evidence."""
    alerts = window_fraud_alerts(spark, data_dir)
    evidence = alerts.select(*PAIR, "window_start", "amount",
                             F.explode("transfers.offset_id").alias("offset_id"))
    return (evidence.groupBy(*PAIR)
            .agg(F.count_distinct("window_start").alias("alerts"),
                 F.min("window_start").alias("first_window"),
                 F.max("window_start").alias("last_window"),
                 F.max("amount").alias("max_amount"),
                 F.count_distinct("offset_id").alias("distinct_transfers")))


def fraud_late_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted transfers at or behind an ascending watermark (latest time seen minus
    1 ms) when they arrived: a streaming window job would miss them."""
    rows = accepted_transfers(spark, data_dir).withColumn("_ms", F.unix_micros("ts"))
    marked = watermark_before(rows, "_ms", "offset_id", 1000, out="_wm")
    late = marked.filter(F.col("_ms") <= F.col("_wm"))
    return late.select("offset_id", "ts", F.timestamp_micros("_wm").alias("watermark"),
                       ((F.col("_wm") - F.col("_ms")) / 1000).cast("bigint").alias("behind"))


def alert_cases(alerts: DataFrame) -> DataFrame:
    """Join alerts into cases: sets connected by shared accounts in overlapping windows.

    An account's alerts that overlap in time, one after the other, form an episode. Episodes come
    from the account's distinct windows, whose number time limits, so a busy account is no
    bottleneck and its alerts are never paired. Each alert links the episodes of its two accounts,
    and a case is a component of episodes.
    """
    alerts = cut_lineage(alerts)
    times = (alerts.select("window_start", "window_end", F.explode(F.array("origin", "target")).alias("account"))
             .groupBy("account", "window_start").agg(F.max("window_end").alias("window_end")))
    by_time = Window.partitionBy("account").orderBy("window_start")
    reach = F.max("window_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("window_start") >= reach), F.col("window_start"))
    episodes = times.select("account", "window_start", F.struct("account", F.last(opens, ignorenulls=True).over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("since")).alias("episode"))
    linked = alerts
    for side in PAIR:
        linked = linked.join(episodes.select(F.col("account").alias(side), "window_start",
                                             F.col("episode").alias(f"{side}_episode")), [side, "window_start"])
    cases = connected_components(linked.select(F.col("origin_episode").alias("a"), F.col("target_episode").alias("b")))
    rows = linked.join(cases.select(F.col("node").alias("origin_episode"), F.col("component").alias("case")),
                       "origin_episode")
    summary = rows.groupBy("case").agg(
        F.min(F.struct("window_start", "origin", "target")).alias("first"), F.max("window_end").alias("case_end"),
        F.array_union(F.collect_set("origin"), F.collect_set("target")).alias("accounts"),
        F.count(F.lit(1)).alias("alerts"))
    # A transfer is evidence of up to five windows of its pair, all in one case.
    evidence = (rows.select("case", F.explode("transfers").alias("t"))
                .select("case", "t.offset_id", "t.amount").distinct()
                .groupBy("case").agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount")))
    return summary.join(evidence, "case").select(
        F.col("first.window_start").alias("case_start"), F.col("first.origin").alias("first_origin"),
        F.col("first.target").alias("first_target"), "case_end", F.array_sort("accounts").alias("accounts"),
        "alerts", "transfers", "amount")


def fraud_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per case of overlapping alerts that share accounts."""
    return alert_cases(window_fraud_alerts(spark, data_dir).drop("message"))
