"""City transfer jobs: ingest, running-total laundering alerts and the volume dashboard.

Five city topics deliver ``"source target amount"`` messages at least once; a
redelivered message repeats the whole row and is counted each time it appears.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.render import running_alert_text
from sluice.functions.text import floor_time, utc_date
from sluice.operators.alerts import above_threshold, running_pair_totals as _running_totals
from sluice.operators.series import (bucket_sums, fill_buckets, last_write_wins,
                                     stack_in_order, time_grid)
from sluice.sources.tables import read_table
from sluice.sources.transfers import ingest_city_transfers as _parse, valid_transfers

# Dashboard order of the five city topics and their display names.
CITY_ORDER = ["London", "Moscow", "NYC", "Tokyo", "SF"]
CITY_LABELS = {"London": "London", "Moscow": "Moscow", "NYC": "New York City",
               "Tokyo": "Tokyo", "SF": "San Francisco"}

ALERT_THRESHOLD = 10000
ARRIVAL_ORDER = ["ingest_ts", "offset_id"]


def _label(city_col: str = "city"):
    mapping = F.create_map(*[x for k, v in CITY_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[F.col(city_col)]


def parsed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse(read_table(spark, data_dir, "city_transfers"))


def ingest_city_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message typed, with ``reject_reason`` for unusable lines."""
    return parsed_transfers(spark, data_dir)


def _long_total():
    """The running total as a 64-bit integer, null where it is beyond that."""
    return F.col("total").try_cast("bigint").alias("total")


def running_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative amount per directed account pair after every accepted transfer."""
    ok = valid_transfers(parsed_transfers(spark, data_dir))
    totals = _running_totals(ok, ["source", "target"], ARRIVAL_ORDER)
    return totals.select("offset_id", "city", "source", "target", "amount", _long_total())


def running_alerts(parsed: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alert on every accepted transfer that leaves its pair's running total above
    ``threshold``; the pair keeps alerting on later transfers."""
    totals = _running_totals(valid_transfers(parsed), ["source", "target"], ARRIVAL_ORDER)
    return (above_threshold(totals, "total", threshold)
            .select("offset_id", "city", "ingest_ts", "source", "target", "amount", _long_total(),
                    running_alert_text(F.col("source_token"), F.col("target_token"),
                                       F.col("total")).alias("alert")))


def city_running_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laundering alerts over all five city topics with the default threshold."""
    return running_alerts(parsed_transfers(spark, data_dir))


def daily_alert_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, distinct alerting pairs and alerted amount per city and UTC day."""
    alerts = city_running_alerts(spark, data_dir)
    return (alerts.groupBy("city", utc_date(F.col("ingest_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("source", "target").alias("pairs"),
                 F.sum("amount").alias("amount")))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with at least three tokens; account validity is not needed for volumes."""
    return parsed_transfers(spark, data_dir).filter(
        F.col("reject_reason").isNull() | (F.col("reject_reason") != "fields"))


def city_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers as time-series points at second precision; a later write of the same
    (city, source tag, target tag, second) overwrites the earlier one."""
    rows = _counted(spark, data_dir).select(
        F.col("city").alias("measurement"), F.col("source_token").alias("source"),
        F.col("target_token").alias("target"),
        F.date_trunc("second", "ingest_ts").alias("time"), "amount", *ARRIVAL_ORDER)
    return last_write_wins(rows, ["measurement", "source", "target", "time"], ARRIVAL_ORDER,
                           ["amount"])


def recent_city_transfers(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                          span_minutes: int = 15) -> DataFrame:
    """Transfers that arrived in the ``span_minutes`` up to ``now`` (default: the latest
    arrival in the feed)."""
    raw = read_table(spark, data_dir, "city_transfers")
    if now is None:
        # One scalar reaches the driver; the range filter then reaches the scan.
        now = raw.agg(F.max("ingest_ts")).first()[0]
    if now is None:
        return _parse(raw.limit(0)).select("offset_id", "city", "ingest_ts", "source_token",
                                           "target_token", "amount")
    lower = now - dt.timedelta(minutes=span_minutes)
    window = raw.filter((F.col("ingest_ts") >= F.lit(lower)) & (F.col("ingest_ts") <= F.lit(now)))
    parsed = _parse(window)
    return (parsed.filter(F.col("reject_reason").isNull() | (F.col("reject_reason") != "fields"))
            .select("offset_id", "city", "ingest_ts", "source_token", "target_token", "amount"))


def city_bucket_volume(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Volume and transfer count per city and non-empty bucket of arrival time."""
    return bucket_sums(_counted(spark, data_dir), ["city"], "ingest_ts", "amount", seconds)


def city_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard legend: total volume per city and the mean per non-empty bucket."""
    buckets = city_bucket_volume(spark, data_dir)
    return (buckets.groupBy("city")
            .agg(F.sum("volume").alias("total"), F.count(F.lit(1)).alias("buckets"))
            .select("city", _label().alias("label"), "total", "buckets",
                    (F.col("total") / F.col("buckets")).alias("average")))


def city_volume_dashboard(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Volume per city per bucket over the whole feed, empty buckets shown with a null
    volume, and the cities stacked in dashboard order."""
    rows = _counted(spark, data_dir)
    sums = bucket_sums(rows, ["city"], "ingest_ts", "amount", seconds).drop("transfers")
    # The first and last bucket come from the arrival times: one scan, no shuffle.
    bounds = rows.agg(floor_time(F.min("ingest_ts"), seconds).alias("lo"),
                      floor_time(F.max("ingest_ts"), seconds).alias("hi"))
    grid = fill_buckets(spark, sums, "city", CITY_ORDER, seconds, bounds=bounds)
    stacked = stack_in_order(grid, "bucket_start", "city", CITY_ORDER, "volume")
    return stacked.select("bucket_start", "city", _label().alias("label"), "volume", "stacked")


def city_hourly_volume_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hour, empty hours included, with one volume column per city."""
    rows = _counted(spark, data_dir).withColumn("hour_start", floor_time(F.col("ingest_ts"), 3600))
    wide = rows.groupBy("hour_start").pivot("city", CITY_ORDER).agg(F.sum("amount"))
    bounds = rows.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = time_grid(spark, bounds, 3600, "hour_start")
    cols = {c: c.lower() for c in CITY_ORDER}
    filled = hours.join(wide, "hour_start", "left")
    present = [F.col(c) for c in CITY_ORDER]
    total = F.when(F.coalesce(*present).isNull(), F.lit(None).cast("bigint")).otherwise(
        sum((F.coalesce(c, F.lit(0)) for c in present[1:]), F.coalesce(present[0], F.lit(0))))
    return filled.select("hour_start", *[F.col(c).alias(cols[c]) for c in CITY_ORDER],
                         total.alias("total"))


def account_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money sent and received per account and UTC day, and the running balance.

    Redelivered messages count once. A transfer becomes an entry for each of its accounts; sums are
    38-digit decimals, which 64-bit amounts cannot overflow. The running balance is taken over an
    account's days, not its transfers.
    """
    ok = valid_transfers(parsed_transfers(spark, data_dir)).dropDuplicates(["offset_id"])
    amount, none = F.col("amount").cast("decimal(28,0)"), F.lit(0).cast("decimal(28,0)")
    entries = ok.select(utc_date(F.col("ingest_ts")).alias("day"), F.inline(F.array(
        F.struct(F.col("source").alias("account"), amount.alias("sent"), none.alias("received"), F.lit(1).alias("n")),
        F.struct(F.col("target").alias("account"), none.alias("sent"), amount.alias("received"),
                 (F.col("source") != F.col("target")).cast("int").alias("n")))))
    whole = "decimal(38,0)"
    days = entries.groupBy("account", "day").agg(
        F.sum("sent").cast(whole).alias("sent"), F.sum("received").cast(whole).alias("received"),
        F.sum("n").alias("transfers"))
    so_far = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("balance", F.sum(F.col("received") - F.col("sent")).over(so_far).cast(whole))
