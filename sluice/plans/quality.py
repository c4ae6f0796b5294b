"""Data quality across the raw feeds, and routing of index write results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import utc_date
from sluice.operators.routing import route_write_results
from sluice.plans import ads, city, flights, fraud, points
from sluice.sources.tables import read_table


def ingest_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed, UTC day and reject reason (``ok`` for accepted rows), so that
    bad input is visible rather than silently dropped."""
    def tag(df: DataFrame, feed: str, day) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), day.alias("day"),
                         F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("reason"))

    parts = [
        tag(city.ingest_city_transfers(spark, data_dir), "city_transfers", utc_date(F.col("ingest_ts"))),
        tag(fraud.ingest_fraud_feed(spark, data_dir), "fraud_feed", utc_date(F.col("ingest_ts"))),
        tag(points.ingest_sensor_points(spark, data_dir), "sensor_points", utc_date(F.col("ts"))),
        tag(points.ingest_gain_controls(spark, data_dir), "gain_controls", utc_date(F.col("received_ts"))),
        tag(ads.parse_car_ads(spark, data_dir), "ad_lines", F.lit(None).cast("date")),
        tag(flights.ingest_flights(spark, data_dir), "flight_lines", utc_date(F.col("received_ts"))),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("feed", "day", "reason").agg(F.count(F.lit(1)).alias("rows"))


def route_index_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bulk-write result routed to ok, retry, dead_letter, drop or fatal."""
    acks = read_table(spark, data_dir, "index_acks")
    return route_write_results(acks).select("ack_id", "batch_id", "doc_id", "attempt", "route")
