"""Car-ad deduplication: JSON lines in, first-seen ads and later duplicates out.

The same car (make, model, year, doors, fuel, transmission, color) is advertised many
times; only its first ad in file order survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.dedup import mark_repeats
from sluice.operators.running import running_aggregates
from sluice.sources.ads import AD_FIELDS, CAR_KEY, parse_ads
from sluice.sources.tables import read_table

ORDER = "line_no"
# A number field of an ad: optional sign, digits and an optional fraction after '.'.
AD_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_car_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad line parsed into the 18 string fields, or rejected with a reason."""
    return parse_ads(read_table(spark, data_dir, "ad_lines"))


def marked_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    ads = parse_car_ads(spark, data_dir).filter(F.col("reject_reason").isNull())
    return mark_repeats(ads.drop("reject_reason"), CAR_KEY, ORDER)


def car_ad_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed ad with ``is_duplicate``: false for the first ad of its car."""
    return marked_ads(spark, data_dir).select(ORDER, "uniqueId", *CAR_KEY, "is_duplicate")


def first_seen_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ad of each car, with all its fields."""
    return (marked_ads(spark, data_dir).filter(~F.col("is_duplicate"))
            .select(ORDER, *AD_FIELDS))


def duplicate_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later ad of a car, with the line of the first ad and its occurrence."""
    return (marked_ads(spark, data_dir).filter(F.col("is_duplicate"))
            .select(ORDER, "uniqueId", "make", "model", "year", "price", "mileage",
                    "first_line_no", F.col("occurrence").cast("bigint").alias("occurrence")))


def _ad_number(col: str):
    text = F.trim(F.col(col))
    return F.when(text.rlike(AD_NUMBER), text.try_cast("double"))


def ad_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of job statistics: ads, survivors, duplicates, rejected lines and the
    mean mileage and price over survivors (unparsable numbers skipped)."""
    parsed = parse_car_ads(spark, data_dir)
    ads = mark_repeats(parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
                       CAR_KEY, ORDER)
    rejected = (parsed.filter(F.col("reject_reason").isNotNull())
                .select(F.lit(None).cast("bigint").alias("occurrence"),
                        F.lit(None).cast("string").alias("mileage"),
                        F.lit(None).cast("string").alias("price"),
                        F.lit(True).alias("rejected")))
    rows = ads.select("occurrence", "mileage", "price", F.lit(False).alias("rejected"))
    survivor = F.col("occurrence") == 1
    return (rows.unionByName(rejected)
            .agg(F.count("occurrence").alias("ads"),
                 F.count_if(survivor).alias("survivors"),
                 F.count_if(F.col("occurrence") > 1).alias("duplicates"),
                 F.count_if("rejected").alias("rejected"),
                 F.avg(F.when(survivor, _ad_number("mileage"))).alias("mean_mileage"),
                 F.avg(F.when(survivor, _ad_number("price"))).alias("mean_price")))


def ad_duplicate_rate_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make as written: ads, duplicates, first-seen cars and the duplicate share."""
    marked = car_ad_dedup(spark, data_dir)
    return (marked.groupBy("make")
            .agg(F.count(F.lit(1)).alias("ads"),
                 F.count_if("is_duplicate").alias("duplicates"),
                 F.count_if(~F.col("is_duplicate")).alias("cars"))
            .withColumn("duplicate_share", F.col("duplicates") / F.col("ads")))


def price_position(ads: DataFrame, chunk_width: int = 500) -> DataFrame:
    """Each ad's price beside the exact median of its make, model and year.

    Ads are counted per price first. A running count over these counts, cut into price ranges,
    selects the middle prices, so a model with a large share of all ads is spread over tasks.
    """
    peers = F.struct("make", "model", "year").alias("peer_key")  # null equals null within a struct
    counts = ads.groupBy(peers, "price").agg(F.count(F.lit(1)).alias("n"))
    running = running_aggregates(counts, ["peer_key"], ["price"], F.floor(F.col("price") / chunk_width),
                                 sums={"upto": "n"}, position=None)
    totals = counts.groupBy("peer_key").agg(F.sum("n").alias("peers"))
    # The middle positions are equal for an odd number of peers.
    low, high = F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1
    holds = lambda position: (F.col("upto") >= position) & (F.col("upto") - F.col("n") < position)
    medians = running.join(totals, "peer_key").where(holds(low) | holds(high)).groupBy("peer_key").agg(
        F.first("peers").alias("peers"), ((F.min("price") + F.max("price")) / 2).alias("median_price"))
    return (ads.withColumn("peer_key", peers).join(medians, "peer_key")
            .select(ORDER, "make", "model", "year", "price", "peers", "median_price",
                    F.when(F.col("median_price") != 0, F.col("price") / F.col("median_price")).alias("ratio")))


def ad_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen ads with a price, compared with the median of the same make, model and year."""
    price = _ad_number("price")
    ads = first_seen_ads(spark, data_dir).select(ORDER, "make", "model", "year", price.alias("price"))
    return price_position(ads.where(F.abs("price") < float("inf")))
