"""Time-series rollups: buckets, tumbling windows, empty-bucket grids, stacking and
last-write-wins point identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import floor_time


def bucket_sums(df: DataFrame, keys: list[str], ts: str, value: str, seconds: int,
                bucket: str = "bucket_start", total: str = "volume",
                count: str = "transfers") -> DataFrame:
    """Sum and count of ``value`` per key and epoch-aligned bucket of ``seconds``."""
    return (df.groupBy(*keys, floor_time(F.col(ts), seconds).alias(bucket))
            .agg(F.sum(value).alias(total), F.count(F.lit(1)).alias(count)))


def tumbling_window_stats(df: DataFrame, keys: list[str], ts: str, value: str, seconds: int,
                          first_by: str, extremes: bool = False) -> DataFrame:
    """Per key and tumbling window: total, points, first record time and optional extremes.

    ``first_ts`` is the time of the window's earliest-arriving record (smallest
    ``first_by``), which is what a windowed stream stamps on its output.
    """
    aggs = [F.sum(value).alias("total"), F.count(F.lit(1)).alias("points")]
    if extremes:
        aggs += [F.min(value).alias("min_value"), F.max(value).alias("max_value")]
    aggs.append(F.min_by(ts, first_by).alias("first_ts"))
    return df.groupBy(*keys, floor_time(F.col(ts), seconds).alias("window_start")).agg(*aggs)


def time_grid(spark: SparkSession, bounds: DataFrame, seconds: int,
              bucket: str = "bucket_start") -> DataFrame:
    """Every bucket from the earliest to the latest bucket in ``bounds``.

    ``bounds`` has columns ``lo`` and ``hi`` (bucket starts); only those two scalars
    reach the driver, and the grid itself is generated in parallel by ``range``.
    """
    row = bounds.select(F.unix_seconds("lo").alias("lo"), F.unix_seconds("hi").alias("hi")).first()
    if row is None or row["lo"] is None:
        return spark.range(0).select(F.timestamp_seconds(F.col("id")).alias(bucket))
    return (spark.range(row["lo"], row["hi"] + 1, seconds)
            .select(F.timestamp_seconds(F.col("id")).alias(bucket)))


def fill_buckets(spark: SparkSession, sums: DataFrame, series_col: str, series: list[str],
                 seconds: int, bucket: str = "bucket_start",
                 bounds: DataFrame | None = None) -> DataFrame:
    """All (bucket, series) cells from the first to the last bucket; empty cells get nulls.

    ``bounds`` (columns ``lo`` and ``hi``) may come straight from the rows' times, which
    avoids aggregating the buckets twice.
    """
    if bounds is None:
        bounds = sums.agg(F.min(bucket).alias("lo"), F.max(bucket).alias("hi"))
    grid = (time_grid(spark, bounds, seconds, bucket)
            .select(bucket, F.explode(F.array(*[F.lit(s) for s in series])).alias(series_col)))
    return grid.join(sums, [bucket, series_col], "left")


def stack_in_order(df: DataFrame, bucket: str, series_col: str, series: list[str],
                   value: str, out: str = "stacked") -> DataFrame:
    """Cumulative sum of ``value`` over the series in the given order within a bucket.

    Nulls are skipped; the result is null while every value so far is null.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in series]), F.col(series_col))
    w = (Window.partitionBy(bucket).orderBy(rank)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w))


def last_write_wins(df: DataFrame, identity: list[str], order: list[str],
                    values: list[str]) -> DataFrame:
    """One row per point identity holding the values of the latest write by ``order``.

    A partial ``max_by`` aggregate, so repeated identities collapse before the shuffle;
    with one value and one ordering column it runs as a hash aggregate.
    """
    if len(values) == 1 and len(order) == 1:
        return df.groupBy(*identity).agg(F.max_by(values[0], order[0]).alias(values[0]))
    return (df.groupBy(*identity)
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
            .select(*identity, "_last.*"))
