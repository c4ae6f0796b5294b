"""Topic readers: several message topics merged into one feed.

Offline, a topic is a folder ``<root>/topic=<name>/`` of Parquet files holding the
message text (``line``) and its arrival fields; the folder name becomes a column (for
the city feed, ``city``), and reading only some topics prunes the other folders. With a
message broker, the same call reads its ``subscribe`` list and takes the topic name
from the broker's ``topic`` column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_folders(spark: SparkSession, root: str, topics: list[str], schema: str,
                       topic_column: str = "city", stream: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the topic folders ``root/topic=<name>`` for ``topics`` into one DataFrame
    (or stream) with the topic name in ``topic_column``."""
    if not stream:
        df = spark.read.schema(f"{schema}, topic string").option("basePath", root).parquet(
            *[f"{root}/topic={t}" for t in topics])
        return df.withColumnRenamed("topic", topic_column)
    # Each topic is a source of its own, with its own progress in the checkpoint.
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reduce(DataFrame.unionByName, [
        reader.parquet(f"{root}/topic={t}").withColumn(topic_column, F.lit(t)) for t in topics])


def read_broker_topics(spark: SparkSession, servers: str, topics: list[str],
                       topic_column: str = "city", starting: str = "latest") -> DataFrame:
    """Subscribe to ``topics`` on a message broker as a stream of ``line`` texts with the
    topic in ``topic_column``, the offset as ``offset_id`` and arrival as ``ingest_ts``.
    Needs the broker connector on the cluster's classpath."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting)
           .load())
    return raw.select(F.col("offset").alias("offset_id"), F.col("topic").alias(topic_column),
                      F.col("timestamp").alias("ingest_ts"),
                      F.col("value").cast("string").alias("line"))


def write_topic_folders(df: DataFrame, root: str, topic_column: str) -> None:
    """Write rows into ``root/topic=<value of topic_column>/`` folders."""
    (df.withColumnRenamed(topic_column, "topic").write.mode("append")
     .partitionBy("topic").parquet(root))
