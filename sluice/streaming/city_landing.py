"""Land the messages of several topics in one store, each message once.

Every topic is a stream source of its own. Brokers deliver at least once, so copies of a message
can arrive in any micro-batch; the ids of all messages seen are kept as state, spread over the
cluster and never expired. Accepted and rejected messages go to separate folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.topics import read_topic_folders
from sluice.sources.transfers import ingest_city_transfers
from sluice.streaming.common import batch_writer, drain

MESSAGE = "offset_id bigint, ingest_ts timestamp, line string"


def landed_messages(messages: DataFrame) -> DataFrame:
    """Typed messages of a raw stream, one per ``offset_id`` over the stream's whole life."""
    return ingest_city_transfers(messages.dropDuplicates(["offset_id"]))


def run_city_landing(spark: SparkSession, source: str, topics: list[str], output: str, checkpoint: str) -> None:
    """Land what is available in the folders ``source/topic=<name>``.

    Messages without a fault go to ``output/accepted``, the others with their reason to
    ``output/rejected``. Call again to go on from the checkpoint.
    """
    messages = read_topic_folders(spark, source, topics, MESSAGE, stream=True)
    drain(landed_messages(messages).writeStream.foreachBatch(batch_writer(
        (f"{output}/accepted", lambda b: b.where(F.col("reject_reason").isNull())),
        (f"{output}/rejected", lambda b: b.where(F.col("reject_reason").isNotNull())))), f"{checkpoint}/landing")
