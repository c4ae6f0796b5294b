"""Stream sources, idempotent batch sinks and a runner that drains available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import SCHEMAS


def read_feed_stream(spark: SparkSession, folder: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed folder of Parquet files as a stream, oldest files first.

    A micro-batch takes all files that are there, or at most ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_writer(*outputs: tuple[str, callable]):
    """A ``foreachBatch`` function writing each (folder, select) output of a batch to
    ``folder/batch=<id>`` with overwrite, so replays are idempotent."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for folder, select in outputs:
                select(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        finally:
            batch.unpersist()
    return write


def drain(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (restartable later from
    the same checkpoint)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(folder: str, batch_id: int) -> str:
    """The folder of one micro-batch; written with overwrite, a replayed batch changes nothing."""
    return f"{folder}/batch={batch_id}"


def read_before(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What the micro-batches before ``batch_id`` wrote to ``folder``, with their number as ``batch``.

    A batch that failed halfway is run again under its number, so its own leftovers are not read.
    """
    if batch_id == 0:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.schema(f"{schema}, batch bigint").parquet(folder).where(F.col("batch") < batch_id)
