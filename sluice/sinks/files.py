"""Folder sinks: partitioned topic folders, routed results and idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topics(df: DataFrame, path: str, topic: str = "topic") -> None:
    """Write ``topic, key, value`` rows to one folder per topic (an offline stand-in for
    publishing to message topics)."""
    df.write.mode("append").partitionBy(topic).parquet(path)


def write_routes(routed: DataFrame, path: str, route: str = "route") -> None:
    """Write each route to its own folder and fail when any row is fatal.

    The fatal count is checked before anything is written, so a failing batch leaves
    no partial output behind.
    """
    fatal = routed.filter(F.col(route) == "fatal").limit(1).count()
    if fatal:
        raise RuntimeError("fatal write results present; refusing to route the batch")
    routed.write.mode("overwrite").partitionBy(route).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the folder of one micro-batch, so a replayed batch rewrites the same rows."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def write_noop(df: DataFrame) -> None:
    """Run the whole plan and discard the rows (for timing a job)."""
    df.write.format("noop").mode("overwrite").save()
