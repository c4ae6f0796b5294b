"""Routing of per-document write results from a search index bulk request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Retries after the first attempt before a full-queue rejection is dead-lettered.
MAX_RETRIES = 3


def route_write_results(acks: DataFrame, status: str = "status", error: str = "error_type",
                        attempt: str = "attempt", max_retries: int = MAX_RETRIES) -> DataFrame:
    """``ok`` for 200/201; ``retry`` for a full queue (or 429) within the retry budget,
    ``dead_letter`` beyond it; ``drop`` for malformed documents (or 400); otherwise
    ``fatal``, a missing reply included."""
    s, e, a = F.col(status), F.col(error), F.col(attempt)
    full = (e == "queue_full") | (s == 429)
    malformed = (e == "mapper_parsing") | (s == 400)
    route = (F.when(s.isin(200, 201), F.lit("ok"))
             .when(F.coalesce(full, F.lit(False)) & (a <= max_retries), F.lit("retry"))
             .when(F.coalesce(full, F.lit(False)), F.lit("dead_letter"))
             .when(F.coalesce(malformed, F.lit(False)), F.lit("drop"))
             .otherwise(F.lit("fatal")))
    return acks.withColumn("route", route)
