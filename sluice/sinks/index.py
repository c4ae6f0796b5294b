"""Search-index documents for scored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "sensor-all"


def document_id(*cols: str):
    """Text id from the given columns: the SHA-256 of their JSON array, so distinct
    tuples give distinct ids and a replay writes the same ids."""
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in cols])), 256)


def index_documents(scored: DataFrame, index: str = INDEX) -> DataFrame:
    """``{timestamp, sensor, value, score}`` JSON with epoch-millisecond time, nulls kept."""
    doc = F.to_json(F.struct(F.unix_millis("ts").alias("timestamp"), "sensor", "value", "score"),
                    {"ignoreNullFields": "false"})
    return scored.select(document_id("source_file", "line_no", "sensor").alias("doc_id"),
                         F.lit(index).alias("index"), "line_no", "sensor", doc.alias("doc"))


def write_bulk(docs: DataFrame, path: str) -> None:
    """Write documents as newline-delimited JSON, one folder per index."""
    (docs.select("index", F.to_json(F.struct(F.col("doc_id").alias("_id"),
                                             F.col("doc"))).alias("value"))
     .write.mode("overwrite").partitionBy("index").text(path))
