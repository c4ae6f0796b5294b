"""Prepare the documents table for training, in five stages.

Toxic documents go, one document of each group of near duplicates stays, documents that hold
benchmark items go, personal data is masked, and the rest becomes piece ids. Each stage is a
function of ``(spark, docs, data_dir)`` whose result is written before the next one reads it.
All stages but the last return the columns of ``docs``. Rows are told apart by id and text, so
null and repeated ids are no problem.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontamination import benchmark_matches
from sluice.llm.jobs import TOXIC_SCORE, toxicity_model
from sluice.llm.near_duplicates import near_duplicate_classes
from sluice.llm.personal_data import find_personal_data, masked
from sluice.llm.pieces import segment
from sluice.llm.storage import stored

BROADCAST_ROWS = 1_000_000  # rows of ids and hashes sent to all executors at most


def _row_key() -> Column:
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("row_key")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in ``dropped (row_key)``."""
    dropped = stored(dropped.select("row_key").distinct().toDF("gone"), "dropped")
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, _row_key().eqNullSafe(dropped["gone"]), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the texts that score below ``TOXIC_SCORE``; null and empty ones are scored like others."""
    find = toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).passages()
    return docs.where(find("text")["score"] < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id (then text hash) of each group, and all rows without words."""
    classes = stored(near_duplicate_classes(docs.select(_row_key(), "text"), "row_key"), "classes")
    kept = _without(docs, classes.where(~F.col("row_key").eqNullSafe(F.col("component_id"))))
    repeated = stored(classes.where("class_id is not null and row_key <=> component_id").groupBy("row_key")
                      .count().where("count > 1").select("row_key"), "repeated")
    if repeated.isEmpty():
        return kept
    # Whole rows that occur several times have one key between them.
    again = kept.join(repeated, _row_key().eqNullSafe(repeated["row_key"]), "left_semi")
    return _without(kept, repeated).union(again.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the texts that hold no item of the benchmark table; null and empty ones stay."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, benchmark_matches(docs.select(_row_key(), "text"), benchmark, id_column="row_key"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind, and count characters anew; all rows stay."""
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("row")), "row.text")
    row = F.col("row").withField("text", masked(F.col("row.text"), F.col("spans")))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(row["text"]).cast(docs.schema["n_chars"].dataType))
    return found.select(row.alias("row")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with its next best segmentations; decoding is checked."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    found = docs.select("doc_id", segment(model)("text").alias("found"))
    return found.select("doc_id", "found.ids", "found.score", "found.others", "found.exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
