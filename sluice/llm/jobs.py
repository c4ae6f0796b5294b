"""Jobs that apply the corpus operators to whole tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet dataset per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.alignment import align_tokens
from sluice.llm.archives import read_archives, write_archives
from sluice.llm.chat import chat_windows, read_targets, read_turns
from sluice.llm.decontamination import benchmark_matches
from sluice.llm.near_duplicates import near_duplicate_classes
from sluice.llm.personal_data import PATTERN_KINDS, count_kind, find_personal_data, span_list
from sluice.llm.pieces import segment
from sluice.llm.repair import repair_conversations, repair_report
from sluice.llm.repeats import remove_repeats
from sluice.llm.shards import write_shards
from sluice.llm.token_output import read_token_files, write_token_files
from sluice.llm.top_k import top_inner_products
from sluice.llm.toxicity import ToxicityModel, fit_toxicity

TOXIC_SCORE = 0.3
SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the size of its shingle set and the smallest id it is linked to."""
    classes = near_duplicate_classes(_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors, by whole-number inner product, for every fiftieth id."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def token_file_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents, write the packed id files, and describe each document read back.

    ``tokenizers`` is the folder of tokenizer files, by default that of ``TOKENIZER_DIR``.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = write_token_files(_table(spark, data_dir, "documents"), f"{tokenizers}/byte_bpe_50k.json")
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and describe each record read back."""
    records = read_archives(write_archives(_table(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept from every fit, to measure it: a fixed quarter."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.where(~_held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, and its significant passages."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    find = toxicity_model(docs, _table(spark, data_dir, "labels")).passages()
    return (docs.select("doc_id", find("text").alias("found"))
            .select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                    F.col("found.score").alias("score"),
                    (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                    F.col("found.passages").alias("passages")))


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The best segmentations of every document, and whether decoding gives its text back."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    found = _table(spark, data_dir, "documents").select("doc_id", segment(model)("text").alias("found"))
    return found.select("doc_id", "found.ids", "found.score", "found.others", "found.exact")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each one by what its windows hold.

    Digests cover the new turns (role and text, each with a line break) and the texts under
    the loss mask, both read back from the formatted text.
    """
    new = F.slice(read_turns(F.col("text")), F.col("n_repeated") + 1, F.col("n_turns"))
    said = F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    windows = chat_windows(turns).select("conv_id", F.struct(
        "window", (F.col("n_turns") - F.col("n_repeated")).cast("long").alias("turns"), said.alias("said"),
        F.array_join(read_targets(F.col("text"), F.col("loss_spans")), "").alias("target"),
        F.length("text").cast("long").alias("chars")).alias("part"))
    whole = windows.groupBy("conv_id").agg(
        F.sum("part.turns").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("part.chars").alias("formatted_chars"), F.count("*").alias("n_windows"))
    target = F.array_join("parts.target", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(target).cast("long").alias("loss_chars"), F.sha2(target, 256).alias("loss_sha256"),
        "formatted_chars", "n_windows")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts and digest of the pattern matches, and the list of all spans."""
    found = find_personal_data(_table(spark, data_dir, "documents"), keep=["doc_id"])
    counts = [count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"), count_kind(F.col("spans"), "secret").alias("n_secret"),
                        F.size("spans").cast("long").alias("n_spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with their similarity and place."""
    return benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards of at most 64 MB of text, and describe each one read back."""
    shards = write_shards(_table(spark, data_dir, "documents"), SHARD_BYTES, ["doc_id"], F.octet_length("text"))
    return shards.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a digest of the groups."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokens(_table(spark, data_dir, "documents"), f"{tokenizers}/byte_bpe_50k.json",
                         f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair ``turns`` and report on every id of ``conversations``, also on those without turns."""
    report = repair_report(repair_conversations(turns)).withColumnRenamed("conv_id", "found_id")
    ids = conversations.select("conv_id").distinct()
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return ids.join(report, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
