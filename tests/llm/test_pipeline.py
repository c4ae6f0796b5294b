"""Every stage of the preparation of documents, on small tables made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import jobs

COLUMNS = "doc_id long, text string, lang string, n_chars int, _found string, gone string, base string, row_key int"


def sentence(seed, count=60, prefix="w"):
    chosen = random.Random(seed)
    return " ".join(f"{prefix}{chosen.randrange(3000)}" for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents, toxic ones, copies, a benchmark passage, personal data and odd rows."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = {i: sentence(i) for i in range(120)}
    texts |= {i: sentence(i, 30) + " vile hateful scum " * 3 + sentence(i + 1, 30) for i in range(200, 260)}
    texts |= {300: texts[1], 301: texts[2] + " more", 302: sentence(900) + " " + sentence(7000, 40, "q") + " " + sentence(901),
              303: sentence(902) + " write to ann@example.com", 304: None, 305: "", 306: sentence(903, 20_000)}
    rows = [(i, t, "en", len(t or ""), "a", "b", "c", 1) for i, t in texts.items()]
    rows += [rows[5], (None, sentence(904), None, None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in texts if i < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, sentence(7000, 40, "q")), (2, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def test_stages_take_out_what_they_should_and_keep_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept[name] = docs.collect()
    ids = {name: {r["doc_id"] for r in rows} for name, rows in kept.items()}
    clean = set(range(120)) | {303, 304, 305, 306, None}
    assert not ids["toxicity"] & set(range(200, 260)) and ids["toxicity"] >= clean | {300, 301, 302}
    assert ids["near_duplicates"] == clean | {302}
    assert len(kept["near_duplicates"]) == len(clean) + 1  # the repeated row stays once
    assert ids["decontamination"] == ids["personal_data"] == clean
    masked = {r["doc_id"]: r for r in kept["personal_data"]}
    assert masked[303]["text"].endswith("write to <email>") and masked[303]["n_chars"] == len(masked[303]["text"])
    encoded = corpus_pipeline.encode_pieces(spark, docs, folder).collect()
    assert len(encoded) == len(clean) and all(r["exact"] for r in encoded)


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, folder).count() == 0


def test_jobs_return_a_row_per_document(spark, folder):
    count = spark.read.parquet(f"{folder}/documents.parquet").count()
    found = jobs.document_pieces(spark, folder)
    assert found.count() == found.where("exact").count() == count
    assert jobs.document_shards(spark, folder).agg(F.count("*"), F.count_distinct("shard")).first() == (count, 1)
    spans = jobs.personal_data_spans(spark, folder)
    assert spans.count() == count and spans.where("n_email = 1").select("doc_id").collect() == [(303,)]
