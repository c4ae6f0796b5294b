import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm.pieces import Pieces, Segmenter, best_segmentations, join_pieces, segment, segment_words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return Pieces(MODEL)


def all_scores(word, pieces):
    """Scores of every segmentation into known pieces, best first."""
    found = []
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        if all(p in pieces.score for p in parts):
            found.append(sum(pieces.score[p][1] for p in parts))
    return sorted(found, reverse=True)


@pytest.mark.parametrize("word", ["▁thonre", "▁the", "ing", "...", "▁▁▁"])
def test_best_segmentations_equal_full_enumeration(word, pieces):
    found = [score for score, _ in best_segmentations(word, pieces, 5)]
    assert found == pytest.approx(all_scores(word, pieces)[:5])


def test_words_segmented_together_equal_single_searches(pieces):
    words = ["▁thonre", "▁the", "ing", "...", "▁▁▁", "\n", "é", "😀", "x漢\x00", "a" * 90, "\x00"]
    flat, counts, numbers = segment_words(words, pieces)
    parts = np.split(flat, np.cumsum(counts)[:-1])
    for word, ids, score, loss in zip(words, parts, *numbers, strict=True):
        ways = best_segmentations(word, pieces, 2)
        assert score == pytest.approx(ways[0][0])
        assert loss == pytest.approx(ways[0][0] - ways[1][0] if len(ways) > 1 else float("inf"))
        assert b"".join(pieces.text[i] for i in ids).decode() == word.replace("▁", " ")


def test_next_best_texts_equal_search_over_the_whole_text(pieces):
    text = "an inth of"
    whole = best_segmentations("▁" + text.replace(" ", "▁"), pieces, 4)
    ids, score, others = Segmenter(MODEL, 4)([text])[0].as_py().values()
    assert [score, *(o["score"] for o in others)] == pytest.approx([s for s, _ in whole])
    for other in others:
        changed = list(ids)
        for change in reversed(other["changes"]):
            changed[change["place"]:change["place"] + change["replaced"]] = change["ids"]
        assert sum(pieces.text[i] != b"" for i in changed) == len(changed)
        assert b"".join(pieces.text[i] for i in changed).decode()[1:] == text


def test_decoding_gives_back_odd_texts(spark):
    # Made-up texts with marks, controls and spaces that a segmenter may trip over.
    texts = [None, "", " ", "a  b\n\n c ", "▁ mark ▁▁", "é ü 😀 漢字", "\x00\t\r\n", "word" * 3000, "a.b,c d."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = rows.withColumn("found", segment(MODEL)("text"))
    back = found.select("text", join_pieces(MODEL)("found.ids").alias("back"), "found.others").collect()
    assert [r["back"] for r in back] == [t or "" for t in texts]
    assert back[0]["others"] == []


def test_long_batches_are_handed_on_in_small_parts(monkeypatch):
    monkeypatch.setattr("sluice.llm.pieces._GROUP_CHARS", 100)
    texts = [None, "", *(f"some text {i} " * 5 for i in range(40))]
    parts = list(segment(MODEL).func(iter([pa.array(texts), pa.array([], pa.string())])))
    assert max(map(len, parts)) <= 4 and sum(map(len, parts)) == len(texts)
    whole = Segmenter(MODEL, 3)([t or "" for t in texts])
    assert [row["ids"] for part in parts for row in part.to_pylist()] == [row["ids"] for row in whole.to_pylist()]
