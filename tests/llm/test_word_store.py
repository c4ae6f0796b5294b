import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sluice.llm import token_output
from sluice.llm.token_output import WordEncoder
from sluice.llm.word_store import WordStore

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_frequent_words_stay_when_the_store_is_full():
    store = WordStore(4, numbers=1)
    store.add(list("abcdef"), np.array([1, 2, 2, 3, 4, 5, 6]), np.array([1, 2, 1, 1, 1, 1]), np.arange(6.0)[None])
    store.find(list("bbbdda"))
    store.trim()
    assert list(store.place) == ["b", "d"] and store.numbers.tolist() == [[1.0, 3.0]]
    ids, ends = store.tokens(store.find(["d", "b"]))
    assert ids.tolist() == [4, 2, 2] and ends.tolist() == [1, 3]


def test_encoding_by_words_equals_encoding_whole_texts(monkeypatch):
    monkeypatch.setattr(token_output, "_KEPT_WORDS", 5)
    # Made-up texts with white space and control strings that an encoder by words may trip over.
    texts = ["", " ", "a", "a b", " a b", "a  b", "a \n b", "a\nb c", "it's 's 's", "x\vy z", "\vx y", "a b ", "\n\na b",
             "<|endoftext|> a", "a <|endoftext|>b c", "é 漢字 😀 ok", "a b c d e f g h a b", "1 23 4567 a1", "a.. b?! c, d's. é; .", "word. Word.\nNext, x."]
    whole = Tokenizer.from_file(FILE)
    want = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    encode = WordEncoder(FILE)
    for _ in range(3):
        assert [ids.tolist() for ids in encode(pa.array(texts))] == want


def test_words_share_the_pieces_that_the_model_merges():
    encode = WordEncoder(FILE)
    whole, merged = encode.tokenizer, []

    def tokenize(piece):
        merged.append(piece)
        return whole.model.tokenize(piece)

    # Only pieces are merged: a call for whole texts or words would fail here.
    encode.tokenizer = SimpleNamespace(model=SimpleNamespace(tokenize=tokenize))
    text = 'a river, river. river! river; river... river"\nriver, over\nriver.'
    assert encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids
    assert merged.count("Ġriver") == 1


def test_added_tokens_among_letters_and_signs_are_found(tmp_path):
    path = str(tmp_path / "added.json")
    whole = Tokenizer.from_file(FILE)
    whole.add_tokens(["##", "river"])
    whole.save(path)
    text = "a driver## by rivers, a ## b"
    assert WordEncoder(path)(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_met_in_earlier_texts_are_not_merged_again():
    encode = WordEncoder(FILE)
    whole, merged = encode.tokenizer, []

    def tokenize(piece):
        merged.append(piece)
        return whole.model.tokenize(piece)

    encode.tokenizer = SimpleNamespace(model=SimpleNamespace(tokenize=tokenize))
    encode(pa.array(["a river, a sea"]))
    merged.clear()
    text = 'a river; a sea! a river"'
    assert encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sorted(merged) == ['!', '"', ";"]


def test_pieces_are_cut_like_whole_texts():
    # Made-up texts of characters that touch in every order, also across the ends of texts.
    parts = ["a", "the", "'", "s", "re", "L", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "\u3000", "\u2028", "1", "23",
             "\xb2", ".", "--", "\xe9", "\u6f22", "\U0001f600", "\U0001d400", "\x1c", "\u200b", "\u0301", "<|endoftext|>", "\0"]
    made = random.Random(5)
    texts = ["".join(made.choices(parts, k=made.randint(0, 9))) for _ in range(20_000)]
    whole = Tokenizer.from_file(FILE)
    want = [found.ids for found in whole.encode_batch(texts, add_special_tokens=False)]
    encode = WordEncoder(FILE)
    assert [ids.tolist() for low in (0, 10_000) for ids in encode(pa.array(texts)[low:low + 10_000])] == want
