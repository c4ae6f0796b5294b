"""Align the tokens that two tokenizers give the same texts.

Both token lists of a text cut the same bytes, so every token ends at a byte offset. A
dictionary from end offset to token index is made for one list; the ends of the other list
that it holds are the places where both cut. In order, they slice both lists into the
smallest groups that cover the same bytes, and inside a group two tokens are linked when
their bytes overlap. The dictionary is an array addressed by the offset, so a lookup needs
no hashing and many texts are aligned at once.

How often a pair of ids is linked is counted over all texts. The counts are applied in
rounds, each over a range of ids that has a bounded number of pairs.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluice.llm.storage import stored
from sluice.llm.word_store import byte_characters

SPACE = "▁"
PAIRS_AT_ONCE = 6_000_000   # id pairs with their counts that every task holds (about 100 MB)
_SLICE_CHARS = 1_000_000    # of texts that are encoded together
_SLICE_IDS = 1_000_000      # token ids that are aligned together
_PAIR_ROWS = 4_000_000      # counted pairs that a task collects before it merges equal ones
# How byte-level tokenizers of this kind split a text before they merge bytes.
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Vocabulary(NamedTuple):
    """Bytes of every id: all of them in a row, and where each id's start and end."""

    tokens: pa.Array
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(pa.array(tokens, pa.large_binary()), np.fromiter(map(len, tokens), np.int64, len(tokens)))

    @property
    def id_type(self) -> np.dtype:
        """The type in which ids are stored."""
        return np.dtype("<u2" if len(self.sizes) <= 1 << 16 else "<u4")

    def stored_ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of stored lists, and where each list's ids start and end."""
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
        ids = np.frombuffer((data or b"")[ends[0]:ends[-1]], self.id_type).astype(np.int64)
        return ids, (ends - ends[0]).astype(np.int64) // self.id_type.itemsize

    def joined(self, ids: np.ndarray) -> bytes:
        data = self.tokens.take(pa.array(ids.astype(np.int64))).buffers()[2]
        return data.to_pybytes()[:int(self.sizes[ids].sum())] if data else b""


class ByteLevelEncoder:
    """Byte-pair encoding by a tokenizer file with a byte-level vocabulary."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        if settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["normalizer"]:
            raise ValueError("not a byte-level tokenizer without normalisation")
        added = {token["id"] for token in settings["added_tokens"]}
        byte_of = byte_characters()
        ranks = {bytes([byte_of[c] for c in token]): i
                 for token, i in settings["model"]["vocab"].items() if i not in added}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.vocabulary = Vocabulary.of(tokens)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]


class PieceEncoder:
    """Encoding by a SentencePiece model that puts a space before each text."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.vocabulary = Vocabulary.of([
            bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        # The model adds the leading space itself.
        found = self.model.encode([text[1:] for text in texts], num_threads=1)
        flat = np.fromiter(itertools.chain.from_iterable(found), np.uint32)
        return np.split(flat, np.cumsum([len(ids) for ids in found])[:-1])


@functools.cache
def _encoders(byte_file: str, piece_file: str) -> tuple[ByteLevelEncoder, PieceEncoder]:
    return ByteLevelEncoder(byte_file), PieceEncoder(piece_file)


def _exact(ids: list[np.ndarray], data: list[bytes], vocabulary: Vocabulary) -> list[bool]:
    """Whether the bytes of each text's tokens are the text."""
    flat = np.concatenate(ids)
    if vocabulary.joined(flat) == b"".join(data) and all(
            vocabulary.sizes[i].sum() == len(d) for i, d in zip(ids, data, strict=True)):
        return [True] * len(ids)
    return [vocabulary.joined(i) == d for i, d in zip(ids, data, strict=True)]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The batches, cut into parts of about ``_SLICE_CHARS``, with their texts."""
    for batch in batches:
        low, held, texts = 0, 0, []
        for i, text in enumerate(batch.column("text")):
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held >= _SLICE_CHARS or i + 1 == batch.num_rows:
                yield batch.slice(low, len(texts)), texts
                low, held, texts = i + 1, 0, []


def _encode_batches(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(byte_file, piece_file)
        for part, texts in _texts(batches):
            known = [i for i, text in enumerate(texts) if text]
            columns = [[b""] * len(texts), [b""] * len(texts)]
            if known:
                spaced = [" " + texts[i] for i in known]
                data = [text.encode() for text in spaced]
                both = [encoder(spaced) for encoder in encoders]
                exact = [_exact(ids, data, encoder.vocabulary) for ids, encoder in zip(both, encoders, strict=True)]
                for column, ids, encoder in zip(columns, both, encoders, strict=True):
                    for i, own, a, b in zip(known, ids, *exact, strict=True):
                        if a and b:
                            column[i] = own.astype(encoder.vocabulary.id_type).tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *[pa.array(column, pa.binary()) for column in columns]], ["id", "a", "b"])
    return run


class Aligned:
    """The groups and links of some texts, from the stored ids of both tokenizers."""

    def __init__(self, a: pa.Array, b: pa.Array, first: Vocabulary, second: Vocabulary) -> None:
        (self.a, self.a_bounds), (self.b, self.b_bounds) = first.stored_ids(a), second.stored_ids(b)
        self.vocabularies = first, second
        # Both lists of a text have the same bytes, so offsets over all texts agree as well.
        a_ends, b_ends = np.cumsum(first.sizes[self.a]), np.cumsum(second.sizes[self.b])
        index_of_end = np.full((a_ends[-1] if len(a_ends) else 0) + 1, -1, dtype=np.int64)
        index_of_end[b_ends] = np.arange(len(b_ends))
        found = index_of_end[a_ends]
        #: The last token of every group in both lists.
        self.a_last = np.flatnonzero(found >= 0)
        self.b_last = found[self.a_last]
        # A token is linked with the other list's tokens from the one that holds its first byte to
        # the one that holds its last.
        low = np.searchsorted(b_ends, a_ends - first.sizes[self.a], side="right")
        self.fan = np.searchsorted(b_ends, a_ends, side="left") - low + 1
        self.link_ends = np.concatenate(([0], np.cumsum(self.fan)))
        a_of_link = np.repeat(np.arange(len(self.a)), self.fan)
        b_of_link = np.arange(self.link_ends[-1]) + (low - self.link_ends[:-1])[a_of_link]
        #: Both ids of every link as one number, text by text.
        self.pairs = self.a[a_of_link] * len(second.sizes) + self.b[b_of_link]
        self.link_bounds = self.link_ends[self.a_bounds]

    def text_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every linked id pair, and how many of the texts hold it."""
        text = np.repeat(np.arange(len(self.link_bounds) - 1), np.diff(self.link_bounds))
        width = len(self.vocabularies[0].sizes) * len(self.vocabularies[1].sizes)
        once = np.unique(text * width + self.pairs) % width
        return np.unique(once, return_counts=True)

    def per_text(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sums of ``values`` between the bounds of each text."""
        return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])

    def group_counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.a_last, self.a_bounds))

    def group_texts(self) -> pa.Array:
        """Per text its groups as ``a1,a2|b1;a3|b2,b3``, from ready pieces of text."""
        a_ends_group, b_ends_group = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_ends_group[self.a_last] = b_ends_group[self.b_last] = 1
        b_ends_group[self.b_bounds[1:][np.diff(self.b_bounds) > 0] - 1] = 2  # a text's last token
        a_sizes, b_sizes = np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)
        # Each group's first tokens come after all tokens of the groups before it.
        a_place = np.arange(len(self.a)) + np.repeat(self.b_last + 1 - b_sizes, a_sizes)
        b_place = np.arange(len(self.b)) + np.repeat(self.a_last + 1, b_sizes)
        names, a_count, b_count = _written_ids(*[len(v.sizes) for v in self.vocabularies])
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        order[a_place] = self.a + a_count * a_ends_group
        order[b_place] = 2 * a_count + self.b + b_count * b_ends_group
        written = names.take(pa.array(order))
        starts = np.frombuffer(written.buffers()[1], np.int64, len(order) + 1)
        ends = starts[self.a_bounds + self.b_bounds].astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends), written.buffers()[2]])


@functools.cache
def _written_ids(a_count: int, b_count: int) -> tuple[pa.Array, int, int]:
    """Every id in decimal with each sign that can follow it."""
    names = [f"{i}{after}" for after in (",", "|") for i in range(a_count)]
    return pa.array(names + [f"{i}{after}" for after in (",", ";", "") for i in range(b_count)],
                    pa.large_string()), a_count, b_count


def _aligned(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str
             ) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    first, second = [encoder.vocabulary for encoder in _encoders(byte_file, piece_file)]
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("a")).to_numpy())
        cuts = np.flatnonzero(np.diff(sizes // (_SLICE_IDS * first.id_type.itemsize))) + 1
        for low, high in itertools.pairwise([0, *cuts.tolist(), batch.num_rows]):
            part = batch.slice(low, high - low)
            yield part, Aligned(part.column("a"), part.column("b"), first, second)


def _count_batches(byte_file: str, piece_file: str):
    def merged(some: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, texts = [np.concatenate(column) for column in zip(*some, strict=True)]
        order = np.argsort(pairs)
        pairs = pairs[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[starts], np.add.reduceat(texts[order], starts) if len(starts) else texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        width = len(_encoders(byte_file, piece_file)[1].vocabulary.sizes)

        def send() -> Iterator[pa.RecordBatch]:
            pairs, texts = merged(held)
            for low in range(0, len(pairs), 100_000):
                some = pairs[low:low + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(some // width), pa.array(some), pa.array(
                    texts[low:low + 100_000])], ["a", "pair", "texts"])

        for _, aligned in _aligned(batches, byte_file, piece_file):
            held.append(aligned.text_pairs())
            if sum(len(pairs) for pairs, _ in held) > _PAIR_ROWS:
                held = [merged(held)]
                if len(held[0][0]) > _PAIR_ROWS // 2:
                    yield from send()
                    held = []
        if held:
            yield from send()
    return run


def _score_batches(byte_file: str, piece_file: str, counts, with_groups: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, texts, best = counts.value
        for part, aligned in _aligned(batches, byte_file, piece_file):
            place = np.minimum(np.searchsorted(pairs, aligned.pairs), max(len(pairs) - 1, 0))
            known = pairs[place] == aligned.pairs if len(pairs) else np.zeros(len(place), bool)
            place = place[known]
            summed, top = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
            summed[known], top[known] = texts[place], best[place]
            columns = {
                "row": part.column("row"), "id": part.column("id"),
                "n_a": pa.array(np.diff(aligned.a_bounds)), "n_b": pa.array(np.diff(aligned.b_bounds)),
                "n_groups": pa.array(aligned.group_counts()), "n_links": pa.array(np.diff(aligned.link_bounds)),
                "n_best": pa.array(aligned.per_text(top, aligned.link_bounds)),
                "count_sum": pa.array(aligned.per_text(summed, aligned.link_bounds)),
                "groups": aligned.group_texts() if with_groups else pa.nulls(part.num_rows, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
                 text_column: str = "text", pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align both tokenizers' ids of every text, one row per row of ``docs``.

    ``byte_file`` is a byte-level tokenizer file, which encodes a space and the text;
    ``piece_file`` is a SentencePiece model, which puts that space before the text itself.
    Returns the id column and ``n_a, n_b`` tokens, ``n_groups``, ``n_links``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``), ``count_sum`` (over links, how many texts hold the link's id pair) and
    ``n_best`` (links whose pair no other pair of the same first id exceeds in that).

    Null and empty texts, and texts that one of the tokenizers does not give back byte by byte, have
    no tokens: their numbers are 0 and their ``groups`` is empty. Repeated rows and ids are texts of
    their own. Other columns are ignored.
    """
    spark, files = docs.sparkSession, (byte_file, piece_file)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    tokens = stored(docs.mapInArrow(_encode_batches(*files), f"id {id_type}, a binary, b binary")
                    .select(F.monotonically_increasing_id().alias("row"), "*"), "token-pairs")
    pairs = (tokens.select("a", "b").mapInArrow(_count_batches(*files), "a long, pair long, texts long")
             .groupBy("a", "pair").agg(F.sum("texts").alias("texts")))
    # An id has at most as many partners as the other vocabulary has ids.
    pairs = stored(pairs.select("*", (F.col("texts") == F.max("texts").over(Window.partitionBy("a"))).alias("best")),
                   "pair-counts")
    # One number per id of the first vocabulary reaches the driver.
    sizes = sorted(map(tuple, pairs.groupBy("a").count().collect()))
    ranges, held = [[0, 0]], 0
    for a, count in sizes:
        if held and held + count > pairs_at_once:
            ranges.append([a, a])
            held = 0
        held += count
        ranges[-1][1] = a + 1
    rounds = []
    for low, high in ranges:
        some = pairs.where(F.col("a").between(low, high - 1)).select("pair", "texts", "best").toArrow()
        order = np.argsort(some["pair"].to_numpy())
        counts = spark.sparkContext.broadcast(tuple(some[name].to_numpy()[order] for name in ("pair", "texts", "best")))
        rounds.append(tokens.mapInArrow(
            _score_batches(*files, counts, with_groups=not rounds),
            f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
            "count_sum long, groups string"))
    found = rounds[0]
    if len(rounds) > 1:
        same = ["id", "n_a", "n_b", "n_groups", "n_links"]
        found = functools.reduce(DataFrame.union, rounds).groupBy("row").agg(
            *[F.first(name).alias(name) for name in same], F.sum("n_best").alias("n_best"),
            F.sum("count_sum").alias("count_sum"), F.max("groups").alias("groups"))
    return found.select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
