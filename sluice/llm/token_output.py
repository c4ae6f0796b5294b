"""Encode texts and keep their token ids in packed files, in id order.

Documents are dealt to tasks by ranges of their id, so file after file holds the ids in
ascending order. Each task writes files of bounded size to the shared folder and returns a
list of them; a file that a lost or repeated task left behind is never on that list, and so
never read. See ``token_files`` for the file format.
"""

from __future__ import annotations

import functools
import itertools
import unicodedata
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sluice.llm.storage import read_bytes, shared_folder, stored, write_bytes
from sluice.llm.token_files import decode_file, encode_file
from sluice.llm.word_store import PieceStore, byte_characters

FILE_IDS = 4_000_000
_KEPT_WORDS = 1_000_000  # about 50 MB
_GROUP_BYTES = 20_000_000  # of texts whose pieces are looked up together
# The character that stands for each byte in a byte-level vocabulary, as its code point.
_CHARACTERS = np.zeros(256, dtype="<u4")
_CHARACTERS[list(byte_characters().values())] = [ord(character) for character in byte_characters()]
_BREAK = 255  # a byte that UTF-8 never holds
_APOSTROPHE = ord("'")
# Kinds of characters; those from _BLANK on are white space.
_LETTER, _NUMBER, _SIGN, _UNSURE, _BLANK, _SPACE, _WIDE_SPACE = range(7)


def _character_kinds() -> np.ndarray:
    """The kind of every code point.

    Beyond the first 65,536 each version of Unicode adds letters and numbers, so all but pictures are unsure there.
    """
    kinds = np.full(0x110000, _UNSURE, dtype=np.uint8)
    known = {"L": _LETTER, "N": _NUMBER}
    kinds[:0x10000] = [known.get(unicodedata.category(chr(point))[0], _SIGN) for point in range(0x10000)]
    kinds[0x1F300:0x1FB00] = _SIGN
    kinds[9:14] = _SPACE
    kinds[32] = _BLANK
    kinds[[0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _WIDE_SPACE
    return kinds


_KINDS = _character_kinds()
_BYTE_KINDS = _KINDS[:256].tobytes()


def _kinds(data: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 the kind of its character."""
    kinds = np.frombuffer(bytearray(data).translate(_BYTE_KINDS), np.uint8)
    long = data >= 128
    if long.any():
        points = np.frombuffer(data[long].tobytes().decode().encode("utf-32-le"), "<u4")
        kinds[long] = np.repeat(_KINDS[points], 2 + (points > 0x7FF) + (points > 0xFFFF))
    return kinds


def _piece_starts(kinds: np.ndarray, endings: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes at which a byte-level tokenizer surely starts a new piece; text ``i`` starts at ``ends[i]``.

    A piece is a run of one kind with a blank before it, one other white space character, or all white
    space but the last before something else. ``endings`` are apostrophes before letters, as in ``it's``.
    """
    before, here, white = kinds[:-1], kinds[1:], kinds >= _BLANK
    starts = np.zeros(len(kinds), dtype=bool)
    starts[1:] = (before != here) & ~white[:-1] & ~endings | (before == _SPACE) & ~white[1:]
    last = white[:-2] & white[1:-1] & (kinds[1:-1] != _WIDE_SPACE) & ~white[2:]
    inside = np.ones(len(kinds), dtype=bool)
    inside[ends[1:] - 1] = False  # nothing follows there
    starts[1:-1] |= last & inside[1:-1]
    starts[ends[ends < len(kinds)]] = True
    return np.flatnonzero(starts)


class WordEncoder:
    """Encodes texts, remembering the ids of the pieces that the tokenizer merges by themselves.

    A byte-level tokenizer cuts a text into words, numbers, signs and white space before it merges
    bytes. The cuts are found for many texts at once, and each piece is merged by the tokenizer's model
    only when it is new. Where a cut depends on more than two neighbours, as at ``'s``, the
    tokenizer encodes the stretch itself. Texts that hold a token added to the vocabulary or a character of
    unsure kind, and all texts of other kinds of tokenizers, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        cutter = self.tokenizer.pre_tokenizer
        self.by_piece = (isinstance(cutter, ByteLevel) and cutter.use_regex and not cutter.add_prefix_space
                         and self.tokenizer.normalizer is None)
        self.known = PieceStore(_KEPT_WORDS)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _merged(self, pieces: list[bytes], joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces in a row, and each piece's number of them.

        The tokenizer may cut ``joined`` pieces further.
        """
        merge = self.tokenizer.model.tokenize
        characters = _CHARACTERS[np.frombuffer(bytes([_BREAK]).join(pieces), np.uint8)].tobytes().decode("utf-32-le")
        ids, sizes = array("i"), array("i")
        for piece, merged, several in zip(
                pieces, characters.split(chr(_CHARACTERS[_BREAK])), joined.tolist(), strict=True):
            found = self._whole(piece.decode()) if several else [token.id for token in merge(merged)]
            ids.extend(found)
            sizes.append(len(found))
        return np.array(ids), np.array(sizes)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text."""
        texts = texts.cast(pa.string())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets or bytes(4), np.int32)[texts.offset:texts.offset + len(texts) + 1]
        if not self.by_piece or ends[0] == ends[-1]:
            return [np.array(self._whole(text), dtype=np.int32) for text in texts.to_pylist()]
        self.known.trim()
        data, ends = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]
        kinds = _kinds(data)
        endings = (data[:-1] == _APOSTROPHE) & (kinds[1:] == _LETTER)
        starts = _piece_starts(kinds, endings, ends)
        bounds = np.append(starts, len(data)).astype(np.int32)
        places, pieces = self.known.find(pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]))
        new = pieces[len(self.known.pieces):]
        if len(new):
            joined = np.zeros(len(pieces), dtype=bool)
            for unsure in (endings, kinds == _WIDE_SPACE):
                at = np.searchsorted(starts, np.flatnonzero(unsure), side="right") - 1
                joined[places.to_numpy()[at]] = True
            self.known.add(pieces, *self._merged(new.to_numpy(zero_copy_only=False).tolist(), joined[-len(new):]))
        ids, stops = self.known.tokens(places)
        stops = stops[np.searchsorted(bounds, ends)].tolist()
        whole = np.zeros(len(texts), dtype=bool)
        whole[np.searchsorted(ends, np.flatnonzero(kinds == _UNSURE), side="right") - 1] = True
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return [np.array(self._whole(texts[i].as_py()), dtype=np.int32) if alone else ids[low:high]
                for i, (alone, (low, high)) in enumerate(zip(whole.tolist(), itertools.pairwise(stops), strict=True))]


@functools.cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], pa.Array]]:
    """Ids and texts in order, in even parts of up to about ``_GROUP_BYTES``."""
    for batch in batches:
        texts = batch.column(1).fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        part = sizes[-1] // (sizes[-1] // _GROUP_BYTES + 1) + 1 if len(sizes) else 1
        cuts = np.flatnonzero(np.diff(sizes // part)) + 1
        for low, high in itertools.pairwise([0, *cuts.tolist(), len(texts)]):
            yield batch.column(0)[low:high].to_pylist(), texts[low:high]


def _write_batches(folder: str, tokenizer_file: str, end_id: int, file_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _encoder(tokenizer_file), TaskContext.get().partitionId()
        files = 0
        doc_ids: list[int | None] = []
        pieces: list[np.ndarray] = []

        def write() -> pa.RecordBatch:
            path = f"{folder}/{task:06d}-{files:05d}-{uuid.uuid4().hex}.tok"
            lengths = np.array([len(p) for p in pieces], dtype=np.int64)
            write_bytes(path, [encode_file(doc_ids, lengths, np.concatenate(pieces).astype(np.uint64))])
            return pa.RecordBatch.from_pylist([{
                "task": task, "place": files, "path": path, "documents": len(pieces), "ids": int(lengths.sum())}])

        held = 0
        for some_ids, texts in _groups(batches):
            for doc_id, ids in zip(some_ids, encode(texts), strict=True):
                pieces.append(np.append(ids, end_id).astype(np.uint32))
                doc_ids.append(doc_id)
                held += len(pieces[-1])
                if held >= file_ids:
                    yield write()
                    files, held, doc_ids, pieces = files + 1, 0, [], []
        if pieces:
            yield write()
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id",
                      text_column: str = "text", folder: str | None = None,
                      file_ids: int = FILE_IDS) -> DataFrame:
    """Encode every whole text and write its ids, each text followed by ``end_id``.

    Returns the files in order: ``path, documents, ids, start`` with the number of ids before
    each. A null or empty text is just the end id. Null ids come first; rows with equal ids
    follow each other. A file is closed at the end of the document that fills ``file_ids``.
    """
    folder = folder or shared_folder(docs.sparkSession, "tokens")
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Equal ids are dealt out by text, so one id with very many rows is no single task.
    order = [F.col("id"), F.xxhash64("text")]
    files = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _write_batches(folder, tokenizer_file, end_id, file_ids),
        "task long, place long, path string, documents long, ids long"), "token-files")
    before = Window.orderBy("task", "place").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            doc_ids, lengths, ids = decode_file(read_bytes(file["path"]))
            if len(ids) and ids.max() >= 1 << 32:
                raise ValueError("ids of more than 32 bits")
            data = ids.astype("<u4").tobytes()
            ends = np.cumsum(lengths)
            for low in range(0, len(doc_ids), 1000):
                some = range(low, min(low + 1000, len(doc_ids)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_ids[i] for i in some], pa.int64()),
                    pa.array([file["start"] + int(ends[i] - lengths[i]) for i in some], pa.int64()),
                    pa.array([int(lengths[i]) for i in some], pa.int64()),
                    pa.array([data[4 * int(ends[i] - lengths[i]):4 * int(ends[i])] for i in some], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds the document's
    ids as little-endian unsigned 32-bit integers.
    """
    tasks = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return (files.select("path", "start").repartition(tasks)
            .mapInArrow(_read_batches, "doc_id long, start long, n_tokens long, ids binary"))
