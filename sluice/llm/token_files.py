"""Token-id files: Simple-8b words with per-block offsets.

File layout, all little-endian:

====================  =====================================================
``b"TOKS8B01"``       magic
four ``uint64``       counts of documents, ids, blocks and words
``int64[documents]``  document ids, with ``uint8[documents]`` marking null ones
``uint64[documents]`` ids per document
``uint64[blocks]``    where each block's words start
``uint64[words]``     packed ids, 256 ids to a block (the last may be shorter)
====================  =====================================================

A word's top four bits select how many ids share its other 60 bits. Selector 0 is the
escape: the next word holds one raw 64-bit id. Blocks are independent, so all of them are
packed at once.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"TOKS8B01"
BLOCK_IDS = 256
# Ids per word and bits per id, for selectors 1 to 15.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], dtype=np.int64)
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60], dtype=np.int64)


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For every id, the first selector whose ids from here on all fit and exist in its block."""
    blocks = -(-len(ids) // BLOCK_IDS)
    # The first selector wide enough for each id; none is for the places behind the last id.
    need = np.full(blocks * BLOCK_IDS, 255, dtype=np.uint8)
    need[:len(ids)] = 1
    most = int(ids.max(initial=0))
    small = ids.astype(np.min_scalar_type(most))  # narrow numbers are compared faster
    for width in WIDTHS[1:15].tolist():
        if most < 1 << width:
            break
        need[:len(ids)] += small >= 1 << width
    # Later selectors take fewer and wider ids, so an id fits all selectors behind its first one.
    need = need.reshape(blocks, BLOCK_IDS)
    fitting = np.zeros_like(need)
    most, held = need, 1
    for choice in range(14, 0, -1):
        count = int(COUNTS[choice])
        starts = BLOCK_IDS + 1 - count
        most = np.maximum(most[:, :starts], most[:, count - held:count - held + starts])
        held = count
        fitting[:, :starts] += most <= choice
    return np.where(fitting, 15 - fitting, 0).ravel()


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for ``ids`` (``uint64``) and the first word of every block."""
    ids = np.asarray(ids, dtype=np.uint64)
    selectors = _selectors(ids)
    steps = np.maximum(COUNTS, 1)
    first = np.zeros(len(selectors), dtype=bool)  # ids that start a word
    at = np.arange(0, len(ids), BLOCK_IDS)
    ends = np.minimum(at + BLOCK_IDS, len(ids))
    while len(at):
        first[at] = True
        at = at + steps[selectors[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    at = np.flatnonzero(first)
    chosen = selectors[at]
    packed = chosen.astype(np.uint64) << np.uint64(60)
    for choice in np.unique(chosen[chosen > 0]).tolist():
        rows = np.flatnonzero(chosen == choice)
        source = at[rows]
        held = ids[source]
        for k in range(1, int(COUNTS[choice])):
            held |= ids[source + k] << np.uint64(k * int(WIDTHS[choice]))
        packed[rows] |= held
    escaped = chosen == 0
    place = np.arange(len(at)) + np.cumsum(escaped) - escaped
    words = np.empty(len(at) + int(escaped.sum()), dtype=np.uint64)
    words[place] = packed
    words[place[escaped] + 1] = ids[at[escaped]]
    return words, place[at % BLOCK_IDS == 0].astype(np.uint64)


def unpack(words: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack`` turned into ``words`` with block ``starts``."""
    chosen = (words >> np.uint64(60)).astype(np.uint8)
    # Only ids of more than 60 bits are escaped, so a raw id never looks like an escape itself.
    escapes = np.flatnonzero(chosen == 0)
    held = COUNTS[chosen]
    held[escapes] = 1
    held[escapes + 1] = 0
    at = np.cumsum(held) - held
    if held.sum() != count or (at[starts.astype(np.int64)] != np.arange(0, count, BLOCK_IDS)).any():
        raise ValueError("packed words do not hold the stated ids")
    ids = np.empty(count, dtype=np.uint64)
    ids[at[escapes]] = words[escapes + 1]
    chosen[escapes + 1] = 0
    for choice in np.unique(chosen[chosen > 0]).tolist():
        rows = np.flatnonzero(chosen == choice)
        width = int(WIDTHS[choice])
        target, held = at[rows], words[rows]
        for k in range(int(COUNTS[choice])):
            ids[target + k] = (held >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return ids


def encode_file(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's bytes for documents in order, each with ``lengths`` of the ``ids``."""
    words, starts = pack(ids)
    counts = np.array([len(doc_ids), len(ids), len(starts), len(words)], dtype="<u8")
    known = np.array([0 if d is None else d for d in doc_ids], dtype="<i8")
    null = np.array([d is None for d in doc_ids], dtype=np.uint8)
    parts = [counts, known, null, np.asarray(lengths, dtype="<u8"), starts.astype("<u8"), words.astype("<u8")]
    return MAGIC + b"".join(p.tobytes() for p in parts)


def decode_file(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, ids per document and all ids of a file; damaged files raise ``ValueError``."""
    if data[:8] != MAGIC:
        raise ValueError("not a token-id file")
    documents, count, blocks, words = (int(n) for n in np.frombuffer(data, "<u8", 4, 8))
    if len(data) != 40 + documents * 17 + 8 * (blocks + words):
        raise ValueError("token-id file is cut short or too long")
    at = 40
    known = np.frombuffer(data, "<i8", documents, at)
    null = np.frombuffer(data, np.uint8, documents, at + 8 * documents)
    lengths = np.frombuffer(data, "<u8", documents, at + 9 * documents).astype(np.int64)
    starts = np.frombuffer(data, "<u8", blocks, at + 17 * documents)
    packed = np.frombuffer(data, "<u8", words, at + 17 * documents + 8 * blocks)
    if int(lengths.sum()) != count:
        raise ValueError("token-id file has other lengths than ids")
    doc_ids = [None if n else int(d) for d, n in zip(known, null, strict=True)]
    return doc_ids, lengths, unpack(packed, starts, count)
