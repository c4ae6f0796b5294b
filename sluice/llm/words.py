"""Vectorised hashing of words and word shingles over Arrow text columns.

Words are maximal runs of bytes other than space and ``\\x09``-``\\x0D``; ``A``-``Z`` are
lower-cased first. Every word gets a 64-bit hash, and a text's shingles are all runs of
``width`` consecutive words. Everything works on the column's UTF-8 buffer in slices of a
few megabytes, so no Python string is made and memory stays flat for long texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_PIECE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15  # odd, so powers can be inverted modulo 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


@functools.cache
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value per byte (upper case as lower case) and which bytes separate words."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    gaps = np.zeros(256, dtype=bool)
    gaps[[9, 10, 11, 12, 13, 32]] = True
    values[gaps] = 0
    return values, gaps


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@functools.cache
def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its ``len + 1`` offsets; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def _pieces(gap: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Slices of about ``size`` bytes that end at a word gap (or at the end)."""
    start = 0
    while start < len(gap):
        end = min(start + size, len(gap))
        while end < len(gap) and not gap[end]:
            ahead = np.flatnonzero(gap[end:end + size])
            end = end + int(ahead[0]) if len(ahead) else min(end + size, len(gap))
        yield start, end
        start = end


def _unspaced(raw: np.ndarray) -> np.ndarray:
    """First bytes of characters of scripts that put no spaces between words (and of some others)."""
    return (raw == 0xE0) | (raw >= 0xE3) & (raw <= 0xE9)


def word_hashes(column: pa.Array, prefixes: tuple[int, ...] = (), runs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column, and where each text's words start.

    The second array has ``len(column) + 1`` entries: text ``i`` owns the words from
    entry ``i`` up to entry ``i + 1``. With ``prefixes``, the first array has a row of
    hashes per length in bytes, each of the words' beginnings of at most that length. With ``runs``,
    every character of a script without spaces starts a word of its own that reaches up to the next
    space, so its beginnings are short runs of characters.
    """
    raw, ends = text_buffer(column)
    values, gaps = _byte_values()
    hashes, starts_all = [], []
    cuts = np.zeros(len(raw) + 1, dtype=bool)
    cuts[ends] = True  # a text's first byte always starts a word
    gap = gaps[raw]
    for low, high in _pieces(gap | cuts[:-1], _PIECE_BYTES):
        here = ~gap[low:high]
        before = np.empty_like(here)
        before[0] = False
        before[1:] = here[:-1]
        first = here & (~before | cuts[low:high])
        spaced = np.flatnonzero(first)
        if not len(spaced):
            continue
        starts = np.flatnonzero(first | _unspaced(raw[low:high])) if runs else spaced
        count = 1 << max(int(high - low).bit_length(), _PIECE_BYTES.bit_length())
        powers, inverses = _power_tables(count)
        sums = np.empty(high - low + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(values[raw[low:high]] * powers[:high - low], out=sums[1:])
        # Gaps add nothing, so a word's sum reaches up to the next word's start.
        stops = np.append(spaced[1:], high - low)
        if runs:
            stops = stops[np.searchsorted(spaced, starts, side="right") - 1]
        ends_of = [np.minimum(starts + length, stops) for length in prefixes] or [stops]
        hashes.append(mix((np.array([sums[e] for e in ends_of]) - sums[starts]) * inverses[starts]))
        starts_all.append(starts + low)
    if not hashes:
        return np.empty((len(prefixes), 0) if prefixes else 0, np.uint64), np.zeros(len(column) + 1, np.int64)
    found = np.concatenate(hashes, axis=1)
    return found if prefixes else found[0], np.searchsorted(np.concatenate(starts_all), ends)


def shingle_hashes(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the hashes of its runs of ``width`` words, in order and with repeats.

    A text of fewer words has its whole sequence as its one shingle; one without words
    has none.
    """
    words, bounds = word_hashes(column)
    factors = mix(np.arange(1000, 1000 + width, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        total += words[k:k + len(total)] * factors[k]
    total = mix(total)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= width:
            yield total[low:high - width + 1]
        elif high > low:
            short = words[low:high] * factors[:high - low]
            yield mix(short.sum(keepdims=True) + np.uint64(high - low))
        else:
            yield words[:0]
