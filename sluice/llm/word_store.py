"""Helpers of the tokenizers: the ids of words met before, and the characters that stand for bytes."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def joined_ids(ids: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` at ``places`` in a row, and where each of them ends there.

    Run ``i`` reaches from ``ends[i]`` up to ``ends[i + 1]``.
    """
    sizes = ends[places + 1] - ends[places]
    stops = np.cumsum(sizes)
    shift = ends[places] - (stops - sizes)
    return ids[np.arange(stops[-1] if len(stops) else 0) + np.repeat(shift, sizes)], stops


class WordStore:
    """Remembers ids, and numbers such as a score, of up to about ``limit`` words.

    When it is full, words that were not met again since they came in are forgotten first, so the
    frequent words of a corpus stay.
    """

    def __init__(self, limit: int, numbers: int = 0) -> None:
        self.limit = limit
        self.place: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)
        self.numbers = np.empty((numbers, 0))
        self.seen = np.empty(0, np.int64)

    def add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray, numbers: np.ndarray | None = None) -> None:
        """Add new words with all their ids in a row."""
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.seen = np.concatenate([self.seen, np.zeros(len(words), np.int64)])
        if numbers is not None:
            self.numbers = np.concatenate([self.numbers, numbers], axis=1)

    def find(self, words: list[str], times: np.ndarray | None = None) -> np.ndarray:
        """The places of words, each met once or as many ``times`` as stated; unknown ones have -1."""
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        self.seen += np.bincount(places + 1, weights=times, minlength=len(self.seen) + 1)[1:].astype(np.int64)
        return places

    def tokens(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places`` in a row, and where each word's ids end."""
        return joined_ids(self.ids, self.ends, places)

    def trim(self) -> None:
        """Forget rare words if there are more than ``limit``."""
        if len(self.place) <= self.limit:
            return
        least = 2
        while (self.seen >= least).sum() > self.limit * 3 // 4:
            least *= 2
        kept = np.flatnonzero(self.seen >= least)
        words = list(self.place)
        ids, ends = self.tokens(kept)
        numbers = self.numbers[:, kept] if len(self.numbers) else None
        self.__init__(self.limit, len(self.numbers))
        self.add([words[i] for i in kept.tolist()], ids, np.diff(ends, prepend=0), numbers)


class PieceStore:
    """Remembers the ids of up to about ``limit`` pieces of text, each in some 50 bytes.

    The pieces stay in one Arrow array, and are looked up together with the pieces of many texts. Like a
    ``WordStore``, a full one forgets rare pieces first.
    """

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self.pieces = pa.array([], pa.binary())
        self.ids = pa.array([], pa.large_binary())  # four bytes an id
        self.seen = np.empty(0, np.int64)

    def find(self, pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The places of pieces among all distinct ones, and those: first the known ones, then new ones."""
        found = pa.chunked_array([self.pieces, pieces]).dictionary_encode().chunks[-1]
        return found.indices, found.dictionary

    def add(self, pieces: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember all distinct pieces that ``find`` gave, with all ids of the new ones in a row."""
        ends = np.append(0, 4 * np.cumsum(sizes, dtype=np.int64))
        self.ids = pa.concat_arrays([self.ids, pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(np.int32))])])
        self.seen = np.append(self.seen, np.zeros(len(sizes), np.int64))
        self.pieces = pieces

    def tokens(self, places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces met at ``places`` in a row, and where each piece's ids start and end."""
        self.seen += np.bincount(places.to_numpy(), minlength=len(self.seen))
        _, ends, ids = self.ids.take(places).buffers()
        ends = np.frombuffer(ends, np.int64)[:len(places) + 1] // 4
        return np.frombuffer(ids, np.int32)[:ends[-1]], ends

    def trim(self) -> None:
        """Forget rare pieces if there are more than ``limit``."""
        if len(self.pieces) <= self.limit:
            return
        least = 2
        while (self.seen >= least).sum() > self.limit * 3 // 4:
            least *= 2
        kept = np.flatnonzero(self.seen >= least)
        self.pieces, self.ids, self.seen = self.pieces.take(pa.array(kept)), self.ids.take(pa.array(kept)), self.seen[kept]
