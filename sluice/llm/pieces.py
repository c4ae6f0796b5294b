"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

A forward Viterbi pass gives the best score from a text's start to every position. It is
an exact heuristic for a backward A* search, which so meets complete segmentations in
order of their score. No piece of a supported vocabulary mixes letters with other
characters or goes on after a word's end, so the search runs once per distinct word, and the best segmentations of a whole text are the best
combinations of those of its words.

Encoding loses nothing: characters that no piece covers, and the space mark itself, become
byte pieces, and decoding gives back the exact text.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluice.llm.word_store import WordStore

SPACE = "▁"
_KEPT_WORDS = 100_000  # about 20 MB
_GROUP_CHARS = 200_000  # of texts that are segmented and handed on together
_BYTE_COST = 20.0  # of each byte of a character that no piece covers


class Pieces:
    """The pieces of a model file with a log-probability each.

    Unigram models state them. Merge models only rank their pieces; these get the
    probability that Zipf's law gives to their rank.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.bytes: dict[int, int] = {}
        self.text: list[bytes] = [b""] * self.size
        known = []
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece, 16) if piece.startswith("0x") else int(piece[1:-1], 16)] = i
                self.text[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                known.append((piece, i, model.get_score(i)))
                self.text[i] = piece.replace(SPACE, " ").encode()
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no piece for every byte")
        ranked = all(score == int(score) for _, _, score in known)
        spread = math.log(math.log(self.size) + 1)
        self.score = {piece: (i, -math.log(2 - score) - spread if ranked else score) for piece, i, score in known}
        if not all(_WORD.fullmatch(piece) for piece in self.score):
            raise ValueError("the vocabulary has pieces that reach over word ends")
        self.longest = max(map(len, self.score))
        # Beginnings of pieces map to None, so a search can stop where no piece goes on.
        self.table = {piece[:end]: None for piece in self.score for end in range(1, len(piece))} | self.score
        # The same tree as arrays: branches are (node, next character), in order.
        node = {start: i for i, start in enumerate(["", *self.table])}
        branches = np.array([node[start[:-1]] << 21 | ord(start[-1]) for start in self.table], dtype=np.int64)
        order = np.argsort(branches)
        self.branches, self.reached = branches[order], order + 1
        ends = [(0, -math.inf), *(found or (0, -math.inf) for found in self.table.values())]
        self.ids, self.gains = np.array([i for i, _ in ends]), np.array([gain for _, gain in ends])


# Letters, or other characters, each with the spaces before them; line breaks stand alone.
_WORD = regex.compile(rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^\p{{L}}\p{{M}}{SPACE}\n]+|{SPACE}+|\n")
_LITERAL = "\n\n"  # stands for the space mark itself where a text holds one; never a word


def _forward(word: str, pieces: Pieces) -> list[float]:
    """Viterbi pass over one word: the best score from its start to every position."""
    best = [0.0] + [-math.inf] * len(word)
    for start in range(len(word)):
        so_far = best[start]
        for stop in range(start + 1, len(word) + 1):
            found = pieces.table.get(word[start:stop], 0)
            if found:
                best[stop] = max(best[stop], so_far + found[1])
            elif found == 0:
                break
        if word[start] not in pieces.score:
            best[start + 1] = max(best[start + 1], so_far - _BYTE_COST * len(word[start].encode()))
    return best


def _steps(chars: np.ndarray, word: np.ndarray, last: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    """Every piece in the given words: its first character, length, score and id.

    All characters follow the tree of pieces at once. One without a piece of its own gets a step
    with its code point, as a negative number, for id.
    """
    found = []
    at, node = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64)
    for size in range(1, pieces.longest + 1):
        inside = at + size <= last[word[at]]
        at, node = at[inside], node[inside]
        key = node << 21 | chars[at + size - 1]
        place = np.minimum(np.searchsorted(pieces.branches, key), len(pieces.branches) - 1)
        hit = pieces.branches[place] == key
        node = np.where(hit, pieces.reached[place], 0)
        whole = pieces.gains[node] > -math.inf
        found.append((at[whole], np.full(whole.sum(), size), pieces.gains[node[whole]], pieces.ids[node[whole]]))
        if size == 1:
            bare = at[~whole]
            code = chars[bare]
            n_bytes = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
            found.append((bare, np.ones(len(bare), dtype=np.int64), -_BYTE_COST * n_bytes, -1 - code))
        at, node = at[hit], node[hit]
    return [np.concatenate(column) for column in zip(*found, strict=True)]


def segment_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best segmentation of each word: all ids in a row, how many each word has, and two
    numbers a word, its score and what the second best loses.

    The Viterbi pass runs over all words at once, one position after the other.
    """
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    last = np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    begin, size, gain, piece = _steps(chars, word, last, pieces)
    # Steps by the position they lead to, then by where they start.
    stop = begin + size - (last - sizes)[word[begin]]
    group = stop * (pieces.longest + 1) - size
    order = np.argsort(group, kind="stable")
    size, gain, piece, group = size[order], gain[order], piece[order], group[order]
    source = (begin + word[begin])[order]  # a word has one position more than characters
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]

    ends = last + np.arange(len(words))
    best = np.full(len(chars) + len(words), -math.inf)
    best[ends - sizes] = 0.0
    second = np.full(len(best), -math.inf)
    back, chosen = np.full(len(best), -1), np.zeros(len(best), dtype=np.int64)
    for low, high in itertools.pairwise(cuts):
        start, more = source[low:high], gain[low:high]
        to = start + size[low]
        total, old = best[start] + more, best[to]
        better = total > old
        second[to] = np.maximum(second[to], np.where(better, np.maximum(old, second[start] + more), total))
        best[to] = np.where(better, total, old)
        back[to] = np.where(better, start, back[to])
        chosen[to] = np.where(better, piece[low:high], chosen[to])

    used, at = np.zeros(len(best), dtype=bool), ends
    while len(at):
        at = at[back[at] >= 0]
        used[at] = True
        at = back[at]
    flat, counts = chosen[used], np.diff(np.cumsum(used)[ends], prepend=0)
    bare = np.flatnonzero(flat < 0)
    if len(bare):
        # A character without a piece becomes one id per byte.
        spelled = [[pieces.bytes[b] for b in chr(-1 - step).encode()] for step in flat[bare].tolist()]
        sizes = np.ones(len(flat), dtype=np.int64)
        sizes[bare] = [len(ids) for ids in spelled]
        counts = np.add.reduceat(sizes, np.cumsum(counts) - counts)
        flat = np.repeat(flat, sizes)
        flat[flat < 0] = list(itertools.chain.from_iterable(spelled))
    return flat, counts, np.stack([best[ends], best[ends] - second[ends]])


def _piece(text: str, pieces: Pieces) -> tuple[float, tuple[int, ...]] | None:
    """Score and ids of one step over ``text``: a piece, or the bytes of a character without one."""
    found = pieces.score.get(text)
    if found:
        return found[1], (found[0],)
    if len(text) > 1:
        return None
    data = text.encode()
    return -_BYTE_COST * len(data), tuple([pieces.bytes[b] for b in data])


def best_segmentations(word: str, pieces: Pieces, count: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``count`` best piece sequences of ``word`` with their scores, best first."""
    forward = _forward(word, pieces)
    done: list[tuple[float, tuple[int, ...]]] = []
    heap = [(-forward[-1], len(word), (), 0.0)]
    while heap and len(done) < count:
        total, at, ids, behind = heapq.heappop(heap)
        if not at:
            done.append((-total, ids))
            continue
        for start in range(max(0, at - pieces.longest), at):
            step = _piece(word[start:at], pieces)
            if step:
                gain = step[0] + behind
                heapq.heappush(heap, (-(forward[start] + gain), start, step[1] + ids, gain))
    return done


def _combinations(choices: list[tuple[float, int, int]], count: int) -> list[tuple[float, list[int]]]:
    """The ``count`` cheapest non-empty sets of ``choices (loss, place, rank)``, one per place."""
    done: list[tuple[float, list[int]]] = []
    heap = [(choices[0][0], [0])] if choices else []
    while heap and len(done) < count:
        loss, chosen = heapq.heappop(heap)
        if len({choices[i][1] for i in chosen}) == len(chosen):
            done.append((loss, chosen))
        last = chosen[-1]
        if last + 1 < len(choices):
            step = choices[last + 1][0]
            heapq.heappush(heap, (loss + step, [*chosen, last + 1]))
            heapq.heappush(heap, (loss + step - choices[last][0], [*chosen[:-1], last + 1]))
    return done


class Segmenter:
    """Segments texts, remembering the best segmentation of the words it met."""

    def __init__(self, path: str, count: int) -> None:
        self.pieces, self.count = _pieces(path), count
        self.known = WordStore(_KEPT_WORDS, numbers=2)

    def _learn(self, words: list[str]) -> None:
        if _LITERAL in words:
            words.remove(_LITERAL)
            data = SPACE.encode()
            self.known.add([_LITERAL], np.array([self.pieces.bytes[b] for b in data]), np.array([len(data)]),
                           np.array([[-_BYTE_COST * len(data)], [math.inf]]))
        if words:
            self.known.add(words, *segment_words(words, self.pieces))

    def _next_ways(self, word: str, place: int) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentations but the one remembered, each with what it loses to that."""
        if word == _LITERAL:
            return []
        own = tuple(self.known.tokens(np.array([place]))[0].tolist())
        ways = best_segmentations(word, self.pieces, self.count)
        return [(float(self.known.numbers[0, place]) - score, ids) for score, ids in ways if ids != own][:self.count - 1]

    def __call__(self, texts: list[str]) -> pa.StructArray:
        """Per text the best ids, their score, and the next best segmentations as changes to them."""
        self.known.trim()
        words, ends = [], [0]
        for text in texts:
            for i, part in enumerate(text.split(SPACE) if text else []):
                words += [_LITERAL] * bool(i) + _WORD.findall(SPACE * (not i) + part.replace(" ", SPACE))
            ends.append(len(words))
        self._learn(sorted(set(words).difference(self.known.place)))
        at = self.known.find(words)
        ids, stops = self.known.tokens(at)
        stops = np.concatenate(([0], stops))
        scores, losses = self.known.numbers[:, at]
        totals = [float(scores[low:high].sum()) for low, high in itertools.pairwise(ends)]
        others = [self._others(words[low:high], at[low:high], losses[low:high], stops[low:high + 1] - stops[low], total)
                  for (low, high), total in zip(itertools.pairwise(ends), totals, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(stops[ends], pa.int32()), pa.array(ids)), pa.array(totals, pa.float64()),
             pa.array(others, _CHANGES)], ["ids", "score", "others"])

    def _others(self, words: list[str], at: np.ndarray, losses: np.ndarray, places: np.ndarray, total: float) -> list[dict]:
        """The next best segmentations of a text. They change only the words that lose least."""
        few = min(self.count - 1, len(at))
        if not few:
            return []
        nearest = {int(w): self._next_ways(words[w], int(at[w])) for w in np.argpartition(losses, few - 1)[:few]}
        choices = sorted((loss, w, rank) for w, ways in nearest.items() for rank, (loss, _) in enumerate(ways))
        others = []
        for loss, chosen in _combinations(choices, self.count - 1):
            changes = [{"place": int(places[w]), "replaced": int(places[w + 1] - places[w]), "ids": list(nearest[w][rank][1])}
                       for _, w, rank in sorted((choices[i] for i in chosen), key=lambda c: c[1])]
            others.append({"score": total - loss, "changes": changes})
        return others


@functools.cache
def _pieces(path: str) -> Pieces:
    return Pieces(path)


_CHANGES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([
    ("place", pa.int32()), ("replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
SEGMENTED = ("struct<ids:array<int>,score:double,others:array<struct<score:double,"
             "changes:array<struct<place:int,replaced:int,ids:array<int>>>>>,exact:boolean>")


def _decoded(column: pa.ListArray, pieces: Pieces) -> pa.StringArray:
    """The text that each list of ids stands for, without the space added before it."""
    low, high = column.offsets[0].as_py(), column.offsets[-1].as_py()
    joined = pa.array(pieces.text, pa.large_binary()).take(column.values[low:high])
    _, places, data = joined.buffers()
    places = np.frombuffer(places, np.int64)[joined.offset:]
    stops = places[column.offsets.to_numpy() - low].tolist() if len(joined) else [0] * (len(column) + 1)
    data = memoryview(data or b"")
    return pa.array([str(data[start + 1:stop], "utf-8") if known else None for start, stop, known in zip(
        stops, stops[1:], column.is_valid().to_pylist(), strict=False)], pa.string())


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``_GROUP_CHARS``."""
    some, held = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        held += len(some[-1])
        if held >= _GROUP_CHARS:
            yield some
            some, held = [], 0
    if some:
        yield some


def segment(model_file: str, count: int = 3):
    """A column function: text to its ``count`` best segmentations.

    ``ids`` and ``score`` are the best one. ``others`` holds the next ones by falling score,
    each as changes: at ``place`` of the best ids, ``replaced`` ids give way to other ``ids``.
    ``exact`` tells whether decoding the best ids gives the text back; it is found out in the same
    task, so that ids need no second way to Python. Null and empty texts have no ids and no others.
    """
    @F.arrow_udf(SEGMENTED)
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = Segmenter(model_file, count)  # lives as long as its task

        def checked(texts: list[str]) -> pa.StructArray:
            ids, score, others = run(texts).flatten()
            exact = pc.equal(_decoded(ids, run.pieces), pa.array(texts, pa.string()))
            return pa.StructArray.from_arrays([ids, score, others, exact], ["ids", "score", "others", "exact"])

        for texts in columns:
            yield from map(checked, _groups(texts))  # ids take twice the memory of their texts
            pa.default_memory_pool().release_unused()  # workers live on, beside those of other stages
    return encode


def join_pieces(model_file: str):
    """A column function: piece ids back to the text they came from; null ids to null."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        parts = [_decoded(column[low:low + 500], _pieces(model_file)) for low in range(0, len(column), 500)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])
    return decode
