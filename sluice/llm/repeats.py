"""Find and remove passages that occur more than once in a corpus, byte by byte.

A byte goes when some string of ``length`` bytes that covers it also starts anywhere else. To sort
every suffix of the corpus would cost far more than to sort those that matter:

1. **Anchors.** In each window of ``length`` bytes, the 64-byte string with the least hash is its
   anchor. Equal windows have equal anchors at the same place, so a repeated window shows as a
   repeated anchor, and neighbouring windows share theirs. Anchors that occur once drop out.
2. **Runs.** Each task sorts the suffixes that start at its anchors. A suffix is cut off after
   ``length`` bytes; the text before the anchor, read backwards, follows it, since a window may start
   before its anchor. Sorted runs are front-coded: of each string, only what differs from the one
   before it is sent, with the length of the common prefix.
3. **Merge.** Runs meet by anchor and are combined by a loser tree. Strings are compared by their
   known common prefixes with the last string sent, and byte by byte only beyond these.
4. **Extents.** Neighbours in the merged order give all pairs of places that agree: going from long
   common prefixes to short ones, groups of suffixes are joined, and within a group each place finds
   the others that agree furthest backwards. Where both directions make up ``length`` bytes, all of
   it is a repeat.

Copies in one run are sent once, so a passage with any number of copies adds at most one string per run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.words import mix, text_buffer

ANCHOR = 64                  # bytes
FILTER_BITS = 1 << 27        # of the filter of repeated anchors (16 MB); more anchors only make it coarser
_RUN_STRINGS = 50_000        # sorted together
_PART_STRINGS = 40_000       # merged together, about
_PIECE = 1 << 21             # bytes hashed together
_END = 0xFF                  # stands beyond either end of a text; never part of UTF-8


def _hashes(raw: np.ndarray) -> np.ndarray:
    """The hash of the ``ANCHOR`` bytes from each place on, built up by doubling."""
    out = mix(np.arange(1, 257, dtype=np.uint64))[raw]
    width = 1
    while width < ANCHOR:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
        out = out[:-width] * factor + out[width:]
        width *= 2
    return mix(out)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, from least values up to and from block ends."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(padded, axis=1).ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def find_anchors(raw: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the anchors of all windows that lie within one text each."""
    last = -1
    for low in range(0, len(raw) - length + 1, _PIECE):
        high = min(low + _PIECE, len(raw) - length + 1)  # of the windows' starts
        texts = slice(np.searchsorted(ends, low, "right") - 1, np.searchsorted(ends, high, "left") + 1)
        edges = np.zeros(high - low + 1, dtype=np.int64)
        starts, stops = ends[texts][:-1], ends[texts][1:] - length + 1
        long = stops > starts
        np.add.at(edges, np.clip(starts[long] - low, 0, high - low), 1)
        np.add.at(edges, np.clip(stops[long] - low, 0, high - low), -1)
        whole = np.cumsum(edges[:-1]) > 0
        if not whole.any():
            continue
        hashes = _hashes(raw[low:high + length - 1])
        # Of equal hashes the first counts, so the place fills the low bits.
        keyed = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (_sliding_least(keyed, length - ANCHOR + 1)[whole] & np.uint64((1 << 24) - 1)).astype(np.int64)
        chosen = chosen[np.diff(chosen, prepend=-1) != 0]
        chosen = chosen[chosen + low > last]
        if len(chosen):
            last = int(chosen[-1]) + low
            yield chosen + low, hashes[chosen]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about 8 MB of text."""
    for batch in batches:
        _, ends = text_buffer(batch.column("text"))
        cuts = np.flatnonzero(np.diff(ends[1:] >> 23)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(low, high - low)


def _anchor_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            for _, hashes in find_anchors(*text_buffer(part.column("text")), length):
                anchors, copies = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(copies)],
                                                 ["anchor", "copies"])
    return run


def _contexts(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Per anchor the text from it on, then the text before it backwards, each to a fixed width."""
    before = length - ANCHOR
    padded = np.concatenate([np.full(before, _END, np.uint8), raw, np.full(length, _END, np.uint8)])
    found = sliding_window_view(padded, before + length)[at]
    place = np.arange(-before, length)
    found[(place < (starts - at)[:, None]) | (place >= (stops - at)[:, None])] = _END
    return np.concatenate([found[:, before:], found[:, before - 1::-1] if before else found[:, :0]], axis=1)


def _merged_spans(texts: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unions of overlapping spans per text; the texts lie behind one another, as do their spans."""
    order = np.argsort(starts, kind="stable")
    texts, starts, stops = texts[order], starts[order], np.maximum.accumulate(stops[order])
    first = np.ones(len(starts), dtype=bool)
    first[1:] = (starts[1:] > stops[:-1]) | (texts[1:] != texts[:-1])
    return texts[first], starts[first], stops[np.append(np.flatnonzero(first)[1:] - 1, len(stops) - 1)]


_RUN_SCHEMA = "part int, common binary, tails binary, key1 binary, key2 binary, place binary"


def _run_batches(length: int, known, parts: int):
    """Front-coded sorted runs, one row per run and part.

    A string that occurs once in its run comes with its text's key and its place there. If it occurs
    more often, each place is a repeat as far as the string reaches; these go as spans, in rows without
    strings, and the string goes without a place.
    """
    def sent(part: int, *arrays: np.ndarray | None) -> dict:
        names = ("common", "tails", "key1", "key2", "place")
        return {"part": part} | {n: None if a is None else a.tobytes() for n, a in zip(names, arrays, strict=True)}

    def sorted_run(raw, ends, keys, at, hashes) -> Iterator[dict]:
        text = np.searchsorted(ends, at, side="right") - 1
        strings = _contexts(raw, ends[text], ends[text + 1], at, length)
        part = (hashes >> np.uint64(8)) % np.uint64(parts)
        order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel(), kind="stable")
        order = order[np.argsort(part[order], kind="stable")]
        strings, at, text, part = strings[order], at[order], text[order], part[order].astype(np.int64)
        differ = strings[1:] != strings[:-1]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
        first = np.append(True, (common < strings.shape[1]) | (part[1:] != part[:-1]))
        common = np.append(0, common)
        common[np.flatnonzero(np.diff(part, prepend=-1))] = 0
        group = np.cumsum(first) - 1
        copied = np.bincount(group)[group] > 1
        if copied.any():
            # All of the string around each of its copies, within the text.
            start = np.maximum(at[copied] - (length - ANCHOR), ends[text[copied]])
            stop = np.minimum(at[copied] + length, ends[text[copied] + 1])
            texts, start, stop = _merged_spans(text[copied], start, stop)
            yield sent(int(texts[0]) % parts, None, stop - ends[texts], keys[0][texts], keys[1][texts], start - ends[texts])
        place = np.where(copied, -1, at - ends[text])[first]
        strings, common, text, part = strings[first], common[first], text[first], part[first]
        cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        new = np.arange(strings.shape[1]) >= common[:, None]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            yield sent(int(part[low]), common[low:high].astype(np.uint16), strings[low:high][new[low:high]],
                       keys[0][text[low:high]], keys[1][text[low:high]], place[low:high])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), *[(n, pa.binary()) for n in ("common", "tails", "key1", "key2", "place")]])
        for some in _slices(batches):
            raw, ends = text_buffer(some.column("text"))
            keys = some.column("key1").to_numpy(), some.column("key2").to_numpy()
            found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
            for at, hashes in find_anchors(raw, ends, length):
                slot = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                again = (known.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                found.append((at[again], hashes[again]))
            at, hashes = [np.concatenate(column) for column in zip(*found, strict=True)]
            for low in range(0, len(at), _RUN_STRINGS):
                high = low + _RUN_STRINGS
                yield pa.RecordBatch.from_pylist(list(sorted_run(raw, ends, keys, at[low:high], hashes[low:high])), schema)
    return run


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """How far two strings of equal length agree, if they do for ``known`` bytes."""
    while known < len(a):
        x, y = a[known:known + 32], b[known:known + 32]
        if x != y:
            return known + len(x) - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        known += 32
    return len(a)


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs of ``(common prefix with the one before, string)`` by a loser tree.

    Yields the same with the number of the run. All strings have the same length.
    """
    heads: list[bytes | None] = [None] * len(runs)
    common = [0] * len(runs)  # of each head with the last string sent, or with who beat it since

    def advance(i: int) -> None:
        common[i], heads[i] = next(runs[i], (-1, None))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser. The one that agrees longer with the last string sent comes first."""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        if heads[a] is None:
            return a, b
        known = common_prefix(heads[a], heads[b], common[a])
        if known < len(heads[a]) and heads[b][known] < heads[a][known]:
            a, b = b, a
        common[b] = known
        return a, b

    losers = [-1] * len(runs)
    winner = -1
    for i in range(len(runs)):
        advance(i)
        winner, node = i, (i + len(runs)) // 2
        while node:
            if losers[node] < 0:
                losers[node] = winner
                break
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    while runs and heads[winner] is not None:
        yield common[winner], heads[winner], winner
        advance(winner)
        node = (winner + len(runs)) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _strings(common: np.ndarray, tails: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run."""
    string, at = b"", 0
    for known in common.tolist():
        string = string[:known] + tails[at:at + width - known]
        at += width - known
        yield known, string


def _agreements(strings: list[bytes], common: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """Places ``(string, before, after)`` that agree with another one over ``length`` bytes or more.

    ``strings`` are sorted and different, and ``common`` holds each one's common prefix with the one
    before it. They include, for every string and every extent backwards, the furthest one forwards.
    """
    parent = list(range(len(strings)))
    backwards = [[(string[length:], i)] for i, string in enumerate(strings)]

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in sorted(range(1, len(strings)), key=common.__getitem__, reverse=True):
        small, large = sorted((root(i - 1), root(i)), key=lambda r: len(backwards[r]))
        parent[small] = large
        group, after = backwards[large], min(common[i], length)
        for entry in backwards[small]:
            place = bisect_left(group, entry)
            for text, other in group[max(place - 1, 0):place + 1]:
                before = common_prefix(entry[0], text, 0)
                if before + after >= length:
                    yield entry[1], before, after
                    yield other, before, after
            group.insert(place, entry)
        backwards[small] = []


def _merge_part(length: int):
    width = 2 * length - ANCHOR

    def run(table: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        runs, owners = [], []
        for row in table.to_pylist():
            keys = [np.frombuffer(row[name], np.int64) for name in ("key1", "key2", "place")]
            if row["common"] is None:
                found.append(np.stack([*keys, np.frombuffer(row["tails"], np.int64)]))
            else:
                runs.append(_strings(np.frombuffer(row["common"], np.uint16), row["tails"], width))
                owners.append(zip(*[key.tolist() for key in keys], strict=True))
        spans: list[tuple[int, int, int, int]] = []

        def resolve(strings: list[bytes], common: list[int], places: list[list]) -> None:
            reach = [(len(s[length:].rstrip(b"\xff")), len(s[:length].rstrip(b"\xff"))) for s in strings]
            whole = [len(p) > 1 for p in places]
            extents = [{(before, after)} if w else set() for w, (before, after) in zip(whole, reach, strict=True)]
            for i, before, after in _agreements(strings, common, length):
                before, after = min(before, reach[i][0]), min(after, reach[i][1])
                if not whole[i] and before + after >= length:
                    extents[i].add((before, after))
            for own, extent in zip(places, extents, strict=True):
                spans.extend((a, b, place - before, place + after)
                             for a, b, place in own if place >= 0 for before, after in extent)

        strings, common, places = [], [], []
        for known, string, i in merge_runs(runs):
            if known == width:
                places[-1].append(next(owners[i]))
                continue
            if known < ANCHOR and strings:
                if len(strings) > 1 or len(places[0]) > 1:
                    resolve(strings, common, places)
                strings, common, places = [], [], []
            strings.append(string)
            common.append(known)
            places.append([next(owners[i])])
        if strings:
            resolve(strings, common, places)
        if spans:
            found.append(np.array(spans, dtype=np.int64).T)
        columns = np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)
        return pa.table(dict(zip(("key1", "key2", "start", "stop"), map(pa.array, columns), strict=True)))
    return run


def _union(column: pa.Array) -> pa.Array:
    """Sorted spans of each row, with overlapping and touching ones joined."""
    out = []
    for row in column:
        joined: list[dict] = []
        for span in sorted(row.as_py() or [], key=lambda s: s["start"]):
            if joined and span["start"] <= joined[-1]["stop"]:
                joined[-1]["stop"] = max(joined[-1]["stop"], span["stop"])
            else:
                joined.append(span)
        out.append(joined)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 200) -> DataFrame:
    """Remove from every text each byte that a repeated string of ``length`` bytes covers.

    Texts are UTF-8 bytes, null ones empty; a string may repeat in the same text or in another, and
    overlaps count. Returns the id column, ``n_bytes``, the removed ``spans (start, stop)`` in bytes and
    the ``kept`` bytes, one row per row of ``docs``. Repeated rows are texts of their own, so all of them
    is removed if they are long enough. Other columns are ignored.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(id_column, text).alias("key1"),
                       F.xxhash64(text, F.lit(1), id_column).alias("key2"))
    anchors = (docs.select("text").mapInArrow(_anchor_batches(length), "anchor long, copies long")
               .groupBy("anchor").agg(F.sum("copies").alias("copies")).where("copies > 1")
               .withColumn("slot", F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1))))
    # At most 4096 rows of 4 kB reach the driver.
    segments = anchors.groupBy(F.shiftright("slot", 15).alias("segment")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767))).alias("bits"), F.sum("copies").alias("copies")).collect()
    known = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for segment in segments:
        known[segment["segment"] * 4096:(segment["segment"] + 1) * 4096] = np.frombuffer(segment["bits"], np.uint8)
    parts = 1 + sum(segment["copies"] for segment in segments) // _PART_STRINGS
    spans = (docs.select("text", "key1", "key2")
             .mapInArrow(_run_batches(length, spark.sparkContext.broadcast(known), parts), _RUN_SCHEMA)
             .groupBy("part").applyInArrow(_merge_part(length), "key1 long, key2 long, start long, stop long"))
    spans = stored(spans.groupBy("key1", "key2").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
                   .select("key1", "key2", F.arrow_udf(_union, "array<struct<start:long,stop:long>>")("spans")
                           .alias("spans")), "repeats")

    data = F.col("text").cast("binary")
    size = F.octet_length("text").cast("long")
    # What is kept lies between the end of each span and the start of the next.
    between = F.arrays_zip(F.concat(F.array(F.lit(0).cast("long")), F.col("spans.stop")).alias("low"),
                           F.concat(F.col("spans.start"), F.array(size)).alias("high"))
    kept = F.unhex(F.array_join(F.transform(between, lambda b: F.hex(F.substring(
        data, (b["low"] + 1).cast("int"), (b["high"] - b["low"]).cast("int")))), ""))
    return docs.join(spans, ["key1", "key2"], "left").select(
        F.col("id").alias(id_column), size.alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<struct<start:long,stop:long>>")).alias("spans"),
        F.when(F.col("spans").isNull(), data).otherwise(kept).alias("kept"))
