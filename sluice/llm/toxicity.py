"""Toxic passages by maximum-scoring segments over word log-odds.

Every word scores the log-odds that it comes from a toxic text, with a Dirichlet prior and
less one standard error, so that rare words say little. Words are known by their first
bytes at several lengths, and the strongest of these counts; word forms never seen still
score by their beginning. In scripts without spaces, every character begins a word. Less a constant, scores of ordinary text drift down, and toxic
passages are the segments of highest sum. In ordinary texts the highest sum follows an
extreme-value distribution that grows with the logarithm of the length; this turns a sum
into the number of such passages expected by chance, and that into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.words import word_hashes

FIT_TEXTS = 40_000            # labelled texts at most (in the mean) that a model is fitted on
PREFIXES = (4, 5, 6, 8, 12, 1 << 20)  # bytes of a word's beginning; the last takes in the whole word
SLOT_BITS = 18                # hashed table size per length
DRIFT = 0.7                   # taken off every word's score
_SLOTS = len(PREFIXES) << SLOT_BITS
FOUND = "struct<score:double,expected:double,passages:array<struct<first:int,last:int,sum:double>>>"


def _word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of every word at every length, and where each text's words start."""
    hashes, bounds = word_hashes(texts, PREFIXES, runs=True)
    slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return slots + (np.arange(len(PREFIXES)) << SLOT_BITS)[:, None], bounds


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slot, in how many texts of each half and label it occurs."""
    counts = np.zeros((4, _SLOTS), dtype=np.int64)
    for batch in batches:
        groups = batch.column(1).to_numpy() * 2 + batch.column(2).to_numpy()
        for start in range(0, batch.num_rows, 500):
            slots, bounds = _word_slots(batch.column(0).slice(start, 500))
            for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                counts[groups[start + i], np.unique(slots[:, low:high])] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], ["slot", "a0", "a1", "b0", "b1"])


def _log_odds(toxic: np.ndarray, other: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log-odds per slot, shrunk by one standard error; the prior is one text at the base rate."""
    if not texts.all():
        return np.zeros(len(toxic), dtype=np.float32)
    rate = texts[1] / texts.sum()
    odds = np.log((toxic + rate) / (other + 1 - rate) * texts[0] / texts[1])
    error = np.sqrt(1 / (toxic + 1) + 1 / (other + 1))
    odds = np.sign(odds) * np.maximum(np.abs(odds) - error, 0)
    odds[toxic + other == 0] = 0
    return odds.astype(np.float32)


def _highest_sums(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[float, int, np.ndarray]]:
    """Per text, the sum of its best segment, its number of words and the words' scores."""
    slots, bounds = _word_slots(texts)
    scores = weights[slots].max(axis=0).astype(float) - DRIFT if slots.size else np.empty(0)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        sums = np.concatenate(([0.0], np.cumsum(scores[low:high])))
        yield float((sums - np.minimum.accumulate(sums)).max()), int(high - low), scores[low:high]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, sum)`` in one pass, in linear time.

    No segment can be extended or shortened to a higher sum, and none overlap.
    """
    # Runs of one sign act as single scores, as no best segment ends within one.
    positive = scores > 0
    starts = np.flatnonzero(np.concatenate(([True], positive[1:] != positive[:-1]))) if len(scores) else []
    stops = np.append(starts[1:], len(scores)) if len(scores) else []
    found: list[tuple[int, int, float, float, int]] = []  # first, stop, sum before, sum after, lower neighbour
    total = 0.0
    for start, stop in zip(starts, stops, strict=True):
        before = total
        total += float(scores[start:stop].sum())
        if total <= before:
            continue
        first, low = int(start), before
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            first, low = found[at][0], found[at][2]
            del found[at:]
            at = at - 1
        found.append((first, int(stop), low, total, at))
    return [(first, stop - 1, after - before) for first, stop, before, after, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the chance distribution of highest sums, and the final probability.

    ``expected = share * words * exp(-decay * sum)`` passages arise by chance, and the
    probability is logistic in the logarithm of that.
    """

    weights: np.ndarray
    decay: float
    share: float
    offset: float
    slope: float

    def expected(self, total: float, words: int) -> float:
        return float(self.share * max(words, 1) * np.exp(-self.decay * total))

    def probability(self, total: float, words: int) -> float:
        signal = self.decay * total - np.log(self.share * max(words, 1))
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * signal, -40, 40))))

    def passages(self, significance: float = 0.01) -> Callable:
        """A column function: text to ``score``, ``expected`` and all significant passages.

        A passage is given by its first and last word, counted from 0.
        """
        model = self

        @F.arrow_udf(FOUND)
        def find(texts: pa.Array) -> pa.Array:
            rows = []
            for start in range(0, len(texts), 500):
                for total, words, scores in _highest_sums(texts.slice(start, 500), model.weights):
                    expected = model.expected(total, words)
                    found = []
                    if total > 0 and expected <= significance:
                        found = [{"first": a, "last": b, "sum": s} for a, b, s in maximal_segments(scores)
                                 if model.expected(s, words) <= significance]
                    rows.append({"score": model.probability(total, words), "expected": expected, "passages": found})
            return pa.array(rows, pa.struct([
                ("score", pa.float64()), ("expected", pa.float64()), ("passages", pa.list_(pa.struct([
                    ("first", pa.int32()), ("last", pa.int32()), ("sum", pa.float64())])))]))
        return find


def _calibrate(totals: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float, float]:
    """Fit the extreme-value distribution to ordinary texts, then a logistic curve to all."""
    ordinary = totals[toxic == 0] if (toxic == 0).any() else np.zeros(1)
    # Quantiles of the Gumbel distribution at one half and nine tenths.
    spread = max(float(np.quantile(ordinary, 0.9) - np.quantile(ordinary, 0.5)), 0.5)
    decay = (np.log(-np.log(0.5)) - np.log(-np.log(0.9))) / spread
    length = np.log(np.maximum(words[toxic == 0], 1)).mean() if (toxic == 0).any() else 0.0
    share = float(np.exp(decay * np.median(ordinary) + np.log(-np.log(0.5)) - length))
    if len(set(toxic.tolist())) < 2:
        return decay, share, -5.0, 1.0
    signal = decay * totals - np.log(share * np.maximum(words, 1))
    x = np.column_stack([np.ones(len(signal)), signal])
    curve = np.array([np.log(toxic.mean() / (1 - toxic.mean())), 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (toxic - p) - 1e-3 * curve
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return decay, share, float(curve[0]), float(max(curve[1], 1e-3))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = FIT_TEXTS) -> ToxicityModel:
    """Fit a model to ``labels (doc_id, toxic)`` and the texts of ``docs (doc_id, text)``.

    Of more than ``most`` labelled rows, a share is chosen by a hash of the id so that about
    ``most`` remain. Weights are counted in two halves, and the probability is calibrated on
    each half with the other's weights. Labels without an id or a value are left out. Without
    both kinds of labels every text scores close to 0. Only tables of fixed size and one row
    of numbers per fitted text come to the driver.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("long")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", half.alias("half"), (F.col("toxic") > 0).cast("long").alias("toxic")), "labelled")
    texts = np.zeros((2, 2))
    for row in sample.groupBy("half", "toxic").count().collect():
        texts[row["half"], row["toxic"]] = row["count"]
    slots = (sample.mapInArrow(_count_batches, "slot long, a0 long, a1 long, b0 long, b1 long")
             .groupBy("slot").agg(*[F.sum(c).alias(c) for c in ("a0", "a1", "b0", "b1")]).toArrow())
    counts = np.zeros((2, 2, _SLOTS))
    for i, name in enumerate(("a0", "a1", "b0", "b1")):
        counts[i // 2, i % 2, slots["slot"].to_numpy()] = slots[name].to_numpy()
    halves = [_log_odds(counts[h, 1], counts[h, 0], texts[h]) for h in (0, 1)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h in (0, 1):
                part = batch.filter(pa.array(batch.column(1).to_numpy() == h))
                rows = [(t, n) for start in range(0, part.num_rows, 500)
                        for t, n, _ in _highest_sums(part.column(0).slice(start, 500), halves[1 - h])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], pa.int64()),
                     part.column(2)], ["total", "words", "toxic"])

    scored = sample.mapInArrow(score, "total double, words long, toxic long").toArrow()
    curve = _calibrate(*(scored[c].to_numpy() for c in ("total", "words", "toxic")))
    return ToxicityModel(_log_odds(*counts.sum(axis=0)[::-1], texts.sum(axis=0)), *curve)
