"""Benchmark passages in a corpus, found by item-sized windows.

Every window of a document is compared with benchmark items of as many words, by the exact
weighted similarity of their five-word shingles. A shingle of several items weighs less, so
common question openings prove little; items of equal text count as one. What a window has
besides weighs as much as the item's shingles do on average, so that a changed word counts
the same however many items share a passage.

No window is missed, though few are compared. A window can only reach the wanted similarity
if it holds enough of the item's weight, so it must share one of any shingles that together
weigh more than the rest may lack. Each item is looked up by its rarest shingles of that
weight, and only the windows around a place where one of them occurs are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored

WIDTH = 5
_NO_SPACES = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
BROADCAST_ROWS = 1_000_000  # rows of up to 40 bytes sent to all executors


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits, and single characters of scripts without spaces."""
    apart = F.when(F.regexp_like(text, F.lit(_NO_SPACES)), F.regexp_replace(text, f"({_NO_SPACES})", " $1 ")).otherwise(text)
    return F.filter(F.split(F.lower(apart), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(words: Column, width: int = WIDTH) -> Column:
    """Hashes of all runs of ``width`` words, in order; none for shorter texts."""
    def runs(known: Column) -> Column:
        places = F.when(F.size(known) >= width, F.sequence(F.lit(0), F.size(known) - width)) \
            .otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(*[F.get(known, i + k) for k in range(width)]))
    return _once(words, runs)


def _bounded(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is small enough; otherwise joins deal out both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _lookup_shingles(weights: Column, similarity: float) -> Column:
    """The heaviest of an item's ``(weight, shingle)``: windows without any of them are too different."""
    start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<bigint>").alias("shingles"))
    total = F.aggregate(weights, F.lit(0.0), lambda n, e: n + e["weight"])
    spare = total * (1 - similarity + 1e-6)  # more than similarities are rounded by
    return _once(spare, lambda most: F.aggregate(
        F.reverse(F.array_sort(weights)), start, lambda done, e: F.when(done["sum"] > most, done).otherwise(F.struct(
            (done["sum"] + e["weight"]).alias("sum"), F.concat(done["shingles"], F.array(e["shingle"])).alias("shingles"))),
        lambda done: done["shingles"]))


def _similarity(shingles: Column, weights: Column) -> Column:
    """Shared weight of a window's distinct shingles and an item, as a part of their union's.

    Rounded, as sums of fractions are not exact.
    """
    sum_of = lambda entries: F.aggregate(entries, F.lit(0.0), lambda n, e: n + e["weight"])
    return _once(F.filter(weights, lambda e: F.array_contains(shingles, e["shingle"])), lambda common: F.round(
        sum_of(common) / (sum_of(weights) * (1 + (F.size(shingles) - F.size(common)) / F.size(weights))), 9))


def _short_matches(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Places of items of fewer than ``WIDTH`` words, by their whole word sequence; none without such items."""
    items = stored(items.where(F.size("words") < WIDTH), "short-items")
    sizes = sorted(r[0] for r in items.select(F.size("words")).distinct().collect())
    if not sizes:
        return None
    wanted = items.select("item_ids", F.size("words").alias("n_words"), F.coalesce(*[
        F.get(_shingles(F.col("words"), n), F.lit(0)) for n in reversed(sizes)]).alias("run"))
    placed = lambda known, n: F.transform(_shingles(known, n), lambda run, at: F.struct(
        run.alias("run"), F.lit(n).alias("n_words"), at.alias("at")))
    runs = _once(_words(F.col("text")), lambda known: F.concat(*[placed(known, n) for n in sizes]))
    return (texts.select("id", F.inline(runs)).join(_bounded(wanted), ["run", "n_words"])
            .select("id", F.struct(F.lit(1.0).alias("similarity"), (-F.col("at")).alias("back"), "n_words").alias("best"),
                    F.inline("item_ids")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Items of ``benchmark (item_id, text)`` that documents hold, one row per pair.

    Returns ``<id>, item_id, similarity, first_word, n_words`` for the best window of each pair
    with at least ``similarity``, which is above zero. Windows have as many words as the item,
    or fewer where the document begins or ends within them. Case and punctuation do not count.
    In scripts without spaces, each character is a word. Items of fewer than five words match
    where all their words occur in order, null and empty texts nowhere. Rows with one id count
    as one document.
    """
    items = benchmark.select("item_id", _words(F.coalesce("text", F.lit(""))).alias("words")) \
        .where(F.size("words") > 0).groupBy("words").agg(F.collect_set(F.struct("item_id")).alias("item_ids"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    short = _short_matches(texts, items)
    items = stored(items.where(F.size("words") >= WIDTH)
                   .select("item_ids", F.size("words").alias("size"), F.array_distinct(_shingles(F.col("words")))
                           .alias("shingles")).withColumn("item_no", F.monotonically_increasing_id()), "benchmark-shingles")
    entries = items.select("item_no", F.explode("shingles").alias("shingle"))
    weights = entries.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = entries.join(weights, "shingle").groupBy("item_no").agg(
        F.collect_list(F.struct("weight", "shingle")).alias("weights"))
    items = stored(items.select("item_no", "item_ids", "size").join(weighted, "item_no"), "benchmark-items")

    wanted = _bounded(items.select("item_no", "size", F.explode(_lookup_shingles(F.col("weights"), similarity))
                                   .alias("shingle")))
    found = (texts.select("id", F.posexplode(_shingles(_words(F.col("text")))).alias("at", "shingle"))
             .join(wanted, "shingle")
             .groupBy("id", "item_no", "size").agg(F.collect_set("at").alias("places"))
             .groupBy("id").agg(F.collect_list(F.struct("item_no", "size", "places")).alias("items")))
    found = stored(found, "places")

    # A window from word s on holds the shingles from s to s + size - WIDTH.
    starts = lambda item: F.array_distinct(F.flatten(F.transform(
        item["places"], lambda at: F.sequence(at - item["size"] + WIDTH, at))))
    window = lambda known, item, s: F.struct(
        F.greatest(s, F.lit(0)).alias("first_word"),
        (F.least(s + item["size"], F.size(known) + WIDTH - 1) - F.greatest(s, F.lit(0))).alias("n_words"),
        F.array_distinct(F.slice(known, F.greatest(s, F.lit(0)) + 1, item["size"] - WIDTH + 1 + F.least(s, F.lit(0))))
        .alias("shingles"))
    near = (texts.join(_bounded(found.withColumnRenamed("id", "of")), F.col("id").eqNullSafe(F.col("of")))
            .select("id", F.explode(_once(_shingles(_words(F.col("text"))), lambda known: F.transform(
                "items", lambda item: F.struct(item["item_no"].alias("item_no"), F.transform(
                    starts(item), lambda s: window(known, item, s)).alias("windows"))))).alias("near"))
            .select("id", "near.*"))
    best = F.array_max(F.transform("windows", lambda w: F.struct(
        _similarity(w["shingles"], F.col("weights")).alias("similarity"), (-w["first_word"]).alias("back"), w["n_words"]
        .alias("n_words"))))
    matches = (near.join(_bounded(items), "item_no").select("id", "item_ids", best.alias("best"))
            .where(F.col("best.similarity") >= similarity).select("id", "best", F.inline("item_ids")))
    return ((matches if short is None else matches.union(short))
            .groupBy("id", "item_id").agg(F.max("best").alias("best"))
            .select(F.col("id").alias(id_column), "item_id", "best.similarity",
                    (-F.col("best.back")).alias("first_word"), "best.n_words"))
