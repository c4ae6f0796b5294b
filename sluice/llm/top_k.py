"""Exact top-k inner products by a three-phase uniform threshold.

A score is the sum of partial scores over the two halves of the vectors' components. As in
the threshold algorithm for distributed lists:

1. every block of vectors gathers, per query, the best entries of its list of first halves
   and completes their scores; the k-th best complete score over all blocks is a safe cutoff;
2. the cutoff travels with the queries to all blocks. What the first half lacks to the cutoff,
   the second must add, and it adds no more than the product of both vectors' lengths there.
   Only entries that can still reach the cutoff are collected;
3. the scores of those entries are completed exactly, and the k best per query remain.

Queries and vectors are both cut into blocks of bounded size that meet by an equi-join on
block numbers, so no side is broadcast and no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored

BLOCK_ROWS = 4096
_CHUNK = 256  # queries scored at a time within a block
_PAIRS = 100_000  # scores completed at a time


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null unless all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    rows = np.repeat(np.arange(len(column)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[rows, places] = column.flatten().to_numpy()
    return out


def _products(left: np.ndarray, right: np.ndarray, r: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of the row pairs ``r, c`` only; of all pairs, if most are wanted anyway."""
    if len(r) * 16 > len(left) * len(right):
        return (left @ right.T)[r, c]
    parts = [np.einsum("ij,ij->i", left[r[i:i + _PAIRS]], right[c[i:i + _PAIRS]]) for i in range(0, len(r), _PAIRS)]
    return np.concatenate([np.empty(0, left.dtype), *parts])


def _block_scores(k: int):
    """Best entries per query of one block of vectors, above the query's cutoff if it has one."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        kinds = pa.schema([("query", pa.int64()), ("item", pa.int64()), ("item_id", pa.int64()),
                           ("score", pa.int64())])
        if not queries.num_rows or not vectors.num_rows:
            return kinds.empty_table()
        q, v = queries["query_vector"].combine_chunks(), vectors["item_vector"].combine_chunks()
        width = max(int(np.diff(c.offsets.to_numpy()).max()) for c in (q, v))
        left, right = _matrix(q, width), _matrix(v, width)
        # Sums below 2**53 are exact as doubles; larger ones need whole-number arithmetic.
        if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width >= 2.0**53:
            left, right = left.astype(np.int64), right.astype(np.int64)
        query_rows, item_rows = queries["query"].to_numpy(), vectors["item"].to_numpy()
        item_ids = vectors["item_id"].to_numpy()
        cutoffs = queries["cutoff"].to_numpy(zero_copy_only=False).astype(float)
        half = -(-width // 2)
        rest = np.linalg.norm(left[:, half:].astype(float), axis=1), np.linalg.norm(right[:, half:].astype(float), axis=1)
        parts_out = []
        for start in range(0, len(left), _CHUNK):
            some = slice(start, start + _CHUNK)
            first_half = left[some, :half] @ right[:, :half].T
            cutoff = cutoffs[some, None]
            if np.isnan(cutoff).any():  # first phase
                wanted = np.zeros(first_half.shape, dtype=bool)
                most = min(k + 1, first_half.shape[1])  # the query's own row may be among them
                np.put_along_axis(wanted, np.argpartition(-first_half, most - 1, axis=1)[:, :most], True, axis=1)
            else:
                # The other half adds at most the product of its lengths, here with room for rounding.
                added = rest[0][some, None] * rest[1][None, :] * (1 + 1e-9) + np.abs(first_half) * 1e-12 + 1e-6
                wanted = first_half + added >= cutoff
            wanted &= query_rows[some, None] != item_rows[None, :]
            r, c = np.nonzero(wanted)
            score = first_half[r, c] + _products(left[some, half:], right[:, half:], r, c)
            reached = score >= np.nan_to_num(cutoff[r, 0], nan=-np.inf)
            r, c, score = r[reached], c[reached], score[reached].astype(np.int64)
            order = np.lexsort((item_ids[c], -score, r))
            r, c, score = r[order], c[order], score[order]
            first = np.searchsorted(r, r)
            best = np.arange(len(r)) - first < k
            parts_out.append(pa.table([query_rows[some][r[best]], item_rows[c[best]], item_ids[c[best]],
                                       score[best]], schema=kinds))
        return pa.concat_tables(parts_out)
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best other rows for every query row: ``query_id, rank, <id>, score``.

    Components count as ``floor(scale * x)``; scores are whole and exact to 64 bits. Ties go
    to the smaller id. Rows whose vector is null or holds a null or non-finite component take
    no part, nor do rows without an id. Shorter vectors count as if filled up with zeros. A
    query with fewer than ``k`` other rows gets them all. Repeated rows are rows of their own:
    each is a candidate for the others, and each repeated query row has its own results.
    """
    rows = (vectors.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"),
                    whole_numbers(F.col(vector_column), scale).alias("vector"),
                    is_query.alias("is_query"))
            .where("vector is not null").withColumn("row", F.monotonically_increasing_id()))
    rows = stored(rows, "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("is_query")).first()
    item_blocks = max(1, -(-total // BLOCK_ROWS))
    query_blocks = max(1, -(-asking // BLOCK_ROWS))
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    items = rows.select(F.col("row").alias("item"), F.col("id").alias("item_id"), F.col("vector").alias("item_vector"),
                        block(item_blocks).alias("in_item_block"), every(query_blocks).alias("for_query_block"))
    queries = rows.where("is_query").select(F.col("row").alias("query"), F.col("vector").alias("query_vector"),
                                            block(query_blocks).alias("query_block"))

    def scored(asked: DataFrame) -> DataFrame:
        spread = asked.select("*", every(item_blocks).alias("item_block"))
        return (spread.groupBy("query_block", "item_block")
                .cogroup(items.groupBy("for_query_block", "in_item_block"))
                .applyInArrow(_block_scores(k), "query long, item long, item_id long, score long"))

    # k complete scores per query exist by now, so the k-th best overall cannot be lower.
    gathered = scored(queries.withColumn("cutoff", F.lit(None).cast("double")))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"))
    kth = (gathered.select("query", "score", F.row_number().over(by_score).alias("place"))
           .where(F.col("place") <= k).where(F.col("place") == k)
           .select("query", F.col("score").cast("double").alias("cutoff")))
    cut = queries.join(kth, "query", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    found = scored(stored(cut, "cutoffs"))

    ids = rows.select("row", "id")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "item_id", "item")
    return (found.select("*", F.row_number().over(best).alias("rank")).where(F.col("rank") <= k)
            .join(ids.toDF("query", "query_id"), "query")
            .select("query_id", "rank", F.col("item_id").alias(id_column), "score"))
