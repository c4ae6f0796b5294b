"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a key's hash to shards. It starts with one shard, and
only a shard over the byte limit is split on one more bit, so small shards keep few bits and
crowded ones get more. Sizes are summed once per fine cell of the hash space; all splits are
then found on the cells. What still exceeds the limit in one cell is mostly a single key with
very many rows; such a cell is split on by a hash of the rows themselves, so a shard over the
limit can only be one single row.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import shared_folder, stored

_FINER = 4  # bits by which cells are finer than shards of the limit's size


def _depths(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """For every cell, the fewest leading bits whose shard fits: ``path, cell, depth``."""
    levels = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    prefix = F.call_function("shiftright", F.col("cell"), (F.lit(bits) - F.col("depth")).cast("int"))
    sizes = (levels.groupBy("path", "depth", prefix.alias("prefix"))
             .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
             .where((F.col("bytes") <= limit) | (F.col("rows") == 1)))
    return (levels.select("path", "cell", "depth", prefix.alias("prefix"))
            .join(sizes.select("path", "depth", "prefix"), ["path", "depth", "prefix"])
            .groupBy("path", "cell").agg(F.min("depth").alias("depth")))


def assign_shards(docs: DataFrame, limit: int, keys: list[str], size: Column,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``shard`` (its bits as text, ``""`` for a single shard) and ``n_bytes``.

    The sum of ``size`` in a shard is at most ``limit`` bytes, unless it is one larger row.
    Rows with equal ``keys`` share a shard as far as they fit; nulls are a key like others, and
    a null size counts 0. ``docs`` is read twice and only rows of crowded keys are stored between. ``keep`` names the columns to return besides (all, unless given);
    columns named ``shard`` or ``n_bytes`` are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("shard", "n_bytes")]
    rows = docs.select(
        F.struct(*keep).alias("kept"), F.xxhash64(*keys, *[F.col(k).isNull() for k in keys]).alias("hash"),
        F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"), F.lit("").alias("path"))
    sizes = stored(rows.drop("kept"), "sizes")
    result = None
    turn = 0
    while True:
        largest = sizes.groupBy("path").agg(F.sum("n_bytes").alias("bytes")).agg(F.max("bytes")).first()[0] or 0
        bits = max(ceil(log2(max(largest / limit, 1))), 0) + _FINER
        code = F.col("hash") if turn == 0 else F.xxhash64("row", F.lit(turn))
        cell = F.shiftrightunsigned(code, 64 - bits).alias("cell")
        cells = stored(sizes.groupBy("path", cell).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows")),
                       "cells")
        depths = stored(cells.select("path", "cell").join(_depths(cells, bits, limit), ["path", "cell"], "left"), "depths")
        code_text = F.lpad(F.bin("cell"), bits, "0")
        placed = rows.select("*", cell).join(depths, ["path", "cell"]).withColumn(
            "shard", F.concat("path", F.substr(code_text, F.lit(1), F.coalesce("depth", F.lit(bits)))))
        fitting = placed.where("depth is not null").select("kept.*", "shard", "n_bytes")
        result = fitting if result is None else result.union(fitting)
        if depths.where("depth is null").isEmpty():
            return result
        # Rows are numbered as they are written, so that each keeps its number.
        rows = sizes = stored(placed.where("depth is null").select(
            "kept", "n_bytes", F.col("shard").alias("path"), F.monotonically_increasing_id().alias("row")), "crowded")
        turn += 1


def write_shards(docs: DataFrame, limit: int, keys: list[str], size: Column) -> DataFrame:
    """Write ``docs`` as one file per shard of ``assign_shards``, and return them read back.

    The files lie in a new shared folder, one folder per shard; ``inputFiles()`` lists them. A
    shard fits in one task, so tasks hold no more than they write at a time. ``shard`` is the
    letter ``s`` and the shard's bits.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "shards")
    placed = assign_shards(docs, limit, keys, size).drop("n_bytes").withColumn("shard", F.concat(F.lit("s"), "shard"))
    placed.repartition("shard").write.partitionBy("shard").parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)
