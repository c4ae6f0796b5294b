"""Exact similarity join of texts on word shingles, through parity sketches.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles
reaches a threshold (0.8 by default). No link between different texts is lost:

1. **Sketch.** A set's shingles are dealt over blocks by the leading bits of their hashes,
   and each block holds the exclusive-or of its shingles. One shingle more or less changes
   one block, so the number of differing blocks never exceeds the symmetric difference,
   and that is at most a quarter of either set for a similarity of 0.8.
2. **Pigeonhole join.** Block counts depend on the size band; a set near a band's upper
   edge is also sketched for the next band. Two linked sets agree in all but ``n / 4`` of
   their filled blocks, so each needs to send only that many blocks and some spare ones,
   best-filled blocks first. Linked sets share more than the spare number of sent blocks.
   So blocks seen once, and sets with too few shared blocks, drop out, and of the rest
   each set keeps only its rarest blocks. This is what removes texts that merely have a
   line or passage in common.
3. **Verify.** Blocks propose pairs with their most central member first, the one whose
   blocks occur most often: in a large group of near copies it is the one closest to all
   others. The exact links join most groups.
4. **Rest.** Only pairs of different components are still open. Sets that may have one send
   all their blocks. Linked sets share most of these, so a set with many changes of its own
   has no block left to be paired by, and members of a large group are not all compared.

A small bit sketch bounds the difference of a pair from below before the exact intersection
is computed.

Texts with equal shingle sets are one member throughout, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.storage import stored
from sluice.llm.words import mix, shingle_hashes

BITS = 2048                   # of the small sketch that pre-checks a pair
BROADCAST_IDS = 4_000_000     # rows of candidate ids (at most 64 MB) sent to all executors
_WORDS = BITS // 64
_SMALL = 64                   # sets below this size get one block per shingle
_SENT = pa.schema([("set_id", pa.int64()), ("bits", pa.int32()), ("shared", pa.int32()), ("keys", pa.list_(pa.int64()))])


def _band_bits(size: int) -> list[int]:
    """Bits of the block number for a set's size band, and for the next one near its edge."""
    if size < _SMALL * 0.8:
        return [20]
    if size < _SMALL:
        return [20, 8]
    band = 8
    while size >= 1 << band:
        band += 2
    return [band, band + 2] if size >= 0.8 * (1 << band) else [band]


def _blocks(shingles: np.ndarray, bits: int, send: int) -> np.ndarray:
    """The ``send`` best-filled blocks of a sorted set, as one 64-bit key each.

    A key leads with four bits that are smaller the more shingles the block holds.
    """
    block = shingles >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    filled = np.diff(np.append(starts, len(shingles)))
    parity = np.bitwise_xor.reduceat(mix(shingles + np.uint64(bits)), starts)
    keys = (parity >> np.uint64(4)) | ((15 - np.minimum(filled, 15)).astype(np.uint64) << np.uint64(60))
    keys.sort()
    return keys[:send]


def _limits(size: int, percent: int) -> tuple[int, int]:
    """Most shingles by which a linked set can differ, and the spare blocks to send."""
    return size * (100 - percent) // percent, size // 10


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.bitwise_xor.reduce(mix(shingles ^ np.uint64(0x5555555555555555)), keepdims=True)
                   + shingles.sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def _parity_bits(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((shingles & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch_batches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # sets that this task has already sent: copies add nothing
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sizes, ids, bands = [], [], []
                for found in shingle_hashes(part.column(1)):
                    shingles = np.unique(found)
                    size = len(shingles)
                    set_id = _set_id(shingles) if size else None
                    sizes.append(size)
                    ids.append(set_id)
                    rows = []
                    if size and set_id not in sent:
                        sent.add(set_id)
                        differ, spare = _limits(size, percent)
                        # The other set may be smaller and so have sent fewer spare blocks.
                        shared = _limits(-(-size * percent // 100), percent)[1]
                        for bits in _band_bits(size):
                            keys = _blocks(shingles, bits, differ + 1 + spare)
                            rows.append({"bits": bits, "shared": shared, "keys": keys.view(np.int64)})
                    bands.append(rows)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                    pa.array(bands, pa.list_(pa.struct([
                        ("bits", pa.int32()), ("shared", pa.int32()), ("keys", pa.list_(pa.int64()))])))],
                    ["id", "n_shingles", "set_id", "bands"])
    return run


def _all_block_batches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(start, 500)
                for set_id, found in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    shingles = found.values.to_numpy().view(np.uint64)
                    differ = _limits(len(shingles), percent)[0]
                    for bits in _band_bits(len(shingles)):
                        keys = _blocks(shingles, bits, len(shingles))
                        rows.append({"set_id": set_id, "bits": bits, "shared": max(0, len(keys) - differ - 1),
                                     "keys": keys.view(np.int64)})
                yield pa.RecordBatch.from_pylist(rows, _SENT)
    return run


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            sets = [np.unique(s) for s in shingle_hashes(batch.column(0).slice(start, 500))]
            sets = [s for s in sets if len(s)]
            yield pa.RecordBatch.from_arrays([
                pa.array([_set_id(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_parity_bits(s) for s in sets], pa.list_(pa.int64())),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set_id", "size", "parity", "shingles"])


def _may_link(percent: int) -> Column:
    """Whether sizes and bit sketches of members ``a`` and ``b`` leave a link possible."""
    differing = reduce(lambda x, y: x + y, [
        F.bit_count(F.col(f"a.p{i}").bitwiseXOR(F.col(f"b.p{i}"))) for i in range(_WORDS)])
    total = F.col("a.size") + F.col("b.size")
    return ((F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent)
            & (differing * (100 + percent) <= total * (100 - percent)))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose exact similarity reaches the threshold."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("s"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("t"))
    common = F.size(F.array_intersect("s", "t"))
    union = F.size("s") + F.size("t") - common
    return (pairs.join(left, "a").join(right, "b")
            .where(common * 100 >= union * percent).select("a", "b"))


def _sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, stored, and sent to all executors by the next join unless there are too many."""
    ids = stored(ids, "candidates")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _rarest_shared(sent: DataFrame) -> DataFrame:
    """The blocks that suffice to find all links: ``set_id, key``, and ``weight``, how often all those of the set occur.

    ``sent`` has rows ``set_id, bits, shared, keys``: linked sets have more than ``shared`` keys in common.
    """
    # Blocks that at least two different sets sent, and how often.
    of_key = Window.partitionBy("key")
    shared_keys = (
        sent.select("set_id", "bits", "shared", F.explode("keys").alias("key"))
        .select("*", F.min("set_id").over(of_key).alias("low"), F.max("set_id").over(of_key).alias("high"),
                F.count("*").over(of_key).alias("seen"))
        .where("low <> high").select("set_id", "bits", "shared", "key", "seen").distinct())
    # Linked sets share more than `shared` of these; the rarest ones suffice to find them.
    of_set = Window.partitionBy("set_id", "bits")
    return (shared_keys.select("*", F.row_number().over(of_set.orderBy("seen", "key")).alias("place"),
                               F.count("*").over(of_set).alias("found"), F.sum("seen").over(of_set).alias("weight"))
            .where("place <= found - shared").select("set_id", "key", "weight"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``id, n_shingles, class_id, component_id``.

    ``component_id`` is the smallest id reachable over links of at least ``percent`` / 100
    similarity (70 to 100). ``class_id`` names the component; it is null for a text without
    words (null, empty or blank), which is linked with nothing and is its own component.
    A text of one to four words has its whole word sequence as its only shingle. Repeated
    rows and repeated ids are kept, one output row each. A row with a null id takes part,
    and gives its component an id only if no other row has one. Other columns are ignored.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be from 70 to 100")
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketched = stored(docs.mapInArrow(
        _sketch_batches(percent),
        f"id {id_type}, n_shingles long, set_id long, "
        "bands array<struct<bits:int,shared:int,keys:array<long>>>"), "sketches")

    kept = stored(_rarest_shared(sketched.select("set_id", F.inline("bands"))), "blocks")

    # The sets that are left, read from one text each.
    firsts = (kept.select("set_id").distinct()
              .join(sketched.select("set_id", "id"), "set_id")
              .groupBy("set_id").agg(F.min("id").alias("first_id")))
    firsts = _sent_if_few(firsts.select("first_id").distinct())
    sets = (docs.join(firsts, docs["id"].eqNullSafe(firsts["first_id"]), "left_semi").select("text")
            .mapInArrow(_set_batches, "set_id long, size long, parity array<long>, shingles array<long>")
            .dropDuplicates(["set_id"]))
    sets = stored(sets, "sets")

    # First the pairs of each block's most central and lowest member with all others.
    ends = (kept.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"),
                                    F.max_by("set_id", "weight").alias("central")).where("low <> high"))
    spokes = kept.join(ends, "key")
    pairs = (spokes.select(F.least("low", "set_id").alias("a"), F.greatest("low", "set_id").alias("b"))
             .union(spokes.select(F.least("central", "set_id"), F.greatest("central", "set_id")))
             .where("a <> b").distinct())
    info = sets.select("set_id", F.struct("size", *[F.col("parity")[i].alias(f"p{i}")
                                                    for i in range(_WORDS)]).alias("info"))
    likely = (pairs.join(info.toDF("a_id", "ia"), F.col("a") == F.col("a_id"))
              .join(info.toDF("b_id", "ib"), F.col("b") == F.col("b_id"))
              .select(F.col("a").alias("x"), F.col("b").alias("y"), F.col("ia").alias("a"), F.col("ib").alias("b"))
              .where(_may_link(percent)).select(F.col("x").alias("a"), F.col("y").alias("b")))
    links = stored(_links(likely, sets, percent), "links")
    roots = connected_components(links)

    # Then every pair that shares a block and is not yet in one component.
    rooted = lambda rows: (rows.join(roots.toDF("set_id", "root"), "set_id", "left")
                           .withColumn("root", F.coalesce("root", "set_id")))
    mixed = lambda rows: (rows.groupBy("key").agg(F.min("root").alias("r0"), F.max("root").alias("r1"))
                          .where("r0 <> r1").select("key"))
    placed = stored(rooted(kept.select("set_id", "key")), "members")
    unsettled = _sent_if_few(placed.join(mixed(placed), "key", "left_semi").select("set_id").distinct())
    sent = (sets.select("set_id", "shingles").join(unsettled, "set_id", "left_semi")
            .mapInArrow(_all_block_batches(percent), "set_id long, bits int, shared int, keys array<long>"))
    placed = stored(rooted(_rarest_shared(sent).select("set_id", "key")), "members")
    open_rows = placed.join(mixed(placed), "key", "left_semi").join(sets.select(
        "set_id", "size", *[F.col("parity")[i].alias(f"p{i}") for i in range(_WORDS)]), "set_id")
    rest = (open_rows.alias("a").join(
        open_rows.alias("b"),
        (F.col("a.key") == F.col("b.key")) & (F.col("a.set_id") < F.col("b.set_id"))
        & (F.col("a.root") != F.col("b.root")) & _may_link(percent))
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())
    more = stored(_links(rest, sets, percent), "links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    rows = (sketched.select("id", "n_shingles", "set_id")
            .join(roots.toDF("set_id", "root"), "set_id", "left")
            .select("id", "n_shingles", F.coalesce("root", "set_id").alias("class_id")))
    smallest = rows.where("class_id is not null").groupBy("class_id").agg(F.min("id").alias("smallest"))
    return (rows.join(smallest, "class_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", "class_id",
                    F.when(F.col("class_id").isNull(), F.col("id")).otherwise(F.col("smallest"))
                    .alias("component_id")))
