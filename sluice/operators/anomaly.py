"""Rolling interquartile-range anomaly scores over count windows.

Each series is numbered along its order (skew-safe running count), then cut into
blocks of ``block_rows`` consecutive numbers. The ``size - 1`` rows before a block are
copied into it as context, so a trailing frame of ``size`` rows is exact inside every
block and a long series spreads over many tasks instead of one. Quartiles of the
trailing frames are computed per block from the sliding-window matrix with numpy; plain trailing lists stay JVM window
functions.

Quartiles use the ``p * (n + 1)`` position rule with linear interpolation, clamped to
the ends; for a full buffer of 100 that is ``Q1 = x25 + 0.25 (x26 - x25)`` and
``Q3 = x75 + 0.75 (x76 - x75)``. Spark's ``percentile`` uses another rule and is not
used here.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import int_chunk
from sluice.operators.running import running_aggregates

_BLOCK = "_blk"
_CTX = "_ctx"


def number_rows(df: DataFrame, keys: list[str], order: str, out: str = "_rank",
                chunk_rows: int = 1_000_000) -> DataFrame:
    """1-based consecutive number of each row within its keys along ``order``."""
    return running_aggregates(df, keys, [order], int_chunk(F.col(order), chunk_rows),
                              position=out)


def _spread_blocks(df: DataFrame, rank: str, size: int, block_rows: int) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` ranks; the last ``size - 1`` rows of a
    block are also copied into the next block, flagged as context."""
    if block_rows < size:
        raise ValueError("block_rows must be at least the frame size")
    r0 = F.col(rank) - 1
    block = F.floor(r0 / block_rows).cast("bigint")
    boundary = (r0 % block_rows) >= (block_rows - (size - 1))
    copies = F.when(boundary & F.lit(size > 1),
                    F.array(F.struct(block.alias("b"), F.lit(False).alias("c")),
                            F.struct((block + 1).alias("b"), F.lit(True).alias("c"))))
    copies = copies.otherwise(F.array(F.struct(block.alias("b"), F.lit(False).alias("c"))))
    return (df.withColumn("_copy", F.explode(copies))
            .withColumn(_BLOCK, F.col("_copy.b")).withColumn(_CTX, F.col("_copy.c"))
            .drop("_copy"))


def trailing_frame(df: DataFrame, keys: list[str], rank: str, size: int,
                   aggs: dict[str, Column], block_rows: int = 100_000) -> DataFrame:
    """Evaluate window aggregates over the ``size`` rows ending at each row.

    ``rank`` must number the rows of each key 1, 2, 3, ... Rows are grouped into blocks
    of ``block_rows`` ranks; the last ``size - 1`` rows of a block also go to the next
    one as context and are dropped after the window.
    """
    spread = _spread_blocks(df, rank, size, block_rows)
    w = (Window.partitionBy(*keys, _BLOCK).orderBy(rank)
         .rowsBetween(-(size - 1), Window.currentRow))
    out = spread
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.over(w))
    return out.filter(~F.col(_CTX)).drop(_BLOCK, _CTX)


def _np_quantile(srt: np.ndarray, n: int, p: float) -> np.ndarray:
    pos = p * (n + 1)
    lo = math.floor(pos)
    frac = pos - lo
    at = lambda i: srt[:, i].astype(np.float64)
    if lo < 1:
        return at(0)
    if lo >= n:
        return at(n - 1)
    return at(lo - 1) + frac * (at(lo) - at(lo - 1))


def window_quartiles(windows: np.ndarray, n: int, rows: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Q1 and Q3 of each row of a ``(rows, n)`` window matrix.

    ``rows`` windows are copied and sorted at a time: numpy sorts short rows with vector
    instructions, several times as fast as it places single order statistics.
    """
    q1, q3 = np.empty(len(windows)), np.empty(len(windows))
    for i in range(0, len(windows), rows):
        srt = np.sort(windows[i:i + rows], axis=1)
        q1[i:i + rows], q3[i:i + rows] = _np_quantile(srt, n, 0.25), _np_quantile(srt, n, 0.75)
    return q1, q3


def _quartile_block(rank: str, value: str, size: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(rank, kind="stable").reset_index(drop=True)
        raw = pdf[value].to_numpy(dtype=np.float64)
        valid = ~np.isnan(raw)
        v = raw[valid]
        q1v = np.full(len(v), np.nan)
        q3v = np.full(len(v), np.nan)
        if len(v) >= size:
            q1v[size - 1:], q3v[size - 1:] = window_quartiles(sliding_window_view(v, size), size)
        q1 = np.full(len(raw), np.nan)
        q3 = np.full(len(raw), np.nan)
        q1[valid] = q1v
        q3[valid] = q3v
        pdf["q1"] = q1
        pdf["q3"] = q3
        keep = ~pdf[_CTX].to_numpy(dtype=bool)
        return pdf.loc[keep].drop(columns=[_BLOCK, _CTX])
    return fn


def trailing_quartiles(df: DataFrame, keys: list[str], rank: str, value: str, size: int = 100,
                       block_rows: int = 50_000) -> DataFrame:
    """Add ``q1`` and ``q3`` of the ``size`` values ending at each row (null until a key
    has ``size`` values). ``rank`` numbers each key's valued rows 1, 2, 3, ...; rows
    without a value may ride along with the rank of the valued row before them (0 for
    none) and take no slot.

    Each group handed to pandas is one block of one key, at most ``block_rows`` rows
    plus ``size - 1`` context rows; inside it the quartiles of all windows come from one
    vectorised sort of the sliding-window matrix.
    """
    # pandas times end in 2262, so times travel as whole microseconds.
    times = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    no_time = F.lit(-(1 << 63)).cast("bigint")
    df = df.withColumns({c: F.coalesce(F.unix_micros(F.col(c)), no_time) for c in times})
    spread = _spread_blocks(df.withColumn(value, F.col(value).cast("double")), rank, size,
                            block_rows)
    schema = T.StructType([f for f in spread.schema.fields if f.name not in (_BLOCK, _CTX)]
                          + [T.StructField("q1", T.DoubleType()), T.StructField("q3", T.DoubleType())])
    out = spread.groupBy(*keys, _BLOCK).applyInPandas(_quartile_block(rank, value, size), schema)
    out = out.withColumns({c: F.when(F.col(c) != no_time, F.timestamp_micros(F.col(c))) for c in times})
    # pandas carries missing quartiles as NaN; they mean "buffer not full".
    return (out.withColumn("q1", F.when(~F.isnan("q1"), F.col("q1")))
            .withColumn("q3", F.when(~F.isnan("q3"), F.col("q3"))))


def rolling_quartiles(readings: DataFrame, keys: list[str], order: str, value: str,
                      size: int = 100, block_rows: int = 50_000) -> DataFrame:
    """Q1, Q3 and IQR of the last ``size`` values of each key, the current one included.

    Rows without a value pass through with null quartiles and take no slot. Until a
    key has ``size`` values the three columns are null. Quartiles are doubles.
    """
    valued = F.col(value).isNotNull() & ~F.isnan(F.col(value))
    ranked = running_aggregates(readings.withColumn("_qv", F.col(value).cast("double"))
                                .withColumn("_one", valued.cast("bigint")),
                                keys, [order], int_chunk(F.col(order), 1_000_000),
                                sums={"_rank": "_one"}, position=None)
    framed = trailing_quartiles(ranked.drop("_one"), keys, "_rank", "_qv", size, block_rows)
    return (framed.withColumn("q1", F.when(valued, F.col("q1")))
            .withColumn("q3", F.when(valued, F.col("q3")))
            .withColumn("iqr", F.col("q3") - F.col("q1")).drop("_rank", "_qv"))


def iqr_score(value: Column, iqr: Column, mild: float = 1.5, extreme: float = 3.0) -> Column:
    """0.0 below ``mild * IQR``, 0.5 below ``extreme * IQR``, else 1.0.

    The raw value is compared with multiples of the IQR, so low values score 0.
    """
    v = value.cast("double")
    return (F.when(iqr.isNull() | v.isNull(), F.lit(None).cast("double"))
            .when(v < F.lit(mild) * iqr, F.lit(0.0))
            .when(v < F.lit(extreme) * iqr, F.lit(0.5))
            .otherwise(F.lit(1.0)))


def tukey_score(value: Column, q1: Column, q3: Column, iqr: Column,
                mild: float = 1.5, extreme: float = 3.0) -> Column:
    """Tukey fences around the quartiles, so low outliers count too."""
    v = value.cast("double")
    return (F.when(q1.isNull() | v.isNull(), F.lit(None).cast("double"))
            .when((v < q1 - F.lit(extreme) * iqr) | (v > q3 + F.lit(extreme) * iqr), F.lit(1.0))
            .when((v < q1 - F.lit(mild) * iqr) | (v > q3 + F.lit(mild) * iqr), F.lit(0.5))
            .otherwise(F.lit(0.0)))


def score_readings(readings: DataFrame, keys: list[str], order: str, value: str = "value",
                   size: int = 100, block_rows: int = 50_000) -> DataFrame:
    """Every reading with ``score``; readings without a value keep a null score and
    take no slot in the buffer. One pass: null readings ride along with the rest."""
    scored = rolling_quartiles(readings, keys, order, value, size, block_rows)
    return scored.withColumn("score", iqr_score(F.col(value), F.col("iqr"))).drop("q1", "q3", "iqr")


def count_windows(readings: DataFrame, keys: list[str], order: str, value: str,
                  size: int = 100, block_rows: int = 100_000) -> DataFrame:
    """For each row, the values of the last ``size`` rows of its key (slide 1, partial
    windows included); null values keep their slot."""
    ranked = number_rows(readings, keys, order)
    framed = trailing_frame(ranked, keys, "_rank", size,
                            {"_win": F.collect_list(F.struct(F.col(value).alias("v")))},
                            block_rows)
    return (framed.withColumn("size", F.size("_win"))
            .withColumn("values", F.transform("_win", lambda s: s["v"]))
            .drop("_win", "_rank"))


def _replayed_block(keys: list[str], order: str, value: str, window: int, size: int):
    """Firings of one block from its rows, the ``window - 1`` rows before them and the values last pushed."""
    def fn(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, [("_past", "ascending"), ("_k", "ascending")])).combine_chunks()
        past, k = rows["_past"].to_numpy(), rows["_k"].to_numpy()
        values = rows[value].to_numpy()
        here = int(np.count_nonzero(~past))
        context = int(np.count_nonzero(rows[_CTX].to_numpy()[:here]))
        firing = k[context:here]
        first = k[context - 1] + 1 if context else 1
        # Earlier values were pushed once by every firing that held them; the last ones are still in the buffer.
        pushed_by = k[here:, None] + np.arange(window)
        reading, _ = np.nonzero(pushed_by < first)
        by = pushed_by[pushed_by < first]
        pushed = values[here:][reading[np.lexsort((reading, by))]][max(0, len(by) - size + 1):]

        length = np.minimum(firing, window)
        offsets = np.concatenate(([0], np.cumsum(length)))
        held = np.arange(offsets[-1]) + np.repeat(np.arange(context, here) - length + 1 - offsets[:-1], length)
        taken = ~np.isnan(values[held])
        buffer = np.concatenate((pushed, values[held][taken]))
        iqr = np.full(len(buffer), np.nan)
        if len(buffer) >= size:
            q1, q3 = window_quartiles(sliding_window_view(buffer, size), size)
            iqr[size - 1:] = q3 - q1
        spread = np.full(len(held), np.nan)
        spread[taken] = iqr[len(pushed):]
        column = lambda name: rows[name].combine_chunks().take(pa.array(held))
        entries = pa.StructArray.from_arrays(
            [column(order), column(value), pa.array(spread, mask=np.isnan(spread))], [order, value, "iqr"])
        own = rows.slice(context, here - context)
        return pa.table([*[own[key] for key in keys], pa.array(firing),
                         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)], [*keys, "firing", "_win"])
    return fn


def replayed_window_scores(readings: DataFrame, keys: list[str], order: str, value: str,
                           window: int = 100, size: int = 100,
                           block_rows: int = 2_000) -> DataFrame:
    """What window-replay scoring emits: firing ``k`` re-emits readings
    ``max(1, k - window + 1) .. k``; each non-null value is pushed into one buffer per
    key before its row is scored, so the buffer holds re-pushed values.

    Only readings are shuffled, never their ``window`` copies: a block of ``block_rows`` firings
    replays itself. The buffer it starts with was filled by the last ``size - 1`` firings that held a
    value, and these held no more than the last ``window + size - 2`` values before the block.
    """
    valued = F.col(value).isNotNull() & ~F.isnan(value)
    numbered = running_aggregates(readings.withColumn("_valid", valued.cast("bigint")), keys, [order],
                                  int_chunk(F.col(order), 1_000_000), sums={"_vc": "_valid"}, position="_k")
    numbered = numbered.select(*keys, order, value, "_k", "_vc", "_valid")
    reach = max(window + size - 2, 1)
    key = F.struct(*keys).alias("_key")
    starts = (numbered.groupBy(*keys, int_chunk(F.col("_k") - 1, block_rows).alias(_BLOCK))
              .agg(F.min(F.col("_vc") - F.col("_valid")).alias("_before")).where("_before > 0")
              .select(key, _BLOCK, "_before", F.explode(F.sequence(
                  int_chunk(F.greatest(F.col("_before") - reach, F.lit(0)), reach),
                  int_chunk(F.col("_before") - 1, reach))).alias("_part")))
    past = (numbered.where("_valid = 1").withColumns({"_key": key, "_part": int_chunk(F.col("_vc") - 1, reach)})
            .join(starts, ["_key", "_part"])
            .where((F.col("_vc") <= F.col("_before")) & (F.col("_vc") > F.col("_before") - reach)))
    columns = [*keys, _BLOCK, order, value, "_k"]
    rows = (_spread_blocks(numbered, "_k", window, block_rows).select(*columns, _CTX, F.lit(False).alias("_past"))
            .unionByName(past.select(*columns, F.lit(True).alias(_CTX), F.lit(True).alias("_past"))))
    types = {f.name: f.dataType for f in numbered.schema.fields}
    entry = T.StructType([T.StructField(order, types[order]), T.StructField(value, types[value]),
                          T.StructField("iqr", T.DoubleType())])
    schema = T.StructType([*[T.StructField(k, types[k]) for k in keys], T.StructField("firing", T.LongType()),
                           T.StructField("_win", T.ArrayType(entry))])
    # Output is ``window`` times the input, so partitions must not be merged for their small input.
    parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firings = (rows.repartition(parts, *keys, _BLOCK).groupBy(*keys, _BLOCK)
               .applyInArrow(_replayed_block(keys, order, value, window, size), schema))
    return (firings.select(*keys, "firing", F.posexplode("_win").alias("_pos", "_e"))
            .select(*keys, "firing", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_e")[order].alias(order), F.col("_e")[value].alias(value),
                    iqr_score(F.col("_e")[value], F.col("_e")["iqr"]).alias("score")))
