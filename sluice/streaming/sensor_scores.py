"""Rolling-IQR scoring of sheet lines arriving as a stream.

State per series (file and sensor) is the last 99 valid values and whether the
file's header has been passed. Each micro-batch concatenates the state with the
batch's values in line order, scores every valid reading against the last 100 values
and stores the new tail.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions.text import micros_to_time, time_to_micros
from sluice.operators.anomaly import window_quartiles
from sluice.sinks.index import index_documents
from sluice.sources.sheet import melt_sensors, type_readings
from sluice.streaming.common import batch_writer, drain, read_feed_stream

OUTPUT_SCHEMA = ("line_no bigint, source_file string, sensor string, ts bigint, value float, "
                 "score double")
STATE_SCHEMA = "tail array<double>, started boolean"


def _scorer(size: int, mild: float, extreme: float):
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(pdfs), ignore_index=True)
        if rows.empty:
            return
        rows = rows.sort_values("line_no", kind="stable").reset_index(drop=True)
        if state.exists:
            tail = np.asarray(state.get[0] or [], dtype=np.float64)
        else:
            # The first line of every file is its header.
            rows = rows.iloc[1:].reset_index(drop=True)
            tail = np.zeros(0)
        valid = rows["value"].notna().to_numpy()
        values = rows.loc[valid, "value"].to_numpy(dtype=np.float64)
        series = np.concatenate([tail, values])
        scores = np.full(len(values), np.nan)
        if len(series) >= size:
            q1, q3 = window_quartiles(sliding_window_view(series, size), size)
            iqr = q3 - q1
            # Window j ends at series index j + size - 1; batch value i is at len(tail) + i.
            ends = np.arange(len(values)) + len(tail) - (size - 1)
            ok = ends >= 0
            v = values[ok]
            q = iqr[ends[ok]]
            scores[ok] = np.where(v < mild * q, 0.0, np.where(v < extreme * q, 0.5, 1.0))
        score_col = np.full(len(rows), np.nan)
        score_col[valid] = scores
        rows = rows.assign(score=score_col)
        state.update(([float(x) for x in series[-(size - 1):]] if size > 1 else [], True))
        out = rows[["line_no", "source_file", "sensor", "ts", "value", "score"]]
        yield out.astype({"score": "float64"})
    return fn


def sensor_score_stream(lines: DataFrame, size: int = 100, mild: float = 1.5,
                        extreme: float = 3.0) -> DataFrame:
    """Scored readings of a raw sheet-line stream, equal to the batch scoring."""
    readings = type_readings(melt_sensors(lines)).withColumn("ts", time_to_micros(F.col("ts")))
    scored = readings.groupBy("source_file", "sensor").applyInPandasWithState(
        _scorer(size, mild, extreme), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    return scored.withColumns({"ts": micros_to_time(F.col("ts")),
                               "score": F.when(~F.isnan("score"), F.col("score"))})


def run_sensor_scores(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    """Scored readings to ``output/scored``, points with value and score to
    ``output/points`` and index documents to ``output/documents``, per batch."""
    scored = sensor_score_stream(read_feed_stream(spark, source, "sensor_sheet"))
    drain(scored.writeStream.foreachBatch(batch_writer(
        (f"{output}/scored", lambda b: b),
        (f"{output}/points", lambda b: b.filter(F.col("value").isNotNull() & F.col("score").isNotNull())
         .select("source_file", F.col("sensor").alias("key"), F.col("ts").alias("time"),
                 F.col("value").cast("double").alias("value"), "score", "line_no")),
        (f"{output}/documents", index_documents))), f"{checkpoint}/scores")
