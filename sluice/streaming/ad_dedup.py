"""First-seen car-ad deduplication as a stream feeding two outputs.

State per car key is the line number of its first ad and never expires. A micro-batch
may hold several ads of one key; they are applied in file order.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.sources.ads import CAR_KEY, parse_ads
from sluice.streaming.common import batch_writer, drain, read_feed_stream

OUTPUT_SCHEMA = ("line_no bigint, uniqueId string, make string, model string, year string, "
                 "doors string, fuel string, transmission string, color string, "
                 "is_duplicate boolean, first_line_no bigint")


def _mark(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(pdfs), ignore_index=True)
    if rows.empty:
        return
    rows = rows.sort_values("line_no", kind="stable")
    first = state.get[0] if state.exists else int(rows["line_no"].iloc[0])
    if not state.exists:
        state.update((first,))
    rows = rows.assign(is_duplicate=rows["line_no"] != first, first_line_no=first)
    yield rows[["line_no", "uniqueId", *CAR_KEY, "is_duplicate", "first_line_no"]]


def ad_dedup_stream(raw: DataFrame) -> DataFrame:
    """Every parsed ad of a raw ad-line stream with ``is_duplicate``."""
    ads = parse_ads(raw).filter(F.col("reject_reason").isNull()).select("line_no", "uniqueId", *CAR_KEY)
    return ads.groupBy(*CAR_KEY).applyInPandasWithState(
        _mark, OUTPUT_SCHEMA, "first_line_no long", "append", GroupStateTimeout.NoTimeout)


def run_ad_dedup(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    """Survivors to ``output/first_seen``, duplicates to ``output/duplicates`` and
    malformed lines to ``output/quarantine``, each micro-batch written idempotently."""
    raw = read_feed_stream(spark, source, "ad_lines")
    marked = ad_dedup_stream(raw)
    drain(marked.writeStream.foreachBatch(batch_writer(
        (f"{output}/first_seen", lambda b: b.filter(~F.col("is_duplicate"))),
        (f"{output}/duplicates", lambda b: b.filter(F.col("is_duplicate"))))),
        f"{checkpoint}/dedup")
    rejected = (parse_ads(raw.withColumn("raw_line", F.col("line")))
                .filter(F.col("reject_reason").isNotNull()).select("line_no", "raw_line", "reject_reason"))
    drain(rejected.writeStream.format("parquet").option("path", f"{output}/quarantine"),
          f"{checkpoint}/quarantine")
