"""Transfer alerts: never-reset running totals per pair and sliding-window sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import floor_time, time_chunk
from sluice.operators.running import running_aggregates


def running_pair_totals(transfers: DataFrame, keys: list[str], order: list[str],
                        amount: str = "amount", total: str = "total",
                        chunk: Column | None = None, chunk_seconds: int = 60) -> DataFrame:
    """Cumulative ``amount`` per directed pair up to and including each row.

    One output row per input row. The order is cut into ``chunk_seconds`` buckets of its
    first (time) column so a hot pair is spread over many tasks. Totals are 38-digit decimals, as
    64-bit amounts can add up to more than 64 bits.
    """
    chunk = chunk if chunk is not None else time_chunk(F.col(order[0]), chunk_seconds)
    exact = transfers.withColumn("_exact", F.col(amount).cast("decimal(28,0)"))
    return running_aggregates(exact, keys, order, chunk, sums={total: "_exact"}, position=None).drop("_exact")


def above_threshold(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``threshold``."""
    return df.filter(F.col(column) > F.lit(threshold))


def _seconds(span: str) -> int:
    """Seconds of a span such as ``10 minutes``."""
    count, unit = span.split()
    return int(count) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]


def _panes(size: str, slide: str) -> tuple[int, int]:
    """Length of a pane in seconds, and how many panes make up a window."""
    width, step = _seconds(size), _seconds(slide)
    if width % step:
        raise ValueError("the window size must be a multiple of its slide")
    return step, width // step


def pair_window_totals(transfers: DataFrame, keys: list[str], ts: str = "ts",
                       amount: str = "amount", size: str = "10 minutes",
                       slide: str = "2 minutes") -> DataFrame:
    """Sum, count and first and last time per pair and sliding window.

    Windows are epoch-aligned. Each transfer is added once, to its pane of one ``slide``. A window is
    then made at its first pane, from the few panes that follow it, so the ``size / slide`` copies of a
    pane are never held or shuffled. A pair has as many panes as time allows, however busy it is.
    """
    step, count = _panes(size, slide)
    panes = (transfers.groupBy(*keys, floor_time(F.col(ts), step).alias("_pane"))
             .agg(F.sum(F.col(amount).cast("bigint")).alias("amount"), F.count(F.lit(1)).alias("transfers"),
                  F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")))
    by_time = Window.partitionBy(*keys).orderBy("_pane")
    span = lambda steps: F.expr(f"INTERVAL {steps * step} SECONDS")
    panes = panes.withColumn("_prior", F.lag("_pane").over(by_time))
    for i in range(1, count):
        panes = panes.withColumn(f"_next{i}", F.lead(F.struct("_pane", "amount", "transfers", "last_ts"), i).over(by_time))
    starts = F.array(*[F.col("_pane") - span(back) for back in range(count)])
    windows = panes.withColumn("window_start", F.explode(starts)).where("_prior is null or _prior < window_start")
    windows = windows.withColumn("window_end", F.col("window_start") + span(count))
    more = [F.when(F.col(f"_next{i}._pane") < F.col("window_end"), F.col(f"_next{i}")) for i in range(1, count)]
    total = lambda name: sum((F.coalesce(pane[name], F.lit(0)) for pane in more), F.col(name))
    last = F.greatest("last_ts", *[pane["last_ts"] for pane in more]) if more else F.col("last_ts")
    return windows.select(*keys, "window_start", "window_end", total("amount").alias("amount"),
                          total("transfers").alias("transfers"), "first_ts", last.alias("last_ts"))


def window_alerts_with_evidence(transfers: DataFrame, keys: list[str], evidence: list[str],
                                sort_by: list[str], ts: str = "ts", amount: str = "amount",
                                size: str = "10 minutes", slide: str = "2 minutes",
                                threshold: float = 10000) -> DataFrame:
    """Windows whose pair sum exceeds ``threshold``, with their transfers.

    Sums are computed first; then each alerting window looks up the transfers of its panes, so
    transfers outside alerts are never copied. The evidence is sorted by ``sort_by`` and kept whole.
    """
    step, count = _panes(size, slide)
    totals = pair_window_totals(transfers, keys, ts, amount, size, slide)
    alerts = above_threshold(totals, "amount", threshold).drop("transfers")
    held = F.array(*[F.col("window_start") + F.expr(f"INTERVAL {i * step} SECONDS") for i in range(count)])
    panes = alerts.select(*keys, "window_start", F.explode(held).alias("_pane"))
    gathered = (transfers.withColumn("_pane", floor_time(F.col(ts), step)).join(panes, [*keys, "_pane"])
                .groupBy(*keys, "window_start")
                .agg(F.array_sort(F.collect_list(F.struct(F.struct(*sort_by).alias("k"),
                                                          F.struct(*evidence).alias("v"))))
                     .alias("_ev"))
                .select(*keys, "window_start", F.transform("_ev", lambda e: e["v"]).alias("transfers")))
    return alerts.join(gathered, [*keys, "window_start"], "inner")
