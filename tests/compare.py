"""Helpers that run DuckDB statements over the raw feeds and compare result sets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEEDS = ["city_transfers", "fraud_feed", "sensor_sheet", "sensor_points", "gain_controls",
         "ad_lines", "event_feed", "flight_lines", "model_changelog", "index_acks"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(value, digits: int = 9):
    """A hashable, order-free form of a value: floats rounded, times as naive UTC."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
