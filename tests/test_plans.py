"""Physical plan checks: skew splitting, pruning and pushdown reach the plan."""

import re

from sluice.plans import city, flights


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_window_is_chunked(spark, data_root):
    text = plan(city.running_pair_totals(spark, f"{data_root}/sf0.001"))
    assert "_rchunk" in text and "Window" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_recent_transfers_push_time_filter_to_scan(spark, data_root):
    text = plan(city.recent_city_transfers(spark, f"{data_root}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\w*\(ingest_ts", text)


def test_cap_uses_partial_group_limit(spark, data_root):
    text = plan(flights.cap_flights_per_origin(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text
