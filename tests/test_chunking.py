"""The skew-splitting operators against brute force, with chunks and blocks so small
that every key spans many of them."""

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.text import int_chunk
from sluice.operators.alerts import pair_window_totals
from sluice.operators.anomaly import count_windows, replayed_window_scores, rolling_quartiles
from sluice.operators.asof import asof_latest
from sluice.operators.running import prefix_max_before, running_aggregates

FAST = settings(max_examples=4, deadline=None)
T0 = dt.datetime(2026, 3, 1)


def quantile(sorted_vals, p):
    n = len(sorted_vals)
    pos = p * (n + 1)
    lo = math.floor(pos)
    if lo < 1:
        return sorted_vals[0]
    if lo >= n:
        return sorted_vals[-1]
    return sorted_vals[lo - 1] + (pos - lo) * (sorted_vals[lo] - sorted_vals[lo - 1])


@FAST
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", None]), st.integers(-5, 50)),
                min_size=1, max_size=60))
def test_running_aggregates_match_brute_force(spark, rows):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, o bigint, v bigint")
    got = running_aggregates(df, ["k"], ["o"], int_chunk(F.col("o"), 3), sums={"run": "v"},
                             position="pos", key_first={"first_o": "o"})
    got = {r["o"]: (r["pos"], r["run"], r["first_o"]) for r in got.collect()}
    seen = {}
    for k, o, v in data:
        pos, run, first = seen.get(k, (0, 0, o))
        seen[k] = (pos + 1, run + v, first)
        assert got[o] == seen[k]


@FAST
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=60))
def test_prefix_max_matches_brute_force(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "o bigint, t bigint")
    got = {r["o"]: r["prior_max"] for r in
           prefix_max_before(df, "t", "o", int_chunk(F.col("o"), 4)).collect()}
    for i in range(len(values)):
        assert got[i] == (max(values[:i]) if i else None)


@FAST
@given(st.lists(st.one_of(st.none(), st.integers(-20, 20)), min_size=1, max_size=40))
def test_trailing_windows_match_brute_force(spark, values):
    size = 5
    df = spark.createDataFrame([("s", i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "k string, line_no bigint, value float")
    windows = {r["line_no"]: list(r["values"]) for r in
               count_windows(df, ["k"], "line_no", "value", size, block_rows=7).collect()}
    for i in range(len(values)):
        expect = [None if v is None else float(v) for v in values[max(0, i - size + 1):i + 1]]
        assert windows[i] == expect
    got = {r["line_no"]: (r["q1"], r["q3"]) for r in
           rolling_quartiles(df, ["k"], "line_no", "value", size, block_rows=7).collect()}
    buf = []
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == (None, None)
            continue
        buf = (buf + [float(v)])[-size:]
        want = (quantile(sorted(buf), 0.25), quantile(sorted(buf), 0.75)) if len(buf) == size else (None, None)
        assert got[i] == want


def brute_replay(values, window, size):
    out, buf = [], []
    for k in range(1, len(values) + 1):
        start = max(1, k - window + 1)
        for pos, i in enumerate(range(start, k + 1), start=1):
            v = values[i - 1]
            score = None
            if v is not None:
                buf = (buf + [float(v)])[-size:]
                if len(buf) == size:
                    s = sorted(buf)
                    iqr = quantile(s, 0.75) - quantile(s, 0.25)
                    score = 0.0 if v < 1.5 * iqr else 0.5 if v < 3 * iqr else 1.0
            out.append((k, pos, i - 1, score))
    return sorted(out)


@FAST
@given(st.lists(st.one_of(st.none(), st.integers(0, 30)), min_size=1, max_size=25))
def test_replay_matches_brute_force(spark, values):
    df = spark.createDataFrame([("s", i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "k string, line_no bigint, value float")
    got = replayed_window_scores(df, ["k"], "line_no", "value", window=4, size=4, block_rows=6)
    got = sorted((r["firing"], r["position"], r["line_no"], r["score"]) for r in got.collect())
    assert got == brute_replay(values, 4, 4)


@pytest.mark.parametrize("window, size", [(3, 6), (5, 3)])
def test_replay_carries_pushed_values_over_empty_blocks(spark, window, size):
    rnd = random.Random(4)
    values = [float(rnd.randrange(30)) if i % 31 < 4 or i > 70 else None for i in range(90)]
    df = spark.createDataFrame([(None, i, v) for i, v in enumerate(values)], "k string, line_no bigint, value float")
    got = replayed_window_scores(df, ["k"], "line_no", "value", window, size, block_rows=6)
    assert sorted((r["firing"], r["position"], r["line_no"], r["score"]) for r in got.collect()) == \
        brute_replay(values, window, size)


def test_replay_shuffles_readings_and_not_their_copies(spark):
    df = spark.createDataFrame([("s", 1, 1.0)], "k string, line_no bigint, value float")
    plan = replayed_window_scores(df, ["k"], "line_no", "value")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Exchange")


def test_sliding_sums_come_from_panes_without_holding_their_copies(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice("ab"), T0 + dt.timedelta(seconds=rnd.randrange(6000)), rnd.randrange(100)) for _ in range(60)]
    got = pair_window_totals(spark.createDataFrame(rows, "k string, ts timestamp, amount int"), ["k"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("HashAggregate")
    want = {}
    for k, t, amount in rows:
        pane = T0 + (t - T0) // dt.timedelta(minutes=2) * dt.timedelta(minutes=2)
        for i in range(5):
            want.setdefault((k, pane - i * dt.timedelta(minutes=2)), []).append((t, amount))
    assert sorted((r.k, r.window_start, r.amount, r.transfers, r.first_ts, r.last_ts) for r in got.collect()) == sorted(
        (*key, sum(a for _, a in held), len(held), min(held)[0], max(held)[0]) for key, held in want.items())


def test_asof_across_many_chunks(spark):
    rnd = random.Random(7)
    points, controls = [], []
    for i in range(120):
        t = T0 + dt.timedelta(milliseconds=rnd.randrange(0, 20_000))
        if rnd.random() < 0.25:
            controls.append((i, t, rnd.choice(["a", "b"]), float(rnd.randrange(5))))
        else:
            points.append((i, rnd.choice(["a", "b"]), t, 1.0))
    p = spark.createDataFrame(points, "offset_id bigint, key string, ts timestamp, value double")
    c = spark.createDataFrame(controls, "offset_id bigint, received_ts timestamp, key string, amplitude double")
    got = asof_latest(p, c, "key", "ts", "received_ts", ["offset_id"], ["offset_id"], ["amplitude"],
                      out="g", chunk_seconds=1)
    got = {r["offset_id"]: (r["g"]["amplitude"] if r["g"] is not None else None) for r in got.collect()}
    for oid, key, ts, _ in points:
        before = [ctl for ctl in controls if ctl[2] == key and ctl[1] <= ts]
        want = max(before, key=lambda ctl: (ctl[1], ctl[0]))[3] if before else None
        assert got[oid] == want
