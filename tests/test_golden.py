"""Small worked cases for each operator family, computed by hand."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from sluice.functions.text import int_chunk
from sluice.functions.waves import cycle_phase, square_wave
from sluice.operators.anomaly import replayed_window_scores, rolling_quartiles, score_readings
from sluice.operators.batches import assign_batches
from sluice.operators.dedup import mark_repeats
from sluice.operators.models import auc_per_key, hash_slot, predict
from sluice.operators.ordering import flag_late, release_rank, watermark_before
from sluice.operators.series import tumbling_window_stats
from sluice.plans.city import running_alerts
from sluice.plans.fraud import window_alerts
from sluice.plans.points import amplify
from sluice.sources.transfers import ingest_city_transfers

T0 = dt.datetime(2026, 3, 1)


def city_raw(spark, lines):
    return spark.createDataFrame(
        [(i, "London", T0 + dt.timedelta(seconds=i), l) for i, l in enumerate(lines)],
        "offset_id bigint, city string, ingest_ts timestamp, line string")


def test_running_alerts_every_transfer_above(spark):
    raw = city_raw(spark, ["1 2 6000", "1 2 4000", "1 2 1", "1 2 5", "2 1 9000"])
    got = running_alerts(ingest_city_transfers(raw)).orderBy("offset_id").collect()
    assert [r["total"] for r in got] == [10001, 10006]
    assert got[0]["alert"] == "POTENTIAL MONEY LAUNDERING: 1 -> 2 totalling 10001 now "


def test_running_alerts_lower_threshold(spark):
    raw = city_raw(spark, ["970 477 1102", "236 367 9128"])
    got = running_alerts(ingest_city_transfers(raw), threshold=6000).collect()
    assert [(r["source"], r["target"], r["total"]) for r in got] == [(236, 367, 9128)]


def transfers(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=s), o, t, a, i) for i, (s, o, t, a) in enumerate(rows)],
        "ts timestamp, origin int, target int, amount int, offset_id bigint")


def test_window_alert_one_window(spark):
    got = window_alerts(transfers(spark, [(60, 1, 2, 6000), (540, 1, 2, 5000)])).collect()
    assert len(got) == 1
    r = got[0]
    assert r["window_start"] == T0 and r["amount"] == 11000 and r["first_ts"] == T0 + dt.timedelta(minutes=1)
    assert r["message"].startswith("TransactionAggregate {startTimestamp=")
    assert r["message"].count("\nTransaction{") == 2


@pytest.mark.parametrize("amount,alerts", [(10001, 5), (10000, 0)])
def test_window_alert_single_transfer(spark, amount, alerts):
    assert window_alerts(transfers(spark, [(61, 1, 2, amount)])).count() == alerts


def series(spark, values, key="s"):
    return spark.createDataFrame([(key, i, float(v)) for i, v in enumerate(values)],
                                 "k string, line_no bigint, value float")


def test_quartiles_position_rule(spark):
    got = rolling_quartiles(series(spark, [1, 2, 3, 4]), ["k"], "line_no", "value", size=4)
    last = got.orderBy("line_no").collect()[-1]
    assert (last["q1"], last["q3"], last["iqr"]) == (1.25, 3.75, 2.5)
    sample = [7, 7, 31, 31, 47, 75, 87, 115, 116, 119, 119, 155, 177]
    got = rolling_quartiles(series(spark, sample), ["k"], "line_no", "value", size=13)
    assert got.orderBy("line_no").collect()[-1]["iqr"] == 88


@pytest.mark.parametrize("values,expected", [
    ([1, 2, 3, 4], [None, None, None, 0.5]),
    ([5, 5, 5, 5], [None, None, None, 1.0]),
    ([1, 2, 3, -100], [None, None, None, 0.0]),
])
def test_scores(spark, values, expected):
    got = score_readings(series(spark, values), ["k"], "line_no", size=4).orderBy("line_no")
    assert [r["score"] for r in got.collect()] == expected


def test_replay_counts(spark):
    got = replayed_window_scores(series(spark, [float(i % 17) for i in range(150)]), ["k"], "line_no",
                                 "value")
    assert got.count() == 10050
    first = got.filter(F.col("score").isNotNull()).orderBy("firing", "position").first()
    assert (first["firing"], first["position"]) == (14, 9)


def test_first_seen_and_stats(spark):
    df = spark.createDataFrame([(1, "a", "10"), (2, "b", "20"), (3, "a", "99"), (4, "a", "99")],
                               "line_no bigint, make string, price string")
    got = mark_repeats(df, ["make"], "line_no").orderBy("line_no").collect()
    assert [r["is_duplicate"] for r in got] == [False, False, True, True]
    assert [r["first_line_no"] for r in got] == [1, 2, 1, 1]
    assert [r["occurrence"] for r in got] == [1, 1, 2, 3]
    survivors = [float(r["price"]) for r in got if not r["is_duplicate"]]
    assert sum(survivors) / len(survivors) == 15


def test_null_keys_compare_equal(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "x")], "line_no bigint, make string")
    got = mark_repeats(df, ["make"], "line_no").orderBy("line_no").collect()
    assert [r["is_duplicate"] for r in got] == [False, True, False]


def test_control_gain(spark):
    t = [T0 + dt.timedelta(seconds=s) for s in range(5)]
    points = spark.createDataFrame([(0, "k", t[0], 3.0), (2, "k", t[2], 3.0), (4, "k", t[4], 4.0)],
                                   "offset_id bigint, key string, ts timestamp, value double")
    controls = spark.createDataFrame([(1, t[1], "k", 2.0), (3, t[3], "k", 0.5)],
                                     "offset_id bigint, received_ts timestamp, key string, amplitude double")
    got = amplify(points, controls).orderBy("offset_id").collect()
    assert [r["amplified"] for r in got] == [0.0, 6.0, 2.0]


def test_late_and_release_order(spark):
    times = [100, 80, 70, 71, 140]
    df = spark.createDataFrame([(i, 0, t * 1000) for i, t in enumerate(times)],
                               "seq bigint, source_id int, time_ms bigint")
    marked = flag_late(watermark_before(df, "time_ms", "seq", 30_000, out="wm"), "time_ms", "wm")
    assert [r["time_ms"] for r in marked.filter("is_late").collect()] == [70_000]
    kept = marked.filter(~F.col("is_late"))
    ranked = release_rank(kept, [], ["time_ms", "seq"], int_chunk(F.col("time_ms"), 10_000))
    assert [r["time_ms"] // 1000 for r in ranked.orderBy("rank").collect()] == [71, 80, 100, 140]


def test_tumbling_first_record_stamp(spark):
    df = spark.createDataFrame([(0, "k", dt.datetime(1970, 1, 1, 0, 0, 0, 100_000), 1.0),
                                (1, "k", dt.datetime(1970, 1, 1, 0, 0, 0, 999_000), 2.0),
                                (2, "k", dt.datetime(1970, 1, 1, 0, 0, 1), 4.0)],
                               "offset_id bigint, key string, ts timestamp, value double")
    got = tumbling_window_stats(df, ["key"], "ts", "value", 1, "offset_id").orderBy("window_start").collect()
    assert [r["total"] for r in got] == [3.0, 4.0]
    assert [r["first_ts"].microsecond for r in got] == [100_000, 0]


def test_phase_and_square(spark):
    df = spark.range(10).select(cycle_phase(F.col("id")).alias("p"))
    df = df.select("p", square_wave(F.col("p")).alias("sq")).orderBy("p").collect()
    assert [r["p"] for r in df] == [i / 10 for i in range(10)]
    assert [r["sq"] for r in df] == [0.0] * 5 + [1.0] * 5


def test_training_batches_reset(spark):
    rows, line = [], 0
    for tick, n in enumerate([60, 60, 30, 80]):
        for _ in range(n):
            rows.append((line, "ATL", T0 + dt.timedelta(seconds=10 * tick + 1)))
            line += 1
    df = spark.createDataFrame(rows, "line_no bigint, origin string, received_ts timestamp")
    got = (assign_batches(df, "origin", "received_ts").filter(F.col("batch_tick").isNotNull())
           .groupBy("batch_tick").count().orderBy("batch_tick").collect())
    assert [r["count"] for r in got] == [120, 110]
    assert [r["batch_tick"] for r in got] == [T0 + dt.timedelta(seconds=20), T0 + dt.timedelta(seconds=40)]


def test_zero_model_predicts_late(spark):
    df = spark.createDataFrame([([0.0] * 10, [1.0] * 10)], "weights array<double>, features array<double>")
    r = predict(df).first()
    assert r["p"] == 0.5 and r["prediction"] == "late"
    df = spark.createDataFrame([([0.0] * 9, [1.0] * 10)], "weights array<double>, features array<double>")
    assert predict(df).first()["p"] is None


def test_auc_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, p double")
    assert auc_per_key(df, []).first()["auc"] == 0.875


def test_hash_slot_matches_md5(spark):
    got = spark.range(1).select(hash_slot("ORIGIN", F.lit("ATL"), 6).alias("s")).first()["s"]
    assert got == int(hashlib.md5(b"ORIGIN=ATL").hexdigest()[:8], 16) % 6
    assert math.isfinite(got)
