"""Single odd lines, made up for the tests, must not stop a job or pass as valid."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.functions.text import parse_rfc3339
from sluice.operators.anomaly import rolling_quartiles
from sluice.sources.ads import parse_ads
from sluice.sources.points import ingest_points


def test_extreme_epoch_is_rejected(spark):
    raw = spark.createDataFrame([(1, "-9223372036854775808,k,1"), (2, "5,k,1")], "offset_id long, line string")
    assert {r["offset_id"]: r["reject_reason"] for r in ingest_points(raw).collect()} == {1: "ts", 2: None}


def test_far_and_missing_times_pass_rolling_quartiles(spark):
    far = dt.datetime(9999, 12, 31, 0, 0, 0, 123457)
    rows = [(1, far, 1.0), (2, None, 2.0), (3, dt.datetime(2026, 3, 1), 3.0)]
    raw = spark.createDataFrame([("s", *r) for r in rows], "sensor string, line_no long, ts timestamp, value double")
    found = rolling_quartiles(raw, ["sensor"], "line_no", "value", size=3).orderBy("line_no")
    assert [r["ts"] for r in found.collect()] == [r[1] for r in rows]
    assert found.where(F.col("q1").isNotNull()).count() == 1


def test_lines_with_more_than_one_object_are_malformed(spark):
    lines = ['{"make":"A"} {"make":"B"}', '{"make":"A"}}', '{"make":"A"} garbage }', '{"make":"A"},{"make":"B"}',
             '{"make":"A"}],[{"make":"B"}', ' {"make":"A"} ']
    raw = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    reasons = {r["line_no"]: r["reject_reason"] for r in parse_ads(raw).collect()}
    assert reasons == {**dict.fromkeys(range(5), "malformed"), 5: None}


def test_time_offsets_up_to_a_day(spark):
    texts = ["2026-03-01T12:00:00+19:00", "2026-03-01T12:00:00.5-23:59", "2026-03-01T12:00:00Z",
             "2026-03-01T12:00:00+24:00", "2026-02-30T12:00:00+01:00", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_rfc3339(F.col("t")).alias("ts")).collect()
    assert [r["ts"] for r in found] == [dt.datetime(2026, 2, 28, 17), dt.datetime(2026, 3, 2, 11, 59, 0, 500_000),
                                        dt.datetime(2026, 3, 1, 12), None, None, None]
