"""As-of lookups keep every left row."""

from sluice.operators.asof import asof_latest


def test_left_rows_without_key_or_time_are_kept_unmatched(spark):
    left = spark.createDataFrame(
        [(1, "a", 10), (2, None, 10), (3, "a", None), (4, "b", 10), (5, "a", 500)], "id int, k string, s long") \
        .selectExpr("id", "k", "timestamp_seconds(s) as at")
    right = spark.createDataFrame(
        [("a", 5, 1), (None, 5, 2), ("a", None, 3), ("a", 90, 4)], "k string, s long, v int") \
        .selectExpr("k", "timestamp_seconds(s) as since", "v")
    found = asof_latest(left, right, "k", "at", "since", ["id"], ["v"], ["v"]).collect()
    assert {r["id"]: r["asof"] and r["asof"]["v"] for r in found} == {1: 1, 2: None, 3: None, 4: None, 5: 4}
    assert len(found) == 5
