"""Topic folders round-trip, line-protocol text and write routing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.routing import route_write_results
from sluice.sinks.files import write_routes
from sluice.sinks.series import line_protocol
from sluice.sources.topics import read_topic_folders, write_topic_folders

T0 = dt.datetime(2026, 3, 1)


def test_topic_folders_round_trip(spark, tmp_path):
    rows = [(0, "London", T0, "1 2 3"), (1, "NYC", T0, "4 5 6"), (2, "SF", T0, "7 8 9")]
    df = spark.createDataFrame(rows, "offset_id bigint, city string, ingest_ts timestamp, line string")
    write_topic_folders(df, str(tmp_path / "topics"), "city")
    back = read_topic_folders(spark, str(tmp_path / "topics"), ["London", "SF"],
                              "offset_id bigint, ingest_ts timestamp, line string")
    assert sorted((r["offset_id"], r["city"]) for r in back.collect()) == [(0, "London"), (2, "SF")]


def test_line_protocol(spark):
    df = spark.createDataFrame([("London", "1", "2 x", 300, T0), ("NYC", "3", "4", None, T0)],
                               "city string, source string, target string, amount bigint, ts timestamp")
    got = [r["line"] for r in line_protocol(df, "city", ["source", "target"], ["amount"], "ts", "s").collect()]
    assert got == ["London,source=1,target=2\\ x amount=300i 1772323200"]


def test_routes_fail_on_fatal(spark, tmp_path):
    acks = spark.createDataFrame([(0, 0, "a", 200, None, 1), (1, 0, "b", 429, "queue_full", 4),
                                  (2, 0, "c", 400, "mapper_parsing", 1), (3, 0, "d", None, None, 1),
                                  (4, 0, "e", 503, "queue_full", 2)],
                                 "ack_id bigint, batch_id bigint, doc_id string, status int, "
                                 "error_type string, attempt int")
    routed = route_write_results(acks)
    assert [r["route"] for r in routed.orderBy("ack_id").collect()] == ["ok", "dead_letter", "drop",
                                                                        "fatal", "retry"]
    with pytest.raises(RuntimeError):
        write_routes(routed, str(tmp_path / "routes"))
    write_routes(routed.filter(F.col("route") != "fatal"), str(tmp_path / "routes"))
    assert spark.read.parquet(str(tmp_path / "routes")).count() == 4
