"""Ingest parsers on hand-made lines, including malformed ones (all made up for the tests)."""

import datetime as dt

from sluice.sources.ads import parse_ads
from sluice.sources.flights import ingest_flights
from sluice.sources.points import ingest_controls, ingest_points
from sluice.sources.sheet import type_readings
from sluice.sources.transfers import ingest_city_transfers, ingest_fraud_feed

T0 = dt.datetime(2026, 3, 1)


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_city_transfer_tokens(spark):
    lines = ["1 2 x", "a 2 5", "1 2", "0042 7 5", "1 2 3\r", "1  2 3", "-1 2 5", "3 4 12.50 extra",
             "5 6 99999999999999999999", None, ""]
    raw = spark.createDataFrame([(i, "London", T0, l) for i, l in enumerate(lines)],
                                "offset_id bigint, city string, ingest_ts timestamp, line string")
    got = by_key(ingest_city_transfers(raw).collect(), "offset_id")
    assert got[0]["amount"] == 0 and got[0]["reject_reason"] is None
    assert got[1]["reject_reason"] == "account"
    assert got[2]["reject_reason"] == "fields" and got[2]["amount"] is None
    assert got[3]["source"] == 42 and got[3]["source_token"] == "0042"
    assert got[4]["amount"] == 0 and got[4]["reject_reason"] is None
    assert got[5]["reject_reason"] == "account"
    assert got[6]["reject_reason"] == "account" and got[6]["source"] == -1
    assert got[7]["amount"] == 0 and got[7]["reject_reason"] is None
    assert got[8]["amount"] == 0
    assert got[9]["reject_reason"] == "fields" and got[10]["reject_reason"] == "fields"


def test_fraud_feed_first_failing_field(spark):
    lines = ["2026-03-01T00:00:00Z;1;2;300", "2026-03-01T05:30:00+05:30;1;2;300",
             "2026-02-30T00:00:00Z;1;2;3", "2026-03-01T00:00:00Z;x;2;3", "2026-03-01T00:00:00Z;1; 5;3",
             "2026-03-01T00:00:00Z;1;2;2147483648", "2026-03-01T00:00:00Z;1;2", "", None,
             "2026-03-01 00:00:00;1;2;3", "2026-03-01T00:00:00Z;7;7;-50;tail"]
    raw = spark.createDataFrame([(i, T0, l) for i, l in enumerate(lines)],
                                "offset_id bigint, ingest_ts timestamp, line string")
    got = by_key(ingest_fraud_feed(raw).collect(), "offset_id")
    assert got[0]["reject_reason"] is None and got[0]["amount"] == 300
    assert got[1]["ts"] == dt.datetime(2026, 3, 1, 0, 0)
    assert got[2]["reject_reason"] == "ts" and got[2]["origin"] is None
    assert got[3]["reject_reason"] == "origin" and got[3]["ts"] is not None and got[3]["target"] is None
    assert got[4]["reject_reason"] == "target" and got[4]["origin"] == 1
    assert got[5]["reject_reason"] == "amount" and got[5]["target"] == 2
    assert {got[i]["reject_reason"] for i in (6, 7, 8)} == {"fields"}
    assert got[9]["reject_reason"] == "ts"
    assert got[10]["reject_reason"] is None and got[10]["amount"] == -50


def test_points_and_controls(spark):
    pts = ["1000,temp,0.1", "1000;temp;0.1", "1000,temp,", "1000,temp,NaN", "x,temp,1",
           "1000,temp,1e3", "1000,temp,1,2", None, "2000, temp,Infinity"]
    raw = spark.createDataFrame(list(enumerate(pts)), "offset_id bigint, line string")
    got = by_key(ingest_points(raw).collect(), "offset_id")
    assert got[0]["ts"] == dt.datetime(1970, 1, 1, 0, 0, 1) and got[0]["value"] == 0.1
    assert [got[i]["reject_reason"] for i in range(1, 5)] == ["fields", "value", "value", "ts"]
    assert got[5]["value"] == 1000.0
    assert got[6]["reject_reason"] == "fields" and got[7]["reject_reason"] == "fields"
    assert got[8]["reject_reason"] == "value"
    ctl = ["temp 2.0", "TEMP 2.0", "temp high", "temp 1 2", "temp", None]
    raw = spark.createDataFrame([(i, T0, l) for i, l in enumerate(ctl)],
                                "offset_id bigint, received_ts timestamp, line string")
    got = by_key(ingest_controls(raw).collect(), "offset_id")
    assert got[0]["amplitude"] == 2.0 and got[1]["key"] == "TEMP"
    assert [got[i]["reject_reason"] for i in range(2, 6)] == ["amplitude", "fields", "fields", "fields"]


def test_sheet_typing(spark):
    rows = [("2017-03-20T07:11:00Z", "201.30312"), ("2017-03-20T07:11:00Z", "~~~"),
            ("2017-03-20T07:11:00Z", " 5.5 "), ("2017-03-20T07:11:00Z", "NaN"),
            ("bad", "1.0"), ("2017-03-20T07:11:00Z", "1,234.5"), ("2017-03-20T07:11:00Z", "-Infinity")]
    df = spark.createDataFrame([(i, d, r) for i, (d, r) in enumerate(rows)], "line_no bigint, date string, raw string")
    got = by_key(type_readings(df).collect(), "line_no")
    assert str(got[0]["value"]) == "201.30311584472656" and got[0]["ts"] is not None
    assert got[1]["value"] is None and got[1]["ts"] is None
    assert got[2]["value"] == 5.5
    assert got[3]["value"] is None and got[3]["ts"] is not None
    assert got[4]["ts"] is None and got[4]["value"] is None
    assert got[5]["ts"] is None
    assert got[6]["value"] is None and got[6]["ts"] is not None


def test_car_ad_reasons(spark):
    # Made-up ads; one is truncated and one carries an unknown field.
    lines = ['{"make": "Ab\\u0142", "price": null}', '{"make": "Ab"', '{"make": "Ab", "wheels": "4"}',
             '{"make": 5}', '[1]', None, '{"make": "Ab"} trailing', '{"Make": "x"}']
    raw = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    got = by_key(parse_ads(raw).collect(), "line_no")
    assert got[0]["make"] == "Abł" and got[0]["price"] is None and got[0]["reject_reason"] is None
    assert got[1]["reject_reason"] == "malformed"
    assert got[2]["reject_reason"] == "unknown_field" and got[2]["make"] is None
    assert got[3]["reject_reason"] == "type"
    assert got[4]["reject_reason"] == "malformed" and got[5]["reject_reason"] == "malformed"
    assert got[6]["reject_reason"] == "malformed"
    assert got[7]["reject_reason"] == "unknown_field"


def test_flight_layouts(spark):
    lines = ['1,3,"DL","12","ATL","SFO","0900",-2.0,14.0,0.0,2139.0',
             '1,3,"DL","12","ATL","SFO","0900",25.0,2139.0',
             '1,3,"DL","12","ATL","SFO","0900",,,,2139.0',
             'MONTH,DAY_OF_WEEK,UNIQUE_CARRIER,FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,DEP_DELAY,TAXI_OUT,ARR_DELAY_NEW,DISTANCE',
             '1,3,"DL","12","ATL","SFO","0900",25.0,2139.0,,', '1,3,"DL"', None,
             '1,3,"DL","12","ATL","SFO","0900",-1.0,2139.0']
    raw = spark.createDataFrame([(i, T0, l) for i, l in enumerate(lines)],
                                "line_no bigint, received_ts timestamp, line string")
    got = by_key(ingest_flights(raw).collect(), "line_no")
    assert got[0]["layout"] == 11 and got[0]["dep_delay"] == -2.0 and got[0]["distance"] == 2139.0
    assert got[1]["layout"] == 9 and got[1]["dep_delay"] is None and got[1]["arr_delay_new"] == 25.0
    assert got[2]["dep_delay"] == 0.0 and got[2]["taxi_out"] == 0.0 and got[2]["arr_delay_new"] is None
    assert got[3]["reject_reason"] == "number"
    assert got[4]["layout"] == 9
    assert got[5]["reject_reason"] == "fields" and got[6]["reject_reason"] == "fields"
    assert got[7]["arr_delay_new"] == -1.0
