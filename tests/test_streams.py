"""Stream jobs on small made-up feeds: two arrival files with a restart in between
must give the batch result, and rejected lines land in the quarantine."""

import datetime as dt

from compare import rows_of_spark
from pyspark.sql import functions as F

from sluice.plans.city import running_alerts
from sluice.plans.fraud import window_alerts
from sluice.sources.ads import CAR_KEY, parse_ads
from sluice.operators.dedup import mark_repeats
from sluice.sources.tables import SCHEMAS
from sluice.sources.transfers import ingest_city_transfers, ingest_fraud_feed
from sluice.streaming.ad_dedup import run_ad_dedup
from sluice.streaming.running_alerts import run_running_alerts
from sluice.streaming.window_alerts import run_window_alerts

T0 = dt.datetime(2026, 3, 1)


def replay(spark, rows, schema, run, tmp_path, split):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in (rows[:split], rows[split:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        run(spark, src, out, ckpt)
    return out


def test_running_alerts_stream_equals_batch(spark, tmp_path):
    # Made-up transfers: a redelivered copy, bad lines, and a pair crossing the threshold.
    lines = ["1 2 6000", "1 2 4000", "1 2 4000", "x 2 5", "1 2", "2 1 9000", "0001 2 1", "2 1 2000"]
    rows = [(i if i != 2 else 1, "London", T0 + dt.timedelta(seconds=i if i != 2 else 1), l)
            for i, l in enumerate(lines)]
    out = replay(spark, rows, SCHEMAS["city_transfers"], run_running_alerts, tmp_path, 4)
    got = rows_of_spark(spark.read.parquet(f"{out}/alerts").select(
        "offset_id", "city", "ingest_ts", "source", "target", "amount", "total", "alert"))
    batch = spark.createDataFrame(rows, SCHEMAS["city_transfers"])
    want = rows_of_spark(running_alerts(ingest_city_transfers(batch)))
    # Totals 14000 (second copy of 1 -> 2), 11000 (2 -> 1) and 14001 (0001 -> 2).
    assert got == want and sum(got.values()) == 3
    quarantine = spark.read.parquet(f"{out}/quarantine").select("reject_reason").collect()
    assert sorted(r[0] for r in quarantine) == ["account", "fields"]


def test_running_alerts_stream_adds_up_beyond_64_bits(spark, tmp_path):
    # Made-up transfers of one pair, as large as a message can state.
    rows = [(i, "NYC", T0 + dt.timedelta(seconds=i), f"1 2 {2**63 - 1}") for i in range(3)]
    out = replay(spark, rows, SCHEMAS["city_transfers"], run_running_alerts, tmp_path, 2)
    got = rows_of_spark(spark.read.parquet(f"{out}/alerts").drop("batch"))
    want = rows_of_spark(running_alerts(ingest_city_transfers(spark.createDataFrame(rows, SCHEMAS["city_transfers"]))))
    assert got == want and sum(got.values()) == 3


def test_window_alerts_stream_equals_batch_and_keeps_open_transfers_once(spark, tmp_path):
    # Made-up transfers: two pairs every 50 seconds, some out of order, a bad line, and a last one that closes all windows.
    times = [T0 + dt.timedelta(seconds=50 * i - (120 if i % 7 == 3 else 0)) for i in range(60)]
    lines = [f"{t:%Y-%m-%dT%H:%M:%SZ};1;{2 + i % 2};{900 + 40 * i}" for i, t in enumerate(times)]
    lines[5:5] = ["yesterday;1;2;5"]
    lines.append("2100-01-01T00:00:00Z;-1;-1;0")
    rows = [(i, T0, line) for i, line in enumerate(lines)]
    run = lambda spark_, src, out, ckpt: run_window_alerts(spark_, src, out, ckpt, "3 minutes")
    out = replay(spark, rows, SCHEMAS["fraud_feed"], run, tmp_path, 40)
    feed = ingest_fraud_feed(spark.createDataFrame(rows, SCHEMAS["fraud_feed"])).filter("reject_reason is null")
    want = window_alerts(feed)
    got = spark.read.parquet(f"{out}/frauds").select(*want.columns)
    assert rows_of_spark(got) == rows_of_spark(want) and got.count() > 10
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    waiting = [r[0] for r in spark.read.parquet(f"{out}/_state/open/batch=0").select("offset_id").collect()]
    assert 10 < len(waiting) == len(set(waiting)) < 25


def test_ad_dedup_stream_two_outputs(spark, tmp_path):
    # Made-up ads: the same car three times (one exact re-post), another car, a truncated line.
    lines = ['{"make": "A", "model": "M"}', '{"make": "B", "model": "M"}', '{"make": "A", "model": "M"}',
             '{"make": "A"', '{"make": "A", "model": "M"}', '{"make": null, "model": "M"}']
    rows = list(enumerate(lines))
    out = replay(spark, rows, SCHEMAS["ad_lines"], run_ad_dedup, tmp_path, 3)
    first = [r["line_no"] for r in spark.read.parquet(f"{out}/first_seen").collect()]
    dups = [r["line_no"] for r in spark.read.parquet(f"{out}/duplicates").collect()]
    assert sorted(first) == [0, 1, 5] and sorted(dups) == [2, 4]
    batch = mark_repeats(parse_ads(spark.createDataFrame(rows, SCHEMAS["ad_lines"]))
                         .filter(F.col("reject_reason").isNull()), CAR_KEY, "line_no")
    assert sorted(r["line_no"] for r in batch.filter("is_duplicate").collect()) == sorted(dups)
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_sensor_stream_equals_batch(spark, tmp_path):
    import random

    from sluice.operators.anomaly import score_readings
    from sluice.sources.sheet import drop_file_headers, melt_sensors, type_readings
    from sluice.streaming.sensor_scores import run_sensor_scores

    rnd = random.Random(3)
    rows, line_no = [], 0
    for f in ("a.csv", "b.csv"):
        rows.append((line_no, f, "date", *[f"Sensor-{i}" for i in range(1, 11)]))
        line_no += 1
        for j in range(130):
            # Made-up readings with a few unreadable values and spikes.
            vals = [("~~~" if rnd.random() < 0.03 else f"{rnd.gauss(100, 5) * (8 if rnd.random() < 0.02 else 1):.5f}")
                    for _ in range(10)]
            rows.append((line_no, f, f"2026-03-01T{j // 60:02d}:{j % 60:02d}:00Z", *vals))
            line_no += 1
    rows.sort(key=lambda r: r[0])
    out = replay(spark, rows, SCHEMAS["sensor_sheet"], run_sensor_scores, tmp_path, 150)
    got = rows_of_spark(spark.read.parquet(f"{out}/scored").select(
        "line_no", "source_file", "sensor", "ts", "value", "score"))
    sheet = spark.createDataFrame(rows, SCHEMAS["sensor_sheet"])
    readings = type_readings(melt_sensors(drop_file_headers(sheet)))
    want = rows_of_spark(score_readings(readings, ["source_file", "sensor"], "line_no").select(
        "line_no", "source_file", "sensor", "ts", "value", "score"))
    assert got == want and sum(got.values()) == 2600
    assert any(k[-1] is not None for k in got)


def test_event_release_stream_equals_batch_ranks(spark, tmp_path):
    from sluice.functions.text import int_chunk
    from sluice.operators.ordering import flag_late, release_rank, watermark_before
    from sluice.streaming.event_order import run_event_release

    # Made-up events: ties in time, one late arrival per file, one without a time,
    # and a far-future event at the end so that every earlier event is released.
    t = 1_000_000
    rows = [(1, 1, t + 5_000, "a"), (2, 2, t, "b"), (3, 1, t + 5_000, "c"),
            (4, 2, t + 40_000, "d"), (5, 1, t + 9_000, "late"), (6, 3, None, "untimed"),
            (7, 2, t + 41_000, "e"), (8, 1, t + 12_000, "f"), (9, 3, t + 80_000, "g"),
            (10, 2, t + 45_000, "late"), (11, 1, t + 60_000, "h"), (12, 1, t + 10**9, "end")]
    out = replay(spark, rows, SCHEMAS["event_feed"], run_event_release, tmp_path, 6)

    batch = spark.createDataFrame(rows, SCHEMAS["event_feed"]).filter("time_ms is not null")
    kept = flag_late(watermark_before(batch, "time_ms", "seq", 30_000, out="watermark_ms"),
                     "time_ms", "watermark_ms").filter("not is_late")
    chunk = int_chunk(F.col("time_ms"), 10_000)
    want = release_rank(release_rank(kept, [], ["time_ms", "seq"], chunk),
                        ["source_id"], ["time_ms", "seq"], chunk, out="source_rank")
    cols = ["seq", "source_id", "time_ms", "rank", "source_rank"]
    released = spark.read.parquet(f"{out}/released")
    assert rows_of_spark(released.select(*cols)) == rows_of_spark(want.filter("seq != 12").select(*cols))
    assert sorted(r.seq for r in spark.read.parquet(f"{out}/late").collect()) == [5, 10]
    assert [r.seq for r in spark.read.parquet(f"{out}/untimed").collect()] == [6]
    # Event 8 (t + 12 s) is kept and released before event 4.
    assert sorted((r.seq, r.rank) for r in released.collect())[:4] == [(1, 2), (2, 1), (3, 3), (4, 5)]


def test_event_release_reads_latest_earlier_state_across_a_gap(spark, tmp_path):
    from sluice.streaming.event_order import release_batch

    # Made-up events in two micro-batches; the second event of the second batch is late.
    t = 5_000_000
    first = spark.createDataFrame([(1, 1, t, "a"), (2, 2, t + 50_000, "b")], SCHEMAS["event_feed"])
    second = spark.createDataFrame([(3, 1, t + 90_000, "c"), (4, 2, t + 10_000, "d")],
                                   SCHEMAS["event_feed"])
    results = []
    for name, ids in (("consecutive", (0, 1)), ("gap", (0, 2))):
        out = str(tmp_path / name)
        release_batch(spark, first, ids[0], out)
        release_batch(spark, second, ids[1], out)
        results.append(sorted((r.seq, r.rank, r.source_rank)
                              for r in spark.read.parquet(f"{out}/released").collect()))
    assert results[0] == results[1] == [(1, 1, 1), (2, 2, 1)]
