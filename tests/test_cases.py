"""Fraud cases and the graph components behind them, and totals beyond 64 bits."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sluice.operators.components import connected_components
from sluice.plans.city import running_alerts
from sluice.plans.fraud import alert_cases, window_alerts
from sluice.sources.tables import SCHEMAS
from sluice.sources.transfers import ingest_city_transfers

T0 = dt.datetime(2026, 3, 1)


def grouped(nodes, linked):
    """Components by plain search."""
    left, found = set(nodes), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            node = todo.pop()
            group.add(node)
            near = {other for other in left if linked(node, other)}
            left -= near
            todo += near
        found.append(group)
    return found


def test_components_equal_plain_search(spark):
    rnd = random.Random(1)
    edges = {(rnd.randrange(200), rnd.randrange(200)) for _ in range(110)} | {(i, i + 1) for i in range(300, 360)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(list(edges), "a int, b int")).collect()}
    nodes = {n for edge in edges for n in edge}
    want = {n: min(group) for group in grouped(nodes, lambda a, b: (a, b) in edges or (b, a) in edges) for n in group}
    assert got == want


def test_cases_equal_linking_all_pairs_of_alerts(spark):
    rnd = random.Random(7)
    # Made-up transfers of few accounts, so that alerts of different pairs often share one.
    rows = [(T0 + dt.timedelta(seconds=rnd.randrange(6 * 3600)), rnd.randrange(9), rnd.randrange(9), rnd.randrange(9000), i)
            for i in range(700)]
    transfers = spark.createDataFrame(rows, "ts timestamp, origin int, target int, amount int, offset_id long")
    alerts = window_alerts(transfers)
    plain = [(r.window_start, r.origin, r.target, r.window_end, tuple((t.offset_id, t.amount) for t in r.transfers))
             for r in alerts.collect()]
    want = []
    for case in grouped(plain, lambda a, b: a[0] < b[3] and b[0] < a[3] and {a[1], a[2]} & {b[1], b[2]}):
        evidence = {t for alert in case for t in alert[4]}
        want.append((*min(case)[:3], max(a[3] for a in case), sorted({x for a in case for x in a[1:3]}), len(case),
                     len(evidence), sum(amount for _, amount in evidence)))
    assert sorted(map(tuple, alert_cases(alerts).collect())) == sorted(want) and len(want) > 5


def test_totals_beyond_64_bits_still_alert(spark):
    big = 2**63 - 1
    # Made-up transfers whose total leaves the 64-bit range and comes back.
    lines = [f"1 2 {big}", f"1 2 {big}", f"1 2 -{big}"]
    raw = spark.createDataFrame([(i, "SF", T0 + dt.timedelta(days=i), line) for i, line in enumerate(lines)],
                                SCHEMAS["city_transfers"])
    found = running_alerts(ingest_city_transfers(raw)).orderBy("offset_id").collect()
    assert [r.total for r in found] == [big, None, big] and str(2 * big) in found[1].alert


def test_far_times_do_not_stop_the_sensor_stream(spark, tmp_path):
    from sluice.streaming.sensor_scores import run_sensor_scores

    # Made-up sheet with a date that Python's nanosecond times cannot hold.
    rows = [(0, "f", "date", *["h"] * 10), (1, "f", "9999-12-31T23:59:59Z", *["1.5"] * 10)]
    spark.createDataFrame(rows, SCHEMAS["sensor_sheet"]).write.parquet(str(tmp_path / "in"))
    run_sensor_scores(spark, *[str(tmp_path / name) for name in ("in", "out", "checkpoint")])
    found = spark.read.parquet(str(tmp_path / "out" / "scored")).select(F.year("ts")).distinct().collect()
    assert [r[0] for r in found] == [9999]
