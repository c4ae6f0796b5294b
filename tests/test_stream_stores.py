"""Stream jobs that keep stores: results must not depend on how messages fall into micro-batches."""

import datetime as dt
import random

from compare import rows_of_spark
from pyspark.sql import functions as F

from sluice.operators.models import fit_logistic
from sluice.plans.flights import DIM
from sluice.sources.tables import SCHEMAS
from sluice.streaming.city_landing import MESSAGE, run_city_landing
from sluice.streaming.measurements import current_measurements, run_measurements
from sluice.streaming.online_models import run_online_models

T0 = dt.datetime(2026, 3, 1)


def test_messages_land_once_whatever_batch_and_topic_order(spark, tmp_path):
    # Made-up messages: (id, topic, text); copies arrive in the same and in later micro-batches.
    batches = [[(1, "A", "1 2 3"), (1, "A", "1 2 3"), (2, "B", "x 2 3")], [(3, "B", "1 2 3"), (1, "A", "1 2 3")],
               [(2, "B", "x 2 3"), (4, "A", "1 2"), (3, "B", "1 2 3")]]
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for topic in "AB":
        spark.createDataFrame([], MESSAGE).write.parquet(f"{source}/topic={topic}")
    for batch in batches:
        for topic in "AB":
            rows = [(i, T0, line) for i, t, line in batch if t == topic]
            spark.createDataFrame(rows, MESSAGE).write.mode("append").parquet(f"{source}/topic={topic}")
        run_city_landing(spark, source, ["A", "B"], out, str(tmp_path / "checkpoint"))
    accepted = spark.read.parquet(f"{out}/accepted").select("offset_id", "city", "amount").collect()
    rejected = spark.read.parquet(f"{out}/rejected").select("offset_id", "reject_reason").collect()
    assert sorted(map(tuple, accepted)) == [(1, "A", 3), (3, "B", 3)]
    assert sorted(map(tuple, rejected)) == [(2, "account"), (4, "fields")]


def test_late_controls_and_points_correct_what_was_written(spark, tmp_path):
    second = lambda s: int((T0 + dt.timedelta(seconds=s)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    # Made-up points of two keys: a late one, two at one time, one in the year 9999, and a bad line.
    points = [(1, f"{second(10)},a,1"), (2, f"{second(20)},a,2"), (3, f"{second(10) + 500},a,4"), (4, f"{second(20)},a,8"),
              (5, "253402300799000,b,3"), (6, "no point")]
    controls = [(1, T0 + dt.timedelta(seconds=15), "a 10"), (2, T0 + dt.timedelta(seconds=5), "a 2"),
                (3, T0, "b 7"), (4, T0, "bad")]
    results = []
    for name, order in {"points first": "ppcc", "controls first": "ccpp", "mixed": "pcpc"}.items():
        root = tmp_path / name.replace(" ", "-")
        left = {"p": [points[:2], points[2:]], "c": [controls[:2], controls[2:]]}
        schema = {"p": SCHEMAS["sensor_points"], "c": SCHEMAS["gain_controls"]}
        for kind in "pc":
            spark.createDataFrame([], schema[kind]).write.parquet(str(root / kind))
        for kind in order:
            spark.createDataFrame(left[kind].pop(0), schema[kind]).write.mode("append").parquet(str(root / kind))
            run_measurements(spark, str(root / "p"), str(root / "c"), str(root / "out"), str(root / "checkpoint"))
        found = current_measurements(spark, str(root / "out")).select(
            "measurement", "key", F.unix_millis("time").alias("ms"), "value")
        results.append(sorted(map(tuple, found.collect())))
        assert spark.read.parquet(str(root / "out" / "quarantine")).count() == 2
    far = 253402300799000
    assert results[0] == results[1] == results[2] == sorted([
        ("sensors", "a", second(10), 1.0), ("sensors", "a", second(10) + 500, 4.0), ("sensors", "a", second(20), 8.0),
        ("sensors", "b", far, 3.0), ("summedSensors", "a", second(10), 5.0), ("summedSensors", "a", second(20), 10.0),
        ("summedSensors", "b", far, 3.0), ("amplifiedSensors", "a", second(10), 2.0),
        ("amplifiedSensors", "a", second(10) + 500, 8.0), ("amplifiedSensors", "a", second(20), 80.0),
        ("amplifiedSensors", "b", far, 21.0)])


def test_points_of_an_hour_share_files_whatever_their_keys(spark, tmp_path):
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    # Made-up points: 40 keys in each of 12 hours.
    points = [(h * 40 + k, f"{start + h * 3_600_000 + k},key{k},1") for h in range(12) for k in range(40)]
    for name, rows in (("points", points), ("controls", [])):
        schema = SCHEMAS["sensor_points" if name == "points" else "gain_controls"]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / name))
    # Few points would otherwise be merged into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run_measurements(spark, str(tmp_path / "points"), str(tmp_path / "controls"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 12 <= len(list((tmp_path / "out" / "_state" / "points").rglob("*.parquet"))) < 12 + partitions
    assert current_measurements(spark, str(tmp_path / "out")).count() == 12 * 40 * 2 + 12 * 40


def test_online_models_do_not_depend_on_micro_batches(spark, tmp_path):
    rnd = random.Random(5)
    # Made-up flights of two airports, four a second; late departures arrive late.
    flights = []
    for i in range(1200):
        delay = max(0, round(rnd.gauss(-5, 20)))
        flights.append((i, T0 + dt.timedelta(milliseconds=250 * i),
                        f'3,{i % 7},"AA","{i}","{"ATL" if i % 3 else "SEA"}","JFK","0900",{delay},12,{delay if delay > 5 else 0},500'))
    changelog = str(tmp_path / "changelog")
    spark.createDataFrame([(1, "ATL", 4, [0.0] * DIM, T0), (2, "SEA", 2, [1.0], T0)],
                          SCHEMAS["model_changelog"]).write.parquet(changelog)
    results = []
    for cuts in ([0, 1200], [0, 333, 334, 1200]):
        root = tmp_path / str(len(cuts))
        for low, high in zip(cuts, cuts[1:]):
            spark.createDataFrame(flights[low:high], SCHEMAS["flight_lines"]).write.mode("append").parquet(str(root / "in"))
            run_online_models(spark, str(root / "in"), changelog, str(root / "out"), str(root / "checkpoint"))
        results.append(tuple(rows_of_spark(spark.read.parquet(str(root / "out" / name)).drop("batch", "rows"), 6)
                             for name in ("predictions", "models")))
    assert results[0] == results[1]
    predictions, models = results[0]
    trained = {(origin, version): time for origin, version, _, time in models}
    # About 27 flights of ATL arrive per tick, so every fourth tick releases a batch.
    assert {version for origin, version in trained if origin == "ATL"} == set(range(5, 5 + len(trained) // 2 + 2))
    arrived = {i: time for i, time, _ in flights}
    for line_no, origin, version, trained_at, *_ in predictions:
        assert trained.get((origin, version)) == trained_at and (trained_at or T0) <= arrived[line_no]
    # A model that cannot be applied gives no row; SEA is scored from its first own model on.
    assert all(trained_at for _, origin, _, trained_at, *_ in predictions if origin == "SEA")


def test_models_in_memory_equal_distributed_training(spark):
    from sluice.operators.models import train_logistic

    rnd = random.Random(2)
    rows = [([1.0, rnd.gauss(0, 1), 0.0], int(rnd.random() < 0.4)) for _ in range(300)]
    model = train_logistic(spark.createDataFrame(rows, "features array<double>, label int"), [], 3).first()
    import numpy as np
    own = fit_logistic(np.array([x for x, _ in rows]), np.array([y for _, y in rows], dtype=float))
    assert np.allclose(own, model["weights"], atol=1e-9)
