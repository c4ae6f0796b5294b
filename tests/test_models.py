"""Model quality: losses never exceed the zero model's, held-out AUC is useful, and
other keys never affect a key's model."""

import math

from pyspark.sql import functions as F

from sluice.operators.models import train_logistic
from sluice.plans import flights


def test_per_origin_training(spark, data_root):
    d = f"{data_root}/sf0.01"
    models = flights.train_origin_models(spark, d).collect()
    assert len(models) == 15
    feats = {r["origin"]: r for r in flights.flight_feature_hashing(spark, d)
             .groupBy("origin").agg(F.collect_list(F.struct("features", "label")).alias("rows")).collect()}
    for m in models:
        assert m["train_loss"] <= math.log(2)
        rows = feats[m["origin"]]["rows"]
        losses = []
        for r in rows:
            margin = sum(w * x for w, x in zip(m["weights"], r["features"]))
            losses.append(math.log1p(math.exp(-abs(margin))) + max(margin, 0) - r["label"] * margin)
        assert abs(sum(losses) / len(losses) - m["train_loss"]) < 1e-9
        assert m["rows"] == len(rows)


def test_keys_are_independent(spark):
    a = [("a", [1.0, float(i % 3)], i % 2) for i in range(40)]
    b = [("b", [1.0, float(i % 5)], (i + 1) % 2) for i in range(40)]
    df = spark.createDataFrame(a + b, "k string, features array<double>, label int")
    alone = spark.createDataFrame(a, "k string, features array<double>, label int")
    both = {r["k"]: r["weights"] for r in train_logistic(df, ["k"], 2).collect()}
    single = train_logistic(alone, ["k"], 2).first()["weights"]
    assert all(abs(x - y) < 1e-12 for x, y in zip(both["a"], single))


def test_pooled_model_generalises(spark, data_root):
    r = flights.pooled_flight_model(spark, f"{data_root}/sf0.01").first()
    assert r["test_auc"] >= 0.65 and len(r["weights"]) == 10


def test_bootstrap_models(spark, data_root):
    got = flights.flight_model_bootstrap(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == 15
    for r in got:
        assert r["version"] == 1 and r["train_rows"] >= 1 and r["test_rows"] >= 1
        if r["test_rows"] >= 200 and r["auc"] is not None:
            assert r["auc"] >= 0.6


def test_online_retrain_versions(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = flights.flight_online_retrain(spark, d)
    batches = flights.training_batches(spark, d)
    assert got.count() == batches.count()
    assert got.join(batches, ["origin", "tick", "rows"]).count() == batches.count()


def test_large_key_path_matches_small(spark, monkeypatch):
    import sluice.operators.models as models
    rows = [(f"k{i % 7}", [1.0, float(i % 3), float(i % 5) / 4], (i * 7) % 3 % 2) for i in range(140)]
    df = spark.createDataFrame(rows, "k string, features array<double>, label int")
    small = {r["k"]: r for r in train_logistic(df, ["k"], 3, epochs=5).collect()}
    monkeypatch.setattr(models, "BROADCAST_KEYS", 0)
    large = {r["k"]: r for r in models.train_logistic(df, ["k"], 3, epochs=5).collect()}
    assert small.keys() == large.keys()
    for k in small:
        assert small[k]["rows"] == large[k]["rows"]
        assert all(abs(a - b) < 1e-9 for a, b in zip(small[k]["weights"], large[k]["weights"]))
        assert abs(small[k]["train_loss"] - large[k]["train_loss"]) < 1e-9
