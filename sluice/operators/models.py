"""Per-key logistic models trained, applied and evaluated as Spark jobs.

Training is full-batch proximal gradient descent: each pass is one aggregation of
gradient sums per key over the data (partial aggregation first, so a busy key costs
no more than its share of tasks), followed by a soft-threshold step for the L1 term.
Features are scaled per key by their root mean square, which makes the step size
``1 / L`` with ``L = d / 4`` a guaranteed descent step: the objective never rises
above that of the zero model.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.running import running_aggregates
from sluice.session import cut_lineage

# Keys at most this many are broadcast to the data in each training pass.
BROADCAST_KEYS = 200_000


def hash_slot(name: str, value: Column, dim: int) -> Column:
    """Slot of ``name=value``: the first 8 hex digits of its MD5, unsigned, mod ``dim``."""
    digest = F.md5(F.concat(F.lit(f"{name}="), value))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(dim))


def with_hashed_features(df: DataFrame, categorical: dict[str, Column], numeric: list[Column],
                         dim: int = 6, out: str = "features") -> DataFrame:
    """Add ``out``: ``dim`` hashed category counts, a bias of 1.0, then the numbers.

    Slots are computed once per row in their own projection; the counts then only
    compare small integers.
    """
    names = [f"_slot{i}" for i in range(len(categorical))]
    staged = df.withColumns({n: hash_slot(name, value, dim)
                             for n, (name, value) in zip(names, categorical.items())})
    counts = [reduce(lambda a, b: a + b, [F.when(F.col(n) == i, F.lit(1.0)).otherwise(F.lit(0.0))
                                          for n in names]) for i in range(dim)]
    vector = F.array(*counts, F.lit(1.0), *[c.cast("double") for c in numeric])
    return staged.withColumn(out, vector).drop(*names)


def _dot(weights: list[Column], xs: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [w * x for w, x in zip(weights, xs)])


def log_loss(margin: Column, label: Column) -> Column:
    """Numerically stable logistic loss of a margin ``w.x`` for a 0/1 label."""
    return (F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0))
            - label.cast("double") * margin)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def _soft_threshold(w, thr):
    return np.sign(w) * np.maximum(np.abs(w) - thr, 0.0)


def train_logistic(df: DataFrame, keys: list[str], dim: int, features: str = "features",
                   label: str = "label", epochs: int = 20, l1: float = 1e-5) -> DataFrame:
    """One L1-penalised logistic regression per key, fitted from zero weights.

    Returns ``keys``, ``rows``, ``weights`` (array of ``dim``) and ``train_loss``, the
    mean log loss of the returned weights on the key's rows.

    Each pass aggregates ``mean((p - y) x)`` per key over the cached training matrix.
    With at most ``BROADCAST_KEYS`` keys the weights stay on the driver between passes
    and are broadcast to the data, as MLlib does for a single model; beyond that they
    stay a DataFrame joined by key and cut from its lineage after every pass.
    """
    spark = df.sparkSession
    const_key = not keys
    if const_key:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    data = df.select(*keys, *[F.col(features)[i].alias(f"x{i}") for i in range(dim)],
                     F.col(label).cast("double").alias("y")).persist()
    xs = [F.col(f"x{i}") for i in range(dim)]
    stats = (data.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("rows"),
                  *[F.sqrt(F.avg(x * x)).alias(f"s{i}") for i, x in enumerate(xs)]))
    # At most BROADCAST_KEYS + 1 rows of the per-key table reach the driver.
    head = stats.limit(BROADCAST_KEYS + 1).collect()
    if len(head) <= BROADCAST_KEYS:
        out = _train_small(spark, data, head, stats, keys, dim, epochs, l1)
    else:
        out = _train_large(data, cut_lineage(stats), keys, dim, epochs, l1)
    data.unpersist()
    return out.drop("_all") if const_key else out


def _grad_columns(dim: int):
    v = [F.col(f"v{i}") for i in range(dim)]
    xs = [F.col(f"x{i}") for i in range(dim)]
    resid = sigmoid(_dot(v, xs)) - F.col("y")
    return [F.avg(resid * x).alias(f"g{i}") for i, x in enumerate(xs)]


def _train_small(spark, data: DataFrame, rows: list, stats: DataFrame, keys: list[str], dim: int,
                 epochs: int, l1: float) -> DataFrame:
    key_of = [tuple(r[k] for k in keys) for r in rows]
    scale = np.array([[r[f"s{i}"] or 0.0 for i in range(dim)] for r in rows], dtype=float)
    used = (scale > 0).sum(axis=1).clip(min=1)
    scale[scale <= 0] = 1.0
    step = 4.0 / used
    w = np.zeros((len(rows), dim))
    key_schema = stats.select(*keys).schema
    schema = key_schema.fields + [T.StructField(f"v{i}", T.DoubleType()) for i in range(dim)]
    index = {k: j for j, k in enumerate(key_of)}
    for _ in range(epochs):
        v = w / scale
        table = spark.createDataFrame([(*key_of[j], *map(float, v[j])) for j in range(len(rows))],
                                      T.StructType(schema))
        grads = data.join(F.broadcast(table), keys, "inner").groupBy(*keys).agg(*_grad_columns(dim))
        g = np.zeros_like(w)
        for r in grads.collect():
            g[index[tuple(r[k] for k in keys)]] = [r[f"g{i}"] for i in range(dim)]
        g_scaled = g / scale
        w = _soft_threshold(w - step[:, None] * g_scaled, step[:, None] * l1 / scale)
    v = w / scale
    final = spark.createDataFrame(
        [(*key_of[j], [float(x) for x in v[j]]) for j in range(len(rows))],
        T.StructType(key_schema.fields + [T.StructField("weights", T.ArrayType(T.DoubleType()))]))
    counts = spark.createDataFrame([(*key_of[j], int(rows[j]["rows"])) for j in range(len(rows))],
                                   T.StructType(key_schema.fields + [T.StructField("rows", T.LongType())]))
    return _with_loss(data, counts, final, keys, dim, broadcast=True)


def _train_large(data: DataFrame, stats: DataFrame, keys: list[str], dim: int, epochs: int,
                 l1: float) -> DataFrame:
    scale = [F.when(F.col(f"s{i}") > 0, F.col(f"s{i}")).otherwise(F.lit(1.0)) for i in range(dim)]
    used = reduce(lambda a, b: a + b,
                  [F.when(F.col(f"s{i}") > 0, 1.0).otherwise(0.0) for i in range(dim)])
    weights = cut_lineage(stats.select(
        *keys, (F.lit(4.0) / F.greatest(used, F.lit(1.0))).alias("step"),
        *[s.alias(f"s{i}") for i, s in enumerate(scale)],
        *[F.lit(0.0).alias(f"w{i}") for i in range(dim)]))
    data = data.repartition(*keys).persist()
    for _ in range(epochs):
        v = weights.select(*keys, *[(F.col(f"w{i}") / F.col(f"s{i}")).alias(f"v{i}")
                                    for i in range(dim)])
        grads = data.join(v, keys, "inner").groupBy(*keys).agg(*_grad_columns(dim))
        nxt = weights.join(grads, keys, "left")
        cols = []
        for i in range(dim):
            g = F.coalesce(F.col(f"g{i}"), F.lit(0.0)) / F.col(f"s{i}")
            moved = F.col(f"w{i}") - F.col("step") * g
            thr = F.col("step") * F.lit(l1) / F.col(f"s{i}")
            cols.append((F.signum(moved) * F.greatest(F.abs(moved) - thr, F.lit(0.0))).alias(f"w{i}"))
        weights = cut_lineage(nxt.select(*keys, "step", *[f"s{i}" for i in range(dim)], *cols))
    data.unpersist()
    final = weights.select(*keys, F.array(*[F.col(f"w{i}") / F.col(f"s{i}") for i in range(dim)])
                           .alias("weights"))
    return _with_loss(data, stats, final, keys, dim, broadcast=False)


def _with_loss(data: DataFrame, stats: DataFrame, final: DataFrame, keys: list[str], dim: int,
               broadcast: bool) -> DataFrame:
    model = F.broadcast(final) if broadcast else final
    margin = _dot([F.col("weights")[i] for i in range(dim)], [F.col(f"x{i}") for i in range(dim)])
    losses = (data.join(model, keys, "inner").groupBy(*keys)
              .agg(F.avg(log_loss(margin, F.col("y"))).alias("train_loss")))
    return stats.select(*keys, "rows").join(final, keys).join(losses, keys)


def fit_logistic(x: np.ndarray, y: np.ndarray, epochs: int = 20, l1: float = 1e-5) -> np.ndarray:
    """The weights that ``train_logistic`` finds, for rows that are held in memory."""
    scale = np.sqrt((x * x).mean(axis=0))
    step = 4.0 / max((scale > 0).sum(), 1)
    scale[scale <= 0] = 1.0
    x, weights = x / scale, np.zeros(x.shape[1])
    for _ in range(epochs):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ weights, -700, 700)))
        weights = _soft_threshold(weights - step * (x.T @ (p - y)) / len(y), step * l1 / scale)
    return weights / scale


def train_released_batches(df: DataFrame, keys: list[str], features: str = "features", label: str = "label",
                           epochs: int = 20, l1: float = 1e-5) -> DataFrame:
    """One model per released training batch: ``keys, rows, weights``.

    A batch holds what arrived for one key between two ticks, so it fits in a task, and all batches
    are trained side by side in one pass over the data. Use ``train_logistic`` for keys of any size.
    """
    def fit(key: tuple, rows: pa.Table) -> pa.Table:
        x = np.stack(rows[features].to_numpy()).astype(float)
        weights = fit_logistic(x, rows[label].to_numpy().astype(float), epochs, l1)
        return pa.table({**{name: pa.array([value.as_py()], value.type) for name, value in zip(keys, key)},
                         "rows": [len(x)], "weights": [weights.tolist()]})

    schema = T.StructType(df.select(*keys).schema.fields + [
        T.StructField("rows", T.LongType()), T.StructField("weights", T.ArrayType(T.DoubleType()))])
    return df.select(*keys, features, label).groupBy(*keys).applyInArrow(fit, schema)


def predict(df: DataFrame, weights: str = "weights", features: str = "features",
            dim: int = 10, cutoff: float = 0.5) -> DataFrame:
    """Add ``p`` = sigmoid(w.x) and ``prediction`` (``on-time`` when p > cutoff, else
    ``late``); both are null when the weight list is not ``dim`` long."""
    ok = F.size(F.col(weights)) == dim
    margin = _dot([F.col(weights)[i] for i in range(dim)], [F.col(features)[i] for i in range(dim)])
    p = F.when(ok, sigmoid(margin))
    return (df.withColumn("p", p)
            .withColumn("prediction", F.when(F.col("p").isNotNull(),
                                             F.when(F.col("p") > cutoff, F.lit("on-time"))
                                             .otherwise(F.lit("late")))))


def auc_per_key(df: DataFrame, keys: list[str], label: str = "label", p: str = "p",
                chunks: int = 4096) -> DataFrame:
    """Exact area under the ROC curve per key with ties counted one half.

    Rows are first reduced to positive and negative counts per distinct score; the
    negatives below each score come from a chunked running sum over score ranges.
    Returns ``keys``, ``rows``, ``positives`` and ``auc`` (null with one class only).
    """
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    per_score = (df.groupBy(*keys, F.col(p).alias("_p"))
                 .agg(F.sum(F.col(label).cast("bigint")).alias("_pos"),
                      F.sum((1 - F.col(label)).cast("bigint")).alias("_neg")))
    chunk = F.least(F.floor(F.col("_p") * chunks), F.lit(chunks - 1)).cast("bigint")
    run = running_aggregates(per_score, keys, ["_p"], chunk, sums={"_negs": "_neg"}, position=None)
    credit = F.col("_pos") * (F.col("_negs") - F.col("_neg") + F.col("_neg") * 0.5)
    out = (run.groupBy(*keys)
           .agg(F.sum(F.col("_pos") + F.col("_neg")).alias("rows"),
                F.sum("_pos").alias("positives"), F.sum("_neg").alias("_n"),
                F.sum(credit).alias("_credit"))
           .withColumn("auc", F.when((F.col("positives") > 0) & (F.col("_n") > 0),
                                     F.col("_credit") / (F.col("positives") * F.col("_n"))))
           .drop("_n", "_credit"))
    return out.drop("_all") if keys == ["_all"] else out
