"""Flight on-time models: ingest, per-airport logistic models, online scoring and
retraining.

Flight records arrive as CSV lines. Fifteen origin airports carry models: each is
bootstrapped from a sample of history, then every arriving flight is scored with the
model its airport had at arrival time, and buffered flights retrain new versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.render import flight_prediction_text
from sluice.operators.asof import asof_latest
from sluice.operators.batches import assign_batches
from sluice.operators.models import auc_per_key, predict, train_logistic, train_released_batches, with_hashed_features
from sluice.operators.sampling import first_n_per_key, ordered_split, seeded_sample_per_key
from sluice.sources.changelog import latest_by_key
from sluice.sources.flights import accepted, allowed_origin_flights
from sluice.sources.flights import ingest_flights as _parse
from sluice.sources.tables import read_table

DIM = 10
HASH_SLOTS = 6
CAP = 200
SAMPLE = 500
SAMPLE_SEED = 42
TRAIN_SHARE = 0.2
TICK_SECONDS = 10
MIN_BATCH = 100
FEED_TOPICS = ["raw-airline-data", "ml-data-input"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def _with_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed flights that keep the stored line (for export and message texts)."""
    raw = _raw(spark, data_dir)
    return _parse(raw, keep_line=True)


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight line typed by its layout, with ``reject_reason``."""
    return _parse(_raw(spark, data_dir))


def allowed_airport_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted flights from the fifteen listed origin airports."""
    return allowed_origin_flights(ingest_flights(spark, data_dir))


def _label(arr: str = "arr_delay_new"):
    return F.when(F.col(arr).isNull() | (F.col(arr) == 0.0), F.lit(1)).otherwise(F.lit(0))


def label_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time label: 1 when the arrival delay is empty or zero."""
    return allowed_airport_flights(spark, data_dir).select(
        "line_no", "origin", "arr_delay_new", _label().alias("label"))


def flights_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable flights per listed origin, and how many use the 11-field layout."""
    return (allowed_airport_flights(spark, data_dir).groupBy("origin")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("layout") == 11).alias("eleven_field")))


def ontime_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of on-time flights per listed origin and carrier."""
    return (allowed_airport_flights(spark, data_dir).withColumn("label", _label())
            .groupBy("origin", "carrier")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("label").cast("bigint").alias("on_time"))
            .withColumn("rate", F.col("on_time") / F.col("flights")))


def flight_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, weekday, number, scheduled time, carrier, arrival delay text and origin."""
    flights = accepted(_with_line(spark, data_dir))
    return flights.select("line_no", "month", "day_of_week", "fl_num", "crs_dep_time", "carrier",
                          "origin", F.col("arr_text").alias("actual_delay"))


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current model per airport; a null weight list deletes the airport's model."""
    changes = read_table(spark, data_dir, "model_changelog")
    return latest_by_key(changes, "airport", ["written_ts", "version", "change_id"], "weights") \
        .select("airport", "version", "weights", "written_ts", "change_id")


def cap_flights_per_origin(spark: SparkSession, data_dir: str, n: int = CAP) -> DataFrame:
    """The first ``n`` flights of each listed origin in file order, with their lines."""
    flights = allowed_origin_flights(_with_line(spark, data_dir))
    capped = first_n_per_key(flights, ["origin"], ["line_no"], n)
    return capped.select("line_no", "origin", "line", F.col("position").cast("int"))


def publish_flight_feed(spark: SparkSession, data_dir: str, n: int = CAP) -> DataFrame:
    """Each capped flight to both the raw-data and the training-input topic, keyed by
    airport, with the stored line as value."""
    capped = cap_flights_per_origin(spark, data_dir, n)
    return capped.select(F.explode(F.array(*[F.lit(t) for t in FEED_TOPICS])).alias("topic"),
                         F.col("origin").alias("key"), F.col("line").alias("value"), "line_no")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = allowed_origin_flights(_with_line(spark, data_dir))
    return flights.withColumn("record", F.regexp_replace("line", '"', ""))


def sample_flights_per_origin(spark: SparkSession, data_dir: str, n: int = SAMPLE,
                              seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded sample of up to ``n`` distinct flight records per listed origin."""
    return seeded_sample_per_key(_records(spark, data_dir), ["origin"], "record", n, seed,
                                 {"line_no": F.min("line_no")}).select("origin", "record", "line_no")


def split_flights_per_origin(spark: SparkSession, data_dir: str,
                             train: float = TRAIN_SHARE) -> DataFrame:
    """The first fifth of each origin's flights in file order train, the rest test."""
    flights = allowed_airport_flights(spark, data_dir).select("line_no", "origin")
    return ordered_split(flights, ["origin"], "line_no", train).select("line_no", "origin", "part")


def features_of(flights: DataFrame) -> DataFrame:
    """Hashed weekday, carrier, origin and destination, bias, scaled distance, departure
    delay and taxi time, with the on-time label."""
    feats = with_hashed_features(
        flights, {"DAY_OF_WEEK": F.col("day_of_week"), "UNIQUE_CARRIER": F.col("carrier"),
                  "ORIGIN": F.col("origin"), "DEST": F.col("dest")},
        [F.col("distance") / 100000.0, F.coalesce("dep_delay", F.lit(0.0)),
         F.coalesce("taxi_out", F.lit(0.0))], HASH_SLOTS)
    return feats.withColumn("label", _label())


def flight_feature_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-number feature vectors and labels of the listed-airport flights."""
    return features_of(allowed_airport_flights(spark, data_dir)).select(
        "line_no", "origin", "features", "label")


def train_origin_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One L1 logistic model per origin on that origin's own flights."""
    feats = flight_feature_hashing(spark, data_dir)
    return train_logistic(feats, ["origin"], DIM).select("origin", "rows", "weights", "train_loss")


def predict_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed-airport flights scored by their origin's current model."""
    feats = flight_feature_hashing(spark, data_dir)
    models = latest_models(spark, data_dir).select(F.col("airport").alias("origin"), "version",
                                                    "weights")
    joined = feats.join(models, "origin", "inner")
    return predict(joined, dim=DIM).select("line_no", "origin", "version", "p", "prediction", "label")


def origin_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the current models per origin, ties counted half."""
    scored = predict_flights(spark, data_dir).filter(F.col("p").isNotNull())
    return auc_per_key(scored, ["origin"]).select("origin", "rows", "positives", "auc")


def pooled_flight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model over all listed airports, trained on four fifths of the flights (by
    line number) and evaluated on the held-out fifth."""
    feats = flight_feature_hashing(spark, data_dir)
    held = (F.col("line_no") % 5) == 0
    train = feats.filter(~held)
    test = feats.filter(held)
    model = train_logistic(train, [], DIM)
    # The pooled model is one row; it is attached to the test rows by a constant key.
    one = F.lit(0).alias("_one")
    scored = predict(test.withColumn("_one", F.lit(0))
                     .join(model.select(one, "weights"), "_one"), dim=DIM)
    auc = auc_per_key(scored, []).select(one, F.col("rows").alias("test_rows"), "auc")
    return (model.select(one, F.col("rows").alias("train_rows"), "weights")
            .join(auc, "_one", "left")
            .select("train_rows", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "weights",
                    F.col("auc").alias("test_auc")))


def flight_model_bootstrap(spark: SparkSession, data_dir: str, n: int = SAMPLE,
                           seed: int = SAMPLE_SEED, train: float = TRAIN_SHARE) -> DataFrame:
    """First model per listed airport: sample distinct flights, split by file order,
    train on the first part and report the AUC on the rest; published as version 1."""
    sample = sample_flights_per_origin(spark, data_dir, n, seed).select("line_no")
    feats = flight_feature_hashing(spark, data_dir).join(sample, "line_no", "inner")
    parts = ordered_split(feats, ["origin"], "line_no", train)
    models = train_logistic(parts.filter(F.col("part") == "train"), ["origin"], DIM)
    test = parts.filter(F.col("part") == "test")
    scored = predict(test.join(models.select("origin", "weights"), "origin"), dim=DIM)
    auc = auc_per_key(scored, ["origin"]).select("origin", F.col("rows").alias("test_rows"), "auc")
    return (models.join(auc, "origin", "inner")
            .select("origin", F.lit(1).cast("bigint").alias("version"), "weights",
                    F.col("rows").alias("train_rows"), "test_rows", "auc"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, the batches released at 10-second ticks once 100 flights are held."""
    flights = allowed_airport_flights(spark, data_dir).select("line_no", "origin", "received_ts")
    batched = assign_batches(flights, "origin", "received_ts", TICK_SECONDS, MIN_BATCH)
    return (batched.filter(F.col("batch_tick").isNotNull())
            .groupBy("origin", F.col("batch_tick").alias("tick"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no")))


def flight_online_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving flight scored with the model its origin had at arrival time."""
    flights = features_of(accepted(_with_line(spark, data_dir)))
    changes = read_table(spark, data_dir, "model_changelog")
    joined = asof_latest(flights, changes.withColumnRenamed("airport", "origin"), "origin",
                         "received_ts", "written_ts", ["line_no"], ["version", "change_id"],
                         ["version", "weights"], out="_model")
    scored = predict(joined.filter(F.col("_model.weights").isNotNull())
                     .withColumn("version", F.col("_model.version"))
                     .withColumn("weights", F.col("_model.weights")), dim=DIM)
    scored = scored.filter(F.col("prediction").isNotNull())
    message = flight_prediction_text(F.col("month"), F.col("day_of_week"), F.col("fl_num"),
                                     F.col("crs_dep_time"), F.col("carrier"), F.col("arr_text"),
                                     F.col("origin"), F.col("prediction"))
    return scored.select("line_no", "origin", "version", "p", "prediction", message.alias("message"))


def prediction_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model version's online predictions matched the actual label."""
    scored = flight_online_scoring(spark, data_dir)
    labels = label_on_time(spark, data_dir).select("line_no", "label")
    hit = (((F.col("prediction") == "on-time") & (F.col("label") == 1))
           | ((F.col("prediction") == "late") & (F.col("label") == 0)))
    return (scored.join(labels, "line_no", "inner").groupBy("origin", "version")
            .agg(F.count(F.lit(1)).alias("scored"), F.count_if(hit).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("scored")))


def flight_online_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh model per released training batch, published as the origin's next
    version after the newest version in the changelog."""
    flights = features_of(allowed_airport_flights(spark, data_dir))
    batched = assign_batches(flights, "origin", "received_ts", TICK_SECONDS, MIN_BATCH) \
        .filter(F.col("batch_tick").isNotNull())
    models = train_released_batches(batched, ["origin", "batch_tick"])
    base = (read_table(spark, data_dir, "model_changelog").groupBy(F.col("airport").alias("origin"))
            .agg(F.max("version").alias("_base")))
    order = Window.partitionBy("origin").orderBy("batch_tick")
    return (models.join(base, "origin", "left")
            .withColumn("version", F.coalesce("_base", F.lit(0)) + F.row_number().over(order))
            .select("origin", F.col("batch_tick").alias("tick"), "rows",
                    F.col("version").cast("bigint"), "weights"))
