"""Learned views of the trip fact: fare and duration regressors, weekly
demand-profile clusters of pickup zones, and per-trip anomaly scores.

Training and scoring run on Spark ML (distributed fitting with tree
aggregation); norms for anomaly scores are per-group approximate
percentiles, stored once and joined back to every trip.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.operators.reports import SUSPICIOUS_RULES
from tripcraft.functions import any_rule
from tripcraft.session import fresh_dir
from tripcraft.sources.sinks import sink_table


def is_plausible() -> F.Column:
    """Whether a trip breaks no plausibility rule and has a positive total."""
    rules = [F.col(c) > F.lit(v) for c, v, _ in SUSPICIOUS_RULES]
    return F.coalesce(~any_rule(rules) & (F.col("total_amount") > 0), F.lit(False))


def _zone_index(c: str) -> F.Column:
    # Zone ids are small non-negative integers; unknown or NULL ids share slot 0.
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def _regressor(label: str, numeric: list[str], categorical: list[str]) -> Pipeline:
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in categorical], outputCol="features",
                          handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=0.01, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[enc, asm, lr])


def _prepare(fact: DataFrame, label: str, numeric: list[str], categorical: list[str], test_share: float) -> DataFrame:
    cols = [F.col(label).cast("double").alias(label)] + [F.col(c).cast("double").alias(c) for c in numeric]
    cols += [_zone_index(c).alias(f"{c}_ix") for c in categorical]
    held_out = F.pmod(F.xxhash64(*fact.columns), F.lit(10_000)) < test_share * 10_000
    return fact.select(*cols, is_plausible().alias("plausible"), held_out.alias("held_out")).where(F.col(label).isNotNull())


def train_and_evaluate(fact: DataFrame, name: str, label: str, numeric: list[str], categorical: list[str],
                       test_share: float = 0.2) -> DataFrame:
    """Fit a regularised linear model on plausible trips and report its errors.

    A hash of all columns holds trips out, so copies of a trip stay on one side.  The split ``test`` has the plausible
    trips held out, ``test_all`` every trip held out.  ``baseline_rmse`` is the error of predicting the training mean.
    """
    data = _prepare(fact, label, numeric, categorical, test_share)
    train = data.where("plausible AND NOT held_out")
    model = _regressor(label, numeric, categorical).fit(train)
    mean = train.agg(F.avg(label)).first()[0]
    splits = F.when(~F.col("held_out"), F.array(F.lit("train"))).when(F.col("plausible"), F.array(F.lit("test"), F.lit("test_all"))).otherwise(F.array(F.lit("test_all")))
    error = F.col(label) - F.col("prediction")
    return (
        model.transform(data.where("plausible OR held_out")).select(label, "prediction", F.explode(splits).alias("split"))
        .groupBy(F.lit(name).alias("model"), "split")
        .agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(error**2)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
             (1 - F.avg(error**2) / F.var_pop(label)).alias("r2"), F.sqrt(F.avg((F.col(label) - mean) ** 2)).alias("baseline_rmse"))
    )


def fare_amount_model(fact: DataFrame) -> DataFrame:
    """Trip total from distance, duration, hour, weekday and both zones."""
    return train_and_evaluate(
        fact, "fare_amount_model", "total_amount", ["trip_distance", "trip_duration_minutes"],
        ["pickup_hour", "pickup_day_of_week", "pickup_location_id", "dropoff_location_id"],
    )


def trip_duration_model(fact: DataFrame) -> DataFrame:
    """Trip minutes from pickup hour, weekday, month, both zones and distance."""
    return train_and_evaluate(
        fact, "trip_duration_model", "trip_duration_minutes", ["trip_distance"],
        ["pickup_hour", "pickup_day_of_week", "pickup_month", "pickup_location_id", "dropoff_location_id"],
    )


SLOTS = 7 * 24


def zone_demand_clusters(fact: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Cluster pickup zones by their share of pickups in each of the 168 week hours.

    Profiles come from one aggregation per (zone, week hour); each zone's at
    most 168 counts are gathered into a fixed-length share vector, and
    k-means with cosine distance groups zones whose weekly shape is alike,
    whatever their volume.
    """
    slot = ((F.col("pickup_day_of_week") - 1) * 24 + F.col("pickup_hour")).cast("int")
    counts = fact.groupBy("pickup_location_id", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    per_zone = counts.groupBy("pickup_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("m"), F.sum("n").alias("trips")
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0)).cast("double") / F.col("trips"),
    )
    features = per_zone.select(
        "pickup_location_id", F.col("trips").cast("long").alias("trips"), array_to_vector(profile).alias("features")
    ).cache()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", distanceMeasure="cosine").fit(features)
    return model.transform(features).select(
        "pickup_location_id", F.col("cluster").cast("long").alias("cluster"), "trips"
    )


ANOMALY_FEATURES = [
    ("avg_speed_mph", "z_speed"),
    ("trip_distance", "z_distance"),
    ("total_amount", "z_fare"),
    ("trip_duration_minutes", "z_duration"),
]


def trip_anomaly_scores(fact: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Robust z-scores of speed, distance, fare and duration for every trip.

    Norms are learned per ``group`` (default service and pickup hour): the
    median and the median absolute deviation (scaled by 1.4826) of each
    measure.  ``anomaly_score`` is the largest absolute z-score of a trip.
    The norms are stored, so that Spark knows their size when it plans the joins.
    """
    folder = fresh_dir(fact.sparkSession, "trip-norms")
    group = group or ["service_type", "pickup_hour"]
    med = sink_table(fact.groupBy(*group).agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, 10_000).alias(f"med_{c}") for c, _ in ANOMALY_FEATURES]
    ), f"{folder}/medians")
    dev = fact.join(med, group).groupBy(*group).agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"med_{c}")), 0.5, 10_000).alias(f"mad_{c}")
          for c, _ in ANOMALY_FEATURES]
    )
    norms = sink_table(med.join(dev, group), f"{folder}/norms")
    scored = fact.join(norms, group, "left")
    zs = []
    for c, z in ANOMALY_FEATURES:
        scale = F.col(f"mad_{c}") * F.lit(1.4826)
        zs.append(F.when(scale > 0, F.abs(F.col(c) - F.col(f"med_{c}")) / scale).alias(z))
    out = scored.select(
        "service_type", "pickup_datetime", "pickup_location_id", "dropoff_location_id",
        *[c for c, _ in ANOMALY_FEATURES], *zs,
    )
    return out.withColumn("anomaly_score", F.greatest(*[F.col(z) for _, z in ANOMALY_FEATURES]))
