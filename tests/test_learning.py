"""Learned queries on made-up trips: held-out accuracy, separated demand
profiles and planted outliers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tripcraft.operators import learning


def _trips(spark, n=3000, seed=7):
    # Made-up trips: total grows linearly with distance and minutes, plus noise.
    rnd = random.Random(seed)
    rows = []
    start = dt.datetime(2019, 1, 7)
    for i in range(n):
        dist = rnd.uniform(0.5, 15)
        minutes = int(dist * 3 + rnd.uniform(0, 10)) + 1
        pu = rnd.choice([1, 2, 3, 4])
        t = start + dt.timedelta(hours=rnd.randrange(0, 24 * 28))
        total = 3 + 2.5 * dist + 0.4 * minutes + rnd.gauss(0, 1)
        rows.append(("Yellow", t, pu, rnd.choice([5, 6]), dist, minutes, total, dist / (minutes / 60.0),
                     t.hour, t.isoweekday() % 7 + 1, t.month))
    return spark.createDataFrame(
        rows,
        "service_type string, pickup_datetime timestamp_ntz, pickup_location_id long, dropoff_location_id long, "
        "trip_distance double, trip_duration_minutes long, total_amount double, avg_speed_mph double, "
        "pickup_hour long, pickup_day_of_week long, pickup_month long",
    )


def test_fare_model_beats_mean_on_held_out_rows(spark):
    metrics = {r.split: r for r in learning.fare_amount_model(_trips(spark)).collect()}
    test = metrics["test"]
    assert test.rows > 300
    assert test.r2 > 0.9 and test.rmse < 0.5 * test.baseline_rmse


def test_duration_model_beats_mean(spark):
    test = {r.split: r for r in learning.trip_duration_model(_trips(spark)).collect()}["test"]
    assert test.rmse < test.baseline_rmse


def test_clusters_separate_night_and_day_zones(spark):
    # Made-up pickups: zones 1-3 busy at night, zones 4-6 busy at midday.
    rows = []
    for z in range(1, 7):
        hours = [1, 2, 3] if z <= 3 else [11, 12, 13]
        for d in range(1, 8):
            for h in hours:
                rows += [(z, d, h)] * (5 + z)
    fact = spark.createDataFrame(rows, "pickup_location_id long, pickup_day_of_week long, pickup_hour long")
    got = {r.pickup_location_id: r.cluster for r in learning.zone_demand_clusters(fact, k=2).collect()}
    assert got[1] == got[2] == got[3] and got[4] == got[5] == got[6] and got[1] != got[4]


def test_planted_outlier_scores_highest(spark):
    trips = _trips(spark, n=1500)
    odd = spark.createDataFrame(
        [("Yellow", dt.datetime(2019, 1, 8, 5), 1, 5, 900.0, 3, 40.0, 18000.0, 5, 3, 1)], trips.schema
    )
    scored = learning.trip_anomaly_scores(trips.unionByName(odd))
    assert scored.count() == 1501
    top = scored.orderBy(F.col("anomaly_score").desc_nulls_last()).first()
    assert top.trip_distance == 900.0
