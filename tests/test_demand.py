"""Trips under way per hour and the demand forecast.  Small trips are made up for the tests."""

import datetime as dt

from compare import assert_same_bag, duck_rows, spark_rows
from pyspark.sql import functions as F

from tripcraft.operators import forecast, occupancy
from tripcraft.operators.occupancy_sql import TRIPS_UNDERWAY_HOURLY_SQL
from tripcraft.plans.analytics import trips_underway_hourly
from tripcraft.plans.common import fact


def at(text):
    return dt.datetime.fromisoformat(f"2020-01-01 {text}")


def test_underway_by_hand(spark):
    trips = [("A", at("08:30"), at("09:00")), ("A", at("08:30"), at("08:45")), ("A", at("08:45"), at("12:15")), ("B", at("10:00"), at("10:30"))]
    df = spark.createDataFrame(trips, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = sorted(map(tuple, occupancy.trips_underway_hourly(df).collect()))
    assert found == [("A", at("08:00"), 2, 1.0), ("A", at("09:00"), 1, 1.0), ("A", at("10:00"), 1, 1.0), ("A", at("11:00"), 1, 1.0), ("A", at("12:00"), 1, 0.25), ("B", at("10:00"), 1, 0.5)]


def test_underway_matches_sql(spark, sf_small, duck_small, odd_root, duck_odd):
    for root, duck in ((sf_small, duck_small), (odd_root, duck_odd)):
        df = trips_underway_hourly(spark, root)
        assert_same_bag(spark_rows(df), duck_rows(duck, TRIPS_UNDERWAY_HOURLY_SQL), df.columns)


def test_forecast_beats_the_baseline_and_never_sees_the_month(spark, sf_mid):
    trips = fact(spark, sf_mid).select("pickup_location_id", "pickup_datetime")
    rows = forecast.zone_demand_forecast(trips, "2020-12").collect()
    error = lambda column: sum((r[column] - r.actual) ** 2 for r in rows)
    assert error("forecast") < error("baseline")
    zones = trips.where("pickup_datetime < '2020-12-01'").select("pickup_location_id").distinct().count()
    assert len(rows) == 31 * zones and all(r.forecast >= 0 for r in rows)
    blind = forecast.zone_demand_forecast(trips.where("pickup_datetime < '2020-12-01'"), "2020-12").collect()
    key = lambda r: (r.pickup_location_id, r.trip_date, round(r.baseline, 9), round(r.forecast, 9))
    assert set(map(key, rows)) == set(map(key, blind)) and not any(r.actual for r in blind)


def test_baseline_by_hand(spark):
    days = ["2020-11-03", "2020-11-03", "2020-11-24", "2020-11-02", "2020-10-27", "2020-12-01"]  # Tuesdays but one
    trips = spark.createDataFrame([(7, d) for d in days], "pickup_location_id long, day string").select("pickup_location_id", F.col("day").cast("timestamp_ntz").alias("pickup_datetime"))
    found = {r.trip_date.isoformat(): r for r in forecast.zone_demand_forecast(trips).collect()}
    assert len(found) == 31 and found["2020-12-08"].baseline == 3 / 4 and found["2020-12-06"].baseline == 0
    assert found["2020-12-01"].actual == 1 and found["2020-12-08"].actual == 0
