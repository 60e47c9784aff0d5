"""Jobs for approximate aggregates and the zone flow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcraft.operators import cleaning, demand_break, forecast, graph, occupancy, sketches, travel_times
from tripcraft.plans.common import fact, raw


def approx_fare_quantiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sketches.fare_quantiles_monthly(fact(spark, root))


def approx_distinct_routes_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sketches.distinct_routes_monthly(fact(spark, root))


def approx_heavy_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_pickup_zones(fact(spark, root))


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    return graph.zone_flow_rank(fact(spark, root))


def fare_amount_model(spark: SparkSession, root: str) -> DataFrame:
    from tripcraft.operators import learning

    return learning.fare_amount_model(fact(spark, root))


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    from tripcraft.operators import learning

    return learning.trip_duration_model(fact(spark, root))


def zone_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    from tripcraft.operators import learning

    return learning.zone_demand_clusters(fact(spark, root))


def trip_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    from tripcraft.operators import learning

    return learning.trip_anomaly_scores(fact(spark, root))


def zone_demand_forecast(spark: SparkSession, root: str, month: str = "2020-12") -> DataFrame:
    return forecast.zone_demand_forecast(fact(spark, root), month)


def trips_underway_hourly(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.trips_underway_hourly(fact(spark, root))


def cleaning_rule_preview(spark: SparkSession, root: str) -> DataFrame:
    """What changes in the monthly zone figures if yellow trips have to meet the limits of green ones."""
    return cleaning.cleaning_rule_preview(raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw"))


def zone_demand_break(spark: SparkSession, root: str) -> DataFrame:
    return demand_break.zone_demand_break(fact(spark, root))


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    return travel_times.zone_travel_times(fact(spark, root))
