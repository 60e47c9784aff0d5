"""Jobs for dimensions, reports and data-quality checks over a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcraft.operators import dimensions, quality, reports, staging
from tripcraft.plans.common import fact, raw
from tripcraft.session import fresh_dir
from tripcraft.sources.sinks import sink_table


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "zone_lookup")


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_zones(raw(spark, root, "zone_lookup"))


def dim_zones(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = out or fresh_dir(spark, "dim_zones")
    return sink_table(dimensions.dim_zones(raw(spark, root, "zone_lookup")), f"{base}/dim_zones")


def dim_date(spark: SparkSession, root: str, first: str = "2019-01-01", last: str = "2020-12-31") -> DataFrame:
    return dimensions.dim_date(spark, raw(spark, root, "holiday_calendar"), first, last)


def dim_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_payment_type(fact(spark, root))


def dim_vendor(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_vendor(fact(spark, root))


def dim_passenger_count(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_passenger_count(fact(spark, root))


def borough_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the zones with borough keys; return the borough table."""
    base = out or fresh_dir(spark, "borough_dimension")
    boroughs, zones = dimensions.snowflake_boroughs(raw(spark, root, "zone_lookup"))
    sink_table(zones, f"{base}/dim_zones_snowflaked")
    return sink_table(boroughs, f"{base}/dim_boroughs")


def revenue_by_hour(spark: SparkSession, root: str, since: str = "2019-01-01 00:00:00", k: int = 20) -> DataFrame:
    return reports.revenue_by_hour(fact(spark, root), since, k)


def suspicious_trips(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return reports.suspicious_trips(fact(spark, root), k)


def suspicious_trips_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.suspicious_trips(fact(spark, root), None)


def zone_popularity(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_popularity(reports.zone_popularity(fact(spark, root), raw(spark, root, "zone_lookup")))


def month_borough_revenue(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    return reports.month_borough_revenue(fact(spark, root), dim_date(spark, root), _zones(spark, root), year)


def borough_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.borough_revenue(fact(spark, root), _zones(spark, root))


def distance_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return reports.distance_by_payment(fact(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(fact(spark, root))


def trips_with_zones(spark: SparkSession, root: str) -> DataFrame:
    return reports.trips_with_zones(fact(spark, root), _zones(spark, root))


def route_flows_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.route_flows_monthly(fact(spark, root))


def top_pickup_zones_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_pickup_zones_monthly(fact(spark, root))


def zone_revenue_month_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_revenue_month_change(fact(spark, root))


def service_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.service_share_monthly(fact(spark, root))


def hourly_weekday_demand(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_weekday_demand(fact(spark, root))


def tip_rate_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return reports.tip_rate_by_borough(fact(spark, root), _lookup(spark, root))


def airport_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.airport_trips_monthly(fact(spark, root), _lookup(spark, root))


def daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_revenue_running_total(fact(spark, root))


def payment_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_mix_monthly(fact(spark, root))


def zone_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_peak_hour(fact(spark, root))


def staging_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the rejected raw rows with their reasons; return the stored table."""
    base = out or fresh_dir(spark, "staging_quarantine")
    q = staging.staging_quarantine(raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw"))
    return sink_table(q, f"{base}/staging_quarantine")


def staging_tests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store both staging tables, then run the ten data tests on them; a failing test raises."""
    base = out or fresh_dir(spark, "staging_tests")
    g = sink_table(staging.stage_green(raw(spark, root, "green_trips_raw")), f"{base}/stg_green_tripdata")
    y = sink_table(staging.stage_yellow(raw(spark, root, "yellow_trips_raw")), f"{base}/stg_yellow_tripdata")
    results = quality.staging_tests(g, y)
    quality.assert_tests_pass(results)
    return results


def raw_null_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_null_checks(raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw"))


def raw_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_accepted_values(raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw"))


def duplicate_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_raw_trips(raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw"))


def zone_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality.zone_relationships(fact(spark, root), raw(spark, root, "zone_lookup"))


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_row_counts(raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw"))


def feed_month_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_month_inventory(raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw"))


def late_arriving_trips(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arriving_trips(raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw"))
