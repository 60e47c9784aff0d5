"""Dimensions, reports and checks agree with their SQL statements at sf0.01."""

import pytest

from compare import assert_same_bag, duck_rows, spark_rows
from tripcraft.operators import dimensions, quality, reports, staging
from tripcraft.operators import reports_sql as q
from tripcraft.plans.common import fact, raw


@pytest.fixture(scope="module")
def mid_fact(spark, sf_mid):
    return fact(spark, sf_mid).cache()


@pytest.fixture(scope="module")
def lookup(spark, sf_mid):
    return raw(spark, sf_mid, "zone_lookup")


def _check(df, con, sql):
    assert_same_bag(spark_rows(df), duck_rows(con, sql), df.columns)


CASES = {
    "revenue_by_hour": (lambda f, z, s, r: reports.revenue_by_hour(f), q.REVENUE_BY_HOUR_SQL),
    "suspicious_trips": (lambda f, z, s, r: reports.suspicious_trips(f), q.SUSPICIOUS_TRIPS_SQL),
    "suspicious_trips_all": (lambda f, z, s, r: reports.suspicious_trips(f, None), q.SUSPICIOUS_TRIPS_ALL_SQL),
    "zone_popularity": (lambda f, z, s, r: reports.zone_popularity(f, z), q.ZONE_POPULARITY_SQL),
    "borough_revenue": (lambda f, z, s, r: reports.borough_revenue(f, dimensions.dim_zones(z)), q.BOROUGH_REVENUE_SQL),
    "month_borough_revenue": (
        lambda f, z, s, r: reports.month_borough_revenue(
            f, dimensions.dim_date(s, raw(s, r, "holiday_calendar")), dimensions.dim_zones(z)),
        q.MONTH_BOROUGH_REVENUE_SQL),
    "distance_by_payment": (lambda f, z, s, r: reports.distance_by_payment(f), q.DISTANCE_BY_PAYMENT_SQL),
    "monthly_trend": (lambda f, z, s, r: reports.monthly_trend(f), q.MONTHLY_TREND_SQL),
    "trips_with_zones": (lambda f, z, s, r: reports.trips_with_zones(f, dimensions.dim_zones(z)), q.TRIPS_WITH_ZONES_SQL),
    "route_flows_monthly": (lambda f, z, s, r: reports.route_flows_monthly(f), q.ROUTE_FLOWS_MONTHLY_SQL),
    "top_pickup_zones_monthly": (lambda f, z, s, r: reports.top_pickup_zones_monthly(f), q.TOP_PICKUP_ZONES_MONTHLY_SQL),
    "zone_revenue_month_change": (lambda f, z, s, r: reports.zone_revenue_month_change(f), q.ZONE_REVENUE_MONTH_CHANGE_SQL),
    "service_share_monthly": (lambda f, z, s, r: reports.service_share_monthly(f), q.SERVICE_SHARE_MONTHLY_SQL),
    "hourly_weekday_demand": (lambda f, z, s, r: reports.hourly_weekday_demand(f), q.HOURLY_WEEKDAY_DEMAND_SQL),
    "tip_rate_by_borough": (lambda f, z, s, r: reports.tip_rate_by_borough(f, z), q.TIP_RATE_BY_BOROUGH_SQL),
    "airport_trips_monthly": (lambda f, z, s, r: reports.airport_trips_monthly(f, z), q.AIRPORT_TRIPS_MONTHLY_SQL),
    "daily_revenue_running_total": (
        lambda f, z, s, r: reports.daily_revenue_running_total(f), q.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    "payment_mix_monthly": (lambda f, z, s, r: reports.payment_mix_monthly(f), q.PAYMENT_MIX_MONTHLY_SQL),
    "zone_peak_hour": (lambda f, z, s, r: reports.zone_peak_hour(f), q.ZONE_PEAK_HOUR_SQL),
    "dim_zones": (lambda f, z, s, r: dimensions.dim_zones(z), q.DIM_ZONES_SQL),
    "dim_date": (lambda f, z, s, r: dimensions.dim_date(s, raw(s, r, "holiday_calendar")), q.DIM_DATE_SQL),
    "dim_payment_type": (lambda f, z, s, r: dimensions.dim_payment_type(f), q.DIM_PAYMENT_TYPE_SQL),
    "dim_vendor": (lambda f, z, s, r: dimensions.dim_vendor(f), q.DIM_VENDOR_SQL),
    "raw_null_checks": (
        lambda f, z, s, r: quality.raw_null_checks(raw(s, r, "green_trips_raw"), raw(s, r, "yellow_trips_raw")),
        q.RAW_NULL_CHECKS_SQL),
    "raw_accepted_values": (
        lambda f, z, s, r: quality.raw_accepted_values(raw(s, r, "green_trips_raw"), raw(s, r, "yellow_trips_raw")),
        q.RAW_ACCEPTED_VALUES_SQL),
    "duplicate_raw_trips": (
        lambda f, z, s, r: quality.duplicate_raw_trips(raw(s, r, "green_trips_raw"), raw(s, r, "yellow_trips_raw")),
        q.DUPLICATE_RAW_TRIPS_SQL),
    "zone_relationships": (lambda f, z, s, r: quality.zone_relationships(f, z), q.ZONE_RELATIONSHIPS_SQL),
    "dim_passenger_count": (lambda f, z, s, r: dimensions.dim_passenger_count(f), q.DIM_PASSENGER_COUNT_SQL),
    "borough_dimension": (lambda f, z, s, r: dimensions.snowflake_boroughs(z)[0], q.BOROUGH_DIMENSION_SQL),
    "staging_quarantine": (
        lambda f, z, s, r: staging.staging_quarantine(raw(s, r, "green_trips_raw"), raw(s, r, "yellow_trips_raw")),
        q.STAGING_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, sf_mid, mid_fact, lookup, duck_mid):
    build, sql = CASES[name]
    _check(build(mid_fact, lookup, spark, sf_mid), duck_mid, sql)


def test_suspicious_counts_add_up(mid_fact):
    flagged = reports.suspicious_trips(mid_fact, None)
    per_label = {r[0]: r[1] for r in flagged.groupBy("data_quality_flag").count().collect()}
    assert "OK" not in per_label
    assert sum(per_label.values()) == flagged.count()
