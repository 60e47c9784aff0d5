"""The core models agree with their SQL statements on the sf0.01 tables."""

import pytest

from compare import assert_same_bag, duck_rows, spark_rows
from tripcraft.operators import facts, staging
from tripcraft.operators.facts_sql import (
    FACT_TRIPS_SQL,
    STAGE_GREEN_SQL,
    STAGE_YELLOW_SQL,
    TRIPS_DEDUPLICATED_SQL,
    TRIPS_UNIONED_SQL,
)
from tripcraft.operators.marts_sql import DAILY_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL
from tripcraft.plans.common import fact, raw


@pytest.fixture(scope="module")
def mid_fact(spark, sf_mid):
    return fact(spark, sf_mid).cache()


def test_stage_green(spark, sf_mid, duck_mid):
    df = staging.stage_green(raw(spark, sf_mid, "green_trips_raw"))
    assert_same_bag(spark_rows(df), duck_rows(duck_mid, STAGE_GREEN_SQL), df.columns)


def test_stage_yellow(spark, sf_mid, duck_mid):
    df = staging.stage_yellow(raw(spark, sf_mid, "yellow_trips_raw"))
    assert_same_bag(spark_rows(df), duck_rows(duck_mid, STAGE_YELLOW_SQL), df.columns)


def test_trips_unioned(spark, sf_mid, duck_mid):
    g = staging.stage_green(raw(spark, sf_mid, "green_trips_raw"))
    y = staging.stage_yellow(raw(spark, sf_mid, "yellow_trips_raw"))
    df = staging.trips_unioned(g, y)
    assert df.count() == g.count() + y.count()
    assert_same_bag(spark_rows(df), duck_rows(duck_mid, TRIPS_UNIONED_SQL), df.columns)


def test_fact_trips(mid_fact, duck_mid):
    assert_same_bag(spark_rows(mid_fact), duck_rows(duck_mid, FACT_TRIPS_SQL), mid_fact.columns)


def test_trips_deduplicated(mid_fact, duck_mid):
    df = facts.trips_deduplicated(mid_fact)
    assert_same_bag(spark_rows(df), duck_rows(duck_mid, TRIPS_DEDUPLICATED_SQL), df.columns)


def test_quarantine_plus_staged_equals_raw(spark, odd_root):
    g_raw, y_raw = raw(spark, odd_root, "green_trips_raw"), raw(spark, odd_root, "yellow_trips_raw")
    q = staging.staging_quarantine(g_raw, y_raw)
    per_feed = {r.service_type: r["count"] for r in q.groupBy("service_type").count().collect()}
    assert staging.stage_green(g_raw).count() + per_feed["Green"] == g_raw.count()
    assert staging.stage_yellow(y_raw).count() + per_feed["Yellow"] == y_raw.count()
    assert q.where("reject_reason IS NULL").count() == 0
