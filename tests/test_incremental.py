"""Month-by-month loads end equal to the full build, and reloads change nothing."""

from compare import assert_same_bag, duck_rows, spark_rows
from tripcraft.operators.facts_sql import FACT_WITH_SOURCE_FILE_SQL, INCREMENTAL_TRIPS_BY_KEY_SQL
from tripcraft.operators.marts_sql import DAILY_TRIPS_SQL
from tripcraft.plans import incremental


def test_fact_by_month_with_reloads(spark, sf_small, duck_small):
    df = incremental.incremental_fact_by_month(spark, sf_small, reload=2)
    assert_same_bag(spark_rows(df), duck_rows(duck_small, FACT_WITH_SOURCE_FILE_SQL), df.columns)


def test_trips_by_key_with_reloads(spark, sf_small, duck_small):
    df = incremental.incremental_trips_by_key(spark, sf_small, reload=2)
    assert_same_bag(spark_rows(df), duck_rows(duck_small, INCREMENTAL_TRIPS_BY_KEY_SQL), df.columns)


def test_daily_trips_recomputed_by_touched_days(spark, sf_small, duck_small):
    df = incremental.daily_trips_incremental(spark, sf_small)
    assert_same_bag(spark_rows(df), duck_rows(duck_small, DAILY_TRIPS_SQL), df.columns)
