"""Zone-history jobs agree with their closed-form SQL statements at sf0.01."""

import pytest

from compare import assert_same_bag, duck_rows, spark_rows
from tripcraft.operators import history_sql as h
from tripcraft.plans import history_jobs

CASES = {
    "snapshot_zones": (history_jobs.snapshot_zones, h.ZONE_HISTORY_SQL),
    "snapshot_zones_by_timestamp": (history_jobs.snapshot_zones_by_timestamp, h.ZONE_HISTORY_BY_TIMESTAMP_SQL),
    "zone_key_history": (history_jobs.zone_key_history, h.ZONE_KEY_HISTORY_SQL),
    "zones_as_of": (history_jobs.zones_as_of, h.ZONES_AS_OF_SQL),
    "zone_history_current_flag": (history_jobs.zone_history_current_flag, h.ZONE_HISTORY_CURRENT_FLAG_SQL),
    "trips_with_zone_as_of": (history_jobs.trips_with_zone_as_of, h.TRIPS_WITH_ZONE_AS_OF_SQL),
    "zone_overwrite_scd1": (history_jobs.zone_overwrite_scd1, h.ZONE_OVERWRITE_SCD1_SQL),
    "zone_change_log": (history_jobs.zone_change_log, h.ZONE_CHANGE_LOG_SQL),
    "zone_previous_borough_scd3": (history_jobs.zone_previous_borough_scd3, h.ZONE_PREVIOUS_BOROUGH_SCD3_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_history_matches_sql(name, spark, sf_mid, duck_mid):
    job, sql = CASES[name]
    df = job(spark, sf_mid)
    assert_same_bag(spark_rows(df), duck_rows(duck_mid, sql), df.columns)


def test_history_has_one_open_row_per_key(spark, sf_mid):
    df = history_jobs.snapshot_zones(spark, sf_mid)
    open_per_key = df.where("valid_to IS NULL").groupBy("location_id").count()
    assert open_per_key.where("count <> 1").count() == 0
    assert open_per_key.count() == df.select("location_id").distinct().count()
