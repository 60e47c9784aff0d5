"""Cleaning limits, breaks in demand and travel times between zones."""

import datetime as dt
import heapq
import statistics

import pytest

from compare import assert_same_bag, duck_rows, spark_rows
from tripcraft.operators import cleaning, demand_break, travel_times
from tripcraft.operators.cleaning_sql import CLEANING_RULE_PREVIEW_SQL
from tripcraft.operators.demand_break_sql import ZONE_DEMAND_BREAK_SQL
from tripcraft.plans import analytics
from tripcraft.plans.common import fact, raw


@pytest.mark.parametrize("job, sql", [
    (analytics.cleaning_rule_preview, CLEANING_RULE_PREVIEW_SQL), (analytics.zone_demand_break, ZONE_DEMAND_BREAK_SQL)])
def test_jobs_match_sql(spark, sf_mid, duck_mid, job, sql):
    found = job(spark, sf_mid)
    expected = duck_rows(duck_mid, sql)
    assert expected
    assert_same_bag(spark_rows(found), expected, found.columns)


def test_limits_may_be_kept_or_loosened(spark, sf_small):
    feeds = [raw(spark, sf_small, f"{feed}_trips_raw") for feed in ("green", "yellow")]
    assert cleaning.cleaning_rule_preview(*feeds, yellow=(0.0, 0.0)).count() == 0
    looser = cleaning.cleaning_rule_preview(*feeds, green=(0.0, 0.0), yellow=(0.0, 0.0)).collect()
    assert looser and all(r.service_type == "Green" and r.trips_after > (r.trips_before or 0) for r in looser)


def test_the_earliest_of_tied_breaks_counts(spark):
    at = lambda day: dt.datetime(2020, 1, day, 9)  # made-up trips
    rows = [(1, at(3)), (2, at(1)), (2, at(5)), *[(3, at(day)) for day in range(1, 6)], (4, at(4)), (4, at(4)), (4, at(5)), (4, at(5))]
    trips = spark.createDataFrame(rows, "pickup_location_id long, pickup_datetime timestamp_ntz")
    found = {r[0]: tuple(r)[1:] for r in demand_break.zone_demand_break(trips, "2020-01-01", "2020-01-05").collect()}
    day = lambda n: dt.date(2020, 1, n)
    assert found == {1: (day(3), 0.0, 1 / 3), 2: (day(2), 1.0, 0.25), 4: (day(4), 0.0, 2.0)}


def test_travel_times_equal_searching_from_every_zone(spark, sf_mid):
    times = {}
    for r in fact(spark, sf_mid).select("pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime").collect():
        if r[0] != r[1] and not {r[0], r[1]} & {264, 265}:
            times.setdefault((r[0], r[1]), []).append((r[3] - r[2]).total_seconds() / 60)
    links = {}
    for (origin, target), minutes in times.items():
        if len(minutes) >= 3:
            links.setdefault(origin, {})[target] = statistics.median(minutes)
    expected = {}
    for start in links:
        heap, reached = [(0.0, start)], set()
        while heap:
            minutes, zone = heapq.heappop(heap)
            if zone not in reached:
                reached.add(zone)
                if zone != start:
                    expected[start, zone] = (pytest.approx(minutes), pytest.approx(links[start][zone]) if zone in links[start] else None)
                for onward, more in links.get(zone, {}).items():
                    heapq.heappush(heap, (minutes + more, onward))
    found = {(r[0], r[1]): (r[2], r[3]) for r in travel_times.zone_travel_times(fact(spark, sf_mid), 3).collect()}
    assert found == expected and len(found) > 100
