"""The trip fact: valid trips with duration, time parts and per-mile metrics.

Building the fact is narrow (filter and project over the union of two scans);
it never shuffles, so it scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import (
    hour_of,
    minutes_between,
    month_number,
    revenue_per_mile,
    speed_mph,
    weekday_of,
)
from tripcraft.operators.staging import stage_green, stage_yellow, trips_unioned
from tripcraft.schemas import FACT_COLUMNS


def fact_trips(trips: DataFrame, minute_mode: str = "elapsed") -> DataFrame:
    """Trips with a valid time span plus derived metrics.

    Drops rows with a NULL pickup or dropoff, or a dropoff not strictly after
    the pickup.  A trip of zero whole minutes stays, with NULL speed.
    Columns not in the fact schema (such as ``source_file``) are carried after
    the fact columns.
    """
    extra = [c for c in trips.columns if c not in FACT_COLUMNS]
    valid = trips.where(
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    )
    with_minutes = valid.withColumn(
        "trip_duration_minutes", minutes_between("pickup_datetime", "dropoff_datetime", minute_mode)
    )
    derived = {
        "pickup_hour": hour_of("pickup_datetime"),
        "pickup_day_of_week": weekday_of("pickup_datetime"),
        "pickup_month": month_number("pickup_datetime"),
        "revenue_per_mile": revenue_per_mile("total_amount", "trip_distance"),
        "avg_speed_mph": speed_mph("trip_distance", "trip_duration_minutes"),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS]
    return with_minutes.select(*cols, *[F.col(c) for c in extra])


def fact_from_raw(green_raw: DataFrame, yellow_raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stage both raw feeds, stack them and build the fact in one lazy plan."""
    return fact_trips(trips_unioned(stage_green(green_raw, keep=keep), stage_yellow(yellow_raw, keep=keep)))


def trips_deduplicated(fact: DataFrame) -> DataFrame:
    """The fact with exact repeated rows removed (NULL equal to NULL).

    ``distinct`` aggregates map-side first, so a group of many copies
    collapses inside each task before the shuffle.
    """
    return fact.distinct()
