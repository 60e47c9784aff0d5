"""Forecast of daily pickups per zone for one month, next to what happened and to a simple baseline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions import day_of

#: Days before the month that the forecast and the baseline look at: four of each weekday.
PAST_DAYS = 28


def zone_demand_forecast(fact: DataFrame, month: str = "2020-12", own_weekdays: float = 0.25) -> DataFrame:
    """One row per zone seen before ``month`` and date in it: pickup_location_id, trip_date, actual, baseline, forecast.

    ``baseline`` is the mean of the four dates with the same weekday in the 28 days before.  Four counts of a quiet zone say
    little, so ``forecast`` takes only the share ``own_weekdays`` from them and the rest from the zone's mean of all
    28 days, shaped like the weekdays of all zones together.  Trips within the month are only counted as ``actual``.
    """
    first = dt.date.fromisoformat(f"{month}-01")
    after = (first + dt.timedelta(days=31)).replace(day=1)
    day = F.col("trip_date")
    daily = fact.where(F.col("pickup_datetime") < F.lit(after.isoformat()).cast("timestamp_ntz")).groupBy(
        "pickup_location_id", day_of("pickup_datetime").alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))

    weekday = F.dayofweek(day)
    is_past = (day < F.lit(first)) & (day >= F.lit(first - dt.timedelta(days=PAST_DAYS)))
    past = lambda condition: F.coalesce(F.sum(F.when(is_past & condition, F.col("trips"))), F.lit(0))
    zones = daily.groupBy("pickup_location_id").agg(
        F.min("trip_date").alias("first_date"), past(F.lit(True)).alias("all_days"),
        F.array(*[past(weekday == n) for n in range(1, 8)]).alias("weekdays"),
    ).where(F.col("first_date") < F.lit(first))
    total = F.sum("trips")
    shape = daily.where(is_past).groupBy(weekday.alias("weekday")).agg((total / F.sum(total).over(Window.partitionBy())).alias("share"))

    dates = F.explode(F.sequence(F.lit(first), F.lit(after - dt.timedelta(days=1)))).alias("trip_date")
    expected = zones.select("*", dates).withColumn("weekday", weekday).join(shape, "weekday", "left")
    baseline = F.element_at("weekdays", F.col("weekday")) / (PAST_DAYS / 7)
    forecast = own_weekdays * baseline + (1 - own_weekdays) * F.col("all_days") * F.coalesce("share", F.lit(0.0)) / (PAST_DAYS / 7)
    actual = daily.where(day >= F.lit(first)).select(F.col("pickup_location_id").alias("zone"), day.alias("date"), "trips")
    return expected.join(actual, F.col("pickup_location_id").eqNullSafe(F.col("zone")) & (day == F.col("date")), "left").select(
        "pickup_location_id", "trip_date", F.coalesce("trips", F.lit(0)).alias("actual"), baseline.alias("baseline"), forecast.alias("forecast"))
