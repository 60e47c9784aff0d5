"""The day on which a zone's demand changed level most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions import day_of

#: Splits whose error is within this share of the smallest one are tied.
TIED = 1e-9


def zone_demand_break(fact: DataFrame, first: str = "2019-01-01", last: str = "2020-12-31") -> DataFrame:
    """Per pickup zone the date that best splits its daily trips into two levels: break_date, mean_before, mean_after.

    The best split leaves the smallest sum of squared differences from the two means; the earliest date wins ties.  Dates
    without trips count as 0.  Zones with the same count on every date have no row.  Trips are counted per day first, so
    only zones times dates are left to sort; errors are compared as exact decimals.
    """
    dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    trips = fact.where(day_of("pickup_datetime").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    daily = trips.groupBy("pickup_location_id", day_of("pickup_datetime").alias("date")).agg(F.count(F.lit(1)).alias("trips"))
    calendar = daily.select("pickup_location_id").distinct().select("pickup_location_id", F.explode(dates).alias("date"), F.lit(0).cast("long").alias("trips"))
    counts = daily.union(calendar).groupBy("pickup_location_id", "date").agg(F.sum("trips").cast("decimal(15,0)").alias("trips"))

    zone = Window.partitionBy("pickup_location_id")
    before = zone.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = F.count(F.lit(1))
    split = counts.select(
        "pickup_location_id", "date", days.over(before).alias("days_before"), days.over(zone).alias("days"),
        F.sum("trips").over(before).cast("decimal(18,0)").alias("trips_before"), F.sum("trips").over(zone).cast("decimal(18,0)").alias("trips"),
        F.sum(F.col("trips") * F.col("trips")).over(zone).alias("squares"), (F.min("trips").over(zone) < F.max("trips").over(zone)).alias("varies"),
    ).where("varies and days_before > 0")
    days_before, trips_before = F.col("days_before"), F.col("trips_before")
    days_after, trips_after = F.col("days") - days_before, (F.col("trips") - trips_before).cast("decimal(18,0)")
    scaled = F.col("squares") * days_before * days_after - trips_before * trips_before * days_after - trips_after * trips_after * days_before
    error = scaled.cast("double") / (days_before * days_after)
    measured = split.withColumn("error", error).withColumn("smallest", F.min("error").over(zone))
    tied = measured.where(F.col("error") <= F.col("smallest") * (1 + TIED))
    means = F.struct(
        F.col("date").alias("break_date"), (trips_before.cast("double") / days_before).alias("mean_before"),
        (trips_after.cast("double") / days_after).alias("mean_after"))
    return tied.groupBy("pickup_location_id").agg(F.min(means).alias("best")).select("pickup_location_id", "best.*")
