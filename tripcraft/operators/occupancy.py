"""How many taxis are occupied at once, per service and clock hour.

Every trip is one step up at its pickup and one step down at its dropoff.  Steps are summed per instant before they are
shuffled, and running totals are taken within single hours, each starting from what the hours before it left under way,
so neither a long trip nor a busy service ends up whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def hour_start(at: str) -> Column:
    """The full hour at or before a timestamp without time zone."""
    return F.expr(f"{at} - make_dt_interval(0, 0, minute({at}), extract(SECOND FROM {at}))")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double")


def trips_underway_hourly(fact: DataFrame) -> DataFrame:
    """Peak and mean number of trips under way: service_type, hour_start, peak_trips, mean_trips.

    A trip is under way from its pickup up to, but not at, its dropoff.  Hours without a trip under way have no row.
    """
    steps = fact.select("service_type", F.explode(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("step")))).alias("s"))
    instants = steps.groupBy("service_type", "s.at").agg(F.sum("s.step").alias("step")).withColumn("hour_start", hour_start("at"))

    by_hour = Window.partitionBy("service_type").orderBy("hour_start")
    hours = instants.groupBy("service_type", "hour_start").agg(F.sum("step").alias("change")).select(
        "service_type", "hour_start", "change", F.sum("change").over(by_hour).alias("left_over"), F.lead("hour_start").over(by_hour).alias("next_hour"))
    carried = hours.select("service_type", F.col("hour_start").alias("at"), (F.col("left_over") - F.col("change")).alias("step"), "hour_start")

    in_hour = Window.partitionBy("service_type", "hour_start").orderBy("at")
    an_hour = F.expr("INTERVAL '1' HOUR")
    levels = instants.unionByName(carried).select(
        "service_type", "hour_start", F.sum("step").over(in_hour).alias("trips"),
        seconds_between(F.col("at"), F.coalesce(F.lead("at").over(in_hour), F.col("hour_start") + an_hour)).alias("seconds"))
    busy = levels.groupBy("service_type", "hour_start").agg(
        F.max("trips").alias("peak_trips"), (F.sum(F.col("trips") * F.col("seconds")) / 3600).alias("mean_trips"))
    unchanged = hours.where((F.col("left_over") > 0) & (F.col("next_hour") > F.col("hour_start") + an_hour)).select(
        "service_type", F.explode(F.sequence(F.col("hour_start") + an_hour, F.col("next_hour") - an_hour, an_hour)).alias("hour_start"),
        F.col("left_over").alias("peak_trips"), F.col("left_over").cast("double").alias("mean_trips"))
    return busy.where("peak_trips > 0").unionByName(unchanged)
