"""Shortest typical travel times between zones, also by way of other zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.session import checkpoint_root

#: Zones that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)
#: Times are added up in half microseconds, so that medians and their sums are whole numbers.
PER_MINUTE = 120_000_000


def link_times(fact: DataFrame, fewest_trips: int) -> DataFrame:
    """Median time of every ordered pair of known zones with enough trips between them: origin, target, time."""
    zones = [F.col("pickup_location_id").alias("origin"), F.col("dropoff_location_id").alias("target")]
    seconds = (F.col("dropoff_datetime") - F.col("pickup_datetime")).cast("interval second").cast("decimal(18,6)")
    known = fact.select(*zones, (seconds * 1_000_000).cast("long").alias("micros")).where(
        (F.col("origin") != F.col("target")) & ~F.col("origin").isin(*UNKNOWN_ZONES) & ~F.col("target").isin(*UNKNOWN_ZONES))
    return known.groupBy("origin", "target").agg(F.count(F.lit(1)).alias("trips"), (2 * F.percentile("micros", 0.5)).cast("long").alias("time")).where(
        F.col("trips") >= fewest_trips).drop("trips")


def zone_travel_times(fact: DataFrame, fewest_trips: int = 5) -> DataFrame:
    """Minutes of the quickest chain of links between every two zones that one connects: minutes and direct_minutes.

    Each pass joins the chains found so far end to end, so chains of any length take a logarithmic number of passes.  The
    table of chains is bounded by pairs of zones, whatever the number of trips.
    """
    checkpoint_root(fact.sparkSession)
    links = link_times(fact, fewest_trips).checkpoint()
    chains, before = links, None
    while True:
        now = chains.agg(F.count(F.lit(1)), F.sum("time")).first()
        if now == before:
            break
        before = now
        onward = chains.select(F.col("origin").alias("target"), F.col("target").alias("end"), F.col("time").alias("more"))
        joined = chains.join(onward, "target").where("origin <> end").select("origin", F.col("end").alias("target"), (F.col("time") + F.col("more")).alias("time"))
        chains = chains.union(joined).groupBy("origin", "target").agg(F.min("time").alias("time")).checkpoint()
    return chains.join(links.withColumnRenamed("time", "direct"), ["origin", "target"], "left").select(
        F.col("origin").alias("from_location_id"), F.col("target").alias("to_location_id"),
        (F.col("time") / PER_MINUTE).alias("minutes"), (F.col("direct") / PER_MINUTE).alias("direct_minutes"))
