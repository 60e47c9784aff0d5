"""Previewing new cleaning limits: monthly zone figures under the present and the proposed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import exact_mean, exact_sum, month_of
from tripcraft.operators.facts import fact_trips
from tripcraft.operators.staging import stage_feed, trips_unioned
from tripcraft.schemas import GREEN, YELLOW, FeedRules


def _staged_both_ways(raw: DataFrame, present: FeedRules, limits: tuple[float, float]) -> DataFrame:
    """Trips that either limits keep, with marks for which do.  ``limits``: distance and amount that a trip must exceed."""
    marks = {
        "present": (F.col("trip_distance") > present.min_distance) & (F.col("total_amount") > present.min_amount),
        "proposed": (F.col("trip_distance") > limits[0]) & (F.col("total_amount") > limits[1]),
    }
    loosest = present.with_thresholds(min(present.min_distance, limits[0]), min(present.min_amount, limits[1]), (present.first_year, present.last_year))
    return stage_feed(raw.withColumns(marks), loosest, keep=list(marks)).where("present or proposed")


def cleaning_rule_preview(green_raw: DataFrame, yellow_raw: DataFrame, green: tuple[float, float] = (0.1, 2.5),
                          yellow: tuple[float, float] = (0.1, 2.5)) -> DataFrame:
    """Monthly zone figures that gain or lose a trip under the proposed limits of each feed, before and after.

    Both versions come from one pass over the feeds.  Figures are null where one of the limits leaves no trip.
    """
    trips = fact_trips(trips_unioned(_staged_both_ways(green_raw, GREEN, green), _staged_both_ways(yellow_raw, YELLOW, yellow)))
    sides = {"before": F.col("present"), "after": F.col("proposed")}
    figures = {
        "trips": lambda kept: F.nullif(F.count_if(kept), F.lit(0)),
        "revenue": lambda kept: exact_sum(F.when(kept, F.col("total_amount"))),
        "distance": lambda kept: exact_mean(F.when(kept, F.col("trip_distance"))),
    }
    return (
        trips.groupBy(month_of("pickup_datetime").alias("revenue_month"), "service_type", F.col("pickup_location_id").alias("revenue_zone"))
        .agg(F.bool_or(F.col("present") != F.col("proposed")).alias("changed"),
             *[figure(kept).alias(f"{name}_{side}") for name, figure in figures.items() for side, kept in sides.items()])
        .where("changed").drop("changed")
    )
