"""Staging: conform each raw feed to one trip schema, and stack the feeds.

Staging is a pure projection and filter over the raw scan, so it runs inside
the scan's stage with no shuffle, and its predicates on ids, distance and
amount are pushed to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.functions import year_of
from tripcraft.schemas import EXACT, GREEN, STAGED_COLUMNS, YELLOW, FeedRules


def stage_keep_condition(raw: DataFrame, rules: FeedRules) -> Column:
    """The row filter of staging; NULL in any tested column drops the row.

    Kept as plain comparisons so the not-NULL and threshold parts are pushed
    to the Parquet reader.
    """
    cond = (
        F.col("vendorid").isNotNull()
        & F.col("pulocationid").isNotNull()
        & F.col("dolocationid").isNotNull()
        & (F.col("trip_distance") > F.lit(float(rules.min_distance)))
        & (F.col("total_amount") > F.lit(float(rules.min_amount)))
        & year_of(rules.pickup_col).between(rules.first_year, rules.last_year)
    )
    if "pickup_date" in raw.columns:
        # A day-partitioned raw table also prunes whole folders on the date.
        cond = cond & F.col("pickup_date").between(
            F.lit(f"{rules.first_year}-01-01").cast("date"), F.lit(f"{rules.last_year}-12-31").cast("date")
        )
    return cond


def stage_feed(raw: DataFrame, rules: FeedRules, keep: list[str] | None = None) -> DataFrame:
    """Conform one raw feed: filter, rename, fix types and tag the service.

    ``keep`` names raw columns to carry along after the staged ones (for
    example ``source_file`` for loads that replace rows by file).
    """
    p = rules.time_prefix
    if rules.feed == "green":
        ehail = F.col("ehail_fee").cast(EXACT)
        congestion = F.lit(None).cast(EXACT)
    else:
        ehail = F.lit(None).cast(EXACT)
        congestion = F.col("congestion_surcharge").cast("double")
    cols = [
        F.col("vendorid").cast("long").alias("vendor_id"),
        F.col("ratecodeid").cast("long").alias("ratecode_id"),
        F.col("pulocationid").cast("long").alias("pickup_location_id"),
        F.col("dolocationid").cast("long").alias("dropoff_location_id"),
        F.col(f"{p}_pickup_datetime").alias("pickup_datetime"),
        F.col(f"{p}_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("long").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("payment_type").cast("long").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("extra").cast("double").alias("extra"),
        F.col("mta_tax").cast("double").alias("mta_tax"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        ehail.alias("ehail_fee"),
        F.col("improvement_surcharge").cast("double").alias("improvement_surcharge"),
        F.col("total_amount").cast("double").alias("total_amount"),
        congestion.alias("congestion_surcharge"),
        F.lit(rules.label).alias("service_type"),
    ]
    cols += [F.col(c) for c in (keep or [])]
    return raw.where(stage_keep_condition(raw, rules)).select(*cols)


def stage_green(raw: DataFrame, min_distance: float = 0.1, min_amount: float = 2.5,
                years: tuple[int, int] = (2019, 2020), keep: list[str] | None = None) -> DataFrame:
    """Conformed green trips; congestion_surcharge is always NULL here."""
    return stage_feed(raw, GREEN.with_thresholds(min_distance, min_amount, years), keep)


def stage_yellow(raw: DataFrame, min_distance: float = 0.0, min_amount: float = 0.0,
                 years: tuple[int, int] = (2019, 2020), keep: list[str] | None = None) -> DataFrame:
    """Conformed yellow trips; ehail_fee is always NULL here."""
    return stage_feed(raw, YELLOW.with_thresholds(min_distance, min_amount, years), keep)


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Both staged feeds in one table, matched by name, duplicates kept.

    Green's decimal congestion_surcharge (always NULL) becomes a double.
    """
    extra = [c for c in green.columns if c not in STAGED_COLUMNS]
    g = green.withColumn("congestion_surcharge", F.col("congestion_surcharge").cast("double"))
    return g.select(*STAGED_COLUMNS, *extra).unionByName(yellow.select(*STAGED_COLUMNS, *extra))


def quarantine_feed(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Raw rows that staging drops, each with the first rule it breaks."""
    pickup = F.col(rules.pickup_col)
    reason = (
        F.when(F.col("vendorid").isNull(), "missing_vendor")
        .when(F.col("pulocationid").isNull() | F.col("dolocationid").isNull(), "missing_location")
        .when(F.coalesce(F.col("trip_distance") <= F.lit(float(rules.min_distance)), F.lit(True)), "distance_too_small")
        .when(F.coalesce(F.col("total_amount") <= F.lit(float(rules.min_amount)), F.lit(True)), "amount_too_small")
        .when(F.coalesce(~year_of(pickup).between(rules.first_year, rules.last_year), F.lit(True)),
              "pickup_out_of_range")
    )
    return (
        raw.where(~F.coalesce(stage_keep_condition(raw, rules), F.lit(False)))
        .select(
            F.lit(rules.label).alias("service_type"),
            F.col("vendorid").cast("long").alias("vendorid"),
            pickup.alias("pickup_datetime"),
            F.col("pulocationid").cast("long").alias("pulocationid"),
            F.col("dolocationid").cast("long").alias("dolocationid"),
            F.col("trip_distance").cast("double").alias("trip_distance"),
            F.col("total_amount").cast("double").alias("total_amount"),
            F.col("source_file"),
            reason.alias("reject_reason"),
        )
    )


def staging_quarantine(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Rejected rows of both feeds, so they can be inspected and counted."""
    return quarantine_feed(green_raw, GREEN).unionByName(quarantine_feed(yellow_raw, YELLOW))
