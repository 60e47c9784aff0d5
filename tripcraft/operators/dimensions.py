"""Dimensions: zones, calendar, payment type, vendor, passenger count and a
snowflaked borough table.

Dimensions drawn from the fact are ``distinct`` projections, which aggregate
map-side, so even a code held by a third of all trips collapses in each task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions import flag_equals, payment_label, surrogate_key, vendor_name


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Zone dimension: renamed lookup, hashed key, Manhattan and yellow-zone flags.

    Lookup text passes through uncleaned; the flags are exact matches.
    """
    return lookup.select(
        surrogate_key("locationid").alias("zone_key"),
        F.col("locationid").cast("long").alias("location_id"),
        F.col("borough"),
        F.col("zone"),
        F.col("service_zone"),
        flag_equals("borough", "Manhattan").alias("is_manhattan"),
        flag_equals("service_zone", "Yellow Zone").alias("is_yellow_zone"),
    )


def dim_date(spark: SparkSession, holidays: DataFrame | None = None,
             first: str = "2019-01-01", last: str = "2020-12-31") -> DataFrame:
    """One row per calendar day in ``[first, last]`` with calendar attributes.

    Days are generated with ``spark.range`` so the calendar is built in
    parallel; holidays are matched by a join on the distinct holiday dates.
    """
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    n = (d1 - d0).days + 1
    days = spark.range(0, n).select(F.date_add(F.lit(first).cast("date"), F.col("id").cast("int")).alias("full_date"))
    if holidays is not None:
        hol = holidays.select(F.col("holiday_date").alias("full_date")).distinct().withColumn("is_holiday", F.lit(True))
        days = days.join(hol, "full_date", "left")
    else:
        days = days.withColumn("is_holiday", F.lit(False))
    d = F.col("full_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("long").alias("date_id"),
        d,
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.weekofyear(d).cast("long").alias("week_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.year(d).cast("long").alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
    )


def dim_payment_type(fact: DataFrame) -> DataFrame:
    """Payment codes present in the fact (NULL as one row) with their labels."""
    return fact.select("payment_type").distinct().select(
        "payment_type", payment_label("payment_type").alias("payment_type_name")
    )


def dim_vendor(fact: DataFrame) -> DataFrame:
    """Vendor codes present in the fact with a hashed key and the vendor name."""
    return fact.select("vendor_id").distinct().select(
        "vendor_id", surrogate_key("vendor_id").alias("vendor_key"), vendor_name("vendor_id").alias("vendor_name")
    )


def dim_passenger_count(fact: DataFrame) -> DataFrame:
    """Passenger counts present in the fact (NULL as one row) with a hashed key."""
    return fact.select("passenger_count").distinct().select(
        "passenger_count", surrogate_key("passenger_count").alias("passenger_key")
    )


def snowflake_boroughs(lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split boroughs out of the zone lookup.

    Returns ``(boroughs, zones)``: one row per exact borough text (NULL is one
    row) with its hashed key, and the zones carrying that key instead of the
    borough text.
    """
    key = surrogate_key("borough").alias("borough_key")
    boroughs = lookup.select("borough").distinct().select(key, "borough")
    zones = lookup.select(
        F.col("locationid").cast("long").alias("location_id"), "zone", "service_zone", key
    )
    return boroughs, zones
