"""The star schema: trips with an id of their own and keys that always find their dimension row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.operators import dimensions

#: Key of the dimension row for trips whose zone or payment type is not known.
NO_KEY = -1
#: Copies of one trip that are numbered in one row.
BLOCK = 4096
MEASURES = ["pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]


class StarSchemaError(ValueError):
    """A trip has no dimension row for one of its keys, or shares its id."""


def zones_with_unknown(lookup: DataFrame) -> DataFrame:
    """The zone dimension and its row for unknown zones."""
    unknown = lookup.sparkSession.range(1).select(F.lit(NO_KEY).cast("long").alias("locationid"))
    return dimensions.dim_zones(lookup.unionByName(unknown, allowMissingColumns=True))


def payment_types_with_unknown(fact: DataFrame) -> DataFrame:
    """The payment dimension, with one row for trips without a payment type."""
    known = fact.select("payment_type").where("payment_type is not null")
    return dimensions.dim_payment_type(known.union(fact.sparkSession.range(1).select(F.lit(NO_KEY).cast("long"))))


def date_id(at: str) -> Column:
    return (F.year(at) * 10000 + F.month(at) * 100 + F.day(at)).cast("long")


def star_trips(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per fact row, with trip_id, date, zone and payment keys, and the trip's times and measures.

    An id is a digest of the trip's values and a number that tells its copies apart, so every run gives the same ids.
    Copies are counted before they are shuffled.  Those of a trip with very many are numbered in blocks that are spread over
    all tasks; all other trips stay where they were counted.
    """
    keyed = fact
    for end in ("pickup", "dropoff"):
        known = zones.select(F.col("location_id").alias(f"{end}_zone")).distinct()
        keyed = keyed.join(known, F.col(f"{end}_location_id") == F.col(f"{end}_zone"), "left")
    unknown = F.lit(NO_KEY).cast("long")
    trips = keyed.select(
        "service_type", "vendor_id", date_id("pickup_datetime").alias("pickup_date_id"),
        F.coalesce("pickup_zone", unknown).alias("pickup_location_id"), F.coalesce("dropoff_zone", unknown).alias("dropoff_location_id"),
        F.coalesce("payment_type", unknown).alias("payment_type_id"), *MEASURES)
    columns = trips.columns
    counted = trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    one = F.lit(1).cast("long")
    blocks = counted.where(F.col("copies") > BLOCK).withColumn("first", F.explode(F.sequence(one, "copies", F.lit(BLOCK).cast("long")))).hint("rebalance")
    numbered = counted.where(F.col("copies") <= BLOCK).withColumn("first", one).union(blocks).withColumn("copy", F.explode(F.sequence("first", F.least(F.col("first") + BLOCK - 1, "copies"))))
    digest = F.md5(F.to_json(F.struct(*columns)))
    return numbered.select(F.concat_ws("-", digest, F.col("copy").cast("string")).alias("trip_id"), *columns)


def assert_star(trips: DataFrame, dates: DataFrame, zones: DataFrame, payments: DataFrame) -> None:
    """Raise :class:`StarSchemaError` if a trip id repeats or a key lacks its dimension row."""
    if not trips.groupBy("trip_id").count().where("count > 1").isEmpty():
        raise StarSchemaError("a trip id repeats")
    for key, dimension, dimension_key in (
        ("pickup_date_id", dates, "date_id"), ("pickup_location_id", zones, "location_id"),
        ("dropoff_location_id", zones, "location_id"), ("payment_type_id", payments, "payment_type"),
    ):
        used = trips.select(F.col(key).alias("used")).distinct()
        lost = used.join(dimension, F.col("used") == F.col(dimension_key), "left_anti").limit(5).collect()
        if lost:
            raise StarSchemaError(f"{key} has no dimension row for {[row['used'] for row in lost]}")
