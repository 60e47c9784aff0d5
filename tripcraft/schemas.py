"""Schemas of the raw feeds and lookups, and the per-feed staging rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()
TS = T.TimestampNTZType()
EXACT = T.DecimalType(38, 9)

# Yellow meter records in the column order of the monthly files.
YELLOW_RAW = T.StructType(
    [
        T.StructField("vendorid", L),
        T.StructField("tpep_pickup_datetime", TS),
        T.StructField("tpep_dropoff_datetime", TS),
        T.StructField("passenger_count", L),
        T.StructField("trip_distance", D),
        T.StructField("ratecodeid", L),
        T.StructField("store_and_fwd_flag", S),
        T.StructField("pulocationid", L),
        T.StructField("dolocationid", L),
        T.StructField("payment_type", L),
        T.StructField("fare_amount", D),
        T.StructField("extra", D),
        T.StructField("mta_tax", D),
        T.StructField("tip_amount", D),
        T.StructField("tolls_amount", D),
        T.StructField("improvement_surcharge", D),
        T.StructField("total_amount", D),
        T.StructField("congestion_surcharge", D),
    ]
)

# Green (street-hail) records in the column order of the monthly files.
GREEN_RAW = T.StructType(
    [
        T.StructField("vendorid", L),
        T.StructField("lpep_pickup_datetime", TS),
        T.StructField("lpep_dropoff_datetime", TS),
        T.StructField("store_and_fwd_flag", S),
        T.StructField("ratecodeid", L),
        T.StructField("pulocationid", L),
        T.StructField("dolocationid", L),
        T.StructField("passenger_count", L),
        T.StructField("trip_distance", D),
        T.StructField("fare_amount", D),
        T.StructField("extra", D),
        T.StructField("mta_tax", D),
        T.StructField("tip_amount", D),
        T.StructField("tolls_amount", D),
        T.StructField("ehail_fee", S),
        T.StructField("improvement_surcharge", D),
        T.StructField("total_amount", D),
        T.StructField("payment_type", L),
        T.StructField("trip_type", L),
        T.StructField("congestion_surcharge", D),
    ]
)

# The hand-kept zone lookup seed, as its CSV header names it.
ZONE_SEED = T.StructType(
    [
        T.StructField("LocationID", L),
        T.StructField("Borough", S),
        T.StructField("Zone", S),
        T.StructField("service_zone", S),
    ]
)

# Columns of a zone-history table (type 2), in output order.
HISTORY_COLUMNS = [
    "location_id",
    "borough",
    "zone",
    "service_zone",
    "valid_from",
    "valid_to",
    "updated_at",
]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("location_id", L),
        T.StructField("borough", S),
        T.StructField("zone", S),
        T.StructField("service_zone", S),
        T.StructField("valid_from", TS),
        T.StructField("valid_to", TS),
        T.StructField("updated_at", TS),
    ]
)

# Staged trip columns, shared by both feeds and their union, in output order.
STAGED_COLUMNS = [
    "vendor_id",
    "ratecode_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "service_type",
]

# Trip fact columns in output order.
FACT_COLUMNS = [
    "vendor_id",
    "service_type",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
    "revenue_per_mile",
    "avg_speed_mph",
]

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]


@dataclass(frozen=True)
class FeedRules:
    """How one raw feed is conformed: names, label and keep-thresholds."""

    feed: str  # 'green' or 'yellow'
    label: str  # service_type value
    time_prefix: str  # 'lpep' or 'tpep'
    min_distance: float
    min_amount: float
    first_year: int = 2019
    last_year: int = 2020
    raw_schema: T.StructType | None = None

    @property
    def pickup_col(self) -> str:
        return f"{self.time_prefix}_pickup_datetime"

    @property
    def dropoff_col(self) -> str:
        return f"{self.time_prefix}_dropoff_datetime"

    @property
    def table(self) -> str:
        return f"{self.feed}_trips_raw"

    @property
    def staging_model(self) -> str:
        return f"stg_{self.feed}_tripdata"

    def with_thresholds(self, min_distance: float | None = None, min_amount: float | None = None,
                        years: tuple[int, int] | None = None) -> "FeedRules":
        return FeedRules(
            self.feed,
            self.label,
            self.time_prefix,
            self.min_distance if min_distance is None else min_distance,
            self.min_amount if min_amount is None else min_amount,
            self.first_year if years is None else years[0],
            self.last_year if years is None else years[1],
            self.raw_schema,
        )


# The two feeds are cleaned with different minimums on purpose: green keeps
# trips above 0.1 miles and 2.5 dollars, yellow anything above 0.
GREEN = FeedRules("green", "Green", "lpep", 0.1, 2.5, raw_schema=GREEN_RAW)
YELLOW = FeedRules("yellow", "Yellow", "tpep", 0.0, 0.0, raw_schema=YELLOW_RAW)
FEEDS = (GREEN, YELLOW)
