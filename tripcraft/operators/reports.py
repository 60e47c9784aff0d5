"""Reports over the trip fact.

Every report aggregates the fact first (one shuffle with map-side partial
aggregation) and only then joins, ranks or windows the small aggregate.
Spark broadcasts a dimension that its size statistics show to be small, and
shuffles both sides of the join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.functions import any_rule, day_of, first_matching_label, month_of, payment_label, round_half_away, zero_filled_total

# Rules for implausible trips, in the order that names a trip's flag.
SUSPICIOUS_RULES = [
    ("avg_speed_mph", 100.0, "Speed too high"),
    ("trip_distance", 100.0, "Distance too far"),
    ("total_amount", 1000.0, "Fare too high"),
    ("trip_duration_minutes", 300, "Trip too long"),
]

SUSPICIOUS_COLUMNS = [
    "service_type",
    "pickup_datetime",
    "trip_distance",
    "trip_duration_minutes",
    "total_amount",
    "avg_speed_mph",
    "data_quality_flag",
]


def revenue_by_hour(fact: DataFrame, since: str = "2019-01-01 00:00:00", k: int | None = 20) -> DataFrame:
    """Top ``k`` pickup hour and service pairs by rounded revenue since ``since``."""
    agg = (
        fact.where(F.col("pickup_datetime") >= F.lit(since).cast("timestamp_ntz"))
        .groupBy("pickup_hour", "service_type")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            round_half_away(F.sum("total_amount")).alias("total_revenue"),
            round_half_away(F.avg("total_amount")).alias("avg_fare"),
            round_half_away(F.avg("trip_distance")).alias("avg_distance"),
        )
    )
    ordered = agg.orderBy(F.col("total_revenue").desc(), F.col("pickup_hour").asc(), F.col("service_type").asc())
    return ordered if k is None else ordered.limit(k)


def flag_suspicious(fact: DataFrame) -> DataFrame:
    """Fact rows breaking at least one rule, labelled by the first rule broken."""
    rules = [(F.col(c) > F.lit(v), label) for c, v, label in SUSPICIOUS_RULES]
    return fact.where(any_rule(r for r, _ in rules)).select(
        *SUSPICIOUS_COLUMNS[:-1], first_matching_label(rules, "OK").alias("data_quality_flag")
    )


def suspicious_trips(fact: DataFrame, k: int | None = 50) -> DataFrame:
    """The ``k`` fastest flagged trips (all flagged trips when ``k`` is None).

    Ties are broken on the other output columns so the cut is deterministic;
    ``orderBy`` next to ``limit`` plans as a top-k without a full sort.
    """
    flagged = flag_suspicious(fact)
    if k is None:
        return flagged
    return flagged.orderBy(
        F.col("avg_speed_mph").desc_nulls_last(),
        F.col("service_type").asc(),
        F.col("pickup_datetime").asc(),
        F.col("trip_distance").asc(),
        F.col("trip_duration_minutes").asc(),
        F.col("total_amount").asc(),
    ).limit(k)


def zone_end_counts(fact: DataFrame) -> DataFrame:
    """Pickups and dropoffs per location id in one pass over the fact."""
    ends = fact.select(
        F.inline(
            F.array(
                F.struct(F.col("pickup_location_id").alias("location_id"), F.lit(1).alias("is_pickup")),
                F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit(0).alias("is_pickup")),
            )
        )
    )
    return ends.groupBy("location_id").agg(
        F.sum("is_pickup").cast("long").alias("pickup_count"),
        F.sum(1 - F.col("is_pickup")).cast("long").alias("dropoff_count"),
    )


def zone_popularity(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their sum for every lookup zone, zero-filled.

    A trip within one zone counts twice; ids missing from the lookup are left
    out.  Call :func:`order_popularity` for display order.
    """
    counts = zone_end_counts(fact)
    z = lookup.select(F.col("locationid").cast("long").alias("location_id"), "borough", "zone", "service_zone")
    j = z.join(counts, "location_id", "left")
    return j.select(
        "location_id", "borough", "zone", "service_zone",
        zero_filled_total("pickup_count").cast("long").alias("pickup_count"),
        zero_filled_total("dropoff_count").cast("long").alias("dropoff_count"),
        zero_filled_total("pickup_count", "dropoff_count").cast("long").alias("total_trips"),
    )


def order_popularity(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("total_trips").desc(), F.col("location_id").asc())


def month_borough_revenue(fact: DataFrame, dates: DataFrame, zones: DataFrame, year: int = 2020) -> DataFrame:
    """Revenue and mean distance per month name and pickup borough for ``year``.

    The year bound is applied to the fact before the joins, so only that
    year's trips are read past the scan.
    """
    d = dates.where(F.col("year") == year).select("full_date", "month_name")
    f = fact.where(F.year("pickup_datetime") == year).select(
        day_of("pickup_datetime").alias("full_date"), "pickup_location_id", "total_amount", "trip_distance"
    )
    z = zones.select(F.col("location_id").alias("pickup_location_id"), "borough")
    return (
        f.join(d, "full_date").join(z, "pickup_location_id")
        .groupBy("month_name", "borough")
        .agg(F.sum("total_amount").alias("total_revenue"), F.avg("trip_distance").alias("avg_distance"))
    )


def borough_revenue(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Total revenue per pickup borough (exact lookup text; NULL is a group)."""
    z = zones.select(F.col("location_id").alias("pickup_location_id"), "borough")
    return fact.join(z, "pickup_location_id").groupBy("borough").agg(F.sum("total_amount").alias("revenue"))


def distance_by_payment(fact: DataFrame, payments: DataFrame | None = None) -> DataFrame:
    """Mean trip distance per payment type name; trips without a payment code are left out.

    With a payment dimension (payment_type, payment_type_name) its names are used, else the built-in labels.  The fact
    is first reduced to one row per payment code, so the join touches one row per code.
    """
    if payments is None:
        coded = fact.where(F.col("payment_type").isNotNull())
        return coded.groupBy(payment_label("payment_type").alias("payment_type_name")).agg(F.avg("trip_distance").alias("avg_distance"))
    per_code = fact.groupBy("payment_type").agg(
        F.sum("trip_distance").alias("dist_sum"), F.count("trip_distance").alias("dist_n")
    )
    return (
        per_code.join(payments, "payment_type")
        .groupBy("payment_type_name")
        .agg((F.sum("dist_sum") / F.sum("dist_n")).alias("avg_distance"))
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Trips and revenue per calendar month, oldest first."""
    return (
        fact.groupBy(month_of("pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("revenue"))
        .orderBy("month")
    )


def trips_with_zones(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact trips with pickup and dropoff zone attributes; both ends must match."""
    pu = zones.select(
        F.col("location_id").alias("pickup_location_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = zones.select(
        F.col("location_id").alias("dropoff_location_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    return fact.join(pu, "pickup_location_id").join(do, "dropoff_location_id").select(
        "service_type", "pickup_datetime", "pickup_location_id", "pickup_borough", "pickup_zone",
        "dropoff_location_id", "dropoff_borough", "dropoff_zone", "trip_distance", "total_amount",
    )


def route_flows_monthly(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per month, service and zone pair."""
    return fact.groupBy(
        month_of("pickup_datetime").alias("month"), "service_type", "pickup_location_id", "dropoff_location_id"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def top_pickup_zones_monthly(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones per month and service (ties: smaller id)."""
    counts = fact.groupBy(month_of("pickup_datetime").alias("month"), "service_type", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("month", "service_type").orderBy(F.col("trips").desc(), F.col("pickup_location_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("month", "service_type", "rank", "pickup_location_id", "trips")
    )


def zone_revenue_month_change(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone with the previous calendar month's revenue."""
    monthly = fact.groupBy("pickup_location_id", month_of("pickup_datetime").alias("month")).agg(
        F.sum("total_amount").alias("revenue")
    )
    w = Window.partitionBy("pickup_location_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue").over(w)
    out = monthly.withColumn(
        "previous_revenue", F.when(prev_month == F.add_months(F.col("month"), -1), prev_rev)
    )
    return out.withColumn(
        "change_ratio",
        F.when(F.col("previous_revenue") != 0, (F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue")),
    ).select("pickup_location_id", "month", "revenue", "previous_revenue", "change_ratio")


def service_share_monthly(fact: DataFrame) -> DataFrame:
    """Green and yellow trips per month and the green share."""
    g = F.sum(F.when(F.col("service_type") == "Green", 1).otherwise(0)).cast("long")
    y = F.sum(F.when(F.col("service_type") == "Yellow", 1).otherwise(0)).cast("long")
    return (
        fact.groupBy(month_of("pickup_datetime").alias("month"))
        .agg(g.alias("green_trips"), y.alias("yellow_trips"))
        .withColumn("green_share", F.col("green_trips") / (F.col("green_trips") + F.col("yellow_trips")))
    )


def hourly_weekday_demand(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and mean speed per weekday and pickup hour."""
    return fact.groupBy("pickup_day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("avg_speed_mph").alias("avg_speed_mph"),
    )


def tip_rate_by_borough(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tip rate of card-paid trips with a fare, per pickup borough and service."""
    z = lookup.select(F.col("locationid").cast("long").alias("pickup_location_id"), "borough")
    return (
        fact.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
        .join(z, "pickup_location_id")
        .groupBy("borough", "service_type")
        .agg(F.count(F.lit(1)).alias("trips"), (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"))
    )


AIRPORT_SERVICE_ZONES = ("Airports", "EWR")


def airport_trips_monthly(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly trips from, to or between airport zones, with mean total and distance."""
    airports = lookup.where(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES)).select(
        F.col("locationid").cast("long").alias("airport_id")
    ).distinct()
    pu = airports.select(F.col("airport_id").alias("pickup_location_id"), F.lit(True).alias("pu_air"))
    do = airports.select(F.col("airport_id").alias("dropoff_location_id"), F.lit(True).alias("do_air"))
    j = fact.join(pu, "pickup_location_id", "left").join(do, "dropoff_location_id", "left")
    pa, da = F.coalesce(F.col("pu_air"), F.lit(False)), F.coalesce(F.col("do_air"), F.lit(False))
    direction = F.when(pa & da, "both").when(pa, "from").when(da, "to")
    return (
        j.where(pa | da)
        .groupBy(month_of("pickup_datetime").alias("month"), "service_type", direction.alias("direction"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("total_amount").alias("avg_total"),
            F.avg("trip_distance").alias("avg_distance"),
        )
    )


def daily_revenue_running_total(fact: DataFrame) -> DataFrame:
    """Daily revenue per service with a year-to-date running total."""
    daily = fact.groupBy("service_type", day_of("pickup_datetime").alias("trip_date")).agg(
        F.sum("total_amount").alias("revenue")
    )
    w = (
        Window.partitionBy("service_type", F.year("trip_date"))
        .orderBy("trip_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("year_to_date", F.sum("revenue").over(w))


def payment_mix_monthly(fact: DataFrame) -> DataFrame:
    """Share of trips per payment label within each month and service."""
    counts = fact.groupBy(
        month_of("pickup_datetime").alias("month"), "service_type", payment_label("payment_type").alias("payment_method")
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("month", "service_type")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def zone_peak_hour(fact: DataFrame) -> DataFrame:
    """Per pickup zone, the hour with most pickups (ties: smaller hour)."""
    counts = fact.groupBy("pickup_location_id", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pickup_location_id")
    ranked = counts.withColumn(
        "rn", F.row_number().over(w.orderBy(F.col("trips").desc(), F.col("pickup_hour").asc()))
    ).withColumn("total_trips", F.sum("trips").over(w))
    return ranked.where(F.col("rn") == 1).select(
        "pickup_location_id",
        F.col("pickup_hour").alias("peak_hour"),
        F.col("trips").alias("peak_trips"),
        F.col("total_trips").cast("long").alias("total_trips"),
    )
