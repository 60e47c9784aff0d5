"""Daily revenue per borough from trips and zone copies that both arrive as streams.

Trips are counted under the borough that their zone had at pickup.  The copy that says so may arrive long after the trip, so
thin trips are kept by month, and figures are computed anew, a whole day at a time, from the trips and the zone history
stored so far.  Both kinds of input pass through one query: they share its checkpoint, and a batch that is repeated after a
stop writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions import day_of, exact_sum, month_of
from tripcraft.operators.asof import join_as_of
from tripcraft.plans.history_jobs import run_times, stored_history, take_copy
from tripcraft.sources.sinks import path_exists, unsorted_partitions
from tripcraft.streaming.streams import fact_stream, newest_batch_rows

TRIP = ["pickup_location_id", "pickup_datetime", "total_amount"]
COPY = ["run_ts", "location_id", "borough", "zone", "service_zone"]
FIGURES = "trip_date date, pickup_borough string, trips long, revenue double, batch_id long"


def _take_in(batch: DataFrame, batch_id: int, base: str) -> None:
    """Store a batch's trips and zone copies under ``base`` and bring the figures of the days they touch up to date."""
    spark = batch.sparkSession
    trips = batch.where("trip is not null").select("trip.*", month_of("trip.pickup_datetime").alias("trip_month"))
    with unsorted_partitions(spark):
        trips.hint("rebalance", "trip_month").write.mode("overwrite").partitionBy("trip_month").parquet(f"{base}/trips/batch_id={batch_id}")
    copies = batch.where("copy is not null").select("copy.*")
    runs = run_times(copies)
    for run_ts in runs:
        take_copy(spark, f"{base}/snap_zones", copies.where(F.col("run_ts").cast("string") == run_ts), run_ts)

    stored = spark.read.schema(trips.schema.add("batch_id", "long")).parquet(f"{base}/trips").withColumn("trip_date", day_of("pickup_datetime"))
    arrived = stored.where(F.col("batch_id") == batch_id).select("trip_date", "trip_month").distinct()
    days = arrived.select("trip_date").distinct()
    if runs:  # a copy can change the boroughs of all trips after it
        later = stored.where(F.col("trip_date") >= F.lit(runs[0][:10]).cast("date"))
        days = days.union(later.select("trip_date")).distinct()
    else:
        stored = stored.where(F.col("trip_month").isin([row[0] for row in arrived.select("trip_month").distinct().collect()]))
    placed = join_as_of(stored.join(F.broadcast(days), "trip_date", "left_semi"), stored_history(spark, f"{base}/snap_zones"),
                        "pickup_location_id", "pickup_datetime", {"borough": "pickup_borough"})
    placed.groupBy("trip_date", "pickup_borough").agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue")).write.mode(
        "overwrite").parquet(f"{base}/figures/batch_id={batch_id}")


def borough_revenue(green: DataFrame, yellow: DataFrame, copies: DataFrame, base: str, checkpoint: str) -> None:
    """Take in the raw trips and zone copies that have arrived, in any order, and keep the figures under ``base`` current.

    A copy must arrive whole, in one file.  Late and repeated trips count; a copy that comes again changes nothing.
    """
    none = lambda df: F.lit(None).cast(df.schema[0].dataType)
    trips = fact_stream(green, yellow).select(F.struct(*TRIP).alias("trip"))
    zones = copies.select(F.struct(*COPY).alias("copy"))
    both = trips.select("trip", none(zones).alias("copy")).union(zones.select(none(trips).alias("trip"), "copy"))
    query = (
        both.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
        .foreachBatch(lambda batch, batch_id: _take_in(batch, batch_id, base)).start()
    )
    query.awaitTermination()


def current_figures(spark: SparkSession, base: str) -> DataFrame:
    """The figures under ``base`` as of now: trip_date, pickup_borough, trips, revenue."""
    if not path_exists(spark, f"{base}/figures"):
        return spark.createDataFrame([], FIGURES).drop("batch_id")
    return newest_batch_rows(spark.read.schema(FIGURES).parquet(f"{base}/figures"), "trip_date")
