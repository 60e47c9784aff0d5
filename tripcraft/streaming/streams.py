"""Structured Streaming jobs over landing folders of raw trip files.

Every job keeps its progress in a checkpoint folder and runs with
``trigger(availableNow=True)``: it takes everything landed so far and stops,
and the next start resumes from the checkpoint.  Stateless jobs append to a
Parquet file sink, whose commit log makes the output exactly-once.  Running
aggregates keep totals in the state store and write each micro-batch's
updated rows to their own ``batch_id`` folder (rewritten in full if a batch
is replayed), so the current table is the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.functions import day_of
from tripcraft.operators import facts, reports, staging
from tripcraft.operators.occupancy import hour_start
from tripcraft.sources.sinks import path_exists

# Files older than this against the newest one would be ignored; a century takes in whatever a landing folder holds.
MAX_FILE_AGE = "36500d"


def raw_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 4) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first, a few per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE).parquet(folder)


def fact_stream(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staging and fact rules applied to arriving raw rows (stateless)."""
    return facts.fact_trips(staging.trips_unioned(staging.stage_green(green), staging.stage_yellow(yellow)))


def run_append(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stateless stream to a Parquet sink until the input is drained."""
    q = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()


def fact_append(green: DataFrame, yellow: DataFrame, sink: str, checkpoint: str) -> None:
    run_append(fact_stream(green, yellow), sink, checkpoint)


def suspicious_alerts(green: DataFrame, yellow: DataFrame, sink: str, checkpoint: str) -> None:
    """Write each flagged trip once as it arrives."""
    run_append(reports.flag_suspicious(fact_stream(green, yellow)), sink, checkpoint)


def dedup_raw(raw: DataFrame, sink: str, checkpoint: str, part: str = "source_file") -> None:
    """Drop repeated raw records, comparing every column, however far apart.

    The rows stored so far tell what was seen, so memory does not grow with them.  Copies agree in the column ``part`` as in
    all others: a micro-batch is compared only with stored rows that have one of its values there.  Each micro-batch
    writes its own ``batch_id`` folder, in full again if it is replayed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_new", F.lit(True))
        if path_exists(batch.sparkSession, sink):
            values = [row[0] for row in batch.select(part).distinct().collect()]
            shared = F.col(part).isin([value for value in values if value is not None])
            if None in values:
                shared = shared | F.col(part).isNull()
            stored = batch.sparkSession.read.schema(T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(sink)
            rows = rows.union(stored.where((F.col("batch_id") < batch_id) & shared).select(*batch.columns, F.lit(False)))
        # Grouping turns -0.0 into 0.0, so numbers are taken from a copy itself.
        numbers = {name: F.first(name).alias(f"_{name}") for name, kind in batch.dtypes if kind in ("float", "double")}
        found = rows.repartition(*batch.columns).groupBy(*batch.columns).agg(F.every("_new").alias("_new"), *numbers.values()).where("_new")
        first = found.select(*[F.col(f"_{name}").alias(name) if name in numbers else name for name in batch.columns])
        first.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def run_updates(agg: DataFrame, sink: str, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode into per-batch folders."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_per_key(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """Current table of an update-mode sink: the newest batch's row per key."""
    df = spark.read.parquet(sink)
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def newest_batch_rows(rows: DataFrame, key: str) -> DataFrame:
    """All rows that each ``key`` had in the newest batch that wrote any for it, without batch_id."""
    newest = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [key, "batch_id"], "left_semi").drop("batch_id")


def hourly_zone_pickups(green: DataFrame, yellow: DataFrame, sink: str, checkpoint: str) -> None:
    """Running trips and revenue per pickup zone and hour; late trips count too."""
    agg = fact_stream(green, yellow).groupBy(
        "pickup_location_id", hour_start("pickup_datetime").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    run_updates(agg, sink, checkpoint)


def daily_revenue(green: DataFrame, yellow: DataFrame, sink: str, checkpoint: str) -> None:
    """Running trip counts and revenue per pickup day and service."""
    agg = fact_stream(green, yellow).groupBy(day_of("pickup_datetime").alias("trip_date"), "service_type").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue")
    )
    run_updates(agg, sink, checkpoint)


def ingest_csv_files(spark: SparkSession, landing: str, schema: T.StructType, sink: str, checkpoint: str,
                     time_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Take in each newly landed CSV file once, judged by path; a malformed value stops the load.

    The file source records every path it has read in the checkpoint; a
    path seen before is skipped even if it lands again.  Each row carries the
    name of the file it came in.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("timestampNTZFormat", time_format)
        .option("mode", "FAILFAST")
        .option("maxFileAge", MAX_FILE_AGE)
        .csv(landing)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    run_append(stream, sink, checkpoint)
