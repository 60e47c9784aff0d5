"""The whole build: every model stored in full, the zone history updated
once, and the staging data tests run (a failing test fails the build)."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.operators import dimensions, facts, marts, quality, staging
from tripcraft.plans.common import raw
from tripcraft.plans.history_jobs import run_times, stored_history, take_copy
from tripcraft.plans.incremental import files_by_month
from tripcraft.session import fresh_dir
from tripcraft.sources.sinks import path_exists, sink_table


PARTS = "part string, source_file string, rows long, digest long"


def build_tables(green: DataFrame, yellow: DataFrame, lookup: DataFrame, base: str, run_ts: str, history_path: str,
                 part: str = "", earlier: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Build and store all models under ``base``; the stored tables by name.

    Each layer is read back from storage before the next is built, so a lost
    executor only recomputes from the last stored layer.  The history at ``history_path`` takes in the zones last, so a
    build that fails leaves it as it was; building again for the same ``run_ts`` doesn't change it.

    Tables of trips can be kept in parts, each a folder in the table's own.  The given trips then make up ``part``, and
    the parts ``earlier``, stored before, hold all others.
    """
    spark = green.sparkSession

    def add(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Store the given trips' rows of a table; returns these and the whole table."""
        added = sink_table(rows, f"{base}/{name}/{part}".rstrip("/"))
        return added, spark.read.parquet(*[f"{base}/{name}/{old}" for old in earlier]).unionByName(added) if earlier else added

    new_green, g = add(staging.stage_green(green), "stg_green_tripdata")
    new_yellow, y = add(staging.stage_yellow(yellow), "stg_yellow_tripdata")
    quality.assert_tests_pass(quality.staging_tests(g, y))
    new_union, union = add(staging.trips_unioned(new_green, new_yellow), "int_trips_unioned")
    new_fact, fact = add(facts.fact_trips(new_union), "fact_trips")
    daily, monthly = marts.from_trip_totals(add(marts.trip_totals(new_fact), "trip_totals")[1])
    daily, monthly = sink_table(daily, f"{base}/fact_trips_daily"), sink_table(monthly, f"{base}/fct_monthly_zone_revenue")
    zones = sink_table(dimensions.dim_zones(lookup), f"{base}/dim_zones")
    return {
        "stg_green_tripdata": g, "stg_yellow_tripdata": y, "int_trips_unioned": union, "fact_trips": fact,
        "fact_trips_daily": daily, "fct_monthly_zone_revenue": monthly, "dim_zones": zones,
        "snap_zones": take_copy(spark, history_path, zones, run_ts),
    }


def _file_contents(green: DataFrame, yellow: DataFrame) -> dict[str, tuple[int, int]]:
    """Number of rows and a digest of the rows of each monthly file of both feeds."""
    rows = [df.select("source_file", F.hash(*df.columns).cast("long").alias("hash")) for df in (green, yellow)]
    found = rows[0].union(rows[1]).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.sum("hash").alias("digest")).collect()
    return {r.source_file: (r.rows, r.digest) for r in found}


def _usable_parts(spark: SparkSession, base: str, arrived: dict[str, tuple[int, int]]) -> dict[str, set[str]]:
    """Parts stored by earlier builds, with their files, all of which have arrived and are as they were then."""
    if not path_exists(spark, f"{base}/parts"):
        return {}
    parts: dict[str, dict[str, tuple[int, int]]] = {}
    for r in spark.read.schema(PARTS).parquet(f"{base}/parts").collect():
        parts.setdefault(r.part, {})[r.source_file] = (r.rows, r.digest)
    usable: dict[str, set[str]] = {}
    for part, files in sorted(parts.items()):
        if files.items() <= arrived.items() and not set(files) & set().union(*usable.values()):
            usable[part] = set(files)
    return usable


def full_build(spark: SparkSession, root: str, out: str | None = None,
               run_ts: str = "2021-01-01 00:00:00", history_path: str | None = None) -> DataFrame:
    """Build and store all models under ``out`` and report rows per table.

    The zone history is kept from build to build, by default in a folder under ``out``.
    """
    base = out or fresh_dir(spark, "full_build")
    feeds = [raw(spark, root, f"{feed}_trips_raw") for feed in ("green", "yellow")]
    tables = build_tables(*feeds, raw(spark, root, "zone_lookup"), base, run_ts, history_path or f"{base}/snap_zones")
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], "table_name string, rows long")


def recurring_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build once for each stored zone copy, oldest first, on the monthly files that had arrived by then.

    A build stages only files that no earlier build has stored, or that have changed since; the list of stored parts is
    written last, so what a failed build leaves does not count.  Reports for each build the rows of the fact, the zone
    versions that it opened and closed, and all versions.
    """
    base = out or fresh_dir(spark, "recurring_build")
    kept = f"{base}/snap_zones"
    green, yellow, copies = (raw(spark, root, name) for name in ("green_trips_raw", "yellow_trips_raw", "zone_extracts"))
    months, contents = files_by_month(green, yellow), _file_contents(green, yellow)
    versions = lambda df: df.agg(F.count(F.lit(1)), F.count("valid_to")).first()
    report = []
    for run_ts in run_times(copies):
        arrived = {name: contents[name] for month, names in months.items() if month <= run_ts[:7] for name in names}
        earlier = _usable_parts(spark, base, arrived)
        new = sorted(set(arrived).difference(*earlier.values()))
        part, chosen = f"part={time.time_ns()}", F.col("source_file").isin(new)
        zones = copies.where(F.col("run_ts") == F.lit(run_ts).cast("timestamp_ntz")).withColumnRenamed("location_id", "locationid")
        had, had_closed = versions(stored_history(spark, kept))
        tables = build_tables(green.where(chosen), yellow.where(chosen), zones, base, run_ts, kept, part, tuple(earlier))
        if new:
            spark.createDataFrame([(part, name, *arrived[name]) for name in new], PARTS).coalesce(1).write.mode("append").parquet(f"{base}/parts")
        has, has_closed = versions(tables["snap_zones"])
        report.append((run_ts, tables["fact_trips"].count(), has - had, has_closed - had_closed, has))
    rows = spark.createDataFrame(report, "run_ts string, fact_rows long, versions_opened long, versions_closed long, zone_versions long")
    return rows.withColumn("run_ts", F.col("run_ts").cast("timestamp_ntz"))
