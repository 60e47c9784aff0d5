"""Incremental loads of the fact and its marts, batch by monthly source file.

A batch is the raw rows of both feeds whose files carry one month in their name.  ``load_month`` and its siblings load
one month into a stored table, new or not; loading a month again changes nothing.  The jobs below load all months in
order, then some of them again.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions import day_of, month_of
from tripcraft.operators import facts, marts
from tripcraft.operators.layout import in_slices
from tripcraft.plans.common import raw
from tripcraft.session import checkpoint_root, fresh_dir
from tripcraft.sources.key_filters import append_new_keys
from tripcraft.sources.sinks import current_file_rows, latest_version, merge_by_key, replace_file_rows, rows_of_all_loads, store_version

TRIP_KEY = ["service_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]


def files_by_month(green: DataFrame, yellow: DataFrame) -> dict[str, list[str]]:
    """Names of the monthly files of both feeds under their month ('YYYY-MM'), oldest first.

    Fails on a name without a month, whose rows no batch would take.
    """
    names = green.select("source_file").union(yellow.select("source_file")).where("source_file is not null").distinct().collect()
    months: dict[str, list[str]] = {}
    for name in sorted(row[0] for row in names):
        found = re.search(r"\d{4}-\d{2}", name)
        if found is None:
            raise ValueError(f"no month in the file name {name!r}")
        months.setdefault(found[0], []).append(name)
    return dict(sorted(months.items()))


def batch_fact(green: DataFrame, yellow: DataFrame, files: list[str], keep: list[str] | None = None) -> DataFrame:
    """Fact rows of the given files, through staging and fact rules; only these files' rows are read."""
    chosen = F.col("source_file").isin(files)
    return facts.fact_from_raw(green.where(chosen), yellow.where(chosen), keep)


def with_month(fact: DataFrame) -> DataFrame:
    """Adds trip_month, by which stored facts are partitioned."""
    return fact.withColumn("trip_month", month_of("pickup_datetime"))


def _batches(spark: SparkSession, root: str, reload: int) -> tuple[DataFrame, DataFrame, list[list[str]]]:
    g, y = raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw")
    months = list(files_by_month(g, y).values())
    return g, y, months + (months[:reload] + months[-reload:] if reload else [])


def load_month(green: DataFrame, yellow: DataFrame, files: list[str], path: str) -> None:
    """Load the fact rows of one month's files into the table at ``path``, replacing what these files gave before."""
    replace_file_rows(batch_fact(green, yellow, files, keep=["source_file"]), files, path)


def load_months(green: DataFrame, yellow: DataFrame, months: list[list[str]], path: str) -> None:
    """Load the files of several months, each in a load of its own.

    One month's rows lie close together in the raw tables and keep few tasks busy, so months are loaded at the same time.
    """
    with ThreadPoolExecutor(green.sparkSession.sparkContext.defaultParallelism) as pool:
        list(pool.map(lambda files: load_month(green, yellow, files, path), months))


def incremental_fact_by_month(spark: SparkSession, root: str, out: str | None = None, reload: int = 1) -> DataFrame:
    """Load the fact month by month into a table partitioned by source file, then ``reload`` months at either end again."""
    path = f"{out or fresh_dir(spark, 'incremental_fact_by_month')}/fact_trips"
    g, y, months = _batches(spark, root, 0)
    load_months(g, y, months, path)
    if reload:
        load_months(g, y, months[:reload] + months[-reload:], path)
    columns = batch_fact(g, y, [], keep=["source_file"]).columns
    return current_file_rows(spark, path).select(*columns)


def settle_files(spark: SparkSession, path: str, target: str, files: int = 64) -> DataFrame:
    """Rewrite the fact loaded at ``path`` into ``files`` data files under ``target``; returns what each file covers.

    The files are cut by pickup time and zone, so that a search by either can skip most of them, and hold only rows of
    loads that count.  ``path`` stays as it is, so nothing is lost if this fails; ``target`` takes further loads, which
    still replace the rows of their own source files only.  A table with fewer rows than ``files`` has fewer files.
    """
    counted = spark.read.parquet(f"{path}/loads").groupBy("source_file").agg(F.max("load").alias("load"))
    loaded = rows_of_all_loads(spark, path)
    current = loaded.join(counted, ["source_file", "load"], "left_semi").select(*loaded.columns)
    sliced = in_slices(current, "pickup_datetime", "pickup_location_id", files)
    sliced.repartition(files, "slice").sortWithinPartitions("slice", "pickup_datetime").write.partitionBy("slice").parquet(f"{target}/settled")
    loaded.where("false").write.parquet(f"{target}/columns")
    counted.coalesce(1).write.parquet(f"{target}/loads")  # last: only now does the table exist
    return (
        spark.read.parquet(f"{target}/settled").groupBy(F.substring_index("_metadata.file_path", "/settled/", -1).alias("file_name"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("pickup_datetime").alias("first_pickup"), F.max("pickup_datetime").alias("last_pickup"),
             F.min("pickup_location_id").alias("lowest_zone"), F.max("pickup_location_id").alias("highest_zone"))
        .withColumn("file_name", F.concat(F.lit("settled/"), "file_name"))
    )


def fact_table_upkeep(spark: SparkSession, root: str, out: str | None = None, files: int = 64) -> DataFrame:
    """Load the fact month by month, some months again, and settle it into few files."""
    base = out or fresh_dir(spark, "fact_table_upkeep")
    incremental_fact_by_month(spark, root, f"{base}/loaded")
    return settle_files(spark, f"{base}/loaded/fact_trips", f"{base}/fact_trips", files)


def incremental_trips_by_key(spark: SparkSession, root: str, out: str | None = None, reload: int = 1) -> DataFrame:
    """Append each batch's fact rows whose natural trip key is not stored yet, to a table partitioned by pickup month."""
    path = f"{out or fresh_dir(spark, 'incremental_trips_by_key')}/fact_trips"
    g, y, months = _batches(spark, root, reload)
    stored = with_month(batch_fact(g, y, []))
    for files in months:
        stored = append_new_keys(with_month(batch_fact(g, y, files)), path, TRIP_KEY, "trip_month")
    return stored.drop("trip_month")


#: Stored summaries of the fact: what their rows are keyed by, and how they are computed.
SUMMARIES = {
    "fact_trips_daily": (lambda: {"trip_date": day_of("pickup_datetime"), "service_type": F.col("service_type")}, marts.daily_trips),
    "fct_monthly_zone_revenue": (
        lambda: {"revenue_month": month_of("pickup_datetime"), "service_type": F.col("service_type"), "revenue_zone": F.col("pickup_location_id")},
        marts.monthly_zone_revenue),
}


def _update_summary(spark: SparkSession, files: list[str], base: str, label: str) -> DataFrame:
    """Bring one stored summary up to date with the latest load of ``files``, as a new version.

    Only keys that the files' rows touch are computed anew, from the stored trips of the pickup months concerned.  Rows of
    all loads of the files count for that, so keys that only their earlier rows had are found too, also after a load
    that broke off.
    """
    keys_of, summarise = SUMMARIES[label]
    keys = keys_of()
    path = f"{base}/fact_so_far"
    ever_loaded = rows_of_all_loads(spark, path).where(F.col("source_file").isin(files))
    touched = ever_loaded.select("trip_month", *[column.alias(name) for name, column in keys.items()]).distinct().checkpoint()
    months = [row[0] for row in touched.select("trip_month").distinct().collect()]
    stored = current_file_rows(spark, path).where(F.col("trip_month").isin(months))
    hit = touched.select(*[F.col(name).alias(f"touched_{name}") for name in keys]).distinct()
    same = F.lit(True)
    for name, column in keys.items():
        same = same & column.eqNullSafe(F.col(f"touched_{name}"))
    changed = summarise(stored.join(hit, same, "left_semi"))
    return store_version(merge_by_key(latest_version(spark, f"{base}/{label}")[1], changed, touched, list(keys)), f"{base}/{label}")


def load_and_summarise(green: DataFrame, yellow: DataFrame, files: list[str], base: str, labels: list[str]) -> list[DataFrame]:
    """Load the given files into the fact under ``base`` and bring the named summaries up to date; returns these."""
    spark = green.sparkSession
    checkpoint_root(spark)
    batch = with_month(batch_fact(green, yellow, files, keep=["source_file"]))
    replace_file_rows(batch, files, f"{base}/fact_so_far", ("trip_month",))
    return [_update_summary(spark, files, base, label) for label in labels]


def _summary_by_month(spark: SparkSession, root: str, out: str | None, label: str) -> DataFrame:
    base = out or fresh_dir(spark, label)
    g, y, months = _batches(spark, root, 0)
    current = SUMMARIES[label][1](batch_fact(g, y, []))
    for files in months:
        [current] = load_and_summarise(g, y, files, base, [label])
    return current


def daily_trips_incremental(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the daily summary current month by month, recomputing only the days and services that a month touches."""
    return _summary_by_month(spark, root, out, "fact_trips_daily")


def monthly_revenue_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert monthly zone revenue for the (month, service, zone) keys that a month's files touch."""
    return _summary_by_month(spark, root, out, "fct_monthly_zone_revenue")


def load_one_month(green: DataFrame, yellow: DataFrame, month: str, base: str) -> DataFrame:
    """Load the files of ``month`` ('YYYY-MM') into the fact, daily and monthly tables stored under ``base``.

    Reports each daily figure that the month's trips add or change: trip_date, service_type, payment_method, and its
    trips and revenue before (null if new) and after.  Loading a month again leaves the tables as they are.
    """
    spark = green.sparkSession
    files = files_by_month(green, yellow).get(month, [])
    before = latest_version(spark, f"{base}/fact_trips_daily")[1]
    after, _ = load_and_summarise(green, yellow, files, base, list(SUMMARIES))
    before = after.where("false") if before is None else before
    figures = lambda df, when: df.select(*marts.DAILY_KEY, F.col("trip_count").alias(f"trips_{when}"), F.col("total_revenue").alias(f"revenue_{when}"))
    loaded = marts.daily_trips(current_file_rows(spark, f"{base}/fact_so_far").where(F.col("source_file").isin(files))).select(*marts.DAILY_KEY)
    return (
        loaded.join(figures(after, "after"), marts.DAILY_KEY).join(figures(before, "before"), marts.DAILY_KEY, "left")
        .select(*marts.DAILY_KEY, "trips_before", "trips_after", "revenue_before", "revenue_after")
    )
