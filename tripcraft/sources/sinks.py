"""Writing results: full rebuilds, day-partitioned raw tables, views and
incremental merges.

Parquet tables cannot be updated in place and Spark refuses to overwrite a
path it is reading, so every update computes the next state as a DataFrame
and writes it to a new version folder; readers then move to that folder.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_LOAD_LIST = threading.Lock()


@contextmanager
def unsorted_partitions(spark: SparkSession, values: int = 256) -> Iterator[None]:
    """Writes in this block keep a file open for each partition value of a task, for up to ``values`` of them.

    Otherwise each task sorts its rows by the partition columns first, which takes more memory the more rows it has.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(values))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def sink_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` at ``path``, replacing whatever was there, and read it back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def sink_day_partitioned(df: DataFrame, path: str, ts_col: str, date_col: str = "pickup_date") -> DataFrame:
    """Replace the whole table at ``path``, one folder per calendar day of ``ts_col``.

    Rows are gathered by day first, so that a day makes few files; a day with very many rows is split among tasks.
    """
    out = df.withColumn(date_col, F.to_date(F.col(ts_col)))
    (
        out.hint("rebalance", F.col(date_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(date_col)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def sink_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result for SQL without storing it; it is computed when read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions of the table at ``path`` that were written to the end, in order."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    return sorted(int(name[8:]) for name in names if name.startswith("version=") and path_exists(spark, f"{path}/{name}/_SUCCESS"))


def latest_version(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest complete version of the table at ``path``; 0 and None if there is none."""
    versions = complete_versions(spark, path)
    return (versions[-1], spark.read.parquet(f"{path}/version={versions[-1]}")) if versions else (0, None)


def store_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``path``; earlier versions stay readable, also if this fails."""
    number = latest_version(df.sparkSession, path)[0] + 1
    df.write.mode("overwrite").parquet(f"{path}/version={number}")
    return df.sparkSession.read.parquet(f"{path}/version={number}")


def rows_of_all_loads(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every load of the table at ``path``, also if no load has brought any yet."""
    schema = spark.read.parquet(f"{path}/columns").schema
    # "rows" is where tables loaded by earlier releases keep theirs.
    parts = [spark.read.schema(schema).parquet(f"{path}/{part}").select(*schema.names) for part in ("settled", "rows", "loaded") if path_exists(spark, f"{path}/{part}")]
    return reduce(DataFrame.union, parts)


def current_file_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the table at ``path`` that came with the latest load of their source file, None before the first load."""
    if not path_exists(spark, f"{path}/loads"):
        return None
    loads = spark.read.parquet(f"{path}/loads").groupBy("source_file").agg(F.max("load").alias("load"))
    return rows_of_all_loads(spark, path).join(loads, ["source_file", "load"], "left_semi").drop("load")


def _begin_load(rows: DataFrame, path: str) -> int:
    """Number of a new load into the table at ``path``, whose folder is made here so that no other load takes the number."""
    spark = rows.sparkSession
    number = time.time_ns()
    if path_exists(spark, f"{path}/loads"):
        number = max(number, spark.read.parquet(f"{path}/loads").agg(F.max("load")).first()[0] + 1)
    else:
        rows.where("false").write.mode("overwrite").parquet(f"{path}/columns")  # a partitioned table without rows has no schema
    while path_exists(spark, f"{path}/loaded/load={number}"):  # also that of a load which broke off
        number += 1
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/loaded/load={number}")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return number


def replace_file_rows(df: DataFrame, files: list[str], path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Make ``df`` the only rows of the source files ``files`` in the table at ``path``; other files' rows stay.

    Rows are stored by load and file, and a list of loads says which load of a file counts.  The list is written last,
    so a load that breaks off changes nothing, and a file without any row left loses its old ones.  Threads of one
    session may load at the same time, since each load has a folder of its own.
    """
    spark = df.sparkSession
    columns = ["source_file", *partition_by]
    with _LOAD_LIST:
        number = _begin_load(df.withColumn("load", F.lit(0).cast("long")), path)
    df.hint("rebalance", *[F.col(c) for c in columns]).write.mode("append").partitionBy(*columns).parquet(f"{path}/loaded/load={number}")
    with _LOAD_LIST:
        spark.createDataFrame([(name, number) for name in files], "source_file string, load long").coalesce(1).write.mode("append").parquet(f"{path}/loads")


def null_safe_keys(left: str, right: str, key: list[str]) -> Column:
    """Condition that all key columns of two aliased tables are equal, null to null."""
    cond = None
    for k in key:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else (cond & c)
    return cond


def merge_by_key(current: DataFrame | None, changed: DataFrame, touched: DataFrame, key: list[str]) -> DataFrame:
    """Upsert: rows of ``changed`` replace all rows of ``current`` whose key is in ``touched``.

    Keys compare null-safely.  The result is a lazy DataFrame; store it as a new version.
    """
    if current is None:
        return changed
    kept = current.alias("cur").join(touched.select(*key).alias("chg"), null_safe_keys("cur", "chg", key), "left_anti")
    return kept.unionByName(changed)
