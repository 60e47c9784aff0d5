"""Loads that run again, files that arrive late or broken, and a history that is kept from build to build.

All rows are made up for the tests.
"""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tripcraft.operators import quality
from tripcraft.plans import build, incremental
from tripcraft.plans.common import raw
from tripcraft.schemas import GREEN_RAW, YELLOW_RAW
from tripcraft.sources.sinks import current_file_rows, latest_version, replace_file_rows
from tripcraft.streaming import streams


def _values(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_replacing_a_file_without_rows_removes_its_old_rows(spark, tmp_path):
    rows = spark.createDataFrame([("a.csv", 1), ("b.csv", 2)], "source_file string, x int")
    path = str(tmp_path / "t")
    replace_file_rows(rows, ["a.csv", "b.csv"], path)
    replace_file_rows(rows.where("x = 1"), ["a.csv"], path)
    assert _values(current_file_rows(spark, path)) == [("a.csv", "1"), ("b.csv", "2")]
    replace_file_rows(rows.where("false"), ["a.csv"], path)
    assert _values(current_file_rows(spark, path)) == [("b.csv", "2")]


def test_different_files_can_be_loaded_at_the_same_time(spark, tmp_path):
    rows, path = spark.range(8_000).selectExpr("id AS x", "concat('f', id % 8, '.csv') AS source_file"), str(tmp_path / "t")
    for _ in range(2):
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda name: replace_file_rows(rows.where(F.col("source_file") == name), [name], path), [f"f{i}.csv" for i in range(8)]))
        assert _values(current_file_rows(spark, path).select(*rows.columns)) == _values(rows)


def test_a_table_with_rows_by_file_and_load_takes_further_loads(spark, tmp_path):
    path, stored = str(tmp_path / "t"), spark.createDataFrame([(1, "a.csv", 5), (2, "b.csv", 5)], "x int, source_file string, load long")
    stored.where("false").write.parquet(f"{path}/columns")
    stored.write.partitionBy("source_file", "load").parquet(f"{path}/rows")
    stored.select("source_file", "load").write.parquet(f"{path}/loads")
    replace_file_rows(stored.selectExpr("x + 10 AS x", "source_file").where("x = 11"), ["a.csv"], path)
    assert _values(current_file_rows(spark, path).select("x", "source_file")) == [("11", "a.csv"), ("2", "b.csv")]


@pytest.fixture(scope="module")
def three_months(spark, sf_small, tmp_path_factory):
    """The trips of three file months, so that repeated loads stay quick."""
    root = str(tmp_path_factory.mktemp("months"))
    for feed in ("green", "yellow"):
        month = F.regexp_extract("source_file", r"\d{4}-\d{2}", 0)
        raw(spark, sf_small, f"{feed}_trips_raw").where(month.isin("2019-01", "2019-02", "2019-03")).write.parquet(f"{root}/{feed}_trips_raw.parquet")
    return root


@pytest.mark.parametrize("job", [
    incremental.incremental_fact_by_month, incremental.incremental_trips_by_key,
    incremental.daily_trips_incremental, incremental.monthly_revenue_upsert,
])
def test_a_second_run_into_the_same_folder_changes_nothing(spark, three_months, tmp_path, job):
    first = _values(job(spark, three_months, out=str(tmp_path)))
    assert first and _values(job(spark, three_months, out=str(tmp_path))) == first


def test_a_batch_reads_only_its_files(spark, sf_small):
    g, y = raw(spark, sf_small, "green_trips_raw"), raw(spark, sf_small, "yellow_trips_raw")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = incremental.batch_fact(g, y, ["green_tripdata_2019-01.csv.gz"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(source_file,green_tripdata_2019-01.csv.gz)" in plan


def test_zone_history_is_kept_from_build_to_build(spark, sf_small, three_months, tmp_path):
    root = str(tmp_path / "in")
    for feed in ("green", "yellow"):
        raw(spark, three_months, f"{feed}_trips_raw").write.parquet(f"{root}/{feed}_trips_raw.parquet")
    zones = raw(spark, sf_small, "zone_lookup")
    zones.write.parquet(f"{root}/zone_lookup.parquet")
    count = lambda when: {r.table_name: r.rows for r in build.full_build(spark, root, out=str(tmp_path / "out"), run_ts=when).collect()}
    first = count("2021-01-01 00:00:00.5")
    assert first["snap_zones"] == first["dim_zones"] == zones.count()
    moved = zones.withColumn("borough", F.when(F.col("locationid") == 1, "Elsewhere").otherwise(F.col("borough"))).collect()
    spark.createDataFrame(moved, zones.schema).write.mode("overwrite").parquet(f"{root}/zone_lookup.parquet")
    assert count("2021-01-02 00:00:00")["snap_zones"] == first["snap_zones"] + 1
    assert latest_version(spark, str(tmp_path / "out/snap_zones"))[0] == 2


def test_streams_take_in_old_files_once(spark, tmp_path):
    landing, sink, state = (str(tmp_path / x) for x in ("in", "out", "state"))

    def land(name, value, days_ago):
        spark.createDataFrame([(value,)], "x int").coalesce(1).write.parquet(f"{tmp_path}/{name}")
        part = next(f for f in os.listdir(f"{tmp_path}/{name}") if f.endswith(".parquet"))
        os.makedirs(landing, exist_ok=True)
        os.rename(f"{tmp_path}/{name}/{part}", f"{landing}/{name}.parquet")
        then = dt.datetime.now().timestamp() - days_ago * 86400
        os.utime(f"{landing}/{name}.parquet", (then, then))

    schema = spark.createDataFrame([], "x int").schema
    for name, value, days_ago in (("new", 1, 0), ("old", 2, 30)):
        land(name, value, days_ago)
        streams.run_append(streams.raw_stream(spark, landing, schema), sink, state)
    assert _values(spark.read.parquet(sink)) == [("1",), ("2",)]


def test_ingest_stops_at_a_malformed_value(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    (landing / "a.csv").write_text("at,x\n2019-01-01 00:00:00,1\nnot a time,2\n")  # deliberately corrupted
    schema = spark.createDataFrame([], "at timestamp_ntz, x int").schema
    with pytest.raises(StreamingQueryException):
        streams.ingest_csv_files(spark, str(landing), schema, str(tmp_path / "out"), str(tmp_path / "state"))


def _raw_row(spark, schema, **values):
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def test_inventory_and_late_trips(spark):
    at = lambda *x: dt.datetime(*x)
    green = _raw_row(spark, GREEN_RAW, lpep_pickup_datetime=at(2019, 1, 30, 23), pulocationid=7, total_amount=5.0).withColumn("source_file", F.lit("green_tripdata_2019-02.csv.gz"))
    yellow = _raw_row(spark, YELLOW_RAW, tpep_pickup_datetime=at(2019, 2, 3)).union(_raw_row(spark, YELLOW_RAW)).withColumn("source_file", F.lit("yellow_tripdata_2019-02.csv.gz"))
    feb = dt.date(2019, 2, 1)
    assert sorted(map(tuple, quality.feed_month_inventory(green, yellow).collect())) == [("Green", feb, 1, 1, 0, 1), ("Yellow", feb, 2, 1, 1, 1)]
    late = [tuple(r) for r in quality.late_arriving_trips(green, yellow).collect()]
    assert late == [("Green", "green_tripdata_2019-02.csv.gz", feb, at(2019, 1, 30, 23), 7, 5.0, 1)]
