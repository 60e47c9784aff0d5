"""The star schema, uneven files, control totals and builds that continue a stored history.  Small files are made up."""

import gzip
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.operators import quality, star
from tripcraft.plans import build, history_jobs, incremental
from tripcraft.plans.common import fact, raw
from tripcraft.plans.star import star_schema
from tripcraft.sources import files
from tripcraft.sources.sinks import current_file_rows, latest_version, replace_file_rows


def _bag(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_star_keeps_every_trip_and_finds_its_dimensions(spark, odd_root, tmp_path):
    trips = star_schema(spark, odd_root, out=str(tmp_path))
    assert _bag(trips.select(star.MEASURES)) == _bag(fact(spark, odd_root).select(star.MEASURES))
    assert trips.select("trip_id").distinct().count() == trips.count() > 0
    dims = [("dim_date", "date_id", "pickup_date_id"), ("dim_zones", "location_id", "pickup_location_id"), ("dim_payment_type", "payment_type", "payment_type_id")]
    joined = trips
    for name, key, trip_key in dims:
        joined = joined.join(spark.read.parquet(f"{tmp_path}/{name}").select(F.col(key).alias(f"_{name}")), F.col(trip_key) == F.col(f"_{name}"))
    assert joined.count() == trips.count()
    again = star.star_trips(fact(spark, odd_root), spark.read.parquet(f"{tmp_path}/dim_zones"))
    assert _bag(again.select("trip_id")) == _bag(trips.select("trip_id"))


def test_many_copies_get_ids_of_their_own(spark, sf_small):
    trip = fact(spark, sf_small).limit(1).checkpoint()
    copies = trip.crossJoin(spark.range(star.BLOCK + 10)).drop("id")
    zones = spark.createDataFrame([(-1,)], "location_id long")
    ids = star.star_trips(copies, zones)
    assert ids.select("trip_id").distinct().count() == star.BLOCK + 10 and {r[0] for r in ids.select("pickup_location_id").distinct().collect()} == {-1}
    assert re.search(rf"RebalancePartitions[^\n]*\n.*copies#\d+L > {star.BLOCK}\b", ids._jdf.queryExecution().optimizedPlan().toString(), re.S)  # no other rows are dealt again
    with pytest.raises(star.StarSchemaError):
        star.assert_star(ids.union(ids), zones, zones, zones)


def test_uneven_files(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType()), T.StructField("t", T.TimestampNTZType())])
    for name, text in {
        "1.csv.gz": "a,b,t\n1,2.5,2019-01-01 00:00:00\n,,\n",
        "2.csv.gz": "T,B,A\n2019-01-01 00:00:01,3,2.0\n2019-01-01 00:00:02,n/a,3\n2019-01-01 00:00:03,1,4.5\n",
        "3.csv.gz": "a,t\n5,not a time\n6,2019-01-01 00:00:04\n7,2019-01-01 00:00:05,9\n",
    }.items():
        with gzip.open(tmp_path / name, "wt") as file:
            file.write(text)
    good = files.load_uneven_files(spark, f"{tmp_path}/*.csv.gz", schema, f"{tmp_path}/good", f"{tmp_path}/bad")
    assert _bag(good) == _bag(spark.sql("""SELECT * FROM VALUES
        (1L, 2.5D, TIMESTAMP_NTZ '2019-01-01 00:00:00', '1.csv.gz'), (NULL, NULL, NULL, '1.csv.gz'),
        (2L, 3D, TIMESTAMP_NTZ '2019-01-01 00:00:01', '2.csv.gz'), (6L, NULL, TIMESTAMP_NTZ '2019-01-01 00:00:04', '3.csv.gz')"""))
    bad = spark.read.parquet(f"{tmp_path}/bad")
    assert _bag(bad.select("a", "b", "source_file")) == [("3", "n/a", "2.csv.gz"), ("4.5", "1", "2.csv.gz"), ("5", "None", "3.csv.gz"), ("7", "None", "3.csv.gz")]


def test_control_totals_notice_a_lost_row(spark, sf_small):
    g, y = raw(spark, sf_small, "green_trips_raw"), raw(spark, sf_small, "yellow_trips_raw")
    delivered = g.select("source_file").union(y.select("source_file")).groupBy("source_file").agg(F.count(F.lit(1)).alias("file_rows"))
    totals = quality.assert_all_loaded(quality.load_control_totals(delivered, g, y)).checkpoint()
    assert totals.agg(F.sum("fact_rows")).first()[0] == fact(spark, sf_small).count()
    assert totals.where("fact_rows > staged_rows OR staged_rows > loaded_rows").isEmpty()
    with pytest.raises(quality.ControlTotalError):
        quality.assert_all_loaded(quality.load_control_totals(delivered.withColumn("file_rows", F.col("file_rows") + 1), g, y))


def test_loading_one_month_brings_all_tables_up_to_date(spark, sf_small, tmp_path):
    g, y = raw(spark, sf_small, "green_trips_raw"), raw(spark, sf_small, "yellow_trips_raw")
    months = {m: names for m, names in incremental.files_by_month(g, y).items() if m < "2019-05"}
    chosen = F.col("source_file").isin([n for names in months.values() for n in names])
    g, y, base = g.where(chosen), y.where(chosen), str(tmp_path)
    incremental.load_and_summarise(g, y, [n for m, names in months.items() if m != "2019-02" for n in names], base, list(incremental.SUMMARIES))
    for _ in range(2):
        report = incremental.load_one_month(g, y, "2019-02", base).collect()
        whole = incremental.batch_fact(g, y, [n for names in months.values() for n in names])
        assert _bag(current_file_rows(spark, f"{base}/fact_so_far").select(whole.columns)) == _bag(whole)
        for label, (_, summarise) in incremental.SUMMARIES.items():
            expected = summarise(whole)
            counts = [c for c, kind in expected.dtypes if kind != "double"]
            assert _bag(latest_version(spark, f"{base}/{label}")[1].select(counts)) == _bag(expected.select(counts))
        assert report and all(r.trips_after >= (r.trips_before or 1) for r in report)
    assert all(r.trips_before == r.trips_after for r in report)


def test_recurring_builds_continue_the_history(spark, sf_small, tmp_path):
    root = str(tmp_path / "in")
    for feed in ("green", "yellow"):
        raw(spark, sf_small, f"{feed}_trips_raw").where(F.col("source_file").contains("2019-0")).write.parquet(f"{root}/{feed}_trips_raw.parquet")
    copies = raw(spark, sf_small, "zone_extracts").where("run_ts < '2019-06-30'")
    copies.write.parquet(f"{root}/zone_extracts.parquet")
    report = build.recurring_build(spark, root, out=str(tmp_path / "out")).orderBy("run_ts").collect()
    assert len(report) == copies.select("run_ts").distinct().count()
    assert _bag(latest_version(spark, f"{tmp_path}/out/snap_zones")[1]) == _bag(history_jobs.snapshot_zones(spark, root))
    assert report[-1].zone_versions == sum(r.versions_opened for r in report) and report[0].fact_rows < report[-1].fact_rows


def test_a_first_load_without_valid_rows_leaves_empty_tables(spark, sf_small, tmp_path):
    g, y = (raw(spark, sf_small, name) for name in ("green_trips_raw", "yellow_trips_raw"))
    bad = [df.withColumn("trip_distance", F.lit(-1.0)) for df in (g, y)]  # made up, so that no trip is valid
    base = str(tmp_path / "tables")
    assert incremental.load_one_month(*bad, "2019-02", base).count() == 0
    report = incremental.load_one_month(g, y, "2019-02", base).collect()
    assert report and all(r.trips_before is None and r.trips_after > 0 for r in report)


def test_rows_of_a_load_that_broke_off_do_not_count(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("a.csv", 1), ("a.csv", 2)], "source_file string, n int")
    path = str(tmp_path / "table")

    def fail(*_):
        raise OSError("made up for the test")

    for _ in range(2):
        with monkeypatch.context() as broken, pytest.raises(OSError):
            broken.setattr(type(spark), "createDataFrame", fail)  # after the rows, before the list of loads
            replace_file_rows(rows, ["a.csv"], path)
        replace_file_rows(rows, ["a.csv"], path)
        assert _bag(current_file_rows(spark, path).select("n")) == [("1",), ("2",)]
