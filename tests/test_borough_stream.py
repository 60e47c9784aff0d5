"""Trips of a borough stream are stored by month without holding a task's rows.  Trips and zones are made up."""

from pyspark.sql import DataFrameWriter

from tripcraft.streaming import boroughs

BATCH = """trip struct<pickup_location_id: long, pickup_datetime: timestamp_ntz, total_amount: double>,
copy struct<run_ts: timestamp_ntz, location_id: long, borough: string, zone: string, service_zone: string>"""


def test_trips_are_stored_by_month_without_a_sort(spark, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        if "/trips/" in path:
            seen.append(int(writer._spark.conf.get(setting)))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(setting)
    rows = spark.range(90).selectExpr("named_struct('a', id % 2, 'b', timestamp_ntz'2019-01-30 12:00:00' + make_interval(0, 0, 0, int(id % 3)), 'c', 1.5D) AS trip", "null AS copy")
    boroughs._take_in(spark.createDataFrame(rows.collect(), BATCH), 0, str(tmp_path))
    assert seen and min(seen) > 0  # 0: each task sorts all its rows by month before it writes them
    assert spark.conf.get(setting) == before
    assert sorted(p.name for p in (tmp_path / "trips/batch_id=0").glob("trip_month=*")) == ["trip_month=2019-01-01", "trip_month=2019-02-01"]
    assert sorted((str(r.trip_date), r.pickup_borough, r.trips, r.revenue) for r in boroughs.current_figures(spark, str(tmp_path)).collect()) == [
        ("2019-01-30", None, 30, 45.0), ("2019-01-31", None, 30, 45.0), ("2019-02-01", None, 30, 45.0)]
