"""Reading delivered files and storing tables, on files made up for the tests."""

import datetime as dt
import gzip
import shutil

import pytest
from pyspark.sql import functions as F
from tripcraft.schemas import ZONE_SEED
from tripcraft.sources import files
from tripcraft.streaming import streams

SCHEMA = "id long, at timestamp_ntz, amount double, note string"
HEADER = "id,at,amount,note\n"


def _write(folder, name, text):
    folder.mkdir(exist_ok=True)
    with gzip.open(folder / name, "wt") as file:
        file.write(text)


@pytest.fixture
def schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_a_load_replaces_the_table_and_counts_its_rows(spark, tmp_path, schema):
    folder, target = tmp_path / "in", str(tmp_path / "raw")
    _write(folder, "a_2019-01.csv.gz", HEADER + "1,2019-01-31 23:59:59,-2.5,x\n1,2019-01-31 23:59:59,-2.5,x\n,,,\n")
    _write(folder, "a_2019-02.csv.gz", HEADER + "2,2088-02-01 00:00:00,0.1,\n")
    for _ in range(2):
        stored, rows = files.load_feed_files(spark, f"{folder}/*.csv.gz", schema, target, "at", keep_file_name=True)
        assert rows == stored.count() == 4
    late, early = dt.datetime(2088, 2, 1), dt.datetime(2019, 1, 31, 23, 59, 59)
    found = sorted((tuple(r) for r in stored.select("id", "at", "amount", "note", "pickup_date", "source_file").collect()), key=str)
    copy = (1, early, -2.5, "x", early.date(), "a_2019-01.csv.gz")
    assert found == [copy, copy, (2, late, 0.1, None, late.date(), "a_2019-02.csv.gz"), (None, None, None, None, None, "a_2019-01.csv.gz")]
    one_day = stored.where("pickup_date = '2019-01-31'")
    assert len(one_day.inputFiles()) > 0 and one_day.select(F.input_file_name()).distinct().count() == 1


def test_a_file_with_another_header_stops_the_load(spark, tmp_path, schema):
    _write(tmp_path / "in", "a.csv.gz", "id,at,note,amount\n1,2019-01-01 00:00:00,x,2\n")
    with pytest.raises(Exception, match="header does not conform to the schema"):
        files.load_feed_files(spark, f"{tmp_path}/in/*.csv.gz", schema, str(tmp_path / "raw"), "at")


def test_month_range_reports_what_arrived(spark, tmp_path):
    for name, rows in (("green_tripdata_2019-01", 2), ("green_tripdata_2018-12", 5), ("yellow_tripdata_2020-12", 0)):
        _write(tmp_path / "in", f"{name}.csv.gz", "id\n" + "1\n" * rows)
    found = {(r.service_type, str(r.file_month)): (r.file_found, r.rows_read) for r in files.month_range_inventory(spark, f"{tmp_path}/in", ["green", "yellow"], [2019, 2020]).collect()}
    assert len(found) == 48 and found["Green", "2019-01-01"] == (True, 2) and found["Yellow", "2020-12-01"] == (True, 0)
    assert sum(arrived for arrived, _ in found.values()) == 2 and sum(rows for _, rows in found.values()) == 2


def test_a_file_that_lands_twice_is_taken_in_once(spark, tmp_path, schema):
    landing, sink, state = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "state")
    _write(landing, "a.csv.gz", HEADER + "1,2019-01-01 00:00:00,1,x\n")
    streams.ingest_csv_files(spark, str(landing), schema, sink, state)
    shutil.copy(landing / "a.csv.gz", tmp_path / "again")
    shutil.copy(tmp_path / "again", landing / "a.csv.gz")
    _write(landing, "b.csv.gz", HEADER + "2,2019-01-02 00:00:00,1,\n2,2019-01-02 00:00:00,1,\n")
    for _ in range(2):
        streams.ingest_csv_files(spark, str(landing), schema, sink, state)
    assert sorted((r.id, r.source_file) for r in spark.read.parquet(sink).collect()) == [(1, "a.csv.gz"), (2, "b.csv.gz"), (2, "b.csv.gz")]


def test_seed_texts_are_kept_exactly(spark, tmp_path):
    names = [f.name for f in ZONE_SEED.fields]
    (tmp_path / "zones.csv").write_text(",".join(names) + '\n1, Queens ,"Sky, ""Port""/É",N/A\n2,,,\n')
    found = [tuple(r) for r in files.load_seed(spark, f"{tmp_path}/zones.csv", f"{tmp_path}/seed").orderBy(names[0]).collect()]
    assert found == [(1, " Queens ", 'Sky, "Port"/É', "N/A"), (2, None, None, None)]


def test_hours_of_a_stream_do_not_depend_on_the_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # at 2:30 that day the clocks of New York had been put forward
        rows = spark.sql("SELECT TIMESTAMP_NTZ '2019-03-10 02:30:00' AS at")
        assert rows.select(streams.hour_start("at").cast("string")).first()[0] == "2019-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
