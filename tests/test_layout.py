"""A fact that was settled into few files, and loads into it afterwards."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripcraft.operators.layout import in_slices
from tripcraft.plans import incremental
from tripcraft.plans.common import raw
from tripcraft.sources.sinks import current_file_rows


def _bag(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def _read_share(files, values, low, high):
    """Share of the files whose range holds a value, on average over the values."""
    return sum(f[low] <= v <= f[high] for f in files for v in values) / len(files) / len(values)


@pytest.mark.parametrize("days, zones, rows", [(5, 5, 1_000), (700, 250, 20_000)])
def test_searches_skip_most_files(spark, days, zones, rows):
    draw = random.Random(1)  # made-up trips, a third of them in one zone
    trips = [(i, dt.datetime(2019, 1, 1) + dt.timedelta(days=draw.randrange(days), hours=draw.choice([8, 9, 17])), 7 if i % 3 == 0 else 5 + draw.randrange(zones)) for i in range(rows)]
    table = spark.createDataFrame(trips, "id long, at timestamp_ntz, zone long")
    sliced = in_slices(table, "at", "zone", 64).cache()
    assert _bag(sliced.drop("slice")) == _bag(table)
    files = sliced.groupBy("slice").agg(F.count("id").alias("rows"), F.to_date(F.min("at")).alias("first"), F.to_date(F.max("at")).alias("last"), F.min("zone").alias("low"), F.max("zone").alias("high")).collect()
    assert len(files) == 64 and max(f.rows for f in files) <= 2 * rows / 64
    assert _read_share(files, {t[1].date() for t in trips}, "first", "last") <= 0.3
    assert _read_share(files, {t[2] for t in trips}, "low", "high") <= 0.3


def test_settled_fact_takes_further_loads(spark, sf_small, tmp_path):
    g, y = (raw(spark, sf_small, f"{feed}_trips_raw").where(F.col("source_file").contains("2019-0")) for feed in ("green", "yellow"))
    months = list(incremental.files_by_month(g, y).values())
    path, target = f"{tmp_path}/loaded", f"{tmp_path}/settled"
    for files in (months[0] + months[1], months[2], months[2]):
        incremental.load_month(g, y, files, path)
    report = incremental.settle_files(spark, path, target, files=9).collect()
    loaded = current_file_rows(spark, path)
    assert len(report) == 9 and sum(r.rows for r in report) == loaded.count()
    assert _bag(current_file_rows(spark, target).select(*loaded.columns)) == _bag(loaded)
    incremental.load_month(g, y.where("false"), months[1], target)
    for files in months[2:4]:
        incremental.load_month(g, y, files, target)
    kept = [f for files in (months[0], months[2], months[3]) for f in files] + [f for f in months[1] if f.startswith("green")]
    expected = incremental.batch_fact(g, y, kept, keep=["source_file"])
    assert _bag(current_file_rows(spark, target).select(*expected.columns)) == _bag(expected)


def test_a_file_without_a_month_stops_the_load(spark):
    rows = spark.createDataFrame([("yellow_tripdata_2019-01.csv.gz",), ("extra.csv.gz",)], "source_file string")
    with pytest.raises(ValueError, match="extra"):
        incremental.files_by_month(rows, rows)
