"""Zone copies that arrive late or again, builds that break off, and as-of joins with long histories.  Rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import assert_same_bag, duck_rows, spark_rows
from tripcraft.functions import exact_mean, exact_sum
from tripcraft.operators import history, late_copies
from tripcraft.operators.history_sql import RESTATED_BOROUGH_REVENUE_SQL
from tripcraft.plans import history_jobs
from tripcraft.plans.common import fact
from tripcraft.streaming import zones
from tripcraft.streaming.streams import raw_stream

COPY = "run_ts timestamp_ntz, location_id long, borough string, zone string, service_zone string"


def _bag(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


@pytest.fixture(scope="module")
def copies(spark):
    """Eight copies of six keys that come, go, change back and forth and are null at times."""
    draw = random.Random(4)
    rows = [(dt.datetime(2020, 1, 1 + run, 0, 0, 0, run), key, draw.choice(["A", "B", None]), draw.choice("xy"), draw.choice(["s", None]))
            for run in range(8) for key in range(6) if draw.random() < 0.8]
    return spark.createDataFrame(rows, COPY).cache()


@pytest.mark.parametrize("seed", range(3))
def test_any_order_of_arrival_gives_the_sorted_history(spark, copies, seed):
    times = history_jobs.run_times(copies)
    order = times + random.Random(seed).sample(times, 3)
    random.Random(seed).shuffle(order)
    spans, seen = spark.createDataFrame([], late_copies.SPANS), set()
    for run_ts in order:
        changed = late_copies.with_copy(spans, copies.where(F.col("run_ts").cast("string") == run_ts), run_ts)
        assert (changed is None) == (run_ts in seen)
        if changed is not None:
            spans = spark.createDataFrame(changed.collect(), late_copies.SPANS)
            seen.add(run_ts)
            assert _bag(late_copies.versions(spans)) == _bag(history.scd2_from_copies(copies.where(F.col("run_ts").cast("string").isin(list(seen)))))
    fewest = late_copies.with_copy(spark.createDataFrame([], late_copies.SPANS), copies.where("run_ts < '2020-01-02'"), times[0])
    assert fewest.count() == copies.where("run_ts < '2020-01-02'").count() + 1


def test_streamed_copies_give_the_sorted_history_across_restarts(spark, copies, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "history", "checkpoint"))
    assert zones.current_zone_history(spark, sink).count() == 0
    times = history_jobs.run_times(copies)
    for landed in (times[5::-3], times[::3], times):  # late ones, then some again, then the rest
        for run_ts in landed:
            copies.where(F.col("run_ts").cast("string") == run_ts).coalesce(1).write.mode("append").parquet(landing)
        zones.keep_zone_history(raw_stream(spark, landing, copies.schema, 2), sink, checkpoint)
        seen = times if landed is times else [t for t in times if t in landed or t in times[5::-3]]
        assert _bag(zones.current_zone_history(spark, sink)) == _bag(history.scd2_from_copies(copies.where(F.col("run_ts").cast("string").isin(seen))))
    before = _bag(zones.current_zone_history(spark, sink))
    repeated = copies.where("run_ts < '2020-01-02'").withColumn("run_ts", F.lit("2021-01-01").cast("timestamp_ntz"))
    repeated.union(repeated).coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(PySparkException, match="more than once"):
        zones.keep_zone_history(raw_stream(spark, landing, copies.schema, 2), sink, checkpoint)
    assert _bag(zones.current_zone_history(spark, sink)) == before


def test_history_survives_a_failed_first_write(spark, copies, tmp_path):
    path, times = str(tmp_path / "history"), history_jobs.run_times(copies)
    first = copies.where(F.col("run_ts").cast("string") == times[0])
    broken = first.withColumn("zone", F.when(F.col("location_id") >= 0, F.raise_error(F.lit("deliberate"))).cast("string"))
    with pytest.raises(PySparkException):
        history_jobs.take_copy(spark, path, broken, times[0])
    assert history_jobs.stored_history(spark, path).count() == 0
    assert history_jobs.take_copy(spark, path, first, times[0]).count() == first.count()
    with pytest.raises(history.SnapshotKeyError):
        history_jobs.take_copy(spark, path, first.union(first), times[1])


def test_restated_figures_match_sql(spark, sf_mid, duck_mid):
    found = history_jobs.restated_borough_revenue(spark, sf_mid)
    assert_same_bag(spark_rows(found), duck_rows(duck_mid, RESTATED_BOROUGH_REVENUE_SQL), found.columns)
    assert found.count() > 0


def test_carrying_versions_forward_equals_joining_on_keys(spark, sf_small, copies):
    trips, zones = fact(spark, sf_small), history_jobs.zone_history(spark, sf_small)
    assert _bag(history.trips_with_zone_as_of(trips, zones, small_history=0)) == _bag(history.trips_with_zone_as_of(trips, zones))
    midnight = [(key, dt.datetime(2020, 1, day) + dt.timedelta(microseconds=shift)) for key in (0, 1, 9, None) for day in range(1, 12) for shift in (-1, 0, 5)]
    rows = spark.createDataFrame([*midnight, midnight[4], (1, None)], "pickup_location_id long, pickup_datetime timestamp_ntz")
    rows = rows.withColumns({"service_type": F.lit("x"), "total_amount": F.lit(1.0)})
    ended = history.scd2_from_copies(copies).withColumn("valid_to", F.coalesce("valid_to", F.lit("2020-01-10").cast("timestamp_ntz")))
    found = _bag(history.trips_with_zone_as_of(rows, ended, small_history=0))
    assert found == _bag(history.trips_with_zone_as_of(rows, ended)) and len(found) == rows.count()


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    draw = random.Random(3)
    values = [round(draw.uniform(-500, 9_000), 2) for _ in range(20_000)] + [None, 0.0]
    rows = spark.createDataFrame([(i % 3, x) for i, x in enumerate(values)], "k long, x double")
    results = {tuple(sorted(map(tuple, rows.repartition(n).groupBy("k").agg(exact_sum("x"), exact_mean("x")).collect()))) for n in (1, 4, 211)}
    assert len(results) == 1
    for k, total, mean in results.pop():
        kept = [x for x in values[k::3] if x is not None]
        assert total == pytest.approx(sum(kept), rel=1e-13) and mean == total / len(kept)
    odd = rows.limit(0).union(spark.sql("VALUES (1L, 1e300D), (1L, 2.5D), (2L, double('NaN')), (2L, 1D), (3L, CAST(NULL AS DOUBLE)), (4L, double('-Infinity'))"))
    found = dict(map(tuple, odd.groupBy("k").agg(exact_sum("x")).collect()))
    assert (found[1], str(found[2]), found[3], found[4]) == (1e300, "nan", None, float("-inf"))
