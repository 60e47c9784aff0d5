"""Zone history on a hand-built scenario, PageRank against an exact solve,
heavy-zone sketch against exact counts, and edge rows of the fact."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tripcraft.functions import minutes_between
from tripcraft.operators import facts, graph, history, sketches
from tripcraft.schemas import HISTORY_SCHEMA

T1, T2, T3, T4 = "2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00", "2024-04-01 00:00:00"


def _copy(spark, rows):
    return spark.createDataFrame(rows, "location_id long, borough string, zone string, service_zone string")


def _scenario(spark):
    base = [(k, f"B{k}", f"Z{k}", "Boro Zone") for k in range(1, 6)]
    t3 = [(1, "Bx", "Z1", "Boro Zone"), (2, "B2", "Z2-renamed", "Boro Zone"), (3, "B3", "Z3", None),
          (5, "B5", "Z5", "Boro Zone"), (6, "B6", "Z6", "Boro Zone")]
    t4 = [(1, "B1", "Z1", "Boro Zone")] + t3[1:]
    return [(T1, base), (T2, base), (T3, t3), (T4, t4)]


def test_snapshot_scenario(spark):
    hist = spark.createDataFrame([], HISTORY_SCHEMA)
    sizes = []
    for ts, rows in _scenario(spark):
        hist = history.scd2_apply(hist, _copy(spark, rows), ts).cache()
        sizes.append((hist.count(), hist.where(F.col("valid_to").isNull()).count()))
    assert sizes == [(5, 5), (5, 5), (8, 6), (9, 6)]
    as_of = history.zones_as_of(hist, T3).where("location_id = 1").collect()
    assert len(as_of) == 1 and as_of[0].borough == "Bx"
    # Reapplying the last copy changes nothing.
    again = history.scd2_apply(hist, _copy(spark, _scenario(spark)[-1][1]), T4)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, hist.collect()), key=str)


def test_one_pass_history_equals_run_by_run(spark):
    rows = []
    for ts, copy in _scenario(spark):
        rows += [(dt.datetime.fromisoformat(ts), *r) for r in copy]
    copies = spark.createDataFrame(rows, "run_ts timestamp_ntz, location_id long, borough string, zone string, service_zone string")
    hist = spark.createDataFrame([], HISTORY_SCHEMA)
    for ts, copy in _scenario(spark):
        hist = history.scd2_apply(hist, _copy(spark, copy), ts).cache()
    one_pass = history.scd2_from_copies(copies)
    assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, hist.select(*one_pass.columns).collect()), key=str)


def test_change_log_and_scd3(spark):
    rows = []
    for ts, copy in _scenario(spark):
        rows += [(dt.datetime.fromisoformat(ts), *r) for r in copy]
    copies = spark.createDataFrame(rows, "run_ts timestamp_ntz, location_id long, borough string, zone string, service_zone string")
    log = {(r.location_id, r.change, r.column_name) for r in history.zone_change_log(copies).collect()}
    assert (4, "removed", None) in log and (6, "added", None) in log
    assert (2, "changed", "zone") in log and (3, "changed", "service_zone") in log
    scd3 = {r.location_id: r for r in history.scd3_from_copies(copies).collect()}
    assert scd3[1].borough == "B1" and scd3[1].previous_borough == "Bx"
    assert scd3[2].previous_borough is None and scd3[4].borough == "B4"


def test_pagerank_matches_exact_solution(spark):
    # Small made-up trip graph with a zone (4) that has no outgoing trips.
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (2, 2), (1, 3)]
    fact = spark.createDataFrame(edges, "pickup_location_id long, dropoff_location_id long")
    got = {r.location_id: r.rank for r in graph.zone_flow_rank(fact, tol=1e-12).collect()}
    ids = [1, 2, 3, 4]
    n = len(ids)
    w = np.zeros((n, n))
    for u, v in edges:
        w[ids.index(u), ids.index(v)] += 1
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / w[i].sum() if w[i].sum() > 0 else 1.0 / n
    a = np.eye(n) - 0.85 * m
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    for i, k in enumerate(ids):
        assert abs(got[k] - exact[i]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_heavy_zones_within_bounds(spark):
    # Made-up pickups: zone 1 holds a third of all rows, then a long tail.
    ids = [1] * 3000 + [2] * 500 + [3] * 95 + [4] * 80 + list(range(100, 5425))
    fact = spark.createDataFrame([(i,) for i in ids], "pickup_location_id long").repartition(7)
    n = len(ids)
    got = {r.pickup_location_id: r.est_trips for r in sketches.heavy_pickup_zones(fact).collect()}
    exact = {k: ids.count(k) for k in set(ids)}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_fact_edge_rows(spark):
    rows = [
        ("2019-01-06 10:00:00", "2019-01-06 10:30:00", 5.0, 20.0),
        ("2019-01-06 10:00:10", "2019-01-06 10:00:40", 5.0, 20.0),
        ("2019-01-06 10:00:50", "2019-01-06 10:01:10", 5.0, 20.0),
        ("2019-01-06 10:00:00", "2019-01-06 10:00:00", 5.0, 20.0),
    ]
    df = spark.createDataFrame(rows, "p string, d string, trip_distance double, total_amount double").select(
        F.col("p").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("d").cast("timestamp_ntz").alias("dropoff_datetime"),
        "trip_distance", "total_amount",
    )
    got = df.select(minutes_between("pickup_datetime", "dropoff_datetime").alias("m"),
                    minutes_between("pickup_datetime", "dropoff_datetime", "boundary").alias("b")).collect()
    assert [(r.m, r.b) for r in got] == [(30, 30), (0, 0), (0, 1), (0, 0)]
    fact_rows = facts.fact_trips(_pad(df)).orderBy("pickup_datetime", "dropoff_datetime").collect()
    assert len(fact_rows) == 3
    first = fact_rows[0]
    assert (first.trip_duration_minutes, first.pickup_hour, first.pickup_day_of_week, first.pickup_month) == (30, 10, 1, 1)
    assert first.revenue_per_mile == 4.0 and first.avg_speed_mph == 10.0
    assert fact_rows[1].avg_speed_mph is None


def _pad(df):
    from tripcraft.schemas import STAGED_COLUMNS

    present = set(df.columns)
    cols = [F.col(c) if c in present else F.lit(None).alias(c) for c in STAGED_COLUMNS]
    out = df.select(*cols)
    for c in ("vendor_id", "ratecode_id", "pickup_location_id", "dropoff_location_id", "passenger_count", "payment_type"):
        out = out.withColumn(c, F.col(c).cast("long"))
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge"):
        out = out.withColumn(c, F.col(c).cast("double"))
    return out.withColumn("ehail_fee", F.col("ehail_fee").cast("decimal(38,9)")).withColumn(
        "store_and_fwd_flag", F.col("store_and_fwd_flag").cast("string")).withColumn(
        "service_type", F.lit("Yellow"))
