"""Approximate aggregates over the trip fact: fare quantiles, distinct
routes and heavy pickup zones, each in bounded memory per task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.functions import month_of


def fare_quantiles_monthly(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per month and service.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000, and each value
    returned is one present in the group.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.groupBy(month_of("pickup_datetime").alias("month"), "service_type")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "month", "service_type", "trips",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def distinct_routes_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (pickup, dropoff) pairs per month with HyperLogLog++."""
    return fact.groupBy(month_of("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("pickup_location_id", "dropoff_location_id"), rsd).alias("distinct_routes"),
    )


_SUMMARY = T.StructType([T.StructField("item", T.LongType()), T.StructField("cnt", T.LongType()),
                         T.StructField("part_rows", T.LongType())])


def _misra_gries(capacity: int):
    """Per-partition frequent-items summary with at most ``capacity`` counters.

    Each batch is counted exactly, added to the counters, and when more than
    ``capacity`` counters remain all are lowered by the (capacity+1)-th
    largest count and non-positive ones dropped.  Every item's count is then
    under-estimated by at most rows / (capacity + 1).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for b in batches:
            s = b["item"].dropna().astype("int64")
            rows += len(s)
            counters = counters.add(s.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"item": counters.index.astype("int64"), "cnt": counters.values.astype("int64")})
        out["part_rows"] = 0
        total = pd.DataFrame({"item": pd.array([None], dtype="Int64"), "cnt": [0], "part_rows": [rows]})
        out["item"] = out["item"].astype("Int64")
        yield pd.concat([out, total], ignore_index=True).astype({"cnt": "int64", "part_rows": "int64"})

    return run


def heavy_pickup_zones(fact: DataFrame, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Pickup zones with at least ``share`` of all trips, in one bounded-memory pass.

    Each task keeps a Misra-Gries summary of ceil(1/error) - 1 counters; the
    summaries are merged by summing counts (the errors add up to at most
    ``error`` * n).  Zones whose merged estimate reaches (share - error) * n
    are returned, so every zone at or above ``share`` appears and none below
    ``share - 2 * error``; ``est_trips`` is within ``error`` * n of the truth.
    """
    capacity = max(1, math.ceil(1.0 / error) - 1)
    summaries = fact.select(F.col("pickup_location_id").alias("item")).mapInPandas(_misra_gries(capacity), _SUMMARY)
    merged = summaries.groupBy("item").agg(F.sum("cnt").alias("cnt"), F.sum("part_rows").alias("rows")).cache()
    n = merged.where(F.col("item").isNull()).agg(F.sum("rows")).first()[0] or 0
    return merged.where(
        F.col("item").isNotNull() & (F.col("cnt") >= F.lit((share - error) * n))
    ).select(F.col("item").alias("pickup_location_id"), F.col("cnt").cast("long").alias("est_trips"))
