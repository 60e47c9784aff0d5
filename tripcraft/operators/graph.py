"""Weighted PageRank of zones over the trip graph (pickup -> dropoff).

The graph is first aggregated to one edge per zone pair, so its size is
bounded by the number of distinct routes, not by trips.  Each iteration is a
join of the zones' flow to the edges and one aggregation by destination;
``checkpoint()`` cuts the lineage after every few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.session import checkpoint_root


def trip_edges(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w")).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def zone_flow_rank(fact: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 300, check_every: int = 10) -> DataFrame:
    """PageRank with weighted edges; zones without outgoing trips spread evenly.

    rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + sum_dangling rank/N).

    Whatever is spread evenly is the same for all zones, so ranks are proportional to the solution of
    flow(v) = 1 + d * sum_u flow(u) w(u,v)/out(u), which needs no total in between.  Iterates until no rank changes by
    ``tol`` or more within ``check_every`` iterations.
    """
    checkpoint_root(fact.sparkSession)
    edges = trip_edges(fact).checkpoint()
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    moves = edges.join(out, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("share")).checkpoint()
    start = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().select("id", F.lit(1.0).alias("flow")).checkpoint()
    flow, change = start, None
    for _ in range(0, max_iter, check_every):
        before = flow.select("id", F.col("flow").alias("old"))
        for _ in range(check_every):
            arriving = moves.join(flow.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), (F.col("share") * F.col("flow")).alias("flow"))
            flow = arriving.union(start).groupBy("id").agg(F.sum("flow").alias("flow"))
        flow = flow.checkpoint()
        total, moved = flow.join(before, "id").agg(F.sum("flow"), F.max(F.abs(F.col("flow") - F.col("old")))).first()
        change = moved / total if total else 0.0
        if change < tol:
            return flow.select(F.col("id").alias("location_id"), (F.col("flow") / F.lit(total or 1.0)).alias("rank"))
    raise RuntimeError(f"ranks still change by {change} after {max_iter} iterations")
