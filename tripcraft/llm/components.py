"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node around it.

    With ``larger_only`` the neighbours above the node move and all neighbours count for the smallest; otherwise the
    node and its neighbours below it move.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    around = down.union(down.select("near", "node")) if larger_only else down
    smallest = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("smallest"))
    joined = around.join(smallest, "node")
    if larger_only:
        return joined.where("near > node").select(F.col("smallest").alias("a"), F.col("near").alias("b"))
    moved = joined.where("near <> smallest").select(F.col("smallest").alias("a"), F.col("near").alias("b"))
    return moved.union(smallest.select(F.col("smallest").alias("a"), F.col("node").alias("b")))


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is the smallest node of its component.

    Alternates two star-forming steps until the links no longer change, which takes a logarithmic number of passes.
    Each pass is written to the shared checkpoint folder, so that a lost executor costs no more than the current pass.
    """
    state, before = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), None
    while True:
        state = state.checkpoint()
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = now
        state = _linked_to_smallest(_linked_to_smallest(state, True), False).where("a <> b").distinct()
