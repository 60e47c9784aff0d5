"""Dealing the rows of a large table to files so that a search by time or by place can skip most of them.

Time is cut into slabs with equal numbers of rows, and each slab by place into files.  A file then covers a short time and
few places, whatever the shape of the data.  The cuts come from row counts per hour and place, so the rows themselves are
shuffled once, and a busy hour or place is spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.session import fresh_dir
from tripcraft.sources.sinks import sink_table


def in_slices(rows: DataFrame, time: str, place: str, slices: int) -> DataFrame:
    """``rows`` with the column slice, from 0 to ``slices`` - 1: the file that each row belongs in."""
    slabs = max(n for n in range(1, slices + 1) if slices % n == 0 and n * n <= slices)
    work = fresh_dir(rows.sparkSession, "layout")
    hour = F.struct(F.to_date(time).alias("day"), F.hour(time).alias("hour"))
    cells = sink_table(rows.groupBy(hour.alias("hour"), F.col(place).alias("place")).agg(F.count(F.lit(1)).alias("rows")), f"{work}/cells")

    def before(order: str, *within: str) -> tuple[Column, Column]:
        """Share of the rows that come before a group, and the group's own share."""
        group = Window.partitionBy(*within)
        total = F.sum("rows").over(group)
        return (F.sum("rows").over(group.orderBy(order)) - F.col("rows")) / total, F.col("rows") / total

    start, share = before("hour")
    hours = sink_table(cells.groupBy("hour").agg(F.sum("rows").alias("rows")).select("hour", start.alias("start"), share.alias("share")), f"{work}/hours")
    slab_of = lambda position, count: F.least(F.floor(position * count), F.lit(count - 1))
    ends = F.col("start") + F.col("share")
    covered = hours.select("hour", "start", "share", F.explode(F.sequence(slab_of(F.col("start"), slabs), slab_of(ends, slabs))).alias("slab"))
    overlap = (F.least(ends, (F.col("slab") + 1) / slabs) - F.greatest("start", F.col("slab") / slabs)) / F.col("share")
    start, share = before("place", "slab")
    places = sink_table(
        cells.join(covered.select("hour", "slab", overlap.alias("overlap")), "hour").groupBy("slab", "place")
        .agg(F.sum(F.col("rows") * F.greatest("overlap", F.lit(1e-12))).alias("rows")).select("slab", "place", start.alias("place_start"), share.alias("place_share")),
        f"{work}/places")

    dealt = rows.withColumns({"_hour": hour, "_first": F.rand(1), "_second": F.rand(2)})
    in_slab = dealt.join(hours, dealt["_hour"] == hours["hour"]).withColumn("_slab", slab_of(F.col("start") + F.col("_first") * F.col("share"), slabs))
    placed = in_slab.join(places, (in_slab["_slab"] == places["slab"]) & in_slab[place].eqNullSafe(places["place"]), "left")
    position = F.coalesce(F.col("place_start") + F.col("_second") * F.col("place_share"), F.col("_second"))
    per_slab = slices // slabs
    return placed.select(*[rows[c] for c in rows.columns], (F.col("_slab") * per_slab + slab_of(position, per_slab)).cast("int").alias("slice"))
