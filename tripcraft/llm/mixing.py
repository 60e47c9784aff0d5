"""Mixing sources to target weights along a curriculum that changes over the course of training.

Every source has a target number of words and a weight that changes linearly from the start to the end of training.
The weight's integral says how many of the source's words training has asked for by any moment.  Inverting it gives the
moment at which each document is due, and sorting by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.session import fresh_dir
from tripcraft.sources.sinks import sink_table
from tripcraft.sources.tables import read_table

#: Weights of the sources in code point order, repeating; a source without a name comes last.
WEIGHTS = (1, 2, 3)
#: Most times that a source may be read.
MOST_PASSES = 3
#: How much the heaviest source's share rises, and the lightest one's falls, from the start of training to its end.
TILT = 0.5
#: About how many documents are numbered in one task.
GROUP_ROWS = 4096


def word_count(text: Column | str) -> Column:
    """Number of words between blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Per source: source_size, target and tilt, and the number of groups that its documents are numbered in.

    Targets share the total size by weight.  None may exceed ``most_passes`` times its source's size; what a source
    cannot take goes to the others by weight.  With sources sorted by how soon they fill up, the level that all others
    reach is the greatest of "what is left, for each unit of weight left".
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)).withColumn("most", F.col("source_size") * most_passes)
    all_sources = Window.partitionBy()
    left = F.sum("source_size").over(all_sources) - F.sum("most").over(soonest.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most")
    weight_left = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(all_sources))
        .select(
            "source", "source_size",
            F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"),
            (F.lit(TILT) * (2 * (F.col("weight") - min(weights)) / F.lit(max(1, max(weights) - min(weights))) - 1)).alias("tilt"),
            F.ceil(F.col("documents") / GROUP_ROWS).alias("groups"),
        )
    )


def due_moment(share: Column, tilt: Column) -> Column:
    """When (0 to 1) training has asked for ``share`` of a source's words, if its weight is 1 - tilt + 2 * tilt * moment."""
    start = 1 - tilt
    return 2 * share / (start + F.sqrt(start * start + 4 * tilt * share))


def schedule(docs: DataFrame, keep: list[str], weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """One row per input row: ``row`` (a struct of the columns ``keep``), size, source_size, target, taken, moments.

    A source's documents are read in an order drawn from a hash of id and text, again from the start as often as its
    target asks for; the last one is cut where the target is reached, so ``taken`` adds up to the target, rounded up.
    ``moments`` holds when each reading is due, none for a document that is not needed.  A document of a third of all
    rows' source is numbered within a small group; the groups' sums say where each group starts.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("draw"))
    stored = fresh_dir(docs.sparkSession, "document-sizes")  # all sums come from here, so that texts are not counted again
    if "text" in keep:
        counted = sink_table(packed.select("source", "size", "draw"), stored)
    else:
        packed = counted = sink_table(packed, stored)
    targets = source_targets(counted, weights, most_passes)
    target = targets.select(F.col("source").alias("name"), "source_size", "target", "tilt", "groups")
    in_groups = lambda rows: rows.join(target, F.col("source").eqNullSafe(F.col("name"))).withColumn("group", F.pmod(F.xxhash64("draw"), "groups")).drop("name")
    grouped = in_groups(packed)

    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_groups(counted).groupBy("source", "group").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("name"), F.col("group").alias("number"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("group_start"))
    before = Window.partitionBy("source", "group").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        grouped.withColumn("in_group", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("group") == F.col("number")))
        .withColumn("start", F.col("group_start") + F.col("in_group"))
    )
    readings = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), lambda n: F.col("start") + n * F.col("source_size")),
        lambda at: at < F.ceil("target"))
    taken = F.aggregate("readings", F.lit(0).cast("long"), lambda sum, at: sum + F.least(F.col("size"), F.ceil("target") - at))
    moments = F.transform("readings", lambda at: due_moment(F.least(at / F.col("target"), F.lit(1.0)), F.col("tilt")))
    return placed.withColumn("readings", readings).select("row", "size", "source_size", "target", taken.alias("taken"), moments.alias("moments"))


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """One row per input row in the order of first use: doc_id, size, source_size, target, taken, moments.

    Null texts have size 0; a null source is a source of its own, the last.  Repeated rows are documents of their own.
    If no text has a word, all targets are 0.  An empty table gives an empty result.
    """
    planned = schedule(docs.select("doc_id", "source", "text"), ["doc_id"], weights, most_passes)
    return planned.select("row.doc_id", "size", "source_size", "target", "taken", "moments").orderBy(F.try_element_at("moments", F.lit(1)).asc_nulls_last(), "doc_id")


def in_training_order(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """The training set: a row for each time that a document is read, sorted by when it is due.

    Has the columns of ``docs``, then training_moment (0 to 1), which replaces a column of that name.  Documents that the mix does not need are absent.
    """
    kept = [c for c in docs.columns if c != "training_moment"]
    due = schedule(docs, kept, weights, most_passes).select("row", F.explode("moments").alias("moment"))
    return due.orderBy("moment", F.col("row.doc_id")).select("row.*", F.col("moment").alias("training_moment"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often and when training reads each document."""
    return mixture(read_table(spark, root, "documents"))
