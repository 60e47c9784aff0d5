"""A type 2 history that takes in copies of its source in any order of arrival.

From versions alone nobody can tell what a late copy changes: whether the old values return after it depends on the copies
that follow.  So the history is kept as spans.  A span says that every copy taken from first_run to last_run held the key
with these values.  A late copy splits the spans around it, adds its own, and equal neighbours grow together again.  The
versions are read off the spans.  Each copy taken in also leaves a span without a key, which makes up the list of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcraft.operators.history import ATTRS, scd2_from_copies, validate_keys

SPANS = T.StructType([
    T.StructField("location_id", T.LongType()), *[T.StructField(name, T.StringType()) for name in ATTRS],
    T.StructField("first_run", T.TimestampNTZType()), T.StructField("last_run", T.TimestampNTZType())])


def versions(spans: DataFrame) -> DataFrame:
    """The history: versions of every key by the rules of :func:`scd2_apply`, applied to all copies by their run time."""
    return scd2_from_copies(spans.where("location_id is not null"), run_col="first_run")


def with_copy(spans: DataFrame, source: DataFrame, run_ts: str) -> DataFrame | None:
    """The spans with the copy ``source`` of time ``run_ts`` taken in, or None if a copy of that time is in them already.

    Fails on a null or repeated key in the copy.
    """
    time = lambda text: F.lit(text).cast("timestamp_ntz")
    run, runs = time(run_ts), spans.where("location_id is null")
    as_text = lambda column: column.cast("string")
    known, before, after = runs.agg(
        F.count_if(F.col("first_run") == run),
        as_text(F.max(F.when(F.col("first_run") < run, F.col("first_run")))),
        as_text(F.min(F.when(F.col("first_run") > run, F.col("first_run"))))).first()
    if known:
        return None
    validate_keys(source)
    columns = ["location_id", *ATTRS]
    around = (F.col("first_run") < run) & (run < F.col("last_run"))
    ends = lambda first, last: F.struct(first.alias("first_run"), last.alias("last_run"))
    pieces = F.when(around, F.array(ends(F.col("first_run"), time(before)), ends(time(after), F.col("last_run")))).otherwise(
        F.array(ends(F.col("first_run"), F.col("last_run"))))
    split = spans.where("location_id is not null").select(*columns, F.inline(pieces))
    held = source.select(*columns, run.alias("first_run"), run.alias("last_run"))

    in_key = Window.partitionBy("location_id").orderBy("first_run")
    ended = F.lag("last_run").over(in_key)
    grows = ((ended == time(before)) & (F.col("first_run") == run)) | ((ended == run) & (F.col("first_run") == time(after)))
    for name in ATTRS:
        grows = grows & F.col(name).eqNullSafe(F.lag(name).over(in_key))
    grown = (
        split.union(held).withColumn("starts", F.when(grows, 0).otherwise(1))
        .withColumn("span", F.sum("starts").over(in_key))
        .groupBy("location_id", "span").agg(*[F.min(name).alias(name) for name in ATTRS], F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"))
        .drop("span")
    )
    taken = spans.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in SPANS.fields[:-2]], run, run)
    return grown.union(runs).union(taken)
