"""Types of the columns in delivered CSV files, file by file, and the files that force a column into a wider type.

Every value is a whole number, another number, a time or other text.  Types form a lattice: bigint is narrower than double,
and string is wider than all others.  A column's type is the narrowest that fits all its values, so the counts of each kind
per file are enough to find the type of a file, of all files, and what stands in the way of a narrower one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.sources.files import read_as_text

WHOLE = r"^-?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
KINDS = ["whole", "number", "time", "text"]
#: Which kinds of values do not fit a type, from the narrowest type on.
MISFITS = {"bigint": KINDS[1:], "double": KINDS[2:], "timestamp": ["whole", "number", "text"], "string": []}


def kind_of(text: Column) -> Column:
    """The kind of a value, null for an empty one."""
    is_time = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:") & text.try_cast("timestamp_ntz").isNotNull()
    return (
        F.when(text.isNull() | (text == ""), F.lit(None)).when(text.rlike(WHOLE), "whole").when(text.rlike(NUMBER), "number")
        .when(is_time, "time").otherwise("text")
    )


def value_kinds(spark: SparkSession, path: str) -> DataFrame:
    """Number of values of each kind per column and file: column_name, source_file, whole, number, time, text.

    Columns match by name, whatever the case or order of the header.  Files are read once, with one aggregation.
    """
    counted = None
    for header, lines in read_as_text(spark, path):
        kinds = lines.select("source_file", *[kind_of(F.col(f"`{name}`")).alias(f"k{i}") for i, name in enumerate(header)])  # once for each value
        counts = [F.struct(F.lit(name).alias("column_name"), *[F.count_if(F.col(f"k{i}") == kind).alias(kind) for kind in KINDS]).alias(f"c{i}")
                  for i, name in enumerate(header)]
        by_file = kinds.groupBy("source_file").agg(*counts)
        rows = by_file.select("source_file", F.inline(F.array(*[f"c{i}" for i in range(len(header))]))).select("column_name", "source_file", *KINDS)
        counted = rows if counted is None else counted.union(rows)
    return counted


def narrowest_type(has: dict[str, Column]) -> Column:
    """The narrowest type for a column that has values of the given kinds."""
    numbers = has["whole"] | has["number"]
    return (
        F.when(has["text"] | (has["time"] & numbers), "string").when(has["time"], "timestamp").when(has["number"], "double").when(has["whole"], "bigint")
    )


def type_conflicts(kinds: DataFrame) -> DataFrame:
    """For each column whose type differs between files, a row for each file with a value in it.

    Returns column_name, source_file, file_type, column_type (of all files together) and forcing_values: the file's values
    that do not fit the narrowest type that the column has in any file.
    """
    column = Window.partitionBy("column_name")
    typed = kinds.select(
        "*", narrowest_type({kind: F.col(kind) > 0 for kind in KINDS}).alias("file_type"),
        narrowest_type({kind: F.sum(kind).over(column) > 0 for kind in KINDS}).alias("column_type"),
    ).where("file_type is not null")
    types = list(MISFITS)
    place = F.array_position(F.array(*map(F.lit, types)), F.col("file_type"))
    ranked = typed.withColumns({"narrowest": F.min(place).over(column), "widest": F.max(place).over(column)}).where("narrowest < widest")
    misfits = F.lit(0).cast("long")
    for i, kinds_outside in enumerate(MISFITS.values(), 1):
        if kinds_outside:
            misfits = F.when(F.col("narrowest") == i, sum((F.col(kind) for kind in kinds_outside), F.lit(0))).otherwise(misfits)
    return ranked.select("column_name", "source_file", "file_type", "column_type", misfits.alias("forcing_values"))
