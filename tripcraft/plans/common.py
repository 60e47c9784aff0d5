"""Shared inputs of the runnable jobs: raw tables under a root folder and the lazily built fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcraft.operators.facts import fact_from_raw
from tripcraft.sources.tables import read_table


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def fact(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """The trip fact from both raw feeds under ``root``, as one lazy plan."""
    return fact_from_raw(raw(spark, root, "green_trips_raw"), raw(spark, root, "yellow_trips_raw"), keep)
