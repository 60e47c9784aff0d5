"""As-of joins: each row with the version of its key that was valid at the row's own time.

A short history is joined on the key with the validity as a further condition, so that Spark can broadcast it.  With a long
one that would compare each row with every version of its key.  Rows and versions are then stacked and sorted by key and
time instead, and the last version is carried forward to the rows after it.  Each key is cut into days, so that a busy key
is spread over many tasks; every day starts with the version that the days before it hand over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Versions up to which a history counts as short.
SMALL_HISTORY = 100_000


def join_as_of(rows: DataFrame, history: DataFrame, key: str, at: str, taken: dict[str, str],
               small_history: int = SMALL_HISTORY) -> DataFrame:
    """``rows`` with the columns ``taken`` (name in the history to new name) of the version valid at ``at``.

    ``history`` has location_id, valid_from and valid_to (null if open); versions of a key never overlap.  A version is
    valid from valid_from until just before valid_to.  Every row is kept once; without a valid version, or with a null key
    or time, the new columns are null.
    """
    if history.limit(small_history + 1).count() <= small_history:
        return _join_on_key(rows, history, key, at, taken)
    return _carry_forward(rows, history, key, at, taken)


def _join_on_key(rows: DataFrame, history: DataFrame, key: str, at: str, taken: dict[str, str]) -> DataFrame:
    version = F.struct(*[F.col(old).alias(new) for old, new in taken.items()]).alias("_version")
    versions = history.select(F.col("location_id").alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), version)
    valid = (F.col(key) == F.col("_key")) & (F.col("_from") <= F.col(at)) & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    return rows.join(versions, valid, "left").select(*rows.columns, "_version.*")


def _carry_forward(rows: DataFrame, history: DataFrame, key: str, at: str, taken: dict[str, str]) -> DataFrame:
    packed = rows.select(F.col(key).alias("key"), F.to_date(at).alias("day"), F.col(at).alias("time"), F.struct(*rows.columns).alias("row"))
    dated = packed.where("key is not null and time is not null")
    version = F.struct(F.col("valid_to").alias("_until"), *[F.col(old).alias(new) for old, new in taken.items()]).alias("version")
    versions = history.select(F.col("location_id").alias("key"), F.to_date("valid_from").alias("day"), F.col("valid_from").alias("time"), version)
    latest = lambda keys: F.last("version", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("time", F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, 0))

    no_version = F.lit(None).cast(versions.schema["version"].dataType).alias("version")
    starts = dated.select("key", "day").distinct().select("key", "day", F.col("day").cast("timestamp_ntz").alias("time"), no_version)
    handed_over = starts.union(versions).select("key", "day", "time", latest(["key"]).alias("version")).distinct()

    no_row = F.lit(None).cast(packed.schema["row"].dataType).alias("row")
    stacked = handed_over.select("key", "day", "time", no_row, "version").union(dated.select("key", "day", "time", "row", no_version))
    found = stacked.withColumn("version", latest(["key", "day"])).where("row is not null")
    valid = F.col("version._until").isNull() | (F.col("time") < F.col("version._until"))
    columns = lambda has: [F.when(has, F.col(f"version.{new}")).alias(new) for new in taken.values()]
    undated = packed.where("key is null or time is null").select("row", no_version)
    return found.select("row.*", *columns(valid)).union(undated.select("row.*", *columns(F.lit(False))))
