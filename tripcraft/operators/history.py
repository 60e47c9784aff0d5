"""Dimension history: type 2 snapshots (by compared columns or by edit
time), as-of lookups, type 1 overwrite, type 3 previous value and a change
log between consecutive source copies.

A snapshot run is one full outer join of the open versions with the new
source copy on the key; closed versions pass through untouched.  For a
sequence of copies the same history also has a closed form (one window pass
per key), used where many runs are applied at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.operators.asof import SMALL_HISTORY, join_as_of
from tripcraft.schemas import HISTORY_COLUMNS

ATTRS = ["borough", "zone", "service_zone"]
WATCHED = ["borough", "service_zone"]
OPEN_END = "9999-12-31 00:00:00"


class SnapshotKeyError(ValueError):
    """A source copy holds a NULL or repeated key."""


def validate_keys(source: DataFrame, key: str = "location_id") -> None:
    """Raise :class:`SnapshotKeyError` on a NULL or repeated key (one aggregation)."""
    r = source.agg(
        F.count_if(F.col(key).isNull()).alias("nulls"),
        (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("repeats"),
    ).first()
    if r["nulls"] or r["repeats"]:
        raise SnapshotKeyError(f"source copy has {r['nulls']} NULL and {r['repeats']} repeated {key} values")


def _same(cols: list[str], a: str, b: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def scd2_apply(history: DataFrame, source: DataFrame, run_ts: str, key: str = "location_id",
               check_cols: list[str] | None = None, attrs: list[str] | None = None) -> DataFrame:
    """Apply one source copy taken at ``run_ts`` to a type 2 history (check strategy).

    A new key opens a version; a key whose open version differs in a watched
    column (NULL equal to NULL) is closed at ``run_ts`` and reopened with the
    copy's values.  Keys missing from the copy stay open; a change in an
    unwatched column opens nothing.  Reapplying the same copy changes nothing.
    """
    check_cols = check_cols or WATCHED
    attrs = attrs or ATTRS
    ts = F.lit(run_ts).cast("timestamp_ntz")
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).alias("h")
    src = source.select(key, *attrs).alias("s")
    j = open_.join(src, F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")
    in_h, in_s = F.col(f"h.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    changed = in_h & in_s & ~_same(check_cols, "h", "s")
    kept_open = j.where(in_h).select(
        *[F.col(f"h.{c}").alias(c) for c in [key, *attrs, "valid_from"]],
        F.when(changed, ts).otherwise(F.col("h.valid_to")).cast("timestamp_ntz").alias("valid_to"),
        F.col("h.updated_at").alias("updated_at"),
    )
    opened = j.where(changed | ~in_h).select(
        *[F.col(f"s.{c}").alias(c) for c in [key, *attrs]],
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        ts.alias("updated_at"),
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(kept_open).unionByName(opened)


def scd2_apply_by_timestamp(history: DataFrame, source: DataFrame, key: str = "location_id",
                            attrs: list[str] | None = None, updated_col: str = "updated_at") -> DataFrame:
    """Apply one source copy where a newer edit time marks a change (timestamp strategy).

    A key whose copy has ``updated_at`` later than its open version's is closed
    at the copy's ``updated_at`` and a version opens from the copy, dated by it.
    """
    attrs = attrs or ATTRS
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).alias("h")
    src = source.select(key, *attrs, F.col(updated_col).alias("src_updated")).alias("s")
    j = open_.join(src, F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")
    in_h, in_s = F.col(f"h.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    newer = in_h & in_s & (F.col("s.src_updated") > F.col("h.updated_at"))
    kept_open = j.where(in_h).select(
        *[F.col(f"h.{c}").alias(c) for c in [key, *attrs, "valid_from"]],
        F.when(newer, F.col("s.src_updated")).otherwise(F.col("h.valid_to")).alias("valid_to"),
        F.col("h.updated_at").alias("updated_at"),
    )
    opened = j.where(newer | ~in_h).select(
        *[F.col(f"s.{c}").alias(c) for c in [key, *attrs]],
        F.col("s.src_updated").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.col("s.src_updated").alias("updated_at"),
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(kept_open).unionByName(opened)


def scd2_from_copies(copies: DataFrame, key: str = "location_id", run_col: str = "run_ts",
                     check_cols: list[str] | None = None, attrs: list[str] | None = None) -> DataFrame:
    """The check-strategy history of a whole sequence of copies in one pass.

    A key's open version always carries the watched values of the last copy
    that held the key, so a version starts exactly where a copy's watched
    values differ from the key's previous copy (or the key is first seen).
    Each version ends where the key's next version starts.
    """
    check_cols = check_cols or WATCHED
    attrs = attrs or ATTRS
    w = Window.partitionBy(key).orderBy(run_col)
    starts = F.lit(False)
    for c in check_cols:
        starts = starts | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = F.lag(run_col).over(w).isNull() | starts
    versions = copies.select(key, *attrs, run_col).withColumn("_start", starts).where("_start")
    return versions.select(
        key, *attrs,
        F.col(run_col).alias("valid_from"),
        F.lead(run_col).over(w).alias("valid_to"),
        F.col(run_col).alias("updated_at"),
    )


def key_history(history: DataFrame, key_value: int, key: str = "location_id") -> DataFrame:
    """Every stored version of one key, oldest first."""
    return history.where(F.col(key) == F.lit(key_value)).orderBy("valid_from")


def valid_at(ts: Column) -> Column:
    """Half-open validity: valid_from <= ts < valid_to (or open)."""
    return (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))


def zones_as_of(history: DataFrame, at: str) -> DataFrame:
    """The version of every key valid at instant ``at``."""
    return history.where(valid_at(F.lit(at).cast("timestamp_ntz")))


def trips_with_zone_as_of(fact: DataFrame, history: DataFrame, small_history: int = SMALL_HISTORY) -> DataFrame:
    """Each trip with the pickup zone version valid at its own pickup time; every trip is kept."""
    taken = {"borough": "pickup_borough", "service_zone": "pickup_service_zone", "valid_from": "version_valid_from"}
    trips = fact.select("service_type", "pickup_datetime", "pickup_location_id", "total_amount")
    return join_as_of(trips, history, "pickup_location_id", "pickup_datetime", taken, small_history)


def scd2_current_flag(history: DataFrame) -> DataFrame:
    """History with a far-future end instead of NULL and an ``is_current`` flag."""
    return history.select(
        "location_id", "borough", "zone", "service_zone", "valid_from",
        F.coalesce(F.col("valid_to"), F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def scd1_overwrite(dim: DataFrame, updates: DataFrame, key: str = "location_id",
                   attrs: list[str] | None = None) -> DataFrame:
    """Replace attributes from ``updates`` (NULLs included); keep no history."""
    attrs = attrs or ATTRS
    d = dim.select(key, *attrs).alias("d")
    u = updates.select(key, *attrs).withColumn("_hit", F.lit(True)).alias("u")
    j = d.join(u, F.col(f"d.{key}") == F.col(f"u.{key}"), "full_outer")
    hit = F.col("u._hit").isNotNull()
    return j.select(
        F.coalesce(F.col(f"u.{key}"), F.col(f"d.{key}")).alias(key),
        *[F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in attrs],
    )


def scd3_from_copies(copies: DataFrame, key: str = "location_id", run_col: str = "run_ts",
                     tracked: str = "borough", attrs: list[str] | None = None) -> DataFrame:
    """Type 3 table of a whole sequence of copies in one window pass per key."""
    attrs = attrs or ATTRS
    w = Window.partitionBy(key).orderBy(run_col)
    before = F.lag(tracked).over(w)
    steps = copies.select(key, run_col, *attrs).withColumn(
        "_prev_at_change",
        F.when(F.lag(run_col).over(w).isNotNull() & ~F.col(tracked).eqNullSafe(before),
               F.struct(F.col(run_col).alias("t"), before.alias("v"))),
    )
    return steps.groupBy(key).agg(
        F.max_by(F.struct(*attrs), F.col(run_col)).alias("_last"),
        F.max("_prev_at_change").alias("_chg"),
    ).select(key, *[F.col(f"_last.{c}").alias(c) for c in attrs], F.col("_chg.v").alias(f"previous_{tracked}"))


def zone_change_log(copies: DataFrame, key: str = "location_id", run_col: str = "run_ts",
                    attrs: list[str] | None = None) -> DataFrame:
    """Every difference between consecutive copies: keys added, removed, values changed."""
    attrs = attrs or ATTRS
    runs = copies.select(run_col).distinct()
    runs = runs.withColumn("_prev", F.lag(run_col).over(Window.orderBy(run_col)))
    pairs = runs.where(F.col("_prev").isNotNull())
    cur = copies.join(pairs, run_col).select(
        F.col(run_col).alias("_run"), F.col(key).alias("_k"), *[F.col(c).alias(f"n_{c}") for c in attrs],
        F.lit(True).alias("_in_cur"),
    )
    prv = copies.join(pairs.select(F.col(run_col).alias("_next"), F.col("_prev").alias(run_col)), run_col).select(
        F.col("_next").alias("_run"), F.col(key).alias("_k"), *[F.col(c).alias(f"o_{c}") for c in attrs],
        F.lit(True).alias("_in_prev"),
    )
    j = cur.join(prv, ["_run", "_k"], "full_outer")
    added = j.where(F.col("_in_prev").isNull()).select(
        "_run", "_k", F.lit("added").alias("change"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"),
    )
    removed = j.where(F.col("_in_cur").isNull()).select(
        "_run", "_k", F.lit("removed").alias("change"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"),
    )
    both = j.where(F.col("_in_cur").isNotNull() & F.col("_in_prev").isNotNull())
    per_col = both.select(
        "_run", "_k",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"), F.col(f"n_{c}").alias("new_value"))
            for c in attrs
        ])),
    ).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    changed = per_col.select("_run", "_k", F.lit("changed").alias("change"), "column_name", "old_value", "new_value")
    return added.unionByName(removed).unionByName(changed).select(
        F.col("_run").alias(run_col), F.col("_k").alias(key), "change", "column_name", "old_value", "new_value"
    )
