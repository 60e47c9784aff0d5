"""Jobs that keep and query the zone history from the stored zone copies.

``snapshot_zones`` applies the copies one run at a time, storing the history
after each run (a new version folder per run, since Parquet cannot be
updated in place).  Queries that only read the history use the one-pass form
of the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.functions import exact_sum, month_of
from tripcraft.operators import history, late_copies
from tripcraft.operators.asof import join_as_of
from tripcraft.plans.common import fact, raw
from tripcraft.schemas import HISTORY_SCHEMA
from tripcraft.session import fresh_dir
from tripcraft.sources.sinks import latest_version, sink_table, store_version


def run_times(copies: DataFrame) -> list[str]:
    """The distinct run times, oldest first (one value per run, not per row)."""
    rows = copies.select(F.col("run_ts").cast("string").alias("t")).distinct().orderBy(F.col("t").cast("timestamp_ntz")).collect()
    return [r.t for r in rows]


def _apply_runs(spark: SparkSession, copies: DataFrame, base: str, by_timestamp: bool) -> DataFrame:
    current = spark.createDataFrame([], HISTORY_SCHEMA)
    for i, t in enumerate(run_times(copies)):
        src = copies.where(F.col("run_ts") == F.lit(t).cast("timestamp_ntz"))
        history.validate_keys(src)
        nxt = history.scd2_apply_by_timestamp(current, src) if by_timestamp else history.scd2_apply(current, src, t)
        current = sink_table(nxt, f"{base}/snap_zones/run={i:04d}")
    return current


def _copy(copies: DataFrame, run_ts: str) -> DataFrame:
    return copies.where(F.col("run_ts") == F.lit(run_ts).cast("timestamp_ntz"))


def stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The zone history kept at ``path``, empty before the first copy."""
    latest = latest_version(spark, path)[1]
    return spark.createDataFrame([], HISTORY_SCHEMA) if latest is None else latest


def take_copy(spark: SparkSession, path: str, source: DataFrame, run_ts: str) -> DataFrame:
    """Take the zone copy of ``run_ts`` into the history kept at ``path``, late or not; returns the history.

    A copy of a time that was taken in before changes nothing.  The spans that the history is read off lie beside it under
    the same version number and are stored first, so a run that fails leaves the history as it was.
    """
    number = latest_version(spark, path)[0]
    stored = lambda n: f"{path}/spans/version={n}"
    spans = spark.read.parquet(stored(number)) if number else spark.createDataFrame([], late_copies.SPANS)
    changed = late_copies.with_copy(spans, source, run_ts)
    if changed is None:
        return stored_history(spark, path)
    return store_version(late_copies.versions(sink_table(changed, stored(number + 1))), path)


def restated_borough_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly borough figures that change when every second zone copy arrives late.

    The other copies build the stored history first, oldest first.  Then the late ones come in, newest first and each
    twice.  Boroughs are those of the pickup zone's version valid at pickup.
    """
    path = f"{out or fresh_dir(spark, 'restated_borough_revenue')}/snap_zones"
    copies = raw(spark, root, "zone_extracts")
    times = run_times(copies)
    for run_ts in times[::2]:
        before = take_copy(spark, path, _copy(copies, run_ts), run_ts)
    after = before if times else stored_history(spark, path)
    for run_ts in times[1::2][::-1]:
        for _ in range(2):
            after = take_copy(spark, path, _copy(copies, run_ts), run_ts)
    return borough_changes(fact(spark, root), before if times else after, after)


def borough_changes(trips: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips and revenue per month and borough under two zone histories, where a trip moved into or out of the borough."""
    placed = trips.select("pickup_location_id", "pickup_datetime", "total_amount")
    for zones, when in ((before, "before"), (after, "after")):
        placed = join_as_of(placed, zones, "pickup_location_id", "pickup_datetime", {"borough": f"borough_{when}"})
    flows = placed.groupBy(month_of("pickup_datetime").alias("month"), "borough_before", "borough_after").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue"))
    sides = F.array(*[F.struct(
        F.col(f"borough_{side}").alias("pickup_borough"),
        *[(F.col(x) if side == when else F.lit(0).cast(kind)).alias(f"{x}_{when}") for x, kind in (("trips", "long"), ("revenue", "double")) for when in ("before", "after")],
    ) for side in ("before", "after")])
    moved = ~F.col("borough_before").eqNullSafe(F.col("borough_after"))
    figures = ["trips_before", "trips_after", "revenue_before", "revenue_after"]
    return (
        flows.select("month", moved.alias("moved"), F.inline(sides)).groupBy("month", "pickup_borough")
        .agg(F.bool_or("moved").alias("moved"), *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in figures])
        .where("moved").drop("moved")
    )


def snapshot_zones(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type 2 zone history (watching borough and service zone), run by run."""
    base = out or fresh_dir(spark, "snapshot_zones")
    return _apply_runs(spark, raw(spark, root, "zone_extracts"), base, by_timestamp=False)


def snapshot_zones_by_timestamp(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type 2 zone history where a newer source edit time makes a version."""
    base = out or fresh_dir(spark, "snapshot_zones_by_timestamp")
    return _apply_runs(spark, raw(spark, root, "zone_extracts"), base, by_timestamp=True)


def zone_history(spark: SparkSession, root: str) -> DataFrame:
    """The check-strategy history of all copies, computed in one pass."""
    return history.scd2_from_copies(raw(spark, root, "zone_extracts"))


def zone_key_history(spark: SparkSession, root: str, location_id: int = 1) -> DataFrame:
    return history.key_history(zone_history(spark, root), location_id)


def zones_as_of(spark: SparkSession, root: str, at: str = "2020-01-01 00:00:00") -> DataFrame:
    return history.zones_as_of(zone_history(spark, root), at)


def trips_with_zone_as_of(spark: SparkSession, root: str) -> DataFrame:
    return history.trips_with_zone_as_of(fact(spark, root), zone_history(spark, root))


def zone_history_current_flag(spark: SparkSession, root: str) -> DataFrame:
    return history.scd2_current_flag(zone_history(spark, root))


def zone_overwrite_scd1(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the newest zone copy over the lookup and write the replaced dimension."""
    base = out or fresh_dir(spark, "zone_overwrite_scd1")
    copies = raw(spark, root, "zone_extracts")
    latest = copies.agg(F.max("run_ts").alias("run_ts"))
    updates = copies.join(latest, "run_ts", "left_semi")
    dim = raw(spark, root, "zone_lookup").select(
        F.col("locationid").cast("long").alias("location_id"), "borough", "zone", "service_zone"
    )
    return sink_table(history.scd1_overwrite(dim, updates), f"{base}/dim_zones_scd1")


def zone_previous_borough_scd3(spark: SparkSession, root: str) -> DataFrame:
    return history.scd3_from_copies(raw(spark, root, "zone_extracts"))


def zone_change_log(spark: SparkSession, root: str) -> DataFrame:
    return history.zone_change_log(raw(spark, root, "zone_extracts"))
