"""Type 2 zone history kept current while zone copies land as files, in any order.

The state store keeps each zone's values by run time.  A late copy can split a version that looked settled, which the open
version alone would not show, and a few hundred runs of one zone are small.  Only zones whose versions change are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripcraft.operators.history import ATTRS, WATCHED, SnapshotKeyError
from tripcraft.schemas import HISTORY_SCHEMA
from tripcraft.sources.sinks import path_exists
from tripcraft.streaming.streams import newest_batch_rows, run_updates

STATE = "runs array<string>, copies array<array<string>>"
VERSION = "location_id long, borough string, zone string, service_zone string, valid_from string, valid_to string"


def zone_versions(copies: dict[str, list[str | None]]) -> list[list[str | None]]:
    """Versions [*values, valid_from, valid_to] of a zone, from its values in each copy by run time.

    A version opens where a watched value differs from the zone's copy before; run times in ISO form sort as text.
    """
    watched = [ATTRS.index(name) for name in WATCHED]
    versions: list[list[str | None]] = []
    before = None
    for run in sorted(copies):
        now = [copies[run][i] for i in watched]
        if now != before:
            if versions:
                versions[-1][-1] = run
            versions.append([*copies[run], run, None])
        before = now
    return versions


def _take_in(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a zone's newly landed values to its state and give all its versions if that changes them."""
    arrived = pd.concat(batches)
    if pd.isna(key[0]) or arrived.duplicated(["run", "file"]).any():
        raise SnapshotKeyError(f"a zone copy holds location_id {key[0]} as a null or more than once")
    runs, values = state.get if state.exists else ([], [])
    copies = {run: list(held) for run, held in zip(runs, values)}
    before = zone_versions(copies)
    for row in arrived.sort_values(["run", "file"]).itertuples():
        copies.setdefault(row.run, [getattr(row, name) for name in ATTRS])
    state.update((list(copies), list(copies.values())))
    after = zone_versions(copies)
    if after != before:
        yield pd.DataFrame([[key[0], *version] for version in after], columns=["location_id", *ATTRS, "valid_from", "valid_to"])


def keep_zone_history(copies: DataFrame, sink: str, checkpoint: str) -> None:
    """Take in the zone copies that have landed and bring the history under ``sink`` up to date.

    ``copies`` is a stream of files, each one whole copy.  Copies may come late; one whose run time was taken in before
    changes nothing.  A null or repeated key in a copy stops the stream before anything of its batch is stored.
    """
    rows = copies.select("location_id", *ATTRS, F.col("run_ts").cast("string").alias("run"), F.col("_metadata.file_path").alias("file"))
    run_updates(rows.groupBy("location_id").applyInPandasWithState(_take_in, VERSION, STATE, "update", GroupStateTimeout.NoTimeout), sink, checkpoint)


def current_zone_history(spark: SparkSession, sink: str) -> DataFrame:
    """The history under ``sink`` as of now; empty before the first copy."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    rows = newest_batch_rows(spark.read.schema(f"{VERSION}, batch_id long").parquet(sink), "location_id")
    time = lambda name: F.col(name).cast("timestamp_ntz")
    return rows.select("location_id", *ATTRS, time("valid_from").alias("valid_from"), time("valid_to").alias("valid_to"), time("valid_from").alias("updated_at"))
