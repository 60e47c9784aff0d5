"""The job that stores the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcraft.operators import star
from tripcraft.plans.common import fact, raw
from tripcraft.plans.reporting import dim_date
from tripcraft.session import fresh_dir
from tripcraft.sources.sinks import sink_table


def star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the trips and their date, zone and payment dimensions; a trip without its dimension rows fails the job."""
    base = out or fresh_dir(spark, "star_schema")
    trips = fact(spark, root)
    dates = sink_table(dim_date(spark, root), f"{base}/dim_date")
    zones = sink_table(star.zones_with_unknown(raw(spark, root, "zone_lookup")), f"{base}/dim_zones")
    payments = sink_table(star.payment_types_with_unknown(trips), f"{base}/dim_payment_type")
    stored = sink_table(star.star_trips(trips, zones), f"{base}/trips")
    star.assert_star(stored, dates, zones, payments)
    return stored
