"""DuckDB statement of what stricter limits for yellow trips change in the monthly zone figures."""

from tripcraft.operators.facts_sql import FACT_TRIPS_SQL

_FIGURES = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type, pickup_location_id AS revenue_zone,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS distance
FROM ({fact}) f GROUP BY 1, 2, 3
"""
_STRICT_FACT = FACT_TRIPS_SQL.replace("trip_distance > 0 AND total_amount > 0", "trip_distance > 0.1::DOUBLE AND total_amount > 2.5::DOUBLE")

CLEANING_RULE_PREVIEW_SQL = f"""
SELECT revenue_month, service_type, revenue_zone, b.trips AS trips_before, a.trips AS trips_after,
       b.revenue AS revenue_before, a.revenue AS revenue_after, b.distance AS distance_before, a.distance AS distance_after
FROM ({_FIGURES.format(fact=FACT_TRIPS_SQL)}) b
FULL JOIN ({_FIGURES.format(fact=_STRICT_FACT)}) a USING (revenue_month, service_type, revenue_zone)
WHERE b.trips IS DISTINCT FROM a.trips
"""
