"""DuckDB statement of the trips under way per hour: each trip is compared with every hour that it touches."""

from tripcraft.operators.facts_sql import with_fact

TRIPS_UNDERWAY_HOURLY_SQL = with_fact("""
, parts AS (
  SELECT service_type, hour_start, greatest(pickup_datetime, hour_start) AS since,
         least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS until
  FROM (SELECT service_type, pickup_datetime, dropoff_datetime,
               unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
        FROM fact)
  WHERE hour_start < dropoff_datetime
), steps AS (
  SELECT service_type, hour_start, instant, sum(step) AS step
  FROM (SELECT service_type, hour_start, since AS instant, 1 AS step FROM parts
        UNION ALL SELECT service_type, hour_start, until, -1 FROM parts)
  GROUP BY ALL
), levels AS (
  SELECT service_type, hour_start, sum(step) OVER (PARTITION BY service_type, hour_start ORDER BY instant) AS trips FROM steps
)
SELECT service_type, hour_start, CAST(peak_trips AS BIGINT) AS peak_trips, mean_trips
FROM (SELECT service_type, hour_start, max(trips) AS peak_trips FROM levels GROUP BY ALL)
JOIN (SELECT service_type, hour_start, sum(epoch(until) - epoch(since)) / 3600 AS mean_trips FROM parts GROUP BY ALL)
USING (service_type, hour_start)
""")
