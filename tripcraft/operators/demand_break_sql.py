"""DuckDB statement of the day on which each zone's demand changed level most."""

from tripcraft.operators.facts_sql import FACT_TRIPS_SQL

ZONE_DEMAND_BREAK_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
days AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 DAY) r(d)),
counts AS (
  SELECT z.zone, d.day, count(f.pickup_datetime) AS n
  FROM (SELECT DISTINCT pickup_location_id AS zone FROM fact) z CROSS JOIN days d
  LEFT JOIN fact f ON f.pickup_location_id = z.zone AND CAST(f.pickup_datetime AS DATE) = d.day
  GROUP BY ALL),
splits AS (
  SELECT zone, day, count(*) OVER b AS days_b, sum(n) OVER b AS n_b, count(*) OVER a AS days_a, sum(n) OVER a AS n_a,
         sum(n * n) OVER (PARTITION BY zone) AS squares, min(n) OVER (PARTITION BY zone) < max(n) OVER (PARTITION BY zone) AS varies
  FROM counts WINDOW b AS (PARTITION BY zone ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     a AS (PARTITION BY zone ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
errors AS (
  SELECT *, (squares * days_b * days_a - n_b * n_b * days_a - n_a * n_a * days_b) / CAST(days_b * days_a AS DOUBLE) AS error
  FROM splits WHERE varies AND days_b > 0)
SELECT zone AS pickup_location_id, day AS break_date, n_b / CAST(days_b AS DOUBLE) AS mean_before, n_a / CAST(days_a AS DOUBLE) AS mean_after
FROM (SELECT *, min(error) OVER (PARTITION BY zone) AS least FROM errors)
WHERE error <= least * (1 + 1e-9) QUALIFY row_number() OVER (PARTITION BY zone ORDER BY day) = 1
"""
