"""DuckDB statements of what the zone-history queries return.

The type 2 history is stated in closed form: a version starts at a copy
whose watched values differ from the key's previous copy (or at the key's
first copy) and ends where the key's next version starts.
"""

from tripcraft.operators.facts_sql import FACT_TRIPS_SQL

ZONE_HISTORY_SQL = """
SELECT location_id, borough, zone, service_zone, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY location_id ORDER BY run_ts) AS valid_to, run_ts AS updated_at
FROM (
  SELECT *, lag(run_ts) OVER w AS prev_run, lag(borough) OVER w AS prev_borough,
         lag(service_zone) OVER w AS prev_service_zone
  FROM zone_extracts WINDOW w AS (PARTITION BY location_id ORDER BY run_ts)
) c
WHERE prev_run IS NULL OR borough IS DISTINCT FROM prev_borough OR service_zone IS DISTINCT FROM prev_service_zone
"""

ZONE_HISTORY_BY_TIMESTAMP_SQL = """
SELECT location_id, borough, zone, service_zone, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY location_id ORDER BY run_ts) AS valid_to, updated_at
FROM (
  SELECT *, max(updated_at) OVER (PARTITION BY location_id ORDER BY run_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM zone_extracts
) c
WHERE seen IS NULL OR updated_at > seen
"""

ZONE_KEY_HISTORY_SQL = f"SELECT * FROM ({ZONE_HISTORY_SQL}) h WHERE location_id = 1"

ZONES_AS_OF_SQL = f"""
SELECT * FROM ({ZONE_HISTORY_SQL}) h
WHERE valid_from <= TIMESTAMP '2020-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2020-01-01 00:00:00' < valid_to)
"""

ZONE_HISTORY_CURRENT_FLAG_SQL = f"""
SELECT location_id, borough, zone, service_zone, valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, valid_to IS NULL AS is_current
FROM ({ZONE_HISTORY_SQL}) h
"""

TRIPS_WITH_ZONE_AS_OF_SQL = f"""
SELECT f.service_type, f.pickup_datetime, f.pickup_location_id, f.total_amount,
       h.borough AS pickup_borough, h.service_zone AS pickup_service_zone, h.valid_from AS version_valid_from
FROM ({FACT_TRIPS_SQL}) f
LEFT JOIN ({ZONE_HISTORY_SQL}) h
  ON f.pickup_location_id = h.location_id AND h.valid_from <= f.pickup_datetime
 AND (h.valid_to IS NULL OR f.pickup_datetime < h.valid_to)
"""

ZONE_OVERWRITE_SCD1_SQL = """
WITH u AS (SELECT * FROM zone_extracts WHERE run_ts = (SELECT max(run_ts) FROM zone_extracts))
SELECT coalesce(u.location_id, CAST(z.locationid AS BIGINT)) AS location_id,
       CASE WHEN u.location_id IS NOT NULL THEN u.borough ELSE z.borough END AS borough,
       CASE WHEN u.location_id IS NOT NULL THEN u.zone ELSE z.zone END AS zone,
       CASE WHEN u.location_id IS NOT NULL THEN u.service_zone ELSE z.service_zone END AS service_zone
FROM zone_lookup z FULL OUTER JOIN u ON u.location_id = z.locationid
"""

_CHANGE_PARTS = "\nUNION ALL\n".join(
    f"SELECT run_ts, location_id, 'changed', '{c}', o_{c}, n_{c} FROM j "
    f"WHERE in_c AND in_p AND o_{c} IS DISTINCT FROM n_{c}"
    for c in ("borough", "zone", "service_zone")
)

ZONE_CHANGE_LOG_SQL = f"""
WITH runs AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS prev FROM (SELECT DISTINCT run_ts FROM zone_extracts) d),
cur AS (SELECT r.run_ts, e.location_id, e.borough, e.zone, e.service_zone
        FROM zone_extracts e JOIN runs r ON e.run_ts = r.run_ts WHERE r.prev IS NOT NULL),
prv AS (SELECT r.run_ts, e.location_id, e.borough, e.zone, e.service_zone
        FROM zone_extracts e JOIN runs r ON e.run_ts = r.prev),
j AS (SELECT coalesce(c.run_ts, p.run_ts) AS run_ts, coalesce(c.location_id, p.location_id) AS location_id,
             c.location_id IS NOT NULL AS in_c, p.location_id IS NOT NULL AS in_p,
             c.borough AS n_borough, c.zone AS n_zone, c.service_zone AS n_service_zone,
             p.borough AS o_borough, p.zone AS o_zone, p.service_zone AS o_service_zone
      FROM cur c FULL OUTER JOIN prv p ON c.run_ts = p.run_ts AND c.location_id = p.location_id)
SELECT run_ts, location_id, 'added' AS change, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM j WHERE NOT in_p
UNION ALL
SELECT run_ts, location_id, 'removed', NULL, NULL, NULL FROM j WHERE NOT in_c
UNION ALL
{_CHANGE_PARTS}
"""

ZONE_PREVIOUS_BOROUGH_SCD3_SQL = """
WITH c AS (
  SELECT *, lag(run_ts) OVER w AS prev_run, lag(borough) OVER w AS prev_borough,
         row_number() OVER (PARTITION BY location_id ORDER BY run_ts DESC) AS rn_last
  FROM zone_extracts WINDOW w AS (PARTITION BY location_id ORDER BY run_ts)),
chg AS (
  SELECT location_id, prev_borough, row_number() OVER (PARTITION BY location_id ORDER BY run_ts DESC) AS rn
  FROM c WHERE prev_run IS NOT NULL AND borough IS DISTINCT FROM prev_borough)
SELECT l.location_id, l.borough, l.zone, l.service_zone, g.prev_borough AS previous_borough
FROM c l LEFT JOIN chg g ON g.location_id = l.location_id AND g.rn = 1
WHERE l.rn_last = 1
"""

_AS_OF_JOIN = """
LEFT JOIN ({history}) {name} ON f.pickup_location_id = {name}.location_id AND {name}.valid_from <= f.pickup_datetime
 AND ({name}.valid_to IS NULL OR f.pickup_datetime < {name}.valid_to)
"""
_FIRST_COPIES = "(SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY run_ts) AS run FROM zone_extracts) WHERE run % 2 = 1)"

# Every second zone copy comes late; boroughs before and after that, for months and boroughs with a trip that moves.
RESTATED_BOROUGH_REVENUE_SQL = f"""
WITH placed AS (
  SELECT CAST(date_trunc('month', f.pickup_datetime) AS DATE) AS month, f.total_amount, b.borough AS was, a.borough AS is_now
  FROM ({FACT_TRIPS_SQL}) f
  {_AS_OF_JOIN.format(history=ZONE_HISTORY_SQL.replace("FROM zone_extracts", f"FROM {_FIRST_COPIES}"), name="b")}
  {_AS_OF_JOIN.format(history=ZONE_HISTORY_SQL, name="a")}),
sides AS (
  SELECT month, was AS pickup_borough, was IS DISTINCT FROM is_now AS moved, 1 AS b, 0 AS a, total_amount AS rb, 0 AS ra FROM placed
  UNION ALL
  SELECT month, is_now, was IS DISTINCT FROM is_now, 0, 1, 0, total_amount FROM placed)
SELECT month, pickup_borough, CAST(sum(b) AS BIGINT) AS trips_before, CAST(sum(a) AS BIGINT) AS trips_after,
       sum(rb) AS revenue_before, sum(ra) AS revenue_after
FROM sides GROUP BY month, pickup_borough HAVING bool_or(moved)
"""

BOROUGH_REVENUE_BY_DAY_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, pickup_borough, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM ({TRIPS_WITH_ZONE_AS_OF_SQL}) GROUP BY 1, 2
"""
