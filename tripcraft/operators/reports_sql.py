"""DuckDB statements of what the dimensions, reports and checks return."""

from tripcraft.operators.facts_sql import with_fact
from tripcraft.operators.marts_sql import payment_label_sql, round2

MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"

DIM_ZONES_SQL = """
SELECT md5(CAST(locationid AS VARCHAR)) AS zone_key, CAST(locationid AS BIGINT) AS location_id,
       borough, zone, service_zone,
       coalesce(borough = 'Manhattan', false) AS is_manhattan,
       coalesce(service_zone = 'Yellow Zone', false) AS is_yellow_zone
FROM zone_lookup
"""

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, CAST(d AS DATE) AS full_date,
       dayname(d) AS day_of_week, CAST(weekofyear(d) AS BIGINT) AS week_of_year,
       monthname(d) AS month_name, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       CAST(year(d) AS BIGINT) AS year, dayofweek(d) IN (0, 6) AS is_weekend,
       CAST(d AS DATE) IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday
FROM generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY) t(d)
"""

DIM_PAYMENT_TYPE_SQL = with_fact(f"""
SELECT payment_type, {payment_label_sql('payment_type')} AS payment_type_name
FROM (SELECT DISTINCT payment_type FROM fact) p
""")

DIM_VENDOR_SQL = with_fact("""
SELECT vendor_id, md5(CAST(vendor_id AS VARCHAR)) AS vendor_key,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM fact) v
""")

REVENUE_BY_HOUR_SQL = with_fact(f"""
SELECT pickup_hour, service_type, CAST(count(*) AS BIGINT) AS trip_count,
       {round2('sum(total_amount)')} AS total_revenue,
       {round2('avg(total_amount)')} AS avg_fare,
       {round2('avg(trip_distance)')} AS avg_distance
FROM fact WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
GROUP BY 1, 2
ORDER BY total_revenue DESC, pickup_hour ASC, service_type ASC
LIMIT 20
""")

_FLAGGED = """
SELECT service_type, pickup_datetime, trip_distance, trip_duration_minutes, total_amount, avg_speed_mph,
       CASE WHEN avg_speed_mph > 100 THEN 'Speed too high'
            WHEN trip_distance > 100 THEN 'Distance too far'
            WHEN total_amount > 1000 THEN 'Fare too high'
            WHEN trip_duration_minutes > 300 THEN 'Trip too long'
            ELSE 'OK' END AS data_quality_flag
FROM fact
WHERE coalesce(avg_speed_mph > 100, false) OR coalesce(trip_distance > 100, false)
   OR coalesce(total_amount > 1000, false) OR coalesce(trip_duration_minutes > 300, false)
"""

SUSPICIOUS_TRIPS_ALL_SQL = with_fact(_FLAGGED)

SUSPICIOUS_TRIPS_SQL = with_fact(
    _FLAGGED
    + """ORDER BY avg_speed_mph DESC NULLS LAST, service_type, pickup_datetime, trip_distance,
         trip_duration_minutes, total_amount
LIMIT 50"""
)

ZONE_POPULARITY_SQL = with_fact("""
, pu AS (SELECT pickup_location_id AS id, count(*) AS n FROM fact GROUP BY 1)
, dr AS (SELECT dropoff_location_id AS id, count(*) AS n FROM fact GROUP BY 1)
SELECT CAST(z.locationid AS BIGINT) AS location_id, z.borough, z.zone, z.service_zone,
       CAST(coalesce(pu.n, 0) AS BIGINT) AS pickup_count, CAST(coalesce(dr.n, 0) AS BIGINT) AS dropoff_count,
       CAST(coalesce(pu.n, 0) + coalesce(dr.n, 0) AS BIGINT) AS total_trips
FROM zone_lookup z LEFT JOIN pu ON pu.id = z.locationid LEFT JOIN dr ON dr.id = z.locationid
""")

BOROUGH_REVENUE_SQL = with_fact("""
SELECT z.borough, sum(f.total_amount) AS revenue
FROM fact f JOIN zone_lookup z ON f.pickup_location_id = z.locationid
GROUP BY 1
""")

MONTH_BOROUGH_REVENUE_SQL = with_fact("""
SELECT monthname(f.pickup_datetime) AS month_name, z.borough,
       sum(f.total_amount) AS total_revenue, avg(f.trip_distance) AS avg_distance
FROM fact f JOIN zone_lookup z ON f.pickup_location_id = z.locationid
WHERE CAST(f.pickup_datetime AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
GROUP BY 1, 2
""")

DISTANCE_BY_PAYMENT_SQL = with_fact(f"""
SELECT {payment_label_sql('payment_type')} AS payment_type_name, avg(trip_distance) AS avg_distance
FROM fact WHERE payment_type IS NOT NULL
GROUP BY 1
""")

MONTHLY_TREND_SQL = with_fact(f"""
SELECT {MONTH} AS month, CAST(count(*) AS BIGINT) AS total_trips, sum(total_amount) AS revenue
FROM fact GROUP BY 1
""")

TRIPS_WITH_ZONES_SQL = with_fact("""
SELECT f.service_type, f.pickup_datetime, f.pickup_location_id, p.borough AS pickup_borough, p.zone AS pickup_zone,
       f.dropoff_location_id, d.borough AS dropoff_borough, d.zone AS dropoff_zone, f.trip_distance, f.total_amount
FROM fact f JOIN zone_lookup p ON f.pickup_location_id = p.locationid
JOIN zone_lookup d ON f.dropoff_location_id = d.locationid
""")

ROUTE_FLOWS_MONTHLY_SQL = with_fact(f"""
SELECT {MONTH} AS month, service_type, pickup_location_id, dropoff_location_id,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue,
       avg(trip_duration_minutes) AS avg_duration_minutes
FROM fact GROUP BY 1, 2, 3, 4
""")

TOP_PICKUP_ZONES_MONTHLY_SQL = with_fact(f"""
SELECT month, service_type, rank, pickup_location_id, trips FROM (
  SELECT month, service_type, pickup_location_id, trips,
         CAST(row_number() OVER (PARTITION BY month, service_type ORDER BY trips DESC, pickup_location_id) AS BIGINT)
           AS rank
  FROM (SELECT {MONTH} AS month, service_type, pickup_location_id, CAST(count(*) AS BIGINT) AS trips
        FROM fact GROUP BY 1, 2, 3) c
) r WHERE rank <= 10
""")

ZONE_REVENUE_MONTH_CHANGE_SQL = with_fact(f"""
, m AS (SELECT pickup_location_id, {MONTH} AS month, sum(total_amount) AS revenue FROM fact GROUP BY 1, 2)
SELECT a.pickup_location_id, a.month, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS change_ratio
FROM m a LEFT JOIN m b ON a.pickup_location_id = b.pickup_location_id
  AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
""")

SERVICE_SHARE_MONTHLY_SQL = with_fact(f"""
SELECT {MONTH} AS month,
       CAST(count(*) FILTER (WHERE service_type = 'Green') AS BIGINT) AS green_trips,
       CAST(count(*) FILTER (WHERE service_type = 'Yellow') AS BIGINT) AS yellow_trips,
       count(*) FILTER (WHERE service_type = 'Green') / count(*) AS green_share
FROM fact GROUP BY 1
""")

HOURLY_WEEKDAY_DEMAND_SQL = with_fact("""
SELECT pickup_day_of_week, pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       avg(trip_duration_minutes) AS avg_duration_minutes, avg(avg_speed_mph) AS avg_speed_mph
FROM fact GROUP BY 1, 2
""")

TIP_RATE_BY_BOROUGH_SQL = with_fact("""
SELECT z.borough, f.service_type, CAST(count(*) AS BIGINT) AS trips, sum(f.tip_amount) / sum(f.fare_amount) AS tip_rate
FROM fact f JOIN zone_lookup z ON f.pickup_location_id = z.locationid
WHERE f.payment_type = 1 AND f.fare_amount > 0
GROUP BY 1, 2
""")

AIRPORT_TRIPS_MONTHLY_SQL = with_fact(f"""
, a AS (SELECT DISTINCT locationid FROM zone_lookup WHERE service_zone IN ('Airports', 'EWR'))
, t AS (SELECT f.*, f.pickup_location_id IN (SELECT locationid FROM a) AS pa,
               f.dropoff_location_id IN (SELECT locationid FROM a) AS da FROM fact f)
SELECT {MONTH} AS month, service_type,
       CASE WHEN pa AND da THEN 'both' WHEN pa THEN 'from' ELSE 'to' END AS direction,
       CAST(count(*) AS BIGINT) AS trips, avg(total_amount) AS avg_total, avg(trip_distance) AS avg_distance
FROM t WHERE pa OR da GROUP BY 1, 2, 3
""")

DAILY_REVENUE_RUNNING_TOTAL_SQL = with_fact("""
, d AS (SELECT service_type, CAST(pickup_datetime AS DATE) AS trip_date, sum(total_amount) AS revenue
        FROM fact GROUP BY 1, 2)
SELECT service_type, trip_date, revenue,
       sum(revenue) OVER (PARTITION BY service_type, year(trip_date) ORDER BY trip_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year_to_date
FROM d
""")

PAYMENT_MIX_MONTHLY_SQL = with_fact(f"""
, c AS (SELECT {MONTH} AS month, service_type, {payment_label_sql('payment_type')} AS payment_method,
               CAST(count(*) AS BIGINT) AS trips FROM fact GROUP BY 1, 2, 3)
SELECT month, service_type, payment_method, trips,
       trips / sum(trips) OVER (PARTITION BY month, service_type) AS share
FROM c
""")

ZONE_PEAK_HOUR_SQL = with_fact("""
, c AS (SELECT pickup_location_id, pickup_hour, CAST(count(*) AS BIGINT) AS trips FROM fact GROUP BY 1, 2)
SELECT pickup_location_id, peak_hour, peak_trips, total_trips FROM (
  SELECT pickup_location_id, pickup_hour AS peak_hour, trips AS peak_trips,
         CAST(sum(trips) OVER (PARTITION BY pickup_location_id) AS BIGINT) AS total_trips,
         row_number() OVER (PARTITION BY pickup_location_id ORDER BY trips DESC, pickup_hour) AS rn
  FROM c) r WHERE rn = 1
""")

RAW_NULL_CHECKS_SQL = """
SELECT 'Green' AS service_type, c AS column_name, CAST(n AS BIGINT) AS null_rows,
       CAST((SELECT count(*) FROM green_trips_raw) AS BIGINT) AS total_rows
FROM (SELECT unnest(['vendorid','pulocationid','dolocationid','trip_distance','total_amount',
                     'lpep_pickup_datetime','lpep_dropoff_datetime']) AS c,
             unnest([count(*) - count(vendorid), count(*) - count(pulocationid), count(*) - count(dolocationid),
                     count(*) - count(trip_distance), count(*) - count(total_amount),
                     count(*) - count(lpep_pickup_datetime), count(*) - count(lpep_dropoff_datetime)]) AS n
      FROM green_trips_raw) g
UNION ALL
SELECT 'Yellow', c, CAST(n AS BIGINT), CAST((SELECT count(*) FROM yellow_trips_raw) AS BIGINT)
FROM (SELECT unnest(['vendorid','pulocationid','dolocationid','trip_distance','total_amount',
                     'tpep_pickup_datetime','tpep_dropoff_datetime']) AS c,
             unnest([count(*) - count(vendorid), count(*) - count(pulocationid), count(*) - count(dolocationid),
                     count(*) - count(trip_distance), count(*) - count(total_amount),
                     count(*) - count(tpep_pickup_datetime), count(*) - count(tpep_dropoff_datetime)]) AS n
      FROM yellow_trips_raw) y
"""


def _accepted(table: str, label: str) -> str:
    return f"""
SELECT '{label}' AS service_type, 'vendorid' AS column_name, CAST(vendorid AS VARCHAR) AS bad_value,
       CAST(count(*) AS BIGINT) AS rows FROM {table} WHERE vendorid NOT IN (1, 2) GROUP BY 3
UNION ALL
SELECT '{label}', 'ratecodeid', CAST(ratecodeid AS VARCHAR), CAST(count(*) AS BIGINT) FROM {table}
WHERE ratecodeid NOT BETWEEN 1 AND 6 GROUP BY 3
UNION ALL
SELECT '{label}', 'payment_type', CAST(payment_type AS VARCHAR), CAST(count(*) AS BIGINT) FROM {table}
WHERE payment_type NOT BETWEEN 1 AND 6 GROUP BY 3
UNION ALL
SELECT '{label}', 'store_and_fwd_flag', store_and_fwd_flag, CAST(count(*) AS BIGINT) FROM {table}
WHERE store_and_fwd_flag NOT IN ('Y', 'N') GROUP BY 3
"""


RAW_ACCEPTED_VALUES_SQL = _accepted("green_trips_raw", "Green") + "UNION ALL" + _accepted("yellow_trips_raw", "Yellow")

DUPLICATE_RAW_TRIPS_SQL = """
SELECT 'Green' AS service_type, vendorid, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, pulocationid, dolocationid, total_amount, source_file, copies
FROM (SELECT *, CAST(count(*) AS BIGINT) AS copies FROM green_trips_raw GROUP BY ALL HAVING count(*) > 1) g
UNION ALL
SELECT 'Yellow', vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount,
       source_file, copies
FROM (SELECT *, CAST(count(*) AS BIGINT) AS copies FROM yellow_trips_raw GROUP BY ALL HAVING count(*) > 1) y
"""

ZONE_RELATIONSHIPS_SQL = with_fact("""
SELECT 'pickup_location_id' AS column_name, pickup_location_id AS location_id, CAST(count(*) AS BIGINT) AS trips
FROM fact WHERE pickup_location_id IS NOT NULL
  AND pickup_location_id NOT IN (SELECT locationid FROM zone_lookup) GROUP BY 2
UNION ALL
SELECT 'dropoff_location_id', dropoff_location_id, CAST(count(*) AS BIGINT)
FROM fact WHERE dropoff_location_id IS NOT NULL
  AND dropoff_location_id NOT IN (SELECT locationid FROM zone_lookup) GROUP BY 2
""")

RAW_ROW_COUNTS_SQL = """
SELECT 'Green' AS service_type, CAST(count(*) AS BIGINT) AS raw_rows FROM green_trips_raw
UNION ALL
SELECT 'Yellow', CAST(count(*) AS BIGINT) FROM yellow_trips_raw
"""

DIM_PASSENGER_COUNT_SQL = with_fact("""
SELECT passenger_count, md5(coalesce(CAST(passenger_count AS VARCHAR), '_null_key_part_')) AS passenger_key
FROM (SELECT DISTINCT passenger_count FROM fact) p
""")

BOROUGH_DIMENSION_SQL = """
SELECT md5(coalesce(borough, '_null_key_part_')) AS borough_key, borough
FROM (SELECT DISTINCT borough FROM zone_lookup) b
"""


def _quarantine(table: str, label: str, prefix: str, min_distance: str, min_amount: str) -> str:
    keep = (f"vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL "
            f"AND trip_distance > {min_distance} AND total_amount > {min_amount} "
            f"AND year({prefix}_pickup_datetime) BETWEEN 2019 AND 2020")
    return f"""
SELECT '{label}' AS service_type, vendorid, {prefix}_pickup_datetime AS pickup_datetime, pulocationid, dolocationid,
       trip_distance, total_amount, source_file,
       CASE WHEN vendorid IS NULL THEN 'missing_vendor'
            WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'missing_location'
            WHEN trip_distance IS NULL OR trip_distance <= {min_distance} THEN 'distance_too_small'
            WHEN total_amount IS NULL OR total_amount <= {min_amount} THEN 'amount_too_small'
            ELSE 'pickup_out_of_range' END AS reject_reason
FROM {table} WHERE NOT coalesce({keep}, false)
"""


STAGING_QUARANTINE_SQL = (
    _quarantine("green_trips_raw", "Green", "lpep", "CAST(0.1 AS DOUBLE)", "CAST(2.5 AS DOUBLE)")
    + "UNION ALL"
    + _quarantine("yellow_trips_raw", "Yellow", "tpep", "0", "0")
)
