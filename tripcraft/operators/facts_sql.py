"""DuckDB statements that state what staging, the union and the fact return.

They run over the raw tables registered as views under their own names and
serve as an independent statement of the rules in tests.  Durations use
elapsed whole minutes (``date_sub``) and weekdays are shifted so Sunday is 1.
"""

STAGE_GREEN_SQL = """
SELECT
    CAST(vendorid AS BIGINT) AS vendor_id,
    CAST(ratecodeid AS BIGINT) AS ratecode_id,
    CAST(pulocationid AS BIGINT) AS pickup_location_id,
    CAST(dolocationid AS BIGINT) AS dropoff_location_id,
    lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS BIGINT) AS passenger_count,
    trip_distance,
    CAST(payment_type AS BIGINT) AS payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    CAST(ehail_fee AS DECIMAL(38, 9)) AS ehail_fee,
    improvement_surcharge,
    total_amount,
    CAST(NULL AS DECIMAL(38, 9)) AS congestion_surcharge,
    'Green' AS service_type
FROM green_trips_raw
WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  AND trip_distance > CAST(0.1 AS DOUBLE) AND total_amount > CAST(2.5 AS DOUBLE)
  AND year(lpep_pickup_datetime) BETWEEN 2019 AND 2020
"""

STAGE_YELLOW_SQL = """
SELECT
    CAST(vendorid AS BIGINT) AS vendor_id,
    CAST(ratecodeid AS BIGINT) AS ratecode_id,
    CAST(pulocationid AS BIGINT) AS pickup_location_id,
    CAST(dolocationid AS BIGINT) AS dropoff_location_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS BIGINT) AS passenger_count,
    trip_distance,
    CAST(payment_type AS BIGINT) AS payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    CAST(NULL AS DECIMAL(38, 9)) AS ehail_fee,
    improvement_surcharge,
    total_amount,
    congestion_surcharge,
    'Yellow' AS service_type
FROM yellow_trips_raw
WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  AND trip_distance > 0 AND total_amount > 0
  AND year(tpep_pickup_datetime) BETWEEN 2019 AND 2020
"""

TRIPS_UNIONED_SQL = f"""
SELECT vendor_id, ratecode_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge, service_type
FROM ({STAGE_GREEN_SQL}) g
UNION ALL
SELECT vendor_id, ratecode_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge, service_type
FROM ({STAGE_YELLOW_SQL}) y
"""

FACT_TRIPS_SQL = f"""
SELECT
    vendor_id, service_type, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
    CAST(date_sub('minute', pickup_datetime, dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
    CAST(hour(pickup_datetime) AS BIGINT) AS pickup_hour,
    CAST(dayofweek(pickup_datetime) + 1 AS BIGINT) AS pickup_day_of_week,
    CAST(month(pickup_datetime) AS BIGINT) AS pickup_month,
    passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
    congestion_surcharge, total_amount,
    CASE WHEN trip_distance > 0 THEN total_amount / trip_distance END AS revenue_per_mile,
    CASE WHEN date_sub('minute', pickup_datetime, dropoff_datetime) > 0
         THEN trip_distance / (CAST(date_sub('minute', pickup_datetime, dropoff_datetime) AS DOUBLE) / 60e0)
    END AS avg_speed_mph
FROM ({TRIPS_UNIONED_SQL}) u
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND dropoff_datetime > pickup_datetime
"""

TRIPS_DEDUPLICATED_SQL = f"SELECT DISTINCT * FROM ({FACT_TRIPS_SQL}) f"


def with_fact(body: str) -> str:
    """Prefix a statement with the fact as the CTE ``fact``."""
    return f"WITH fact AS ({FACT_TRIPS_SQL})\n{body}"


def _with_source_file(sql: str, label: str) -> str:
    return sql.replace(f"'{label}' AS service_type", f"'{label}' AS service_type, source_file")


_UNION_WITH_FILE_SQL = (
    TRIPS_UNIONED_SQL.replace(STAGE_GREEN_SQL, _with_source_file(STAGE_GREEN_SQL, "Green"))
    .replace(STAGE_YELLOW_SQL, _with_source_file(STAGE_YELLOW_SQL, "Yellow"))
    .replace("congestion_surcharge, service_type\nFROM", "congestion_surcharge, service_type, source_file\nFROM")
)

FACT_WITH_SOURCE_FILE_SQL = (
    FACT_TRIPS_SQL.replace(TRIPS_UNIONED_SQL, _UNION_WITH_FILE_SQL)
    .replace("END AS avg_speed_mph\nFROM", "END AS avg_speed_mph,\n    source_file\nFROM")
)

INCREMENTAL_TRIPS_BY_KEY_SQL = f"""
SELECT * EXCLUDE (source_file, file_month, first_month) FROM (
  SELECT *, min(file_month) OVER (PARTITION BY service_type, vendor_id, pickup_datetime, dropoff_datetime,
                                               pickup_location_id, dropoff_location_id) AS first_month
  FROM (SELECT *, regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS file_month
        FROM ({FACT_WITH_SOURCE_FILE_SQL}) f) m
) r WHERE file_month = first_month
"""
