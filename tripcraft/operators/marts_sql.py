"""DuckDB statements for the daily and monthly rollups of the fact."""

from tripcraft.operators.facts_sql import with_fact

PAYMENT_LABEL_SQL = """CASE {c}
    WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END"""


def payment_label_sql(column: str) -> str:
    return PAYMENT_LABEL_SQL.format(c=column)


def round2(expr: str) -> str:
    """Two-place rounding with halves away from zero, on the scaled double."""
    return f"(round(({expr}) * 100e0) / 100e0)"


def exact_sum(column: str) -> str:
    """Sum of decimals, so that no order of the rows can move a mean across a rounding limit."""
    return f"CAST(sum(CAST({column} AS DECIMAL(28, 9))) AS DOUBLE)"


DAILY_TRIPS_SQL = with_fact(f"""
SELECT
    CAST(pickup_datetime AS DATE) AS trip_date,
    service_type,
    {payment_label_sql('payment_type')} AS payment_method,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
    {round2(exact_sum('trip_distance') + ' / count(trip_distance)')} AS avg_trip_distance,
    {round2('avg(trip_duration_minutes)')} AS avg_trip_duration,
    {exact_sum('total_amount')} AS total_revenue,
    {round2(exact_sum('total_amount') + ' / count(total_amount)')} AS avg_fare,
    {round2(f"CASE WHEN {exact_sum('trip_distance')} > 0 THEN {exact_sum('total_amount')} / {exact_sum('trip_distance')} END")}
        AS avg_revenue_per_mile
FROM fact
GROUP BY 1, 2, 3
""")

MONTHLY_ZONE_REVENUE_SQL = with_fact("""
SELECT
    CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
    service_type,
    pickup_location_id AS revenue_zone,
    sum(fare_amount) AS revenue_monthly_fare,
    sum(extra) AS revenue_monthly_extra,
    sum(mta_tax) AS revenue_monthly_mta_tax,
    sum(tip_amount) AS revenue_monthly_tip_amount,
    sum(tolls_amount) AS revenue_monthly_tolls_amount,
    sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
    sum(total_amount) AS revenue_monthly_total_amount,
    sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
    CAST(count(*) AS BIGINT) AS total_monthly_trips,
    avg(passenger_count) AS avg_monthly_passenger_count,
    avg(trip_distance) AS avg_monthly_trip_distance
FROM fact
GROUP BY 1, 2, 3
""")
