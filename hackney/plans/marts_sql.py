"""Reference SQL (DuckDB dialect) for the marts in ``hackney.plans.marts``."""

from __future__ import annotations

from hackney.plans.staging_sql import with_models

_YM = ("CAST(year(pickup_datetime) AS BIGINT) AS pickup_year, "
       "CAST(month(pickup_datetime) AS BIGINT) AS pickup_month")
_DUR = "(epoch(dropoff_datetime) - epoch(pickup_datetime))"

QUARTERLY_REVENUE_CTES = """
, q AS (
  SELECT service_type, CAST(year(pickup_datetime) AS BIGINT) AS revenue_year,
         CAST(quarter(pickup_datetime) AS BIGINT) AS revenue_quarter,
         sum(total_amount) AS revenue_quarterly_total_amount
  FROM fact_trips GROUP BY 1, 2, 3),
qrev AS (
  SELECT c.service_type, c.revenue_year, c.revenue_quarter, c.revenue_quarterly_total_amount,
         p.revenue_quarterly_total_amount AS prev_revenue_quarterly_total_amount,
         CAST(round(CAST(c.revenue_quarterly_total_amount AS DOUBLE)
                    / nullif(CAST(p.revenue_quarterly_total_amount AS DOUBLE), 0) - 1, 9)
              AS DECIMAL(38,9)) AS revenue_quarterly_yoy
  FROM q c LEFT JOIN q p ON c.service_type = p.service_type
    AND c.revenue_quarter = p.revenue_quarter AND p.revenue_year = c.revenue_year - 1
  WHERE c.revenue_year = 2020)"""


def continue_with(ctes: str) -> str:
    """Join extra CTEs (written as ``, name AS (...)``) onto a WITH list."""
    return ctes.replace("\n, ", ",\n", 1)


QUARTERLY_REVENUE_GROWTH_SQL = continue_with(with_models(
    QUARTERLY_REVENUE_CTES + "\nSELECT * FROM qrev", "fact_trips"))

MONTHLY_FARE_PERCENTILES_SQL = with_models("""
SELECT service_type,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS fare_amout_p97,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS fare_amout_p95,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS fare_amout_p90
FROM fact_trips
WHERE fare_amount > 0 AND trip_distance > 0
  AND payment_type_description IN ('Cash', 'Credit Card')
  AND pickup_datetime >= TIMESTAMP '2020-04-01' AND pickup_datetime < TIMESTAMP '2020-05-01'
GROUP BY service_type""", "fact_trips")

FHV_ZONE_TRAVEL_TIME_P90_SQL = with_models(f"""
SELECT pickup_year, pickup_month, pickup_zone, dropoff_zone,
  CAST(min({_DUR}) AS BIGINT) AS trip_duration,
  quantile_cont(CAST({_DUR} AS DOUBLE), 0.9) AS trip_duration_p90
FROM dim_fhv_trips
WHERE pickup_year = 2019 AND pickup_month = 11
  AND pickup_zone IN ('Harbor Field Airport', 'Mercer Flats', 'Tamsin East')
GROUP BY pickup_year, pickup_month, pickup_locationid, dropoff_locationid,
         pickup_zone, dropoff_zone""", "dim_fhv_trips")

FARE_PERCENTILES_ALL_MONTHS_SQL = with_models(f"""
SELECT service_type, {_YM}, count(*) AS trips,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.5) AS fare_p50,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.9) AS fare_p90,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS fare_p95,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS fare_p97
FROM fact_trips
WHERE fare_amount > 0 AND trip_distance > 0
  AND payment_type_description IN ('Cash', 'Credit card')
GROUP BY 1, 2, 3""", "fact_trips")

ROUTE_TRAVEL_TIME_ALL_MONTHS_SQL = with_models(f"""
SELECT pickup_year, pickup_month, pickup_locationid, dropoff_locationid,
  count(*) AS trips, count({_DUR}) AS timed_trips,
  quantile_cont(CAST({_DUR} AS DOUBLE), 0.5) AS duration_p50,
  quantile_cont(CAST({_DUR} AS DOUBLE), 0.9) AS duration_p90
FROM dim_fhv_trips GROUP BY 1, 2, 3, 4""", "dim_fhv_trips")

TRIP_DURATION_PERCENTILES_BY_SERVICE_SQL = with_models(f"""
SELECT service_type, pickup_year, pickup_month, count(*) AS trips,
  quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.9) AS p90, quantile_cont(d, 0.99) AS p99
FROM (
  SELECT service_type, {_YM}, CAST({_DUR} AS DOUBLE) AS d FROM fact_trips
  UNION ALL
  SELECT 'FHV', pickup_year, pickup_month, CAST({_DUR} AS DOUBLE) FROM dim_fhv_trips) t
WHERE d IS NOT NULL
GROUP BY 1, 2, 3""", "fact_trips", "dim_fhv_trips")

_MONTHLY = f"""
SELECT service_type, {_YM}, count(*) AS trips, sum(total_amount) AS revenue,
       CAST(NULL AS BIGINT) AS shared_rides
FROM fact_trips GROUP BY 1, 2, 3
UNION ALL
SELECT 'FHV', pickup_year, pickup_month, count(*), CAST(NULL AS DECIMAL(38,9)),
       count(*) FILTER (WHERE sr_flag = 1)
FROM dim_fhv_trips GROUP BY 1, 2, 3"""

MONTHLY_TRIPS_BY_SERVICE_SQL = with_models(_MONTHLY, "fact_trips", "dim_fhv_trips")

YOY_MONTHLY_TRIP_GROWTH_SQL = continue_with(with_models(f"""
, m AS ({_MONTHLY})
SELECT c.service_type, c.pickup_year, c.pickup_month, c.trips, p.trips AS prev_year_trips,
       c.trips / p.trips - 1 AS growth
FROM m c LEFT JOIN m p ON c.service_type = p.service_type
  AND c.pickup_month = p.pickup_month AND p.pickup_year = c.pickup_year - 1""",
    "fact_trips", "dim_fhv_trips"))

BOROUGH_REVENUE_MONTHLY_SQL = with_models(f"""
SELECT pickup_borough, service_type, {_YM}, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM fact_trips GROUP BY 1, 2, 3, 4""", "fact_trips")

DAILY_REVENUE_BY_SERVICE_SQL = with_models("""
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips,
       count(*) FILTER (WHERE payment_type = 2) AS cash_trips
FROM fact_trips GROUP BY 1, 2""", "fact_trips")

OD_MATRIX_MONTHLY_SQL = with_models(f"""
SELECT pickup_year, pickup_month, pickup_locationid, dropoff_locationid,
       CAST(sum(taxi) AS BIGINT) AS taxi_trips, CAST(sum(fhv) AS BIGINT) AS fhv_trips
FROM (SELECT {_YM}, pickup_locationid, dropoff_locationid, 1 AS taxi, 0 AS fhv FROM fact_trips
      UNION ALL
      SELECT pickup_year, pickup_month, pickup_locationid, dropoff_locationid, 0, 1
      FROM dim_fhv_trips) t
GROUP BY 1, 2, 3, 4""", "fact_trips", "dim_fhv_trips")

TIP_SHARE_BY_PICKUP_ZONE_SQL = with_models("""
SELECT pickup_locationid, pickup_zone, count(*) AS trips, sum(tip_amount) AS tips,
       sum(fare_amount) AS fares,
       CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) AS tip_rate
FROM fact_trips WHERE payment_type = 1 AND fare_amount > 0
GROUP BY 1, 2""", "fact_trips")

PAYMENT_MIX_MONTHLY_SQL = with_models(f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY service_type, pickup_year, pickup_month) AS share
FROM (SELECT service_type, {_YM}, payment_type_description, count(*) AS trips
      FROM fact_trips GROUP BY 1, 2, 3, 4) t""", "fact_trips")

ZONE_PICKUP_RANK_BY_BOROUGH_SQL = with_models(f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough, pickup_year, pickup_month
                              ORDER BY trips DESC) AS INTEGER) AS rank
  FROM (SELECT pickup_borough, {_YM}, pickup_locationid, pickup_zone, count(*) AS trips
        FROM fact_trips GROUP BY 1, 2, 3, 4, 5) c) r
WHERE rank <= 5""", "fact_trips")

AIRPORT_TRIP_SUMMARY_SQL = continue_with(with_models(f"""
, air AS (SELECT DISTINCT locationid FROM taxi_zones WHERE service_zone = 'Airports'),
t AS (SELECT service_type, {_YM}, pickup_locationid, dropoff_locationid FROM fact_trips
      UNION ALL
      SELECT 'FHV', pickup_year, pickup_month, pickup_locationid, dropoff_locationid
      FROM dim_fhv_trips)
SELECT service_type, pickup_year, pickup_month,
  count(*) FILTER (WHERE pickup_locationid IN (SELECT locationid FROM air)) AS airport_pickups,
  count(*) FILTER (WHERE dropoff_locationid IN (SELECT locationid FROM air)) AS airport_dropoffs
FROM t
WHERE pickup_locationid IN (SELECT locationid FROM air)
   OR dropoff_locationid IN (SELECT locationid FROM air)
GROUP BY 1, 2, 3""", "fact_trips", "dim_fhv_trips"))

TRIP_SPEED_OUTLIERS_SQL = with_models(f"""
SELECT service_type, {_YM},
  count(*) FILTER (WHERE dropoff_datetime > pickup_datetime) AS timed,
  count(*) FILTER (WHERE dropoff_datetime > pickup_datetime
                   AND trip_distance * 3600 > 100 * {_DUR}) AS too_fast,
  count(*) FILTER (WHERE dropoff_datetime = pickup_datetime) AS zero_time
FROM fact_trips GROUP BY 1, 2, 3""", "fact_trips")

VENDOR_MONTHLY_SHARE_SQL = with_models(f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY service, pickup_year, pickup_month) AS share
FROM (SELECT service, vendorid, {_YM}, count(*) AS trips
      FROM (SELECT 'Green' AS service, * FROM stg_green
            UNION ALL SELECT 'Yellow', * FROM stg_yellow) s
      GROUP BY 1, 2, 3, 4) t""", "stg_green", "stg_yellow")

SHARED_RIDE_RATE_MONTHLY_SQL = with_models(f"""
SELECT {_YM}, count(*) AS trips, count(*) FILTER (WHERE sr_flag = 1) AS shared_rides,
       count(*) FILTER (WHERE sr_flag = 1) / count(*) AS shared_share
FROM stg_fhv GROUP BY 1, 2""", "stg_fhv")

FHV_BASE_MONTHLY_ACTIVITY_SQL = with_models(f"""
SELECT dispatching_base_num, {_YM}, count(*) AS trips,
  count(*) FILTER (WHERE sr_flag = 1) AS shared_rides,
  count(DISTINCT pickup_locationid) AS pickup_zones,
  count(*) FILTER (WHERE pickup_locationid IS NULL) AS no_pickup_zone,
  count(*) FILTER (WHERE affiliated_base_num IS NOT NULL
                   AND affiliated_base_num <> dispatching_base_num) AS affiliated_elsewhere
FROM stg_fhv GROUP BY 1, 2, 3""", "stg_fhv")

# Exact counts that the approximate queries must stay close to.
APPROX_DISTINCT_ROUTES_EXACT_SQL = with_models(f"""
SELECT service_type, pickup_year, pickup_month, count(*) AS trips,
       count(DISTINCT (pickup_locationid, dropoff_locationid)) AS routes
FROM (SELECT service_type, {_YM}, pickup_locationid, dropoff_locationid FROM fact_trips
      UNION ALL
      SELECT 'FHV', pickup_year, pickup_month, pickup_locationid, dropoff_locationid
      FROM dim_fhv_trips) t
GROUP BY 1, 2, 3""", "fact_trips", "dim_fhv_trips")

BOROUGH_FLOW_MONTHLY_SQL = with_models(f"""
SELECT service_type, pickup_year, pickup_month, pickup_borough, dropoff_borough, count(*) AS trips
FROM (SELECT service_type, {_YM}, pickup_borough, dropoff_borough FROM fact_trips
      UNION ALL
      SELECT 'FHV', pickup_year, pickup_month, pickup_borough, dropoff_borough
      FROM dim_fhv_trips) t
GROUP BY 1, 2, 3, 4, 5""", "fact_trips", "dim_fhv_trips")
