"""Reference SQL (DuckDB dialect) for the raw-feed reports in ``hackney.plans.reports``."""

from __future__ import annotations

from hackney.plans.staging_sql import nanos_to_instant

_G_PICKUP = nanos_to_instant("lpep_pickup_datetime")
_F_PICKUP = nanos_to_instant("pickup_datetime")
_NS = 1_000_000_000


def _ns(day: str) -> str:
    return f"(epoch(TIMESTAMP '{day}') * {_NS})::BIGINT"


GREEN_DISTANCE_BANDS_SQL = f"""
WITH t AS (SELECT trip_distance AS d FROM green_trips
           WHERE lpep_pickup_datetime >= {_ns('2019-10-01')}
             AND lpep_pickup_datetime < {_ns('2019-11-01')}
             AND lpep_dropoff_datetime >= {_ns('2019-10-01')}
             AND lpep_dropoff_datetime < {_ns('2019-11-01')})
SELECT 'up_to_1' AS band, count(*) FILTER (WHERE d <= 1) AS trips FROM t
UNION ALL SELECT '1_to_3', count(*) FILTER (WHERE d > 1 AND d <= 3) FROM t
UNION ALL SELECT '3_to_7', count(*) FILTER (WHERE d > 3 AND d <= 7) FROM t
UNION ALL SELECT '7_to_10', count(*) FILTER (WHERE d > 7 AND d <= 10) FROM t
UNION ALL SELECT 'over_10', count(*) FILTER (WHERE d > 10) FROM t"""

LONGEST_TRIP_DAYS_SQL = f"""
SELECT CAST({_G_PICKUP} AS DATE) AS pickup_date, max(trip_distance) AS max_distance
FROM green_trips GROUP BY 1
ORDER BY max_distance DESC NULLS FIRST, pickup_date ASC LIMIT 3"""

HIGH_REVENUE_PICKUP_ZONES_SQL = f"""
SELECT z.zone AS region
FROM (SELECT PULocationID, sum(CAST(total_amount AS DECIMAL(38,9))) AS total
      FROM green_trips
      WHERE lpep_pickup_datetime >= {_ns('2019-10-18')}
        AND lpep_pickup_datetime < {_ns('2019-10-19')}
      GROUP BY PULocationID) s
LEFT JOIN taxi_zones z ON s.PULocationID = z.locationid
WHERE s.total > 13000"""

TOP_TIP_DROPOFF_ZONES_SQL = f"""
SELECT dz.zone AS region, max(g.tip_amount) AS max_tip
FROM green_trips g
LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.locationid
WHERE g.lpep_pickup_datetime >= {_ns('2019-10-01')}
  AND g.lpep_pickup_datetime < {_ns('2019-11-01')}
  AND g.PULocationID IN (SELECT locationid FROM taxi_zones WHERE zone = 'Larkspur North')
GROUP BY dz.zone
ORDER BY max_tip DESC NULLS FIRST, region ASC NULLS FIRST LIMIT 3"""

_YELLOW_DEDUP = """(SELECT DISTINCT ON (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                    PULocationID, DOLocationID) * FROM yellow_trips)"""

YELLOW_DEDUP_AND_REWRITE_SQL = """
SELECT (SELECT count(*) FROM yellow_trips) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime,
          tpep_dropoff_datetime, PULocationID, DOLocationID FROM yellow_trips) d) AS dedup_rows"""

YELLOW_TRIPS_ON_DAY_SQL = f"""
SELECT count(*) AS trips FROM {_YELLOW_DEDUP} y
WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2024-10-15 00:00:00+00'
  AND tpep_pickup_datetime < TIMESTAMPTZ '2024-10-16 00:00:00+00'"""

LONGEST_TRIP_HOURS_SQL = f"""
SELECT CAST(trunc((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))
                  / 3600000000.0) AS BIGINT) AS trip_duration
FROM {_YELLOW_DEDUP} y ORDER BY trip_duration DESC NULLS LAST LIMIT 3"""

RAREST_PICKUP_ZONES_SQL = f"""
SELECT z.zone, count(*) AS trip_cnt
FROM {_YELLOW_DEDUP} y LEFT JOIN taxi_zones z ON y.PULocationID = z.locationid
GROUP BY z.zone ORDER BY trip_cnt ASC, z.zone ASC NULLS LAST LIMIT 3"""

_RAW_TAXI = f"""(SELECT 'Green' AS service, {_G_PICKUP} AS pickup, payment_type,
                 congestion_surcharge FROM green_trips
                UNION ALL
                SELECT 'Yellow', make_timestamp(epoch_us(tpep_pickup_datetime)), payment_type,
                 congestion_surcharge FROM yellow_trips)"""

_RAW_PICKUPS = f"""(SELECT 'Green' AS service, {_G_PICKUP} AS pickup,
                    CAST(PULocationID AS BIGINT) AS loc FROM green_trips
                   UNION ALL
                   SELECT 'Yellow', make_timestamp(epoch_us(tpep_pickup_datetime)),
                    CAST(PULocationID AS BIGINT) FROM yellow_trips
                   UNION ALL
                   SELECT 'FHV', {_F_PICKUP}, CAST(PUlocationID AS BIGINT) FROM fhv_trips)"""

CONGESTION_SURCHARGE_MONTHLY_SQL = f"""
SELECT service, CAST(year(pickup) AS BIGINT) AS pickup_year,
       CAST(month(pickup) AS BIGINT) AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS charged,
       sum(CAST(congestion_surcharge AS DECIMAL(38,9))) AS surcharge,
       count(*) FILTER (WHERE congestion_surcharge IS NULL) AS missing
FROM {_RAW_TAXI} t GROUP BY 1, 2, 3"""

PAYMENT_LABEL_COUNTS_SQL = f"""
SELECT service AS service_type, CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
  CASE coalesce(payment_type, 0) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
    WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description,
  count(*) AS trips
FROM {_RAW_TAXI} t GROUP BY 1, 2, 3"""

HOURLY_PICKUP_PROFILE_SQL = f"""
SELECT service, CAST(isodow(pickup) AS INTEGER) AS weekday, CAST(hour(pickup) AS INTEGER) AS hour,
       count(*) AS trips
FROM {_RAW_PICKUPS} t GROUP BY 1, 2, 3"""

APPROX_TOP_PICKUP_ZONES_EXACT_SQL = f"""
SELECT pickup_year, pickup_month, locationid, est_trips, month_trips FROM (
  SELECT *, sum(est_trips) OVER (PARTITION BY pickup_year, pickup_month) AS month_trips
  FROM (SELECT CAST(year(pickup) AS BIGINT) AS pickup_year,
               CAST(month(pickup) AS BIGINT) AS pickup_month,
               loc AS locationid, count(*) AS est_trips
        FROM {_RAW_PICKUPS} t WHERE loc IS NOT NULL GROUP BY 1, 2, 3) c) r
WHERE est_trips >= 0.01 * month_trips"""


def _underway(service: str, table: str, key: str, pickup: str, dropoff: str) -> str:
    return (f"SELECT DISTINCT '{service}' AS service, {key} AS k, {pickup} AS f, {dropoff} AS t, "
            f"PULocationID AS p, DOLocationID AS d FROM {table}")


_TIMED_TRIPS = f"""raw AS (
  SELECT service, CAST(round(f::DECIMAL(38,0) / {_NS}) AS BIGINT) AS f,
         CAST(round(t::DECIMAL(38,0) / {_NS}) AS BIGINT) AS t, p, d
  FROM (SELECT service, f, t, p, d FROM ({_underway(
      'Green', 'green_trips', 'VendorID', 'lpep_pickup_datetime', 'lpep_dropoff_datetime')})
    UNION ALL SELECT service, f, t, p, d FROM ({_underway(
      'FHV', 'fhv_trips', 'dispatching_base_num', 'pickup_datetime', 'dropOff_datetime')})
    UNION ALL SELECT service, f, t, p, d FROM ({_underway(
      'Yellow', 'yellow_trips', 'VendorID', 'epoch_us(tpep_pickup_datetime) * 1000',
      'epoch_us(tpep_dropoff_datetime) * 1000')}))),
trips AS (SELECT * FROM raw WHERE t > f AND t - f <= 86400)"""

# Counts the trips underway at every pickup and at every midnight that trips pass.
PEAK_TRIPS_UNDERWAY_DAILY_SQL = f"""
WITH {_TIMED_TRIPS},
moments AS (SELECT DISTINCT service, f AS moment FROM trips
  UNION SELECT service, (t - 1) // 86400 * 86400 FROM trips WHERE (t - 1) // 86400 > f // 86400),
counted AS (SELECT m.service, m.moment, count(*) AS n FROM moments m JOIN trips s
  ON s.service = m.service AND s.f <= m.moment AND s.t > m.moment GROUP BY ALL)
SELECT service, CAST(make_timestamp(moment * 1000000) AS DATE) AS service_date, n AS peak_trips,
       make_timestamp(moment * 1000000) AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY service, moment // 86400 ORDER BY n DESC, moment) = 1
"""

NEXT_PICKUP_WAIT_BY_ZONE_SQL = f"""
WITH {_TIMED_TRIPS},
pickups AS (SELECT DISTINCT service, p, f FROM trips)
SELECT a.service, CAST(a.d AS BIGINT) AS locationid, a.t % 86400 // 3600 AS dropoff_hour,
       count(*) AS dropoffs, count(b.f) AS followed, median(b.f - a.t) AS median_wait_seconds
FROM trips a ASOF LEFT JOIN pickups b ON a.service = b.service AND a.d = b.p AND a.t <= b.f
WHERE a.d IS NOT NULL GROUP BY 1, 2, 3
"""
