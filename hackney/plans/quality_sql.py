"""Reference SQL (DuckDB dialect) for the checks in ``hackney.plans.quality``."""

from __future__ import annotations

from hackney.plans.marts_sql import QUARTERLY_REVENUE_CTES, continue_with
from hackney.plans.staging_sql import with_models

_REL = {"stage_green_trips": "stg_green", "stage_yellow_trips": "stg_yellow",
        "stage_fhv_trips": "stg_fhv", "build_dim_fhv_trips": "dim_fhv_trips"}


def _test(model: str, column: str, test: str, severity: str) -> str:
    rel = _REL.get(model, "qrev")
    if test == "unique":
        failures = (f"(SELECT count(*) FROM (SELECT {column} FROM {rel} WHERE {column} IS NOT NULL "
                    f"GROUP BY {column} HAVING count(*) > 1) u)")
    elif test == "not_null":
        failures = f"(SELECT count(*) FROM {rel} WHERE {column} IS NULL)"
    elif test == "relationships":
        failures = (f"(SELECT count(*) FROM {rel} WHERE {column} IS NOT NULL AND {column} NOT IN "
                    f"(SELECT locationid FROM taxi_zones))")
    else:
        failures = (f"(SELECT count(DISTINCT {column}) FROM {rel} WHERE {column} IS NOT NULL "
                    f"AND {column} NOT IN (1, 2, 3, 4, 5, 6))")
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, "
            f"'{severity}' AS severity, CAST({failures} AS BIGINT) AS failures")


def _report() -> str:
    from hackney.plans.quality import DECLARED_TESTS

    rows = "\nUNION ALL\n".join(_test(*t) for t in DECLARED_TESTS)
    body = (QUARTERLY_REVENUE_CTES
            + "\nSELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM (\n"
            + rows + ") r")
    return continue_with(with_models(body, "fact_trips", "stg_fhv", "dim_fhv_trips"))


DATA_QUALITY_REPORT_SQL = _report()

CHECK_UNIQUE_TRIPID_SQL = with_models("""
SELECT tripid, count(*) AS n FROM stg_fhv WHERE tripid IS NOT NULL
GROUP BY tripid HAVING count(*) > 1""", "stg_fhv")

CHECK_ZONE_RELATIONSHIPS_SQL = continue_with(with_models("""
, rels AS (
  SELECT 'green' AS model, pickup_locationid AS pu, dropoff_locationid AS dro FROM stg_green
  UNION ALL SELECT 'yellow', pickup_locationid, dropoff_locationid FROM stg_yellow
  UNION ALL SELECT 'fhv', pickup_locationid, dropoff_locationid FROM stg_fhv)
SELECT model, 'pickup_locationid' AS column_name, pu AS locationid, count(*) AS rows
FROM rels WHERE pu IS NOT NULL AND pu NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY 1, 2, 3
UNION ALL
SELECT model, 'dropoff_locationid', dro, count(*)
FROM rels WHERE dro IS NOT NULL AND dro NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY 1, 2, 3""", "stg_green", "stg_yellow", "stg_fhv"))

CHECK_ACCEPTED_PAYMENT_TYPES_SQL = with_models("""
SELECT model, payment_type, count(*) AS rows FROM (
  SELECT 'green' AS model, payment_type FROM stg_green
  UNION ALL SELECT 'yellow', payment_type FROM stg_yellow) t
WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY 1, 2""", "stg_green", "stg_yellow")

INVALID_TRIP_RECORDS_SQL = """
WITH z AS (SELECT DISTINCT locationid FROM taxi_zones),
t AS (
  SELECT 'Green' AS service, lpep_pickup_datetime AS pu_t, lpep_dropoff_datetime AS do_t,
         trip_distance, total_amount, PULocationID AS pu, DOLocationID AS dro FROM green_trips
  UNION ALL
  SELECT 'Yellow', epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime),
         trip_distance, total_amount, PULocationID, DOLocationID FROM yellow_trips
  UNION ALL
  SELECT 'FHV', pickup_datetime, dropOff_datetime, NULL, NULL, PUlocationID, DOlocationID
  FROM fhv_trips),
r AS (
  SELECT service, 'no_dropoff' AS rule FROM t WHERE do_t IS NULL
  UNION ALL SELECT service, 'dropoff_before_pickup' FROM t WHERE do_t < pu_t
  UNION ALL SELECT service, 'negative_distance' FROM t WHERE trip_distance < 0
  UNION ALL SELECT service, 'negative_total' FROM t WHERE total_amount < 0
  UNION ALL SELECT service, 'unknown_pickup_zone' FROM t
            WHERE pu IS NULL OR pu NOT IN (SELECT locationid FROM z)
  UNION ALL SELECT service, 'unknown_dropoff_zone' FROM t
            WHERE dro IS NULL OR dro NOT IN (SELECT locationid FROM z))
SELECT service, rule, count(*) AS rows FROM r GROUP BY 1, 2"""


def _dup(service: str, table: str, keys: str) -> str:
    return f"""SELECT '{service}' AS service, count(*) AS groups,
  count(*) FILTER (WHERE variants > 1) AS conflicting_groups,
  CAST(coalesce(sum(rows - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT {keys}, sum(n) AS rows, count(*) AS variants
      FROM (SELECT *, count(*) AS n FROM {table} WHERE {keys.split(',')[0]} IS NOT NULL
            GROUP BY ALL) v
      GROUP BY {keys}) k
WHERE rows > 1"""


DUPLICATE_TRIP_GROUPS_SQL = "\nUNION ALL\n".join([
    _dup("Green", "green_trips", "VendorID, lpep_pickup_datetime"),
    _dup("Yellow", "yellow_trips", "VendorID, tpep_pickup_datetime"),
    _dup("FHV", "fhv_trips", "dispatching_base_num, pickup_datetime"),
])

FHV_BASE_TEXT_VARIANTS_SQL = r"""
SELECT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS canonical_base,
       count(DISTINCT dispatching_base_num) AS variants, count(*) AS rows
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT dispatching_base_num) >= 2"""

TRIPID_ACROSS_SERVICES_SQL = with_models("""
SELECT tripid, count(*) FILTER (WHERE service_type = 'Green') AS green_rows,
       count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_rows
FROM fact_trips GROUP BY tripid
HAVING count(*) FILTER (WHERE service_type = 'Green') > 0
   AND count(*) FILTER (WHERE service_type = 'Yellow') > 0""", "fact_trips")

FACT_BUILD_RECONCILIATION_SQL = continue_with(with_models("""
, raw AS (
  SELECT 'Green' AS service_type, count(*) AS raw_rows,
         count(*) FILTER (WHERE VendorID IS NULL) AS null_key_rows,
         (SELECT count(*) FROM (SELECT DISTINCT VendorID, lpep_pickup_datetime FROM green_trips
                                WHERE VendorID IS NOT NULL) d) AS staged_rows
  FROM green_trips
  UNION ALL
  SELECT 'Yellow', count(*), count(*) FILTER (WHERE VendorID IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime FROM yellow_trips
                                WHERE VendorID IS NOT NULL) d)
  FROM yellow_trips
  UNION ALL
  SELECT 'FHV', count(*), count(*) FILTER (WHERE dispatching_base_num IS NULL),
         count(*) FILTER (WHERE dispatching_base_num IS NOT NULL)
  FROM fhv_trips),
kept AS (
  SELECT service_type, count(*) AS output_rows FROM fact_trips GROUP BY 1
  UNION ALL SELECT 'FHV', count(*) FROM dim_fhv_trips)
SELECT r.service_type, r.raw_rows, r.null_key_rows,
       r.raw_rows - r.null_key_rows - r.staged_rows AS duplicate_rows_removed,
       r.staged_rows - coalesce(k.output_rows, 0) AS unknown_zone_rows,
       coalesce(k.output_rows, 0) AS output_rows
FROM raw r LEFT JOIN kept k USING (service_type)""", "fact_trips", "dim_fhv_trips"))
