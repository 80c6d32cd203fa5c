"""Reference SQL (DuckDB dialect) for staging and the modelled tables.

These statements restate, over the raw tables registered as views under
their own names, what the Spark jobs compute.  They share the staging
rules of ``hackney.plans.staging``: the surviving duplicate is the first
row when ordered by all non-key columns ascending with NULLs last.
"""

from __future__ import annotations


def nanos_to_ts(c: str) -> str:
    """Epoch nanoseconds to a whole-second timestamp, halves away from zero."""
    return (f"make_timestamp(1000000 * (CASE WHEN {c} >= 0 THEN ({c} + 500000000) // 1000000000 "
            f"ELSE -((500000000 - {c}) // 1000000000) END))")


def nanos_to_instant(c: str) -> str:
    """Epoch nanoseconds to a microsecond timestamp (floor)."""
    return f"make_timestamp({c} // 1000)"


def _order(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


GREEN_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]
YELLOW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

PAYMENT_LABEL = """CASE {c} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
 WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"""

_D = "CAST({c} AS DECIMAL(38,9))"


def _staged(source: str, pickup_ns: str, dropoff_ns: str, pickup_key: str,
            order_cols: list[str], trip_type: str, ehail: str) -> str:
    def d(c: str) -> str:
        return _D.format(c=c)

    return f"""SELECT
  md5(CAST(VendorID AS VARCHAR) || '-' || CAST({pickup_ns} AS VARCHAR)) AS tripid,
  CAST(VendorID AS BIGINT) AS vendorid,
  CAST(RatecodeID AS BIGINT) AS ratecodeid,
  CAST(PULocationID AS BIGINT) AS pickup_locationid,
  CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
  {nanos_to_ts(pickup_ns)} AS pickup_datetime,
  {nanos_to_ts(dropoff_ns)} AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS BIGINT) AS passenger_count,
  {d('trip_distance')} AS trip_distance,
  {trip_type} AS trip_type,
  {d('fare_amount')} AS fare_amount, {d('extra')} AS extra, {d('mta_tax')} AS mta_tax,
  {d('tip_amount')} AS tip_amount, {d('tolls_amount')} AS tolls_amount,
  {ehail} AS ehail_fee,
  {d('improvement_surcharge')} AS improvement_surcharge, {d('total_amount')} AS total_amount,
  CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
  {PAYMENT_LABEL.format(c='coalesce(payment_type, 0)')} AS payment_type_description
FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup_key}
                               ORDER BY {_order(order_cols)}) AS _rn
  FROM {source} WHERE VendorID IS NOT NULL) s
WHERE _rn = 1"""


STAGED_GREEN = _staged(
    "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", "lpep_pickup_datetime",
    [c for c in GREEN_COLUMNS if c not in ("VendorID", "lpep_pickup_datetime")],
    "CAST(trip_type AS BIGINT)", _D.format(c="ehail_fee"))

STAGED_YELLOW = _staged(
    "yellow_trips", "(epoch_us(tpep_pickup_datetime) * 1000)",
    "(epoch_us(tpep_dropoff_datetime) * 1000)", "tpep_pickup_datetime",
    [c for c in YELLOW_COLUMNS if c not in ("VendorID", "tpep_pickup_datetime")],
    "CAST(1 AS BIGINT)", "CAST(0 AS DECIMAL(38,9))")

STAGED_FHV = f"""SELECT
  md5(dispatching_base_num || '-' || coalesce(CAST(pickup_datetime AS VARCHAR),
      '_dbt_utils_surrogate_key_null_')) AS tripid,
  CAST(PUlocationID AS BIGINT) AS pickup_locationid,
  CAST(DOlocationID AS BIGINT) AS dropoff_locationid,
  {nanos_to_ts('pickup_datetime')} AS pickup_datetime,
  {nanos_to_ts('dropOff_datetime')} AS dropoff_datetime,
  dispatching_base_num,
  Affiliated_base_number AS affiliated_base_num,
  CAST(coalesce(SR_Flag, 0) AS BIGINT) AS sr_flag
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL"""

DIM_ZONES = """SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone FROM taxi_zones"""

FACT_TRIPS = """SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount, t.payment_type,
  t.payment_type_description
FROM (SELECT *, 'Green' AS service_type FROM stg_green
      UNION ALL SELECT *, 'Yellow' AS service_type FROM stg_yellow) t
JOIN (SELECT * FROM dim_zones WHERE borough IS DISTINCT FROM 'Unknown') pz
  ON t.pickup_locationid = pz.locationid
JOIN (SELECT * FROM dim_zones WHERE borough IS DISTINCT FROM 'Unknown') dz
  ON t.dropoff_locationid = dz.locationid"""

DIM_FHV_TRIPS = """SELECT t.tripid, t.dispatching_base_num, t.affiliated_base_num,
  t.pickup_datetime, t.dropoff_datetime,
  CAST(year(t.pickup_datetime) AS BIGINT) AS pickup_year,
  CAST(month(t.pickup_datetime) AS BIGINT) AS pickup_month,
  CAST(year(t.dropoff_datetime) AS BIGINT) AS dropoff_year,
  CAST(month(t.dropoff_datetime) AS BIGINT) AS dropoff_month,
  t.sr_flag, t.pickup_locationid, t.dropoff_locationid,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM stg_fhv t
JOIN (SELECT * FROM dim_zones WHERE borough IS DISTINCT FROM 'Unknown') pz
  ON t.pickup_locationid = pz.locationid
JOIN (SELECT * FROM dim_zones WHERE borough IS DISTINCT FROM 'Unknown') dz
  ON t.dropoff_locationid = dz.locationid"""

# Common table expressions the model queries build on, in dependency order.
CTES = {
    "stg_green": STAGED_GREEN,
    "stg_yellow": STAGED_YELLOW,
    "stg_fhv": STAGED_FHV,
    "dim_zones": DIM_ZONES,
    "fact_trips": FACT_TRIPS,
    "dim_fhv_trips": DIM_FHV_TRIPS,
}


def with_models(body: str, *needed: str) -> str:
    """Prefix ``body`` with the model CTEs it needs (and their inputs)."""
    deps = {"fact_trips": ["stg_green", "stg_yellow", "dim_zones"],
            "dim_fhv_trips": ["stg_fhv", "dim_zones"]}
    names: list[str] = []
    for n in needed:
        for d in deps.get(n, []) + [n]:
            if d not in names:
                names.append(d)
    order = [n for n in CTES if n in names]
    ctes = ",\n".join(f"{n} AS (\n{CTES[n]}\n)" for n in order)
    return f"WITH {ctes}\n{body}"


STAGE_GREEN_TRIPS_SQL = with_models("SELECT * FROM stg_green", "stg_green")
STAGE_YELLOW_TRIPS_SQL = with_models("SELECT * FROM stg_yellow", "stg_yellow")
STAGE_FHV_TRIPS_SQL = with_models("SELECT * FROM stg_fhv", "stg_fhv")
ZONE_DIMENSION_SQL = with_models("SELECT * FROM dim_zones", "dim_zones")
BUILD_FACT_TRIPS_SQL = with_models("SELECT * FROM fact_trips", "fact_trips")
BUILD_DIM_FHV_TRIPS_SQL = with_models("SELECT * FROM dim_fhv_trips", "dim_fhv_trips")
LOAD_ZONE_LOOKUP_SQL = """SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone,
  service_zone FROM taxi_zones"""
