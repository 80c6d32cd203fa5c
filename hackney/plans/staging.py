"""Staging: clean, deduplicate, key and type the raw trip feeds.

Green and yellow trips lose rows without a vendor and keep one row per
vendor and raw pickup value.  For-hire trips lose rows without a
dispatching base and are not deduplicated.  Every staged trip gets a
``tripid`` (hex MD5 of the vendor or base text and the pickup in epoch
nanoseconds), times rounded to whole seconds, amounts as
``decimal(38,9)`` and, for taxis, a payment label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schemas
from hackney.functions import (
    fill_default,
    nanos_to_timestamp,
    payment_label,
    surrogate_key,
    timestamp_to_nanos,
    to_numeric,
)
from hackney.operators.dedup import first_per_key
from hackney.operators.layout import spread_in_order
from hackney.sources import tables

NANOS = 1_000_000_000


def _epoch_seconds(value: dt.date | dt.datetime) -> int:
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def raw_pickup_filter(service: str, start, end) -> Column:
    """Scan-level filter on the raw pickup column for pickups in [start, end).

    Staged pickups are rounded to whole seconds, so the raw range is
    widened by one second on each side; the exact test is applied to the
    staged column afterwards.  A plain range on the stored column reaches
    the Parquet reader as a pushed filter and skips row groups.
    """
    lo, hi = _epoch_seconds(start) - 1, _epoch_seconds(end) + 1
    if service == "yellow":
        c = F.col("tpep_pickup_datetime")
        return (c >= F.timestamp_seconds(F.lit(lo))) & (c < F.timestamp_seconds(F.lit(hi)))
    name = "lpep_pickup_datetime" if service == "green" else "pickup_datetime"
    c = F.col(name)
    return (c >= F.lit(lo * NANOS)) & (c < F.lit(hi * NANOS))


def _nanos(service: str, name: str) -> Column:
    if service == "yellow":
        return timestamp_to_nanos(name)
    return F.col(name)


def stage_taxi(raw: DataFrame, service: str) -> DataFrame:
    """Stage green or yellow trips (21 columns)."""
    pickup, dropoff = schemas.TIME_COLUMNS[service]
    # Rows are dealt out by pickup as they were read, and only then compared
    # and widened: tasks stay small and hold few months.
    kept = spread_in_order(raw, pickup).where(F.col("VendorID").isNotNull())
    one = first_per_key(kept, ["VendorID", pickup])
    if service == "green":
        trip_type = F.col("trip_type").cast("bigint")
        ehail_fee = to_numeric("ehail_fee")
    else:
        trip_type = F.lit(1).cast("bigint")
        ehail_fee = F.lit(0).cast(schemas.NUMERIC_SQL)
    payment = fill_default(F.col("payment_type").cast("bigint"), 0)
    return one.select(
        surrogate_key(F.col("VendorID"), _nanos(service, pickup)).alias("tripid"),
        F.col("VendorID").cast("bigint").alias("vendorid"),
        F.col("RatecodeID").cast("bigint").alias("ratecodeid"),
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_locationid"),
        nanos_to_timestamp(_nanos(service, pickup)).alias("pickup_datetime"),
        nanos_to_timestamp(_nanos(service, dropoff)).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        to_numeric("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        to_numeric("fare_amount").alias("fare_amount"),
        to_numeric("extra").alias("extra"),
        to_numeric("mta_tax").alias("mta_tax"),
        to_numeric("tip_amount").alias("tip_amount"),
        to_numeric("tolls_amount").alias("tolls_amount"),
        ehail_fee.alias("ehail_fee"),
        to_numeric("improvement_surcharge").alias("improvement_surcharge"),
        to_numeric("total_amount").alias("total_amount"),
        payment.alias("payment_type"),
        payment_label(payment).alias("payment_type_description"),
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Stage for-hire trips (8 columns); repeated trips are all kept."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        surrogate_key(F.col("dispatching_base_num"), F.col("pickup_datetime")).alias("tripid"),
        F.col("PUlocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_locationid"),
        nanos_to_timestamp("pickup_datetime").alias("pickup_datetime"),
        nanos_to_timestamp("dropOff_datetime").alias("dropoff_datetime"),
        F.col("dispatching_base_num"),
        F.col("Affiliated_base_number").alias("affiliated_base_num"),
        fill_default(F.col("SR_Flag").cast("bigint"), 0).alias("sr_flag"),
    )


def _raw(spark: SparkSession, root: str, service: str, period=None) -> DataFrame:
    reader = {"green": tables.read_green, "yellow": tables.read_yellow,
              "fhv": tables.read_fhv}[service]
    raw = reader(spark, root)
    if period is not None:
        raw = raw.where(raw_pickup_filter(service, *period))
    return raw


def staged_green(spark: SparkSession, root: str, period=None) -> DataFrame:
    return stage_taxi(_raw(spark, root, "green", period), "green")


def staged_yellow(spark: SparkSession, root: str, period=None) -> DataFrame:
    return stage_taxi(_raw(spark, root, "yellow", period), "yellow")


def staged_fhv(spark: SparkSession, root: str, period=None,
               by_pickup: bool = False) -> DataFrame:
    """Staged for-hire trips; with ``by_pickup``, each task holds those of one span of time."""
    raw = _raw(spark, root, "fhv", period)
    return stage_fhv(spread_in_order(raw, "pickup_datetime") if by_pickup else raw)


def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips: one row per vendor and pickup, typed and labelled."""
    return staged_green(spark, root)


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips: as green, with trip type 1 and e-hail fee 0."""
    return staged_yellow(spark, root)


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips: keyed and typed, repeats kept."""
    return staged_fhv(spark, root)


def staging_trial_run(spark: SparkSession, root: str, service: str = "green",
                      n: int | None = 100) -> DataFrame:
    """A staging result capped at ``n`` rows for a quick trial build.

    ``n=None`` turns the cap off.  The cap is a plain limit on the
    staged rows, so each output row is a distinct staged row.
    """
    staged = {"green": staged_green, "yellow": staged_yellow,
              "fhv": staged_fhv}[service](spark, root)
    return staged if n is None else staged.limit(n)
