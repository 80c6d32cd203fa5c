"""Marts over the modelled trip tables.

Each mart is a grouped aggregate over ``fact_trips`` (green and yellow)
and/or ``dim_fhv_trips`` (for-hire).  Filters on the pickup period are
also applied to the raw scans, so only the needed row groups are read.
Aggregates run partial-then-final, so hot zones and bases are combined
map-side before any shuffle; percentiles pre-aggregate values per group
(see ``hackney.operators.percentiles``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions import (
    calendar_month,
    calendar_quarter,
    calendar_year,
    elapsed_seconds,
    growth_rate,
    nanos_to_timestamp,
    timestamp_to_nanos,
)
from hackney.operators.joins import bounded_broadcast, join_prior_year
from hackney.operators.percentiles import (
    approx_percentiles,
    exact_percentiles,
    value_counts,
    weighted_non_null,
    weighted_percentiles,
    weighted_rows,
)
from hackney.operators.quality import check_not_null
from hackney.plans import staging
from hackney.plans.models import fact_table, fhv_table
from hackney.sources import tables
from hackney.sources.sinks import materialize_table


class DataTestError(RuntimeError):
    """A data test of error severity failed."""


def utc(value: dt.date) -> Column:
    """Timestamp literal for midnight UTC of ``value``."""
    epoch = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(epoch.timestamp())))


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_period(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= utc(start)) & (c < utc(end))


def pickup_month_keys() -> list[Column]:
    """UTC pickup year and month; stored as partition columns of the trip tables."""
    return [F.col("pickup_year"), F.col("pickup_month")]


def calendar_month_keys(ts: str = "pickup_datetime") -> list[Column]:
    """UTC pickup year and month computed from a timestamp column."""
    return [calendar_year(ts).alias("pickup_year"), calendar_month(ts).alias("pickup_month")]


def trip_duration() -> Column:
    return elapsed_seconds("pickup_datetime", "dropoff_datetime")


# --- quarterly revenue -------------------------------------------------

def quarterly_revenue_of(fact: DataFrame, year: int) -> DataFrame:
    """Revenue per service and quarter of ``year`` next to ``year - 1``."""
    per_quarter = fact.groupBy(
        "service_type",
        calendar_year("pickup_datetime").alias("revenue_year"),
        calendar_quarter("pickup_datetime").alias("revenue_quarter"),
    ).agg(F.sum("total_amount").alias("revenue_quarterly_total_amount"))
    with_prev = join_prior_year(
        per_quarter.where(F.col("revenue_year").isin(year - 1, year)),
        ["service_type", "revenue_quarter"], "revenue_year",
        "revenue_quarterly_total_amount", "prev_revenue_quarterly_total_amount")
    joined = with_prev.where(F.col("revenue_year") == year)
    # Narrow both sums before dividing so the quotient keeps 14 decimals.
    ratio = growth_rate(F.col("revenue_quarterly_total_amount").cast("decimal(24,9)"),
                        F.col("prev_revenue_quarterly_total_amount").cast("decimal(24,9)"))
    return joined.select(
        "service_type", "revenue_year", "revenue_quarter",
        "revenue_quarterly_total_amount", "prev_revenue_quarterly_total_amount",
        F.round(ratio, 9).cast("decimal(38,9)").alias("revenue_quarterly_yoy"),
    )


def quarterly_revenue_growth(spark: SparkSession, root: str, year: int = 2020,
                             table: str = "fct_taxi_trips_quarterly_revenue") -> DataFrame:
    """Quarterly taxi revenue of ``year`` with the prior year and growth.

    The result is materialized; a NULL revenue fails the run (error
    severity data test).
    """
    fact = fact_table(spark, root).where(F.col("pickup_year").isin(year - 1, year))
    out = materialize_table(quarterly_revenue_of(fact, year), table)
    failures = check_not_null(out, "revenue_quarterly_total_amount").count()
    if failures:
        raise DataTestError(
            f"{table}.revenue_quarterly_total_amount has {failures} NULL rows")
    return out


# --- fare percentiles --------------------------------------------------

def monthly_fare_percentiles(spark: SparkSession, root: str, year: int = 2020,
                             month: int = 4,
                             payments: Sequence[str] = ("Cash", "Credit Card"),
                             table: str = "fct_taxi_trips_monthly_fare_p95") -> DataFrame:
    """p97, p95 and p90 of fares per service for one month.

    Payment labels compare case-sensitively; the default list names
    ``Credit Card`` while the label is ``Credit card``, so only cash
    trips count unless the caller passes the exact label.
    """
    fact = (fact_table(spark, root)
            .where((F.col("pickup_year") == year) & (F.col("pickup_month") == month)
                   & (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                   & F.col("payment_type_description").isin(list(payments))))
    out = exact_percentiles(fact, ["service_type"], "fare_amount", [0.97, 0.95, 0.90],
                            ["fare_amout_p97", "fare_amout_p95", "fare_amout_p90"])
    return materialize_table(out, table)


def _paid_fares(spark, root, payments):
    return fact_table(spark, root).where(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin(list(payments)))


FARE_PS = [0.5, 0.9, 0.95, 0.97]
FARE_NAMES = ["fare_p50", "fare_p90", "fare_p95", "fare_p97"]


def fare_percentiles_all_months(spark: SparkSession, root: str,
                                payments: Sequence[str] = ("Cash", "Credit card")) -> DataFrame:
    """Exact fare percentiles per service and pickup month, all history."""
    fact = _paid_fares(spark, root, payments).select(
        "service_type", *pickup_month_keys(), "fare_amount")
    return exact_percentiles(fact, ["service_type", "pickup_year", "pickup_month"],
                             "fare_amount", FARE_PS, FARE_NAMES, count_name="trips")


def approx_fare_percentiles(spark: SparkSession, root: str,
                            payments: Sequence[str] = ("Cash", "Credit card"),
                            accuracy: int = 1000) -> DataFrame:
    """Fare percentiles per service and month in bounded memory.

    Each value is a fare of the group whose rank is within
    ``n / accuracy`` of ``ceil(p n)``.
    """
    fact = _paid_fares(spark, root, payments).select(
        "service_type", *pickup_month_keys(), "fare_amount")
    return approx_percentiles(fact, ["service_type", "pickup_year", "pickup_month"],
                              "fare_amount", FARE_PS, FARE_NAMES, accuracy,
                              count_name="trips")


# --- for-hire travel time ----------------------------------------------

def fhv_zone_travel_time_p90(
        spark: SparkSession, root: str, year: int = 2019, month: int = 11,
        pickup_zones: Sequence[str] = ("Harbor Field Airport", "Mercer Flats", "Tamsin East"),
        table: str = "fct_fhv_monthly_zone_traveltime_p90") -> DataFrame:
    """p90 travel time per month and location pair for pickups in named zones.

    ``trip_duration`` is the shortest duration of the group, standing in
    for one trip of it.
    """
    trips = (fhv_table(spark, root)
             .where((F.col("pickup_year") == year) & (F.col("pickup_month") == month)
                    & F.col("pickup_zone").isin(list(pickup_zones))))
    keys = ["pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid",
            "pickup_zone", "dropoff_zone"]
    out = (value_counts(trips, keys, trip_duration())
           .groupBy(*keys)
           .agg(F.min("_v").alias("trip_duration"),
                weighted_percentiles([0.9])[0].alias("trip_duration_p90"))
           .select("pickup_year", "pickup_month", "pickup_zone", "dropoff_zone",
                   F.col("trip_duration").cast("bigint").alias("trip_duration"),
                   "trip_duration_p90"))
    return materialize_table(out, table)


ROUTE_KEYS = ["pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid"]


def route_travel_time_all_months(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and p90 travel time per month and location pair."""
    counted = value_counts(fhv_table(spark, root), ROUTE_KEYS, trip_duration())
    out = counted.groupBy(*ROUTE_KEYS).agg(
        weighted_rows().alias("trips"),
        weighted_non_null().alias("timed_trips"),
        weighted_percentiles([0.5, 0.9]).alias("_p"))
    return out.select(*ROUTE_KEYS, "trips", "timed_trips",
                      F.col("_p")[0].alias("duration_p50"),
                      F.col("_p")[1].alias("duration_p90"))


def approx_route_travel_time_p90(spark: SparkSession, root: str,
                                 accuracy: int = 1000) -> DataFrame:
    """Approximate p90 travel time per month and location pair."""
    d = trip_duration()
    out = fhv_table(spark, root).groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(d).alias("timed_trips"),
        F.percentile_approx(d.cast("double"), 0.9, accuracy).alias("duration_p90"))
    return out


def trip_duration_percentiles_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50, p90 and p99 duration per service and pickup month."""
    keys = ["service_type", "pickup_year", "pickup_month"]
    fact = fact_table(spark, root).select("service_type", *pickup_month_keys(),
                                          trip_duration().alias("d"))
    fhv = fhv_table(spark, root).select(F.lit("FHV").alias("service_type"),
                                        "pickup_year", "pickup_month",
                                        trip_duration().alias("d"))
    return exact_percentiles(fact.unionByName(fhv), keys, "d", [0.5, 0.9, 0.99],
                             ["p50", "p90", "p99"], count_name="trips")


# --- trips, revenue and shares -----------------------------------------

def monthly_trips_of(spark: SparkSession, root: str) -> DataFrame:
    keys = ["service_type", "pickup_year", "pickup_month"]
    taxi = (fact_table(spark, root)
            .select("service_type", *pickup_month_keys(), "total_amount")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"))
            .withColumn("shared_rides", F.lit(None).cast("bigint")))
    fhv = (fhv_table(spark, root)
           .groupBy(F.lit("FHV").alias("service_type"), "pickup_year", "pickup_month")
           .agg(F.count(F.lit(1)).alias("trips"),
                F.lit(None).cast("decimal(38,9)").alias("revenue"),
                F.count_if(F.col("sr_flag") == 1).alias("shared_rides")))
    return taxi.unionByName(fhv)


def monthly_trips_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per service and pickup month from the models."""
    return monthly_trips_of(spark, root)


def yoy_monthly_trip_growth(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service and month next to the same month a year earlier."""
    cur = monthly_trips_of(spark, root).select(
        "service_type", "pickup_year", "pickup_month", "trips")
    return (join_prior_year(cur, ["service_type", "pickup_month"], "pickup_year", "trips",
                            "prev_year_trips")
            .select("service_type", "pickup_year", "pickup_month", "trips",
                    "prev_year_trips",
                    (F.col("trips") / F.col("prev_year_trips") - 1).alias("growth")))


def borough_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Taxi trips, revenue and tips per pickup borough, service and month."""
    return (fact_table(spark, root)
            .groupBy("pickup_borough", "service_type", *pickup_month_keys())
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.sum("tip_amount").alias("tips")))


def daily_revenue_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Daily taxi trips, revenue, tips and cash trips per service."""
    return (fact_table(spark, root)
            .groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("revenue"),
                 F.sum("tip_amount").alias("tips"),
                 F.count_if(F.col("payment_type") == 2).alias("cash_trips")))


def od_matrix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly origin-destination trip counts, taxi and for-hire side by side."""
    keys = ["pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid"]
    taxi = (fact_table(spark, root)
            .groupBy(*pickup_month_keys(), "pickup_locationid", "dropoff_locationid")
            .agg(F.count(F.lit(1)).alias("taxi_trips"))
            .withColumn("fhv_trips", F.lit(0).cast("bigint")))
    fhv = (fhv_table(spark, root).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("fhv_trips"))
           .withColumn("taxi_trips", F.lit(0).cast("bigint")))
    return (taxi.unionByName(fhv).groupBy(*keys)
            .agg(F.sum("taxi_trips").alias("taxi_trips"),
                 F.sum("fhv_trips").alias("fhv_trips")))


def tip_share_by_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """Tips as a fraction of fares for card trips, per pickup zone."""
    card = fact_table(spark, root).where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    out = card.groupBy("pickup_locationid", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").alias("tips"),
        F.sum("fare_amount").alias("fares"))
    return out.withColumn(
        "tip_rate", F.col("tips").cast("double") / F.col("fares").cast("double"))


def payment_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Share of each payment label per service and pickup month."""
    keys = ["service_type", "pickup_year", "pickup_month"]
    counts = (fact_table(spark, root)
              .groupBy("service_type", *pickup_month_keys(), "payment_type_description")
              .agg(F.count(F.lit(1)).alias("trips")))
    total = F.sum("trips").over(Window.partitionBy(*keys))
    return counts.withColumn("share", F.col("trips") / total)


def zone_pickup_rank_by_borough(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The busiest pickup zones of each borough and month, ties kept."""
    counts = (fact_table(spark, root)
              .groupBy("pickup_borough", *pickup_month_keys(), "pickup_locationid",
                       "pickup_zone")
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("pickup_borough", "pickup_year", "pickup_month") \
        .orderBy(F.col("trips").desc())
    return (counts.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top))


def airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips from and to airport zones per service."""
    airports = bounded_broadcast(
        tables.read_zones(spark, root)
        .where(F.col("service_zone") == "Airports")
        .select(F.col("locationid").alias("_airport")).distinct())
    trips = (fact_table(spark, root)
             .select("service_type", "pickup_year", "pickup_month", "pickup_locationid",
                     "dropoff_locationid")
             .unionByName(fhv_table(spark, root).select(
                 F.lit("FHV").alias("service_type"), "pickup_year", "pickup_month",
                 "pickup_locationid", "dropoff_locationid")))
    pu = airports.select(F.col("_airport").alias("_pu_air"))
    do = airports.select(F.col("_airport").alias("_do_air"))
    flagged = (trips.join(pu, F.col("pickup_locationid") == F.col("_pu_air"), "left")
                    .join(do, F.col("dropoff_locationid") == F.col("_do_air"), "left")
                    .where(F.col("_pu_air").isNotNull() | F.col("_do_air").isNotNull()))
    return flagged.groupBy("service_type", *pickup_month_keys()).agg(
        F.count_if(F.col("_pu_air").isNotNull()).alias("airport_pickups"),
        F.count_if(F.col("_do_air").isNotNull()).alias("airport_dropoffs"))


def trip_speed_outliers(spark: SparkSession, root: str, max_mph: float = 100) -> DataFrame:
    """Timed taxi trips per service and month, and those faster than ``max_mph``."""
    secs = trip_duration()
    timed = F.col("dropoff_datetime") > F.col("pickup_datetime")
    # distance / (secs / 3600) > S  <=>  distance * 3600 > S * secs, for secs > 0
    fast = timed & (F.col("trip_distance") * F.lit(3600) > F.lit(max_mph) * secs)
    return (fact_table(spark, root)
            .groupBy("service_type", *pickup_month_keys())
            .agg(F.count_if(timed).alias("timed"),
                 F.count_if(fast).alias("too_fast"),
                 F.count_if(F.col("dropoff_datetime") == F.col("pickup_datetime"))
                 .alias("zero_time")))


def approx_distinct_routes_monthly(spark: SparkSession, root: str,
                                   lg_config_k: int = 14) -> DataFrame:
    """Trips and an HLL estimate of distinct location pairs per service and month.

    Each group keeps one mergeable HLL sketch of ``2^lg_config_k``
    buckets (relative error about 0.8% at the default); small groups are
    counted exactly by the sketch's list mode.
    """
    pair = F.concat_ws(":", F.col("pickup_locationid").cast("string"),
                       F.col("dropoff_locationid").cast("string"))
    taxi = fact_table(spark, root).select("service_type", *pickup_month_keys(),
                                          "pickup_locationid", "dropoff_locationid")
    fhv = fhv_table(spark, root).select(F.lit("FHV").alias("service_type"),
                                        "pickup_year", "pickup_month",
                                        "pickup_locationid", "dropoff_locationid")
    return (taxi.unionByName(fhv)
            .groupBy("service_type", "pickup_year", "pickup_month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_config_k)).alias("routes")))


def borough_flow_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Trips between pickup and dropoff boroughs per service and pickup month."""
    taxi = fact_table(spark, root).select(
        "service_type", *pickup_month_keys(), "pickup_borough", "dropoff_borough")
    fhv = fhv_table(spark, root).select(
        F.lit("FHV").alias("service_type"), *pickup_month_keys(), "pickup_borough",
        "dropoff_borough")
    return (taxi.unionByName(fhv)
            .groupBy("service_type", "pickup_year", "pickup_month", "pickup_borough",
                     "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("trips")))


# --- staged-feed marts -------------------------------------------------

def vendor_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's share of a taxi service's staged trips per month.

    Staging keeps one row per (vendor, raw pickup), so the staged trips of
    a vendor and month are the distinct keys: only those two columns are
    read and no survivor has to be chosen.
    """
    keys = []
    for service, raw, pickup in (
            ("Green", tables.read_green(spark, root), nanos_to_timestamp("lpep_pickup_datetime")),
            ("Yellow", tables.read_yellow(spark, root),
             nanos_to_timestamp(timestamp_to_nanos("tpep_pickup_datetime")))):
        distinct = (raw.where(F.col("VendorID").isNotNull())
                    .select("VendorID", raw.columns[1]).distinct())
        keys.append(distinct.select(
            F.lit(service).alias("service"), F.col("VendorID").cast("bigint").alias("vendorid"),
            pickup.alias("pickup_datetime")))
    staged = keys[0].unionByName(keys[1])
    counts = (staged.groupBy("service", "vendorid", *calendar_month_keys())
              .agg(F.count(F.lit(1)).alias("trips")))
    total = F.sum("trips").over(Window.partitionBy("service", "pickup_year", "pickup_month"))
    return counts.withColumn("share", F.col("trips") / total)


def shared_ride_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Share of for-hire trips flagged as shared rides per pickup month."""
    return (staging.staged_fhv(spark, root)
            .groupBy(*calendar_month_keys())
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("sr_flag") == 1).alias("shared_rides"))
            .withColumn("shared_share", F.col("shared_rides") / F.col("trips")))


def fhv_base_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Trips, shared rides and zone coverage per dispatching base and month."""
    return (staging.staged_fhv(spark, root)
            .groupBy("dispatching_base_num", *calendar_month_keys())
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("sr_flag") == 1).alias("shared_rides"),
                 F.count_distinct("pickup_locationid").alias("pickup_zones"),
                 F.count_if(F.col("pickup_locationid").isNull()).alias("no_pickup_zone"),
                 F.count_if(F.col("affiliated_base_num").isNotNull()
                            & (F.col("affiliated_base_num") != F.col("dispatching_base_num")))
                 .alias("affiliated_elsewhere")))
