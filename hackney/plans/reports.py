"""Reports over the raw trip feeds.

These answer questions directly on raw rows (green trips, the
deduplicated yellow trips, or all three feeds), before staging.  Raw
pickup instants keep their sub-second part; period filters are plain
ranges on the stored columns so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions import elapsed_hours, fill_default, payment_label
from hackney.config import output_root
from hackney.operators.joins import bounded_broadcast, join_zone_name
from hackney.operators.layout import spread_in_order
from hackney.operators.percentiles import (
    value_counts, weighted_non_null, weighted_percentiles, weighted_rows)
from hackney.operators.topk import top_k
from hackney.sources import tables
from hackney.sources.sinks import rewrite_parquet

NANOS = 1_000_000_000


def _epoch(day: dt.date | str) -> int:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def _next_day(day: dt.date | str) -> dt.date:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day + dt.timedelta(days=1)


def nanos_instant(c: str | Column) -> Column:
    """Epoch nanoseconds to a timestamp, keeping microseconds (floor)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.call_function("div", c - F.pmod(c, F.lit(1000)), F.lit(1000)))


def nanos_range(c: str, start, end) -> Column:
    """``start <= c < end`` on an epoch-nanosecond column (dates, UTC)."""
    return (F.col(c) >= F.lit(_epoch(start) * NANOS)) & (F.col(c) < F.lit(_epoch(end) * NANOS))


def time_range(c: str, start, end) -> Column:
    """``start <= c < end`` on a timestamp column (dates, UTC)."""
    return ((F.col(c) >= F.timestamp_seconds(F.lit(_epoch(start))))
            & (F.col(c) < F.timestamp_seconds(F.lit(_epoch(end)))))


def raw_pickups(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """All raw rows of the three feeds: service, pickup instant, pickup id."""
    green = tables.read_green(spark, root).select(
        F.lit("Green").alias("service"),
        nanos_instant("lpep_pickup_datetime").alias("pickup"),
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"))
    yellow = tables.read_yellow(spark, root).select(
        F.lit("Yellow").alias("service"),
        F.col("tpep_pickup_datetime").alias("pickup"),
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"))
    fhv = tables.read_fhv(spark, root).select(
        F.lit("FHV").alias("service"),
        nanos_instant("pickup_datetime").alias("pickup"),
        F.col("PUlocationID").cast("bigint").alias("pickup_locationid"))
    return green.unionByName(yellow).unionByName(fhv)


def raw_taxi(spark: SparkSession, root: str) -> DataFrame:
    """Raw green and yellow rows: service, pickup instant and payment columns."""
    green = tables.read_green(spark, root).select(
        F.lit("Green").alias("service"),
        nanos_instant("lpep_pickup_datetime").alias("pickup"),
        "payment_type", "congestion_surcharge")
    yellow = tables.read_yellow(spark, root).select(
        F.lit("Yellow").alias("service"),
        F.col("tpep_pickup_datetime").alias("pickup"),
        "payment_type", "congestion_surcharge")
    return green.unionByName(yellow)


def _month_keys(ts: str = "pickup") -> list[Column]:
    return [F.year(ts).cast("bigint").alias("pickup_year"),
            F.month(ts).cast("bigint").alias("pickup_month")]


# --- green trip questions ----------------------------------------------

def _band_names(edges: Sequence[float]) -> list[str]:
    def fmt(x):
        return str(int(x)) if float(x).is_integer() else str(x)
    names = [f"up_to_{fmt(edges[0])}"]
    names += [f"{fmt(a)}_to_{fmt(b)}" for a, b in zip(edges, edges[1:])]
    names.append(f"over_{fmt(edges[-1])}")
    return names


def green_distance_bands(spark: SparkSession, root: str, start: str = "2019-10-01",
                         end: str = "2019-11-01",
                         edges: Sequence[float] = (1, 3, 7, 10)) -> DataFrame:
    """Green trips of one period, both ends inside it, per distance band.

    One scan computes every band with a conditional count; the single
    row is then unpivoted, so empty bands report 0.
    """
    trips = tables.read_green(spark, root).where(
        nanos_range("lpep_pickup_datetime", start, end)
        & nanos_range("lpep_dropoff_datetime", start, end))
    d = F.col("trip_distance")
    names = _band_names(edges)
    conds = [d <= edges[0]]
    conds += [(d > a) & (d <= b) for a, b in zip(edges, edges[1:])]
    conds.append(d > edges[-1])
    counts = trips.agg(*[F.count_if(c).alias(n) for c, n in zip(conds, names)])
    return counts.unpivot([], names, "band", "trips")


def longest_trip_days(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k pickup days with the longest single green trip distance."""
    per_day = (tables.read_green(spark, root)
               .groupBy(F.to_date(nanos_instant("lpep_pickup_datetime")).alias("pickup_date"))
               .agg(F.max("trip_distance").alias("max_distance")))
    return top_k(per_day, [F.col("max_distance").desc_nulls_first(),
                           F.col("pickup_date").asc()], k)


def high_revenue_pickup_zones(spark: SparkSession, root: str, day: str = "2019-10-18",
                              threshold: float = 13000) -> DataFrame:
    """Pickup zone names whose green total amount on ``day`` exceeds ``threshold``.

    Groups are pickup ids (NULL ids form one group); ids sharing a name
    give repeated names.
    """
    trips = tables.read_green(spark, root).where(
        nanos_range("lpep_pickup_datetime", day, _next_day(day)))
    sums = (trips.groupBy("PULocationID")
            .agg(F.sum(F.col("total_amount").cast("decimal(38,9)")).alias("_total"))
            .where(F.col("_total") > F.lit(threshold)))
    return join_zone_name(sums, tables.read_zones(spark, root), "PULocationID",
                          "region").select("region")


def top_tip_dropoff_zones(spark: SparkSession, root: str,
                          pickup_zone: str = "Larkspur North",
                          start: str = "2019-10-01", end: str = "2019-11-01",
                          k: int = 3) -> DataFrame:
    """Dropoff zones with the largest single tip for pickups in one zone."""
    zones = tables.read_zones(spark, root)
    pickup_ids = bounded_broadcast(
        zones.where(F.col("zone") == pickup_zone).select(F.col("locationid").alias("_pu")))
    trips = (tables.read_green(spark, root)
             .where(nanos_range("lpep_pickup_datetime", start, end))
             .join(pickup_ids, F.col("PULocationID") == F.col("_pu"), "left_semi"))
    named = join_zone_name(trips, zones, "DOLocationID", "region")
    per_zone = named.groupBy("region").agg(F.max("tip_amount").alias("max_tip"))
    return top_k(per_zone, [F.col("max_tip").desc_nulls_first(),
                            F.col("region").asc_nulls_first()], k)


# --- yellow trips after deduplication ------------------------------------

YELLOW_IDENTITY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                   "PULocationID", "DOLocationID"]


def dedup_yellow(raw: DataFrame) -> DataFrame:
    """One yellow row per distinct trip identity, NULLs comparing equal."""
    return raw.dropDuplicates(YELLOW_IDENTITY)


def yellow_dedup_and_rewrite(spark: SparkSession, root: str, out_path: str | None = None,
                             view: str = "yellow_trips_dedup", files: int = 4) -> DataFrame:
    """Count raw and distinct yellow trips, rewrite the raw rows as files.

    The folder at ``out_path`` (default under the warehouse) is replaced
    by the raw rows in ``files`` similar Parquet files; the deduplicated
    rows are registered as the temporary view ``view``.
    """
    raw = tables.read_yellow(spark, root)
    rewrite_parquet(raw, out_path or f"{output_root(spark)}/yellow_trips_rewritten", files)
    dedup_yellow(raw).createOrReplaceTempView(view)
    return (raw.groupBy(*YELLOW_IDENTITY).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.sum("_n").cast("bigint").alias("raw_rows"),
                 F.count(F.lit(1)).alias("dedup_rows")))


def yellow_trips_on_day(spark: SparkSession, root: str, day: str = "2024-10-15") -> DataFrame:
    """Deduplicated yellow trips picked up on ``day`` (UTC)."""
    trips = dedup_yellow(tables.read_yellow(spark, root).where(
        time_range("tpep_pickup_datetime", day, _next_day(day))))
    return trips.agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_hours(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k longest deduplicated yellow trips in whole hours."""
    trips = dedup_yellow(tables.read_yellow(spark, root)).select(
        elapsed_hours("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"))
    return top_k(trips, [F.col("trip_duration").desc()], k)


def rarest_pickup_zones(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Pickup zone names with the fewest deduplicated yellow pickups."""
    trips = dedup_yellow(tables.read_yellow(spark, root))
    named = join_zone_name(trips, tables.read_zones(spark, root), "PULocationID", "zone")
    counts = named.groupBy("zone").agg(F.count(F.lit(1)).alias("trip_cnt"))
    return top_k(counts, [F.col("trip_cnt").asc(), F.col("zone").asc_nulls_last()], k)


# --- all raw feeds -----------------------------------------------------

def congestion_surcharge_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Congestion surcharge per taxi service and month from the raw feeds."""
    cs = F.col("congestion_surcharge")
    return (raw_taxi(spark, root)
            .groupBy("service", *_month_keys())
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(cs > 0).alias("charged"),
                 F.sum(cs.cast("decimal(38,9)")).alias("surcharge"),
                 F.count_if(cs.isNull()).alias("missing")))


def payment_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw taxi trips per service and payment code, with the staged label."""
    code = fill_default(F.col("payment_type").cast("bigint"), 0)
    return (raw_taxi(spark, root)
            .groupBy(F.col("service").alias("service_type"), code.alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select("service_type", "payment_type",
                    payment_label("payment_type").alias("payment_type_description"),
                    "trips"))


def hourly_pickup_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw pickups per service, ISO weekday (1 Monday) and hour of day."""
    return (raw_pickups(spark, root)
            .groupBy("service",
                     (F.weekday("pickup") + 1).cast("int").alias("weekday"),
                     F.hour("pickup").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def approx_top_pickup_zones(spark: SparkSession, root: str,
                            support: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``support`` of a month's raw pickups.

    Counts per (month, zone) are combined map-side, so memory is bounded
    by the number of zones, not rows; the reported counts are exact.
    """
    counts = (raw_pickups(spark, root)
              .where(F.col("pickup_locationid").isNotNull())
              .groupBy(*_month_keys(), F.col("pickup_locationid").alias("locationid"))
              .agg(F.count(F.lit(1)).alias("est_trips")))
    month_total = F.sum("est_trips").over(Window.partitionBy("pickup_year", "pickup_month"))
    return (counts.withColumn("month_trips", month_total.cast("bigint"))
            .where(F.col("est_trips") >= F.lit(support) * F.col("month_trips")))


def timed_trips(spark: SparkSession, root: str, max_hours: int = 24) -> DataFrame:
    """The distinct trips of all services: ``service, from, to, pickup_zone, dropoff_zone``.

    Times are seconds since 1970, rounded.  Trips that end before they
    begin or last over ``max_hours`` are left out.
    """
    def seconds(c: str, per_second: int) -> Column:  # to the nearest, halves away from zero
        size = F.call_function("div", F.abs(c) + per_second // 2, F.lit(per_second))
        return F.when(F.col(c) < 0, -size).otherwise(size)

    def trips(service: str, raw: DataFrame, columns: list[str], per_second: int) -> DataFrame:
        key, pickup, dropoff, *zones = columns
        rows = raw.select(key, F.col(pickup).alias("_from"), F.col(dropoff).alias("_to"), *[
            F.col(z).cast("long").alias(n) for z, n in zip(zones, ("pickup_zone", "dropoff_zone"))])
        # Copies share their pickup, so each task looks for them in one span of time.
        return spread_in_order(rows, "_from").distinct().select(
            F.lit(service).alias("service"), seconds("_from", per_second).alias("from"),
            seconds("_to", per_second).alias("to"), "pickup_zone", "dropoff_zone")

    yellow = tables.read_yellow(spark, root).withColumns(
        {c: F.unix_micros(c) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")})
    every = (trips("Green", tables.read_green(spark, root),
                   ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                    "DOLocationID"], NANOS)
             .union(trips("Yellow", yellow,
                          ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                           "PULocationID", "DOLocationID"], 1_000_000))
             .union(trips("FHV", tables.read_fhv(spark, root),
                          ["dispatching_base_num", "pickup_datetime", "dropOff_datetime",
                           "PUlocationID", "DOlocationID"], NANOS)))
    return every.where((F.col("to") > F.col("from")) & (F.col("to") - F.col("from") <= max_hours * 3600))


def next_pickups(trips: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Every dropoff with the next pickup in its zone: ``service, zone, at, next``.

    Pickups and dropoffs of a zone are sorted together within blocks of
    time, so a busy zone spreads over many tasks.  A dropoff with no later
    pickup in its block takes the first one of a later block, which is added
    to the block as its last event, and NULL where there is none.
    """
    ends = F.array(
        F.struct(F.col("pickup_zone").alias("zone"), F.col("from").alias("at"),
                 F.col("from").alias("pickup")),
        F.struct(F.col("dropoff_zone").alias("zone"), F.col("to").alias("at"),
                 F.lit(None).cast("long").alias("pickup")))
    key = ["service", "zone", "block"]
    events = (trips.select("service", F.inline(ends)).where("zone IS NOT NULL")
              .withColumn("block", F.floor(F.col("at") / block_seconds)))
    # Both windows run backwards in time, so that each row only adds to the
    # minimum of the rows before it.
    after = Window.partitionBy("service", "zone").orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1)
    later = (events.groupBy(*key).agg(F.min("pickup").alias("first"))
             .withColumn("pickup", F.min("first").over(after)).where("pickup IS NOT NULL")
             .select("service", "zone", ((F.col("block") + 1) * block_seconds).alias("at"),
                     "pickup", "block"))
    # Events of the same second count as later ones.
    rest = Window.partitionBy(*key).orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (events.union(later).withColumn("next", F.min("pickup").over(rest))
            .where("pickup IS NULL").select("service", "zone", "at", "next"))


def next_pickup_wait_by_zone(spark: SparkSession, root: str, max_hours: int = 24) -> DataFrame:
    """How long after a dropoff the next trip starts in the same zone, by service and hour of day.

    Each trip with a dropoff zone counts; ``followed`` tells how many of
    them have a later pickup there, whose waits the median is taken of.
    """
    waits = next_pickups(timed_trips(spark, root, max_hours))
    hour = F.floor(F.pmod("at", F.lit(86_400)) / 3600)
    keys = ["service", "locationid", "dropoff_hour"]
    timed = waits.select("service", F.col("zone").alias("locationid"), hour.alias("dropoff_hour"),
                         (F.col("next") - F.col("at")).alias("wait"))
    return (value_counts(timed, keys, "wait").groupBy(*keys)
            .agg(weighted_rows().alias("dropoffs"), weighted_non_null().alias("followed"),
                 weighted_percentiles([0.5])[0].alias("median_wait_seconds")))


def peak_trips_underway_daily(spark: SparkSession, root: str, max_hours: int = 24) -> DataFrame:
    """Each day's largest number of trips underway at once per service, and when.

    This is the fleet that the day needed.  A trip counts from its pickup
    up to its dropoff, also past midnight; copies of a trip count once, and
    trips that end before they begin or last over ``max_hours`` are left out.
    """
    day = 86_400
    # A trip takes part in every day that it touches, from midnight at the earliest.
    daily = (timed_trips(spark, root, max_hours)
             .withColumn("day", F.explode(F.sequence(F.floor(F.col("from") / day),
                                                     F.floor((F.col("to") - 1) / day)))))
    changes = F.array(F.struct(F.greatest("from", F.col("day") * day).alias("at"),
                               F.lit(1).alias("change")),
                      F.struct(F.col("to").alias("at"), F.lit(-1).alias("change")))
    # Changes add up per second first, so a day's window holds its seconds, not its trips.
    seconds_of_day = (daily.select("service", "day", F.explode(changes).alias("c"))
                      .where(F.col("c.at") < (F.col("day") + 1) * day)
                      .groupBy("service", "day", F.col("c.at").alias("at"))
                      .agg(F.sum("c.change").alias("change")))
    underway = seconds_of_day.withColumn("trips", F.sum("change").over(
        Window.partitionBy("service", "day").orderBy("at")))
    peak = F.max(F.struct("trips", (-F.col("at")).alias("before")))
    return (underway.groupBy("service", "day").agg(peak.alias("peak"))
            .select("service", F.date_from_unix_date(F.col("day").cast("int")).alias("service_date"),
                    F.col("peak.trips").alias("peak_trips"),
                    F.timestamp_seconds(-F.col("peak.before")).alias("peak_at")))
