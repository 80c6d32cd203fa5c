"""Forecast of hourly pickups per zone, by regression on recent weeks.

An hour's pickups are estimated from what the weeks before held in the same
zone: at the same hour of the week, at any hour, and at any hour scaled by
the whole city's weekly rhythm.  Few trips make the first noisy, many make
it the best, so a regression over the latest weeks decides how much each
counts.  Spark sums its equations; only these sums reach the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions import timestamp_to_nanos
from hackney.operators.joins import bounded_broadcast
from hackney.plans.staging import raw_pickup_filter
from hackney.sources import tables

WEEK = 168  # hours
PAST_WEEKS = 12
LEARNED_WEEKS = 4
FEATURES = ["same_hour", "any_hour", "rhythm"]

_HOUR_NANOS = 3_600_000_000_000


def hourly_pickups(spark: SparkSession, root: str, start: int, end: int) -> DataFrame:
    """Raw pickups of all services per zone and hour: ``zone, hour, trips``.

    Hours are numbered from 1970 (UTC), from ``start`` up to ``end``.
    """
    period = [dt.datetime.fromtimestamp(h * 3600, dt.timezone.utc) for h in (start, end)]
    feeds = [("green", tables.read_green, "lpep_pickup_datetime", "PULocationID"),
             ("yellow", tables.read_yellow, "tpep_pickup_datetime", "PULocationID"),
             ("fhv", tables.read_fhv, "pickup_datetime", "PUlocationID")]
    every = None
    for service, read, pickup, zone in feeds:
        nanos = timestamp_to_nanos(pickup) if service == "yellow" else F.col(pickup)
        rows = read(spark, root).where(raw_pickup_filter(service, *period)).select(
            F.col(zone).cast("long").alias("zone"), F.call_function("div", nanos, F.lit(_HOUR_NANOS)).alias("hour"))
        every = rows if every is None else every.union(rows)
    return (every.where(F.col("hour").between(start, end - 1))
            .groupBy("zone", "hour").agg(F.count(F.lit(1)).alias("trips")))


def _of_week(hour: Column) -> Column:
    return F.pmod(hour, F.lit(WEEK))


def weekly_features(pickups: DataFrame, zones: DataFrame, end: int, weeks: int = PAST_WEEKS) -> DataFrame:
    """Per zone and hour of the week the FEATURES, from the ``weeks`` before hour ``end``."""
    past = pickups.where(F.col("hour").between(end - weeks * WEEK, end - 1))
    seen = past.groupBy("zone", _of_week(F.col("hour")).alias("of_week")).agg(
        (F.sum("trips") / weeks).alias("same_hour"))
    hours = F.sequence(F.lit(0).cast("long"), F.lit(WEEK - 1).cast("long"))
    grid = zones.withColumn("of_week", F.explode(hours))
    filled = grid.join(seen, ["zone", "of_week"], "left").fillna(0.0, ["same_hour"])
    of_zone, of_hour = Window.partitionBy("zone"), Window.partitionBy("of_week")
    return (filled.withColumn("any_hour", F.sum("same_hour").over(of_zone) / WEEK)
            .withColumn("_all", F.sum("any_hour").over(of_hour))
            .withColumn("rhythm", F.coalesce(F.try_divide(
                F.col("any_hour") * F.sum("same_hour").over(of_hour), F.col("_all")), F.lit(0.0)))
            .drop("_all"))


def learn_weights(features: DataFrame, pickups: DataFrame, start: int, weeks: int) -> np.ndarray:
    """How much each feature counts for the pickups of the ``weeks`` from hour ``start``."""
    later = pickups.where(F.col("hour").between(start, start + weeks * WEEK - 1)).groupBy(
        "zone", _of_week(F.col("hour")).alias("of_week")).agg((F.sum("trips") / weeks).alias("trips"))
    rows = features.join(later, ["zone", "of_week"], "left").fillna(0.0, ["trips"])
    columns = [*FEATURES, "trips"]
    sums = rows.agg(*[F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in columns]).first()
    equations = np.array([x or 0.0 for x in sums]).reshape(len(FEATURES), len(columns))
    left, right = equations[:, :-1], equations[:, -1]
    # A little of each feature's weight is held back, which also settles features that are equal.
    held = np.eye(len(FEATURES)) * (1e-3 * np.trace(left) + 1e-9)
    return np.linalg.solve(left + held, right + held @ np.full(len(FEATURES), 1 / len(FEATURES)))


def zone_demand_forecast(spark: SparkSession, root: str, month: str = "2020-12-01") -> DataFrame:
    """Forecast and actual pickups of every zone and hour (UTC) of the month that begins on ``month``.

    The forecast uses trips before the month alone.  Hours without trips
    and zones without any are included; repeated trips count each time.
    """
    first = dt.datetime.fromisoformat(month).replace(tzinfo=dt.timezone.utc)
    after = (first + dt.timedelta(days=31)).replace(day=1)
    start, end = (int(t.timestamp()) // 3600 for t in (first, after))
    learned = start - LEARNED_WEEKS * WEEK
    zones = bounded_broadcast(tables.read_zones(spark, root).select(
        F.col("locationid").cast("long").alias("zone")))
    past = hourly_pickups(spark, root, learned - PAST_WEEKS * WEEK, start).checkpoint()
    weights = learn_weights(weekly_features(past, zones, learned), past, learned, LEARNED_WEEKS)
    predicted = sum((F.col(c) * float(x) for c, x in zip(FEATURES, weights)), F.lit(0.0))
    rates = weekly_features(past, zones, start).select(
        "zone", "of_week", F.greatest(predicted, F.lit(0.0)).alias("predicted_trips"))
    hours = spark.range(start, end).select(F.col("id").alias("hour"), _of_week(F.col("id")).alias("of_week"))
    return (rates.join(F.broadcast(hours), "of_week")  # at most 744 hours
            .join(hourly_pickups(spark, root, start, end), ["zone", "hour"], "left")
            .select(F.col("zone").alias("locationid"),
                    F.timestamp_seconds(F.col("hour") * 3600).alias("pickup_hour"), "predicted_trips",
                    F.coalesce("trips", F.lit(0)).cast("long").alias("actual_trips")))
