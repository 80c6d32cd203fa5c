"""Fare quotes before a trip starts, learned from earlier trips.

A fare is quoted as a rate for each mile and one more, which stands for the
flag fall.  The rate is refined in steps: by service, by length of the
route, by its two zones and by the hour.  Each step takes the median of what
the steps before leave over, which odd fares do not move, and counts less
the fewer trips it knows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.operators.joins import bounded_broadcast
from hackney.operators.percentiles import exact_percentiles
from hackney.plans import models

# What each step looks at, and how many trips it takes to count for half.
STEPS = [(["service_type"], 0), (["service_type", "length"], 2),
         (["pickup_locationid", "dropoff_locationid"], 50), (["weekend", "hour"], 50)]
LEARNED_MONTHS = 12
FIRST_RATE = 3.0  # for services without earlier trips
MAX_MILES = 1e6


def with_features(trips: DataFrame) -> DataFrame:
    """Add what is known of each trip at its start.

    ``miles`` is 0 and ``length`` -1 where the distance is missing or senseless.
    """
    d = F.col("trip_distance").cast("double")
    known = F.coalesce((d > 0) & (d < MAX_MILES), F.lit(False))
    miles = F.when(known, d).otherwise(0.0)
    return trips.withColumns({
        "miles": miles,
        "length": F.when(known, F.floor(16 * F.log1p(miles))).otherwise(-1).cast("int"),
        "weekend": F.dayofweek("pickup_datetime").isin(1, 7), "hour": F.hour("pickup_datetime")})


def _add_step(trips: DataFrame, step: DataFrame, keys: list[str]) -> DataFrame:
    return (trips.join(step, keys, "left")
            .withColumn("rate", F.col("rate") + F.coalesce("step", F.lit(0.0))).drop("step"))


def learn_rates(trips: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """For each of STEPS its keys and their part of the rate's logarithm, from past ``trips``."""
    paid = F.log(F.col("fare_amount").cast("double") / (F.col("miles") + 1))
    rows = (with_features(trips).where((F.col("fare_amount") > 0) & (F.col("length") >= 0))
            .withColumns({"paid": paid, "rate": F.lit(math.log(FIRST_RATE))}))
    learned = []
    for keys, half in STEPS:
        # In steps of half a percent a group has few distinct values, however many trips.
        left_over = F.round((F.col("paid") - F.col("rate")) * 200) / 200
        medians = exact_percentiles(rows, keys, left_over, [0.5], ["median"], "trips")
        step = bounded_broadcast(medians.select(
            *keys, (F.col("median") * F.col("trips") / (F.col("trips") + half)).alias("step")).checkpoint())
        learned.append((keys, step))
        rows = _add_step(rows, step, keys)
    return learned


def quote(trips: DataFrame, learned: list[tuple[list[str], DataFrame]]) -> DataFrame:
    """``trips`` with their ``quoted_fare``, in cents."""
    rows = with_features(trips).withColumn("rate", F.lit(math.log(FIRST_RATE)))
    for keys, step in learned:
        rows = _add_step(rows, step, keys)
    return rows.withColumn("quoted_fare", F.round(F.exp("rate") * (F.col("miles") + 1), 2))


def upfront_fare_quotes(spark: SparkSession, root: str, month: str = "2020-12-01") -> DataFrame:
    """Quoted and actual fares of all taxi trips of the month (UTC) that begins on ``month``.

    Quotes are learned from trips that ended before the month, of the
    LEARNED_MONTHS before it, as tariffs change.
    """
    trips = models.fact_table(spark, root)
    first = dt.date.fromisoformat(month)
    number, this = F.col("pickup_year") * 12 + F.col("pickup_month"), first.year * 12 + first.month
    start = F.lit(month).cast("timestamp")
    past = trips.where(number.between(this - LEARNED_MONTHS, this - 1) & (F.col("dropoff_datetime") < start))
    return quote(trips.where(number == this), learn_rates(past)).select(
        "service_type", "tripid", F.col("trip_distance").cast("double").alias("trip_distance"),
        "quoted_fare", F.col("fare_amount").cast("double").alias("actual_fare"))
