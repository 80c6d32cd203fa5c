"""Trips and amounts that either the topics or the monthly files lack."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.plans.ingest import convert_csv_months_to_parquet
from hackney.streaming.trip_changes import apply_trip_change_stream

TRIP = ["service", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]


def trip_differences(files: DataFrame, topics: DataFrame) -> DataFrame:
    """One row for each trip whose number of rows or total amount differs between the sides.

    Both sides have the columns TRIP, by which rows are one trip (NULLs are
    equal), and ``total_amount``.  Both are counted in one pass over their
    union, so no join has to match NULLs or repeated rows.
    """
    sides = {"file": files, "topic": topics}
    rows = None
    for side, trips in sides.items():
        part = trips.select(*TRIP, "total_amount", F.lit(side).alias("side"))
        rows = part if rows is None else rows.union(part)
    of = {side: F.col("side") == side for side in sides}
    counted = rows.groupBy(*TRIP).agg(
        *[F.count_if(of[side]).alias(f"{side}_rows") for side in sides],
        *[F.round(F.sum(F.when(of[side], F.col("total_amount"))), 2).alias(f"{side}_total")
          for side in sides])
    return counted.where((F.col("file_rows") != F.col("topic_rows"))
                         | ~F.col("file_total").eqNullSafe(F.col("topic_total")))


def reconcile_trips_with_files(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Where the change topics and the monthly files disagree on the trips of ``year`` (UTC pickup)."""
    start, end = (F.lit(dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc)) for y in (year, year + 1))
    in_year = (F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)
    topics = apply_trip_change_stream(spark, root).withColumn(
        "service", F.regexp_extract("topic", "^(green|yellow)", 1))
    return trip_differences(convert_csv_months_to_parquet(spark, root).where(in_year), topics.where(in_year))
