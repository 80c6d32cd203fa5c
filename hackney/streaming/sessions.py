"""Per-route sessions of trip events.

A session groups the events of one route (pickup and dropoff location)
whose dropoff times follow each other by at most the gap (5 minutes):
a new session starts where the next time exceeds the previous one by
more than the gap.  ``event_hour`` is the session's first event time and
``session_duration`` runs from it to the last event time plus the gap.

Two executions share these semantics:

* ``route_sessions`` for a whole topic read as a batch.  Sessions are
  first found inside (route, hour) blocks in parallel, then sessions that
  touch across block borders are merged, so a hot route does not put all
  of its events in one task.
* ``session_aggregate`` for a stream: Spark's stateful ``session_window``
  with a watermark, emitting each session once it has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.config import use_utc
from hackney.sources import tables
from hackney.streaming.decode import decode_messages

GAP_SECONDS = 300
ROUTE = ["PULocationID", "DOLocationID"]
SESSION_KEY = ["event_hour", *ROUTE]


def session_events(decoded: DataFrame) -> DataFrame:
    """Decoded events that carry a dropoff time."""
    return decoded.where(F.col("dropoff_timestamp").isNotNull())


def route_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS,
                   block_seconds: int = 3_600) -> DataFrame:
    """Sessions per route with event count, distance and tip sums (batch).

    Level one finds sessions inside each (route, hour) block, so a task
    holds at most one hour of one route.  Level two merges sessions that
    continue across block borders; since sessions are separated by more
    than the gap, a route has at most ``block_seconds / gap_seconds``
    local sessions per block, so this step is small even for a hot route.
    """
    t = F.unix_seconds("dropoff_timestamp")
    e = events.select(*ROUTE, t.alias("_t"), "trip_distance", "tip_amount")
    e = e.withColumn("_blk", F.call_function("div", F.col("_t"), F.lit(block_seconds)))
    # Sessions inside each (route, block).
    w = Window.partitionBy(*ROUTE, "_blk").orderBy("_t")
    starts = F.when(F.lag("_t").over(w).isNull()
                    | (F.col("_t") - F.lag("_t").over(w) > gap_seconds), 1).otherwise(0)
    local = (e.withColumn("_start", starts)
              .withColumn("_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*ROUTE, "_blk", "_sid")
              .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                   F.count(F.lit(1)).alias("num_hits"),
                   F.sum("trip_distance").alias("total_distance"),
                   F.sum("tip_amount").alias("total_tip")))
    # Merge sessions that continue across block borders.  Local sessions
    # of a route are disjoint and ordered, so the previous session's last
    # time decides whether the next one continues it.
    w2 = Window.partitionBy(*ROUTE).orderBy("_first")
    prev_last = F.lag("_last").over(w2)
    merged = (local.withColumn("_new", F.when(prev_last.isNull()
                                              | (F.col("_first") - prev_last > gap_seconds), 1)
                                       .otherwise(0))
                   .withColumn("_gid", F.sum("_new").over(
                       w2.rowsBetween(Window.unboundedPreceding, 0)))
                   .groupBy(*ROUTE, "_gid")
                   .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                        F.sum("num_hits").alias("num_hits"),
                        F.sum("total_distance").alias("total_distance"),
                        F.sum("total_tip").alias("total_tip")))
    return merged.select(
        F.timestamp_seconds("_first").alias("event_hour"), *ROUTE,
        (F.col("_last") + gap_seconds - F.col("_first")).cast("bigint").alias("session_duration"),
        F.col("num_hits").cast("bigint").alias("num_hits"),
        "total_distance", "total_tip")


def topic_sessions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return route_sessions(session_events(decode_messages(tables.read_trip_messages(spark, root))))


def route_session_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Route sessions with their event count, distance and tip sums."""
    return topic_sessions(spark, root).select(
        *SESSION_KEY, "num_hits", "total_distance", "total_tip")


def session_aggregate(events: DataFrame, gap: str = "5 minutes",
                      watermark: str = "5 seconds") -> DataFrame:
    """Stateful session windows for a stream; closed sessions only."""
    return (events.withWatermark("dropoff_timestamp", watermark)
            .groupBy(F.session_window("dropoff_timestamp", gap).alias("s"), *ROUTE)
            .agg(F.count(F.lit(1)).alias("num_hits"))
            .select(F.col("s.start").alias("event_hour"), *ROUTE,
                    (F.unix_seconds(F.col("s.end")) - F.unix_seconds(F.col("s.start")))
                    .alias("session_duration"),
                    "num_hits"))
