"""Joins of trips with the zone dimension and other keyed lookups.

Lookups are broadcast only after their size has been checked; a lookup
that turns out larger than the bound is joined with an ordinary shuffle
join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it holds at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the lookup is unexpectedly large.  Beyond the bound the plain
    DataFrame is returned and Spark plans a shuffle join.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones whose borough is not exactly ``Unknown``."""
    return zones.where(~F.col("borough").eqNullSafe(F.lit("Unknown")))


def join_known_zones(trips: DataFrame, zones: DataFrame,
                     pickup_col: str = "pickup_locationid",
                     dropoff_col: str = "dropoff_locationid") -> DataFrame:
    """Add borough and zone at both trip ends; keep known zones only.

    Trips whose pickup or dropoff id is NULL, matches no zone, or matches
    an ``Unknown`` zone are dropped.  The dimension is joined twice, once
    per role, through one size-checked broadcast.
    """
    dim = bounded_broadcast(known_zones(zones).select("locationid", "borough", "zone"))
    pu = dim.select(F.col("locationid").alias("_pu_id"),
                    F.col("borough").alias("pickup_borough"),
                    F.col("zone").alias("pickup_zone"))
    do = dim.select(F.col("locationid").alias("_do_id"),
                    F.col("borough").alias("dropoff_borough"),
                    F.col("zone").alias("dropoff_zone"))
    return (trips
            .join(pu, F.col(pickup_col) == F.col("_pu_id"), "inner")
            .join(do, F.col(dropoff_col) == F.col("_do_id"), "inner")
            .drop("_pu_id", "_do_id"))


def join_zone_name(trips: DataFrame, zones: DataFrame, id_col: str | Column,
                   out_col: str, field: str = "zone") -> DataFrame:
    """Left lookup of one zone field; unmatched or NULL ids give NULL."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    dim = bounded_broadcast(zones.select(F.col("locationid").alias(f"_{out_col}_id"),
                                         F.col(field).alias(out_col)))
    return trips.join(dim, key == F.col(f"_{out_col}_id"), "left").drop(f"_{out_col}_id")


def join_route_zones(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str,
                     field: str = "zone") -> DataFrame:
    """Two chained left lookups: pickup and dropoff zone names (NULL if unmatched)."""
    named = join_zone_name(trips, zones, pickup_col, f"pickup_{field}", field)
    return join_zone_name(named, zones, dropoff_col, f"dropoff_{field}", field)


def join_unseen(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key the target does not hold (anti-join)."""
    return batch.join(target.select(*keys).distinct(), list(keys), "left_anti")


def join_prior_year(cur: DataFrame, keys: Sequence[str], year_col: str,
                    value_col: str, prev_col: str) -> DataFrame:
    """Add the value of the same keys one year earlier (NULL if absent)."""
    prev = cur.select(*keys, (F.col(year_col) + 1).alias(year_col),
                      F.col(value_col).alias(prev_col))
    return cur.join(prev, [*keys, year_col], "left")
