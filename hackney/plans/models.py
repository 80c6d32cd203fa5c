"""Dimension and enriched trip tables built from the staged feeds.

* ``zone_dimension``  the zone lookup with ``Boro`` service zones renamed
  ``Green``.
* ``fact_trips``      staged green and yellow trips tagged by service,
  with borough and zone at both ends, known zones only.
* ``dim_fhv_trips``   staged for-hire trips with calendar parts and
  borough and zone at both ends, known zones only.

The zone dimension is tiny and broadcast after a size check, so adding
zones never shuffles the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schemas
from hackney.config import output_root, run_key, use_utc
from hackney.functions import calendar_month, calendar_year, replace_text
from hackney.operators.joins import join_known_zones
from hackney.operators.relational import union_services
from hackney.plans import staging
from hackney.sources import tables
from hackney.sources.sinks import complete_build, input_state, materialize_table

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid",
    "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough",
    "dropoff_zone", *schemas.STAGED_TAXI_COLUMNS[5:],
]

DIM_FHV_COLUMNS = [
    "tripid", "dispatching_base_num", "affiliated_base_num", "pickup_datetime",
    "dropoff_datetime", "pickup_year", "pickup_month", "dropoff_year",
    "dropoff_month", "sr_flag", "pickup_locationid", "dropoff_locationid",
    "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
]


def zone_dimension_of(zones: DataFrame) -> DataFrame:
    """Zones with every ``Boro`` in the service zone replaced by ``Green``."""
    return zones.select(
        F.col("locationid").cast("bigint").alias("locationid"),
        "borough", "zone",
        replace_text("service_zone", "Boro", "Green").alias("service_zone"),
    )


def fact_trips_of(green: DataFrame, yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """Union the staged taxi feeds and add zones at both ends."""
    tagged = union_services({"Green": green, "Yellow": yellow})
    return join_known_zones(tagged, dim).select(*FACT_COLUMNS)


def dim_fhv_trips_of(fhv: DataFrame, dim: DataFrame) -> DataFrame:
    """Add calendar parts and zones at both ends to staged for-hire trips."""
    dated = fhv.select(
        "*",
        calendar_year("pickup_datetime").alias("pickup_year"),
        calendar_month("pickup_datetime").alias("pickup_month"),
        calendar_year("dropoff_datetime").alias("dropoff_year"),
        calendar_month("dropoff_datetime").alias("dropoff_month"),
    )
    return join_known_zones(dated, dim).select(*DIM_FHV_COLUMNS)


def zone_dim(spark: SparkSession, root: str) -> DataFrame:
    return zone_dimension_of(tables.read_zones(spark, root))


def fact_frame(spark: SparkSession, root: str, period=None) -> DataFrame:
    """The fact table's rows as a lazy plan, optionally for one pickup period.

    ``period`` is a half-open ``(start, end)`` pair; it prunes the raw
    scans, and callers apply the exact test on ``pickup_datetime``.
    """
    dim = zone_dim(spark, root)
    return fact_trips_of(staging.staged_green(spark, root, period),
                         staging.staged_yellow(spark, root, period), dim)


def fhv_frame(spark: SparkSession, root: str, period=None) -> DataFrame:
    """The for-hire trip table's rows as a lazy plan."""
    return dim_fhv_trips_of(staging.staged_fhv(spark, root, period, by_pickup=True),
                            zone_dim(spark, root))


def zone_dimension(spark: SparkSession, root: str, table: str = "dim_zones") -> DataFrame:
    """Write the zone dimension as a table and return it."""
    return materialize_table(zone_dim(spark, root), table)


FACT_PARTITIONS = ["service_type", "pickup_year", "pickup_month"]
FHV_PARTITIONS = ["pickup_year", "pickup_month"]


# Part of the stored tables' location: raise it when their rows change in meaning.
MODEL_VERSION = "2"


def _location(spark: SparkSession, root: str, table: str, feeds: list[str]) -> str:
    """Folder for builds of ``table`` from the feeds' present files."""
    state = input_state(spark, *[tables.table_path(root, f) for f in [*feeds, tables.ZONES]])
    return f"{output_root(spark)}/{table}/{run_key(root, state, MODEL_VERSION)}"


def fact_location(spark: SparkSession, root: str) -> str:
    return _location(spark, root, "fact_trips", [tables.GREEN, tables.YELLOW])


def fhv_location(spark: SparkSession, root: str) -> str:
    return _location(spark, root, "dim_fhv_trips", [tables.FHV])


def _with_month(stored: DataFrame) -> DataFrame:
    # Partition values are read back as the narrowest type; restore bigint.
    return (stored.withColumn("pickup_year", F.col("pickup_year").cast("bigint"))
                  .withColumn("pickup_month", F.col("pickup_month").cast("bigint")))


def build_fact_trips(spark: SparkSession, root: str, table: str = "fact_trips") -> DataFrame:
    """Materialize the trip fact table, replacing the previous one.

    The table is stored partitioned by service and pickup year and month,
    so marts read only the columns and months they use.
    """
    frame = fact_frame(spark, root).withColumns({
        "pickup_year": calendar_year("pickup_datetime"),
        "pickup_month": calendar_month("pickup_datetime")})
    stored = materialize_table(frame, table, partition_by=FACT_PARTITIONS,
                               path=fact_location(spark, root), rebalance=False)
    return stored.select(*FACT_COLUMNS)


def build_dim_fhv_trips(spark: SparkSession, root: str,
                        table: str = "dim_fhv_trips") -> DataFrame:
    """Materialize the for-hire trip table, replacing the previous one."""
    stored = materialize_table(fhv_frame(spark, root), table, partition_by=FHV_PARTITIONS,
                               path=fhv_location(spark, root), rebalance=False)
    return _with_month(stored).select(*DIM_FHV_COLUMNS)


def fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact table of ``root``, built first if its feeds have changed.

    Carries ``pickup_year`` and ``pickup_month`` partition columns next
    to the 26 fact columns; filters on them prune whole months.
    """
    use_utc(spark)
    path = fact_location(spark, root)
    if complete_build(spark, path) is None:
        build_fact_trips(spark, root)
    return _with_month(spark.read.parquet(complete_build(spark, path)))


def fhv_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored for-hire trip table of ``root``, built first if its feeds have changed."""
    use_utc(spark)
    path = fhv_location(spark, root)
    if complete_build(spark, path) is None:
        build_dim_fhv_trips(spark, root)
    return _with_month(spark.read.parquet(complete_build(spark, path))).select(*DIM_FHV_COLUMNS)
