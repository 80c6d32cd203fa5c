"""Delivered trip files all the way to the modelled trip tables.

Files are converted month by month, and the modelled tables are built from
the converted rows.  Each converted month is stored with a digest of the
lines that it was made from.  A run converts only months whose lines have
changed, and rebuilds only the pickup months that their trips fall in.
The digests are stored last, so a run that was interrupted starts over.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hackney import schemas
from hackney.config import output_root, run_key, use_utc
from hackney.functions import timestamp_to_nanos
from hackney.operators.joins import bounded_broadcast
from hackney.plans import models, staging
from hackney.plans.ingest import convert_lines_to_parquet
from hackney.sources import csv_lines, tables
from hackney.sources.loads import (
    load_count,
    partition_label,
    read_loads,
    replace_partitions,
    replaced_partitions,
)

FILE_MONTH = ["service", "file_month"]
TRIP_MONTH = ["service", "month"]


def _by_file_month(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"service": csv_lines.service_of("file_name"),
                              "file_month": csv_lines.file_month_of("file_name")})


def changed_months(lines: DataFrame, converted_path: str) -> DataFrame:
    """The file months whose lines are not those that the stored month was made from."""
    each = F.xxhash64("file_name", "line_number", "line").cast("decimal(20,0)")
    delivered = (_by_file_month(lines).groupBy(*FILE_MONTH)
                 .agg(F.concat_ws(" ", F.count(F.lit(1)), F.sum(each)).alias("digest")))
    known = replaced_partitions(lines.sparkSession, converted_path, "digest string")
    if known is None:
        return delivered
    newest = known.groupBy("partition").agg(F.max_by("digest", "load").alias("digest"))
    return (delivered.withColumn("partition", partition_label(FILE_MONTH))
            .join(newest, ["partition", "digest"], "left_anti").drop("partition"))


def _as_raw(rows: DataFrame, schema: StructType, prefix: str = "") -> DataFrame:
    """Converted rows in the layout of a raw feed, whose times may be epoch nanoseconds."""
    cols = []
    for field in schema.fields:
        name = field.name.removeprefix(prefix)
        nanos = name.lower().endswith("datetime") and field.dataType.typeName() == "long"
        value = timestamp_to_nanos(name) if nanos else F.col(name).cast(field.dataType)
        cols.append(value.alias(field.name))
    return rows.select(*cols)


def taxi_trips(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """The fact table's rows from converted green and yellow trips."""
    green = _as_raw(rows.where("service = 'green'"), schemas.GREEN_RAW, "lpep_")
    yellow = _as_raw(rows.where("service = 'yellow'"), schemas.YELLOW_RAW, "tpep_")
    fact = models.fact_trips_of(staging.stage_taxi(green, "green"),
                                staging.stage_taxi(yellow, "yellow"), zones)
    return fact.withColumn("service", F.lower("service_type"))


def fhv_trips(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """The for-hire trip table's rows from converted for-hire trips."""
    staged = staging.stage_fhv(_as_raw(rows, schemas.FHV_RAW))
    return models.dim_fhv_trips_of(staged, zones).withColumn("service", F.lit("fhv"))


def bring_up_to_date(lines: DataFrame, layout: Sequence[tuple[str, str]],
                     build: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """Take what is new in ``lines`` to the table at ``path`` that ``build`` makes; return it.

    ``build`` gets converted rows of some pickup months, all rows of each,
    and must return rows with ``service`` and ``pickup_datetime``.  A file
    that is delivered again counts once.
    """
    spark, converted_path, trips_path = lines.sparkSession, f"{path}/converted", f"{path}/trips"
    of_month = F.date_format("pickup_datetime", "yyyy-MM").alias("month")
    while True:
        loads = load_count(spark, converted_path), load_count(spark, trips_path)
        changed = changed_months(lines, converted_path).checkpoint()  # a row for each month
        some = not changed.isEmpty()
        months = bounded_broadcast(changed.select(*FILE_MONTH))
        new = convert_lines_to_parquet(
            _by_file_month(lines).join(months, FILE_MONTH, "left_semi").select(*lines.columns), layout)
        if some:
            new = new.checkpoint()
        stored = read_loads(spark, converted_path, FILE_MONTH, new.schema)
        before = stored.join(months, FILE_MONTH, "left_semi")
        touched = before.union(new).select("service", of_month).distinct()
        if some:
            touched = touched.checkpoint()
        rows = stored.join(months, FILE_MONTH, "left_anti").union(new).withColumn("month", of_month)
        wanted = bounded_broadcast(touched.toDF("_service", "_month")) if some else touched.toDF(
            "_service", "_month")
        trips = build(rows.join(wanted, (F.col("service") == F.col("_service"))
                                & F.col("month").eqNullSafe(F.col("_month")), "left_semi"))
        trips = trips.withColumn("month", of_month)
        if not some or (
                replace_partitions(trips, trips_path, TRIP_MONTH, touched, loads[1])
                and replace_partitions(new, converted_path, FILE_MONTH, changed, loads[0])):
            return read_loads(spark, trips_path, TRIP_MONTH, trips.schema)


def update_trip_tables(spark: SparkSession, root: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Bring the taxi and for-hire trip tables under ``path`` up to the delivered files of ``root``."""
    use_utc(spark)
    zones = models.zone_dim(spark, root)
    taxi = bring_up_to_date(tables.read_csv_lines(spark, root), schemas.CONVERTED_COLUMNS,
                            lambda rows: taxi_trips(rows, zones), f"{path}/taxi")
    fhv = bring_up_to_date(tables.read_csv_lines(spark, root, tables.FHV_CSV_LINES),
                           schemas.CONVERTED_FHV_COLUMNS, lambda rows: fhv_trips(rows, zones),
                           f"{path}/fhv")
    return taxi.select(*models.FACT_COLUMNS), fhv.select(*models.DIM_FHV_COLUMNS)


def csv_months_to_trip_tables(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The taxi fact table made from all delivered files; the for-hire table is written beside it."""
    taxi, _ = update_trip_tables(
        spark, root, path or f"{output_root(spark)}/delivered_trips/{run_key(root)}")
    return taxi
