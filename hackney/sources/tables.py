"""Readers for the raw trip feeds and the zone lookup.

Each raw table is a Parquet dataset named ``<table>.parquet`` under a
root folder (a single file or a folder of part files).  Feeds are read
with their declared schema, so the scan never infers types and only the
columns a plan uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hackney import schemas
from hackney.config import use_utc

GREEN = "green_trips"
YELLOW = "yellow_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
CSV_LINES = "trip_csv_lines"
FHV_CSV_LINES = "fhv_csv_lines"
REISSUED_CSV_LINES = "reissued_csv_lines"
MESSAGES = "trip_messages"
TRIP_CHANGES = "trip_change_messages"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, uri: str,
                 schema: StructType | None = None) -> DataFrame:
    """Read Parquet from any Hadoop URI, with a declared schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(uri)


def read_green(spark: SparkSession, root: str) -> DataFrame:
    """Green trips in the nanosecond layout."""
    use_utc(spark)
    return scan_parquet(spark, table_path(root, GREEN), schemas.GREEN_RAW)


def read_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips in the timestamp layout."""
    use_utc(spark)
    return scan_parquet(spark, table_path(root, YELLOW), schemas.YELLOW_RAW)


def read_fhv(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips in the nanosecond layout."""
    use_utc(spark)
    return scan_parquet(spark, table_path(root, FHV), schemas.FHV_RAW)


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup: id, borough, zone and service zone as stored."""
    return scan_parquet(spark, table_path(root, ZONES), schemas.ZONES)


def read_csv_lines(spark: SparkSession, root: str, name: str = CSV_LINES) -> DataFrame:
    """Monthly CSV deliveries as a line table (file, line number, text)."""
    use_utc(spark)
    return scan_parquet(spark, table_path(root, name))


def read_trip_messages(spark: SparkSession, root: str) -> DataFrame:
    """The trip topic's records as a batch (partition, offset, payload)."""
    use_utc(spark)
    return scan_parquet(spark, table_path(root, MESSAGES), schemas.TRIP_MESSAGES)


def scan_table(spark: SparkSession, name: str, url: str | None = None,
               properties: dict | None = None) -> DataFrame:
    """Read a catalog table, or a database table when ``url`` is given."""
    if url is None:
        return spark.table(name)
    return spark.read.jdbc(url, name, properties=properties or {})
