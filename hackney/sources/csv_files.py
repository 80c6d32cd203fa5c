"""Readers for CSV files on disk or in an object store (plain or gzip).

Gzip files are not splittable, so each is read by one task; passing many
files (a whole year of months) to one read keeps every core busy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schemas
from hackney.config import use_utc
from hackney.functions import parse_timestamp, to_nullable_int
from hackney.sources.csv_lines import base_name


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headered CSV with column types inferred from the data."""
    use_utc(spark)
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(_paths(paths)))


def typed_csv_columns(service: str) -> list:
    """Casts from text to the typed external-table view of ``service``."""
    cols = []
    for name in schemas.CSV_COLUMNS[service]:
        t = schemas.csv_typed_sql_type(service, name)
        c = F.col(name)
        if t == "timestamp":
            c = parse_timestamp(c)
        elif t == "bigint":
            c = to_nullable_int(c)
        elif t != "string":
            c = c.cast(t)
        cols.append(c.alias(name))
    return cols


def scan_csv_typed(spark: SparkSession, paths: str | Sequence[str], service: str,
                   with_file_name: bool = False) -> DataFrame:
    """External-table read: fields bound by position, one header line skipped.

    All fields are read as text against the service's declared column
    list, so surplus trailing values are ignored, then cast strictly.
    With ``with_file_name`` the base file name (``.gz`` removed) is added
    as ``filename``.
    """
    use_utc(spark)
    text_schema = ", ".join(f"`{c}` string" for c in schemas.CSV_COLUMNS[service])
    raw = (spark.read.schema(text_schema).option("header", True)
           .option("mode", "PERMISSIVE").csv(_paths(paths)))
    extra = [base_name(F.col("_metadata.file_name")).alias("filename")] if with_file_name else []
    return raw.select(*extra, *typed_csv_columns(service))


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup CSV; ``NA``, ``NV`` and ``N/A`` stay text."""
    return spark.read.schema(schemas.ZONES).option("header", True).csv(path)
