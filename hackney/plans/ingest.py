"""Loading monthly CSV deliveries and trip files into tables.

The central job is the repeatable history load: every monthly file is
read through the service's positional schema, stamped with a row
fingerprint and its file name, and only rows whose fingerprint the
history does not hold yet are appended, partitioned by pickup date.
Rerunning any month adds nothing.

Merging without a transactional table format is an anti-join plus an
append.  The anti-join reads only the history partitions of the pickup
dates present in the batch (a bounded list of days), so its cost follows
the batch, not the history.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schemas
from hackney.config import output_root, run_key, use_utc
from hackney.functions import (
    parse_timestamp,
    row_fingerprint,
    timestamp_text_utc,
    to_nullable_int,
)
from hackney.operators.joins import bounded_broadcast
from hackney.operators.layout import partition_for_write
from hackney.sources import csv_lines, tables
from hackney.sources.csv_files import typed_csv_columns
from hackney.sources.loads import load_count, without_replaced
from hackney.sources.sinks import (
    append_to_table,
    complete_output,
    input_state,
    materialize_table,
    publish_folder,
    write_jdbc,
)

FINGERPRINT_COLUMNS = {
    "green": ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
              "PULocationID", "DOLocationID"],
    "yellow": ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
               "PULocationID", "DOLocationID"],
}


def service_files(lines: DataFrame, service: str) -> DataFrame:
    """Distinct lines of the files named ``<service>_tripdata_*``."""
    return csv_lines.file_lines(
        lines.where(csv_lines.base_name("file_name").startswith(f"{service}_tripdata_")))


def parse_typed(lines: DataFrame, service: str, keep=("file_name", "line_number")) -> DataFrame:
    """Typed external-table view of a service's delivered lines."""
    text = csv_lines.parse_positional(lines, schemas.CSV_COLUMNS[service], keep)
    return text.select(*keep, *typed_csv_columns(service))


def parse_trip_csv_typed(spark: SparkSession, root: str, service: str = "green") -> DataFrame:
    """Monthly CSV lines of one service through its positional schema."""
    lines = service_files(tables.read_csv_lines(spark, root), service)
    return parse_typed(lines, service, keep=()).select(*schemas.CSV_COLUMNS[service])


def stamp_lineage(typed: DataFrame, service: str) -> DataFrame:
    """Prepend ``unique_row_id`` and ``filename``; append ``pickup_date`` and ``_file``.

    ``_file`` is the file's full name, as ``x.csv`` and ``x.csv.gz`` are
    two files though both are stored as ``x.csv``.
    """
    pickup = schemas.TIME_COLUMNS[service][0]
    parts = []
    for c in FINGERPRINT_COLUMNS[service]:
        parts.append(timestamp_text_utc(c) if c in schemas.TIME_COLUMNS[service] else F.col(c))
    return typed.select(
        row_fingerprint(*parts).alias("unique_row_id"),
        csv_lines.base_name("file_name").alias("filename"),
        *schemas.CSV_COLUMNS[service],
        F.to_date(pickup).alias("pickup_date"), F.col("file_name").alias("_file"))


def first_file_rows(stamped: DataFrame) -> DataFrame:
    """Rows of the earliest file (by name) holding each fingerprint.

    Equals loading the files one at a time in name order: copies inside
    that file all stay; later files add nothing for the fingerprint.
    The per-fingerprint minimum is a map-side-combined aggregate, so a
    fingerprint shared by many rows does not land in one task.
    """
    first = (stamped.groupBy("unique_row_id")
             .agg(F.min("_file").alias("_first_file")))
    return (stamped.join(first, "unique_row_id", "inner")
            .where(F.col("_file") == F.col("_first_file"))
            .drop("_first_file", "_file"))


def read_history(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a history table; with its schema given, no file footers are read.

    It consists of one folder for each load that added or replaced rows.
    """
    use_utc(spark)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return without_replaced(reader.parquet(path), path, ["pickup_date"])


def merge_new_rows(batch: DataFrame, history_path: str, days: DataFrame | None = None) -> None:
    """Insert-only merge of ``batch`` into the history at ``history_path``.

    Rows whose ``unique_row_id`` the history already holds are skipped;
    nothing is ever updated.  ``days`` gives one row per batch row with its
    ``pickup_date`` (a cheap projection of the batch's source; default the
    batch itself).  Its per-day counts decide which history partitions
    the anti-join reads and how many tasks write each day, so a day
    holding a large share of the batch is written in parallel.

    The new rows become visible all at once, when they are complete; what
    an interrupted load has written is never read.
    """
    spark = batch.sparkSession
    if days is None:
        days = batch.select("pickup_date")
    sizes = days.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"))
    while True:
        load, new = load_count(spark, history_path), batch
        if load:
            existing = (read_history(spark, history_path, batch.schema)
                        .join(bounded_broadcast(sizes.select(F.col("pickup_date").alias("_day"))),
                              F.col("pickup_date").eqNullSafe(F.col("_day")), "left_semi")
                        .select(F.col("unique_row_id").alias("_rid"),
                                F.col("pickup_date").alias("_pd")))
            new = batch.join(
                existing,
                (F.col("unique_row_id") == F.col("_rid"))
                & F.col("pickup_date").eqNullSafe(F.col("_pd")),
                "left_anti")
        # Names with a leading _ are no part of the table.
        work = f"{history_path}/_work/{uuid4().hex}"
        (partition_for_write(new, ["pickup_date"], sizes, F.col("unique_row_id"))
         .write.partitionBy("pickup_date").parquet(work))
        # Another session may have added rows meanwhile; these count as held then.
        if publish_folder(spark, work, f"{history_path}/load={load}"):
            return


def history_location(spark: SparkSession, root: str, service: str) -> str:
    """History folder of ``service`` for the deliveries under ``root``."""
    return f"{output_root(spark)}/{service}_trip_history/{run_key(root)}"


def ingest_csv_months(spark: SparkSession, lines: DataFrame, service: str,
                      history_path: str) -> DataFrame:
    """Load a service's monthly files into its day-partitioned history.

    Creates the history if absent, types each file by position, stamps
    fingerprint and file name, merges insert-only and returns the
    history table.
    """
    use_utc(spark)
    typed = parse_typed(service_files(lines, service), service)
    pickup = schemas.TIME_COLUMNS[service][0]
    days = typed.select(F.to_date(pickup).alias("pickup_date"))
    batch = first_file_rows(stamp_lineage(typed, service))
    merge_new_rows(batch, history_path, days)
    return read_history(spark, history_path, batch.schema)


def _ingest_deliveries(spark: SparkSession, root: str, service: str,
                       history_path: str | None) -> DataFrame:
    """Load all deliveries of one service and note that the history holds them."""
    path = history_path or history_location(spark, root, service)
    mark = _loaded_mark(spark, root, path)
    hist = ingest_csv_months(spark, tables.read_csv_lines(spark, root), service, path)
    spark.range(0).write.mode("overwrite").parquet(mark)
    return hist


def _loaded_mark(spark: SparkSession, root: str, path: str) -> str:
    """What exists once the history at ``path`` holds the present deliveries."""
    return f"{path}/_loaded/{input_state(spark, tables.table_path(root, tables.CSV_LINES))}"


def ingest_green_csv_months(spark: SparkSession, root: str,
                            history_path: str | None = None) -> DataFrame:
    """Green monthly CSV lines into the green history (insert-only)."""
    hist = _ingest_deliveries(spark, root, "green", history_path)
    return hist.select("unique_row_id", "filename", *schemas.GREEN_CSV_COLUMNS, "pickup_date")


def ingest_yellow_csv_months(spark: SparkSession, root: str,
                             history_path: str | None = None) -> DataFrame:
    """Yellow monthly CSV lines into the yellow history (insert-only)."""
    hist = _ingest_deliveries(spark, root, "yellow", history_path)
    return hist.select("unique_row_id", "filename", *schemas.YELLOW_CSV_COLUMNS, "pickup_date")


def histories(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The green and yellow histories of ``root``, with all files delivered so far.

    Deliveries that have not changed since the last load are not read again.
    """
    out = {}
    for service, load in (("green", ingest_green_csv_months),
                          ("yellow", ingest_yellow_csv_months)):
        path = history_location(spark, root, service)
        if not complete_output(spark, _loaded_mark(spark, root, path)):
            load(spark, root)
        out[service] = read_history(spark, path)
    return out


def history_rows_by_source_file(spark: SparkSession, root: str,
                                pattern: str = "%tripdata_2020%") -> DataFrame:
    """History rows per service loaded from files matching a LIKE pattern."""
    out = None
    for service, hist in histories(spark, root).items():
        row = hist.agg(F.count_if(F.col("filename").like(pattern)).alias("rows")) \
            .select(F.lit(service).alias("service"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per source file, history rows whose pickup lies outside the file's month."""
    out = None
    for service, hist in histories(spark, root).items():
        pickup = F.col(schemas.TIME_COLUMNS[service][0])
        month_start = F.to_timestamp(F.concat(csv_lines.file_month_of("filename"), F.lit("-01")),
                                     "yyyy-MM-dd")
        next_month = F.add_months(month_start, 1).cast("timestamp")
        per_file = hist.groupBy("filename").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(pickup < month_start).alias("earlier"),
            F.count_if(pickup >= next_month).alias("later"))
        out = per_file if out is None else out.unionByName(per_file)
    return out


def history_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: data lines delivered, inserted into the history, skipped.

    Lines are counted once per (file, line number, text), so a redelivered
    file counts once; skipped lines are those whose fingerprint an
    earlier file had already inserted.
    """
    lines = csv_lines.data_lines(csv_lines.file_lines(tables.read_csv_lines(spark, root)))
    delivered = (lines.groupBy(csv_lines.service_of("file_name").alias("service"),
                               csv_lines.base_name("file_name").alias("filename"))
                 .agg(F.count(F.lit(1)).alias("delivered_rows")))
    inserted = None
    for service, hist in histories(spark, root).items():
        per_file = (hist.groupBy("filename").agg(F.count(F.lit(1)).alias("inserted_rows"))
                    .withColumn("service", F.lit(service)))
        inserted = per_file if inserted is None else inserted.unionByName(per_file)
    return (delivered.join(inserted, ["service", "filename"], "left")
            .select("service", "filename", "delivered_rows",
                    F.coalesce("inserted_rows", F.lit(0)).alias("inserted_rows"),
                    (F.col("delivered_rows") - F.coalesce("inserted_rows", F.lit(0)))
                    .alias("skipped_rows")))


# --- typed Parquet conversion -------------------------------------------

def typed_trip_columns(names: Sequence[str], layout: Sequence[tuple[str, str]]) -> list[Column]:
    """The columns of ``layout`` from text columns ``names``, whatever their case.

    Each service has its own prefix for pickup and dropoff times.  Columns
    that the text lacks are NULL.
    """
    cols = []
    for name, sql_type in layout:
        held = [n for n in names if n.lower() == name.lower()
                or sql_type == "timestamp" and n.lower().endswith(name.lower())]
        if not held:
            c = F.lit(None).cast(sql_type)
        elif sql_type == "timestamp":
            c = parse_timestamp(F.coalesce(*held))
        elif sql_type == "bigint":
            c = to_nullable_int(held[0])
        else:
            c = F.col(held[0]).cast(sql_type)
        cols.append(c.alias(name))
    return cols


def convert_lines_to_parquet(lines: DataFrame, layout=schemas.CONVERTED_COLUMNS) -> DataFrame:
    """Bind delivered lines by header name into one typed trip layout."""
    names, width = csv_lines.header_layout(lines)
    text = csv_lines.parse_by_header(csv_lines.file_lines(lines), names, keep=("file_name",),
                                     width=width)
    return text.select(csv_lines.service_of("file_name").alias("service"),
                       csv_lines.file_month_of("file_name").alias("file_month"),
                       *typed_trip_columns(names, layout))


def convert_csv_files_to_parquet(spark: SparkSession, paths, dst: str) -> None:
    """Typed Parquet of monthly CSV files on disk (plain or gzip), taxi and for-hire.

    Fields bind by header name, and files of different headers may be
    mixed: files of equal headers are read together.  Service and month
    come from each file's name; the service-months written replace their
    earlier partitions.
    """
    use_utc(spark)
    reader = spark.read.option("header", True).option("inferSchema", False)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(paths).inputFiles():
        layouts.setdefault(tuple(reader.csv(file).columns), []).append(file)
    own = {name.lower() for name, _ in schemas.CONVERTED_COLUMNS}
    layout = schemas.CONVERTED_COLUMNS + [
        c for c in schemas.CONVERTED_FHV_COLUMNS if c[0].lower() not in own]
    trips = [reader.csv(files).select(
        csv_lines.service_of(F.col("_metadata.file_name")).alias("service"),
        csv_lines.file_month_of(F.col("_metadata.file_name")).alias("file_month"),
        *typed_trip_columns(names, layout)) for names, files in layouts.items()]
    (reduce(DataFrame.unionByName, trips).hint("rebalance", "service", "file_month").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("service", "file_month").parquet(dst))


def _write_file_months(lines: DataFrame, converted: DataFrame, keys: list[str], path: str) -> None:
    """Write converted lines by ``keys``, replacing only the partitions they hold."""
    sizes = (lines.groupBy(csv_lines.service_of("file_name").alias("service"),
                           csv_lines.file_month_of("file_name").alias("file_month"))
             .agg(F.count(F.lit(1)).alias("n")).groupBy(*keys).agg(F.sum("n").alias("n")))
    spread = F.concat_ws("|", *[F.col(c).cast("string") for c in converted.columns])
    (partition_for_write(converted, keys, sizes, spread).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def convert_fhv_csv_months_to_parquet(spark: SparkSession, root: str,
                                      out_path: str | None = None) -> DataFrame:
    """Typed Parquet of every delivered for-hire file, partitioned by file month.

    Only the months being converted are replaced.  Base numbers keep their
    case and blanks.
    """
    path = out_path or f"{output_root(spark)}/fhv_trips_by_file_month/{run_key(root)}"
    lines = tables.read_csv_lines(spark, root, tables.FHV_CSV_LINES)
    converted = convert_lines_to_parquet(lines, schemas.CONVERTED_FHV_COLUMNS).drop("service")
    _write_file_months(lines, converted, ["file_month"], path)
    return spark.read.schema(converted.schema).parquet(path).select(*converted.columns)


def convert_csv_months_to_parquet(spark: SparkSession, root: str,
                                  out_path: str | None = None) -> DataFrame:
    """Typed Parquet of every delivered file, partitioned by service and month.

    Dynamic partition overwrite replaces exactly the service-months being
    converted and leaves other months in place.
    """
    use_utc(spark)
    path = out_path or f"{output_root(spark)}/trips_by_file_month/{run_key(root)}"
    lines = tables.read_csv_lines(spark, root)
    converted = convert_lines_to_parquet(lines)
    _write_file_months(lines, converted, ["service", "file_month"], path)
    out = spark.read.parquet(path)
    return out.select("service", "file_month",
                      *[n for n, _ in schemas.CONVERTED_COLUMNS])


# --- single-file load to a database table ------------------------------

def table_name_for(file_name: str) -> str:
    """Table named after a CSV file's stem; other extensions are rejected."""
    base = file_name.rsplit("/", 1)[-1]
    for suffix in (".csv.gz", ".csv"):
        if base.endswith(suffix):
            return base[: -len(suffix)]
    raise ValueError(f"not a .csv or .csv.gz file: {file_name}")


def default_month_file(lines: DataFrame, service: str = "green", month: str = "2019-10") -> str:
    """Lowest file name of one service and month."""
    row = (lines.where(csv_lines.base_name("file_name").startswith(f"{service}_tripdata_{month}"))
           .agg(F.min("file_name").alias("f")).first())
    return row.f


def load_file_frame(lines: DataFrame, file_name: str) -> DataFrame:
    """One file's data lines bound by header name, types inferred per column.

    ``lpep_*`` times become timestamps; every other column is ``bigint``
    when all its values are integers, ``double`` for other numbers or no
    values, and text otherwise.
    """
    one = csv_lines.file_lines(lines.where(F.col("file_name") == file_name))
    names, width = csv_lines.header_layout(one)
    text = csv_lines.parse_by_header(one, names, keep=(), width=width)
    infer = [n for n in names if n not in ("lpep_pickup_datetime", "lpep_dropoff_datetime")]
    types = csv_lines.infer_text_types(text, infer, timestamps=False)
    cols = []
    for n in names:
        if n in ("lpep_pickup_datetime", "lpep_dropoff_datetime"):
            cols.append(parse_timestamp(n).alias(n))
        else:
            cols.append(F.col(n).cast(types[n]).alias(n))
    return text.select(*cols)


def load_month_csv_to_database(spark: SparkSession, root: str, file_name: str | None = None,
                               url: str | None = None, properties: dict | None = None,
                               batch_size: int = 100_000) -> DataFrame:
    """Replace the table named after one CSV file's stem with its rows.

    With ``url`` the table is written over JDBC in batches of
    ``batch_size`` rows; otherwise it replaces a catalog table.
    """
    use_utc(spark)
    lines = tables.read_csv_lines(spark, root)
    file_name = file_name or default_month_file(lines)
    name = table_name_for(file_name)
    frame = load_file_frame(lines, file_name)
    if url is not None:
        write_jdbc(frame, url, name, mode="overwrite", batch_size=batch_size,
                   properties=properties)
        return spark.read.jdbc(url, f'"{name}"', properties=properties or {})
    # Catalog names allow letters, digits and '_' only.
    catalog_name = re.sub(r"[^A-Za-z0-9_]", "_", name)
    return materialize_table(frame, catalog_name)


# --- Parquet append and the zone lookup ---------------------------------

def append_parquet_to_table(spark: SparkSession, root: str, source: str = "green_trips",
                            table: str | None = None) -> DataFrame:
    """Append all rows of one trip table to a target table; report counts."""
    df = tables.scan_parquet(spark, tables.table_path(root, source))
    name = table or f"{source}_appended"
    path = f"{output_root(spark)}/{name}/{run_key(root)}"
    return append_to_table(df, name, path)


def load_zone_lookup(spark: SparkSession, root: str, table: str = "taxi_zone_lookup") -> DataFrame:
    """Write the zone lookup as a typed table, values kept as stored."""
    zones = tables.read_zones(spark, root).select(
        F.col("locationid").cast("bigint").alias("locationid"),
        "borough", "zone", "service_zone")
    return materialize_table(zones, table)


def scan_trip_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Delivered trip lines bound by header name, types inferred per column."""
    use_utc(spark)
    lines = csv_lines.file_lines(tables.read_csv_lines(spark, root))
    names, width = csv_lines.header_layout(lines)
    text = csv_lines.parse_by_header(lines, names, keep=("file_name",), width=width)
    types = csv_lines.infer_text_types(text, names)
    cols = [F.col("file_name")]
    for n in names:
        c = F.col(n)
        cols.append((parse_timestamp(c) if types[n] == "timestamp" else c.cast(types[n])).alias(n))
    return text.select(*cols)
