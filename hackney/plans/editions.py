"""Corrections to trip files that were loaded before.

The history load only inserts, so a file that is delivered again with
corrections changes nothing there.  This job brings the history to where
it would be if each such file had always held its newest edition.  Only
days that differ are written, each replaced as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schemas
from hackney.config import output_root, run_key, use_utc
from hackney.operators.joins import bounded_broadcast
from hackney.plans.ingest import (
    first_file_rows,
    ingest_csv_months,
    parse_typed,
    read_history,
    service_files,
    stamp_lineage,
)
from hackney.sources import tables
from hackney.sources.loads import load_count, replace_partitions


def newest_editions(lines: DataFrame, reissued: DataFrame) -> DataFrame:
    """``lines`` with every file that ``reissued`` holds replaced by its new edition."""
    names = bounded_broadcast(reissued.select("file_name").distinct())
    return lines.join(names, "file_name", "left_anti").unionByName(reissued.select(*lines.columns))


def _days(rows: DataFrame) -> DataFrame:
    """Per day: a checksum that tells different sets of rows apart."""
    each = F.xxhash64(*[F.col(c) for c in sorted(rows.columns)]).cast("decimal(20,0)")
    return rows.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rows"), F.sum(each).alias("sum"))


def apply_reissued_files(spark: SparkSession, lines: DataFrame, reissued: DataFrame, service: str,
                         history_path: str) -> DataFrame:
    """Bring the history at ``history_path`` to the newest editions of its files; return it.

    A trip's new values replace the old ones, a trip that is in no file any
    more goes, and one that an earlier file now holds is listed under that
    file.  Both tables hold lines of CSV files.  Days are compared with
    what is stored, so a second run writes nothing.
    """
    use_utc(spark)
    new = service_files(reissued, service)
    names = bounded_broadcast(new.select("file_name").distinct())
    old = service_files(lines, service).join(names, "file_name", "left_semi")
    pickup = F.to_date(schemas.TIME_COLUMNS[service][0]).alias("pickup_date")
    days = bounded_broadcast(parse_typed(old.union(new), service).select(pickup).distinct()
                             .checkpoint().withColumnRenamed("pickup_date", "_day"))
    on_these_days = F.col("pickup_date").eqNullSafe(F.col("_day"))

    # A trip's key covers its pickup time, so other days hold no copy of it.
    stamped = stamp_lineage(parse_typed(service_files(newest_editions(lines, reissued), service),
                                        service), service)
    wanted = first_file_rows(stamped.join(days, on_these_days, "left_semi")).checkpoint()
    while True:
        load = load_count(spark, history_path)
        stored = (read_history(spark, history_path, wanted.schema).select(*wanted.columns)
                  .join(days, on_these_days, "left_semi"))
        a, b = _days(wanted).alias("a"), _days(stored).alias("b")
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("pickup_date", "rows", "sum")]
        changed = (a.join(b, same[0], "full")
                   .where(~(same[1] & same[2]))
                   .select(F.coalesce("a.pickup_date", "b.pickup_date").alias("pickup_date"))
                   .checkpoint())
        if changed.isEmpty():
            break
        rows = wanted.join(bounded_broadcast(changed.withColumnRenamed("pickup_date", "_day")),
                           on_these_days, "left_semi")
        if replace_partitions(rows, history_path, ["pickup_date"], changed, load):
            break
    return read_history(spark, history_path, wanted.schema)


def apply_reissued_csv_months(spark: SparkSession, root: str, service: str = "green",
                              history_path: str | None = None) -> DataFrame:
    """The trip history of one service after its reissued monthly files were applied.

    The history is loaded first where there is none.
    """
    path = history_path or f"{output_root(spark)}/{service}_corrected_history/{run_key(root)}"
    lines = tables.read_csv_lines(spark, root)
    if not load_count(spark, path):
        ingest_csv_months(spark, lines, service, path)
    reissued = tables.read_csv_lines(spark, root, tables.REISSUED_CSV_LINES)
    history = apply_reissued_files(spark, lines, reissued, service, path)
    return history.select("unique_row_id", "filename", *schemas.CSV_COLUMNS[service], "pickup_date")
