"""CSV deliveries held as a line table: (file_name, line_number, line).

Monthly trip files arrive as text; landing them as one row per line keeps
the file name and line number of every record and lets Spark parse the
text in parallel with ``from_csv``.  Line 1 of each file is its header.

Two bindings are offered:

* by position, against a declared column list (the external-table view);
* by the header's names, joining each data line to its file's header
  line (a small, size-checked broadcast: one row per file).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.functions.scalar import is_decimal_text, is_int_text, is_time_text
from hackney.operators.joins import bounded_broadcast



def file_lines(lines: DataFrame) -> DataFrame:
    """Distinct (file_name, line_number, line): a redelivered file counts once.

    Lines repeated inside a file have their own line numbers and stay.
    """
    return lines.select("file_name", "line_number", "line").distinct()


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_number") > 1)


def header_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_number") == 1).select(
        "file_name", F.col("line").alias("_header")).distinct()


def service_of(file_name: str | Column) -> Column:
    """``green`` or ``yellow`` from a ``<service>_tripdata_...`` file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^([a-z]+)_tripdata_", 1)


def file_month_of(file_name: str | Column) -> Column:
    """The ``yyyy-MM`` of a monthly file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"_tripdata_([0-9]{4}-[0-9]{2})", 1)


def base_name(file_name: str | Column) -> Column:
    """File name without folders and without a trailing ``.gz``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(F.regexp_extract(c, r"([^/]*)$", 1), r"\.gz$", "")


def _generic_schema(n: int) -> str:
    return ", ".join(f"c{i} string" for i in range(n))


def parse_positional(lines: DataFrame, columns: Sequence[str],
                     keep: Sequence[str] = ("file_name", "line_number")) -> DataFrame:
    """Bind the first ``len(columns)`` fields of each data line by position.

    Empty fields are NULL and surplus trailing fields are ignored; every
    value stays text.
    """
    parsed = F.from_csv(F.col("line"), _generic_schema(len(columns)))
    return (data_lines(lines)
            .select(*keep, parsed.alias("_r"))
            .select(*keep, *[F.col(f"_r.c{i}").alias(n) for i, n in enumerate(columns)]))


def parse_by_header(lines: DataFrame, wanted: Sequence[str] | None = None,
                    keep: Sequence[str] = ("file_name", "line_number"),
                    width: int | None = None, header: str | None = None) -> DataFrame:
    """Bind each data line's fields by its file's header names.

    ``wanted`` lists the columns to return (NULL where a file's header
    lacks them); by default every column named by some header.  Lines are
    parsed into as many fields as the widest header has (``width``, found
    from the headers when not given); fields beyond it are surplus and
    ignored.  Values stay text.  ``header`` names a column to return the
    header's names in.
    """
    if wanted is None or width is None:
        names, found = header_layout(lines)
        wanted = names if wanted is None else wanted
        width = found if width is None else width
    max_fields = max(width, 1)
    headers = bounded_broadcast(header_lines(lines))
    values = F.from_csv(F.col("line"), _generic_schema(max_fields))
    joined = (data_lines(lines).join(headers, "file_name", "inner")
              .select(*keep, F.split(F.col("_header"), ",").alias("_names"),
                      values.alias("_r")))
    arr = F.array(*[F.col(f"_r.c{i}") for i in range(max_fields)])
    joined = joined.select(*keep, "_names", arr.alias("_vals"))
    cols = [F.col("_names").alias(header)] if header else []
    for name in wanted:
        pos = F.array_position(F.col("_names"), name)
        cols.append(F.when(pos > 0, F.try_element_at(F.col("_vals"), pos.cast("int")))
                    .alias(name))
    return joined.select(*keep, *cols)


def header_layout(lines: DataFrame) -> tuple[list[str], int]:
    """Column names across all headers (first-seen order) and the widest header.

    Only one row per distinct header field reaches the Spark driver.
    """
    rows = (header_lines(lines)
            .select(F.posexplode(F.split("_header", ",")).alias("pos", "name"))
            .groupBy("name").agg(F.min("pos").alias("pos"), F.max("pos").alias("last"))
            .orderBy("pos", "name").collect())
    width = max((r["last"] for r in rows), default=-1) + 1
    return [r.name for r in rows], width


def header_columns(lines: DataFrame) -> list[str]:
    """Column names across all headers, in first-seen order."""
    return header_layout(lines)[0]


def infer_text_types(parsed: DataFrame, columns: Sequence[str],
                     timestamps: bool = True) -> dict[str, str]:
    """Infer a SQL type per text column from all its values in one pass.

    A column whose non-NULL values are all integers is ``bigint``; all
    plain decimals ``double``; with ``timestamps``, all
    ``yyyy-MM-dd HH:mm:ss`` texts ``timestamp``; no value at all
    ``double``; otherwise ``string``.  Only one row of flags reaches the
    Spark driver.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [F.bool_and(F.coalesce(is_int_text(v), F.lit(True))).alias(f"i{i}"),
                 F.bool_and(F.coalesce(is_decimal_text(v), F.lit(True))).alias(f"d{i}"),
                 F.bool_and(F.coalesce(is_time_text(v), F.lit(True))).alias(f"t{i}"),
                 F.count(v).alias(f"n{i}")]
    flags = parsed.agg(*aggs).first()
    types = {}
    for i, c in enumerate(columns):
        if not flags[f"n{i}"]:
            types[c] = "double"
        elif flags[f"i{i}"]:
            types[c] = "bigint"
        elif flags[f"d{i}"]:
            types[c] = "double"
        elif timestamps and flags[f"t{i}"]:
            types[c] = "timestamp"
        else:
            types[c] = "string"
    return types
