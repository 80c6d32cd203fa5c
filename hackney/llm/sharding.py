"""Reproducible shuffles of a corpus into shards.

Rows are numbered 0 to n - 1, and a Feistel network permutes the numbers.
The network works on a grid of slightly more than n cells; a number that
lands outside the table is sent through again until it falls inside
(cycle walking).  Shard and slot then follow from a row's number by
arithmetic alone, so any task can compute them, in any order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.operators.joins import bounded_broadcast
from hackney.sources.tables import scan_parquet, table_path

SHARDS = 24
ROUNDS = 6

# Rows are numbered within buckets; a bucket is sorted by one task.
BUCKETS = 1 << 16

# Row numbers that one task ranks together.
BLOCK_ROWS = 1 << 12


def number_rows(docs: DataFrame, order_by: Sequence[str], number: str = "row_number") -> DataFrame:
    """``docs`` with row numbers from 0 that depend on the columns ``order_by`` alone.

    The columns should tell rows apart; which of several equal rows comes
    first is open.  A column named ``number`` is replaced.
    """
    keyed = docs.withColumn("_bucket", F.pmod(F.xxhash64(*order_by), F.lit(BUCKETS)))
    sizes = keyed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    # At most BUCKETS rows, whatever the size of the table.
    before = F.broadcast(sizes.select(
        "_bucket", (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size"))
        .alias("_before")))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    return (keyed.withColumn("_place", place).join(before, "_bucket")
            .withColumn(number, F.col("_before") + F.col("_place") - 1)
            .select(*_other_columns(docs, number), number))


def number_stored_rows(docs: DataFrame, number: str = "row_number") -> DataFrame:
    """``docs`` with row numbers from 0 in the order in which files hold the rows.

    ``docs`` must be read from Parquet files as it is.  Nothing is sorted
    or shuffled but one row for each file.  A column named ``number`` is
    replaced.
    """
    placed = docs.select(*_other_columns(docs, number), F.col("_metadata.file_name").alias("_file"),
                         F.col("_metadata.row_index").alias("_index"))
    sizes = placed.groupBy("_file").agg(F.count("*").alias("_size"))
    before = bounded_broadcast(sizes.select(
        "_file", (F.sum("_size").over(Window.orderBy("_file")) - F.col("_size")).alias("_before")))
    return (placed.join(before, "_file")
            .withColumn(number, F.col("_before") + F.col("_index"))
            .drop("_file", "_index", "_before"))


def _other_columns(docs: DataFrame, name: str) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns if c != name]


def _scattered(value: Column, rows: int, columns: int, seed: int) -> Column:
    """One pass of the network over a grid of ``rows`` times ``columns`` cells."""
    def turn(cell: Column, key: Column) -> Column:
        moved = F.pmod(cell["x"] + F.pmod(F.xxhash64(key, cell["y"]), cell["height"]),
                       cell["height"])
        return F.struct(cell["y"].alias("x"), moved.alias("y"),
                        cell["width"].alias("height"), cell["height"].alias("width"))

    start = F.struct(F.floor(value / columns).alias("x"), (value % columns).alias("y"),
                     F.lit(rows).cast("long").alias("height"),
                     F.lit(columns).cast("long").alias("width"))
    keys = F.array(*[F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)])
    return F.aggregate(keys, start, turn, lambda cell: cell["x"] * columns + cell["y"])


def permuted(spark: SparkSession, value: Column, size: int, seed: int = 0) -> Column:
    """A permutation of the whole numbers below ``size``, applied to ``value``.

    The grid has fewer than sqrt(size) + 1 cells too many.  They are
    followed beforehand to learn how often a number may have to be sent
    through again.
    """
    rows = max(1, math.isqrt(max(size - 1, 0)) + 1)
    columns = max(1, -(-size // rows))
    outside = spark.range(size, rows * columns).select("id", F.col("id").alias("at"))
    again = 0
    while outside.limit(1).count():
        again += 1
        outside = outside.select("id", _scattered(F.col("at"), rows, columns, seed).alias("at"))
        # Cycles that lie outside altogether are never entered.
        outside = outside.where((F.col("at") >= size) & (F.col("at") != F.col("id")))
    first = _scattered(value.cast("long"), rows, columns, seed)
    if not again:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(again)), first, lambda at, _: F.when(
        at < size, at).otherwise(_scattered(at, rows, columns, seed)))


def _ranked(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``_rank``: how many rows of the same ``_key`` have a lower ``order``."""
    blocked = rows.withColumn("_block", F.floor(F.col(order) / BLOCK_ROWS))
    sizes = blocked.groupBy("_key", "_block").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy("_key").orderBy("_block")
    before = sizes.select(F.col("_key").alias("_k"), F.col("_block").alias("_b"),
                          (F.sum("_size").over(earlier) - F.col("_size")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_key", "_block").orderBy(order))
    return (blocked.withColumn("_within", within)
            .join(before, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_block") == F.col("_b")))
            .select(*rows.columns, (F.col("_before") + F.col("_within") - 1).alias("_rank")))


def shuffle_within(numbered: DataFrame, size: int, key: str, seed: int = 0,
                   number: str = "row_number") -> DataFrame:
    """``numbered`` with its row numbers shuffled among all rows of equal ``key``.

    ``size`` is the number of rows.  A row may get any number that a row of
    its key had, however far away, so the keys in order of the numbers stay
    as they were.  NULL is a key of its own.
    """
    old = numbered.select(F.col(number).alias("_old"), F.col(key).alias("_key"))
    drawn = old.withColumn("_drawn", permuted(numbered.sparkSession, F.col("_old"), size, seed))
    places = _ranked(old, "_old").select(
        F.col("_old").alias("_new"), F.col("_key").alias("_k"), F.col("_rank").alias("_r"))
    moves = (_ranked(drawn, "_drawn")
             .join(places, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_rank") == F.col("_r")))
             .select("_old", "_new"))
    return (numbered.join(moves, F.col(number) == F.col("_old"))
            .withColumn(number, F.col("_new")).drop("_old", "_new"))


def assign_shards(numbered: DataFrame, size: int, shards: int = SHARDS, seed: int = 0,
                  window: int | None = None, number: str = "row_number") -> DataFrame:
    """``numbered`` with ``shard`` and ``slot`` in place of its row numbers.

    ``size`` is the number of rows.  Shards differ by one row at most, and
    the slots of each run from 0 without gaps.  With a ``window``, rows are
    shuffled only among so many neighbours: all shards, read side by side,
    then follow the order of the rows.  Columns named ``shard`` or ``slot``
    are replaced.
    """
    spark, row = numbered.sparkSession, F.col(number)
    window = min(window or size, size) or 1
    whole = size - size % window
    place = permuted(spark, row % window, window, seed) + (row - row % window)
    if whole < size:
        place = F.when(row < whole, place).otherwise(
            permuted(spark, row - whole, size - whole, seed) + whole)
    return deal_in_turn(numbered.withColumn(number, place), shards, number)


def deal_in_turn(numbered: DataFrame, shards: int = SHARDS,
                 number: str = "row_number") -> DataFrame:
    """``numbered`` with ``shard`` and ``slot`` in place of its row numbers, each shard in turn."""
    row = F.col(number)
    return numbered.withColumns({"shard": (row % shards).cast("int"),
                                 "slot": F.floor(row / shards)}).drop(number)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, checksum, shard and slot.

    Shards hold equal numbers of rows (law ``rows``), so a further shard
    would change them all and ``grown_shard`` is NULL.
    """
    text = F.coalesce("text", F.lit(""))
    docs = scan_parquet(spark, table_path(data_dir, "documents"))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    numbered = number_rows(rows, ["doc_id"])
    return assign_shards(numbered, docs.count()).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
