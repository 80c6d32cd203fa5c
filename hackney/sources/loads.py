"""Stored tables whose partitions are replaced all at once.

A table is a folder of numbered loads.  Each load holds rows, in folders
by partition, and may list partitions that it replaces: what earlier loads
hold of them no longer counts.  A load is written aside and then renamed to
its number, so readers see all of it or nothing, and a load that was
interrupted is never seen.  Earlier rows stay on disk, where running
queries may still read them.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hackney.operators.layout import partition_for_write
from hackney.sources.sinks import complete_output, path_exists, publish_folder

# Lists the partitions that a load replaces; hidden from readers of its rows.
REPLACED = "_replaced"


def load_count(spark: SparkSession, path: str) -> int:
    """How many loads the table at ``path`` has."""
    count = 0
    while path_exists(spark, f"{path}/load={count}"):
        count += 1
    return count


def partition_label(keys: Sequence[str]) -> Column:
    """One text that names the partition of a row."""
    return F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("-")) for k in keys])


def replaced_partitions(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Every list of replaced partitions, with the number of its ``load``; None without any.

    ``schema`` names what ``replace_partitions`` was given beside the keys.
    """
    lists = [(load, f"{path}/load={load}/{REPLACED}") for load in range(load_count(spark, path))]
    found = None
    for load, folder in lists:
        if complete_output(spark, folder):
            rows = spark.read.json(folder, schema="partition string" + (f", {schema}" if schema else ""))
            rows = rows.withColumn("load", F.lit(load))
            found = rows if found is None else found.union(rows)
    return found


def without_replaced(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """The ``rows`` of all loads that still count, without their column ``load``.

    The filter is on partition columns alone, so files of replaced
    partitions are not opened.
    """
    replaced = replaced_partitions(rows.sparkSession, path)
    if replaced is not None:
        by_load: dict[int, list[str]] = {}
        for row in replaced.select("load", "partition").collect():  # partitions, not rows
            by_load.setdefault(row["load"], []).append(row["partition"])
        for load, labels in by_load.items():
            rows = rows.where(~((F.col("load") < load) & partition_label(keys).isin(labels)))
    return rows.drop("load")


def read_loads(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The present rows of the table at ``path``; none if it has no load yet."""
    if not load_count(spark, path):
        return spark.createDataFrame([], schema)
    return without_replaced(spark.read.schema(schema).parquet(path), path, keys).select(*schema.names)


def replace_partitions(rows: DataFrame, path: str, keys: Sequence[str], replaced: DataFrame,
                       load: int) -> bool:
    """Add ``rows`` as load number ``load``, in place of the partitions ``replaced``.

    ``replaced`` has one row for each partition, with the ``keys`` and, if
    wanted, further columns to keep with it; a partition may end up
    without rows.  False if another session has taken the number, and
    with it perhaps changed what ``rows`` were made from.
    """
    spark, work = rows.sparkSession, f"{path}/_work/{uuid4().hex}"
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    (partition_for_write(rows, keys, sizes, spread).write.partitionBy(*keys).parquet(work))
    others = [F.col(c) for c in replaced.columns if c not in keys]
    (replaced.select(partition_label(keys).alias("partition"), *others).coalesce(1)
     .write.json(f"{work}/{REPLACED}"))
    return publish_folder(spark, work, f"{path}/load={load}")
