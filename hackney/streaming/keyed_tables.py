"""Tables with one row for each key that a stream keeps current.

Every micro-batch adds its rows in a folder of its own; a batch that is
repeated after a failure replaces it.  Once there are many, all rows are
merged into one sorted version, which counts from the moment it is renamed
into place.  Later batches go next to it, so a reader merges one version
with a few batches, however long the stream has been running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hackney.sources.sinks import child_names, path_exists, publish_folder

MERGE_EVERY = 20

Merge = Callable[[DataFrame], DataFrame]


def newest_by(keys: Sequence[str], version: str = "batch") -> Merge:
    """Of each key the row of the highest ``version``."""
    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        newest = F.max_by(F.struct(*others), F.col(version)).alias("_newest")
        return rows.groupBy(*keys).agg(newest).select(
            *keys, *[F.col(f"_newest.{c}").alias(c) for c in others]).select(*rows.columns)
    return merge


def sums_by(keys: Sequence[str]) -> Merge:
    """All other columns summed for each key; NULL only where all are."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[
            F.sum(c).alias(c) for c in rows.columns if c not in keys])
    return merge


def _merged_versions(spark: SparkSession, path: str) -> list[int]:
    """The last batch of each merged version, ascending."""
    if not path_exists(spark, path):
        return []
    return sorted(int(name.removeprefix("upto=")) for name in child_names(spark, path)
                  if name.startswith("upto="))


def _read(spark: SparkSession, path: str, schema: StructType, merge: Merge, upto: int) -> DataFrame:
    folders = [f"{path}/upto={upto}", f"{path}/after={upto}"]
    found = [spark.read.schema(schema).parquet(f).select(*schema.names)
             for f in folders if path_exists(spark, f)]
    if not found:
        return spark.createDataFrame([], schema)
    rows = found[0] if len(found) == 1 else found[0].union(found[1])
    return merge(rows)


def read_keyed(spark: SparkSession, path: str, schema: StructType, merge: Merge) -> DataFrame:
    """The present rows of the table at ``path``, one for each key."""
    return _read(spark, path, schema, merge, max(_merged_versions(spark, path), default=-1))


def add_batch(rows: DataFrame, path: str, batch_id: int, keys: Sequence[str], merge: Merge,
              merge_every: int = MERGE_EVERY) -> None:
    """Add the ``rows`` of a micro-batch, and merge the table after every few batches.

    ``merge`` makes one row for each of ``keys`` and must not depend on how
    rows were merged before.
    """
    spark = rows.sparkSession
    before = max((v for v in _merged_versions(spark, path) if v < batch_id), default=-1)
    rows.write.mode("overwrite").parquet(f"{path}/after={before}/batch_id={batch_id}")
    if batch_id - before >= merge_every:
        work = f"{path}/_work/{uuid4().hex}"
        (_read(spark, path, rows.schema, merge, before).repartitionByRange(*keys)
         .sortWithinPartitions(*keys).write.parquet(work))
        # After a failure the version may be there already, with the same rows.
        publish_folder(spark, work, f"{path}/upto={batch_id}")
