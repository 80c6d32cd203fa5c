"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first row in ``order``.

    Without an order, rows are ranked by all non-key columns in schema
    order, ascending with NULLs last, which makes the survivor
    deterministic.  Spark plans ``row_number() == 1`` with a partial
    per-key limit before the shuffle, so repeated rows are dropped
    map-side.
    """
    if order is None:
        order = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    if not order:
        order = [F.lit(1)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def dedup_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows by ``keys``, NULLs comparing equal; survivor arbitrary."""
    return df.dropDuplicates(list(keys))
