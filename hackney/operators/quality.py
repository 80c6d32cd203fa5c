"""Data-quality checks that return the offending rows or values.

Each check is a plain DataFrame: empty means the check passes.  The
failure count of a check is the row count of its result, as in
generic warehouse data tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.operators.joins import bounded_broadcast


def check_unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count."""
    return (df.select(column).where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationship(df: DataFrame, column: str, parent: DataFrame,
                       field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent.field``."""
    keys = bounded_broadcast(parent.select(F.col(field).alias("_parent_key")).distinct())
    return (df.where(F.col(column).isNotNull())
              .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence,
                          count_name: str = "rows") -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its count."""
    return (df.select(column)
              .where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))
