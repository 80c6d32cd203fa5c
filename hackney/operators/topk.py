"""Sorting and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Spark plans this as ``TakeOrderedAndProject``: each partition keeps
    its own k best rows and only those reach the final merge, so no full
    sort or shuffle of the input happens.  Callers pass tie-breakers in
    ``order`` to make the result deterministic.
    """
    return df.orderBy(*order).limit(k)


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Total order over all rows (range-partitioned sort)."""
    return df.orderBy(*order)
