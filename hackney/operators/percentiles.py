"""Exact and approximate percentiles per group.

Exact percentiles interpolate linearly: with the group's n values sorted
ascending, percentile p sits at position p(n-1).  Spark's ``percentile``
aggregate keeps a value-to-count map per group, so the values are first
counted per (group, value).  That pre-aggregation runs map-side, which
turns a hot group of billions of rows into its distinct values before
anything is shuffled; the percentile then weighs each value by its
count.  Durations in seconds and fares in cents keep the distinct set of
a group bounded.

Approximate percentiles use Spark's ``percentile_approx`` summaries,
whose size is bounded by the accuracy, not by the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE = "_v"
WEIGHT = "_w"


def value_counts(df: DataFrame, keys: Sequence[str], value: str | Column) -> DataFrame:
    """Rows per (group, value), NULL values included, as ``_v`` and ``_w``."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*keys, v.alias(VALUE))
              .groupBy(*keys, VALUE)
              .agg(F.count(F.lit(1)).alias(WEIGHT)))


def weighted_percentiles(percentages: Sequence[float]) -> Column:
    """Array of interpolated percentiles over ``value_counts`` rows."""
    return F.percentile(F.col(VALUE).cast("double"), list(percentages), F.col(WEIGHT))


def weighted_rows() -> Column:
    """Number of input rows behind the ``value_counts`` rows of a group."""
    return F.sum(WEIGHT)


def weighted_non_null() -> Column:
    """Number of non-NULL values behind the ``value_counts`` rows of a group."""
    return F.coalesce(F.sum(F.when(F.col(VALUE).isNotNull(), F.col(WEIGHT))), F.lit(0)).cast("bigint")


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str | Column,
                      percentages: Sequence[float], names: Sequence[str],
                      count_name: str | None = None) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per group of ``keys``.

    NULL values are ignored; only groups with a non-NULL value appear.
    If ``count_name`` is given, the number of non-NULL values is returned
    under that name.
    """
    v = F.col(value) if isinstance(value, str) else value
    counted = value_counts(df.where(v.isNotNull()), keys, v)
    aggs = [weighted_percentiles(percentages).alias("_p")]
    if count_name:
        aggs.append(weighted_rows().alias(count_name))
    out = counted.groupBy(*keys).agg(*aggs)
    cols = [*keys]
    if count_name:
        cols.append(count_name)
    cols += [F.col("_p")[i].alias(n) for i, n in enumerate(names)]
    return out.select(*cols)


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str | Column,
                       percentages: Sequence[float], names: Sequence[str],
                       accuracy: int = 1000, count_name: str | None = None) -> DataFrame:
    """Approximate percentiles: each result is a value of the group.

    The rank of a result is within ``n / accuracy`` of ``ceil(p n)``.
    Memory per group is bounded by the accuracy, and the summaries merge
    map-side before the shuffle.
    """
    v = F.col(value) if isinstance(value, str) else value
    aggs = [F.percentile_approx(v.cast("double"), list(percentages), accuracy).alias("_p")]
    if count_name:
        aggs.append(F.count(v).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys] + ([count_name] if count_name else [])
    return out.select(*cols, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
