"""Small relational building blocks used across the jobs.

Each is a thin, named composition of DataFrame operations, kept here so the
jobs read as the questions they answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename: output name to input column or expression."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out)
                       for out, src in mapping.items()])


def project_present(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    have = {c.lower(): c for c in df.columns}
    return df.select(*[have[w.lower()] for w in wanted if w.lower() in have])


def add_constants(df: DataFrame, values: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add constant columns: name to (value, SQL type)."""
    return df.withColumns({n: F.lit(v).cast(t) for n, (v, t) in values.items()})


def _ts(value) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def filter_period(df: DataFrame, cols: str | Sequence[str], start, end) -> DataFrame:
    """Rows whose timestamp columns all lie in the half-open range [start, end)."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    cond = None
    for c in cols:
        part = (F.col(c) >= _ts(start)) & (F.col(c) < _ts(end))
        cond = part if cond is None else cond & part
    return df.where(cond)


def filter_calendar(df: DataFrame, ts: str, year: int, month: int | None = None,
                    day: int | None = None) -> DataFrame:
    """One UTC year, month or day, expressed as a range so it reaches the scan."""
    if month is None:
        start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    elif day is None:
        start = dt.date(year, month, 1)
        end = dt.date(year + (month == 12), month % 12 + 1, 1)
    else:
        start = dt.date(year, month, day)
        end = start + dt.timedelta(days=1)
    return filter_period(df, ts, start, end)


def filter_having(df: DataFrame, keys: Sequence[str], agg: Column,
                  condition) -> DataFrame:
    """Groups whose aggregate satisfies ``condition``; only the keys are returned."""
    return (df.groupBy(*keys).agg(agg.alias("_agg"))
              .where(condition(F.col("_agg"))).select(*keys))


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the row count (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "rows") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str | Column], col: str | Column,
           name: str = "total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def max_by_group(df: DataFrame, keys: Sequence[str | Column], cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.max(c).alias(f"max_{c}") for c in cols])


def union_services(frames: Mapping[str, DataFrame], column: str = "service_type") -> DataFrame:
    """Union feeds by column name, tagging each row with its service; keeps repeats."""
    out = None
    for service, df in frames.items():
        tagged = df.withColumn(column, F.lit(service))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def percentile_over(df: DataFrame, col: str, percentages: Sequence[float],
                    keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Exact interpolated percentiles of each group, repeated on every row."""
    w = Window.partitionBy(*keys)
    p = F.percentile(F.col(col).cast("double"), list(percentages)).over(w)
    return df.withColumn("_p", p).withColumns(
        {n: F.col("_p")[i] for i, n in enumerate(names)}).drop("_p")
