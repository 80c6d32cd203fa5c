"""Physical layout of rows before they are compared or written.

Writing a table partitioned by a key (a day, a month) creates at least
one file per key value and task.  Hash-partitioning the rows by the key
gives one file per value, written in parallel across tasks; but a value
holding a large share of the rows would then be written by a single
task.  ``partition_for_write`` uses the row count per key value (a short
list: days or months, not rows) to spread each value over
``ceil(rows / rows_per_file)`` tasks by a hash of the row.

``spread_in_order`` deals rows out by ranges of a column, such as a time,
so that tasks stay small however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.operators.joins import bounded_broadcast

ROWS_PER_FILE = 2_000_000
ROWS_PER_TASK = 500_000


def spread_in_order(df: DataFrame, column: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Repartition ``df`` by ranges of ``column``, with about ``rows_per_task`` rows at most in each.

    Rows of equal ``column`` meet in one task.  Adaptive execution would
    join ranges by their compressed size, which says little about memory.
    """
    ranges = max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / rows_per_task))
    return df.repartitionByRange(ranges, column)


def partition_for_write(df: DataFrame, keys: Sequence[str], sizes: DataFrame,
                        spread_by: Column, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Repartition ``df`` by ``keys`` with hot key values split over several tasks.

    ``sizes`` holds one row per key value with its row count in ``n``
    (an upper bound is fine); ``spread_by`` is a column that varies
    within a key value (for example a row fingerprint).
    """
    # An explicit partition count keeps adaptive execution from packing
    # all small key values into one task, which would write every file
    # serially.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = sizes.select(*[F.col(k).alias(f"_{k}") for k in keys],
                         F.ceil(F.col("n") / rows_per_file).alias("_splits"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return (df.join(bounded_broadcast(split), same, "left")
            .repartition(tasks, *[F.col(k) for k in keys],
                         F.pmod(F.xxhash64(spread_by), F.coalesce("_splits", F.lit(1))))
            .select(*[F.col(f"`{c}`") for c in df.columns]))
