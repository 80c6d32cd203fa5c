"""Running maxima over a long ordered sequence, computed in parallel.

A running maximum over, say, one topic partition in offset order is a
window with no partition key to spread it: a single task would read the
whole sequence.  Here the sequence is cut into blocks of consecutive
positions.  The maximum of each block is computed in parallel, a prefix
maximum over the block maxima gives what every block inherits from the
blocks before it, and the running maximum inside each block is a window
partitioned by block.  Many small blocks are themselves cut into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
               value: str, out: str, grouped_blocks: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` of earlier rows in ``order`` per ``keys``.

    ``block`` must be non-decreasing along ``order`` within each key (for
    example ``offset div 1_000_000``).  Rows with a NULL ``value`` are
    ignored as predecessors; the first row of a key gets NULL.  With
    ``grouped_blocks``, so many consecutive values of ``block``, a whole
    number, form a block in the prefix maximum over blocks.
    """
    b = df.withColumn("_blk", block)
    block_max = b.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    if grouped_blocks:
        inherited = max_before(
            block_max.withColumnRenamed("_blk", "_part"), keys, ["_part"],
            F.floor(F.col("_part") / grouped_blocks), "_bmax", "_before",
        ).select(*keys, F.col("_part").alias("_blk"), F.col("_before").alias("_inherit"))
    else:
        w_blocks = (Window.partitionBy(*keys).orderBy("_blk")
                    .rowsBetween(Window.unboundedPreceding, -1))
        inherited = block_max.select(*keys, "_blk",
                                     F.max("_bmax").over(w_blocks).alias("_inherit"))
    w_rows = (Window.partitionBy(*keys, "_blk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = b.withColumn("_local", F.max(value).over(w_rows))
    return (local.join(inherited, [*keys, "_blk"], "left")
            .withColumn(out, F.greatest("_local", "_inherit"))
            .drop("_blk", "_local", "_inherit"))
