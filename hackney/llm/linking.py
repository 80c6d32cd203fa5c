"""Links between similar rows, and the groups that links form.

Rows that may be similar share a bucket.  Pairs are compared inside the
task that holds a bucket and never leave it: a task passes on only which
rows hang together, at most one link per row.  A bucket of many rows is
dealt into blocks, and each pair of blocks is compared by a task of its
own, so no bucket has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.operators.joins import bounded_broadcast

# Rows of one bucket that are compared at a time; larger buckets are split.
BLOCK_ROWS = 1000


def deal_buckets(rows: DataFrame, bucket: str = "bucket",
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with a column ``pairing`` that is equal for rows to compare.

    The rows of a pairing are next to each other in one partition; those
    that are alone in theirs are left out.  A bucket of several blocks has a
    pairing for each block and for each two blocks; in the latter, where
    ``across`` is true, only rows of different ``block`` are still to be
    compared.  A row's block follows from its ``id``, so a task that runs
    again deals its rows as before.
    """
    # Counts are summed before they are shuffled, so no task reads a whole large bucket.
    large = bounded_broadcast(rows.groupBy(bucket).agg(F.count("*").alias("_size"))
                              .where(F.col("_size") > block_rows).checkpoint())
    blocks = F.coalesce(F.ceil(F.col("_size") / block_rows), F.lit(1)).cast("int")
    own = F.when(blocks == 1, 0).otherwise(F.pmod(F.xxhash64("id"), blocks)).cast("int")
    dealt = (rows.join(large, bucket, "left").withColumns({"block": own, "_blocks": blocks})
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumns({"across": F.col("block") != F.col("_other"), "pairing": F.xxhash64(
                 bucket, F.least("block", "_other"), F.greatest("block", "_other"))}))
    together = F.count("*").over(Window.partitionBy("pairing"))  # two blocks at most
    return (dealt.withColumn("_together", together).where("_together > 1")
            .drop(bucket, "_size", "_blocks", "_other", "_together")
            .sortWithinPartitions("pairing"))


def whole_pairings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables that never cut a ``pairing`` in two."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        key = table["pairing"].to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None:
        yield rest


def pairs(key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions with equal values in the sorted ``key``, in portions."""
    ends = np.searchsorted(key, key, "right")
    one, step = np.arange(len(key)), 1
    while len(one := one[one + step < ends[one]]):
        yield one, one + step
        step += 1


def lowest_reachable(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the lowest that links lead to."""
    lowest = np.arange(size)
    while True:
        a, b = lowest[one], lowest[other]
        if (a == b).all():
            return lowest
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]


class Links:
    """Gathers links between ids and keeps only what ties the ids together."""

    def __init__(self, ids: np.ndarray, most: int = 1 << 21):
        self.ids, self.place = np.unique(ids, return_inverse=True)
        self.found, self.count, self.most = [], 0, most

    def add(self, one: np.ndarray, other: np.ndarray) -> None:
        if len(one):
            self.found.append((self.place[one], self.place[other]))
            self.count += len(one)
            if self.count > self.most:
                self._shrink()

    def _shrink(self) -> None:
        if self.found:
            lowest = lowest_reachable(len(self.ids), *map(np.concatenate, zip(*self.found)))
            tied = np.flatnonzero(lowest != np.arange(len(self.ids)))
            self.found, self.count = [(tied, lowest[tied])], len(tied)

    def table(self) -> pa.RecordBatch:
        """One row ``id, linked`` for each id that hangs on a lower one."""
        self._shrink()
        one, other = self.found[0] if self.found else (np.zeros(0, int),) * 2
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[one]), pa.array(self.ids[other])], ["id", "linked"])


def connected_components(links: DataFrame) -> DataFrame:
    """The lowest id that each linked id can reach: ``id, component_id``.

    ``links`` holds pairs ``id, linked`` in either order.  Every round
    ties each id's neighbours to the lowest of them, first the higher
    ones, then the lower ones, until every id is tied to the lowest of its
    component; the number of rounds grows with the logarithm of the number
    of ids.  Each round is checkpointed, so a lost executor costs one round.
    """
    ties = links.where("id <> linked").select(
        F.greatest("id", "linked").alias("id"), F.least("id", "linked").alias("low")).distinct()
    before = None
    while True:
        both = ties.union(ties.select("low", "id"))
        lowest = both.groupBy("id").agg(F.least(F.min("low"), F.col("id")).alias("lowest"))
        higher = (both.join(lowest, "id").where("low > id")
                  .select(F.col("low").alias("id"), F.col("lowest").alias("low")).distinct())
        lowest = higher.groupBy("id").agg(F.min("low").alias("lowest"))
        ties = (higher.join(lowest, "id").where("low > lowest")
                .select(F.col("low").alias("id"), F.col("lowest").alias("low"))
                .union(lowest).distinct().checkpoint())
        now = ties.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "low"))).first()
        if now == before:
            return ties.withColumnRenamed("low", "component_id")
        before = now
