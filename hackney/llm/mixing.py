"""Interleaving of sources by target weights.

Each source is cut into blocks of equal size.  As in Pfair scheduling,
block j of a source of weight w may be read from slot floor(j / w) on and
must be read before slot ceil((j + 1) / w); each slot goes to the block
in its time with the earliest deadline.  At any slot, every source is
then less than one block from its exact share.

Weights are whole parts of a period, after which the pattern repeats.
Only one period is planned; the slot of any block follows from it by
arithmetic, in the task that holds the block.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.sources.tables import scan_parquet, table_path

BLOCK_BYTES = 1 << 16
PERIOD = 1000

# Sources take part by this power of their size: 1 keeps their natural
# shares, 0 makes them equal.
TEMPER = 0.7

# Parts of a source that are added up separately.
BUCKETS = 1 << 12


def whole_parts(weights: Mapping, period: int = PERIOD) -> dict:
    """``weights`` as whole numbers of at least 1 that add up to the period.

    The period is raised to ten parts for each source if need be.
    """
    period = max(period, 10 * len(weights))
    total = sum(weights.values())
    exact = {s: period * w / total for s, w in weights.items()}
    parts = {s: max(1, int(x)) for s, x in exact.items()}
    short = sorted(exact, key=lambda s: parts[s] - exact[s])
    for source in short[:max(0, period - sum(parts.values()))]:
        parts[source] += 1
    for _ in range(sum(parts.values()) - period):
        parts[max(parts, key=parts.get)] -= 1
    return parts


def turns(parts: Mapping) -> dict:
    """The slots of one period that each source gets, by earliest deadline."""
    period = sum(parts.values())
    waiting = [(0, i) for i in range(len(parts))]  # release slot and source
    sources, ready, slots = list(parts), [], {s: [] for s in parts}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            done, part = len(slots[sources[i]]), parts[sources[i]]
            heapq.heappush(ready, (-(-(done + 1) * period // part), i))
        _, i = heapq.heappop(ready)
        own = slots[sources[i]]
        own.append(slot)
        if len(own) < parts[sources[i]]:
            heapq.heappush(waiting, (len(own) * period // parts[sources[i]], i))
    return slots


def schedule(docs: DataFrame, weights: Mapping[str, float] | None = None,
             doc_id: str = "doc_id", text: str = "text", source: str = "source",
             size: str | None = None, block_bytes: int = BLOCK_BYTES,
             period: int = PERIOD, mixed: str = "mixed") -> DataFrame:
    """``docs`` with a column ``mixed``: ``slot``, ``block`` and ``start``.

    ``start`` is the size of what its source holds before the document,
    ``block`` the block in which it begins and ``slot`` that block's turn.
    Reading in order of slot and start gives the mix.  Documents stay
    whole and are all kept: a source that has run out leaves its slots
    empty, and the others keep their shares among themselves.

    ``weights`` are in any unit; sources that it lacks or gives nothing
    get the least possible weight.  By default, larger sources get a
    little less than their natural share.  A NULL source is one of its
    own.  Sizes are UTF-8 bytes of ``text`` plus one, or column ``size``.
    Within a source, documents are in an order that depends on ``doc_id``
    alone.  A column named ``mixed`` is replaced.
    """
    bytes_of = F.coalesce(F.octet_length(text) if size is None else F.col(size), F.lit(0)) + 1
    keyed = docs.drop(mixed).withColumns({
        "_source": F.col(source).cast("string"), "_size": bytes_of.cast("long"),
        "_bucket": F.pmod(F.xxhash64(doc_id), F.lit(BUCKETS)).cast("int")})
    sums = keyed.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
    in_source = Window.partitionBy("_source").orderBy("_bucket")
    # Without NULLs in the key, window and join share one shuffle of the documents.
    never_null = {"_none": F.col("_source").isNull(), "_name": F.coalesce("_source", F.lit(""))}
    key = [*never_null, "_bucket"]
    before = sums.withColumns(never_null).select(
        *key, (F.sum("_sum").over(in_source) - F.col("_sum")).alias("_before"))
    totals = {r[0]: r[1] for r in sums.groupBy("_source").agg(F.sum("_sum")).collect()}
    if weights is None:
        weights = {s: n ** TEMPER for s, n in totals.items()}
    planned = turns(whole_parts({s: max(0.0, weights.get(s, 0.0)) or 1e-9 for s in totals}, period))
    length = sum(map(len, planned.values()))
    # An Arrow table, unlike a list of rows, is read without Python workers.
    plan = docs.sparkSession.createDataFrame(pa.table({
        "_none": pa.array([s is None for s in planned], pa.bool_()),
        "_name": pa.array([s or "" for s in planned], pa.string()),
        "_turns": pa.array(planned.values(), pa.list_(pa.int32()))}))
    within = Window.partitionBy(*key).orderBy(doc_id).rowsBetween(
        Window.unboundedPreceding, -1)
    started = (keyed.withColumns(never_null)
               .withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
               .join(before, key)
               .join(F.broadcast(plan), ["_none", "_name"])
               .withColumn("_start", F.col("_before") + F.col("_within"))
               .withColumn("_block", F.floor(F.col("_start") / block_bytes)))
    parts = F.size("_turns")
    slot = (F.floor(F.col("_block") / parts) * length
            + F.get("_turns", (F.col("_block") % parts).cast("int")))
    return started.select(*[F.col(f"`{c}`") for c in docs.columns if c != mixed], F.struct(
        slot.alias("slot"), F.col("_block").alias("block"), F.col("_start").alias("start"))
        .alias(mixed))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, **options) -> DataFrame:
    """``docs`` sorted in the order of the mix; files written from it keep the order."""
    mixed = schedule(docs, weights, mixed="_mixed", **options)
    return mixed.orderBy("_mixed.slot", "_mixed.start").drop("_mixed")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its source, and its block and slot in the mix of all sources."""
    docs = scan_parquet(spark, table_path(data_dir, "documents")).select(
        "doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return schedule(docs, size="n_bytes").select(
        "doc_id", "source", "n_bytes", "mixed.slot", "mixed.block", "mixed.start")
