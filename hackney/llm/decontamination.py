"""Removal of benchmark passages from training documents.

The word n-grams of all benchmark items are put into a hash set that
every worker holds.  Each document's word windows are looked up in it in
the task that reads the document, hits are verified word by word, and the
words they cover can be cut out, or their documents dropped.  Documents
are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm import words as w
from hackney.sources.tables import scan_parquet, table_path

WINDOW = 10

# Benchmark windows held by a worker at a time; more are taken in turns.
MAX_WINDOWS = 2_000_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_AS_WRITTEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOUND = "n_words bigint, hit_words array<int>, items array<string>"


def benchmark_windows(benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      window: int = WINDOW) -> DataFrame:
    """Every distinct window of the items: its words, their number, the items.

    An item of fewer than ``window`` words is one window.  Items without
    words have none, and items without an id are left out.
    """
    normal = F.translate(F.col(text), _UPPER, _LOWER)
    items = benchmark.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("string").alias("item"),
        F.regexp_extract_all(normal, F.lit(_WORD), F.lit(0)).alias("words"))
    each = items.where(F.size("words") > 0).select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1))),
        lambda i: F.slice("words", i, window))).alias("words"))
    return (each.groupBy(F.array_join("words", " ").alias("window"),
                         F.size("words").alias("n_words"))
            .agg(F.collect_set("item").alias("items")))


class _WindowSet:
    """Windows by their hash; ``filters`` rules most others out at once."""

    def __init__(self, windows: pa.Table):
        self.rows = defaultdict(list)
        hashes = defaultdict(list)
        for text, count, items in zip(*(c.to_pylist() for c in windows.columns)):
            found = w.find_words(pa.array([text]), w.ALPHANUMERIC)
            key = w.hash_windows(w.hash_words(found), count)[0]
            self.rows[count, int(key)].append((text.encode(), items))
            hashes[count].append(key)
        self.filters = {}
        for count, keys in hashes.items():
            bits = np.zeros(1 << max(16, (len(keys) * 16).bit_length()), bool)
            bits[np.array(keys) & np.uint64(len(bits) - 1)] = True
            self.filters[count] = bits

    def hits(self, words: w.Words):
        """(text number, first word, number of words, items) of each hit."""
        hashes = w.hash_words(words)
        texts = words.texts()
        for count, bits in self.filters.items():
            keys = w.hash_windows(hashes, count)
            maybe = np.flatnonzero(bits[keys & np.uint64(len(bits) - 1)])
            maybe = maybe[texts[maybe] == texts[maybe + count - 1]]
            for at, key in zip(maybe.tolist(), keys[maybe].tolist()):
                for text, items in self.rows.get((count, key), ()):
                    if words.join(at, count) == text:
                        yield int(texts[at]), at, count, items


def _scan(windows: Broadcast):
    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        counts, hit_words, hit_items = [], [], []
        for piece in w.pieces(texts):
            words = w.find_words(piece, w.ALPHANUMERIC)
            covered, items = defaultdict(set), defaultdict(set)
            for text, at, count, of in windows.value.hits(words):
                at -= int(words.first[text])
                covered[text].update(range(at, at + count))
                items[text].update(of)
            counts.append(np.diff(words.first))
            hit_words += [sorted(covered[i]) if i in covered else [] for i in range(len(piece))]
            hit_items += [sorted(items[i]) if i in items else [] for i in range(len(piece))]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *counts])),
             pa.array(hit_words, pa.list_(pa.int32())),
             pa.array(hit_items, pa.list_(pa.string()))], ["n_words", "hit_words", "items"])
    # Otherwise Spark would scan every text once more for each filter on the result.
    return scan.asNondeterministic()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                            benchmark_text: str = "text", item_id: str = "item_id",
                            window: int = WINDOW, max_windows: int = MAX_WINDOWS,
                            found: str = "benchmark_passages") -> DataFrame:
    """``docs`` with a column ``found`` that tells where benchmark windows occur.

    It holds ``n_words``, the positions of the hit words from 0 on
    (``hit_words``) and the ids of the items (``items``, sorted as
    strings).  Words are runs of ASCII letters, digits and any non-ASCII
    characters; case does not count for A-Z.  A NULL or empty text has no
    words and no hits.  A column of the name ``found`` is replaced.

    The benchmark's windows are counted before they are sent to the
    workers; above ``max_windows`` they are taken in several passes.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, benchmark_text, item_id, window).persist()
    passes = max(1, math.ceil(windows.count() / max_windows))
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        scan = _scan(spark.sparkContext.broadcast(_WindowSet(part.toArrow())))
        docs = docs.withColumn("_now" if i else found, scan(F.col(text)))
        if i:
            docs = docs.withColumn(found, _merged(F.col(found), F.col("_now"))).drop("_now")
        if passes > 1:
            docs = docs.checkpoint()  # else a worker would hold all parts at once
    windows.unpersist()
    return docs


def _merged(one: Column, other: Column) -> Column:
    return F.struct(one["n_words"].alias("n_words"),
                    F.array_sort(F.array_union(one["hit_words"], other["hit_words"]))
                    .alias("hit_words"),
                    F.array_sort(F.array_union(one["items"], other["items"])).alias("items"))


def _cut(text: Column, hit_words: Column) -> Column:
    """``text`` without its hit words and without what lies between neighbours of them."""
    def kept(of: Column) -> Column:
        hits = of["hits"]
        inner = F.array_intersect(hits, F.transform(hits, lambda i: i - 1))
        gone = F.concat(F.transform(hits, lambda i: 2 * i + 1),
                        F.transform(inner, lambda i: 2 * i + 2))
        places = F.sequence(F.lit(0), F.size(of["parts"]) - 1)
        return F.array_join(F.transform(
            F.array_except(places, gone), lambda i: F.get(of["parts"], i)), "")

    # Word i is part 2 i + 1 of the text; the parts before and after it are no words.
    parts = F.flatten(F.zip_with(F.split(text, _WORD_AS_WRITTEN, -1), F.regexp_extract_all(
        text, F.lit(_WORD_AS_WRITTEN), F.lit(0)), lambda gap, word: F.array(gap, word)))
    # As an element of an array, the parts are found once for each text, not for each word.
    once = F.array(F.struct(parts.alias("parts"), hit_words.alias("hits")))
    return F.get(F.transform(once, kept), F.lit(0))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                              drop_share: float = 0.5, **options) -> DataFrame:
    """``docs`` without the benchmark's passages.

    The hit words are cut out with everything between them.  A document
    of whose words at least ``drop_share`` are hit is dropped as a whole
    (0 drops every document with a hit, above 1 none).  Columns stay as
    they are, and so do texts without hits.
    """
    found = "_benchmark_passages"
    seen = find_benchmark_passages(docs, benchmark, text, found=found, **options)
    hits = F.size(F.col(found)["hit_words"])
    kept = seen.where((hits == 0) | (hits < drop_share * F.col(found)["n_words"]))
    return kept.select(*[
        F.when(hits > 0, _cut(F.col(text), F.col(found)["hit_words"]))
        .otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`")
        for c in docs.columns if c != found])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items."""
    docs = scan_parquet(spark, table_path(data_dir, "documents")).select("doc_id", "text")
    benchmark = scan_parquet(spark, table_path(data_dir, "benchmark"))
    found = F.col("found")
    return find_benchmark_passages(docs, benchmark, found="found").select(
        "doc_id", found["n_words"].alias("n_words"),
        F.size(found["hit_words"]).cast("long").alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (F.size(found["hit_words"]) > 0).alias("contaminated"))
