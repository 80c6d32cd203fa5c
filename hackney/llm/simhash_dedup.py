"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has 64 bits, each the majority of that bit in the
hashes of its word shingles.  Two fingerprints that differ in at most d
bits have at least 8 - d equal bytes at equal positions.  An inverted
index over byte positions finds such pairs: a posting list holds the
fingerprints that agree in 7 - d given positions, as lists for single
bytes would each hold a 256th of the corpus.  Within a list the equal
positional bytes of each pair are counted.  Pairs that agree in no further
byte are dismissed, and those that reach 8 - d are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hackney.llm import linking, words as w
from hackney.sources.tables import scan_parquet, table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def _shingle_hashes(words: w.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, and the number of shingles of each text."""
    length = words.end - words.start + 1
    begin = np.cumsum(length) - length
    place = np.repeat(words.start - begin, length) + np.arange(length.sum())
    text = np.append(words.data, np.uint8(32))[place]
    text[begin + length - 1] = 32  # one blank after each word
    text = text.tobytes()
    count = np.diff(words.first)
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    first = np.repeat(words.first[:-1], shingles) + _counted(shingles)
    last = np.minimum(first + size, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(text[a:b], HASH_SEED) for a, b in
                        zip(begin[first].tolist(), (begin + length - 1)[last].tolist())),
                       np.uint64, len(first)), shingles


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... size - 1 for each size, in one array."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text; 0 for one without words."""
    prints = [np.zeros(0, np.uint64)]
    for piece in w.pieces(texts):
        hashes, shingles = _shingle_hashes(w.find_words(piece, w.NOT_BLANK), shingle_words)
        some = np.flatnonzero(shingles)
        out = np.zeros(len(piece), np.uint64)
        if len(some):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            starts = (np.cumsum(shingles) - shingles)[some]
            ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
            out[some] = np.packbits(ones * 2 > shingles[some, None], axis=1).view(np.uint64)[:, 0]
        prints.append(out)
    return np.concatenate(prints)


def fingerprint(text, shingle_words: int = SHINGLE_WORDS):
    """Column: the fingerprint of ``text`` as a long."""
    @F.arrow_udf(LongType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words).view(np.int64))
    return prints(text)


def _linked(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in linking.whole_pairings(batches):
            prints = table["id"].to_numpy()
            links = linking.Links(prints)
            for one, other in linking.pairs(table["pairing"].to_numpy()):
                differ = prints[one] ^ prints[other]
                shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
                near = shared >= 8 - max_bits
                near[near] = np.bitwise_count(differ[near].view(np.uint64)) <= max_bits
                links.add(one[near], other[near])
            yield links.table()
    return link


def _groups(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Per fingerprint: the least value of ``first`` among all rows that links lead to."""
    # Texts of equal fingerprint count as one from here on.
    classes = prints.groupBy("fingerprint").agg(F.min(first).alias("own"))
    listed = max(7 - max_bits, 1)
    masks = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(8), listed)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = classes.select(F.col("fingerprint").alias("id"), F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
        for i, m in enumerate(signed)])).alias("bucket"))
    links = linking.deal_buckets(postings).mapInArrow(
        _linked(max_bits), "id long, linked long").checkpoint()  # read several times
    tied = linking.connected_components(links)
    linked = tied.union(tied.select("component_id", "component_id").distinct()).toDF(
        "fingerprint", "component_id")  # the lowest of each group included
    least = (linked.join(classes, "fingerprint").groupBy("component_id")
             .agg(F.min("own").alias("least")))
    return classes.join(linked.join(least, "component_id"), "fingerprint", "left").select(
        "fingerprint", F.when(F.col("component_id").isNull(), F.col("own"))
        .otherwise(F.col("least")).alias("first"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, fingerprint, component_id``.

    Texts are linked if their fingerprints differ in at most ``max_bits``
    of 64 bits (below 8); ``component_id`` is the smallest ``doc_id`` that
    links lead to.  Shingles are of ``shingle_words`` words, lower-cased
    for A-Z; a shorter text is one shingle, and a NULL, empty or blank
    text has fingerprint 0.  Repeated rows are all returned.  Ids are
    whole numbers; a row without one is compared as any other but names
    no component, which is NULL if none of its rows has an id.
    """
    prints = docs.select(F.col(doc_id).cast("long").alias("id"),
                         fingerprint(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    return prints.join(_groups(prints, F.col("id"), max_bits), "fingerprint", "left").select(
        F.col("id").alias("doc_id"), "fingerprint", F.col("first").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    The document of the smallest id stays, and with it its columns; one
    without an id stays if no other of its group has one.  Of rows that
    are equal in id and text, any one may stay.
    """
    number = F.col(doc_id).cast("long")
    # Never NULL, and different for rows that differ in id or text.
    keyed = docs.withColumns({"_none": number.isNull(), "_id": F.coalesce(number, F.lit(0)),
                              "_text": F.xxhash64(F.col(text))})
    key = ["_none", "_id", "_text"]
    prints = keyed.select(
        *key, fingerprint(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    first = _groups(prints, F.struct(*key), max_bits).select("first.*")
    once = keyed.withColumn("_place", F.row_number().over(
        Window.partitionBy(*key).orderBy("_text"))).where("_place = 1")
    return once.join(first, key, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and its group of near duplicates."""
    docs = scan_parquet(spark, table_path(data_dir, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
