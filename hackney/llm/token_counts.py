"""Token counts of documents under a byte-level BPE tokenizer.

Counts are found in the task that reads a document, in two tiers.  A
compact table with the lengths of the corpus's frequent pre-tokens is
broadcast; what it lacks is encoded once by each worker and kept in its
cache.  The frequent pre-tokens come from mergeable frequent-item
sketches of fixed size, so no pre-token is ever shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.tokenizing import PreTokenEncoder, split_or_whole, tokenizer_file
from hackney.sources.tables import scan_parquet, table_path

# How byte-level BPE vocabularies of this kind split texts.
PRE_TOKEN = (r"(?U) ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Characters that are newer than the running Java's Unicode tables.
UNASSIGNED = r"\p{Cn}"

FREQUENT = 10_000

# Items that a sketch tracks, and groups in which sketches are merged first.
TRACKED, MERGES = 50_000, 64


def frequent_pre_tokens(pre_tokens: DataFrame, most: int = FREQUENT,
                        tracked: int = TRACKED) -> list[str]:
    """About the ``most`` frequent strings in the arrays of column ``split``."""
    sketches = (pre_tokens.select(F.explode("split").alias("piece"))
                .groupBy((F.spark_partition_id() % MERGES).alias("merge"))
                .agg(F.expr(f"approx_top_k_accumulate(piece, {tracked})").alias("sketch")))
    # Grouped, as an aggregate of all rows would also merge sketches of empty partitions.
    top = sketches.groupBy(F.lit("all").alias("all")).agg(F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {most})").alias("top"))
    return [item["item"] for row in top.collect() for item in row["top"] or []]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", counted: str = "n_tokens",
                 frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with the number of tokens of each text as a long ``counted``.

    ``tokenizer`` is the path of a byte-level BPE file.  Counts are those
    of the library without added begin or end tokens; special strings
    inside texts count as it takes them.  A NULL or empty text has 0
    tokens.  A column of the name ``counted`` is replaced.
    """
    special = PreTokenEncoder(tokenizer).special
    split, whole = split_or_whole(F.col(text), PRE_TOKEN, UNASSIGNED, special)
    table = frequent_pre_tokens(docs.select(split.alias("split")), frequent)
    encoder = docs.sparkSession.sparkContext.broadcast(PreTokenEncoder(tokenizer, table))

    @F.arrow_udf("long")
    def count(split: pa.Array, whole: pa.Array) -> pa.Array:
        return pa.array(encoder.value.counts(split, whole))

    return docs.withColumn(counted, count(split, whole))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether they exceed ``limit`` tokens."""
    docs = scan_parquet(spark, table_path(data_dir, "documents")).select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
