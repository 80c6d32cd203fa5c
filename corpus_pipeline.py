"""From raw documents to shuffled training shards.

The stages run in order, each on what the one before it kept: documents
of poor quality go, one of each group of near duplicates stays, benchmark
passages are cut out, sources are interleaved by weight, and the result
is dealt into shards that follow that order.  Each stage's result is
stored, so a failure costs one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.config import output_root
from hackney.llm import decontamination, mixing, quality_grades, sharding, simhash_dedup
from hackney.sources.tables import scan_parquet, table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likely of good quality, judged by the labelled ones."""
    labels = scan_parquet(spark, table_path(data_dir, "labels"))
    raw = scan_parquet(spark, table_path(data_dir, "documents"))
    model = quality_grades.fit_grades(raw, quality_grades.grades_of_labels(labels))
    return quality_grades.select_good(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = scan_parquet(spark, table_path(data_dir, "benchmark"))
    return decontamination.remove_benchmark_passages(docs, benchmark).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that interleaves their sources by weight."""
    return mixing.mix(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard and slot, each source shuffled over all its places.

    The shards, read side by side, keep the order of sources that the mix has.
    """
    size = docs.count()
    shuffled = sharding.shuffle_within(sharding.number_stored_rows(docs), size, "source")
    return sharding.deal_in_turn(shuffled)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", cut_benchmark),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the stored result."""
    docs = scan_parquet(spark, table_path(data_dir, "documents"))
    folder = f"{output_root(spark)}/corpus_pipeline/{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
