"""Secrets in documents, told from harmless strings by a random forest.

Passwords, keys and access tokens look like many other strings: checksums,
identifiers, compound words.  Whatever is quoted, assigned or a long run of
code characters is taken as a candidate.  A forest trained on findings that
people have labelled judges each by its length, its character transitions,
how much of it dictionary words cover, where it stands and which words are
next to it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm.secret_candidates import CandidateFeatures, find_candidates
from hackney.llm.token_counts import frequent_pre_tokens

DICTIONARY_WORDS = 5000


def dictionary_of(docs: DataFrame, text: str = "text", most: int = DICTIONARY_WORDS) -> list[str]:
    """About the ``most`` frequent words of three letters or more in all texts."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0))
    return frequent_pre_tokens(docs.select(found.alias("split")), most)


def _with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    held = candidates.sparkSession.sparkContext.broadcast(CandidateFeatures(dictionary))

    @F.arrow_udf("array<double>")
    def describe(value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (value, before, after, path)))
        return pa.array([held.value.of(*row) for row in rows], pa.list_(pa.float64()))

    return candidates.withColumn("features", describe("value", "before", "after", "path"))


def judge(candidates: DataFrame, findings: DataFrame, dictionary: list[str], trees: int = 40,
          depth: int = 8) -> DataFrame:
    """``candidates`` with ``chance``, that of being a secret.

    Both tables hold ``value``, ``before``, ``after`` and ``path`` as
    strings; ``findings`` also ``secret``, true for real secrets.  Findings
    without a label are left out.  If all others have one label, it holds
    for every candidate; without any, nothing is a secret.
    """
    learned = (_with_features(findings.where("secret is not null"), dictionary)
               .select("features", F.col("secret").cast("double").alias("label")).checkpoint())
    least, most = learned.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return candidates.withColumn("chance", F.lit(most or 0.0))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=1).fit(
        learned.select(array_to_vector("features").alias("features"), "label"))
    described = _with_features(candidates, dictionary).withColumn(
        "features", array_to_vector("features"))
    return forest.transform(described).withColumn(
        "chance", vector_to_array("probability")[1]).select(*candidates.columns, "chance")


def scan_secrets(docs: DataFrame, findings: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 path: str = "source", least_chance: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` with the forest's verdict.

    One row for each candidate: ``doc_id``, ``start`` and ``n_bytes`` of
    its place in the text, ``chance`` of a real secret and ``secret``, true
    from ``least_chance`` on.  The string itself is not passed on.  NULL and
    empty texts have no candidates; repeated rows are all scanned.
    ``findings`` are as in ``judge``.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"),
                        F.explode(find_candidates(F.col(text))).alias("found"))
    judged = judge(found.select("doc_id", "path", "found.*"), findings, dictionary_of(docs, text))
    return judged.select("doc_id", "start", F.octet_length("value").alias("n_bytes"), "chance",
                         (F.col("chance") >= least_chance).alias("secret"))
