"""Quality grades of documents by ordinal regression.

People grade documents on an ordered scale.  A cumulative-link model
learns one weight per hashed text feature, shared by all grades, and a
threshold between each two neighbouring grades: the chance of a grade
above k is the logistic function of the document's score less threshold
k.  It gives each document an expected grade and the chance of reaching a
wanted grade, by which documents are selected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm import words as w
from hackney.sources.tables import scan_parquet, table_path

# Graded documents to learn from at most, chosen by a hash of their ids.
TRAINING_DOCS = 10_000

# A feature needs this many training documents to get a weight.
MIN_FEATURE_DOCS = 6

TOXIC, POOR, GOOD = 0, 1, 2


class GradeModel(NamedTuple):
    features: np.ndarray    # hashes, ascending
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than there are grades


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word, separator and word pair that repeats.

    Separators, the characters between words, tell tables, lists and runs
    of symbols from prose.
    """
    found = []
    for salt, kind in enumerate((w.ALPHANUMERIC, ~w.ALPHANUMERIC)):
        words = w.find_words(texts, kind)
        hashes, of = w.hash_words(words), words.texts()
        found.append((of, w.scramble(hashes + np.uint64(salt))))
        if salt == 0:
            again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1]))
            found.append((of[again], np.full(len(again), 1, np.uint64)))
    return tuple(map(np.concatenate, zip(*found)))


def _distinct(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features: text numbers and hashes, or places in ``known``."""
    of, feature = _features(texts)
    if known is None:
        order = np.lexsort((feature, of))
        of, feature = of[order], feature[order]
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (feature[1:] != feature[:-1])
        return of[new], feature[new]
    if not len(known):
        return of[:0], np.zeros(0, int)
    place = np.minimum(np.searchsorted(known, feature), len(known) - 1)
    hit = known[place] == feature
    both = np.unique(of[hit] * len(known) + place[hit])
    return both // len(known), both % len(known)


def _feature_lists(texts: pa.Array) -> pa.Array:
    of, feature = _distinct(texts)
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()),
        pa.array(feature.view(np.int64)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_thresholds_and_weights(doc: np.ndarray, feature: np.ndarray, grades: np.ndarray,
                               size: int, top: int, steps: int = 200, rate: float = 0.05,
                               penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, by gradient descent (Adam).

    ``doc`` and ``feature`` list which of ``size`` features each document
    has; grades run from 0 to ``top``.  ``penalty`` weighs the squares of
    the weights against the mean loss of a document.
    """
    share = (np.bincount(grades, minlength=top + 1).cumsum()[:-1] + 1) / (len(grades) + top + 1)
    # Thresholds are kept apart as a first one and positive gaps.
    cuts = np.log(share / (1 - share))
    x = np.concatenate([np.zeros(size), cuts[:1], np.log(np.diff(cuts) + 1e-3)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, gaps = x[:size], np.exp(x[size + 1:])
        edges = np.concatenate([[-np.inf], x[size] + np.append(0, gaps.cumsum()), [np.inf]])
        score = np.bincount(doc, weights[feature], len(grades))
        upper, lower = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        by_score = (1 - upper - lower) / len(grades)
        by_edge = (np.bincount(grades, -upper * (1 - upper) / chance, top + 1)[:-1]
                   + np.bincount(grades, lower * (1 - lower) / chance, top + 1)[1:]) / len(grades)
        from_edge = by_edge[::-1].cumsum()[::-1]
        slope = np.concatenate([np.bincount(feature, by_score[doc], size) + penalty * weights,
                                from_edge[:1], from_edge[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        x -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x[:size], x[size] + np.append(0, np.exp(x[size + 1:]).cumsum())


def fit_grades(docs: DataFrame, grades: DataFrame, doc_id: str = "doc_id", text: str = "text",
               grade: str = "grade", top: int = GOOD, training_docs: int = TRAINING_DOCS,
               min_feature_docs: int = MIN_FEATURE_DOCS) -> GradeModel:
    """Learn a model from ``grades``: ids of ``docs`` with whole grades 0 to ``top``.

    At most ``training_docs`` graded documents are used; rows without an
    id or a grade are left out.  Without any, all documents get the middle
    of the scale.
    """
    chosen = (grades.select(F.col(doc_id).alias("_id"), F.col(grade).cast("int").alias("_grade"))
              .where("_id is not null and _grade is not null")
              .orderBy(F.xxhash64("_id"), "_id", "_grade").limit(training_docs))
    lists = F.arrow_udf(_feature_lists, "array<bigint>")
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
            .join(F.broadcast(chosen), "_id")
            .select("_id", "_grade", lists("_text").alias("features")).toArrow())
    rows = rows.sort_by([("_id", "ascending"), ("_grade", "ascending")]).combine_chunks()
    given = rows["_grade"].to_numpy()
    sizes = rows["features"].combine_chunks().value_lengths().to_numpy()
    every = rows["features"].combine_chunks().flatten().to_numpy().view(np.uint64)
    known, place, count = np.unique(every, return_inverse=True, return_counts=True)
    used = count >= min_feature_docs
    doc = np.repeat(np.arange(len(given)), sizes)[used[place]]
    feature = (np.cumsum(used) - 1)[place[used[place]]]
    if not len(given):
        return GradeModel(known, np.zeros(0), np.linspace(-1, 1, top))
    weights, thresholds = fit_thresholds_and_weights(doc, feature, given, int(used.sum()), top)
    return GradeModel(known[used], weights, thresholds)


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int = GOOD,
                    text: str = "text", graded: str = "graded") -> DataFrame:
    """``docs`` with a column ``graded``: ``expected_grade`` and ``chance``.

    ``chance`` is the probability of grade ``wanted`` or a better one.  A
    NULL or empty text is graded by the thresholds alone.  A column of
    the name ``graded`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("expected_grade double, chance double")
    def grade(texts: pa.Array) -> pa.Array:
        known, weights, thresholds = held.value
        scores = [np.zeros(0)]
        for piece in w.pieces(texts):
            of, feature = _distinct(piece, known)
            scores.append(np.bincount(of, weights[feature], len(piece)))
        above = _logistic(np.concatenate(scores)[:, None] - thresholds)
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(axis=1)), pa.array(above[:, wanted - 1])],
            ["expected_grade", "chance"])

    return docs.withColumn(graded, grade(F.col(text)))


def select_good(docs: DataFrame, model: GradeModel, least_chance: float = 0.5,
                wanted: int = GOOD, text: str = "text") -> DataFrame:
    """The documents that reach grade ``wanted`` with at least ``least_chance``."""
    graded = grade_documents(docs, model, wanted, text, "_graded")
    return graded.where(F.col("_graded")["chance"] >= least_chance).drop("_graded")


def grades_of_labels(labels: DataFrame) -> DataFrame:
    """One scale from two judgements: toxic, else of poor or good quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD).alias("grade"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: expected grade, chance of a good one, and whether to keep it."""
    docs = scan_parquet(spark, table_path(data_dir, "documents")).select("doc_id", "text")
    labels = scan_parquet(spark, table_path(data_dir, "labels"))
    graded = grade_documents(docs, fit_grades(docs, grades_of_labels(labels)))
    return graded.select("doc_id", "graded.expected_grade",
                         F.col("graded.chance").alias("chance_good"),
                         (F.col("graded.chance") >= 0.5).alias("kept"))
