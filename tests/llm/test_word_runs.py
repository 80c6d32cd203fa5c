"""Runs of words against a search over all periods."""

import re

import numpy as np
from pyspark.sql import functions as F

from hackney.llm import word_runs

RANDOM = np.random.default_rng(5)


def _runs(words):
    """Each maximal stretch with its least period, by comparing all lags."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - lag:
            end = at
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end - at + lag >= max(24, 3 * lag):
                found.setdefault((at, end - at + lag), lag)
            at = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def _text(words):
    return " ".join(map(str, words))


def _made_up():
    yield from (None, "", " \t\n ", "a", _text("a" * 23), _text("a" * 24), _text("ab" * 12),
                "a\x0bA b  c\n" * 30, _text(range(8)) * 2, "x" * 50_000)
    yield _text([*range(100), *list(range(10)) * 5, *range(40, 90), *list("ab") * 20, *range(9)])
    yield _text([*"abcabd" * 30, *"abc" * 30])               # nested and neighbouring periods
    yield _text(([*range(20)] + [*range(5)]) * 4)
    yield _text([*range(300), *range(300), 7, *range(300)])  # repeated, but without a period
    yield _text(list(range(200)) * 3) + " 0 1"
    for symbols in (2, 3, 5):
        yield _text(RANDOM.integers(symbols, size=400))
    for _ in range(60):
        words = []
        while len(words) < 300:
            piece = RANDOM.integers(RANDOM.choice([2, 4, 50]), size=RANDOM.integers(1, 40)).tolist()
            words += (piece * 6)[:RANDOM.integers(1, 6 * len(piece) + 1)]
        yield _text(words)


def test_runs_equal_those_of_all_lags(spark):
    texts = list(_made_up()) * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = docs.select("doc_id", word_runs.word_runs(F.col("text")).alias("found")).withColumn(
        "best", word_runs.strongest_run(F.col("found.runs"))).orderBy("doc_id").collect()
    some = 0
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words)
        assert [tuple(r) for r in row.found.runs] == runs
        gone = {i for start, length, lag in runs for i in range(start + lag, start + length)}
        assert row.found.collapsed == " ".join(x for i, x in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.best and tuple(row.best)) == best
        some += len(runs)
    assert some > 100 and docs.limit(0).select(word_runs.word_runs(F.col("text"))).count() == 0
