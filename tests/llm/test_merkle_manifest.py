"""Proofs of documents against a plain hash tree."""

import collections
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hackney.llm import merkle_manifest


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _up(nodes):
    """The root over ``nodes``, and for each the nodes beside it on the way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, i in zip(beside, at):
            first = i - i % 8
            own.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        nodes = [_hash("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    """Also with superblocks so small that trees hold several layers of them."""
    langs = ["en"] * 150 + ["é"] * 9 + [None] * 65 + ["z"] + [f"l{i}" for i in range(20)]
    rows = [(i * 7 % 251, None if i % 9 == 0 else f"s{i % 3}", lang, None if i % 5 == 0 else i,
             None if i % 11 == 0 else "" if i % 13 == 0 else f"Text é {i}")
            for i, lang in enumerate(langs)]
    rows += [(None, None, None, None, None), rows[3], (rows[3][0], "other", "en", 1, "x" * 100_000)]
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"node": F.lit(1), "place": F.lit("x"), "part": F.lit(None)})
    lower = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle_manifest.prove_documents(docs, {"text": lower}, levels=levels).collect()

    parts = collections.defaultdict(list)
    for row in rows:
        parts[row[2]].append((row[0] is not None, row[0] or 0, _leaf(row)))
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _up([leaf for *_, leaf in sorted(parts[lang])]) for lang in order}
    root, above = _up([trees[lang][0] for lang in order])
    wanted = collections.Counter()
    for lang, up in zip(order, above):
        subroot, beside = trees[lang]
        for (_, _, leaf), own in zip(sorted(parts[lang]), beside):
            wanted[leaf, subroot, root, tuple(own + up)] += 1
    assert wanted == collections.Counter(
        (r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got)
    changed = {_leaf(r) for r in rows if r[0] is not None and r[0] % 2 == 0
               and r[4] is not None and r[4] != r[4].lower()}
    assert all(r.verified == (r.leaf not in changed) == (r.folded_root == root) for r in got)


def test_manifests_of_few_documents(spark):
    docs = spark.createDataFrame([(5, None, None, None, None)],
                                 "doc_id long, source string, lang string, n_chars long, text string")
    (row,) = merkle_manifest.prove_documents(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and not row.proof
    assert merkle_manifest.prove_documents(docs.limit(0)).count() == 0
