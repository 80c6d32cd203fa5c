"""Cutting repeated text, against a dictionary of all strings."""

import collections

import numpy as np
import pytest

from hackney.llm import repeated_text

RANDOM = np.random.default_rng(8)


def test_suffix_array_and_common_prefixes():
    for text in (b"", b"a", b"banana", b"ab" * 400, bytes(RANDOM.integers(97, 99, 700).tolist()),
                 b"\0\0a\0\0\0\0\0\0a\0", b"x" * 999):
        data = np.frombuffer(text, np.uint8)
        order, near = repeated_text.suffix_array(data, 20)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = repeated_text.common_prefixes(data, order, near, 20, lane=64)
        for one, other, compared in zip(order[:-1].tolist(), order[1:].tolist(), near[1:]):
            same = 0
            while same < 20 and text[one + same:one + same + 1] == text[
                    other + same:other + same + 1] != b"":
                same += 1
            assert shared[other] == same if compared else same < 20


def _made_up():
    """Texts that share passages of about 50 bytes, and odd ones."""
    passages = ["".join(RANDOM.choice(list("abcdé "), size)) for size in (45, 49, 50, 51, 60, 300)]
    for i in range(150):
        parts = []
        for _ in range(RANDOM.integers(1, 6)):
            parts.append("".join(RANDOM.choice(list("abcdefghij ü"), RANDOM.integers(1, 80))))
            parts.append(passages[RANDOM.integers(len(passages))])
        yield int(RANDOM.integers(1 << 40)), "".join(parts)
    copied = "one text, copied whole, long enough to be cut everywhere it recurs"
    yield from ((900 + i, copied) for i in range(5))
    yield from ((7, None), (8, ""), (9, "x" * 30_000), (10, "x" * 49), (11, "x" * 50), (12, "y" * 200),
                (None, "y" * 120), (None, copied), (13, copied), (13, copied), (13, copied + "y" * 60),
                (14, "\0" * 70), (15, "\0" * 60 + "ab"))


@pytest.mark.parametrize("shard_bytes", [1 << 10, 1 << 20])
def test_cuts_equal_those_by_all_strings(spark, shard_bytes):
    rows = list(_made_up())
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows],
                                 "doc_id long, text string, doc int, kept string").repartition(3)
    got = collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
                              repeated_text.cut_repeated_text(docs, shard_bytes=shard_bytes).collect())
    first = {}
    for doc, text in rows:
        doc, text = -1 if doc is None else doc, (text or "").encode()
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(doc, first.get(text[i:i + 50], doc))
    wanted = collections.Counter()
    for doc, text in rows:
        text, gone = (text or "").encode(), set()
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < (-1 if doc is None else doc):
                gone.update(range(i, i + 50))
        spans = sum(i - 1 not in gone for i in gone)
        wanted[doc, len(text), len(gone), spans,
               bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    assert got == wanted
    assert repeated_text.cut_repeated_text(docs.limit(0)).count() == 0
