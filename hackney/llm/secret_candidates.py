"""Strings in texts that may be secrets, and numbers that describe them.

Workers load this module alone, without the library that trains forests.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_LENGTH = 16
CONTEXT_BYTES = 48

# Neighbouring words and parts of the path are counted in so many groups each.
WORD_GROUPS, PATH_GROUPS = 32, 8

_FOUND = pa.list_(pa.struct([("start", pa.int32()), *[
    (c, pa.string()) for c in ("value", "before", "after")]]))


def _pattern(least_length: int) -> re.Pattern[bytes]:
    """Strings that are assigned or quoted, whatever they hold, and long runs of code characters."""
    assigned = rb"""[=:][ \t]*(["'`]?)([^\s"'`]+)\1"""
    quoted = rb"""(["'`])([^\s"'`]+)\3"""
    run = rb"(?<![\w+/-])([\w+/-]{%d,}={0,2})(?![\w=])" % least_length
    return re.compile(b"|".join([assigned, quoted, run]))


def find_candidates(text: Column, least_length: int = LEAST_LENGTH) -> Column:
    """What may be a secret in ``text``, with what surrounds it.

    That is any string without blanks that is quoted or follows ``=`` or
    ``:``, and any run of at least so many code characters.  ``start``
    counts bytes of UTF-8.
    """
    pattern = _pattern(least_length)

    @F.arrow_udf("array<struct<start:int,value:string,before:string,after:string>>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.cast(pa.large_binary()):
            text, own = text.as_py() or b"", []
            for match in pattern.finditer(text):
                start, end = match.span(match.lastindex)
                before, after = text[max(0, start - CONTEXT_BYTES):start], text[end:end + CONTEXT_BYTES]
                own.append(dict(zip(("start", "value", "before", "after"), (start, *[
                    x.decode(errors="ignore") for x in (text[start:end], before, after)]))))
            found.append(own)
        return pa.array(found, _FOUND)
    return find(text)


class CandidateFeatures:
    """Numbers that describe candidates, given a dictionary."""

    def __init__(self, dictionary: list[str]):
        self.dictionary = set(dictionary)
        self.longest = max(map(len, dictionary), default=0)
        steps = Counter(p for word in dictionary for p in zip(word, word[1:]))
        first = Counter(c for word in dictionary for c in word[:-1])
        self.chance = {p: np.log((n + 1) / (first[p[0]] + 64)) for p, n in steps.items()}
        self.unseen = np.log(1 / 64)

    def covered(self, value: str) -> float:
        """The share of ``value`` that dictionary words cover, longest words first."""
        at = covered = 0
        while at < len(value):
            for size in range(min(self.longest, len(value) - at), 2, -1):
                if value[at:at + size] in self.dictionary:
                    covered += size
                    at += size
                    break
            else:
                at += 1
        return covered / max(1, len(value))

    def of(self, value: str | None, before: str | None, after: str | None,
           path: str | None) -> list[float]:
        value, low = value or "", (value or "").lower()
        kinds = ["9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-"
                 for c in value]
        steps = max(1, len(value) - 1)
        numbers = [len(value), len(set(value)) / max(1, len(value)),
                   sum(a != b for a, b in zip(kinds, kinds[1:])) / steps,
                   sum(self.chance.get(p, self.unseen) for p in zip(low, low[1:])) / steps,
                   self.covered(low), *[kinds.count(k) / max(1, len(kinds)) for k in "9aA-"]]
        near = [0.0] * WORD_GROUPS
        # The two words and the symbols on either side.
        sides = (re.findall(r"\w+|[^\w\s]+", (before or "").lower())[-4:],
                 re.findall(r"\w+|[^\w\s]+", (after or "").lower())[:2])
        for side, found in enumerate(sides):
            for word in found:
                near[zlib.crc32(f"{side}{word}".encode()) % WORD_GROUPS] += 1
        place = [0.0] * PATH_GROUPS
        for part in re.findall(r"\w+", (path or "").lower()):
            place[zlib.crc32(part.encode()) % PATH_GROUPS] += 1
        return [float(x) for x in numbers + near + place]
