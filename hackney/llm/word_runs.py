"""Passages in which a text repeats itself over and over.

A run is a stretch of words with a period: it repeats at least three times
over and is at least 24 words long, as tables, menus and stuck generators
write it.  Every word of a run occurs three times in it.  A word that is
rarer in its segment of the text can be part of no run there and splits the
segment; so does a word outside all phrases that the segment repeats.  The
pieces are split again by their own counts until nothing changes, and of
ordinary prose nothing is left.  The segments that survive are compared
with themselves at the lags at which their phrases recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hackney.llm import words as w

LEAST_WORDS, LEAST_TURNS = 24, 3

# A run of any period holds some phrase of so many words twice, one period apart.
PHRASE = LEAST_WORDS - LEAST_WORDS // LEAST_TURNS

_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _common_words(codes: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Which words occur often enough in their segment to be part of a run."""
    with np.errstate(over="ignore"):
        keys = w.scramble(codes + segment.astype(np.uint64) * _FACTOR)
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[at] >= LEAST_TURNS


def _next_same(codes: np.ndarray, segment: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``size`` words that recur in their segment, and how many words on."""
    starts = np.arange(max(0, len(codes) - size + 1))
    starts = starts[segment[:len(starts)] == segment[size - 1:]]
    with np.errstate(over="ignore"):
        phrase = w.scramble(w.hash_stretches(codes, starts, size)
                            + segment[starts].astype(np.uint64) * _FACTOR)
    order = np.argsort(phrase, kind="stable")
    same = phrase[order[1:]] == phrase[order[:-1]]
    first = starts[order[:-1][same]]
    return first, starts[order[1:][same]] - first


def _repeated_phrases(codes: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Which words stand in a phrase that their segment holds twice."""
    start, lag = _next_same(codes, segment, PHRASE)
    begins = np.zeros(len(codes) + PHRASE + 1, int)
    begins[PHRASE + start] = begins[PHRASE + start + lag] = 1
    begun = np.cumsum(begins)
    return begun[PHRASE:-1] > begun[:-PHRASE - 1]


def _surviving(codes: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split segments until nothing changes: the words that are left, and their segments."""
    place, before = np.arange(len(codes)), -1
    while before != len(place):
        before = len(place)
        for possible in (_common_words, _repeated_phrases):
            kept = possible(codes[place], segment)
            place, segment = place[kept], segment[kept]
            border = (np.diff(place, prepend=-2) > 1) | (np.diff(segment, prepend=-1) != 0)
            segment = np.cumsum(border)
            long = np.bincount(segment)[segment] >= LEAST_WORDS
            place, segment = place[long], segment[long]
    return place, segment


def _lags(codes: np.ndarray, segment: np.ndarray) -> Iterator[tuple[int, int]]:
    """The segments' possible periods.

    A run of period p holds a phrase of nearly 2 p words twice, and in
    between the phrase does not occur, or p would not be the least period.
    So one length of phrases tells all periods of about its half.
    """
    longest = np.bincount(segment).max(initial=0) // LEAST_TURNS
    low, high, size = 1, LEAST_WORDS // LEAST_TURNS, PHRASE
    while low <= longest:
        start, lag = _next_same(codes, segment, size)
        some = (lag >= low) & (lag <= high)
        yield from np.unique(np.stack([segment[start[some]], lag[some]], axis=1), axis=0).tolist()
        low = high + 1
        high, size = 4 * low // 3, 2 * low


def find_runs(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs in ``codes``, one for each word, of the texts numbered in ``text``.

    Rows of first word, length and period, by first word and period; words
    are counted over all texts.
    """
    place, segment = _surviving(codes, text)
    codes, found = codes[place], {}
    borders = np.searchsorted(segment, np.arange(segment.max(initial=0) + 2))
    for of, lag in _lags(codes, segment):
        own = codes[borders[of]:borders[of + 1]]
        same = np.concatenate([[False], own[lag:] == own[:-lag], [False]])
        begin, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        long = end - begin + lag >= max(LEAST_WORDS, LEAST_TURNS * lag)
        for one in zip(place[borders[of] + begin[long]].tolist(), (end - begin + lag)[long].tolist()):
            # Multiples of a run's period fit it as well.
            found[one] = min(lag, found.get(one, lag))
    return np.array(sorted((a, size, lag) for (a, size), lag in found.items()),
                    int).reshape(-1, 3)


def _collapsed(words: w.Words, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words with single blanks between them."""
    size = (words.end - words.start + 1)[kept]
    begin = np.cumsum(size) - size
    place = np.repeat(words.start[kept] - begin, size) + np.arange(size.sum())
    data = np.append(words.data, np.uint8(32))[place]
    data[begin + size - 1] = 32  # one blank after each word
    ends = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(kept))[words.first]]
    # The last blank of each text is cut off.
    some = np.diff(ends) > 0
    data = np.delete(data, ends[1:][some] - 1)
    ends[1:] -= np.cumsum(some)
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data))


def word_runs(text: Column) -> Column:
    """A struct with the ``runs`` of ``text`` and the text ``collapsed`` to one turn of each.

    A run has ``start``, the number of its first word, ``length`` and
    ``period`` in words.  Words are what white space separates, compared as
    they are.  Of each run the first period stays; ``collapsed`` has single
    blanks between words.  A NULL, empty or blank text has no runs and
    collapses to an empty one.
    """
    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for piece in w.pieces(texts):
            words = w.find_words(piece, w.NOT_BLANK, lower=False)
            found = find_runs(w.hash_words(words), words.texts())
            kept = np.ones(len(words.start), bool)
            for start, length, period in found.tolist():
                kept[start + period:start + length] = False
            borders = np.searchsorted(found[:, 0], words.first)
            first = np.repeat(words.first[:-1], np.diff(borders))
            columns = [found[:, 0] - first, found[:, 1], found[:, 2]]
            runs.append(pa.ListArray.from_arrays(
                pa.array(borders, pa.int32()),
                pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))))
            collapsed.append(_collapsed(words, kept).cast(pa.string()))
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(runs or [pa.array([], pa.list_(_RUN))]),
             pa.concat_arrays(collapsed or [pa.array([], pa.string())])], ["runs", "collapsed"])
    return find(text)


def strongest_run(runs: Column) -> Column:
    """Of an array of runs the one with most turns; of equals the first, then the shortest period."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
