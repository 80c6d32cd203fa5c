"""Word positions and hashes of whole Arrow string columns, in numpy.

Arrow keeps the texts of a batch in one block of UTF-8 bytes.  Words are
found on that block, so a batch costs a few array operations, however
many texts it holds.  Only the ASCII letters A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of about this many bytes, which bounds memory.
PIECE_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes that belong to words.  All bytes of non-ASCII characters do.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
NOT_BLANK = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


class Words(NamedTuple):
    """The words of some texts, in order.

    ``data`` holds the bytes, lower-cased by default, ``start`` and ``end`` each word's
    place in them, and ``first[i]:first[i + 1]`` are the words of text i.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def join(self, word: int, count: int) -> bytes:
        """``count`` words from ``word`` on, with single blanks between."""
        return b" ".join(self.data[s:e].tobytes() for s, e in
                         zip(self.start[word:word + count], self.end[word:word + count]))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    block = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return block[at[0]:at[-1]], at - at[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of texts of about ``size`` bytes each."""
    _, at = utf8(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end


def find_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """The words of each text: longest runs of ``word_bytes``."""
    data, at = utf8(texts)
    data = LOWER[data] if lower else data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    # A text's end also ends its last word.
    borders = at[(at > 0) & (at < len(data))]
    begins = inside[1:-1] & ~inside[:-2]
    begins[borders] = inside[1:-1][borders]
    ends = inside[1:-1] & ~inside[2:]
    ends[borders - 1] = inside[1:-1][borders - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))


def places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of stretches of given ``start`` and ``size``, one after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task and run."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    length = words.end - words.start
    begin = np.cumsum(length) - length
    place = np.arange(begin[-1] + length[-1]) - np.repeat(begin, length)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(length.max(), _FACTOR))
        letters = words.data[place + np.repeat(words.start, length)]
        return scramble(np.add.reduceat(_CODES[letters] * power[place], begin))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (a bijection)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * _FACTOR
        return values ^ (values >> np.uint64(29))


def hash_windows(hashes: np.ndarray, count: int) -> np.ndarray:
    """A hash of each run of ``count`` consecutive words, by its first word."""
    runs = max(0, len(hashes) - count + 1)
    out = np.zeros(runs, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(count):
            out = out * _FACTOR + hashes[i:i + runs]
    return scramble(out)


def hash_stretches(codes: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """A hash of each ``codes[start:start + size]``, at a cost that ``size`` does not raise."""
    with np.errstate(over="ignore"):
        sums = np.append(np.uint64(0), np.cumsum(codes * np.cumprod(np.full(len(codes), _FACTOR))))
        back = np.cumprod(np.full(len(codes) + 1, _INVERSE))
        return scramble((sums[start + size] - sums[start]) * back[start])
