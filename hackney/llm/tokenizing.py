"""Tokenizers of the ``tokenizers`` library, applied to pre-tokens.

Byte-pair encoding works on one pre-token (a word, number or run of
symbols) at a time.  Spark splits texts into pre-tokens, and a worker
encodes each distinct one once.  Texts that the split in Spark might
treat otherwise than the library does go to the library whole.  Where no
token crosses white space, a worker looks up whole words instead.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Encoded pre-tokens that a worker remembers.
CACHE_SIZE = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Byte-level vocabularies write each byte as a letter: printable Latin-1
# characters as themselves, the other bytes in turn from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LETTERS = {b: 0x100 + i for i, b in enumerate(sorted({*range(0x100)} - {*_PRINTED}))}


def _latin(kind: str) -> str:
    """The lower-case Latin characters of a kind, as part of a pattern's set."""
    return re.escape("".join(c for c in map(chr, range(0x300)) if unicodedata.category(c)[0] == kind))


# What other characters than the usual Latin ones make of a word is left to the library.
_UNUSUAL = re.compile("[^\0-\u012f\u0131-\u0239]")
_BLANK = "\t-\r \x85\xa0"
_PIECES = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_latin('L')}]+|[{_latin('N')}]"
                     f"|[^{_BLANK}{_latin('L')}{_latin('N')}]+")


class WordEncoder:
    """Token ids of texts, found word by word.

    It is made for byte-level BPE files that lower-case texts and split
    them at white space, into runs of letters, single digits, runs of
    symbols, and endings such as ``'s``.  It is broadcast; each worker
    remembers the words that it has met, from task to task.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.vocabulary = file.read()

    def __getstate__(self):
        return self.vocabulary

    def __setstate__(self, vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks
        self.vocabulary = vocabulary
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        tokenize = tokenizer.model.tokenize

        def encode_piece(piece: str) -> bytes:
            return _packed([t.id for t in tokenize(piece.encode().decode("latin-1").translate(_LETTERS))])

        def encode_word(word: bytes) -> bytes:
            text = word.decode()
            if _UNUSUAL.search(text) or any(s in text for s in special):
                return _packed(tokenizer.encode(text, add_special_tokens=False).ids)
            return b"".join(map(pieces.__getitem__, _PIECES.findall(text.lower())))

        pieces = _Remembered(encode_piece)
        self.words = _Remembered(encode_word)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text, closed by ``end_id``; a NULL text counts as empty."""
        find, end = self.words.__getitem__, _packed([end_id])
        # Bytes are split at ASCII white space only.
        found = [b"".join(map(find, text.split())) + end
                 for text in texts.fill_null("").cast(pa.binary()).to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(found), np.int32)))


class _Remembered(dict):
    """Results of a function of one value.

    When there are CACHE_SIZE of them, they become the ``older`` ones, of
    which only those still asked for return before the next time.
    """

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, value):
        result = self.older.get(value)
        if result is None:
            result = self.function(value)
        if len(self) >= CACHE_SIZE:
            self.older = self.copy()
            self.clear()
        self[value] = result
        return result


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class PreTokenEncoder:
    """Token ids of pre-tokens: a fixed table first, then a cache, then the tokenizer.

    It is made for byte-level BPE files.  It is broadcast with the table
    of ``frequent`` pre-tokens; each worker fills a cache of its own, which
    it keeps from task to task.
    """

    def __init__(self, path: str, frequent: list[str] = ()):
        with open(path, encoding="utf-8") as file:
            self.vocabulary = file.read()
        self.frequent = list(frequent)
        self._start()

    def _start(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.number: dict[str, int] = {}  # of each known pre-token
        self.flat, self.sizes = np.zeros(0, np.int32), np.zeros(0, int)
        self._learn(self.frequent)

    def __getstate__(self):
        return self.vocabulary, self.frequent

    def __setstate__(self, state):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks
        self.vocabulary, self.frequent = state
        self._start()

    @property
    def special(self) -> list[str]:
        """Strings that the library recognises before it splits a text."""
        return [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _learn(self, pre_tokens: list[str]) -> None:
        tokenize = self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(p.encode().decode("latin-1").translate(_LETTERS))]
                 for p in pre_tokens]
        self.number.update(zip(pre_tokens, range(len(self.sizes), len(self.sizes) + len(found))))
        self.sizes = np.append(self.sizes, np.fromiter(map(len, found), int, len(found)))
        self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(found), np.int32))

    def _numbers(self, pre_tokens: pa.Array) -> np.ndarray:
        """The number of each pre-token, after learning those not yet known."""
        codes = pre_tokens.dictionary_encode()
        distinct = codes.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.number]
        if len(self.number) + len(new) > len(self.frequent) + CACHE_SIZE:
            self._forget()
            new = [p for p in distinct if p not in self.number]
        self._learn(new)
        known = np.fromiter(map(self.number.__getitem__, distinct), int, len(distinct))
        return known[codes.indices.to_numpy()]

    def _forget(self) -> None:
        """Keep only the frequent pre-tokens."""
        kept = len(self.frequent)
        self.sizes = self.sizes[:kept]
        self.flat = self.flat[:self.sizes.sum()]
        self.number = dict(zip(self.frequent, range(kept)))

    def _whole(self, texts: pa.Array) -> list[tuple[int, list[int]]]:
        """Place and ids of each text that the library takes as it is."""
        places = np.flatnonzero(texts.is_valid()).tolist()
        return [(i, self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids)
                for i in places]

    def counts(self, split: pa.Array, whole: pa.Array) -> np.ndarray:
        """The number of tokens of each text.

        ``split`` lists a text's pre-tokens, or is NULL where ``whole`` has
        the text itself.
        """
        numbers = self._numbers(split.flatten())
        total = np.append(0, np.cumsum(self.sizes[numbers]))
        counts = np.diff(total[_borders(split)])
        for i, ids in self._whole(whole):
            counts[i] = len(ids)
        return counts


def _borders(lists: pa.Array) -> np.ndarray:
    """Where each list begins among all elements, and where the last one ends."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.append(0, np.cumsum(sizes, dtype=int))


def stays_whole(text: Column, odd: str, special: list[str]) -> Column:
    """Whether ``text`` has a character that matches ``odd`` or a ``special`` string."""
    whole = text.rlike(odd)
    for string in special:
        whole = whole | text.contains(string)
    return whole


def split_or_whole(text: Column, pattern: str, odd: str, special: list[str]) -> tuple[Column, Column]:
    """The pre-tokens of ``text`` by ``pattern``, or NULL and the text itself.

    Texts with a character that matches ``odd`` or with a ``special``
    string stay whole.  A NULL text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    whole = stays_whole(text, odd, special)
    return (F.when(~whole, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
            F.when(whole, text))
