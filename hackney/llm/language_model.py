"""Log-probabilities of texts under an interpolated word-pair model.

The chance of a word after another is a mixture of how often the pair
follows from its first word and how often the word occurs at all, which is
itself mixed with a uniform chance.  The mixture depends on how often the
first word was seen, in steps of powers of two; its weights are learned by
expectation-maximisation on documents whose own counts are taken out of
the estimates (deleted interpolation).

Counts cover every word and pair of the training corpus, each on its own.
Words that make up more than a fixed share of it are few by necessity, and
every worker holds them; so it does with pairs.  A document's other words
and pairs meet their counts in the part of all keys that they belong to, in
which no key can be frequent.  Keys travel there in blocks, not row by row.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.config import checkpoint_root
from hackney.llm import words as w
from hackney.sources.tables import scan_parquet, table_path

# A word or pair is frequent if it makes up at least one part in so many of
# all training tokens, so there are never more frequent ones than that.
WORD_PARTS = 1 << 22
PAIR_PARTS = 1 << 22

# One training document in so many teaches the mixture weights.
HELD_PARTS = 10

# Ratios of chances are told apart by their logarithm to base 2, in steps of 1 / STEPS.
STEPS = 8
NEVER = -(1 << 15)  # stands for the logarithm of 0

# Texts are counted and scored in portions of about this many bytes.
PORTION_BYTES = 1 << 22

# Keys are dealt out to parts, one for about so many training tokens.
PART_TOKENS = 1 << 21

# Counts are dealt out in portions of about so many rows.
PORTION_ROWS = 1 << 19

WORD_SIGN = np.uint64(1 << 63)  # makes the keys of words negative; those of pairs are not
END = WORD_SIGN     # stands for the end of a text, and so for the start of the next
HASHED = 1 << 62    # keys of pairs from here on are hashes; lower ones name two frequent words
LEVELS = 64         # of first words, by how often they were seen


class Counts(NamedTuple):
    """Keys in ascending order, with all their occurrences and the held-out ones."""

    keys: np.ndarray
    all: np.ndarray
    held: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


class Model(NamedTuple):
    tokens: int           # in training, ends of texts included
    held: int             # those of them in held-out documents
    distinct: int
    words: Counts         # the frequent ones
    pairs: Counts | None = None       # the frequent ones
    word_share: float = 0.5           # against the uniform chance
    pair_share: np.ndarray | None = None  # by level of the first word

    def chances(self, times: np.ndarray, held: int = 0) -> np.ndarray:
        """The chance of words seen so many times, whatever comes before them."""
        return (self.word_share * times / max(1, self.tokens - held)
                + (1 - self.word_share) / (self.distinct + 1))  # one more, for words never seen

    def pair_keys(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The key of each pair of tokens."""
        return self._keys(before, after, self.words.find(before), self.words.find(after))

    def _keys(self, before, after, first, second) -> np.ndarray:
        mixed = before * np.uint64(0x9E3779B97F4A7C15) + after
        return np.where((first >= 0) & (second >= 0), first * len(self.words.keys) + second,
                        (mixed >> np.uint64(2)).astype(np.int64) | HASHED)

    def pairs_of(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each token: the one before, the places of both words and the pair's key."""
        before, second = np.append(END, tokens[:-1]), self.words.find(tokens)
        first = np.append(self.words.find(np.array([END])), second[:-1])
        return before, first, second, self._keys(before, tokens, first, second)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of some texts and their number in each."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, int)]
    for piece in w.pieces(texts):
        words = w.find_words(piece, w.NOT_BLANK)
        found.append(np.insert(w.hash_words(words) | WORD_SIGN, words.first[1:], END))
        sizes.append(np.diff(words.first) + 1)
    return np.concatenate(found), np.concatenate(sizes)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = 0
        for piece in w.pieces(batch["text"], PORTION_BYTES):
            yield batch.slice(begin, len(piece))
            begin += len(piece)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys ends: the place of its last one."""
    return np.flatnonzero(np.append(keys[1:] != keys[:-1], np.ones(min(1, len(keys)), bool)))


def _counted(keys: np.ndarray, held: np.ndarray, **others: np.ndarray) -> pa.RecordBatch:
    """Occurrences of each key, and ``others``, which are equal for equal keys."""
    own = np.sort(keys[held])
    if others:
        order = np.argsort(keys)
        keys = keys[order]
    else:
        keys = np.sort(keys)
    last = _runs(keys)
    distinct = keys[last]
    return pa.RecordBatch.from_arrays(
        [pa.array(distinct.view(np.int64)), pa.array(np.diff(last, prepend=-1)),
         pa.array(np.diff(np.searchsorted(own, distinct, "right"), prepend=0)),
         *[pa.array(x[order[last]]) for x in others.values()]], ["key", "all", "held", *others])


def _dealt(parts: int, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each part of the keys, with its keys and their ``columns`` as blocks of bytes."""
    part = (w.scramble(keys.view(np.uint64)) % np.uint64(parts)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    size = np.bincount(part, minlength=parts)
    some = np.flatnonzero(size)
    ends = np.cumsum(size[some])[:-1]
    blocks = [pa.array([x.tobytes() for x in np.split(column[order], ends)][:len(some)], pa.binary())
              for column in (keys, *columns.values())]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *blocks],
                                      ["part", "keys", *columns])


def _joined(blocks: list[bytes], kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(blocks), kind)


def _parts(model: Model) -> int:
    return min(1 + model.tokens // PART_TOKENS, 1 << 16)


def _summed(counts: DataFrame) -> DataFrame:
    others = [F.max(c).alias(c) for c in counts.columns if c not in ("key", "all", "held")]
    return counts.groupBy("key").agg(F.sum("all").alias("all"), F.sum("held").alias("held"), *others)


def _collected(counts: DataFrame, least: float, kind: type) -> Counts:
    rows = counts.where(F.col("all") >= least).toArrow()
    keys = rows["key"].to_numpy().astype(np.int64).view(kind)
    order = np.argsort(keys)
    return Counts(keys[order], rows["all"].to_numpy()[order], rows["held"].to_numpy()[order])


def _flags(column: pa.Array) -> np.ndarray:
    return column.fill_null(False).to_numpy(zero_copy_only=False)


def learn_weights(level: np.ndarray, estimates: np.ndarray, times: np.ndarray,
                  rounds: int = 50) -> np.ndarray:
    """Mixture weights of each level by expectation-maximisation.

    ``estimates`` has a column for each part of the mixture; at level 0
    the first part is never used.  Each part that a level can use is
    credited with one more token than it earned, so that none vanishes.
    """
    usable = np.ones((LEVELS, estimates.shape[1]))
    usable[0, 0] = 0
    weights = usable / usable.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        parts = weights[level] * estimates
        parts *= (times / parts.sum(axis=1))[:, None]
        earned = usable + np.stack([np.bincount(level, p, LEVELS) for p in parts.T], axis=1)
        weights = earned / earned.sum(axis=1, keepdims=True)
    return weights


def _frequent_words(counts: DataFrame, word_parts: int) -> Model:
    """The frequent words, and how far word counts are to be trusted."""
    total, held, distinct = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("all", "held")],
                                       F.count("*")).first()
    model = Model(total, held, distinct, _collected(counts, total / word_parts, np.uint64))
    # Different counts are few: they add up to the number of tokens at most.
    rows = (counts.where("held > 0").groupBy((F.col("all") - F.col("held")).alias("rest"))
            .agg(F.sum("held").alias("times")).toArrow())
    rest = rows["rest"].to_numpy()
    shares = learn_weights(np.ones(len(rest), int), np.stack(
        [rest / max(1, total - held), np.full(len(rest), 1 / (distinct + 1))], axis=1),
        rows["times"].to_numpy())
    return model._replace(word_share=shares[1, 0])


def train(docs: DataFrame, text: str = "text", held: Column | None = None,
          word_parts: int = WORD_PARTS, pair_parts: int = PAIR_PARTS) -> tuple[Model, DataFrame]:
    """Learn a model from all texts of ``docs``.

    Also returns the counts of all pairs and of the words that are not
    frequent, which ``score`` takes.  ``held`` tells which documents teach
    the mixture weights, by default those whose text has a checksum
    divisible by HELD_PARTS.
    """
    context = docs.sparkSession.sparkContext
    known_schema = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("keys", "all", "held")]])
    if held is None:
        held = F.crc32(F.coalesce(text, F.lit(""))) % HELD_PARTS == 0
    texts = docs.select(F.col(text).alias("text"), held.alias("held"))
    schema = "key long, all long, held long"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            tokens, sizes = _tokens(batch["text"])
            yield _counted(tokens, np.repeat(_flags(batch["held"]), sizes))

    word_counts = _summed(texts.mapInArrow(count_words, schema)).persist(StorageLevel.DISK_ONLY)
    model = _frequent_words(word_counts, word_parts)
    rare = word_counts.where(F.col("all") < model.tokens / word_parts)
    sent = context.broadcast(model)

    parts = _parts(model)

    def count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            tokens, sizes = _tokens(batch["text"])
            key = sent.value.pairs_of(tokens)[-1]
            some = key < HASHED
            key, *times = _counted(key[some], np.repeat(_flags(batch["held"]), sizes)[some])
            times = [x.to_numpy().astype(np.int32) for x in times]  # of a portion, so they fit
            yield _dealt(parts, key.to_numpy(), all=times[0], held=times[1])

    def sum_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = pa.Table.from_batches(batches, known_schema)
        keys = _joined(blocks["keys"].to_pylist())
        order = np.argsort(keys)
        last = _runs(keys[order])
        sums = [np.diff(np.cumsum(_joined(blocks[c].to_pylist(), np.int32)[order], dtype=int)[last],
                        prepend=0) for c in ("all", "held")]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[order][last], *sums)],
                                         ["key", "all", "held"])

    def count_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            tokens, sizes = _tokens(batch["text"])
            before, first, second, key = sent.value.pairs_of(tokens)
            some = key >= HASHED
            key = key[some]
            # A frequent word is named by its place, and part of the key keeps its pairs apart.
            sides = [np.where(place[some] >= 0, key >> 32 << 32 | place[some],
                              word[some].view(np.int64))
                     for word, place in ((before, first), (tokens, second))]
            yield _counted(key, np.repeat(_flags(batch["held"]), sizes)[some],
                           before=sides[0], after=sides[1]).drop_columns(["key"])

    def add_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = sent.value.words
        for batch in batches:
            columns, tokens = [batch["all"], batch["held"]], []
            for side, name in (("before", "first"), ("after", "second")):
                place = batch[side].to_numpy()
                known = place >= 0
                tokens.append(place.view(np.uint64).copy())
                tokens[-1][known] = words.keys[place[known] & 0xFFFFFFFF]
                for kind, of in ((name, words.all), (f"{name}_held", words.held)):
                    times = batch[kind].fill_null(0).to_numpy().copy()
                    times[known] = of[place[known] & 0xFFFFFFFF]
                    columns.append(pa.array(times))
            yield pa.RecordBatch.from_arrays([pa.array(sent.value.pair_keys(*tokens)), *columns], [
                "key", "all", "held", "first", "first_held", "second", "second_held"])

    # Each task has counted its pairs, so they are dealt by first word at once.
    others = (texts.mapInArrow(count_others, "all long, held long, before long, after long")
              .repartition("before").groupBy("before", "after")
              .agg(F.sum("all").alias("all"), F.sum("held").alias("held")))
    # Every word but the last end of all has one after it, so a word's pairs add up to its count.
    own = Window.partitionBy("before")
    others = others.withColumns({"first": F.sum("all").over(own), "first_held": F.sum("held").over(own)})
    others = others.join(rare.select(F.col("key").alias("after"), F.col("all").alias("second"),
                                     F.col("held").alias("second_held")), "after", "left")
    others = others.mapInArrow(add_frequent, f"{schema}, first long, first_held long, "
                               "second long, second_held long")
    known = (texts.mapInArrow(count_known, "part int, keys binary, all binary, held binary")
             .repartitionById(parts, "part").mapInArrow(sum_known, schema))
    # Pairs of frequent words, other pairs and words have keys of their own, so each is summed already.
    folder = f"{checkpoint_root(docs.sparkSession)}/word_pairs/{uuid4().hex}"
    (known.unionByName(others, allowMissingColumns=True).unionByName(rare, allowMissingColumns=True)
     .write.parquet(folder))
    counts = docs.sparkSession.read.parquet(folder)
    frequent = counts.where(F.col("key").between(0, HASHED - 1))
    model = model._replace(pairs=_collected(frequent, model.tokens / pair_parts, np.int64),
                           pair_share=_pair_shares(counts.where("key >= 0"), model))
    word_counts.unpersist()
    return model, counts


def _pair_shares(pairs: DataFrame, model: Model) -> np.ndarray:
    """Weights of the pair estimate, from held-out pairs without their own counts."""
    sent = pairs.sparkSession.sparkContext.broadcast(model)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = sent.value.words
        for batch in batches:
            all, held = (batch[c].to_numpy() for c in ("all", "held"))
            first, second = (batch[c].fill_null(0).to_numpy() - batch[f"{c}_held"].fill_null(0).to_numpy()
                             for c in ("first", "second"))
            key = batch["key"].to_numpy()
            known = key < HASHED
            first[known], second[known] = (words.all[i] - words.held[i] for i in np.divmod(
                key[known], max(1, len(words.keys))))
            ratio = (all - held) / np.maximum(1, first) / sent.value.chances(
                second, sent.value.held)
            steps = np.full(len(all), NEVER)
            steps[ratio > 0] = np.round(np.log2(ratio[ratio > 0]) * STEPS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_levels(first), pa.int32()), pa.array(steps, pa.int32()),
                 pa.array(held)], ["level", "ratio", "times"])

    rows = (pairs.where("held > 0").mapInArrow(observe, "level int, ratio int, times long")
            .groupBy("level", "ratio").agg(F.sum("times").alias("times")).toPandas())
    ratio = np.where(rows["ratio"] == NEVER, 0, 2.0 ** (rows["ratio"].astype(float) / STEPS))
    return learn_weights(rows["level"].to_numpy(int), np.stack([ratio, np.ones(len(rows))], axis=1),
                         rows["times"].to_numpy(float))[:, 0]


def _word_gains(model: Model, times: np.ndarray) -> np.ndarray:
    """What words seen so many times add to a score: their own chance, and what
    they leave to the chance of any word after them."""
    return np.log10(model.chances(times) * (1 - model.pair_share[_levels(times)]))


def _pair_gains(model: Model, times: np.ndarray, first: np.ndarray,
                second: np.ndarray) -> np.ndarray:
    """What pairs add to a score, given how often they and their words were seen."""
    share = model.pair_share[_levels(first)]
    return np.log10(1 + share * times / np.maximum(1, first) / (
        (1 - share) * model.chances(second)))


def _levels(times: np.ndarray) -> np.ndarray:
    return np.frexp(times.astype(float))[1]


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of results that nothing refers to any more.

    It notices such results only when its driver collects garbage.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _local_scores(texts: pa.Array, model: Model) -> tuple[np.ndarray, ...]:
    """What a worker can tell of each text, and the words and pairs whose counts it lacks.

    These are each text's ``n_tokens``, ``n_known``, ``base_score`` and
    ``score`` so far; the missing keys; and the text that each belongs to,
    in order.
    """
    tokens, sizes = _tokens(texts)
    of = np.repeat(np.arange(len(texts)), sizes)
    _, first, second, key = model.pairs_of(tokens)
    known, pair = second >= 0, model.pairs.find(key)
    often, times = pair >= 0, model.words.all
    base = np.full(len(tokens), -np.log10(model.tokens + model.distinct + 1))
    base[known] += np.log10(times[second[known]] + 1)
    # Each text begins after an end and has one, so its tokens are also those before others.
    chance = np.zeros(len(tokens))
    chance[known] = _word_gains(model, times[second[known]])
    chance[often] += _pair_gains(model, model.pairs.all[pair[often]], times[first[often]],
                                 times[second[often]])
    keys = np.append(tokens[~known].view(np.int64), key[~often])
    text = np.append(of[~known], of[~often])
    order = np.argsort(text, kind="stable")
    return (sizes, np.bincount(of[known], minlength=len(texts)),
            *[np.bincount(of, x, len(texts)) for x in (base, chance)], keys[order], text[order])


def _other_scores(model: Model, keys: np.ndarray, row: np.ndarray, known: np.ndarray,
                  all: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """What missing ``keys`` add to the sums of their rows, given the counts of ``known`` keys."""
    at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
    at = np.where(known[at] == keys, at, len(known)) if len(known) else np.zeros(len(keys), int)
    times, first, second = (np.append(x, 0)[at] for x in (all, first, second))
    word = keys < 0
    often = ~word & (times > 0) & (keys < HASHED)  # pairs of frequent words
    first[often], second[often] = (model.words.all[i] for i in np.divmod(
        keys[often], max(1, len(model.words.keys))))
    gains = np.zeros(len(keys))
    gains[word] = _word_gains(model, times[word])
    seen = ~word & (times > 0)
    gains[seen] = _pair_gains(model, times[seen], first[seen], second[seen])
    last = _runs(row)
    begin = np.append(0, last[:-1] + 1)[:len(last)]
    sums = [np.add.reduceat(x, begin) if len(begin) else x for x in (
        (word & (times > 0)).astype(int), np.where(word, np.log10(times + 1), 0), gains)]
    return row[last], *sums


def score(docs: DataFrame, model: Model, counts: DataFrame, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    Scores are base-10 logarithms of the text's probability: ``score`` by
    the model, ``base_score`` by word counts with one added to each.  Words
    are lower-cased for A-Z; the end of a text is a token too, so a NULL or
    empty text has one.  Repeated rows are all scored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    parts = _parts(model)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       F.col(text).alias("text"))
    sums = "n_tokens long, n_known long, base_score double, score double"
    result = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {sums}"
    own = f"portion long, row long, {result}"
    names = ["portion", "row", "doc_id", "n_tokens", "n_known", "base_score", "score"]
    sides = ["all", "first", "second"]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row's sums so far, and what they lack for each part of the keys."""
        for batch in _portions(batches):
            *found, keys, of = _local_scores(batch["text"], sent.value)
            row = batch["row"].to_numpy()
            asked = _dealt(parts, keys, rows=row[of])
            portion = np.full(max(len(batch), len(asked)), row[0])  # names it, as rows have one portion
            none = [pa.nulls(len(batch), x.type) for x in asked.columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array((row % parts).astype(np.int32)), *none, pa.array(portion[:len(batch)]),
                 batch["row"], batch["doc_id"], *[pa.array(x) for x in found]], [*asked.schema.names, *names])
            none = [pa.nulls(len(asked), batch[c].type) for c in ("row", "doc_id")]
            none += [pa.nulls(len(asked), pa.array(x).type) for x in found]
            yield pa.RecordBatch.from_arrays(
                [*asked.columns, pa.array(portion[:len(asked)]), *none], [*asked.schema.names, *names])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(map(len, held)) >= PORTION_ROWS):
                table = pa.Table.from_batches(held)
                yield _dealt(parts, table["key"].to_numpy(),
                             **{c: table[c].fill_null(0).to_numpy() for c in sides})
                held = []

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums so far, and for each portion what the counts of this part add to them."""
        given, asked = {c: [] for c in ("keys", *sides)}, []
        for batch in batches:
            done = batch.filter(batch["row"].is_valid()).select(names)
            none = [pa.nulls(len(done), pa.binary())] * 2
            yield pa.RecordBatch.from_arrays([*done.columns, *none], [*names, "rows", "sums"])
            counted = batch["all"].is_valid()
            for column, blocks in given.items():
                blocks += batch[column].filter(counted).to_pylist()
            wanted = batch.filter(batch["rows"].is_valid())
            asked += zip(*[wanted[c].to_pylist() for c in ("portion", "keys", "rows")])
        known = _joined(given["keys"])
        order = np.argsort(known)
        known, *counted = (_joined(x)[order] for x in given.values())
        for portion, keys, row in asked:
            row, *found = _other_scores(sent.value, _joined([keys]), _joined([row]), known, *counted)
            yield pa.RecordBatch.from_arrays(
                [pa.array([portion]), *[pa.nulls(1, x.type) for x in done.columns[1:]],
                 pa.array([row.tobytes()]), pa.array([np.stack(found).astype(float).tobytes()])],
                [*names, "rows", "sums"])

    def finish(portion: pa.Table) -> pa.Table:
        """The whole sums of each row of a portion."""
        own = portion.filter(portion["row"].is_valid()).sort_by("row")
        blocks = portion.filter(portion["rows"].is_valid())
        of = np.searchsorted(own["row"].to_numpy(), _joined(blocks["rows"].to_pylist()))
        more = np.concatenate([np.zeros((3, 0)), *[
            np.frombuffer(x).reshape(3, -1) for x in blocks["sums"].to_pylist()]], axis=1)
        known, base, score = (np.bincount(of, x, len(own)) for x in more)
        return pa.table({"doc_id": own["doc_id"], "n_tokens": own["n_tokens"],
                         "n_known": own["n_known"].to_numpy() + known.astype(int),
                         "base_score": own["base_score"].to_numpy() + base,
                         "score": own["score"].to_numpy() + score})

    asked = rows.mapInArrow(begin, f"part int, keys binary, rows binary, {own}")
    given = counts.select("key", *sides).mapInArrow(
        deal, "part int, keys binary, all binary, first binary, second binary")
    return (asked.unionByName(given, allowMissingColumns=True).repartitionById(parts, "part")
            .mapInArrow(answer, f"{own}, rows binary, sums binary")
            .groupBy("portion").applyInArrow(finish, result))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its scores by a model of six sevenths of the documents."""
    docs = scan_parquet(spark, table_path(data_dir, "documents")).select("doc_id", "text")
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    model, counts = train(docs.where(key % 7 != 2), held=F.floor(key / 7) % HELD_PARTS == 0)
    release_shuffles(spark)
    return score(docs, model, counts).select(
        "doc_id", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2)
        .alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
