"""Near-duplicate vectors by binary codes.

Iterative quantisation turns the principal axes of a sample until the
signs of the rotated vectors, their binary codes, lose as little as
possible; each bit then splits the vectors about evenly.  Codes of near
vectors differ in few bits, so they may agree in a whole substring.  One
Hamming table for each substring brings such vectors together.  Those whose
whole codes are near as well meet again with their original vectors, which
decide about links.  Further rotations give further codes and tables, until
pairs that are only just near enough are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm import linking
from hackney.sources.tables import scan_parquet, table_path

LEAST_COSINE = 0.9

# Vectors that the rotation is learned from at most, chosen by a hash of their ids.
SAMPLE = 10_000
ROTATIONS = 30

# Substrings have at least so many bits, and more in large tables, where
# chance alone should bring about so many vectors together.
SUBSTRING_BITS, CHANCE_ROWS = 12, 32

# Rotations are added until this share of pairs at the least cosine meets;
# if so many are not enough, substrings get shorter.
LEAST_FOUND, MOST_CODES, TRIAL_PAIRS = 0.95, 64, 5000

# Codes of pairs at the least cosine differ in fewer bits than their mean
# and so many standard deviations.
DEVIATIONS = 6


class Coder(NamedTuple):
    mean: np.ndarray
    axes: list[np.ndarray]  # for each code, one column for each bit, 64 at most
    width: int = SUBSTRING_BITS  # bits of a substring
    most_apart: int = 0  # bits in which all codes of a near pair differ at most

    @property
    def bits(self) -> int:
        return self.axes[0].shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row for each vector, with a column for each rotation."""
        bits = np.zeros((len(vectors), len(self.axes), 64), bool)
        for i, axes in enumerate(self.axes):
            bits[:, i, :self.bits] = (vectors - self.mean) @ axes > 0
        return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def learn_coder(sample: np.ndarray, least_cosine: float = LEAST_COSINE,
                width: int = SUBSTRING_BITS, rotations: int = ROTATIONS) -> Coder:
    """Principal axes of unit vectors, in as many rotations as near pairs need to meet.

    The first rotation has the least quantisation error, the others are
    random.  Substrings have ``width`` bits, or fewer where near pairs
    would not meet otherwise.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :64]
    projected = centred @ axes
    rng = np.random.default_rng(0)

    def rotation() -> np.ndarray:
        return np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]

    turned = rotation()
    for _ in range(rotations):
        left, _, right = np.linalg.svd(projected.T @ np.where(projected @ turned > 0, 1.0, -1.0))
        turned = left @ right
    coder = Coder(mean, [axes @ turned])
    one, other = _pairs_at(sample, least_cosine, rng)
    differ = coder.codes(one) ^ coder.codes(other)
    while (_share_apart(differ, coder.bits, width) > 1 - LEAST_FOUND) and width > 1:
        if len(coder.axes) < MOST_CODES:
            last = coder._replace(axes=[axes @ rotation()])
            coder.axes.extend(last.axes)
            differ = np.hstack([differ, last.codes(one) ^ last.codes(other)])
        else:
            width -= 1
    bits = np.bitwise_count(differ).sum(axis=1, dtype=float)
    most = int(np.ceil(bits.mean() + DEVIATIONS * bits.std())) if len(bits) else 64 * len(coder.axes)
    return coder._replace(width=width, most_apart=most)


def _share_apart(differ: np.ndarray, bits: int, width: int) -> float:
    """The share of pairs, given the ``differ``ing bits of their codes, that meet in no table."""
    apart = np.ones(len(differ), bool)
    for mask in substring_masks(bits, width):
        apart &= ((differ & np.uint64(mask)) != 0).all(axis=1)
    return apart.mean() if len(apart) else 0.0


def _pairs_at(sample: np.ndarray, cosine: float, rng) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample, and each turned towards another one up to the given cosine."""
    one, towards = (sample[rng.integers(len(sample), size=TRIAL_PAIRS)] for _ in range(2))
    across = towards - np.einsum("ij,ij->i", one, towards)[:, None] * one
    length = np.linalg.norm(across, axis=1, keepdims=True)
    some = length[:, 0] > 1e-6
    one, across = one[some], across[some] / length[some]
    return one, cosine * one + np.sqrt(max(0.0, 1 - cosine ** 2)) * across


def substring_masks(bits: int, width: int = SUBSTRING_BITS) -> list[int]:
    """Masks for the substrings of a code, which do not overlap."""
    width = min(width, bits)
    return [(1 << width) - 1 << begin for begin in range(0, bits - width + 1, width)]


def unit_vectors(lists: pa.Array, size: int) -> np.ndarray:
    """The vectors of length ``size`` in double precision, scaled to length 1."""
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _codes_of(rows: pa.Table) -> np.ndarray:
    codes = rows["codes"].combine_chunks().flatten().to_numpy().view(np.uint64)
    return codes.reshape(len(rows), -1)


def _near_codes(most_apart: int):
    """Keeps rows that share their pairing with one whose codes are near."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in linking.whole_pairings(batches):
            codes, near = _codes_of(rows), np.zeros(len(rows), bool)
            for one, other in linking.pairs(rows["pairing"].to_numpy()):
                close = np.bitwise_count(codes[one] ^ codes[other]).sum(axis=1, dtype=int) <= most_apart
                near[one[close]] = near[other[close]] = True
            yield from rows.filter(pa.array(near)).to_batches()
    return keep


def _linked(tables: list[tuple[int, int]], size: int, least_cosine: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, masks = (np.array(x, kind) for x, kind in zip(zip(*tables), (int, np.uint64)))
        for rows in linking.whole_pairings(batches):
            ids = rows["id"].to_numpy()
            codes = _codes_of(rows)
            table, block = rows["table"].to_numpy(), rows["block"].to_numpy()
            across = rows["across"].to_numpy()
            vectors = unit_vectors(rows["vector"].combine_chunks(), size)
            links, partners = linking.Links(ids), np.zeros(len(ids), int)
            for one, other in linking.pairs(rows["pairing"].to_numpy()):
                new = ~across[one] | (block[one] != block[other])
                one, other = one[new], other[new]
                near = np.einsum("ij,ij->i", vectors[one], vectors[other]) >= least_cosine
                one, other = one[near], other[near]
                # Each pair counts once: in the first table in which it meets.
                meet = ((codes[one] ^ codes[other])[:, of] & masks) == 0
                near = meet.argmax(axis=1) == table[one]
                links.add(one[near], other[near])
                partners += np.bincount(one[near], minlength=len(ids))
                partners += np.bincount(other[near], minlength=len(ids))
            some = np.flatnonzero(partners)
            tied = links.table()
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([tied["id"], pa.array(ids[some])]),
                 pa.concat_arrays([tied["linked"], pa.array(ids[some])]),
                 pa.array(np.append(np.zeros(len(tied), int), partners[some]))],
                ["id", "linked", "partners"])
    return link


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                 least_cosine: float = LEAST_COSINE, sample: int = SAMPLE) -> DataFrame:
    """Per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Found pairs are linked if their cosine is at least ``least_cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id``
    is the smallest id that links lead to, and the vector of that id is
    ``kept``.  Vectors link with nothing if they are NULL or zero, hold a
    NULL or a component that is not finite, or differ in length from most
    others.  Ids are whole numbers.  Rows that repeat an id are all returned
    with the same result, for which the least of their vectors is compared.
    """
    given = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    sound = given.where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    size, rows = sound.agg(F.mode(F.size("vector")), F.count("*")).first()
    if size is None:
        return given.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sound = sound.where(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector"))
    chosen = sound.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    width = min(64, max(SUBSTRING_BITS, (rows // CHANCE_ROWS).bit_length()))
    coder = learn_coder(unit_vectors(chosen["vector"].combine_chunks(), size), least_cosine, width)
    tables = [(i, mask) for i in range(len(coder.axes))
              for mask in substring_masks(coder.bits, coder.width)]

    @F.arrow_udf("array<long>")
    def codes(lists: pa.Array) -> pa.Array:
        found = coder.codes(unit_vectors(lists, size)).view(np.int64)
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    entries = F.explode(F.array(*[F.struct(
        F.lit(i).alias("table"), F.xxhash64(
            F.lit(i), F.get("codes", F.lit(of)).bitwiseAND(F.lit(_signed(mask)).cast("long")))
        .alias("bucket")) for i, (of, mask) in enumerate(tables)]))
    postings = (sound.select("id", codes("vector").alias("codes"))
                .select("id", "codes", entries.alias("entry")).select("id", "codes", "entry.*"))
    dealt = linking.deal_buckets(postings)
    near = dealt.mapInArrow(_near_codes(coder.most_apart), dealt.schema)
    met = near.join(sound, "id").repartition("pairing").sortWithinPartitions("pairing")
    found = met.mapInArrow(
        _linked(tables, size, least_cosine), "id long, linked long, partners long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    components = linking.connected_components(found.select("id", "linked"))
    return (given.select("id").join(counts, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("partners", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its links, its group of near duplicates and whether it stays."""
    return near_vectors(scan_parquet(spark, table_path(data_dir, "embeddings")))
