"""Passages that stood in earlier documents, cut out of later ones byte by byte.

A shard is a block of texts that one task reads.  Its suffix array (by
Larsson and Sadakane's refinement) and the common prefixes of neighbouring
suffixes (by Kasai's rule) show which strings of 50 bytes the shard holds
in several documents.  Of these only the earliest one's copy is still open,
so however often a passage occurs, each shard passes it on once.

Open strings meet those of other shards by content: the least hash among
the short pieces of a string names its bucket, and as neighbouring strings
mostly share that piece, they travel together as one stretch of text.  In a
bucket the strings of all shards are merged into one sorted list, where a
binary search finds for each the earliest document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm import words as w
from hackney.sources.tables import scan_parquet, table_path

SHORTEST = 50

# Bytes of the pieces whose hashes deal strings to buckets.
PIECE = 10

# Bytes of text in a shard; its positions take 21 bits in sorted numbers.
SHARD_BYTES = 1 << 20
PLACE_BITS = np.uint64(21)

# Bytes of text that a task works on before it passes anything on, and for
# each bucket, whose parts are merged one after the other.
PORTION_BYTES = 1 << 23
PARTS = 16

_NO_ID = -(1 << 63)
_END = 0xFF       # follows each text; no UTF-8 text holds it
_NOTHING = 0xFE   # likewise, for the end of a shard

# A stretch of a document's text.  ``hash`` is that of what was found in it.
_STRETCH = np.dtype([("doc", "<i8"), ("start", "<i8"), ("size", "<u4"), ("part", "u1")])
_FOUND = np.dtype([("doc", "<i8"), ("start", "<i8"), ("size", "<u4"), ("hash", "<u8")])
_PACKED = "bucket int, stretches int, bytes long, packed binary"
_CODES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)


def suffix_array(data: np.ndarray, close: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes of ``data`` (under 2 MiB) begin, in their order.

    Suffixes are sorted by a few bytes, and groups of equal ones then by
    the ranks of what follows, which doubles the sorted length each time.
    Also tells which suffixes share some bytes with the one before, as far
    as was known before these were ``close``: no others share that many.
    """
    size, low = len(data), (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    used = np.bincount(data, minlength=256) > 0
    bits = max(1, int(used.sum()).bit_length())
    sorted_bytes = int(64 - PLACE_BITS) // bits
    padded = np.append(np.cumsum(used, dtype=np.uint64)[data], np.zeros(sorted_bytes, np.uint64))
    key = np.zeros(size, np.uint64)
    for i in range(sorted_bytes):
        key = key << np.uint64(bits) | padded[i:i + size]
    key = np.sort(key << PLACE_BITS | np.arange(size, dtype=np.uint64))
    order = (key & low).astype(np.int64)
    slots, rank = np.arange(size), np.zeros(size + 1, np.uint64)  # from 1; 0 is the end
    near = np.ones(size, bool)
    while len(slots):
        key >>= PLACE_BITS
        first = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = slots[np.flatnonzero(first)[np.cumsum(first) - 1]] + 1
        if sorted_bytes <= close:
            near[slots[first]] = False
        slots = slots[~(first & np.append(first[1:], True))]
        at = order[slots]
        after = rank[np.minimum(at + sorted_bytes, size)]
        key = np.sort((rank[at] << PLACE_BITS | after) << PLACE_BITS | at.astype(np.uint64))
        order[slots] = key & low
        sorted_bytes *= 2
    return order, near


def common_prefixes(data: np.ndarray, order: np.ndarray, near: np.ndarray, most: int,
                    lane: int = 256) -> np.ndarray:
    """How many bytes, ``most`` at most, suffixes share with the one before them in ``order``.

    Only suffixes at ``near`` places of ``order`` are compared; others get
    0.  A suffix shares at least one byte less than the suffix that begins a
    byte earlier, so hardly any byte is compared twice.  Lanes of
    neighbouring suffixes are worked on side by side.
    """
    before = np.full(len(data), -1)
    later = np.flatnonzero(near[1:])
    before[order[1:][later]] = order[later]
    padded = np.append(data, np.full(most + 1, _NOTHING, np.uint8))
    shared = np.zeros(len(data), np.int64)
    places = np.flatnonzero(before >= 0)
    begin, count = _runs(places, places // lane)
    at, end = places[begin], places[begin] + count
    known = np.zeros(len(at), np.int64)
    while len(at):
        same = (padded[at + known] == padded[before[at] + known]) & (known < most)
        known += same
        shared[at] = known
        at = at + ~same
        known = np.maximum(known - ~same, 0)
        if (at == end).any():
            left = at < end
            at, end, known = at[left], end[left], known[left]
    return shared


def _known_in_shard(data: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """Which strings of ``data`` an earlier document of the shard holds too."""
    order, near = suffix_array(data, size)
    same = common_prefixes(data, order, near, size)[order] == size
    found = np.zeros(len(data), bool)
    some = np.flatnonzero(same | np.append(same[1:], False))
    if len(some):
        begin = np.flatnonzero(~same[some])
        earliest = np.minimum.reduceat(doc[order[some]], begin)
        found[order[some]] = doc[order[some]] > np.repeat(
            earliest, np.diff(np.append(begin, len(some))))
    return found


def _runs(places: np.ndarray, kind: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive ``places`` of one ``kind``."""
    new = np.diff(places, prepend=-2) != 1
    if kind is not None:
        new[1:] |= kind[1:] != kind[:-1]
    begin = np.flatnonzero(new)
    return begin, np.diff(np.append(begin, len(places)))


def _least_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """For each string of ``size`` bytes the least hash among its pieces."""
    least = w.hash_stretches(_CODES[data], np.arange(len(data) - PIECE + 1), PIECE)
    width, wanted = 1, size - PIECE + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _recurring(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``hashes`` occur several times, and their places in the sorted list of these."""
    # Most others have a slot to themselves.
    bits = (2 * len(hashes)).bit_length()
    slot = (hashes >> np.uint64(64 - bits)).astype(np.int64) if len(hashes) else hashes.astype(int)
    some = np.flatnonzero(np.bincount(slot)[slot] > 1)
    ordered = np.sort(hashes[some])
    merged = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(merged):
        return some[:0], some[:0]
    place = np.minimum(np.searchsorted(merged, hashes[some]), len(merged) - 1)
    same = merged[place] == hashes[some]
    return some[same], place[same]


def _pack(bucket: np.ndarray, stretches: np.ndarray, text: np.ndarray | None = None,
          at: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket with its stretches, and with what they hold if ``text`` is given."""
    order = np.argsort(bucket, kind="stable")
    bucket, stretches = bucket[order], stretches[order]
    first = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
    numbers = bucket[first]
    ends = np.zeros(len(order) + 1, np.int64)
    if text is not None:
        ends[1:] = np.cumsum(stretches["size"])
        text = text[w.places(at[order], np.diff(ends))]
    codec, rows = pa.Codec("zstd"), []
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(order)]):
        # Bytes of equal weight side by side compress well.
        raw = stretches[a:b].view(np.uint8).reshape(b - a, -1).T.tobytes()
        if text is not None:
            raw += text[ends[a]:ends[b]].tobytes()
        rows.append((b - a, len(raw), codec.compress(raw, asbytes=True)))
    counts, lengths, packed = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int32()), pa.array(counts, pa.int32()), pa.array(lengths, pa.int64()),
         pa.array(packed, pa.binary())], ["bucket", "stretches", "bytes", "packed"])


def _unpack(rows: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of some rows and what they hold."""
    stretches, text, codec = [np.zeros(0, kind)], [np.zeros(0, np.uint8)], pa.Codec("zstd")
    for count, size, packed in zip(*(rows[c].to_pylist() for c in ("stretches", "bytes", "packed"))):
        raw = np.frombuffer(codec.decompress(packed, size), np.uint8)
        head = count * kind.itemsize
        stretches.append(np.ascontiguousarray(raw[:head].reshape(-1, count).T).view(kind)[:, 0])
        text.append(raw[head:])
    return np.concatenate(stretches), np.concatenate(text)


def _bucket_of(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (w.scramble(doc.astype(np.int64).view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _found(doc: np.ndarray, start: np.ndarray, size: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.zeros(len(doc), _FOUND)
    found["doc"], found["start"], found["size"], found["hash"] = doc, start, size, hashes
    return found


def _whole_texts(buckets: int):
    """The texts themselves, packed by document for the last step."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for texts in w.pieces(batch["text"], PORTION_BYTES):
                data, at = w.utf8(texts)
                rows = np.zeros(len(texts), _STRETCH)
                rows["doc"], rows["size"] = batch["doc"].slice(begin, len(texts)), np.diff(at)
                begin += len(texts)
                yield _pack(_bucket_of(rows["doc"], buckets), rows, data, at[:-1])
    return pack


def _open_strings(size: int, buckets: int, shard_bytes: int):
    """Search shards; pass on what is open, and what is found under bucket numbers below 0."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for texts in w.pieces(batch["text"], PORTION_BYTES):
                docs = batch["doc"].slice(begin, len(texts)).to_numpy()
                begin += len(texts)
                yield from search_portion(docs, *w.utf8(texts))

    def search_portion(docs, data, at):
        data = np.insert(data, at[1:], _END)
        at = at + np.arange(len(at))
        passed, found = [], []
        for begin in range(0, len(data), shard_bytes):
            block = data[begin:begin + shard_bytes + size - 1]
            text = np.repeat(np.arange(len(at) - 1), np.diff(np.clip(at - begin, 0, len(block))))
            places = np.flatnonzero(np.arange(begin, begin + min(len(block), shard_bytes)) + size
                                    < at[text[:shard_bytes] + 1])
            if not len(places):
                continue
            least = _least_hashes(block, size)[places]
            first, count = _runs(places, least)
            start, least = places[first], least[first]

            # The suffix array leaves out strings whose hash no other string of the shard has.
            hashes = w.hash_stretches(_CODES[block], places, size)
            chosen = places[_recurring(hashes)[0]]
            known = np.zeros(len(block), bool)
            if len(chosen):
                one, many = _runs(chosen)
                if len(chosen) + len(one) * size > len(places):
                    chosen = places
                    one, many = _runs(chosen)
                length = many + size  # with the end of the stretch
                inside, ends = w.places(chosen[one], length), np.cumsum(length)
                own = block[np.minimum(inside, len(block) - 1)]
                own[ends - 1] = _END
                strings = w.places(ends - length, many)
                recur = _known_in_shard(own, docs[np.repeat(text[chosen[one]], length)], size)
                known[chosen[recur[strings]]] = True

            gone = np.flatnonzero(known)
            one, many = _runs(gone)
            one, many = gone[one], many + size - 1
            doc = docs[text[one]]
            found.append((_bucket_of(doc, buckets), _found(
                doc, one + begin - at[text[one]], many, w.hash_stretches(_CODES[block], one, many))))

            if len(gone):  # what is left of the stretches
                of = np.repeat(np.arange(len(first)), count)
                left = ~known[places]
                places, of = places[left], of[left]
                first, count = _runs(places, of)
                start, least = places[first], least[of[first]]
            least = w.scramble(least)
            stretches = np.zeros(len(first), _STRETCH)
            stretches["doc"], stretches["size"] = docs[text[start]], count + size - 1
            stretches["start"] = start + begin - at[text[start]]
            stretches["part"] = least // np.uint64(buckets) % np.uint64(PARTS)
            passed.append((least % np.uint64(buckets), stretches, start + begin))
        if passed:
            bucket, stretches, start = map(np.concatenate, zip(*passed))
            yield _pack(bucket.astype(np.int64), stretches, data, start)
            bucket, stretches = map(np.concatenate, zip(*found))
            yield _pack(-1 - bucket, stretches)

    return search


def _merged(size: int, buckets: int):
    """Of the open strings in a bucket, those that an earlier document holds."""
    def merge(rows: pa.Table) -> pa.Table:
        if rows["bucket"][0].as_py() < 0:
            return rows.set_column(0, "bucket", pa.array(-1 - rows["bucket"].to_numpy(), pa.int32()))
        stretches, text = _unpack(rows, _STRETCH)
        at = np.cumsum(stretches["size"], dtype=np.int64) - stretches["size"]
        found = [np.zeros(0, _FOUND)]
        for part in range(PARTS):
            chosen = stretches["part"] == part
            own = stretches[chosen]
            codes = _CODES[text[w.places(at[chosen], own["size"].astype(np.int64))]]
            # The strings of each stretch; those that reach into the next one are none.
            strings = own["size"].astype(np.int64) - size + 1
            of = np.repeat(np.arange(len(own)), strings)
            begin = np.arange(len(of)) + of * (size - 1)
            hashes = w.hash_stretches(codes, begin, size)
            several, place = _recurring(hashes)
            doc = own["doc"][of[several]]
            earliest = np.full(place.max(initial=-1) + 1, np.iinfo(np.int64).max)
            np.minimum.at(earliest, place, doc)
            known = begin[several[doc > earliest[place]]]
            first, count = _runs(known)
            if len(first):
                ends, start = np.cumsum(own["size"], dtype=np.int64), known[first]
                one = own[np.searchsorted(ends, start, "right")]
                before = ends[np.searchsorted(ends, start, "right")] - one["size"]
                count = count + size - 1
                found.append(_found(one["doc"], one["start"] + start - before, count,
                                    w.hash_stretches(codes, start, count)))
        found = np.concatenate(found)
        return pa.Table.from_batches([_pack(_bucket_of(found["doc"], buckets), found)])
    return merge


def _cut(docs: pa.Table, found: pa.Table) -> pa.Table:
    """The texts of a bucket without the stretches found in them."""
    rows, data = _unpack(docs, _STRETCH)
    ids, at = rows["doc"], np.append(0, np.cumsum(rows["size"], dtype=np.int64))
    stretches, _ = _unpack(found, _FOUND)
    order = np.argsort(ids, kind="stable")
    low, high = (np.searchsorted(ids[order], stretches["doc"], side) for side in ("left", "right"))
    # Rows of one id are told apart by what they hold at the place.
    each = np.repeat(np.arange(len(stretches)), high - low)
    row = order[low[each] + np.arange(len(each)) - np.searchsorted(each, each)]
    start, size = at[row] + stretches["start"][each], stretches["size"][each].astype(np.int64)
    inside = np.flatnonzero(start + size <= at[row + 1])
    start, size, each = start[inside], size[inside], each[inside]
    same = w.hash_stretches(_CODES[data], start, size) == stretches["hash"][each]
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, start[same], 1)
    np.add.at(steps, (start + size)[same], -1)
    gone = np.cumsum(steps[:-1]) > 0
    begins = gone & ~np.append(False, gone[:-1])
    borders = at[:-1][np.diff(at) > 0]
    begins[borders] = gone[borders]
    removed, spans = (np.append(0, np.cumsum(x))[at] for x in (gone, begins))
    kept = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at - removed), pa.py_buffer(data[~gone])])
    return pa.table({"doc_id": pa.array(ids, mask=ids == _NO_ID), "n_bytes": np.diff(at), "n_removed": np.diff(removed),
                     "n_spans": np.diff(spans), "kept": kept.cast(pa.binary())})


def cut_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shortest: int = SHORTEST, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per row of ``docs``: its text without strings that earlier documents hold.

    A byte goes if any string of ``shortest`` bytes around it also stands in
    a document of a smaller ``doc_id``, whatever else is cut there.  Returns
    ``doc_id``, ``n_bytes`` of the text, ``n_removed`` of them, ``n_spans``,
    the stretches these form, and ``kept``, the rest, as bytes: a cut may
    part the bytes of a character.

    ``shard_bytes``, up to 1 MiB, of text share a suffix array.

    Ids are whole numbers; NULL comes before all others.  Rows with equal
    ids keep what only they share.  A NULL text counts as empty.  Strings
    are compared across shards by 64-bit hashes.
    """
    number = F.col(f"`{doc_id}`").cast("long")
    texts = docs.select(F.coalesce(number, F.lit(_NO_ID)).alias("doc"),
                        F.col(f"`{text}`").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = size // PORTION_BYTES + 16
    found = (texts.mapInArrow(_open_strings(shortest, buckets, shard_bytes), _PACKED)
             .groupBy("bucket").applyInArrow(_merged(shortest, buckets), _PACKED))

    return (texts.mapInArrow(_whole_texts(buckets), _PACKED).groupBy("bucket")
            .cogroup(found.groupBy("bucket"))
            .applyInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it earlier documents hold, and a digest of the rest."""
    docs = scan_parquet(spark, table_path(data_dir, "documents"))
    return cut_repeated_text(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
