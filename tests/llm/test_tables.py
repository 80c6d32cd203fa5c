"""Sharding, mixing, vectors and secrets on small made-up tables."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hackney.llm import embedding_dedup, linking, mixing, secret_scan, sharding
from hackney.llm.secret_candidates import find_candidates


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 97, 1000])
def test_permutation(spark, size):
    rows = spark.range(size).select(sharding.permuted(spark, F.col("id"), size, 5)).collect()
    assert sorted(r[0] for r in rows) == list(range(size))


@pytest.mark.parametrize("window", [None, 7])
def test_shards(spark, window):
    docs = spark.range(100).selectExpr("id % 90 as doc_id", "id as shard", "'x' as text")
    numbered = sharding.number_rows(docs, ["doc_id", "shard"])
    rows = sharding.assign_shards(numbered, 100, shards=6, window=window).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(6)}
    assert sorted(map(len, slots.values())) == [16, 16, 17, 17, 17, 17]
    assert all(v == list(range(len(v))) for v in slots.values())


def test_every_source_stays_within_a_block_of_its_share():
    for weights in ({"a": 1, "b": 1, "c": 1}, {"a": .5, **{f"s{i}": .025 for i in range(20)}},
                    {f"s{i}": 2.0 ** -i for i in range(30)}):
        parts = mixing.whole_parts(weights)
        slots, period = mixing.turns(parts), sum(parts.values())
        assert sorted(sum(slots.values(), [])) == list(range(period))
        for source, own in slots.items():
            read = np.isin(np.arange(period), own).cumsum()
            assert np.abs(read - np.arange(1, period + 1) * parts[source] / period).max() < 1


def test_mix_keeps_every_document(spark):
    rows = [(i, None if i % 11 == 0 else "x" * (i % 50), None if i % 7 == 0 else f"s{i % 3}", 1)
            for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mixed int")
    mixed = mixing.mix(docs, {"s0": 3, "s1": 1}, block_bytes=100)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(
        map(str, docs.collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_shuffles_texts_twice_and_without_python(spark, capsys):
    docs = spark.range(10).selectExpr(
        "id as doc_id", "repeat('x', id) as text", "if(id > 5, 'a', NULL) as source")
    joins = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(joins)
    spark.conf.set(joins, -1)  # as for sums too large to be sent to every task
    try:
        mixing.mix(docs).explain("formatted")
    finally:
        spark.conf.set(joins, before)
    plan = capsys.readouterr().out
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\btext#", plan)
    assert len(moved) == 2 and "ExistingRDD" not in plan


def test_shards_keep_the_shares_of_sources(spark, scratch_dir):
    # Made-up documents of 8 KiB, so that a block of the mix holds 8 of them.
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 8191).alias("text"),
        F.when(F.col("id") % 6 == 0, "a").when(F.col("id") % 6 < 3, "b").otherwise("c").alias("source"))
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{scratch_dir}/mixed")
    stored = spark.read.parquet(f"{scratch_dir}/mixed")
    rows = corpus_pipeline.deal_shards(spark, stored, "").orderBy("slot", "shard").collect()
    sizes = {s: sum(r.source == s for r in rows) ** mixing.TEMPER for s in "abc"}
    for source, size in sizes.items():
        read = np.cumsum([r.source == source for r in rows])[:2000]  # until a source runs out
        share = np.arange(1, 2001) * size / sum(sizes.values())
        # A block of the mix, one slot of the shards, and weights in whole parts of a period.
        assert np.abs(read - share).max() <= 8 + 24 + 2


def test_shards_shuffle_each_source_over_all_its_places(spark, scratch_dir):
    docs = spark.range(2000).selectExpr(
        "id as doc_id", "'x' as text", "if(id % 3 = 0, NULL, if(id % 7 < 5, 'a', 'b')) as source")
    docs.coalesce(1).write.parquet(f"{scratch_dir}/mixed")
    stored = spark.read.parquet(f"{scratch_dir}/mixed")
    before = stored.orderBy("doc_id").collect()
    after = corpus_pipeline.deal_shards(spark, stored, "").orderBy("slot", "shard").collect()
    assert [r.source for r in after] == [r.source for r in before]
    assert sorted(r.doc_id for r in after) == list(range(2000))
    for source in (None, "a", "b"):
        moved = [abs(i - r.doc_id) for i, r in enumerate(after) if r.source == source]
        assert np.mean(moved) > 2000 / 5  # a third of the table in a full shuffle


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    vectors = np.concatenate([centres, *[centres[:20] + 0.05 * rng.normal(size=(20, 32))] * 2,
                              centres[:1] + 0.02 * rng.normal(size=(150, 32))])
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0], []]
    rows = [*enumerate(vectors.tolist()), *((1000 + i, v) for i, v in enumerate(odd))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.9 * near.sum() <= found <= near.sum()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("low, high", [(0.9, 0.92), (0.92, 0.95), (0.95, 1)])
@pytest.mark.parametrize("size", [32, 64])
def test_pairs_near_the_threshold_are_found(spark, size, low, high):
    # Made-up vectors, each with one partner at a cosine within the band.
    rng = np.random.default_rng(4)
    one, across = rng.normal(size=(2, 1500, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    across -= (across * one).sum(axis=1, keepdims=True) * one
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    cosine = rng.uniform(low + 1e-6, high, (1500, 1))
    rows = np.concatenate([one, cosine * one + np.sqrt(1 - cosine ** 2) * across]).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = embedding_dedup.near_vectors(table).where("vec_id >= 1500 and n_links > 0").count()
    assert found >= 0.9 * 1500


def test_blocks_compare_each_pair_once(spark):
    rows = spark.range(50).select("id", F.lit(1).alias("bucket"))
    dealt = linking.deal_buckets(rows, block_rows=10).toPandas()
    seen = set()
    for _, group in dealt.groupby("pairing"):
        found = [(a.id, b.id) for a in group.itertuples() for b in group.itertuples()
                 if a.id < b.id and (not a.across or a.block != b.block)]
        assert not seen & set(found)
        seen |= set(found)
    assert len(seen) == 50 * 49 // 2


def test_blocks_do_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(5000).select("id", F.lit(1).alias("bucket"))
    dealt = [{(r.id, r.block) for r in linking.deal_buckets(given, block_rows=100).collect()}
             for given in (rows.coalesce(1), rows.orderBy(F.desc("id")))]
    assert dealt[0] == dealt[1] and len(dealt[0]) == 5000


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select("id", (F.col("id") - 1).alias("linked"))
    rows = linking.connected_components(links).collect()
    assert {r.component_id for r in rows} == {0} and len(rows) == 199


def test_secrets_on_held_out_findings(spark):
    rng = np.random.default_rng(2)

    def value():  # made-up credentials and checksums
        return "".join(rng.choice(list("0123456789abcdef"), 40))

    texts = [f'some words here token = "{value()}" and the rest' if i % 2 else
             f"some words here commit {value()} and the rest" for i in range(400)]
    docs = spark.createDataFrame([*((i, t, "src") for i, t in enumerate(texts)), (400, None, None)],
                                 "doc_id long, text string, source string")
    found = docs.select("doc_id", F.explode(find_candidates(F.col("text"))).alias("f"))
    findings = found.where("doc_id < 200").select(
        "f.*", F.lit("src").alias("path"), (F.col("doc_id") % 2 == 1).alias("secret"))
    judged = secret_scan.scan_secrets(docs.where("doc_id >= 200"), findings).collect()
    assert len(judged) == 200 and sum(r.secret == (r.doc_id % 2 == 1) for r in judged) >= 195


def test_short_and_odd_secrets_are_candidates(spark):
    # Made-up credentials.
    texts = ['password = "Tr0ub4dor&3"', 'é key="AKIA1234567"', "pin: 12é4, then", "no secret here",
             "say 'ab!' or 0123456789abcdef0123456789== now", None, "", "a_long_name_of_a_setting=x;y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("text", find_candidates(F.col("text")).alias("f")).collect()
    assert [[c.value for c in r.f] for r in rows] == [
        ["Tr0ub4dor&3"], ["AKIA1234567"], ["12é4,"], [], ["ab!", "0123456789abcdef0123456789=="],
        [], [], ["x;y"]]
    for row in rows:
        text = (row.text or "").encode()
        for c in row.f:
            assert text[c.start:].startswith(c.value.encode()) and text[:c.start].endswith(
                c.before.encode())


def test_findings_with_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, 'token = "abc"', "s"), (2, None, None)],
                                 "doc_id long, text string, source string")
    finding = ("value string, before string, after string, path string, secret boolean")
    for labels, secret in (([True, True, None], True), ([False], False), ([None], False), ([], False)):
        findings = spark.createDataFrame([("x", "", None, None, label) for label in labels], finding)
        (row,) = secret_scan.scan_secrets(docs, findings).collect()
        assert (row.chance, row.secret) == (float(secret), secret) and row.start == 9
    assert secret_scan.scan_secrets(docs.limit(0), findings).count() == 0


@pytest.mark.parametrize("width", [12, 29])
def test_near_vectors_meet_in_tables_of_every_size(width):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    coder = embedding_dedup.learn_coder(vectors[:2000], 0.9, width)
    one = vectors[2000:]
    across = rng.normal(size=one.shape)
    across -= np.einsum("ij,ij->i", one, across)[:, None] * one
    other = 0.9 * one + np.sqrt(1 - 0.81) * across / np.linalg.norm(across, axis=1, keepdims=True)
    differ = coder.codes(one) ^ coder.codes(other)
    masks = np.array(embedding_dedup.substring_masks(coder.bits, coder.width), np.uint64)
    meet = ((differ[:, :, None] & masks) == 0).any(axis=(1, 2))
    assert meet.mean() > 0.92
    assert (np.bitwise_count(differ).sum(axis=1) <= coder.most_apart).all()


def test_repeated_vector_ids_count_once(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0]), (3, [0.5, -1.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, embedding_dedup.near_vectors(vectors).where("vec_id is not null").collect()))
    assert got == [(1, 1, 1, True)] * 2 + [(2, 1, 1, False)] + [(3, 0, 3, True)] * 2
