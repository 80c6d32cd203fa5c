"""Corpus operations against plain Python on small made-up rows, odd ones included."""

import collections
import math
import pickle
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hackney.llm import (decontamination, language_model, quality_grades, simhash_dedup,
                         token_counts, token_files, tokenizing)

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
LONG = " ".join(f"word{i % 977}" for i in range(30_000))

# Made-up texts: NULL, empty, blank, repeated, very long, and unusual characters.
TEXTS = [None, "", "  \n\t ", "One", "one two three", "Don't stop, it's 42!!  Now",
         "<|endoftext|> in a text", "Éé ßẞ İstanbul ΑΣ", "日本語 テスト １２", "a\x1cb\x85c\xa0d é",
         "the quick brown fox jumps over the lazy dog again and again",
         "the quick brown fox jumps over the lazy dog again and again", LONG, LONG + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, graded string, ids long")


@pytest.mark.parametrize("end_id", [None, 1])
def test_tokens_are_those_of_the_library(docs, end_id):
    name = "byte_bpe_50k.json" if end_id is None else "word_bpe_49k.json"
    path = tokenizing.tokenizer_file(name)
    library = Tokenizer.from_file(path)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    if end_id is None:
        got = token_counts.count_tokens(docs, path).orderBy("doc_id").collect()
        assert [r.n_tokens for r in got] == [len(ids) for ids in want]
    else:
        got = token_files.encode_texts(docs, path, end_id=end_id).orderBy("doc_id").collect()
        assert [r.ids for r in got] == [[*ids, end_id] for ids in want]


def test_latin_texts_are_split_as_by_the_library(spark):
    path = tokenizing.tokenizer_file("word_bpe_49k.json")
    rng, library = np.random.default_rng(6), Tokenizer.from_file(path)
    letters = list("ab'''strvelmdSTRVELMD12 !.\t\0éÉ½\xa0€")
    usual = [chr(i) for i in [*range(0x300), *range(0x2010, 0x2060), *range(0x20A0, 0x20C0)]]
    texts = ["", *usual, *(f"a{c}'ll{c}1" for c in usual), *(
        "".join(rng.choice(letters, rng.integers(1, 12))) for _ in range(5000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = token_files.encode_texts(docs, path).orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        assert row.ids == [*library.encode(text, add_special_tokens=False).ids, 1], repr(text)


def test_words_are_encoded_once(monkeypatch):
    path = tokenizing.tokenizer_file("word_bpe_49k.json")
    encoder = pickle.loads(pickle.dumps(tokenizing.WordEncoder(path)))
    asked, encode_word = [], encoder.words.function
    encoder.words.function = lambda word: asked.append(word) or encode_word(word)
    texts = pa.array(["one two", None, "two  one\nthree"])
    library = Tokenizer.from_file(path)
    want = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts.to_pylist()]
    assert encoder.encode(texts, 1).to_pylist() == want
    assert asked == [b"one", b"two", b"three"]
    monkeypatch.setattr(tokenizing, "CACHE_SIZE", 1)  # so that words are forgotten
    encoder.encode(pa.array(["four one"]), 1)
    assert len(encoder.words) == 1 and encoder.encode(texts, 1).to_pylist() == want


def test_token_files_read_back(spark, docs, scratch_dir):
    path = tokenizing.tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch_dir}/ids", path)
    rows = token_files.token_index(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect()
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert len(rows) == len(TEXTS)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_benchmark_windows_are_found_and_cut(spark, docs):
    items = [(1, TEXTS[10]), (2, "ONE, two; three"), (3, None), (4, ""), (None, "One"),
             (10, "word5 word6 word7 word8 word9 word10 word11 word12 word13 word14 word15")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark, found="f").collect()
    split = decontamination.find_benchmark_passages(
        docs, benchmark, found="f", max_windows=2).orderBy("doc_id").collect()
    assert [r.f for r in split] == [r.f for r in sorted(found, key=lambda r: r.doc_id)]
    for row in found:
        words, hit, of = _words(row.text), set(), set()
        for item, text in items:
            own = _words(text) if item else []
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ()
            for i in range(len(words)):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    of.add(str(item))
        assert (row.f.n_words, row.f.hit_words, row.f["items"]) == (
            len(words), sorted(hit), sorted(of))
    clean = decontamination.remove_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert set(range(len(TEXTS))) - set(kept) == {4, 10, 11}
    assert kept[5] == TEXTS[5] and len(kept[12]) < len(LONG)


def test_texts_are_scanned_once_for_a_benchmark(spark, docs, capsys):
    benchmark = spark.createDataFrame([(1, "ONE, two; three")], "item_id long, text string")
    decontamination.remove_benchmark_passages(docs, benchmark).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_neighbouring_hits_go_with_what_lies_between(spark):
    benchmark = spark.createDataFrame([(1, "b C"), (2, "é9"), (3, "x")], "item_id long, text string")
    texts = ["a, B - c; d e f", "(É9) é9: x, y z 中文 w 😀!", "X y z", "y z x", "y z x.\n", "y -- z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = decontamination.remove_benchmark_passages(docs, benchmark).orderBy("doc_id").collect()
    assert [r.text for r in clean] == [
        "a, ; d e f", "(É9) , y z 中文 w 😀!", " y z", "y z ", "y z .\n", "y -- z"]


def test_fingerprints_and_groups(docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = [fingerprint(t) for t in TEXTS]
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j in range(len(TEXTS))
                     if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(TEXTS))]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(TEXTS))] == prints
    assert [got[i].component_id for i in range(len(TEXTS))] == group
    kept = simhash_dedup.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_one_of_each_group_stays_without_ids_too(spark):
    # Made-up rows: distinct texts without ids, repeated rows and repeated ids.
    rows = [(None, "alpha beta gamma"), (None, "one two three"), (None, "one two three"),
            (7, "red green blue"), (7, "red green blue"), (None, "red green blue"),
            (7, "north south east"), (3, "north south east"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text or "") for r in simhash_dedup.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([
        (None, "alpha beta gamma"), (None, "one two three"), (7, "red green blue"),
        (3, "north south east"), (None, "")], key=str)


def test_fingerprints_without_ids_link_others(spark):
    # The middle fingerprint has no id and is within 4 bits of both others.
    prints = spark.createDataFrame([(0b1111, 5), (0, None), (0b11110000, 9)],
                                   "fingerprint long, id long")
    groups = simhash_dedup._groups(prints, F.col("id"), 4).collect()
    assert [r["first"] for r in groups] == [5, 5, 5]


def test_scores(docs):
    model, counts = language_model.train(docs)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + ["\n"] for t in TEXTS]
    times = collections.Counter(t for text in tokens for t in text)
    total = sum(times.values())
    rows = sorted(language_model.score(docs, model, counts).collect())
    for row, text in zip(rows, tokens, strict=True):
        base = sum(math.log10((times[t] + 1) / (total + len(times) + 1)) for t in text)
        assert (row.n_tokens, row.n_known) == (len(text), len(text))
        assert row.base_score == pytest.approx(base) and row.score <= 0


@pytest.mark.parametrize("parts", [1 << 21, 8])
def test_chances_after_a_word_add_up_to_one(spark, parts):
    """Also where few words are frequent."""
    # Made-up sentences over a few words.
    texts = [(i, " ".join("abcde"[(i * k + k // 3) % 5] for k in range(40))) for i in range(60)]
    model, counts = language_model.train(spark.createDataFrame(texts, "doc_id long, text string"),
                                         word_parts=parts, pair_parts=parts)
    found = {r.key: r["all"] for r in counts.where("key >= 0").collect()}
    tokens, _ = language_model._tokens(pa.array([t for _, t in texts]))
    words, times = np.unique(tokens, return_counts=True)
    lower, unseen = model.chances(times), model.chances(np.array([0]))[0]
    assert lower.sum() + unseen == pytest.approx(1) and len(words) == 6
    for before, seen in zip(words, times):
        share = model.pair_share[np.frexp(float(seen))[1]]
        keys = model.pair_keys(np.full(len(words), before), words)
        pair = np.array([found.get(key, 0) for key in keys.tolist()])
        chances = share * pair / seen + (1 - share) * lower
        assert chances.sum() + (1 - share) * unseen == pytest.approx(1) and pair.sum() == seen


def test_pairs_seen_together_score_higher(spark):
    # Made-up texts in which each word has one successor.
    rows = [(i, " ".join(f"w{(i + k) % 50}" for k in range(30))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    new = spark.createDataFrame([(0, "w7 w8 w9 w10 w11"), (1, "w7 w9 w11 w8 w10")],
                                "doc_id long, text string")
    by_parts = []
    for parts, word_parts in ((1 << 21, 1 << 22), (100, 1 << 22), (8, 1 << 22), (8, 8)):
        model, counts = language_model.train(docs, pair_parts=parts, word_parts=word_parts)
        ordered, mixed = sorted(language_model.score(new, model, counts).collect())
        assert ordered.base_score == pytest.approx(mixed.base_score)
        assert ordered.score > mixed.score + 3
        by_parts.append(ordered.score)
    # Frequent or not, a pair counts the same, and so do its words.
    assert by_parts == pytest.approx([by_parts[0]] * 4, abs=1e-5)


def test_grades_on_held_out_documents(spark):
    rng = np.random.default_rng(3)
    common = [f"w{i}" for i in range(300)]

    def text(grade):  # made-up: one telling word for bad documents, symbols for poor ones
        words = list(rng.choice(common, 60))
        return " ".join([*words, "awful"]) if grade == 0 else ("!! " if grade == 1 else " ").join(words)

    grades = [int(g) for g in rng.choice(3, 900, p=[0.2, 0.2, 0.6])]
    docs = spark.createDataFrame([(i, text(g)) for i, g in enumerate(grades)],
                                 "doc_id long, text string")
    learned = spark.createDataFrame(list(enumerate(grades[:600])) + [(None, 1), (5000, None)],
                                    "doc_id long, grade int")
    model = quality_grades.fit_grades(docs, learned)
    rest = quality_grades.select_good(docs.where("doc_id >= 600"), model)
    kept = {r.doc_id for r in rest.collect()}
    right = sum((i in kept) == (grades[i] == 2) for i in range(600, 900))
    assert right >= 0.95 * 300 and rest.columns == docs.columns


def test_empty_tables(spark, docs, scratch_dir):
    none, path = docs.limit(0), tokenizing.tokenizer_file("byte_bpe_50k.json")
    grades = spark.createDataFrame([], "doc_id long, grade int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model, counts = language_model.train(none)
    for result in (token_counts.count_tokens(none, path), simhash_dedup.near_duplicates(none),
                   decontamination.remove_benchmark_passages(none, benchmark),
                   language_model.score(none, model, counts),
                   quality_grades.select_good(none, quality_grades.fit_grades(none, grades))):
        assert result.count() == 0
    untaught = quality_grades.fit_grades(docs, grades)
    assert quality_grades.grade_documents(docs, untaught).count() == len(TEXTS)


@pytest.mark.parametrize("parts", [1 << 21, 40])
def test_scores_equal_a_plain_mixture(spark, parts):
    """Each word's chance is the mixture of its pair's, its own and the uniform one."""
    # Made-up texts over words of very different frequency.
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{x}" for x in rng.zipf(1.5, 30) % 200)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model, counts = language_model.train(docs, word_parts=parts, pair_parts=parts)
    texts = [[*text.split(), "\n"] for _, text in rows]
    words = collections.Counter(t for text in texts for t in text)
    pairs = collections.Counter(p for text in texts for p in zip(["\n", *text], text))
    new = [(0, "w1 w2 w3 w1 w1 never w2"), (1, None), (2, rows[5][1])]
    got = sorted(language_model.score(spark.createDataFrame(new, "doc_id long, text string"),
                                      model, counts).collect())
    for row, (_, text) in zip(got, new, strict=True):
        text, total = [*(text or "").split(), "\n"], 0
        for before, word in zip(["\n", *text], text):
            own = (model.word_share * words[word] / sum(words.values())
                   + (1 - model.word_share) / (len(words) + 1))
            share = model.pair_share[words[before].bit_length()]
            total += math.log10(share * pairs[before, word] / max(1, words[before]) + (1 - share) * own)
        assert row.score == pytest.approx(total, abs=1e-6)


def test_words_travel_in_blocks(spark, docs, monkeypatch):
    """Scoring needs no row for each word, and the number of parts changes no score."""
    model, counts = language_model.train(docs, word_parts=40, pair_parts=40)
    want = sorted(language_model.score(docs, model, counts).collect())
    monkeypatch.setattr(language_model, "PART_TOKENS", 5000)
    model, counts = language_model.train(docs, word_parts=40, pair_parts=40)
    scores = language_model.score(docs, model, counts)
    assert "Generate" not in scores._jdf.queryExecution().toString()
    for row, same in zip(sorted(scores.collect()), want, strict=True):
        assert row == pytest.approx(same)
