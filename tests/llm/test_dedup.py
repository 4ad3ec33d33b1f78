"""Exact and near duplicates against brute-force versions."""

import random
import re

import duckdb
import numpy as np
import pytest

from ledgerline.llm import exact_dedup, near_dedup
from ledgerline.llm.words import SEGMENT, WordHasher, shingle_set, spans
from ledgerline.session import run_dir

SCHEMA = "doc_id long, text string, lang string, hub string"


def made_up_texts() -> list[tuple]:
    """Texts made up for the tests: edited copies, short, empty and long ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t ", "one", "One", "two words", "w1  w2\nw3", "w1 w2 w3", "W1 W2 W3"]
    for size in (8, 14, 30, 90, 300):
        for _ in range(4):
            base = [rng.choice(words) for _ in range(size)]
            for edits in range(9):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append(" ".join(copy))
    texts += ["x" * (SEGMENT + 5), "x" * (SEGMENT + 5), "long text here " * 40_000]
    return [(i * 3, t, None, "clash") for i, t in enumerate(texts)]


def brute_force(rows, size, percent):
    """doc_id to (set size, smallest doc_id reachable), comparing every pair."""
    sets = {}
    for doc, text, *_ in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall("[^\x20\x09-\x0d]+", low)
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    low = {d: d for d in sets}

    def top(d):
        while low[d] != d:
            d = low[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                low[y] = x
    return {d: (len(s), top(d)) for d, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_similar_documents_match_brute_force(spark, size, percent, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    rule = near_dedup.Similarity(words=size, percent=percent)
    expected = brute_force(rows, size, percent)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.similar_documents(docs, rule).collect()}
    assert found == expected
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 150)  # groups larger than a block
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.similar_documents(docs, rule).collect()}
    assert found == expected


def test_similar_documents_on_tables(spark, sf001):
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{sf001}/documents.parquet'").fetchall()
    found = near_dedup.similar_document_groups(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 4, 85)


def test_signatures_are_shared_by_linked_sets():
    rng = np.random.default_rng(3)
    rule = near_dedup.Similarity(words=4, percent=85)
    for _ in range(3000):
        size = int(rng.integers(1, 120))
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        b = np.unique(np.concatenate([a[rng.random(a.size) > 0.07], rng.integers(0, 1 << 63, int(rng.integers(0, 1 + size // 12))).astype(np.uint64)]))
        if b.size and not np.array_equal(a, b) and 100 * np.intersect1d(a, b).size >= 85 * np.union1d(a, b).size:
            assert np.intersect1d(near_dedup.signatures(a, rule), near_dedup.signatures(b, rule)).size


def test_near_copies_leave_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text, None, "a"), (2, text + " end", None, "b"), (2, text + " end", None, "b"),
                                  (3, "other", None, "c"), (None, text, None, "d")], SCHEMA)
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.hub) for r in kept.collect()) == [(1, "a"), (3, "c")]
    # A text of its own stays beside a near copy under the same id, or without one.
    docs = spark.createDataFrame([(1, text, None, "a"), (2, text + " end", None, "b"), (2, "other", None, "c"), (None, "more", None, "d")], SCHEMA)
    assert sorted(r.hub for r in near_dedup.drop_near_copies(docs).collect()) == ["a", "c", "d"]
    assert near_dedup.drop_near_copies(docs.limit(0)).count() == 0


def test_word_hashes():
    fold = WordHasher()
    assert list(fold("The  cat\tthe")) == [*fold("the"), *fold("CAT"), *fold("the")]
    assert fold(None).size == fold(" \n").size == 0
    assert WordHasher(marks="own")("a!! b").size == 3 and WordHasher(marks="space")("a!!b").size == 2
    text = "word " * (SEGMENT // 3)
    assert np.unique(fold(text)).size == 1 and fold(text).size == SEGMENT // 3
    assert shingle_set(fold("a b"), 4).size == 1
    whole, start = fold("straw strap", prefixes=(4,))
    assert whole[0] != whole[1] and start[0] == start[1]


def test_exact_duplicates_match_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS FROM '{sf001}/documents.parquet'")
    expected = sorted(con.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.exact_duplicates(spark, sf001).collect())) == expected


def test_digest_index_remembers_earlier_batches(spark):
    path = run_dir(spark, "test-index")
    first = spark.createDataFrame([(5, "a b"), (7, "a \n b"), (8, None), (None, "c")], "doc_id long, text string")
    index = exact_dedup.DigestIndex(spark, path, buckets=4)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in index.add(first).collect()}
    assert got == {(5, 5, 2, True), (7, 5, 2, False), (8, 8, 1, True), (None, None, 1, True)}
    again = exact_dedup.DigestIndex(spark, path, buckets=4)
    second = spark.createDataFrame([(1, "a b"), (2, ""), (3, "new")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.kept) for r in again.add(second).collect()}
    assert got == {(1, 5, False), (2, 8, False), (3, 3, True)}
    assert again.known().count() == 4
    assert exact_dedup.drop_copies(second.limit(0), again).count() == 0


def test_rows_with_a_repeated_id_keep_their_own_texts(spark):
    # Rows made up for the test; "digest" and "kept" clash with names used inside.
    docs = spark.createDataFrame(
        [(1, "a b", "x", 1), (2, "a  b", "x", 2), (2, "only here", "x", 3), (None, "a b", "x", 4), (None, "also only here", "x", 5),
         (3, "sent twice", "x", 6), (3, "sent twice", "x", 6), (4, None, "x", 7), (5, "", "x", 8)],
        "doc_id long, text string, digest string, kept int")
    kept = exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, run_dir(spark, "test-index"), buckets=4))
    assert kept.columns == docs.columns
    assert sorted(r.kept for r in kept.collect()) == [1, 3, 5, 6, 7]


def test_sketches_never_part_similar_sets():
    rng = np.random.default_rng(9)
    parted = 0
    for _ in range(2000):
        a = np.unique(rng.integers(0, 1 << 63, int(rng.integers(1, 700))).astype(np.uint64))
        kept = a[rng.random(a.size) < rng.uniform(0.7, 1)]
        b = np.unique(np.concatenate([kept, rng.integers(0, 1 << 63, int(rng.integers(0, 1 + a.size // 5))).astype(np.uint64)]))
        if not b.size:
            continue
        known = [(s.size, 8 * len(k), int.from_bytes(k, "little")) for s in (a, b) for k in [near_dedup.parity_sketch(s)]]
        shared = np.intersect1d(a, b).size
        linked = 100 * shared >= 80 * (a.size + b.size - shared)
        possible = near_dedup.sketches_allow(*known, 80)
        assert possible or not linked
        parted += not possible
    assert parted > 200


def test_texts_that_share_a_template_are_not_compared_pair_by_pair(monkeypatch):
    rng = np.random.default_rng(4)
    template = rng.integers(0, 1 << 63, 100).astype(np.uint64)
    sets = [np.unique(np.concatenate([template, rng.integers(0, 1 << 63, 60).astype(np.uint64)])) for _ in range(500)]
    sets[40] = np.concatenate([sets[7][:-3], sets[40][:1]])
    looked_at = []
    monkeypatch.setattr(near_dedup, "spans", lambda a, b: looked_at.append(int((b - a).sum())) or spans(a, b))
    label = near_dedup.link_within(sets, 80)
    assert label[40] == 7 and len(set(label.tolist())) == 499
    assert sum(looked_at) < 3 * sum(s.size for s in sets)


def test_the_index_has_buckets_for_its_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 10)
    monkeypatch.setattr(exact_dedup, "LEAST_BUCKETS", 2)
    path = run_dir(spark, "sized-index")
    docs = spark.range(45).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    assert exact_dedup.DigestIndex(spark, path).add(docs).where("kept").count() == 45
    again = exact_dedup.DigestIndex(spark, path)
    assert again.buckets == 5 and again.add(docs.selectExpr("doc_id + 100 AS doc_id", "text")).where("kept").count() == 0
