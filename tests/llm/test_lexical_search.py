"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from ledgerline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, QUERIES = "doc_id long, text string, score string", "item_id long, text string, rank string"


def terms_of(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def score_all(docs, queries, size=20):
    vectors = [(doc, terms_of(text)) for doc, text in docs]
    documents = sum(1 for _, v in vectors if v)
    total = sum(v.total() for _, v in vectors)
    holding = Counter(t for _, v in vectors for t in v)
    found = []
    for item, text in set(queries):
        scores = []
        for doc, v in vectors:
            spread = 75 + 25 * v.total() * documents // max(total, 1)
            score = sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10**9 * v[t] // (1000 * v[t] + 12 * spread)) for t, n in terms_of(text).items() if t in v)
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:size], 1)]
    return sorted(found)


def search(spark, docs, queries, size=20):
    found = lexical_search.search(spark.createDataFrame([(*d, "clash") for d in docs], DOCS).repartition(3),
                                  spark.createDataFrame([(*q, "clash") for q in queries], QUERIES), size)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("postings,terms", [(600_000, 200_000), (300, 40)])
def test_search_matches_scoring_every_document(spark, monkeypatch, postings, terms):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", terms)
    monkeypatch.setattr(lexical_search, "BLOCK_SIZE", 4)
    rng = random.Random(7)
    words = [f"Wörd{i}" for i in range(150)]

    def text(size):
        return ", ".join(words[min(int(rng.expovariate(0.04)), 149)] for _ in range(size))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)]  # equal scores: many copies of one text
    queries = [(i, text(rng.randrange(1, 25))) for i in range(30)] + [(40, docs[5][1])] + [(50 + i, words[i]) for i in range(9)]
    assert search(spark, docs, queries, 7) == score_all(docs, queries, 7)


def test_search_on_tables(spark, sf0001):
    docs, queries = (duckdb.sql(f"SELECT {key}, text FROM '{sf0001}/{name}.parquet'").fetchall()
                     for key, name in (("doc_id", "documents"), ("item_id", "benchmark")))
    found = lexical_search.benchmark_neighbours(spark, sf0001).collect()
    assert sorted(tuple(r) for r in found) == score_all(docs, queries)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "\x7f -- \x01"), (4, "A b"), (4, "A b"), (5, "a\x00B_c ÄÖ"), (6, "rare " * 200_000)]
    queries = [(1, "a A ä Ä ÄÖ"), (1, "rare"), (2, None), (3, ""), (4, "unknown"), (None, "c"), (None, "c")]
    found = search(spark, docs + [(None, "a rare c")], [q for q in queries if q[0] is not None])
    assert found == score_all(docs, queries[:5])
    assert [r[1:3] for r in search(spark, docs, queries[-2:])] == [(1, 5)]
    assert search(spark, [], queries[:2]) == [] and search(spark, docs, []) == []
