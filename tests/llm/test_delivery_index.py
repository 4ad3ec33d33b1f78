"""Deliveries compared with an index of earlier ones, against every pair of texts."""

import datetime
import random
import re

import duckdb

from ledgerline.llm.delivery_index import DeliveryIndex, document_near_copies_against_index
from ledgerline.llm.near_dedup import Similarity
from ledgerline.session import run_dir

DAY = [datetime.date(2024, 5, d) for d in range(1, 5)]
SCHEMA = "doc_id long, delivered_on date, text string, content string, shingles int"


def shingles(text):
    w = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def check(found, rows, day):
    """Every document with a match is found, with a true match and its similarity."""
    texts = [(doc, on, shingles(text)) for doc, on, text, *_ in rows]
    like = {}
    for doc, on, own in texts:
        if on == day:
            for other, earlier, known in texts:
                if earlier < day and own and known and 5 * len(own & known) >= 4 * len(own | known):
                    like.setdefault(doc, {})[other] = len(own & known) / len(own | known)
    assert {r.doc_id for r in found} == like.keys() and len(found) == len(like)
    assert all(like[r.doc_id][r.match_id] == r.similarity for r in found)
    return like


def test_every_delivery_finds_its_earlier_copies(spark):
    # Texts made up for the test: edited copies of a few, forms with one opening, short and empty ones.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    bases = [[rng.choice(words) for _ in range(size)] for size in (6, 12, 40, 40, 150, 400)]
    form = [f"form{i}" for i in range(60)]
    rows = [(1, DAY[0], None), (2, DAY[1], ""), (3, DAY[1], "Two words"), (4, DAY[2], "two\n WORDS"), (5, DAY[2], "ÉTÉ à paris"), (6, DAY[3], "été À Paris")]
    for i in range(10, 250):
        copy = list(rng.choice(bases))
        for _ in range(rng.randrange(0, 1 + len(copy) // 10)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        if i % 3 == 0:
            copy = form + [rng.choice(words) for _ in range(40)]
        rows.append((i, rng.choice(DAY), " ".join(copy)))
    rows = [(*r, "clash", 0) for r in rows]
    index = DeliveryIndex(spark, run_dir(spark, "test-deliveries"))
    matched = 0
    for day in DAY:
        batch = spark.createDataFrame([r for r in rows if r[1] == day], SCHEMA)
        matched += len(check(index.compare(batch).collect(), rows, day))
    assert matched > 40
    kept = spark.table(index.sets).count()
    again = DeliveryIndex(spark, index.path)
    check(again.compare(batch).collect(), rows, day)  # repeated: no new entries, no match with itself
    assert spark.table(index.sets).count() == kept == len({frozenset(shingles(r[2])) for r in rows} - {frozenset()})


def test_deliveries_without_rows(spark):
    index = DeliveryIndex(spark, run_dir(spark, "test-deliveries"), Similarity())
    empty = spark.createDataFrame([], SCHEMA)
    assert index.compare(empty).count() == 0
    one = spark.createDataFrame([(7, DAY[0], "some text", "", 0), (None, DAY[0], "some text", "", 0), (8, None, "some text", "", 0)], SCHEMA)
    assert index.compare(one).count() == 0 and index.compare(empty).count() == 0
    later = spark.createDataFrame([(9, DAY[1], "Some text", "", 0), (9, DAY[1], "Some text", "", 0)], SCHEMA)
    assert list(map(tuple, index.compare(later).collect())) == [(9, 7, 1.0)]


def test_latest_delivery_on_tables(spark, sf001):
    rows = duckdb.sql(f"SELECT doc_id, delivered_on, text FROM '{sf001}/delivered_documents.parquet'").fetchall()
    found = document_near_copies_against_index(spark, sf001).collect()
    assert check(found, rows, max(r[1] for r in rows))
