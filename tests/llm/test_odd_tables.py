"""Long texts, clashing columns, missing and repeated ids. All texts are made up for the tests."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobledger.llm.mixing import mixed_documents
from jobledger.llm.packed import HASHED_AT_ONCE, pieces, words
from jobledger.llm.privacy import PATTERNS, _valid, find_personal_data, personal_spans, sanitise
from jobledger.llm.simhash import keep_one_of_each

WORDS = "amber basil cedar delta ember fjord grove heron islet jolly kiosk lemon maple nylon ocean pearl".split()
PARTS = ["a", "1", "12", "4111 1111 1111 1111", "@", "@", "b.c", "ex.com", ".", " ", "-", "_", "%", "+", "+44 20 7946 0958", "(0)",
         "1.2.3.4", "256.1.1.1", ".5", "é", "\n", "x@y.zz", "_q@"]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_spans_are_those_of_the_plain_patterns():
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randrange(14)))
        assert personal_spans(text) == [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in p.finditer(text) if _valid(k, m[0])]


def test_long_runs_take_linear_time():
    start = time.time()
    assert personal_spans("a" * 5_000_000 + "@mail.example") == [("email", 0, 5_000_013)]
    assert personal_spans("1" * 5_000_000 + " ") == [] == personal_spans("+1(" * 500_000)
    assert time.time() - start < 20


def test_hashes_do_not_depend_on_what_is_hashed_together():
    texts = [prose(1, 90_000).encode(), b"x" * (HASHED_AT_ONCE + 5), b"pearl"]
    hashes = words(texts).hashes()
    assert len(hashes) == 90_002 and len(set(hashes.tolist())) == len(WORDS) + 1
    assert hashes[-1] == words([b"pearl"]).hashes()[0] and hashes[-2] == words(texts[1:2]).hashes()[0]


def test_pieces_cover_all_texts(spark):
    import pyarrow as pa
    texts = ["a" * n for n in (0, 5, 30, 4, 4, 4, 0)] + [None, "é" * 6]
    cut = list(pieces([pa.RecordBatch.from_pydict({"text": texts, "n": range(9)})], 10))
    assert [t for _, own in cut for t in own] == [(t or "").encode() for t in texts]
    assert [n for b, _ in cut for n in b.column("n").to_pylist()] == list(range(9))
    assert all(sum(map(len, own)) <= 10 or sum(map(bool, own)) == 1 for _, own in cut)


@pytest.fixture(scope="module")
def clashing(spark):
    """Documents of three sources, some without an id or with a repeated one, whose
    other columns have the names that stages might use themselves."""
    rows = [(i % 50 if i % 3 else None, prose(i, 30 + i % 7) + (" jo@mail.example" if i % 10 == 0 else ""), f"s{i % 3}", "a", "b", 1, 2, "c")
            for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, _id string, _KEY string, _rows int, _copies int, _spans string")


def test_stages_take_any_columns(clashing):
    clean = sanitise(clashing)
    assert clean.columns == clashing.columns and clean.count() == 300
    assert clean.filter("text like '%[email]%'").count() == 30 and clean.filter("text like '%@%'").count() == 0
    kept = keep_one_of_each(clashing.unionAll(clashing))
    assert kept.columns == clashing.columns and kept.count() == kept.select("text").distinct().count() > 0


def test_mix_meets_targets_without_ids(clashing):
    weights = {r.source: r.n for r in mixed_documents(clashing).withColumn("n", F.size(F.split("text", " ")))
               .groupBy("source").agg(F.sum("n").alias("n")).collect()}
    total = clashing.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert all(abs(weights[f"s{i}"] - total * (i + 1) / 6) <= 40 for i in range(3))


def test_equal_rows_share_their_copies(spark):
    docs = spark.createDataFrame([(None, "one two", s) for s in ("a", "b") for _ in range(600)], "doc_id long, text string, source string")
    taken = Counter(r.source for r in mixed_documents(docs.repartition(3)).collect())
    assert abs(taken["a"] - 400) < 80 and abs(taken["b"] - 800) < 80


def test_a_word_far_from_the_value_is_marked_in_a_long_text(spark):
    far = prose(5, 60_000)
    rows = [(i, f"Zorblax wrote to jo@mail.example {prose(i, 12)}") for i in range(8)] + [
        (8, f"jo@mail.example {far} zorblax. é {far} Zorblax")] + [(i, prose(i, 20)) for i in range(9, 60)]
    spans = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    marked = [rows[8][1][s["start"]:s["end"]] for s in spans[8]]
    assert marked == ["jo@mail.example", "zorblax", "Zorblax"]
