"""What the corpus queries return, on small tables made up for the test."""

import hashlib
import re
import zlib

import pytest

from jobledger.llm import queries
from jobledger.llm.privacy import PATTERNS, _valid

TEXTS = ["Write to jo@mail.example or +44 20 7946 0958.", "Host 10.0.0.1 and 10.0.0.256, card 4111 1111 1111 1111", None, "", "plain text é",
         "é jo@mail.example", "ten small words stand in this line and so on"]


@pytest.fixture
def folder(spark, scratch):
    docs = [(i, TEXTS[i % 7], "en", ("b", "a", None)[i % 3], i) for i in range(70)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 7 == 4)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_personal_data(spark, folder):
    for r in queries.personal_data(spark, folder).collect():
        text = TEXTS[r.doc_id % 7] or ""
        base = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in p.finditer(text) if _valid(k, m[0])]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in PATTERNS]
        assert [s for s in r.spans.split(",") if s.split(":")[0] in PATTERNS] == base


def test_toxic_documents(spark, folder):
    rows = queries.toxic_documents(spark, folder).collect()
    assert len(rows) == 70 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_source_mix(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    size = lambda i: len(re.findall(r"[^\x20\x09-\x0D]+", TEXTS[i % 7] or ""))
    assert {r.doc_id: r.size for r in rows} == {i: size(i) for i in range(70)}
    taken = {}
    for r in rows:
        target, n = taken.get(r.doc_id % 3, (r.target, 0))
        taken[r.doc_id % 3] = target, n + r.taken
        assert r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0
    total = sum(map(size, range(70)))
    # Sources a, b and the missing one weigh 1, 2 and 3.
    assert all(abs(taken[i][0] - total * w / 6) < 1e-6 and abs(taken[i][1] - taken[i][0]) <= 10 for i, w in ((1, 1), (0, 2), (2, 3)))


def test_repeated_passages_and_near_duplicates(spark, folder):
    near = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert all(near[i][0] == near[i % 7][0] and near[i][1] <= i % 7 for i in range(70)) and near[2][0] == near[3][0] == "0" * 16
    for r in queries.repeated_passages(spark, folder).collect():
        size = len((TEXTS[r.doc_id % 7] or "").encode())
        gone = size if r.doc_id >= 7 and size >= 50 else 0
        assert (r.n_bytes, r.n_removed, r.n_spans) == (size, gone, int(gone > 0))
