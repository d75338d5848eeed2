"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobledger.llm import mixing
from jobledger.llm.corpus_model import score_resemblance
from jobledger.llm.decontamination import drop_leaks, find_leaks
from jobledger.llm.graph import components
from jobledger.llm.language import identify_languages, train as train_languages
from jobledger.llm.privacy import find_personal_data, personal_spans, sanitise
from jobledger.llm.quality import COUNTS, judge_quality
from jobledger.llm.repeats import remove_repeats
from jobledger.llm.simhash import fingerprint, keep_one_of_each, near_duplicates
from jobledger.llm.suffix_array import permuted_repeats, suffix_array
from jobledger.llm.toxicity import drop_toxic, fit, score, train
from jobledger.llm.url_filter import judge_urls

WORDS = "amber basil cedar delta ember fjord grove heron islet jolly kiosk lemon maple nylon ocean pearl".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, fingerprint string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(("", "s", "ed", "ing")) for _ in range(n))


def documents(spark, texts, source=None):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i, t, "en", source(i) if source else f"s{(i or 0) % 3}", 0, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, prose(1, 80)), (5, prose(1, 80)), (6, "été " * 3000), (None, prose(2, 30)),
       (7, prose(1, 40) + "\n" + prose(9, 30)), (7, prose(1, 40) + "\n" + prose(9, 30)), (8, "word")]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def test_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)] + [(1000, 1000 + i) for i in range(1, 90)]
    group = {x: x for pair in links for x in pair}
    for _ in range(len(group)):
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: v for k, v in group.items() if k != v}


def test_fingerprint_by_definition():
    text = "The QuickÉ brown\tfox  jumps over\nthe lazy dog"
    words = text.replace("T", "t").replace("Q", "q").split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 4) == want
    assert fingerprint(b"Two words", 4) == xxh64_intdigest(b"two words", 42)
    assert fingerprint(b" \n", 4) == 0


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    texts = [prose(i // 6, 300).split() for i in range(120)]
    for i, words in enumerate(texts):
        words[i % 300] = f"changed{i}" if i % 6 else words[i % 300]
    texts = [(i, " ".join(w)) for i, w in enumerate(texts)]
    prints = np.array([fingerprint(t.encode(), 4) for _, t in texts], np.uint64)
    label = list(range(len(texts)))
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    for _ in range(20):
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
    assert len(set(label)) < len(texts)
    for leaves in (1 << 14, 2):  # also with every node split over tasks
        monkeypatch.setattr("jobledger.llm.simhash.NODE_LEAVES", leaves)
        got = near_duplicates(documents(spark, texts)).collect()
        assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {
            i: (int(prints[i]), label[i]) for i in range(len(texts))}


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[1] == group[2] == group[3] == 1 and group[5] == 4 and group[8] == 8
    kept = keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == [1, 4, 6, 7, 8]
    assert near_duplicates(empty).count() == keep_one_of_each(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    texts = [(1, prose(1, 80)), (1, prose(1, 80)), (2, prose(1, 80)), (None, prose(1, 80)), (None, prose(2, 80)),
             (None, prose(2, 80)), (None, prose(3, 80)), (4, prose(4, 80)), (4, prose(5, 80))]
    kept = keep_one_of_each(documents(spark, texts)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted(
        [(1, texts[0][1]), (0, texts[4][1]), (0, texts[6][1]), (4, texts[7][1]), (4, texts[8][1])])


def test_short_and_unspaced_leaks(spark):
    items = {f"n{n}": prose(700 + n, n) for n in range(2, 13)} | {"zh": "春眠不觉晓,处处闻啼鸟。夜来风雨声,花落知多少。", "?": "?!"}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    around = lambda i, text: f"before{i} it, {text}; after{i} it"
    texts = [around(i, text) for i, text in enumerate(items.values())]
    changed = {n: items[f"n{n}"].split() for n in range(5, 10)}
    texts += [around(n, " ".join([*w[:2], "new", *w[3:]])) for n, w in changed.items()]
    texts += [around(n, " ".join([*w[:2], *w[3:]])) for n, w in changed.items()]
    texts += [around(n, " ".join([*w[:2], "new", *w[2:]])) for n, w in changed.items()]
    texts += ["他说春眠不觉晓,处处闻啼鸟。夜来风声,花落知多少。对吗"]
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(documents(spark, list(enumerate(texts))), table).collect()}
    names = list(items)
    want = {(i, names[i]): 0 for i in range(len(items) - 1)}
    want |= {(len(items) + 5 * k + n - 5, f"n{n}"): 1 for k in range(3) for n in changed} | {(len(texts) - 1, "zh"): 1}
    assert found == want


def test_leaks_with_changes(spark, odd, empty):
    item = prose(50, 40).split()
    changed = item[:9] + ["new"] + item[9:20] + item[21:]
    other = item[:12] + prose(51, 28).split()
    items = spark.createDataFrame([("a", " ".join(item)), ("b", None), ("c", "too short"), (None, prose(60, 20))],
                                  "item_id string, text string")
    wrap = lambda words, i: prose(100 + i, 70) + "\n" + ", ".join(words).upper() + ". " + prose(200 + i, 70)
    docs = documents(spark, [(1, wrap(item, 1)), (2, wrap(changed, 2)), (3, wrap(other, 3)), (4, None), (5, prose(60, 20))])
    found = {(r.doc_id, r.item_id): (r.edits, r.item_words, r.first_word) for r in find_leaks(docs, items).collect()}
    assert found[1, "a"][:2] == (0, 40) and abs(found[1, "a"][2] - 70) <= 4 and found[2, "a"][:2] == (2, 40) and found[5, None] == (0, 20, 0)
    assert len(found) == 3
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == [3, 4]
    assert find_leaks(empty, items).count() == find_leaks(odd, items.limit(0)).count() == 0
    assert drop_leaks(odd, items.limit(0)).count() == len(ODD)


def test_personal_values():
    text = "é a.b@c-d.org, 10.0.0.256 or 10.0.0.25; 4111 1111 1111 1111, 4111 1111 1111 1112, +44 (20) 7946-0958 +12"
    assert [(k, text[a:b]) for k, a, b in personal_spans(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0958")]
    assert personal_spans("9" * 6000 + ".1.1.1") == []


def test_revealing_words_go(spark, odd, empty):
    """A made-up nickname always stands near one made-up address."""
    texts = [(i, f"{prose(i, 12)} zorblax {prose(i + 50, 2)} jo@mail.example {prose(i + 90, 12)}") for i in range(5)]
    texts += [(i, prose(i, 40)) for i in range(5, 60)]
    docs = documents(spark, texts)
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    marked = {(s.kind, texts[i][1][s.start:s.end]) for i in range(5) for s in found[i]}
    assert marked == {("email", "jo@mail.example"), ("remove", "zorblax")} and not found[30]
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert "zorblax" not in clean[0] and "[email]" in clean[0] and clean[30] == texts[30][1]
    assert sanitise(odd).exceptAll(odd).count() == 0 and sanitise(empty).count() == 0
    assert find_personal_data(odd).count() == len(ODD)


def test_revealing_words_go_far_from_the_value(spark):
    """One made-up nickname is near a made-up address and again far from it, another only far from it."""
    texts = [(i, f"Zorblax {prose(i, 60)} zorblax {prose(i + 50, 2)} jo@mail.example {prose(i + 90, 60)} quibnix") for i in range(5)]
    texts += [(i, prose(i, 150)) for i in range(5, 60)]
    clean = {r.doc_id: r.text for r in sanitise(documents(spark, texts)).collect()}
    assert all("[email]" in clean[i] and "zorblax" not in clean[i].lower() and "quibnix" not in clean[i] for i in range(5))
    assert all(clean[i] == texts[i][1] for i in range(5, 60))
    assert find_personal_data(documents(spark, texts[:5])).count() == 5


def test_revealing_words_in_many_copies(spark):
    """A made-up nickname only beside one made-up address, where one of the texts has many copies."""
    texts = [(i, f"{prose(i, 12)} zorblax {prose(i + 50, 2)} jo@mail.example {prose(i + 90, 12)}") for i in range(5)]
    texts += [(i, prose(i, 40)) for i in range(5, 60)] + [(i, texts[0][1]) for i in range(60, 100)]
    found = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    marked = [{(s.kind, texts[i][1][s.start:s.end]) for s in found[i]} for i in (*range(5), *range(60, 100))]
    assert all(m == {("email", "jo@mail.example"), ("remove", "zorblax")} for m in marked)


def test_suffix_array():
    draw = np.random.default_rng(1)
    for i in range(150):
        text = draw.integers(1, draw.integers(2, 5), draw.integers(0, 40))
        text = np.append(np.tile(text, 1 + i % 3), 0).astype(np.uint8)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        for length in (3, 9):
            want = [False] * len(text)
            for a, b in zip(order, order[1:]):
                want[b] = len(text) - max(a, b) >= length and (text[a:a + length] == text[b:b + length]).all()
            assert permuted_repeats(text, order, length).tolist() == want


def test_repeats_byte_by_byte(spark, odd, empty):
    shared = [prose(i, 25) for i in range(6)]
    draw = random.Random(8)
    texts = [(i, " ".join(draw.choice(shared)[draw.randrange(60):] if draw.random() < .4 else prose(300 + 9 * i + k, 12)
                          for k in range(5))) for i in range(60)] + [(60, "a" * 400), (61, "b" + "a" * 130), (62, None)]
    texts += [(63, texts[3][1]), (64, "short"), (65, "short")]
    seen = {}
    want = {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(documents(spark, texts)).collect()} == want
    assert remove_repeats(odd).count() == len(ODD) and remove_repeats(empty).count() == 0


def test_toxicity_learns_word_parts(spark, odd, empty):
    """The insult is made up; held-out texts spell it differently."""
    texts = [prose(i, 60) + (" you grumblefrotz " if i % 4 == 0 else " ") + prose(i + 900, 200) for i in range(240)]
    model = fit([t.encode() for t in texts], np.arange(240) % 4 == 0)
    held = [prose(i, 300) + (" what a grumblefrotzz" if i % 2 else "") for i in range(2000, 2040)]
    assert ((model.scores([t.encode() for t in held]) >= 0.5) == (np.arange(40) % 2 == 1)).mean() > 0.9
    scores = [r.score for r in score(odd, model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s < 0.5 for s in scores)
    assert drop_toxic(odd, model).exceptAll(odd).count() == 0 and score(empty, model).count() == 0
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert 0 <= train(odd, labels).scores([b"anything"])[0] < 0.5


def test_mix_meets_targets(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK", 7)  # several rounds
    docs = documents(spark, [(i, prose(i, 1 + i * 7 % 90)) for i in range(900)],
                     lambda i: None if i % 9 == 0 else "big" if i % 3 else f"s{i % 5}")
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert len(rows) == 900 and sorted(map(str, rows)) == sorted(map(str, again))
    total = sum(r.size for r in rows)
    by = {}
    for r in rows:
        target, taken, size = by.get(r.source, (r.target, 0, 0))
        by[r.source] = (target, taken + r.size * r.copies, size + r.size)
        assert 0 <= r.copies <= 3
    assert sum(t for t, _, _ in by.values()) == pytest.approx(total)
    assert all(abs(taken - target) <= 90 and target <= 3 * size + 1e-6 for target, taken, size in by.values())
    mixed = mixing.mixed_documents(docs)
    assert mixed.count() == sum(r.copies for r in rows) and mixed.columns == docs.columns
    assert mixing.mix_sources(odd).count() == len(ODD) and mixing.mixed_documents(empty).count() == 0


def test_quality_counts(spark, odd, empty):
    line = "one two three four five six"
    text = f"{line}\n{line}\n\n\n café #1 $ {prose(1, 50)}"
    words = text.split()
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    row = judge_quality(documents(spark, [(1, text), (2, line)])).filter("doc_id = 1").first()
    assert [row[c] for c in COUNTS] == [len(words), sum(map(len, words)), 2, 1, len(repeated)]
    assert {r.doc_id: r.kept for r in judge_quality(odd).collect() if r.doc_id in (1, 2, 3, 8)} == dict.fromkeys((1, 2, 3, 8), False)
    assert judge_quality(empty).count() == 0


def test_quality_rejects_outliers(spark):
    texts = [(i, prose(i, 80 + i % 40)) for i in range(200)] + [(200 + i, "#|$ % x <> " * 30 + prose(i, 200)) for i in range(5)]
    kept = {r.doc_id: r.kept for r in judge_quality(documents(spark, texts, lambda i: "one")).collect()}
    assert sum(kept[i] for i in range(200)) >= 196 and not any(kept[i] for i in range(200, 205))


def test_url_rules_and_trees(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "org/x/")]
    urls = ["http://A.Example.NET/en/1?q", "http://example.net/de", "http://net/", "http://myorg/x/", "http://b.org/x/2",
            None, "no host", "http://h.com#/x", "http://example.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, rules, trees=2).collect()}
    assert [got[i].rule for i in range(9)] == ["example.net/en/", "net/", "net/", None, "org/x/", None, None, None, None]
    assert (got[0].host, got[0].path, got[0].verdict, got[1].verdict) == ("a.example.net", "/en/1", "allow", "block")
    assert (got[5].host, got[5].path, got[7].host, got[7].path) == ("", "", "h.com", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_languages_and_resemblance(spark, odd, empty):
    tongues = {"aa": "lorem dolor amet sit", "bb": "quick brown fox jumps"}
    draw = random.Random(1)
    say = lambda lang: " ".join(draw.choice(tongues[lang].split()) for _ in range(30))
    docs = spark.createDataFrame([(i, say(x), x) for i in range(20) for x in tongues], "doc_id long, text string, lang string")
    pages = spark.createDataFrame(
        [(i, f"http://h.{x}/{i}", f"<html lang='{x}'><p>{say(x)}</p></html>") for i, x in enumerate(["aa", "bb"] * 15)]
        + [(30, "http://h.aa/1", None), (31, None, "")], "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in identify_languages(pages, train_languages(docs)).collect()}
    assert all(got[i] == ("aa", "bb")[i % 2] for i in range(30)) and got[30] == "aa" and len(got) == 32
    assert {r.lang for r in identify_languages(pages, train_languages(docs.limit(0))).collect()} == {None}
    labels = spark.createDataFrame([(i, 1) for i in range(0, 10)], "doc_id long, quality int")
    docs = documents(spark, [(i, say("aa" if i < 15 else "bb")) for i in range(40)] + [(40, None)])
    near = {r.doc_id: r.difference for r in score_resemblance(docs, labels, F.col("quality") == 1).collect()}
    assert max(near[i] for i in range(15)) < min(near[i] for i in range(15, 40)) and near[40] is None
    assert score_resemblance(empty, labels, F.col("quality") == 1).count() == 0
