"""Losses of the word models against counts made one text at a time. Texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobledger.llm import corpus_model
from jobledger.llm.corpus_model import NEW, OWN, PRIOR, score_resemblance

SCHEMA = "doc_id long, text string, block string, chosen int"


def counted(text):
    words = [w.lower() for w in re.findall("[A-Za-z0-9\x80-\U0010ffff]+", text or "")]
    return words, Counter(words) + Counter(zip([None, *words], words)) + Counter([None] if words else [])


def by_hand(rows, chosen):
    texts = [(i, *counted(t)) for i, t, *_ in rows]
    every = sum((c for _, _, c in texts), Counter()), sum((c for i, _, c in texts if i in chosen), Counter())
    total = sum(len(w) for _, w, _ in texts), sum(len(w) for i, w, _ in texts if i in chosen)
    result = []
    for i, words, own in texts:
        loss, inside = [0, 0], i in chosen
        for before, word in zip([None, *words], words):
            alone = NEW
            for model, mine in ((0, True), (1, inside)):
                n = lambda gram: every[model][gram] - (own[gram] if mine else 0)
                others = total[model] - (len(words) if mine else 0)
                alone = OWN * n(word) / others + (1 - OWN) * alone if others > 0 else alone
                loss[model] -= math.log2((n((before, word)) + PRIOR * alone) / (n(before) + PRIOR))
        result.append((i, len(words), *(x / len(words) if words else None for x in (loss[1], loss[0]))))
    return result


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("Amber basil. cedar, delta ember fjord\ngrove Été islet 7 42".split(" ")) for _ in range(n))


ODD = [(None, prose(1, 30), "x", 1), (500, None, "x", 1), (501, "", "x", 1), (502, " .\n", "x", 1), (503, "word", "x", 1),
       (5, prose(5, 40), "x", 1), (504, "unique " * 20_000, "x", 1)]


@pytest.mark.parametrize("size", [4 << 20, 2000])
@pytest.mark.parametrize("chosen", [{3, 5, 9, 12, 503}, set()])
def test_losses_are_those_of_counts_by_hand(spark, monkeypatch, size, chosen):
    monkeypatch.setattr(corpus_model, "BLOCK_BYTES", size)
    monkeypatch.setattr(corpus_model, "SHARD_BYTES", size)
    rows = [(i, prose(i, 20 + i), "x", 1) for i in range(60)] + ODD
    labels = spark.createDataFrame([(i, 1) for i in chosen] * 2 + [(7, 0), (None, 1), (9999, 1)], "doc_id long, quality int")
    got = score_resemblance(spark.createDataFrame(rows, SCHEMA).repartition(3), labels, F.col("quality") == 1).collect()
    key = lambda r: (str(r[0]), r[1], r[2] or 0)
    for a, b in zip(sorted(got, key=key), sorted(by_hand(rows, chosen), key=key), strict=True):
        assert a[:2] == b[:2] and a[2:4] == (pytest.approx(b[2:4]) if b[1] else (None, None))
        assert a.difference == (pytest.approx(b[2] - b[3], abs=1e-9) if b[1] else None)
