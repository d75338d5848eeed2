"""Hard negatives against a search of all pairs, on vectors made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from jobledger.llm import negatives
from jobledger.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank int"


def by_all_pairs(rows, is_anchor):
    kept = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(
                x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * x) for x in vector]
            kept[i] = min(kept.get(i, row), row)
    result = set()
    for a, (label, vector) in kept.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, vector)), i, other) for i, (other, v) in kept.items()
                        if i != a and len(v) == len(vector))
        for p, i, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(s, j) for s, j, other in ranked if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            result |= {(a, i, n + 1, j, -p, -s) for n, (s, j) in enumerate(fits[:5])}
    return result


def vectors(n, width, seed):
    draw = random.Random(seed)
    centre = [[draw.gauss(0, 0.1) for _ in range(width)] for _ in range(3)]
    # Halves of eighths, so that many scores tie.
    return [(i, i % 3, [round(8 * (c + draw.gauss(0, 0.15))) / 8 for c in centre[i * 7 % 3]], "x", 0) for i in range(n)]


ODD = [(None, 1, [0.5] * 6, "x", 0), (901, None, [0.5] * 6, "x", 0), (902, 1, None, "x", 0), (903, 1, [None] + [0.5] * 5, "x", 0),
       (904, 1, [float("nan")] * 6, "x", 0), (905, 2, [float("-inf")] * 6, "x", 0), (910, 1, [0.0] * 6, "x", 0),
       (920, 1, [0.5, 0.25], "x", 0), (921, 1, [0.5, 0.5], "x", 0), (922, 0, [0.5, 0.375], "x", 0), (930, 0, [], "x", 0),
       (931, 0, [], "x", 0), (932, 1, [], "x", 0), (940, 1, [0.5] * 6, "x", 0), (940, 2, [0.25] * 6, "x", 0),
       (950, 0, [1e5] * 6, "x", 0), (951, 0, [1e5] * 6, "x", 0), (952, 1, [9e4] * 6, "x", 0)]


@pytest.mark.parametrize("at_once", [4096, 20])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", at_once)
    rows = vectors(600, 6, 1) + ODD
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0).collect()
    want = by_all_pairs(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 500 and set(map(tuple, got)) == want


def test_stops_before_reading_all_rows():
    import numpy as np
    draw = np.random.default_rng(5)
    values = np.floor(256 * draw.exponential(0.02, (20_000, 4)))
    ids, anchor = np.arange(len(values)), np.array([9.0, 0, 3, -1])
    (top,), scores = negatives.search(values, np.argsort(values.T, axis=1), ids, ids % 2 == 0, anchor, [(-np.inf, np.inf)], 5)
    want = sorted(ids[::2], key=lambda i: (-(values[i] @ anchor), i))[:5]
    assert top.tolist() == want and np.count_nonzero(scores) < len(values) / 2


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
