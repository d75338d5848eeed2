"""The manifest against trees built one node at a time, on rows made up for the test."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from jobledger.llm.manifest import build_manifest, folded_root, proof_digest, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, proof string, place int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def digest(row):
    values = [row[0], row[1], row[2], row[3], row[4]]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """Root of the nodes, and the siblings of each."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            proof += [nodes[j] for j in range(i - i % 3, min(len(nodes), i - i % 3 + 3)) if j != i]
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = sorted(((r[0] is not None, r[0] or 0, digest(r)) for r in rows if r[1] == s))
        trees[s] = [(i if known else None, leaf) for known, i, leaf in own], *grow([leaf for *_, leaf in own])
    root, above = grow([trees[s][1] for s in sources])
    return sorted((str(i), leaf, subroot, root, h(*proof, *up)) for (own, subroot, proofs), up in zip(trees.values(), above)
                  for (i, leaf), proof in zip(own, proofs))


def rows_of(n, seed):
    draw = random.Random(seed)
    ids = draw.sample(range(-500, 3 * n), n // 2) + [draw.randrange(-2 ** 63, 2 ** 63) for _ in range(n - n // 2)]
    return [(i, draw.choice(["a", "a", "a", "é", "", None, f"s{i % 40}"]), draw.choice(["en", None]), i % 9, f"text\n{i}", "x", 0)
            for i in ids]


ODD = [(None, "a", None, None, None, "x", 0), (None, "a", None, None, "two", "x", 0), (7, "a", None, None, "one", "x", 0),
       (7, "a", None, None, "one", "x", 0), (7, "a", "en", 3, "other", "x", 0), (None, None, None, None, None, "x", 0),
       (2 ** 63 - 1, "a", "en", 1, "", "x", 0), (-2 ** 63, "a", "en", 1, "", "x", 0), (5, "only", "en", 1, "x" * 100_000, "x", 0)]


def manifest_of(spark, rows, received=None, at_once=6):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return build_manifest(docs, row_digest("doc_id", "source", "lang", "n_chars", "text"), received, at_once)


@pytest.mark.parametrize("at_once", [6, 2])
@pytest.mark.parametrize("odd", [[], ODD])
def test_equals_trees_built_node_by_node(spark, at_once, odd):
    rows = rows_of(700, 1)
    rows = list({r[:2]: r for r in rows}.values()) + odd
    got = manifest_of(spark, rows, at_once=at_once).select("*", proof_digest("proof").alias("digest"), folded_root("leaf", "proof").alias("folded")).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.digest) for r in got) == expected(rows)


def test_changed_copies_do_not_fold_to_the_root(spark):
    rows = rows_of(50, 2)
    received = row_digest("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"))).otherwise(F.col("text")))
    got = manifest_of(spark, rows, received).withColumn("folded", folded_root("received", "proof")).collect()
    assert len(got) == 50 and all((r.folded == r.root) == (r.doc_id % 2 != 0) for r in got)


@pytest.mark.parametrize("rows", [[], [ODD[0]], [ODD[-1]]])
def test_few_rows(spark, rows):
    got = manifest_of(spark, rows).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in got] == [(digest(r),) * 3 + ([],) for r in rows]
