"""Near duplicates by SimHash: texts whose fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobledger.llm.graph import components, roots
from jobledger.llm.packed import own_prefix, pieces
from jobledger.operators.materialize import materialize

BITS = 64
NODE_LEAVES = 1 << 14
"""A trie node with more fingerprints is spread over several tasks."""

SPLIT_BITS = 5
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's lower-cased word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends + 1).tolist()][:len(last)]
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, map(slice, first, last)), repeat(42)),
                         np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_key, fingerprint as a long) of each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(prints)],
                                             ["doc_id", "text_key", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def near_pairs(leaves: np.ndarray, distance: int, depth: int, cross: np.ndarray | None = None
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in the sorted ``leaves`` that differ in at most
    ``distance`` bits, within each trie node of the given depth.

    The binary trie over the sorted values is walked with itself: a pair of
    nodes is two ranges of leaves and the bits in which their paths differ, and
    goes no further once these exceed the distance. With ``cross``, only pairs
    of leaves with different values in it are wanted.
    """
    top = leaves >> np.uint64(BITS - depth) if depth else np.zeros(len(leaves), np.uint64)
    start = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if len(leaves) else np.empty(0, np.int64)
    end = np.r_[start[1:], len(leaves)].astype(np.int64)
    zero = np.zeros(len(start), np.int64)
    todo = [(depth, np.stack([start, end, start, end, zero])[:, end - start > 1])]
    while todo:
        level, nodes = todo.pop()
        if not nodes.shape[1]:
            continue
        sizes = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        if level == BITS or sizes.max() <= 64 or nodes.shape[1] == 1 and sizes[0] <= 4096:
            total = np.cumsum(sizes)
            if total[-1] > PAIRS_AT_ONCE and len(sizes) > 1:
                cut = len(sizes) // 2
                todo += [(level, nodes[:, :cut]), (level, nodes[:, cut:])]
                continue
            of = np.repeat(np.arange(len(sizes)), sizes)
            row, col = np.divmod(np.arange(total[-1]) - (total - sizes)[of], (nodes[3] - nodes[2])[of])
            a, b = nodes[0][of] + row, nodes[2][of] + col
            near = (a < b) & (np.bitwise_count(leaves[a] ^ leaves[b]) <= distance)
            if cross is not None:
                near &= cross[a] != cross[b]
            yield a[near], b[near]
            continue
        if nodes.shape[1] > PAIRS_AT_ONCE:
            cut = nodes.shape[1] // 2
            todo += [(level, nodes[:, :cut]), (level, nodes[:, cut:])]
            continue
        # Ones come after zeros in a node's range: count the ones up to each leaf.
        ones = np.r_[0, np.cumsum((leaves >> np.uint64(BITS - 1 - level)) & np.uint64(1)).astype(np.int64)]
        s, e, t, f, differ = nodes
        m, n = e - (ones[e] - ones[s]), f - (ones[f] - ones[t])
        same = s == t
        below = np.concatenate([np.stack([s, m, t, n, differ]), np.stack([m, e, n, f, differ]),
                                np.stack([s, m, n, f, differ + 1]),
                                np.stack([m, e, t, n, differ + 1])[:, ~same]], axis=1)
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)
        alive &= (below[0] != below[2]) | (below[1] - below[0] > 1)
        todo.append((level + 1, below[:, alive]))


def _turned(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Rotate 64-bit values to the left."""
    by = by.astype(np.uint64)
    return (values << by) | (values >> ((np.uint64(BITS) - by) % np.uint64(BITS)))


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs of at most
    ``distance`` differing bits do. ``prints`` has distinct longs.

    Two values that near agree in one of ``distance`` + 1 runs of bits. For each
    run, values are turned so that it comes first and make a trie, whose nodes
    below the run are walked with themselves. Spark deals out the nodes. A node
    of more than ``NODE_LEAVES`` values is split by its next bits, and each pair
    of its parts that may hold near values is a node of its own, so no task
    grows with the largest node. A task sends on a spanning forest of the pairs
    that it finds, not the pairs.
    """
    runs = distance + 1
    firsts = [BITS * i // runs for i in range(runs + 1)]
    turn = F.explode(F.array(*(F.struct(F.lit(a).alias("turn"), F.lit(b - a).alias("depth"))
                               for a, b in zip(firsts, firsts[1:]))))
    value = F.col("print")
    turned = prints.toDF("print").select("print", turn.alias("t")).select("print", "t.*").withColumn(
        "leaf", F.when(F.col("turn") == 0, value).otherwise(
            F.expr("shiftleft(print, turn) | shiftrightunsigned(print, 64 - turn)")))
    leaves = turned.withColumn("node", F.expr("shiftrightunsigned(leaf, 64 - depth)"))
    large = leaves.groupBy("turn", "node").count().filter(F.col("count") > NODE_LEAVES).select("turn", "node", "count")
    part = F.expr(f"shiftrightunsigned(leaf, {BITS - SPLIT_BITS} - depth) & {(1 << SPLIT_BITS) - 1}")
    near = [[y for y in range(1 << SPLIT_BITS) if (x ^ y).bit_count() <= distance] for x in range(1 << SPLIT_BITS)]
    partners = F.element_at(F.array(*(F.array(*map(F.lit, ys)) for ys in near)), part.cast("int") + 1)
    leaves = (leaves.join(large, ["turn", "node"], "left")
              .withColumn("part", F.when(F.col("count").isNotNull(), part.cast("int")))
              .withColumn("other", F.explode(F.when(F.col("count").isNotNull(), partners)
                                             .otherwise(F.array(F.lit(-1)))))
              .select("turn", "depth", "leaf", "part",
                      F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not len(table):
            return
        turn, depth, leaf, part, x, y = (table.column(i).fill_null(-1).to_numpy() for i in range(6))
        leaf = leaf.astype(np.int64).view(np.uint64)
        group = (turn.astype(np.int64) << 16) + ((x + 1).astype(np.int64) << 8) + y + 1
        for g in np.unique(group):
            own = np.flatnonzero(group == g)
            own = own[np.argsort(leaf[own], kind="stable")]
            values, by = leaf[own], turn[own[0]]
            cross = part[own] if x[own[0]] != y[own[0]] else None
            root = np.arange(len(values))
            for a, b in near_pairs(values, distance, int(depth[own[0]]), cross):
                root = roots(len(values), np.r_[a, np.arange(len(values))], np.r_[b, root])
            far = root != np.arange(len(values))
            back = _turned(values, np.full(len(values), (BITS - int(by)) % BITS)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(back[far]), pa.array(back[root[far]])], ["a", "b"])

    return leaves.repartition("turn", "node", "x", "y").mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """(doc_id, text_key, fingerprint, label, component_id) of each row of
    ``docs``; each group has a label, also if none of its rows has a doc_id."""
    prints = materialize(fingerprints(docs, shingle))
    single = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    labels = components(link_fingerprints(single.select("fingerprint"), distance))
    groups = materialize(single.join(labels, single.fingerprint == labels.node, "left")
                         .select("fingerprint", "least", F.coalesce("label", "fingerprint").alias("label")))
    least = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(least, "label").select("fingerprint", "label", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most
    ``distance`` differing bits, directly or through others.

    Returns (doc_id, fingerprint, component_id) for each row of ``docs``
    (doc_id, text), component_id being the smallest doc_id of the group. A text
    that is null or has no words has fingerprint 0 and is linked like any
    other; rows with a repeated doc_id are grouped each by its own text; a row
    without a doc_id is grouped, but gives no group its id. Fingerprints are
    compared once each, however many documents share them.
    """
    return _grouped(docs, shingle, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the
    smallest doc_id, or any text's if no row has one. Among rows that share it,
    hashes of the text and then of the whole row decide."""
    own = own_prefix(docs)
    kept = materialize(
        _grouped(docs, shingle, distance).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("label", "component_id", "text_key").count()
        .groupBy("label", "component_id").agg(F.min(F.struct("text_key", "count")).alias("t"))
        .select(F.col("component_id").alias(f"{own}id"), F.col("t.text_key").alias(f"{own}key"), F.col("t.count").alias(f"{own}rows")))
    same = docs["doc_id"].cast("long").eqNullSafe(F.col(f"{own}id")) & (F.xxhash64(docs["text"]) == F.col(f"{own}key"))
    repeated = kept.filter(f"{own}rows > 1")
    if repeated.isEmpty():
        return docs.join(kept, same, "left_semi")
    columns = [docs[c] for c in docs.columns]
    one = (docs.join(repeated, same).groupBy(f"{own}id", f"{own}key")
           .agg(F.min_by(F.struct(*columns), F.xxhash64(*columns)).alias(f"{own}row")).select(f"{own}row.*"))
    return docs.join(kept.filter(f"{own}rows = 1"), same, "left_semi").unionAll(one)
