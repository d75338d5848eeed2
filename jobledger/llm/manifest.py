"""A Merkle manifest of a dataset: one digest for all documents, and for each
document the digests that prove it belongs to it.

Every source has a tree over its documents by rising doc_id, and one more tree
joins the sources. A document's place is looked up instead of sorted for: the
doc_ids of a source are kept as 64-bit words of a bitmap, a directory holds the
number of ids before each word, and counting bits within the word gives the rest.
Places then deal the leaves into slots of groups of bounded size, and each
group is reduced on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.operators.materialize import materialize
from jobledger.operators.ranking import ordinal_within

FAN = 3
"""Neighbouring nodes that make one node of the next level."""

PAGE_BITS = 12
"""Words of the bitmap on one page of the directory, as a power of two."""

PROOF = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column | str) -> Column:
    """Digest of some fields: each as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def proof_digest(proof: Column | str) -> Column:
    """Digest of all digests of a proof, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and a proof. It equals the manifest's
    root only if the leaf is the one that the proof was made for."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, where null equals null."""
    right = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    on = [left[k].eqNullSafe(right[f"right_{k}"]) for k in keys]
    return left.join(right, on, how).drop(*(f"right_{k}" for k in keys))


def _directory(words: DataFrame, first: int, last: int) -> DataFrame:
    """(tree, word, before): how many rows of the tree come before each word.

    ``words`` has (tree, word, n), with words from ``first`` to ``last`` or null.
    Rows are summed within pages, and the pages' own sums come from a directory
    of the pages, so that no window holds a whole tree.
    """
    one_page = last - first < 1 << PAGE_BITS
    words = words.select("tree", "word", "n", (F.lit(0) if one_page else F.shiftright("word", PAGE_BITS)).alias("page"))
    earlier = Window.partitionBy("tree", "page").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    summed = words.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if not one_page:
        pages = words.groupBy("tree", F.col("page").alias("word")).agg(F.sum("n").alias("n"))
        pages = _directory(pages, first >> PAGE_BITS, last >> PAGE_BITS)
        summed = (_join(summed, pages.select("tree", F.col("word").alias("page"), F.col("before").alias("pages")), ["tree", "page"])
                  .withColumn("before", F.col("before") + F.col("pages")))
    return summed.select("tree", "word", "before")


def placed(leaves: DataFrame) -> DataFrame:
    """Adds ``place`` and ``size`` to rows with (tree, id, node): the rank of the
    row's id in its tree, from 0, and the number of rows there. Rows without an
    id come first; rows with the same id follow one another by node."""
    bit = "cast(coalesce(id & 63, 0) as int)"
    rows = leaves.withColumn("word", F.shiftright("id", 6))
    words = materialize(rows.groupBy("tree", "word").agg(F.count("*").alias("n"), F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits")))
    ends = words.agg(F.min("word"), F.max("word")).first()
    index = _join(words, _directory(words, ends[0] or 0, ends[1] or 0), ["tree", "word"])
    index = _join(index, words.groupBy("tree").agg(F.sum("n").alias("size")), ["tree"])
    # A word with more rows than bits has an id more than once.
    unique = F.col("n") == F.bit_count("bits")
    ranked = _join(rows, index.filter(unique), ["tree", "word"]).withColumn(
        "place", F.expr(f"before + bit_count(bits & ~shiftleft(-1L, {bit}))")).select(*leaves.columns, "place", "size")
    if index.filter(~unique).isEmpty():
        return ranked
    # The rows of such words are numbered in parts, by the first digits of their digests, however many share an id.
    again = _join(rows, index.filter(~unique), ["tree", "word"]).withColumn("key", F.to_json(F.struct("tree", "word")))
    part = F.struct(F.col("id").isNotNull().alias("known"), F.coalesce("id", F.lit(0)).alias("id"), F.substring("node", 1, 3).alias("node"))
    again = ordinal_within(again, ["key"], [F.col("id").asc_nulls_first(), "node"], part, out="ordinal")
    return ranked.unionByName(again.withColumn("place", F.col("before") + F.col("ordinal") - 1).select(*ranked.columns))


def _levels(nodes: list[str], size: int, most: int) -> list[list[str]]:
    """A group's nodes and at ``most`` so many levels above them, in a tree with
    ``size`` nodes beside them."""
    levels = [nodes]
    while size > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def _proof(levels: list[list[str]], place: int) -> list[dict]:
    """What stands to the left and right on a node's way up, level by level."""
    steps = []
    for level in levels[:-1]:
        first = place - place % FAN
        steps.append({"left": "".join(level[first:place]), "right": "".join(level[place + 1:first + FAN])})
        place //= FAN
    return steps


def _groups(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[tuple[dict, list[dict], list[list[str]]]]:
    """Each group with its rows in their slots and its levels."""
    for batch in batches:
        for i in range(batch.num_rows):
            group = batch.slice(i, 1).to_pylist()[0]
            slots = [None] * len(group["rows"])
            for r in group["rows"]:
                slots[r["slot"]] = r
            yield group, slots, _levels([r["node"] for r in slots], group["size"], levels)


def _grow(nodes: DataFrame, largest: int, at_once: int) -> tuple[list[DataFrame], DataFrame]:
    """Reduce trees of at most ``largest`` nodes (tree, place, size, node, ...),
    ``at_once`` levels in each round.

    Returns the groups of each round, and (tree, node) with the root of each tree.
    """
    width, rounds = FAN ** at_once, []
    schema = f"tree {nodes.schema['tree'].dataType.simpleString()}, place long, size long, node string"

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, _, levels in _groups(batches, at_once):
            yield pa.RecordBatch.from_pylist(
                [{"tree": group["tree"], "place": group["place"], "size": -(-group["size"] // width), "node": levels[-1][0]}],
                group_schema)

    group_schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("node", pa.string())])
    while True:
        own = [c for c in nodes.columns if c not in ("tree", "place", "size")]
        rounds.append(materialize(
            nodes.groupBy("tree", F.expr(f"place div {width}").alias("place"), "size")
            .agg(F.collect_list(F.struct(F.expr(f"cast(place % {width} as int)").alias("slot"), *own)).alias("rows"))))
        nodes = rounds[-1].mapInArrow(reduce, schema)
        largest = -(-largest // width)
        if largest <= 1:
            return rounds, nodes.select("tree", "node")


def _descend(groups: DataFrame, above: DataFrame, kept: dict[str, pa.DataType], at_once: int) -> DataFrame:
    """The proof of every row of ``groups``, from the proofs (tree, place, proof)
    of the groups themselves; keeps the columns ``kept`` of the rows."""
    step = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    fields = pa.schema([("tree", pa.string()), ("place", pa.int64()), *kept.items(), ("proof", step)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, slots, levels in _groups(batches, at_once):
            first = group["place"] * FAN ** at_once
            yield pa.RecordBatch.from_pylist(
                [{"tree": group["tree"], "place": first + i, **{k: r[k] for k in kept}, "proof": _proof(levels, i) + group["proof"]}
                 for i, r in enumerate(slots)], fields)

    columns = "".join(f"{k} {'long' if t == pa.int64() else 'string'}, " for k, t in kept.items())
    return _join(groups, above, ["tree", "place"]).mapInArrow(run, f"tree string, place long, {columns}proof {PROOF}")


def _proofs(rounds: list[DataFrame], roots: DataFrame, kept: dict[str, pa.DataType], at_once: int) -> DataFrame:
    """Carry the proofs (tree, proof) of whole trees down to the rows of the first round."""
    proofs = roots.withColumn("place", F.lit(0).cast("long"))
    for groups in reversed(rounds[1:]):
        proofs = _descend(groups, proofs, {}, at_once)
    return _descend(rounds[0], proofs, kept, at_once)


def build_manifest(docs: DataFrame, leaf: Column, received: Column | None = None, at_once: int = 6) -> DataFrame:
    """The manifest of ``docs`` (doc_id, source, ...), every row being a leaf.

    ``leaf`` is the digest of a row (see ``row_digest``), ``received`` may be
    the digest of the same document in another copy of the data, to be held
    against the manifest with ``folded_root``. ``at_once`` levels are reduced
    in one step, so groups have at most 3 ** ``at_once`` nodes.

    A source's leaves stand by rising doc_id. While a level has several nodes,
    every three neighbours (the last ones may be fewer) give the digest of their
    digests. The root of a source with one document is its leaf. Sources stand
    by name, the missing one first, and are joined in the same way. Rows without
    a doc_id come first in their source, and rows that share a doc_id stand by
    their digest; equal rows are leaves of their own. No documents, no rows.

    Returns (doc_id, leaf, received, subroot, root, proof); ``proof`` has the
    digests to the left and right of the way from leaf to root, level by level.
    """
    leaves = materialize(docs.select(F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("id"),
                                     leaf.alias("node"), (F.lit(None).cast("string") if received is None else received).alias("received")))
    nodes = placed(leaves)
    largest = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    rounds, subroots = _grow(nodes, largest, at_once)
    subroots = materialize(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"))
    each = F.struct(F.col("source").isNotNull().alias("known"), F.coalesce("source", F.lit("")).alias("source"))
    sources = ordinal_within(subroots, ["tree"], ["source"], each, out="ordinal")
    number = subroots.count()
    joined, root = _grow(sources.select("tree", (F.col("ordinal") - 1).alias("place"), F.lit(number).cast("long").alias("size"),
                                        "source", "node"), number, at_once)
    root = materialize(root)
    proofs = materialize(_proofs(joined, root.select("tree", F.array().cast(PROOF).alias("proof")),
                                 {"source": pa.string(), "node": pa.string()}, at_once))
    rows = _proofs(rounds, proofs.select(F.col("source").alias("tree"), "proof"),
                   {"id": pa.int64(), "node": pa.string(), "received": pa.string()}, at_once)
    rows = _join(rows, proofs.select(F.col("source").alias("tree"), F.col("node").alias("subroot")), ["tree"])
    return rows.crossJoin(F.broadcast(root.select(F.col("node").alias("root")))).select(
        F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "received", "subroot", "root", "proof")
