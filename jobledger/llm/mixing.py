"""Mixing sources of documents to target weights, in whole copies."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.llm.packed import own_prefix
from jobledger.operators.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
CHUNK = 2_000
"""Documents paired in one task; what is left of each chunk meets in the next round."""


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How many words each source should give.

    ``sizes`` has (source, size) per document. The sources, ordered by code
    point with null last, take ``weights`` in turn and share the total size by
    them; a target stops at ``most`` times its source's size, and what is over
    goes to the others by weight. Returns (source, source_size, documents,
    target), one row per source.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    each = each.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (nth % len(weights) + 1).cast("int")))
    # Sources reach their limits in the order of limit to weight. The level of
    # the others rises with each source that rightly stops, so it is the largest.
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (each.withColumn("level", level).withColumn("level", F.max("level").over(everywhere))
            .select("source", "source_size", "documents",
                    F.least(limit, F.col("level") * F.col("weight")).alias("target")))


def _pivot(table: pa.Table) -> pa.Table:
    """Pair fractional documents until one is left at most.

    The words that one of a pair gains, the other loses; the direction is drawn
    so that each document's expected copies stay the same.
    """
    table = table.sort_by([("size", "descending"), ("doc_id", "ascending"), ("text_key", "ascending")])
    size, part, draw = (table.column(c).to_pylist() for c in ("size", "part", "draw"))
    held = None
    for i, p in enumerate(part):
        if not 0 < p < 1:
            continue
        if held is None:
            held = i
            continue
        s, t, q = size[held], size[i], part[held]
        up, down = min((1 - q) * s, p * t), min(q * s, (1 - p) * t)
        if draw[i] * (up + down) < down:
            first = (1 - q) * s <= p * t
            part[held], part[i] = (1.0, p - up / t) if first else (q + up / s, 0.0)
        else:
            first = q * s <= (1 - p) * t
            part[held], part[i] = (0.0, p + down / t) if first else (q - down / s, 1.0)
        if first:
            held = i
        if not 1e-12 < part[held] < 1 - 1e-12:
            part[held], held = float(round(part[held])), None
    return table.set_column(table.schema.get_field_index("part"), "part", pa.array(part, pa.float64()))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    A document's size is its number of words. Each source gives its target (see
    ``source_targets``) to within about half its longest document. All documents
    of a source expect the same number of copies; the fractions are rounded by
    pivotal sampling in chunks, and the one fractional document that a chunk
    leaves goes to the next round, up to one per source, which is rounded to
    the nearest number. Random draws are hashes, so reruns agree.

    Returns (doc_id, source, size, source_size, target, copies) per row of
    ``docs``. A null text has size 0, documents of size 0 are not taken, and
    rows with a repeated doc_id count each.
    """
    return _mixed(docs, weights, most).drop("text_key")


def _mixed(docs: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``mix_sources`` with ``text_key``, a hash of the text."""
    sizes = materialize(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text").alias("text_key"),
                                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = materialize(source_targets(sizes, weights, most).withColumnRenamed("source", "of"))
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("whole", F.floor(share)).withColumn("part", share - F.floor(share))
             .withColumn("draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text_key"), 11) / float(1 << 53))
             .withColumn("chunk", F.pmod(F.hash("doc_id", "text_key"), F.ceil(F.col("documents") / CHUNK)))
             .drop("documents"))
    chunks = targets.agg(F.ceil(F.max("documents") / CHUNK)).first()[0] or 1
    decided = None
    while True:
        state = materialize(state.groupBy("source", "chunk").applyInArrow(_pivot, state.schema))
        open_ = (F.col("part") > 0) & (F.col("part") < 1)
        if chunks == 1:
            last = state.withColumn("part", F.round("part"))
            decided = last if decided is None else decided.unionAll(last)
            return decided.select("doc_id", "text_key", "source", "size", "source_size", "target",
                                  (F.col("whole") + F.col("part")).cast("long").alias("copies"))
        done = state.filter(~open_)
        decided = done if decided is None else decided.unionAll(done)
        state = state.filter(open_).withColumn("chunk", F.floor(F.col("chunk") / CHUNK))
        chunks = -(-chunks // CHUNK)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it.
    Rows with the same doc_id, source and text share their copies evenly."""
    own = own_prefix(docs)
    key = [F.col(c).alias(f"{own}{c}") for c in ("doc_id", "source", "text_key")]
    taken = (_mixed(docs, weights, most).groupBy(*key).agg(F.avg("copies").alias(f"{own}copies")).filter(f"{own}copies > 0"))
    same = (docs["doc_id"].cast("long").eqNullSafe(F.col(f"{own}doc_id")) & docs["source"].cast("string").eqNullSafe(F.col(f"{own}source"))
            & (F.xxhash64(docs["text"]) == F.col(f"{own}text_key")))
    # Equal rows can only be told apart by where they lie.
    draw = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 11) / float(1 << 53)
    each = F.floor(F.col(f"{own}copies") + F.col(f"{own}draw")).cast("int")
    return (docs.withColumn(f"{own}draw", draw).join(taken, same)
            .withColumn(f"{own}copy", F.explode(F.array_repeat(F.lit(True), each)))
            .select(*(docs[c] for c in docs.columns)))
