"""Hard negatives for contrastive training: rows of another label that score
nearly as high against an anchor as a row of its own label does.

The search is Fagin's threshold algorithm. Each block of rows keeps one sorted
list per dimension. An anchor reads the lists from the end that its component's
sign favours, scores every row it meets in full, and stops once no unread row
can reach the results: the sum of what the lists offer at their present depth
bounds every unread score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.operators.materialize import materialize

SCALE = 256
"""Components are rounded down to this fraction of one, so that scores are integers."""

ANCHORS_AT_ONCE = 4096
"""Anchors sent to all tasks at once; more are searched in further passes."""

FIRST_DEPTH = 16


def _top(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, ties by the smaller id."""
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - k)[len(rows) - k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def search(values: np.ndarray, order: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
           windows: list[tuple[float, float]], k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The best ``k`` allowed rows of each window of scores (both ends included).

    ``order`` has the rows of each dimension by rising value. Returns the row
    numbers per window, best first, and the scores of the rows that were read.
    """
    n, used = len(values), np.flatnonzero(anchor)
    scores, read, weights = np.zeros(n, values.dtype), np.zeros(n, bool), anchor[used]
    falling, rising = used[weights > 0], used[weights < 0]
    depth = 0 if len(used) else n
    if depth == n:
        read[:] = True  # an anchor of zeros scores 0 with every row
    while depth < n:
        reach = min(n, max(FIRST_DEPTH, 4 * depth))
        met = read.copy()
        met[order[falling, n - reach:n - depth]] = True
        met[order[rising, depth:reach]] = True
        new = np.flatnonzero(met & ~read)
        scores[new], read, depth = values[new] @ anchor, met, reach
        if read.all():
            break
        bound = (values[order[falling, n - depth], falling] @ anchor[falling]
                 + values[order[rising, depth - 1], rising] @ anchor[rising])
        above = scores[read & allowed & (scores > bound)]
        if all(bound < low or np.count_nonzero((above >= low) & (above <= high)) >= k for low, high in windows):
            break
    candidates = np.flatnonzero(read & allowed)
    own = scores[candidates]
    return [_top(candidates[(own >= low) & (own <= high)], scores, ids, k) for low, high in windows], scores


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, labels, vectors and sorted lists of the rows with ``width`` components."""
    for batch in batches:
        batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), width))
        if batch.num_rows:
            values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, width)
            yield batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), values, np.argsort(values.T, axis=1)


def _searched(rows: DataFrame, anchors: dict[int, list[tuple]], same_label: bool, k: int) -> DataFrame:
    """Search all rows for each anchor. ``anchors`` has, by number of components,
    (id, label, vector, windows); a window is (row it belongs to, its score, low, high)."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, own in shared.value.items():
                largest = max(np.abs(a[2].astype(float)).max(initial=0) for a in own)
                for ids, labels, values, order in _blocks([batch], width):
                    # Products of doubles are exact below 2**53, and faster.
                    exact = largest * np.abs(values.astype(float)).max(initial=0) * width < 2 ** 53
                    values, found = values.astype(float if exact else np.int64), []
                    for anchor, label, vector, windows in own:
                        allowed = (labels == label) & (ids != anchor) if same_label else labels != label
                        tops, scores = search(values, order, ids, allowed, vector.astype(values.dtype),
                                              [w[2:] for w in windows], k)
                        for (of, base, _, _), top in zip(windows, tops):
                            found += [(anchor, of, base, i, s) for i, s in zip(ids[top].tolist(), scores[top].tolist())]
                    columns = zip(*found) if found else [[]] * 5
                    yield pa.RecordBatch.from_arrays([pa.array(map(int, c), pa.int64()) for c in columns],
                                                     ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = rows.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def comparable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with whole numbers as
    components: those with an id, a label and a vector of finite numbers. Of rows
    that repeat a vec_id, the one with the least label and vector stands for all."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
            .select("vec_id", "row.*"))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """Hard negatives of each anchor, one set for each of its nearest positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a
    condition on ``vec_id`` that chooses the anchors. A row's score is its inner
    product with the anchor. The positives are the ``positives`` other rows of
    the anchor's label with the highest scores; the negatives of a positive are
    the ``negatives`` rows of other labels that score highest between
    ``least_percent`` of the positive's score and all of it. Ties go to the
    smaller vec_id.

    All rows are searched for all anchors, which are sent out in groups of
    limited size. See ``comparable`` for the rows that take part; vectors with
    another number of components than the anchor's never match it. A positive
    without such negatives gives no rows, nor does an empty table. Scores are
    64-bit integers.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    rows = materialize(comparable(vectors))
    chosen = rows.filter(anchors)
    passes, results = -(-chosen.count() // ANCHORS_AT_ONCE), []
    for part in range(max(1, passes)):
        own = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, passes))) == part).toArrow().to_pylist()
        base, by_width = {r["vec_id"]: (r["vec_id"], r["label"], np.array(r["vector"], np.int64)) for r in own}, {}
        for a in base.values():
            by_width.setdefault(len(a[2]), []).append((*a, [(0, 0, -np.inf, np.inf)]))
        windows = {}
        for r in _searched(rows, by_width, True, positives).toArrow().to_pylist():
            low, high = -(-r["score"] * least_percent // 100), r["score"]
            if low <= high:
                windows.setdefault(r["anchor_id"], []).append((r["vec_id"], r["score"], low, high))
        by_width = {}
        for a, own in windows.items():
            by_width.setdefault(len(base[a][2]), []).append((*base[a], own))
        found = _searched(rows, by_width, False, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))
        results.append(materialize(found) if passes > 1 else found)
    while len(results) > 1:
        results = [a.unionAll(b) for a, b in zip(results[::2], results[1::2])] + results[len(results) & ~1:]
    return results[0]
