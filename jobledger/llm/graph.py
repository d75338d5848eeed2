"""Connected components of links that no single machine has to hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.operators.materialize import materialize

LINKS = "a long, b long"


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each item's component, for links ``a``-``b``
    between the items 0 to ``n`` - 1."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
    return root


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by as few that connect the same nodes."""
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = roots(len(nodes), place[:len(a)], place[len(a):])
        far = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(nodes[root[far]])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it reaches.

    ``links`` has two long columns. Returns (node, label) for nodes other than
    their own label. Rounds of large-star and small-star operations: each links
    a node's neighbours to the smallest of them, until nothing changes. The
    number of links stays below that of links and nodes, a node with very many links is joined and not
    gathered, and only a count and a checksum of the links reach the driver.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b")
    links = materialize(links.mapInArrow(_forest, LINKS).distinct())
    seen = None
    while True:
        # Links run from the larger to the smaller node throughout.
        # Large star: each node's larger neighbours move to its smallest one.
        least = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        moved = links.join(least, links.b == least.n, "left").select("a", F.coalesce("m", "b").alias("b"))
        links = materialize(moved.union(least).distinct())
        # Small star: each node and its smaller neighbours move to its smallest one.
        least = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        moved = links.join(least, links.a == least.n).filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(moved.union(least).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        seen = state
