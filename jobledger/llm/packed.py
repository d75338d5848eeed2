"""Many texts as one byte array, so that numpy handles a whole batch at once.

Operators that need more than Spark's expressions read their texts through
``mapInArrow``. This module cuts each Arrow batch into pieces of bounded size
and gives the word boundaries and hashes of a piece without a Python loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 2 << 20
"""Texts handled at once; one longer text is a piece of its own."""

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
"""Space and the control characters from tab to carriage return."""

NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
"""All ASCII characters but letters and digits."""

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def pieces(batches: Iterator[pa.RecordBatch], limit: int = PIECE_BYTES
           ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches so that their texts (column ``text``; null is empty) take at
    most ``limit`` bytes, or are one text."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = before = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start), [t or b"" for t in texts.slice(start, end - start).to_pylist()]
            start, before = end, int(ends[end - 1])


def own_prefix(docs: DataFrame) -> str:
    """A beginning that none of the columns of ``docs`` has, for names of one's own."""
    prefix = "_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix += "_"
    return prefix


def keep_texts(docs: DataFrame, judge: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, whatever their columns, whose texts ``judge`` approves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            yield batch.filter(pa.array(judge(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=None)
def byte_codes(seed: int) -> np.ndarray:
    """A random 64-bit code for each byte value, the same everywhere."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD) + np.uint64(seed))


HASHED_AT_ONCE = 1 << 19
"""Bytes of words hashed at once; one longer word is hashed on its own."""


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, and those of its inverse modulo 2**64."""
    table = np.ones((2, n), np.uint64)
    for row, base in zip(table, (_ODD, pow(_ODD, -1, 1 << 64))):
        have = 1
        while have < n:
            row[have:2 * have] = row[:min(have, n - have)] * np.uint64(pow(base, have, 1 << 64))
            have *= 2
    return table


_few_powers = lru_cache(maxsize=1)(lambda: powers(HASHED_AT_ONCE + 1))


@dataclass
class Words:
    """Words of a list of texts: byte ranges in ``data``, and the text of each."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    n_texts: int

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out, first = np.empty(len(self.start), np.uint64), 0
        while first < len(out):
            base = self.start[first]
            last = max(first + 1, int(np.searchsorted(self.end, base + HASHED_AT_ONCE, "right")))
            data = self.data[base:self.end[last - 1]]
            start, end = self.start[first:last] - base, self.end[first:last] - base
            up, down = _few_powers() if len(data) <= HASHED_AT_ONCE else powers(len(data) + 1)
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(byte_codes(1)[data] * up[:len(data)], out=total[1:])
            out[first:last] = mix((total[end] - total[start]) * down[start])
            first = last
        return out

    def first_word(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def words(texts: list[bytes], separators: np.ndarray = SPACES) -> Words:
    """Split texts at separator bytes (which must include the line feed)."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    inside = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, start, end, np.searchsorted(offsets, start, "right") - 1, len(texts))


def word_grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring words."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(_ODD) + hashes[i:i + n]
    return mix(out)


def byte_grams(data: np.ndarray, width: int, seed: int = 2) -> np.ndarray:
    """A hash of each run of ``width`` bytes, built by doubling."""
    h, have, out, done = byte_codes(seed)[data], 1, None, 0
    while True:
        if width & have:
            if out is None:
                out, done = h, have
            else:
                n = len(data) - done - have + 1
                out = out[:n] * np.uint64(pow(_ODD, have, 1 << 64)) + h[done:done + n]
                done += have
        if done == width:
            return out
        h = h[:-have] * np.uint64(pow(_ODD, have, 1 << 64)) + h[have:]
        have *= 2


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (``np.minimum`` or ``np.maximum``) over each ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        values = best(values[:-have], values[have:])
        have *= 2
    return best(values[:have - width or None], values[width - have:]) if width > have else values


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least hash of some ``width`` neighbours, so each
    such run has one, and equal runs have equal ones."""
    if len(hashes) < width:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.empty(0, np.int64)
    least = sliding(hashes, width, np.minimum)
    pad = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([pad, least, pad]), width, np.maximum) == hashes)
