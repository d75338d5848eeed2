"""Benchmark passages in training documents, also slightly changed ones.

Edit distance is hard to search by, Hamming distance is easy. A random walk
turns the first into the second (the CGK embedding): it reads a word, and a
random bit that depends on the step and the word says whether it moves on.
Two nearly equal passages walk apart at an edit and soon meet again, so most
steps read the same words. Words read at a few random steps therefore make a
hash key that near passages often share. Several walks, from several places of
each passage, find nearly all of them; the exact edit distance decides.

Short passages leave a walk no room. Their keys are all their words, and all
but one, which finds every place that differs in at most one word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.packed import NOT_WORD, keep_texts, minimizers, mix, pieces, words

WALKS = 4
STEPS = (8, 16, 32)
"""Walk lengths that give a key: about 4, 8 and 16 words."""

SAMPLES = 5
START_WORDS = 6
"""A walk starts in each run of so many words, at the word of least hash."""

WALK_WORDS = 10
"""Shorter items are searched by all their words."""

BLOCK_BYTES = 8 << 20

_RNG = np.random.default_rng(11)
_SAMPLED = [[set(_RNG.choice(n, SAMPLES, replace=False).tolist()) for n in STEPS] for _ in range(WALKS)]


def _walks(hashes: np.ndarray, start: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, keys, last words read) of each walk from the ``start`` words."""
    padded = np.append(hashes, np.zeros(max(STEPS) + 1, np.uint64))
    for walk in range(WALKS):
        bits = mix(padded ^ np.uint64(walk + 1))
        at, keys = start.copy(), [np.full(len(start), 8 * walk + i + 1, np.uint64) for i in range(len(STEPS))]
        for step in range(max(STEPS)):
            for i, n in enumerate(STEPS):
                if step in _SAMPLED[walk][i] and step < n:
                    keys[i] = keys[i] * np.uint64(0x9E3779B97F4A7C15) + padded[at]
            for i, n in enumerate(STEPS):
                if step == n - 1:
                    yield n, mix(keys[i]), at.copy()
            at += ((bits[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)


def _run_keys(hashes: np.ndarray, width: int, without: int = -1) -> np.ndarray:
    """A key of each run of ``width`` words, leaving out one of them."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, 7, np.uint64)
    for i in range(width):
        if i != without:
            out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mix(out)


def _short_keys(hashes: np.ndarray, width: int, changed: bool) -> Iterator[np.ndarray]:
    """Keys by which the runs of words meet an item of ``width`` words: equal
    ones, and if ``changed``, with a word replaced, dropped or inserted."""
    yield _run_keys(hashes, width)
    if changed:
        yield _run_keys(hashes, width - 1)
        yield from (_run_keys(hashes, width, i) for i in range(1, width - 1))
        yield from (_run_keys(hashes, width + 1, i) for i in range(1, width))


def word_edits(item: np.ndarray, region: np.ndarray) -> int:
    """The fewest words to insert, drop or replace to turn ``item`` into some
    part of ``region``."""
    column = np.arange(len(region) + 1)
    best = np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(item):
        row = best + 1
        np.minimum(row[1:], best[:-1] + (region != word), out=row[1:])
        best = np.minimum.accumulate(row - column) + column
    return int(best.min())


@dataclass(frozen=True)
class PassageIndex:
    """Keys of a bounded block of benchmark items.

    ``share`` is the part of an item's words that may be changed, ``short`` has
    the sizes of the items that are searched by all their words.
    """

    ids: list
    hashes: list[np.ndarray]
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    short: list[int]
    share: float

    @classmethod
    def of(cls, ids: list, texts: list[bytes], share: float) -> PassageIndex:
        split = words(texts, NOT_WORD)
        hashes, first = split.hashes(), split.first_word()
        items = [hashes[a:b] for a, b in zip(first, first[1:])]
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        short = set()
        for i, own in enumerate(items):
            walks = []
            if len(own) >= WALK_WORDS:
                start = minimizers(mix(own), START_WORDS)
                walks = [(n, keys[last < len(own)], start[last < len(own)]) for n, keys, last in _walks(own, start)]
                longer = any(len(k) for n, k, _ in walks if n > STEPS[0])
                found += [(k, np.full(len(k), i), s) for n, k, s in walks if n > STEPS[0] or not longer]
            if len(own) and not any(len(k) for _, k, _ in walks):
                short.add(len(own))
                without = range(-1, len(own) if int(share * len(own)) else 0)
                keys = np.unique(np.concatenate([_run_keys(own, len(own), w) for w in without]))
                found.append((keys, np.full(len(keys), i), np.zeros(len(keys), np.int64)))
        keys, item, offset = map(np.concatenate, zip(*found))
        order = np.argsort(keys, kind="stable")
        return cls(ids, items, keys[order], item[order], offset[order], sorted(short), share)

    def matches(self, texts: list[bytes]) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, about the word at which it starts) of each item
        in a text, once each, with the fewest edits."""
        split = words(texts, NOT_WORD)
        hashes, first = split.hashes(), split.first_word()
        if not len(self.keys) or not len(hashes):
            return []
        start = minimizers(mix(hashes), START_WORDS)
        known = np.zeros(1 << 20, bool)
        known[self.keys >> np.uint64(44)] = True
        hits = []
        every = np.arange(len(hashes))
        runs = ((every, keys) for n in self.short for keys in _short_keys(hashes, n, int(self.share * n) > 0))
        for start, keys in chain(((start, keys) for _, keys, _ in _walks(hashes, start)), runs):
            maybe = np.flatnonzero(known[keys >> np.uint64(44)])
            low, high = (np.searchsorted(self.keys, keys[maybe], side) for side in ("left", "right"))
            of = np.repeat(np.arange(len(maybe)), high - low)
            entry = np.arange(len(of)) - (np.cumsum(high - low) - (high - low))[of] + low[of]
            word = start[maybe[of]]
            hits.append(np.stack([split.text[word], self.item[entry], word - self.offset[entry]]))
        best, tried = {}, None
        for text, item, at in np.unique(np.concatenate(hits, axis=1), axis=1).T.tolist():
            if best.get((text, item), (1,))[0] == 0:
                continue
            own = self.hashes[item]
            allowed = int(self.share * len(own))
            if tried and tried[:2] == (text, item) and at - tried[2] <= allowed // 2:
                continue  # the last region holds this place too
            tried = text, item, at
            region = hashes[max(first[text], at - allowed):min(first[text + 1], at + len(own) + 2 * allowed + 1)]
            there = set(region.tolist())
            if sum(word not in there for word in own.tolist()) > allowed:
                continue  # each missing word takes an edit
            edits = word_edits(own, region)
            if edits <= allowed and edits < best.get((text, item), (allowed + 1,))[0]:
                best[text, item] = edits, int(at - first[text])
        return [(*pair, *found) for pair, found in best.items()]


_MARK = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
_UNSPACED = re.compile("[\u0e00-\u0eff\u0f00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
"""Characters of scripts that put no spaces between words, each taken as a word."""


def _lower(texts: list[bytes]) -> list[bytes]:
    lower = (t.decode(errors="replace").lower() for t in texts)
    return [(_UNSPACED.sub(r" \g<0> ", _MARK.sub(" ", t)) if _UNSPACED.search(t) else t).encode() for t in lower]


def _blocks(benchmark: DataFrame, share: float) -> Iterator[PassageIndex]:
    """Index the benchmark in blocks of about ``BLOCK_BYTES`` of text."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        ids.append(item_id)
        texts.append(bytes(text or b""))
        size += len(texts[-1])
        if size > BLOCK_BYTES:
            yield PassageIndex.of(ids, _lower(texts), share)
            ids, texts, size = [], [], 0
    yield PassageIndex.of(ids, _lower(texts), share)


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """Benchmark items that occur in documents.

    Texts are compared as lower-cased words without punctuation, those of
    scripts without spaces as characters. An item is in
    a document if some part of it takes at most ``share`` of the item's words
    as edits. Returns (doc_id, item_id, edits, item_words, first_word), the last
    being about the word at which the item starts, once per
    row of ``docs`` and item found; documents without an item give no row. Null
    texts and those without a word match nothing; an item of one word is in
    every text that has it. Repeated rows of either table are reported each.

    The benchmark is a set of queries put to every document: it goes to the
    tasks in blocks of bounded size, and each block is one scan of ``docs``, so
    no document is shuffled.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    context = docs.sparkSession.sparkContext

    def search(block: PassageIndex) -> DataFrame:
        shared = context.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in pieces(batches):
                rows = shared.value.matches(_lower(texts))
                text, item, edits, word = (list(x) for x in zip(*rows)) if rows else ([],) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(text, pa.int64())),
                    pa.array([shared.value.ids[i] for i in item], batch.schema.field("item_id").type),
                    pa.array(edits, pa.int64()), pa.array([len(shared.value.hashes[i]) for i in item], pa.int64()),
                    pa.array(word, pa.int64())], ["doc_id", "item_id", "edits", "item_words", "first_word"])

        return docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                           F.lit(None).cast(item_type).alias("item_id")).mapInArrow(
            run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, "
                 "edits long, item_words long, first_word long")

    found = None
    for block in _blocks(benchmark, share):
        found = search(block) if found is None else found.unionAll(search(block))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    for block in _blocks(benchmark, share):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(texts: list[bytes], shared=shared) -> np.ndarray:
            keep = np.ones(len(texts), bool)
            keep[[text for text, *_ in shared.value.matches(_lower(texts))]] = False
            return keep

        docs = keep_texts(docs, clean)
    return docs
