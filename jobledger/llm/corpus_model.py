"""How much more a text resembles a target collection than the whole corpus.

The cross-entropy difference of two word models with one vocabulary: both count
words and pairs of neighbouring words, one in the target texts, one in all
texts. The counts grow with the corpus, so they are never gathered: texts are
dealt into blocks, each block sends its different words and pairs to the shards
that sum them, and gets the sums back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.packed import NOT_WORD, mix, words

BLOCK_BYTES = 4 << 20
"""Text in a block, on average; one longer text is in a block as a whole."""

SHARD_BYTES = 4 << 20
"""Text whose words and pairs are summed in one shard, on average."""

OWN = 0.9
"""Weight of a word's own frequency; the rest is the shorter estimate's."""

PRIOR = 4.0
"""Occurrences that the estimate without the word before counts for."""

NEW = 2.0 ** -20
"""Chance of a word that no other text has."""

TOTAL, FIRST = 0, 2
"""Stand for any word, and for the beginning of a text as the word before."""


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """48-bit hashes of each word and of its pair with the word before, and the
    text of each. Words are even, pairs odd; ASCII letters count in any case."""
    split = words([t.lower() for t in texts], NOT_WORD)
    word = split.hashes()
    before = np.r_[np.uint64(FIRST), word[:-1]]
    before[np.flatnonzero(np.diff(split.text, prepend=-1))] = FIRST
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + word)
    return word >> np.uint64(16) & ~np.uint64(1), pair >> np.uint64(16) | np.uint64(1), split.text


def _distinct(word: np.ndarray, pair: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different grams of a block in order, with that of each word, pair and
    beginning, and of one ``TOTAL`` per word; and the text of each of these."""
    starts = text[np.flatnonzero(np.diff(text, prepend=-1))]
    every = np.concatenate([word, pair, np.full(len(starts), FIRST, np.uint64)])
    grams, of = np.unique(np.r_[np.uint64(TOTAL), every], return_inverse=True)
    return grams, of[1:], np.concatenate([text, text, starts])


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes of equal rank side by side, leaving out the ranks
    that none needs; shuffles compress the rest well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    planes = np.frombuffer(data, np.uint8).reshape(-1, n)
    out[:, :len(planes)] = planes.T
    return out.view("<u8").ravel().astype(np.int64)


def _texts(docs: pa.Table, chosen: pa.Table) -> tuple[list[bytes], np.ndarray]:
    """The texts of a block, and which of them belong to the target."""
    wanted = pc.is_in(docs.column("doc_id"), pc.drop_null(chosen.column("chosen")), skip_nulls=True)
    return [t or b"" for t in docs.column("text").to_pylist()], wanted.to_numpy()


_COUNTS = "shard long, block long, size long, grams binary, n binary, target binary"
_SUMS = "block long, shard long, size long, n binary, target binary"
_SCORES = "doc_id long, words long, target_loss double, corpus_loss double, difference double"


def _none(schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")]).empty_table()


def _counter(shards: int):
    def count(docs: pa.Table, chosen: pa.Table) -> pa.Table:
        """A block's different grams and how often they occur, by shard."""
        if not len(docs):
            return _none(_COUNTS)
        texts, target = _texts(docs, chosen)
        word, pair, text = _grams(texts)
        grams, of, source = _distinct(word, pair, text)
        n, wanted = np.bincount(of, minlength=len(grams)), np.bincount(of, target[source], len(grams)).astype(np.int64)
        n[0], wanted[0] = len(word), np.count_nonzero(target[text])
        shard = (grams >> np.uint64(16)) * np.uint64(shards) >> np.uint64(32)
        cuts, block, rows = np.r_[0, np.flatnonzero(np.diff(shard)) + 1, len(grams)], docs.column("block")[0].as_py(), []
        for a, b in zip(cuts, cuts[1:]):
            rows.append((int(shard[a]), block, int(b - a), _pack(np.diff(grams[a:b], prepend=np.uint64(0))), _pack(n[a:b]), _pack(wanted[a:b])))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _none(_COUNTS).schema)], schema=_none(_COUNTS).schema)
    return count


def _sum(table: pa.Table) -> pa.Table:
    """Sum a shard's grams over all blocks, and answer each block in its order."""
    size = table.column("size").to_numpy()
    cuts = np.r_[0, np.cumsum(size)]
    column = lambda name: [_unpack(d.as_py(), n) for d, n in zip(table.column(name), size)]
    _, of = np.unique(np.concatenate([np.cumsum(g) for g in column("grams")]), return_inverse=True)
    out = table.select(["block", "shard", "size"])
    for name in ("n", "target"):
        total = np.bincount(of, np.concatenate(column(name)))[of]
        out = out.append_column(name, pa.array([_pack(total[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()))
    return out


def _chances(n: np.ndarray, own: np.ndarray, words_: int, all_words: float, own_words: np.ndarray, text: np.ndarray,
             history: np.ndarray, shorter: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each word alone, and after the word before, in a collection
    without the text itself. ``n`` and ``own`` count words, pairs and beginnings."""
    rest = np.maximum(n - own, 0)
    others = np.maximum(all_words - own_words, 0)[text]
    alone = np.where(others > 0, OWN * rest[:words_] / np.maximum(others, 1) + (1 - OWN) * shorter, shorter)
    return alone, (rest[words_:2 * words_] + PRIOR * alone) / (rest[history] + PRIOR)


def _score(docs: pa.Table, sums: pa.Table) -> pa.Table:
    """Losses of a block's texts, from the sums of its grams."""
    if not len(docs):
        return _none(_SCORES)
    texts, target = _texts(docs, sums)
    sums = sums.filter(pc.is_valid(sums.column("shard")))
    word, pair, text = _grams(texts)
    grams, of, source = _distinct(word, pair, text)
    sums = sums.sort_by("shard")
    sizes = sums.column("size").to_pylist()
    counts = [np.concatenate([_unpack(d.as_py(), n) for d, n in zip(sums.column(c), sizes)]) for c in ("n", "target")]
    # How often the text itself has each gram.
    _, same, times = np.unique(source * np.int64(len(grams)) + of, return_inverse=True, return_counts=True)
    own, length = times[same], np.bincount(text, minlength=len(texts))
    # The word before is the one at the place before, or a beginning.
    first = np.flatnonzero(np.diff(text, prepend=-1))
    history = np.arange(len(word)) - 1
    history[first] = 2 * len(word) + np.arange(len(first))
    alone, after = _chances(counts[0][of], own, len(word), counts[0][0], length, text, history, NEW)
    _, wanted = _chances(counts[1][of], own * target[source], len(word), counts[1][0], length * target, text, history, alone)
    none, losses = length == 0, []
    for chance in (wanted, after):
        losses.append(np.bincount(text, -np.log2(chance), len(texts)) / np.maximum(length, 1))
    return pa.table([docs.column("doc_id"), pa.array(length.astype(np.int64)),
                     *(pa.array(x, mask=none) for x in (*losses, losses[0] - losses[1]))],
                    ["doc_id", "words", "target_loss", "corpus_loss", "difference"])


def score_resemblance(docs: DataFrame, labels: DataFrame, wanted: Column) -> DataFrame:
    """Score each document by how much it resembles the target documents.

    The target are all documents with a row of ``labels`` for which ``wanted``
    holds; the background is every document. A word's chance follows from the
    word before it, its own frequency, and, in the target model, its frequency in
    the corpus, so both models know the same words. A document is scored by the
    counts of all others, or it would resemble a target that it belongs to.

    Returns (doc_id, words, target_loss, corpus_loss, difference) per row of
    ``docs``, in bits per word; the lower the difference, the nearer the target.
    Null and empty texts have no words, and null losses. Without any target
    documents, the target model knows the corpus's words by their frequency
    alone. Text without spaces or ASCII marks between words is one word.
    Documents that share a doc_id are in one block; those without one are not.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = size // BLOCK_BYTES + 1, size // SHARD_BYTES + 1
    block = lambda key: F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")
    texts = docs.select(block(F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id())),
                        F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    # The target's ids go to the blocks of their texts, so that no text moves for them.
    chosen = labels.filter(wanted).select(F.col("doc_id").cast("long").alias("chosen")).distinct().select(block("chosen"), "chosen")
    counts = texts.groupBy("block").cogroup(chosen.groupBy("block")).applyInArrow(_counter(shards), _COUNTS)
    sums = counts.groupBy("shard").applyInArrow(_sum, _SUMS).unionByName(chosen, allowMissingColumns=True)
    return texts.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(_score, _SCORES)
