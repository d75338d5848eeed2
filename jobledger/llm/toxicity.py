"""Toxic text found by subword embeddings and a linear softmax layer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.packed import NOT_WORD, byte_codes, keep_texts, pieces, words

GRAMS = (3, 4, 5)
TABLE_BITS = 18
PASSAGE_WORDS = 16

_CASELESS = np.arange(256)
_CASELESS[NOT_WORD] = 0x20
_CASELESS[ord("A"):ord("Z") + 1] += 32


def subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The character n-grams of texts, cut into passages.

    Returns a (len(GRAMS), bytes) array of n-gram numbers (-1 where the n bytes
    are not part of one word with the spaces around it), the first byte of each
    passage, and the text of each passage. A text's passages have nearly equal
    numbers of words, ``PASSAGE_WORDS`` or fewer.
    """
    split = words(texts, NOT_WORD)
    first = split.first_word()
    count = np.diff(first)
    n_passages = -(-count // PASSAGE_WORDS)
    text = np.repeat(np.arange(len(texts)), n_passages)
    nth = np.arange(len(text)) - (np.cumsum(n_passages) - n_passages)[text]
    start = split.start[first[text] + nth * count[text] // n_passages[text]] - 1
    data = _CASELESS[split.data]
    spaces = np.cumsum(data == 0x20, dtype=np.int32)
    ids = np.full((len(GRAMS), len(data)), -1, np.int32)
    for row, n in zip(ids, GRAMS):
        size = len(data) - n + 1
        if size > 0:
            h = np.zeros(size, np.uint64)
            for i in range(n):
                h = h * np.uint64(0x9E3779B97F4A7C15) + byte_codes(n)[data[i:i + size]]
            inside = spaces[n - 2:n - 2 + size] == spaces[:size]  # no space but the first and last byte
            row[:size][inside] = (h >> np.uint64(64 - TABLE_BITS)).astype(np.int32)[inside]
    return ids, start, text


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram adds to the margin of the toxic class, and the margin's
    offset and scale for whole texts."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """The margin of each text's most toxic passage; the bias without words."""
        ids, start, text = subwords(texts)
        out = np.full(len(texts), self.bias)
        if len(start):
            total = np.add.reduceat(np.append(self.weights, 0)[ids].sum(0), start)
            grams = np.add.reduceat((ids >= 0).sum(0), start)
            best = np.full(len(texts), -np.inf)
            np.maximum.at(best, text, total / np.maximum(grams, 1) + self.bias)
            out = np.where(np.isfinite(best), best, out)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.margins(texts) + self.shift, -30, 30)))


def _calibrated(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit scale and shift of whole-text margins by logistic regression with
    softened targets."""
    n = toxic.sum()
    target = np.where(toxic, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    middle, spread = margins.mean(), margins.std() or 1.0
    x = np.stack([(margins - middle) / spread, np.ones(len(margins))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * w)
    return ToxicityModel(model.weights, model.bias, w[0] / spread, w[1] - w[0] * middle / spread)


@dataclass(frozen=True)
class _Passages:
    """The n-grams of training passages, one passage after the other."""

    grams: np.ndarray
    start: np.ndarray
    size: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], at_once: int = 200) -> _Passages:
        grams, sizes, owners = [np.empty(0, np.int32)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for first in range(0, len(texts), at_once):
            ids, start, text = subwords(texts[first:first + at_once])
            real = ids.T >= 0
            grams.append(ids.T[real])
            sizes.append(np.add.reduceat(real.sum(1), start) if len(start) else np.empty(0, np.int64))
            owners.append(text + first)
        size = np.concatenate(sizes)
        return cls(np.concatenate(grams), np.cumsum(size) - size, size, np.concatenate(owners))

    def means(self, weights: np.ndarray, at_once: int = 1 << 15) -> np.ndarray:
        """The mean weight of each passage's n-grams."""
        out = np.zeros(len(self.size))
        for a in range(0, len(out), at_once):
            size, start = self.size[a:a + at_once], self.start[a:a + at_once]
            of = np.repeat(np.arange(len(size)), size)
            out[a:a + at_once] = np.bincount(of, weights[self.grams[start[0]:start[0] + len(of)]], len(size))
        return out / np.maximum(self.size, 1)

    def pick(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of some passages, and which of these each belongs to."""
        size = self.size[rows]
        of = np.repeat(np.arange(len(rows)), size)
        return self.grams[np.arange(len(of)) - (np.cumsum(size) - size)[of] + self.start[rows][of]], of

    def shared(self, least: int = 3) -> np.ndarray:
        """1 for n-grams that occur in ``least`` texts or more, else 0; by rarer
        ones the model would only learn single texts by heart."""
        seen = np.zeros(1 << TABLE_BITS, np.int32)
        first = np.flatnonzero(np.r_[True, self.text[1:] != self.text[:-1]]) if len(self.text) else []
        for own in np.split(self.grams, self.start[first][1:]):
            seen[np.unique(own)] += 1
        return (seen >= least).astype(np.float32)


def fit(texts: list[bytes], toxic: np.ndarray, dims: int = 8, epochs: int = 12, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax layer together on labelled texts.

    A toxic text is mostly harmless words, so in the second half of the epochs
    only its passage with the largest margin stands for it. Passages of other
    texts are all harmless; each epoch draws as many of them as the toxic texts
    have, at least a quarter of them.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 4.0 if len(toxic) and toxic.all() else -4.0)
    rng = np.random.default_rng(seed)
    passages = _Passages.of(texts)
    text, use = passages.text, passages.shared()[:, None]
    table = rng.normal(0, 0.1, (1 << TABLE_BITS, dims)).astype(np.float32) * use
    layer = rng.normal(0, 0.5, dims).astype(np.float32)
    bias, past_table, past_layer = 0.0, np.full((len(table), 1), 1e-3, np.float32), np.full(dims + 1, 1e-3)
    bad, good = np.flatnonzero(toxic[text]), np.flatnonzero(~toxic[text])
    for epoch in range(epochs):
        chosen = bad
        if epoch >= epochs // 2:
            margin = passages.means(table @ layer)
            order = bad[np.lexsort((-margin[bad], text[bad]))]
            chosen = order[np.r_[True, text[order[1:]] != text[order[:-1]]]]
        others = rng.permutation(good)[:max(len(bad), len(good) // 4)]
        rows = rng.permutation(np.r_[chosen, others])
        weigh = np.where(toxic[text], len(others) / (2.0 * len(chosen)), 1.0) if epoch else np.ones(len(text))
        batch = min(512, max(16, len(rows) // 64))
        for at in range(0, len(rows), batch):
            some = rows[at:at + batch]
            grams, of = passages.pick(some)
            n = np.maximum(passages.size[some], 1)[:, None]
            mean = np.stack([np.bincount(of, table[grams, k], len(some)) for k in range(dims)], 1) / n
            p = 1 / (1 + np.exp(-np.clip(mean @ layer + bias, -30, 30)))
            slope = (p - toxic[text[some]]) * weigh[some]
            used, place = np.unique(grams, return_inverse=True)
            back = slope[:, None] * layer / n
            step = np.stack([np.bincount(place, back[of, k], len(used)) for k in range(dims)], 1) * use[used]
            past_table[used] += (step ** 2).mean(1, keepdims=True)
            g = np.append(slope @ mean, slope.sum()) / len(some)
            past_layer += g ** 2
            table[used] -= 0.5 * step / np.sqrt(past_table[used])
            move = 0.1 * g / np.sqrt(past_layer)
            layer, bias = layer - move[:-1].astype(np.float32), bias - move[-1]
    model = ToxicityModel((table @ layer).astype(np.float32), float(bias))
    return _calibrated(model, np.concatenate([model.margins(texts[a:a + 500]) for a in range(0, len(texts), 500)]), toxic)


def train(docs: DataFrame, labels: DataFrame, keep: Column | None = None, toxic_texts: int = 1500,
          other_texts: int = 2500) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents.

    At most ``toxic_texts`` and ``other_texts`` documents of the two classes,
    those with the least hash of their doc_id, are used; ``keep`` is a condition
    on the labels' rows. Rows without a label or an id are left out.
    """
    known = labels.filter("doc_id is not null and toxic is not null")
    known = (known if keep is None else known.filter(keep)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = (known.filter("toxic = 1").orderBy(*order).limit(toxic_texts)
              .union(known.filter("toxic <> 1").orderBy(*order).limit(other_texts)))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow())
    return fit([t or b"" for t in rows["text"].to_pylist()], rows["toxic"].to_numpy() == 1)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of each row of ``docs``: the probability, from 0 to 1,
    that its text is toxic, taken from its most toxic passage. A null text
    scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(texts))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: shared.value.scores(texts) < limit)
