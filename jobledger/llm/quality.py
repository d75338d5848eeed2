"""Documents that stand out from their own language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.packed import byte_codes, mix, pieces, powers, word_grams, words
from jobledger.operators.materialize import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("m_length", "m_word", "m_symbols", "m_repeats")
FLOORS = (0.3, 0.25, 0.4, 0.7)
"""Least standard deviation of each measure: text varies as much by nature, and
repetition below the outright limit is no fault alone."""

WINDOW = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def text_counts(texts: list[bytes]) -> np.ndarray:
    """A row of counts for each of ``COUNTS``, a column for each text."""
    split = words(texts)
    first, n = split.first_word(), len(texts)
    edge = np.cumsum([1, *(len(t) + 1 for t in texts)])
    per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][edge])
    begun = np.zeros(len(split.data) + 1, np.int8)
    begun[split.start] += 1
    begun[split.end] -= 1
    in_word = np.cumsum(begun[:-1], dtype=np.int8).view(bool)
    chars = per_text(in_word & ((split.data & 0xC0) != 0x80))

    # Lines run between line feeds; texts are joined by these as well.
    feeds = np.flatnonzero(split.data == 0x0A)
    start, end = feeds[:-1] + 1, feeds[1:]
    held = np.r_[0, np.cumsum(in_word)]
    full = held[end] > held[start]
    start, end = start[full], end[full]
    up, down = powers(len(split.data) + 1)
    total = np.r_[np.uint64(0), np.cumsum(byte_codes(3)[split.data] * up[:len(split.data)])]
    line_text = np.searchsorted(edge, start, "right") - 1
    line = mix(mix((total[end] - total[start]) * down[start]) + line_text.astype(np.uint64))
    _, earliest = np.unique(line, return_index=True)
    again = np.bincount(line_text, minlength=n) - np.bincount(line_text[earliest], minlength=n)

    grams = word_grams(split.hashes(), WINDOW)
    whole = np.flatnonzero(split.text[:len(grams)] == split.text[WINDOW - 1:]) if len(grams) else np.empty(0, np.int64)
    _, place, times = np.unique(mix(grams[whole] + split.text[whole].astype(np.uint64)),
                                return_inverse=True, return_counts=True)
    found = whole[times[place] > 1]
    cover = np.zeros(len(split.start) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + WINDOW, -1)
    repeated = np.diff(np.r_[0, np.cumsum(np.cumsum(cover[:-1]) > 0)][first])
    return np.stack([np.diff(first), chars, per_text(SYMBOLS[split.data]), again, repeated])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in pieces(batches):
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "source")),
                                          *map(pa.array, text_counts(texts).astype(np.int64))],
                                         ["doc_id", "lang", "source", *COUNTS])


def _shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Invert each group's covariance matrix, after raising it to the floors."""
    k = len(MEASURES)
    for batch in batches:
        rows = batch.to_pylist()
        out = []
        for r in rows:
            mean = np.array([r[f"mean_{i}"] for i in range(k)])
            spread = np.array([[r[f"cross_{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)])
            spread = (spread - np.outer(mean, mean)) * r["widen"] + np.diag(np.square(FLOORS))
            out.append({"lang": r["lang"], "source": r["source"], "center": mean.tolist(),
                        "inverse": np.linalg.inv(spread).ravel().tolist()})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("lang", pa.string()), ("source", pa.string()), ("center", pa.list_(pa.float64())),
            ("inverse", pa.list_(pa.float64()))]))


def _with_distance(rows: DataFrame, shape: DataFrame) -> DataFrame:
    k = len(MEASURES)
    off = [F.col(m) - F.col("center")[i] for i, m in enumerate(MEASURES)]
    squared = sum(off[i] * off[j] * F.col("inverse")[i * k + j] for i in range(k) for j in range(k))
    own = shape.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), "center", "inverse")
    return (rows.join(own, F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("distance", squared).drop("_l", "_s", "center", "inverse"))


def judge_quality(docs: DataFrame, core: float = 0.75, steps: int = 3, cutoff: float = 50.0) -> DataFrame:
    """Count what marks poor text, and reject outliers.

    Documents with fewer than 10 words, or with more than a fifth of their words
    in repeated five-word windows, fail outright. The others of each language
    and source are measured (length, word length, symbols, repetition, on log
    scales) and compared with the group's core: the ``core`` share of them whose
    covariance matrix has the least determinant, found by repeated
    concentration steps from the medians. Documents whose squared Mahalanobis
    distance from it exceeds ``cutoff`` are rejected.

    Returns (doc_id, the counts of ``COUNTS``, base_failed, distance, kept) per
    row of ``docs``. Null texts are empty and fail; null languages and sources
    make groups of their own; a small group differs from the floors of
    natural variation alone, so it rejects only extremes.
    """
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                        F.col("text").cast("binary"))
            .mapInArrow(_counted, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)))
    per_word = lambda c: F.log1p(100 * F.col(c) / F.greatest("n_words", F.lit(1)))
    rows = materialize(rows.select(
        "*", ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        F.log1p("n_words").alias("m_length"), (F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("m_word"),
        per_word("n_symbols").alias("m_symbols"), per_word("n_repeat_words").alias("m_repeats")))
    sound = rows.filter("not base_failed")
    k = len(MEASURES)
    group = ["lang", "source"]
    schema = "lang string, source string, center array<double>, inverse array<double>"
    median = [F.percentile_approx(m, 0.5, 1000) for m in MEASURES]
    shape = sound.groupBy(*group).agg(F.array(*median).alias("center")).withColumn(
        "inverse", F.array(*(F.lit(FLOORS[i] ** -2 if i == j else 0.0) for i in range(k) for j in range(k))))
    for _ in range(steps):
        near = _with_distance(sound, materialize(shape))
        limit = near.groupBy(*(F.col(c).alias(f"_{c}") for c in group)).agg(
            F.percentile_approx("distance", core, 1000).alias("limit"))
        nearest = near.join(limit, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
                            ).filter("distance <= limit")
        shape = nearest.groupBy(*group).agg(
            *(F.avg(m).alias(f"mean_{i}") for i, m in enumerate(MEASURES)),
            *(F.avg(F.col(MEASURES[i]) * F.col(MEASURES[j])).alias(f"cross_{i}_{j}") for i in range(k) for j in range(i, k)),
            F.lit(1 / core ** 2).alias("widen")).mapInArrow(_shape, schema)
    judged = _with_distance(sound, materialize(shape)).unionByName(
        rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return judged.select("doc_id", *COUNTS, "base_failed", "distance",
                         (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"))
