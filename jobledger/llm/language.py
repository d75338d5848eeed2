"""The language of web pages, from all that speaks for it."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.packed import NOT_WORD, byte_grams, pieces
from jobledger.llm.url_filter import address
from jobledger.operators.materialize import materialize

GRAM = 3
TABLE_BITS = 16
TEMPER = 6.0
"""Neighbouring n-grams say much the same, so their evidence counts for less."""

PRIOR = 10.0

_DROPPED = re.compile(r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
_DECLARED = re.compile(r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""")


def _numbers(text: str) -> np.ndarray:
    data = np.frombuffer(b" " + text.lower().encode(errors="replace") + b" ", np.uint8)
    data = np.where(NOT_WORD[data], 0x20, data)
    return (byte_grams(data, GRAM) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) if len(data) >= GRAM else np.empty(0, np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of character n-grams in each language."""

    languages: list[str]
    table: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray:
        return self.table[:, _numbers(text)].sum(1) / TEMPER


def train(docs: DataFrame, texts: int = 500) -> LanguageModel:
    """Fit a model on at most ``texts`` documents of each language, those with
    the least hash."""
    known = docs.filter("lang is not null and text is not null")
    languages = [r[0] for r in known.select("lang").distinct().orderBy("lang").collect()]
    counts = np.full((max(1, len(languages)), 1 << TABLE_BITS), 0.1)
    for row, lang in zip(counts, languages):
        own = known.filter(F.col("lang") == lang)
        chosen = own.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
        for (text,) in own.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").toLocalIterator():
            np.add.at(row, _numbers(text), 1)
    return LanguageModel(languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Fuse the evidence for each page's language by Bayes' rule.

    Evidence is the page's text, the language that its markup declares, a
    two-letter first part of its path, the suffix of its host, and the other
    pages of the host. How far declarations and addresses can be trusted, and which languages
    a host, its parent domain and the whole web use, is counted over all pages,
    by what their texts say; small hosts lean on their domain, and small domains
    on the whole. A page's own text is not counted as evidence of its host.

    Returns (page_id, lang, confidence, text_lang, declared, host) per row of
    ``pages`` (page_id, url, html). Null or empty pages are judged by the rest
    of the evidence; if that is equal, the language first by name wins. Without
    any language to choose from, lang is null.
    """
    names = model.languages
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw in pieces(batches):
            texts = [t.decode(errors="replace") for t in raw]
            declared = [m[1].lower() if (m := _DECLARED.search(t)) else None for t in texts]
            likely = [shared.value.log_likelihoods(html.unescape(_DROPPED.sub(" ", t))) for t in texts]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("page_id", "host", "mark", "suffix")), pa.array(declared, pa.string()),
                pa.array([(x - x.max()).tolist() for x in likely], pa.list_(pa.float64()))],
                ["page_id", "host", "mark", "suffix", "declared", "text_log"])

    host, path = address(F.col("url"))
    mark = F.nullif(F.lower(F.regexp_extract(path, "^/([A-Za-z]{2})(/|$)", 1)), F.lit(""))
    suffix = F.nullif(F.substring_index(host, ".", -1), F.lit(""))
    rows = pages.select("page_id", host.alias("host"), mark.alias("mark"), suffix.alias("suffix"), F.col("html").cast("binary").alias("text"))
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = rows.mapInArrow(read, f"page_id {kind}, host string, mark string, suffix string, declared string, text_log array<double>")
    if not names:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"),
                           F.lit(None).cast("string").alias("text_lang"), "declared", "host")
    best = F.array_position("text_log", F.array_max("text_log")).cast("int") - 1
    rows = materialize(rows.withColumn("best", best).withColumn("domain", F.substring_index("host", ".", -2)))
    n = len(names)
    tally = [F.sum((F.col("best") == i).cast("double")) for i in range(n)]
    shares = lambda own, parent: F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (own[i] + PRIOR * parent[i]) / (
        F.aggregate(own, F.lit(0.0), lambda a, b: a + b) + PRIOR))
    whole = rows.agg(F.array(*tally).alias("whole"))
    everywhere = [(x or 0) + 1.0 for x in (whole.first()[0] or [0] * n)]
    general = F.array(*(F.lit(x / sum(everywhere)) for x in everywhere))
    domains = rows.groupBy("domain").agg(F.array(*tally).alias("domain_n"))
    hosts = rows.groupBy("host").agg(F.array(*tally).alias("host_n"))
    less = lambda counts: F.transform(counts, lambda c, i: c - F.when(i == F.col("best"), 1.0).otherwise(0.0))
    # How often each language has a declaration or an address mark.
    def trust(column: str) -> DataFrame:
        kinds = F.lit(float(n + 1))
        return rows.filter(F.col(column).isNotNull()).groupBy(column).agg(F.array(*tally).alias(f"{column}_n")).select(
            column, F.transform(f"{column}_n", lambda c, i: F.log((c + 1) / (F.array(*map(F.lit, everywhere))[i] + kinds))).alias(f"{column}_log"))

    nothing = F.array(*[F.lit(0.0)] * n)
    joined = (rows.join(domains, "domain").join(hosts, "host").join(trust("declared"), "declared", "left")
              .join(trust("mark"), "mark", "left").join(trust("suffix"), "suffix", "left"))
    prior = shares(less(F.col("host_n")), shares(less(F.col("domain_n")), general))
    joined = joined.withColumn("prior", prior).withColumn("log", F.transform("text_log", lambda t, i: (
        t + F.log(F.col("prior")[i]) + F.coalesce("declared_log", nothing)[i] + F.coalesce("mark_log", nothing)[i]
        + F.coalesce("suffix_log", nothing)[i])))
    name = lambda i: F.element_at(F.array(*map(F.lit, names)), i)
    top = F.array_max("log")
    return joined.select(
        "page_id", name(F.array_position("log", top).cast("int")).alias("lang"),
        (1 / F.aggregate("log", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("log")))).alias("confidence"),
        name(F.col("best") + 1).alias("text_lang"), "declared", "host")
