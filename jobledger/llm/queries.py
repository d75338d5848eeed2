"""The corpus operators over one folder of tables, with production settings.

Each function takes the session and a folder with the tables ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm import language
from jobledger.llm.corpus_model import score_resemblance
from jobledger.llm.decontamination import find_leaks
from jobledger.llm.language import identify_languages
from jobledger.llm.mixing import mix_sources
from jobledger.llm.privacy import KINDS, PATTERNS, find_personal_data
from jobledger.llm.quality import judge_quality
from jobledger.llm.repeats import remove_repeats
from jobledger.llm.simhash import near_duplicates
from jobledger.llm.toxicity import score, train
from jobledger.llm.url_filter import judge_urls
from jobledger.sources.tables import read_table

FOLD = "crc32(cast(cast(doc_id as string) as binary)) % 5"
"""Labelled documents of fold 0 are held out from training."""

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their number of changed words."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal values per document, and words that reveal them.

    ``base_sha256`` fingerprints the spans of the values themselves, ``spans``
    lists all spans as kind:start:end.
    """
    found = find_personal_data(read_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
                        *(count(k).alias(f"n_{k}") for k in KINDS[len(PATTERNS):]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score per document, by a model that never saw fold 0."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels"), F.expr(f"{FOLD} <> 0"))
    return score(docs, model).select("doc_id", F.expr(f"{FOLD} = 0").alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to block by their address."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each page, by a text model of the documents' languages."""
    return identify_languages(read_table(spark, folder, "pages"), language.train(read_table(spark, folder, "documents")))


def resemblance_to_good_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles those labelled as good."""
    return score_resemblance(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), F.col("quality") == 1)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether to keep it."""
    return judge_quality(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones."""
    return remove_repeats(read_table(spark, folder, "documents"))
