"""Cleans and mixes a corpus: the stages that raw documents pass in turn.

Each stage takes the session, the documents left by the stage before it and
the folder of the tables, and returns the documents for the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.decontamination import drop_leaks
from jobledger.llm.mixing import mixed_documents
from jobledger.llm.privacy import sanitise
from jobledger.llm.queries import FOLD
from jobledger.llm.simhash import keep_one_of_each
from jobledger.llm.toxicity import drop_toxic, train
from jobledger.operators.materialize import checkpoint_dir
from jobledger.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a model fitted to the labelled ones."""
    known = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return drop_toxic(docs, train(*known, F.expr(f"{FOLD} <> 0")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def privacy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and the words that reveal it, in the texts."""
    return sanitise(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", privacy),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass ``documents`` through all stages; each result is written to the
    cluster's shared checkpoint folder, read again by the next stage and then
    removed. The last one stays, as the returned frame reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(docs)}/corpus-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
        if n:
            files.delete(path(f"{folder}/{n - 1}"), True)  # written above
    return docs
