"""Blocking or allowing pages by their address alone."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.operators.materialize import materialize

FEATURES = ("url_length", "depth", "digit_share", "entropy", "parameters", "suffix_blocked", "suffix_known")
SUFFIX_PRIOR = 20.0


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule (verdict, host and path) fits the host and its subdomains where the
    path starts with the rule's.
    """
    rule = verdict = None
    for what, where in sorted(rules, key=lambda r: -len(r[1])):
        own, slash, start = where.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        rule = F.when(fits, where) if rule is None else rule.when(fits, where)
        verdict = F.when(fits, what) if verdict is None else verdict.when(fits, what)
    return rule, verdict


def _lexical(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    seen = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    return pages.select(
        "*", F.length(url).alias("url_length"),
        F.regexp_count("path", F.lit("/[^/]")).alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / size).alias("digit_share"),
        F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                    lambda total, c: total - F.when(seen(c) > 0, seen(c) * F.log2(seen(c))).otherwise(0.0)).alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^?&#]")).alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], trees: int = 10, depth: int = 4) -> DataFrame:
    """A verdict, block or allow, for each page.

    The longest fitting rule decides. URLs that a rule decides also train
    gradient-boosted trees, which decide the others by length, depth, digits,
    entropy, parameters, and how often URLs with the same host suffix are
    blocked. Without URLs of both verdicts to learn from, the others take the
    only verdict there is, or are allowed.

    Returns (page_id, host, path, rule, verdict) per row of ``pages`` (page_id,
    url). A null URL has an empty host and path, and is judged by the trees.
    """
    host, path = address(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = _lexical(rows.withColumn("rule", rule).withColumn("given", verdict))
    rows = rows.withColumn("label", (F.col("given") == "block").cast("double"))
    known = rows.groupBy("suffix").agg(F.count("label").alias("n"), F.sum("label").alias("blocked"))
    # A URL's own verdict is not part of its suffix statistics.
    others, blocked = (F.coalesce(F.col(all_) - F.coalesce(own, F.lit(0)), F.lit(0.0))
                       for all_, own in (("n", F.col("label") * 0 + 1), ("blocked", F.col("label"))))
    rows = rows.join(known, "suffix").select(
        "*", ((blocked + SUFFIX_PRIOR / 2) / (others + SUFFIX_PRIOR)).alias("suffix_blocked"),
        F.log1p(others).alias("suffix_known")).drop("n", "blocked")
    rows = materialize(rows.select("page_id", "host", "path", "rule", "given", "label", *FEATURES))
    labelled = rows.filter("label is not null")
    classes = [r[0] for r in labelled.select("label").distinct().collect()]
    result = ["page_id", "host", "path", "rule"]
    if len(classes) < 2:
        return rows.select(*result, F.coalesce("given", F.lit("block" if 1.0 in classes else "allow")).alias("verdict"))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=5).fit(assemble.transform(labelled))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(assemble.transform(rows)).select(*result, F.coalesce("given", guess).alias("verdict"))
