"""Splitting each job's value between the visits that worked on it.

Job and family windows share one shuffle: visits are partitioned by
(``source_file``, ``base_job``, ``seq``) - one job number and its spelling
variants - which satisfies every job-level window below, while a large job
family (a framework contract can hold a tenth of all visits) is spread over
as many partitions as it has follow-up jobs. Rows without a job number have
no job to share with and are spread by a hash of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.exprs import nz, r2, strip

AMOUNTS = ("material_cost", "material_sell", "labour", "total_sell")


def job_families(visits: DataFrame) -> DataFrame:
    """``base_job`` (trimmed job number up to the first '/') and ``seq``: the
    suffix after it read as a whole number, -1 when absent or blank, 9999
    when not a number. A null job number gives null for both."""
    job = strip("job_number")
    parts = F.split(job, "/", 2)
    rest = strip(F.get(parts, 1))
    seq = (F.when(job.isNull(), F.lit(None))
           .when(rest.isNull() | (rest == ""), F.lit(-1))
           .when(rest.rlike(r"^[+-]?[0-9]+$"), F.coalesce(rest.try_cast("long"), F.lit(9999)))
           .otherwise(F.lit(9999)))
    return visits.withColumns({"base_job": F.get(parts, 0), "seq": seq.cast("long")})


CHUNK_KEYS = ("source_file", "base_job", "seq", "chunk_salt")


def chunk_keys() -> list[Column]:
    """Partition keys shared by the job and recall windows; ``chunk_salt`` is
    -1 for visits with a job number and a hash of the line otherwise."""
    return [F.col(c) for c in CHUNK_KEYS]


def with_chunk_salt(visits: DataFrame) -> DataFrame:
    """Adds ``chunk_salt`` and partitions the visits by the chunk keys, the
    one shuffle that every job and recall window then reuses."""
    salt = F.when(F.col("base_job").isNull(), F.xxhash64("source_file", "line_no")).otherwise(F.lit(-1))
    return visits.withColumn("chunk_salt", salt).repartition(*CHUNK_KEYS)


def visit_shares(visits: DataFrame) -> DataFrame:
    """Each visit's share of its job's value (job = file and untrimmed job number).

    raw_share = (worker's job seconds / job seconds) x (visit seconds /
    worker's job seconds), each factor 0 unless its divisor is positive; a
    visit without a worker on a job with time gets a null share, one without
    a job number gets 0. When any non-assistant attends, assistants' shares
    become 0 and the rest are rescaled to sum to 1 (if their sum is
    positive); jobs of assistants alone keep raw shares.
    """
    keys = chunk_keys()
    job_w = Window.partitionBy(*keys, F.col("job_number"))
    worker_w = Window.partitionBy(*keys, F.col("job_number"), F.col("worker"))
    J = F.sum("seconds").over(job_w)
    w = F.sum("seconds").over(worker_w)
    v = F.col("seconds")
    raw = (F.when(F.col("job_number").isNull(), F.lit(0.0))
           .when((J > 0) & F.col("worker").isNull(), F.lit(None))
           .otherwise(F.when(J > 0, F.try_divide(w, J)).otherwise(0.0)
                      * F.when(w > 0, F.try_divide(v, w)).otherwise(0.0)))
    out = visits.withColumn("raw_share", raw.cast("double"))
    any_eng = F.bool_or(~F.col("is_assistant")).over(job_w)
    out = out.withColumn("_any_eng", any_eng & F.col("job_number").isNotNull())
    zeroed = F.when(F.col("_any_eng") & F.col("is_assistant"), F.lit(0.0)).otherwise(F.col("raw_share"))
    out = out.withColumn("_zeroed", zeroed)
    S = F.sum("_zeroed").over(job_w)
    share = F.when(F.col("_any_eng") & (S > 0), F.col("_zeroed") / S).otherwise(F.col("_zeroed"))
    return out.withColumn("share", share).drop("_any_eng", "_zeroed")


def allocate_job_value(visits: DataFrame) -> DataFrame:
    """Material cost, material sell, labour and total sell become
    ``r2(nz(value) x share)``; a null share gives null amounts. Rounding
    remainders are not reconciled. The export amounts are kept as
    ``export_<name>``."""
    present = [c for c in AMOUNTS if c in visits.columns]
    out = visits.withColumns({f"export_{c}": F.col(c) for c in present})
    return out.withColumns({c: r2(nz(c) * F.col("share")) for c in present})
