"""Recall attribution: which engineer's earlier work a recall visit revisits.

Within a job family (file and base job), visits are ordered by suffix
number, worker, travel time and line. A recall visit by a non-assistant is
attributed to the nearest earlier eligible visit (a non-assistant with a
name); earlier recalls count too.

Skew-safe two-level scan. A family can be very large, so it is never one
window partition:

1. Inside each suffix chunk (the partition shared with the job windows) an
   ordered window finds the nearest eligible visit before each row.
2. Each chunk is reduced to one row - its last eligible worker - and a
   running "last non-null" over the chunks of the family supplies the
   carry-in for rows with no candidate inside their own chunk. That scan is
   itself split by suffix blocks, so no task holds a whole family even at
   chunk granularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.exprs import norm
from jobledger.operators.allocation import chunk_keys

SEQ_BLOCK = 1024

RECALL_COLUMNS = ("_prev", "_chunk_last", "_chunk_head")
"""What ``recall_candidates`` adds for ``attribute_recalls``."""


def _carry_in(visits: DataFrame) -> DataFrame:
    """Per (file, base_job, seq): the last eligible worker of all earlier
    suffix chunks of the family, as ``_carry``. Reads one row per chunk."""
    fam = ["source_file", "base_job"]
    chunks = (visits.filter(F.col("_chunk_head") & F.col("base_job").isNotNull())
              .select(*fam, "seq", "chunk_salt", "_chunk_last")
              .withColumn("_block", F.floor(F.col("seq") / SEQ_BLOCK)))
    before = Window.unboundedPreceding, -1
    in_block = Window.partitionBy(*fam, "_block").orderBy("seq").rowsBetween(*before)
    chunks = chunks.withColumn("_prev_in_block", F.last("_chunk_last", ignorenulls=True).over(in_block))
    last_in_block = F.max(F.when(F.col("_chunk_last").isNotNull(), F.struct("seq", "_chunk_last")))
    blocks = chunks.groupBy(*fam, "_block").agg(last_in_block["_chunk_last"].alias("_block_last"))
    across = Window.partitionBy(*fam).orderBy("_block").rowsBetween(*before)
    blocks = blocks.withColumn("_prev_block", F.last("_block_last", ignorenulls=True).over(across))
    return (chunks.join(blocks.select(*fam, "_block", "_prev_block"), [*fam, "_block"])
            .select(*fam, "seq", "chunk_salt",
                    F.coalesce("_prev_in_block", "_prev_block").alias("_carry")))


def _is_target() -> Column:
    target = (norm("job_type") == "RECALL") & ~F.col("is_assistant") & F.col("base_job").isNotNull()
    return F.coalesce(target, F.lit(False))


def recall_candidates(visits: DataFrame) -> DataFrame:
    """First level, inside each suffix chunk (the partition shared with the
    job windows): ``_prev``, the nearest eligible worker before each row;
    ``_chunk_last``, the chunk's last eligible worker; ``_chunk_head``, one
    row per chunk that carries it."""
    eligible = ~F.col("is_assistant") & F.col("worker").isNotNull() & (F.col("worker") != "")
    out = visits.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    ordered = (Window.partitionBy(*chunk_keys())
               .orderBy(F.col("worker").asc_nulls_last(), F.col("job_travel").asc_nulls_last(),
                        "line_no", "rid"))
    elig_worker = F.when(F.col("_eligible"), F.col("worker"))
    return out.withColumns({
        "_prev": F.last(elig_worker, ignorenulls=True).over(
            ordered.rowsBetween(Window.unboundedPreceding, -1)),
        "_chunk_last": F.max(elig_worker).over(Window.partitionBy(*chunk_keys())),
        "_chunk_head": F.row_number().over(ordered) == 1,
    }).drop("_eligible")


def attribute_recalls(visits: DataFrame) -> DataFrame:
    """Adds ``engineer_recall``; needs ``base_job``, ``seq``, ``chunk_salt``,
    ``is_assistant`` and ``worker``. Rows that are not recalls by a
    non-assistant get null. Visits already passed through
    ``recall_candidates`` (and materialized) skip the first level.

    Only recall rows without a candidate in their own chunk are joined to
    the carry-in, so the join moves a fraction of the visits.
    """
    out = visits if "_prev" in visits.columns else recall_candidates(visits)
    carry = _carry_in(out)
    needs = _is_target() & F.col("_prev").isNull()
    local = (out.filter(~needs)
             .withColumn("engineer_recall", F.when(_is_target(), F.col("_prev"))))
    carried = (out.filter(needs)
               .join(carry, ["source_file", "base_job", "seq", "chunk_salt"], "left")
               .withColumnRenamed("_carry", "engineer_recall"))
    return local.drop(*RECALL_COLUMNS).unionByName(carried.drop(*RECALL_COLUMNS))
