"""Row numbering within large groups.

``row_number()`` over a window partitioned by export file would put a whole
file - which can hold a large share of all rows - into one task. Instead each
group is cut into buckets by value, such as the days of a file's lines. The
buckets are counted first, and a running sum over these counts - one row per
bucket - tells how many rows come before each; a window within the bucket does
the rest. As buckets depend on values alone, counting and numbering agree
without storing the rows in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.exprs import nz

LINES = 4096
"""Lines in a bucket where nothing but the line number orders them."""


def day_bucket(time: str) -> Column:
    """Buckets of lines in order of a time, nulls last, and then of ``line_no``:
    the days, and blocks of lines for those without a time."""
    return F.coalesce(F.unix_date(F.to_date(time)).cast("long"), F.lit(1 << 32) + nz(F.floor(F.col("line_no") / LINES), 0))


def ordinal_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], bucket: Column,
                   out: str = "position", units: Column | None = None) -> DataFrame:
    """Adds ``out``: 1-based row number within each ``group`` by ``order``.

    ``bucket`` cuts a group into parts small enough for one task. It must never
    fall along ``order``. Neither it nor the group columns may be null. With
    ``units``, each row stands for that many, and gets the number of its first.
    """
    g, units = list(group), F.lit(1) if units is None else units
    rows = df.withColumns({"_bucket": bucket, "_units": units.cast("long")})
    counts = rows.groupBy(*g, "_bucket").agg(F.sum("_units").alias("_n"))
    earlier = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*g, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*g, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(before, [*g, "_bucket"])
            .withColumn(out, (F.col("_before") + F.sum("_units").over(so_far) - F.col("_units") + 1).cast("long"))
            .drop("_bucket", "_units", "_before"))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int,
          spread: str, buckets: int = 64, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    Two rounds so a group with very many rows is never ranked in one task:
    first the top ``k`` inside each (group, hash of ``spread`` mod
    ``buckets``) slice, then the top ``k`` of those at most ``k x buckets``
    survivors per group. ``order`` must be a total order.
    """
    g = list(group)
    sliced = df.withColumn("_slice", F.pmod(F.hash(F.col(spread)), F.lit(buckets)))
    first = Window.partitionBy(*g, "_slice").orderBy(*order)
    survivors = sliced.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*g).orderBy(*order)
    return (survivors.withColumn(out, F.row_number().over(final)).filter(F.col(out) <= k)
            .drop("_slice", "_r"))
