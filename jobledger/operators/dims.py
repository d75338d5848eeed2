"""Worker dimensions: the roster and the dated pay-rate history.

Both tables grow with the workforce, so neither is broadcast by force: Spark
chooses by the size it measures, and otherwise shuffles on the worker key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.exprs import strip

ROSTER_FLAGS = (
    "cost_assistant", "role_assistant", "subcontractor", "role_subcontractor", "ten_hour",
    "on_site_pay", "special_overhead", "zero_overhead", "management", "night",
)


class InvalidDimensionError(ValueError):
    """The roster or rate history has duplicate keys, which would multiply rows."""


def keyed_roster(roster: DataFrame) -> DataFrame:
    """Roster keyed by the trimmed worker name (case kept), flags non-null."""
    cols = [strip("worker").alias("worker"), "weekday_rate", "weekend_rate", "promoted_on"]
    cols += [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in ROSTER_FLAGS]
    return roster.select(*cols)


def rate_intervals(rate_changes: DataFrame) -> DataFrame:
    """Pay-rate history as validity intervals: ``effective_date`` inclusive to
    ``valid_to`` (the worker's next change) exclusive; the latest is open."""
    rc = rate_changes.withColumn("worker", strip("worker"))
    w = Window.partitionBy("worker").orderBy("effective_date")
    return rc.select("worker", "effective_date",
                     F.lead("effective_date").over(w).alias("valid_to"),
                     "weekday_rate", "weekend_rate")


def roster_problems(roster: DataFrame, rate_changes: DataFrame) -> DataFrame:
    """One row per problem in the worker dimensions.

    ``check`` is 'duplicate_worker', 'duplicate_rate_change',
    'unknown_rate_worker' or 'no_rate' (no weekday rate and not management);
    ``rows`` is the number of rows involved.
    """
    r = roster.select(strip("worker").alias("worker"), "weekday_rate",
                      F.coalesce("management", F.lit(False)).alias("management"))
    rc = rate_changes.select(strip("worker").alias("worker"), "effective_date")
    dup_worker = (r.groupBy("worker").agg(F.count("*").alias("rows")).filter("rows > 1")
                  .select(F.lit("duplicate_worker").alias("check"), "worker",
                          F.lit(None).cast("date").alias("effective_date"), "rows"))
    dup_change = (rc.groupBy("worker", "effective_date").agg(F.count("*").alias("rows"))
                  .filter("rows > 1")
                  .select(F.lit("duplicate_rate_change").alias("check"), "worker", "effective_date", "rows"))
    known = r.select("worker").distinct()
    unknown = (rc.join(known, "worker", "left_anti")
               .groupBy("worker", "effective_date").agg(F.count("*").alias("rows"))
               .select(F.lit("unknown_rate_worker").alias("check"), "worker", "effective_date", "rows"))
    no_rate = (r.filter(F.col("weekday_rate").isNull() & ~F.col("management"))
               .groupBy("worker").agg(F.count("*").alias("rows"))
               .select(F.lit("no_rate").alias("check"), "worker",
                       F.lit(None).cast("date").alias("effective_date"), "rows"))
    return dup_worker.unionByName(dup_change).unionByName(unknown).unionByName(no_rate)


def ensure_unique_keys(roster: DataFrame, rate_changes: DataFrame | None = None) -> None:
    """Fail before payroll when a roster key or a (worker, effective date)
    pair occurs twice; either would multiply the visits joined to it."""
    keys = roster.select(F.lit("roster").alias("dim"), strip("worker").alias("worker"), F.lit(None).cast("date").alias("day"))
    if rate_changes is not None:
        keys = keys.unionByName(rate_changes.select(F.lit("rates").alias("dim"), strip("worker").alias("worker"),
                                                    F.col("effective_date").alias("day")))
    dups = keys.groupBy("dim", "worker", "day").count().filter("count > 1").orderBy(F.desc("dim")).limit(5).collect()
    if dups and dups[0].dim == "roster":
        raise InvalidDimensionError("roster has duplicate workers: " + ", ".join(repr(x.worker) for x in dups if x.dim == "roster"))
    if dups:
        raise InvalidDimensionError(
            "rate history has duplicate changes: " + ", ".join(f"{x.worker!r} on {x.day}" for x in dups))


ROSTER_COLUMNS = ("in_roster", "weekday_rate", "weekend_rate", "promoted_on", *ROSTER_FLAGS)
"""What ``attach_roster`` adds."""


def attach_roster(visits: DataFrame, roster: DataFrame, line: str = "line_no") -> DataFrame:
    """Left-join roster attributes on the trimmed, case-sensitive worker name, to
    visits or to other rows that ``source_file`` and ``line`` tell apart.

    Adds ``in_roster``; an unlisted or null worker has every flag false and
    null rates and promotion date.
    """
    # The roster side's salt is -1 for every named worker; written as an
    # expression of the row so that it stays a join key and is not folded away.
    rs = F.when(F.col("_rw").isNull(), F.xxhash64("_rw")).otherwise(F.lit(-1).cast("long"))
    dim = (keyed_roster(roster).withColumnRenamed("worker", "_rw")
           .withColumns({"in_roster": F.lit(True), "_rs": rs}))
    # Visits without a worker match nothing; when the join shuffles, a hash
    # of the line spreads them instead of sending them all to one partition.
    salt = F.when(F.col("worker").isNull(), F.xxhash64("source_file", line)).otherwise(F.lit(-1).cast("long"))
    v = visits.withColumn("_vs", salt)
    out = v.join(dim, (v["worker"] == dim["_rw"]) & (v["_vs"] == dim["_rs"]), "left").drop("_rw", "_rs", "_vs")
    fill = {f: F.coalesce(F.col(f), F.lit(False)) for f in ROSTER_FLAGS + ("in_roster",)}
    return out.withColumns(fill)
