"""Monthly pay runs when exports arrive late or overlap: each run pays what has
become due since the one before it.

A run need not pay everything anew. New lines change a worker's shifts only from
their own time on, and the last shift before them (which may now have an end).
So each run costs the shifts from there on twice, as they were known before the
run and as they are known now, and pays the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.functions.calendar import pay_month
from jobledger.functions.exprs import strip
from jobledger.operators.dims import ensure_unique_keys
from jobledger.operators.materialize import materialize
from jobledger.plans import common, jobs
from jobledger.plans.across_exports import staffed_together

NEVER = 1 << 20
CONTEXT = "interval 3 days"
"""Time before the last unchanged visit that is costed too, so that its shift is whole."""


def _month_number(day: Column) -> Column:
    label = pay_month(day)
    return (F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1).cast("int")


def _label(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), number % 12 + 1)


def visit_versions(visits: DataFrame, files: DataFrame) -> DataFrame:
    """Visits with the runs in which they count: from ``run``, when their export has
    come, until ``gone``, when a later export has the same visit again. Exports
    that ``files`` doesn't list have come with the first."""
    known = files.select(F.col("file_name").alias("source_file"), "modified_at", _month_number(F.to_date("modified_at")).alias("run"))
    first = known.join(visits.select("source_file").distinct(), "source_file", "left_semi").agg(F.min("run")).first()[0] or 0
    v = visits.filter("worker is not null and job_travel is not null").join(known, "source_file", "left")
    same = Window.partitionBy(strip("job_number"), "worker", "job_travel").orderBy("modified_at", "source_file", "line_no")
    again = F.when(strip("job_number").isNotNull(), F.lead(F.coalesce("run", F.lit(first))).over(same))
    return (v.withColumns({"gone": F.coalesce(again, F.lit(NEVER)), "run": F.coalesce("run", F.lit(first))})
            .filter("run < gone").drop("modified_at"))


def changed_stretches(versions: DataFrame) -> DataFrame:
    """The visits that each run must cost anew, as known before it and now
    (``known`` is 'before' or 'now'), from just before a worker's first change."""
    changes = (versions.select("worker", F.col("run").alias("pay_run"), "job_travel")
               .unionAll(versions.filter(F.col("gone") < NEVER).select("worker", "gone", "job_travel"))
               .groupBy("worker", "pay_run").agg(F.min("job_travel").alias("changed")))
    times = versions.select("worker", "run", "gone", "job_travel").join(changes, "worker").filter(
        "run <= pay_run and pay_run < gone and job_travel < changed")
    last = times.groupBy("worker", "pay_run").agg(F.max("job_travel").alias("last"))
    since = changes.join(last, ["worker", "pay_run"], "left").select(
        "worker", "pay_run", (F.coalesce("last", "changed") - F.expr(CONTEXT)).alias("since"))
    rows = versions.join(since, "worker").filter("job_travel >= since and run <= pay_run and pay_run <= gone")
    known = F.array_compact(F.array(F.when(F.col("run") < F.col("pay_run"), "before"), F.when(F.col("pay_run") < F.col("gone"), "now")))
    return rows.withColumn("known", F.explode(known)).drop("run", "gone", "since")


def pay_runs_of(visits: DataFrame, files: DataFrame, roster: DataFrame, rate_changes: DataFrame) -> DataFrame:
    """What each run pays to each worker for each month, from clean visits."""
    stretches = changed_stretches(materialize(visit_versions(visits, files)))
    export = F.concat_ws("/", F.col("pay_run").cast("string"), "known")
    shifts = jobs.paid_shifts(staffed_together(stretches, export, roster), rate_changes).filter("pay_month is not null")
    part = F.split("source_file", "/")
    pennies = F.rint(F.col("total_pay") * 100).cast("long")
    paid = (shifts.groupBy(part[0].cast("int").alias("number"), "worker", "pay_month")
            .agg(F.sum(F.when(part[1] == "now", pennies).otherwise(-pennies)).alias("pay")).filter("pay <> 0"))
    due = F.sum("pay").over(Window.partitionBy("worker", "pay_month").orderBy("number"))
    return paid.withColumn("due", due).select(
        _label(F.col("number")).alias("run"), "worker", "pay_month", (F.col("due") / 100.0).alias("due"),
        ((F.col("due") - F.col("pay")) / 100.0).alias("paid_before"), (F.col("pay") / 100.0).alias("pay"),
        (F.col("pay_month") < _label(F.col("number"))).alias("back_pay"))


def pay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pay run: the month's wages, and back pay or recoveries for earlier ones."""
    t = common.tables(spark, folder)
    ensure_unique_keys(t.roster, t.rate_changes)
    visits = common.clean(spark, folder).drop(*common.REPORT_ONLY, "customer_name")
    return pay_runs_of(visits, t.export_files, t.roster, t.rate_changes)
