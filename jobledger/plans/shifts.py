"""Shift-level views: one row per shift (export file, worker, work date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.calendar import week_end
from jobledger.functions.exprs import nz, strip
from jobledger.operators.dims import rate_intervals as _rate_intervals
from jobledger.operators.dims import ensure_unique_keys, roster_problems
from jobledger.operators.ranking import top_k
from jobledger.operators.shifts import SHIFT_KEY, mark_shift_summary as _mark_summary
from jobledger.operators.shifts import shift_totals as _shift_totals
from jobledger.plans import common, jobs


def shift_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated amounts, on-site hours and time bounds per shift."""
    return common.base_shifts(spark, folder).select(
        *SHIFT_KEY, "visits", "material_cost", "material_sell", "labour", "hours", "shift_start",
        "shift_end", "first_on", "last_off", "parts_profit", "start_date")


def shift_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Shift lengths used by the pay rules."""
    return common.timed_shifts(spark, folder).select(
        *SHIFT_KEY, "total", "pre_home", "home_travel", "shift_hours", "first_to_last_hours")


def shift_pay_month(spark: SparkSession, folder: str) -> DataFrame:
    """Pay month of each shift by its start date."""
    return common.timed_shifts(spark, folder).select(*SHIFT_KEY, "start_date", "pay_month")


def mark_shift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary visit of each shift, by line number."""
    v = _mark_summary(common.sequenced(spark, folder))
    return v.filter("is_summary").select(*SHIFT_KEY, "line_no")


def office_only_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Shifts made up entirely of office visits."""
    s = _shift_totals(common.sequenced(spark, folder))
    return s.filter("office_only").select(*SHIFT_KEY, "visits", "hours")


def rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Pay-rate history as validity intervals per worker."""
    return _rate_intervals(common.tables(spark, folder).rate_changes)


def roster_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the roster and rate history that payroll must not run on."""
    t = common.tables(spark, folder)
    return roster_problems(t.roster, t.rate_changes)


def shift_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly rate each shift is paid at, and where it came from."""
    return common.paid_shifts(spark, folder).select(
        *SHIFT_KEY, "start_date", "is_weekend", F.col("rate_source").alias("source"), "rate")


def shift_pay_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Pay scheme and its basic, overtime and drive hours per shift."""
    return common.timed_shifts(spark, folder).select(
        *SHIFT_KEY, "scheme", "basic_hours", "overtime_hours", "drive_hours", "factor")


def subcontractor_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Tariff pay of subcontractor shifts."""
    from jobledger.operators.payroll import subcontractor_pay as tariff
    s = common.timed_shifts(spark, folder).filter("subcontractor")
    return s.select(*SHIFT_KEY, "seconds", tariff(nz("seconds", 0)).alias("pay"))


def shift_wages(spark: SparkSession, folder: str) -> DataFrame:
    """Basic and overtime wage, total pay and employer cost per shift."""
    return common.paid_shifts(spark, folder).select(
        *SHIFT_KEY, "basic_wage", "overtime_wage", "total_pay", "employer_cost")


def overhead_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Overhead per on-site hour of each shift."""
    return common.timed_shifts(spark, folder).select(*SHIFT_KEY, "per_hour")


def shift_overhead(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed overhead charged to each shift."""
    return common.timed_shifts(spark, folder).select(*SHIFT_KEY, "overhead")


def shift_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Total cost, labour profit and total profit per shift."""
    return common.costed_shifts(spark, folder).select(*SHIFT_KEY, "total_cost", "labour_profit", "total_profit")


def shift_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Labour and combined margin per shift."""
    return common.costed_shifts(spark, folder).select(*SHIFT_KEY, "labour_margin", "combined_margin")


def shift_bonus(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus per shift by combined margin."""
    return common.costed_shifts(spark, folder).select(*SHIFT_KEY, "combined_margin", "bonus")


def open_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday shifts with on-site work but no home time, so no pay."""
    s = common.timed_shifts(spark, folder)
    return (s.filter((F.col("scheme") == "weekday") & (F.col("hours") > 0) & F.col("shift_end").isNull())
            .select(*SHIFT_KEY, "visits", "hours", "shift_start", "last_off"))


def worker_month_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Shifts, on-site hours and visits per worker per pay month."""
    s = _shift_totals(common.sequenced(spark, folder))
    return (s.filter(F.col("worker").isNotNull() & F.col("pay_month").isNotNull())
            .groupBy("worker", "pay_month")
            .agg(F.count(F.lit(1)).alias("shifts"), F.sum("hours").alias("hours"),
                 F.sum("visits").alias("visits")))


def worker_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Share of paid shift time spent on site, per worker per pay month."""
    s = common.timed_shifts(spark, folder).filter(F.col("worker").isNotNull() & F.col("pay_month").isNotNull())
    out = s.groupBy("worker", "pay_month").agg(F.count(F.lit(1)).alias("shifts"),
                                               F.sum("hours").alias("on_site_hours"),
                                               F.sum("total").alias("shift_hours"))
    return out.withColumn("utilisation", F.when(F.col("shift_hours") != 0,
                                                F.col("on_site_hours") / F.col("shift_hours")))


def travel_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes to the first job and home, averaged over shifts."""
    s = common.timed_shifts(spark, folder).filter(F.col("worker").isNotNull() & F.col("pay_month").isNotNull())
    to_first = F.timestamp_diff("SECOND", F.col("shift_start"), F.col("first_on")) / 60.0
    to_home = F.timestamp_diff("SECOND", F.col("last_off"), F.col("shift_end")) / 60.0
    s = s.withColumns({"_f": F.when(to_first >= 0, to_first), "_h": F.when(to_home >= 0, to_home)})
    return s.groupBy("worker", "pay_month").agg(
        F.count(F.lit(1)).alias("shifts"), F.avg("_f").alias("avg_to_first"), F.avg("_h").alias("avg_to_home"),
        F.count("_f").alias("counted_first"), F.count("_h").alias("counted_home"))


def monthly_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Shifts, wages, employer cost and bonus per worker per pay month."""
    s = common.costed_shifts(spark, folder).filter(F.col("worker").isNotNull() & F.col("pay_month").isNotNull())
    return s.groupBy("worker", "pay_month").agg(
        F.count(F.lit(1)).alias("shifts"), F.sum("basic_wage").alias("basic_wage"),
        F.sum("overtime_wage").alias("overtime_wage"), F.sum("total_pay").alias("total_pay"),
        F.sum("employer_cost").alias("employer_cost"), F.sum("bonus").cast("double").alias("bonus"))


def overtime_by_pay_week(spark: SparkSession, folder: str) -> DataFrame:
    """Overtime, weekend and drive hours per worker per Tuesday-to-Monday week."""
    s = common.timed_shifts(spark, folder).filter(F.col("worker").isNotNull() & F.col("start_date").isNotNull())
    sc = F.col("scheme")
    return s.groupBy("worker", week_end("start_date").alias("week_end")).agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum(F.when(sc == "weekday", F.col("overtime_hours")).otherwise(0.0)).alias("weekday_overtime"),
        F.sum(F.when(sc == "weekend", F.col("overtime_hours")).otherwise(0.0)).alias("weekend_hours"),
        F.sum("drive_hours").alias("drive_hours"))


def rate_change_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Shifts paid at each pay rise and their wage cost."""
    iv = _rate_intervals(common.tables(spark, folder).rate_changes)
    s = (common.paid_shifts(spark, folder).filter(F.col("rate_source") == "change")
         .groupBy(F.col("worker"), F.col("rate_effective").alias("effective_date"))
         .agg(F.count(F.lit(1)).alias("shifts"), F.sum("total_pay").alias("total_pay"),
              F.sum("employer_cost").alias("employer_cost")))
    out = iv.select("worker", "effective_date").join(s, ["worker", "effective_date"], "left")
    return out.select("worker", "effective_date", nz("shifts", 0).alias("shifts"),
                      nz("total_pay").alias("total_pay"), nz("employer_cost").alias("employer_cost"))


def payroll_by_role_month(spark: SparkSession, folder: str) -> DataFrame:
    """Wage bill per role per pay month; a shift's role is its summary visit's."""
    v = common.costed_visits(spark, folder).filter("is_summary")
    v = v.filter(F.col("shift_pay_month").isNotNull())
    return v.groupBy("role", F.col("shift_pay_month").alias("pay_month")).agg(
        F.count(F.lit(1)).alias("shifts"), F.count_distinct("worker").alias("workers"),
        F.sum("shift_total_pay").alias("total_pay"), F.sum("shift_employer_cost").alias("employer_cost"))


def night_work_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Night versus day shifts, workers, hours and pay per pay month."""
    s = common.paid_shifts(spark, folder).filter(F.col("pay_month").isNotNull())
    s = s.withColumn("shift_type", F.when(F.col("night"), "Night").otherwise("Day"))
    return s.groupBy("pay_month", "shift_type").agg(
        F.count(F.lit(1)).alias("shifts"), F.count_distinct("worker").alias("workers"),
        F.sum("hours").alias("hours"), F.sum("total_pay").alias("total_pay"))


def bonus_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Shifts and bonus paid per pay month and bonus band."""
    s = common.costed_shifts(spark, folder).filter(F.col("pay_month").isNotNull())
    out = s.groupBy("pay_month", "bonus").agg(F.count(F.lit(1)).alias("shifts"),
                                              F.count_distinct("worker").alias("workers"))
    return out.withColumn("amount", (F.col("bonus") * F.col("shifts")).cast("long"))


def top_engineers_by_profit(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most profitable workers of each pay month by shift profit."""
    s = common.costed_shifts(spark, folder).filter(F.col("worker").isNotNull() & F.col("pay_month").isNotNull())
    per = s.groupBy("pay_month", "worker").agg(F.count(F.lit(1)).alias("shifts"),
                                               F.sum("total_profit").alias("profit"))
    top = top_k(per, ["pay_month"], [F.col("profit").desc(), F.col("worker")], k, "worker")
    return top.select("pay_month", F.col("rank").cast("int").alias("rank"), "worker", "shifts", "profit")


def approx_shift_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of shift length and on-site
    hours per pay month (Greenwald-Khanna sketches, 0.1% rank error)."""
    s = common.timed_shifts(spark, folder).filter(F.col("pay_month").isNotNull())
    acc = 1000
    return s.groupBy("pay_month").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.percentile_approx("total", 0.5, acc).alias("p50_total"),
        F.percentile_approx("total", 0.9, acc).alias("p90_total"),
        F.percentile_approx("hours", 0.5, acc).alias("p50_hours"),
        F.percentile_approx("hours", 0.9, acc).alias("p90_hours"))


LEDGER_COLUMNS = (
    "source_file", "worker", "work_date", "pay_month", "visits", "hours", "shift_hours", "total_pay",
    "employer_cost", "overhead", "total_cost", "labour_profit", "total_profit", "combined_margin", "bonus",
)


def ledger_rows(raw_visits: DataFrame, roster: DataFrame, rate_changes: DataFrame) -> DataFrame:
    """One row per shift with hours, pay, cost, profit and bonus."""
    ensure_unique_keys(roster, rate_changes)
    return jobs.costed_shifts(jobs.allocated(raw_visits, roster, checked=True), roster, rate_changes, checked=True).select(*LEDGER_COLUMNS)


def worker_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rate interval of each worker, the roster's rate before the first
    change included, with the shifts, on-site hours and paid hours in it."""
    t = common.tables(spark, folder)
    changes = _rate_intervals(t.rate_changes).withColumnRenamed("effective_date", "valid_from")
    first = changes.groupBy("worker").agg(F.min("valid_from").alias("valid_to"))
    base = (t.roster.select(strip("worker").alias("worker"), "weekday_rate", "weekend_rate").join(first, "worker", "left")
            .withColumn("valid_from", F.lit(None).cast("date")))
    intervals = base.unionByName(changes)
    used = common.paid_shifts(spark, folder).filter("rate_source <> 'none'").groupBy(
        F.col("worker").alias("_w"), F.col("rate_effective").alias("_from")).agg(
        F.count(F.lit(1)).alias("shifts"), F.sum("hours").alias("hours"),
        F.sum(F.when(F.col("scheme") == "subcontractor", 0.0).otherwise(
            nz("basic_hours") + nz("overtime_hours") + nz("drive_hours"))).alias("paid_hours"))
    out = intervals.join(used, (F.col("worker") == F.col("_w")) & F.col("valid_from").eqNullSafe(F.col("_from")), "left")
    return out.select("worker", "valid_from", "valid_to", "weekday_rate", "weekend_rate", nz("shifts", 0).alias("shifts"),
                      nz("hours").alias("hours"), nz("paid_hours").alias("paid_hours"))


def row_cost_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per shift: visit row costs added back against the shift's total cost.

    Grouped on the shift join key the costed visits are already partitioned
    by, so it needs no further shuffle.
    """
    from jobledger.functions.exprs import r2
    from jobledger.operators.shifts import SHIFT_JOIN_KEY
    v = common.costed_visits(spark, folder)
    g = v.groupBy(*SHIFT_JOIN_KEY).agg(
        F.any_value("worker").alias("worker"), F.any_value("work_date").alias("work_date"),
        F.count(F.lit(1)).alias("visits"), F.any_value("shift_total_cost").alias("total_cost"),
        F.sum("row_cost").alias("allocated"), F.any_value("shift_seconds").alias("_s"))
    g = g.withColumn("gap", r2(F.col("total_cost") - F.col("allocated")))
    within = (F.when(F.col("_s") > 0, F.abs("gap") <= F.col("visits") * 0.005 + 1e-9)
              .otherwise(F.col("gap") == F.col("total_cost")))
    return g.select(*SHIFT_KEY, "visits", "total_cost", "allocated", "gap", within.alias("within"))
