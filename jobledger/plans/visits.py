"""Visit-level views of the jobs pipeline: one row per surviving visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.functions.calendar import pay_month
from jobledger.functions.exprs import blank_to_null, norm, nz, r2, strip
from jobledger.operators.allocation import job_families as _job_families
from jobledger.operators.cleaning import TIME_COLUMNS, parse_visit_fields as _parse
from jobledger.operators.ranking import top_k
from jobledger.operators.shifts import number_visits
from jobledger.plans import common

VISIT_KEY = ("source_file", "line_no")


def parse_visit_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines typed: timestamps from day-first or ISO text, money
    from formatted text; missing-value tokens as null."""
    v = _parse(common.tables(spark, folder).job_visits)
    return v.select(*VISIT_KEY, "job_number", "job_type", "status", "engineer", *TIME_COLUMNS,
                    "total_sell", "material_sell", "material_cost", "job_ref_1")


def clean_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled and future visits dropped, travel filled, PPM and quoted
    values fixed, labour derived, worker named."""
    return common.clean(spark, folder).select(
        *VISIT_KEY, "job_number", "job_type", "worker", *TIME_COLUMNS,
        "total_sell", "material_sell", "material_cost", "labour")


def visit_hours(spark: SparkSession, folder: str) -> DataFrame:
    """On-site seconds and hours per visit."""
    return common.clean(spark, folder).select(*VISIT_KEY, "seconds", "hours")


def fill_home_time(spark: SparkSession, folder: str) -> DataFrame:
    """Home time closed where the worker's next trip starts over the rest gap later."""
    return common.sequenced(spark, folder).select(*VISIT_KEY, "worker", "home_time", "filled")


def assign_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Work date per visit, night work after midnight moved to the previous day."""
    return common.sequenced(spark, folder).select(*VISIT_KEY, "worker", "work_date", "moved_back")


def sort_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The report's row order within each file: worker (binary order, nulls
    last), travel (nulls last), line."""
    v = common.clean(spark, folder).select(*VISIT_KEY, "worker", "job_travel", "rid")
    return number_visits(v).select(*VISIT_KEY, "position")


def assistant_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each visit's worker counts as an assistant on the visit's day."""
    return common.staffed(spark, folder).select(*VISIT_KEY, "worker", "day", "in_roster", "is_assistant")


def assign_role(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting role of each visit's worker."""
    return common.staffed(spark, folder).select(*VISIT_KEY, "worker", "role")


def shift_type(spark: SparkSession, folder: str) -> DataFrame:
    """Night or Day by the night roster."""
    return common.staffed(spark, folder).select(*VISIT_KEY, "shift_type")


def job_families(spark: SparkSession, folder: str) -> DataFrame:
    """Family and sequence number of each visit's job."""
    return _job_families(common.clean(spark, folder)).select(*VISIT_KEY, "base_job", "seq")


def visit_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit's share of its job's value."""
    return common.allocated(spark, folder).select(*VISIT_KEY, "job_number", "raw_share", "share")


def allocate_job_value(spark: SparkSession, folder: str) -> DataFrame:
    """Job amounts split across visits by share."""
    return common.allocated(spark, folder).select(
        *VISIT_KEY, "material_cost", "material_sell", "labour", "total_sell")


def attribute_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """The engineer each recall visit is attributed to."""
    return common.allocated(spark, folder).select(*VISIT_KEY, "base_job", "engineer_recall")


def _job_rollup(v: DataFrame) -> DataFrame:
    assist_zeroed = F.when(F.col("is_assistant"), F.lit(0.0)).otherwise(F.col("raw_share"))
    return (v.filter(F.col("job_number").isNotNull())
            .groupBy("source_file", "job_number")
            .agg(F.count(F.lit(1)).alias("visits"),
                 (F.sum("seconds") / F.lit(3600.0)).alias("hours"),
                 F.sum("seconds").alias("_seconds"),
                 F.max(nz("export_total_sell")).alias("job_value"),
                 F.sum("total_sell").alias("allocated"),
                 F.bool_or(~F.col("is_assistant")).alias("_any_eng"),
                 F.sum(assist_zeroed).alias("_zeroed_sum"),
                 F.bool_and(nz("share") == 0).alias("_all_zero"),
                 F.count_if(F.col("is_assistant")).alias("assistant_visits")))


def share_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: exported value against the sum allocated to its visits."""
    j = _job_rollup(common.allocated(spark, folder))
    return j.select("source_file", "job_number", "visits", "hours", "job_value", "allocated",
                    r2(F.col("job_value") - F.col("allocated")).alias("gap"))


def jobs_without_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs with a value that the split gives to nobody, and why."""
    j = _job_rollup(common.allocated(spark, folder))
    reason = (F.when(F.col("_seconds") <= 0, "no_hours")
              .when(F.col("_any_eng") & (nz("_zeroed_sum") == 0), "engineer_no_hours")
              .otherwise("other"))
    return (j.filter((F.col("job_value") != 0) & F.col("_all_zero"))
            .select("source_file", "job_number", "job_value", "visits", "assistant_visits",
                    reason.alias("reason")))


def family_recalls(spark: SparkSession, folder: str) -> DataFrame:
    """Per job family across all exports: jobs, recalls, attributions and engineers."""
    v = common.allocated(spark, folder).filter(F.col("base_job").isNotNull())
    return v.groupBy("base_job").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(strip("job_number")).alias("jobs"),
        F.count_if(norm("job_type") == "RECALL").alias("recall_visits"),
        F.count("engineer_recall").alias("attributed"),
        F.count_distinct("worker").alias("workers"),
        F.min("job_travel").alias("first_travel"),
        F.max("job_travel").alias("last_travel"))


def engineer_recall_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Recalls attributed to each engineer against their own visits, per pay month."""
    v = common.allocated(spark, folder).withColumn("pay_month", pay_month("work_date"))
    own = (v.filter(~F.col("is_assistant") & F.col("worker").isNotNull() & F.col("pay_month").isNotNull())
           .groupBy("worker", "pay_month").agg(F.count(F.lit(1)).alias("own_visits")))
    rec = (v.filter(F.col("engineer_recall").isNotNull() & F.col("pay_month").isNotNull())
           .groupBy(F.col("engineer_recall").alias("worker"), "pay_month")
           .agg(F.count(F.lit(1)).alias("recalls")))
    out = own.join(rec, ["worker", "pay_month"], "full")
    own_n, rec_n = nz("own_visits", 0), nz("recalls", 0)
    return out.select("worker", "pay_month", own_n.alias("own_visits"), rec_n.alias("recalls"),
                      F.when(own_n > 0, rec_n / own_n).alias("rate"))


def recall_lag_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the recalled engineer's latest earlier visit in the family.

    An as-of lookup done as one ordered window: the family's visits by the
    recalled engineer and the recall visits are merged per (family,
    engineer) in travel order, candidates before recalls at equal times.
    """
    v = common.allocated(spark, folder).filter(F.col("base_job").isNotNull())
    fam = ["source_file", "base_job"]
    cands = (v.filter(F.col("worker").isNotNull() & F.col("job_travel").isNotNull())
             .select(*fam, F.col("worker").alias("_who"), "job_travel",
                     F.lit(0).alias("_q"), F.lit(None).cast("long").alias("line_no"),
                     F.lit(None).cast("string").alias("engineer_recall")))
    recalls = (v.filter(F.col("engineer_recall").isNotNull() & F.col("job_travel").isNotNull())
               .select(*fam, F.col("engineer_recall").alias("_who"), "job_travel",
                       F.lit(1).alias("_q"), "line_no", "engineer_recall"))
    w = (Window.partitionBy(*fam, "_who").orderBy("job_travel", "_q")
         .rowsBetween(Window.unboundedPreceding, 0))
    merged = cands.unionByName(recalls).withColumn(
        "prior_travel", F.max(F.when(F.col("_q") == 0, F.col("job_travel"))).over(w))
    return (merged.filter(F.col("_q") == 1)
            .select(*fam[:1], "line_no", "base_job", "engineer_recall", "prior_travel",
                    F.date_diff(F.to_date("job_travel"), F.to_date("prior_travel")).alias("lag_days")))


def row_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit's share of its shift's total cost."""
    return common.costed_visits(spark, folder).select(*VISIT_KEY, "row_cost")


def visit_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per visit."""
    return common.costed_visits(spark, folder).select(
        *VISIT_KEY, F.col("visit_labour_profit").alias("labour_profit"),
        F.col("visit_parts_profit").alias("parts_profit"), F.col("visit_profit").alias("profit"))


def blank_non_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shift totals shown only on each shift's summary visit."""
    v = common.costed_visits(spark, folder)

    def only(c: str):
        return F.when(F.col("is_summary"), F.col(f"shift_{c}")).alias(c)

    return v.select(*VISIT_KEY, "is_summary", only("shift_hours"), only("total_pay"),
                    only("employer_cost"), only("total_cost"), only("bonus"))


def job_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost and profit per job number across all exports."""
    v = common.costed_visits(spark, folder).withColumn("job", strip("job_number"))
    return (v.filter(F.col("job").isNotNull()).groupBy("job").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("visits"),
        (F.sum("seconds") / F.lit(3600.0)).alias("hours"),
        F.sum("total_sell").alias("total_sell"), F.sum("labour").alias("labour"),
        F.sum("material_cost").alias("material_cost"), F.sum("material_sell").alias("material_sell"),
        F.sum("row_cost").alias("row_cost"), F.sum("visit_profit").alias("profit")))


def _customer(c: str = "customer_name"):
    return blank_to_null(c)


def customer_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit per customer per pay month."""
    v = (common.costed_visits(spark, folder)
         .withColumns({"customer": _customer(), "pay_month": pay_month("work_date")})
         .filter(F.col("pay_month").isNotNull()))
    return v.groupBy("customer", "pay_month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("source_file", "job_number").alias("jobs"),
        F.sum("total_sell").alias("total_sell"), F.sum("labour").alias("labour"),
        F.sum("row_cost").alias("row_cost"), F.sum("visit_profit").alias("profit"))


def job_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, on-site hours and allocated revenue per pay month and job type."""
    v = (common.allocated(spark, folder)
         .withColumns({"job_type": norm("job_type"), "pay_month": pay_month("work_date")})
         .filter(F.col("pay_month").isNotNull()))
    return v.groupBy("pay_month", "job_type").agg(
        F.count(F.lit(1)).alias("visits"), (F.sum("seconds") / F.lit(3600.0)).alias("hours"),
        F.sum("total_sell").alias("total_sell"))


def daily_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Workers, shifts, visits and on-site hours per work date."""
    v = common.sequenced(spark, folder).filter(F.col("worker").isNotNull() & F.col("work_date").isNotNull())
    return v.groupBy("work_date").agg(
        F.count_distinct("worker").alias("workers"),
        F.count_distinct("source_file", "worker").alias("shifts"),
        F.count(F.lit(1)).alias("visits"), (F.sum("seconds") / F.lit(3600.0)).alias("hours"))


def unknown_workers(spark: SparkSession, folder: str) -> DataFrame:
    """Workers on visits who are not on the roster (case-sensitive)."""
    t = common.tables(spark, folder)
    v = common.clean(spark, folder).filter(F.col("worker").isNotNull())
    known = t.roster.select(strip("worker").alias("worker")).distinct()
    return (v.join(known, "worker", "left_anti").groupBy("worker").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("source_file").alias("files"),
        F.min("job_travel").alias("first_travel"), F.max("job_travel").alias("last_travel")))


def _site():
    s = F.upper(strip("site_name"))
    return F.when(F.length(s) > 0, s)


def first_time_fix_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the share of job families that needed a recall."""
    return recalled_families(common.clean(spark, folder))


def recalled_families(visits: DataFrame) -> DataFrame:
    """Families and recalled ones per customer. A family with a recall counts as
    recalled for every customer that it has visits for, whoever had the recall."""
    v = (_job_families(visits).filter(F.col("base_job").isNotNull())
         .withColumn("customer", _customer()))
    fams = v.groupBy("customer", "base_job").agg(F.bool_or(F.coalesce(norm("job_type") == "RECALL", F.lit(False)))
                                                 .alias("recalled"))
    fams = fams.withColumn("recalled", F.bool_or("recalled").over(Window.partitionBy("base_job")))
    out = fams.groupBy("customer").agg(F.count(F.lit(1)).alias("families"),
                                       F.count_if("recalled").alias("recalled"))
    return out.withColumn("rate", F.col("recalled") / F.col("families"))


def approx_distinct_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sites per worker and per customer (HyperLogLog++
    at 1% standard error, so well inside 5%), with exact visit counts."""
    v = common.clean(spark, folder).withColumns({"site": _site(), "customer": blank_to_null("customer_name")})
    def by(dim: str, col: str) -> DataFrame:
        return (v.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("name"))
                .agg(F.count(F.lit(1)).alias("visits"), F.approx_count_distinct("site", 0.01).alias("sites"))
                .select(F.lit(dim).alias("dimension"), "name", "visits", "sites"))
    return by("worker", "worker").unionByName(by("customer", "customer"))


def top_sites_per_customer(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most visited sites of each customer."""
    v = (common.clean(spark, folder).withColumns({"site": _site(), "customer": blank_to_null("customer_name")})
         .filter(F.col("site").isNotNull() & F.col("customer").isNotNull()))
    s = v.groupBy("customer", "site").agg(F.count(F.lit(1)).alias("visits"),
                                          F.count_distinct(strip("job_number")).alias("jobs"))
    top = top_k(s, ["customer"], [F.col("visits").desc(), F.col("site")], k, "site")
    return top.select("customer", "rank", "site", "visits", "jobs")
