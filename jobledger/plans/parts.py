"""Parts views: the parts report and analyses of the units fitted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.calendar import pay_month
from jobledger.functions.exprs import nz, strip
from jobledger.operators import parts as ops
from jobledger.plans import common
from jobledger.plans.tables import scratch_folder
from jobledger.sources.exports import is_parts_export
from jobledger.sources.sinks import deliver_reports


def parts_report(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Every parts export cleaned and expanded to one row per unit, each
    export's report also written as CSV to ``dest`` (by default a new folder
    under the shared checkpoint folder). Exports without lines get a report too."""
    t = common.tables(spark, folder)
    files = t.export_files.filter(is_parts_export("file_name")).select(F.col("file_name").alias("source_file"))
    return deliver_reports(ops.parts_report(t.part_lines), dest or scratch_folder(spark, "parts_reports"), dt.datetime.now(),
                           files.unionByName(t.part_lines.select("source_file").filter(is_parts_export("source_file"))))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed parts lines, each standing for ``n`` units. Analyses aggregate
    these weighted by ``n`` rather than exploding units first, so a bulk line
    costs one row and everything combines map-side before the shuffle."""
    return ops.conform_parts(common.tables(spark, folder).part_lines)


def drop_blank_part_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Parts report rows that name a job."""
    return ops.expand_quantity(ops.drop_blank_part_jobs(_lines(spark, folder))).select(
        "source_file", "line_no", "unit", "job_id", "part_number", "part_cost", "part_sell")


def expand_part_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and defaulted quantities per parts export: a check on
    the quantity rule, computed from the lines without expanding them."""
    lines = ops.conform_parts(common.tables(spark, folder).part_lines)
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").alias("units"),
        F.count_if("defaulted").alias("defaulted"), F.max("n").alias("max_units"))


def _job(c: str = "job_id"):
    j = strip(c)
    return F.when(F.length(j) > 0, j)


def parts_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parts cost, sell and profit per job across all parts exports."""
    p = _lines(spark, folder).withColumn("job", _job()).filter(F.col("job").isNotNull())
    out = p.groupBy("job").agg(
        F.sum("n").cast("long").alias("units"), F.sum(F.col("n") * F.col("part_cost")).alias("cost"),
        F.sum(F.col("n") * F.col("part_sell")).alias("sell"),
        F.count_distinct("source_file", "line_no").alias("lines"), F.count_distinct("source_file").alias("files"))
    return out.select("job", "units", "cost", "sell", (F.col("sell") - F.col("cost")).alias("profit"),
                      "lines", "files")


def parts_by_part_number(spark: SparkSession, folder: str) -> DataFrame:
    """Units, jobs, cost, sell and margin per part number, with its most
    frequent description. A few part numbers carry most lines: every
    aggregate here combines map-side before the shuffle."""
    p = (_lines(spark, folder).filter(F.length("part_number") > 0)
         .withColumn("job", _job()))
    agg = p.groupBy("part_number").agg(
        F.sum("n").cast("long").alias("units"), F.count_distinct("job").alias("jobs"),
        F.sum(F.col("n") * F.col("part_cost")).alias("cost"), F.sum(F.col("n") * F.col("part_sell")).alias("sell"))
    # The most frequent description, ties to the smallest text (missing
    # descriptions are not candidates).
    top = (p.filter(F.col("part_description").isNotNull()).groupBy("part_number", "part_description")
           .agg(F.sum("n").alias("_c"))
           .groupBy("part_number")
           .agg(F.min_by("part_description", F.struct(F.negative(F.col("_c")), F.col("part_description")))
                .alias("description")))
    out = agg.join(top, "part_number", "left")
    margin = F.when(F.col("sell") != 0, (F.col("sell") - F.col("cost")) / F.col("sell") * 100.0)
    return out.select("part_number", "description", "units", "jobs", "cost", "sell", margin.alias("margin_pct"))


def parts_vs_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Material amounts on the jobs export against the parts export, per job."""
    v = common.clean(spark, folder).withColumn("job", strip("job_number")).filter(F.col("job").isNotNull())
    jobs_side = v.groupBy("job").agg(F.max("material_cost").alias("export_cost"),
                                     F.max("material_sell").alias("export_sell"), F.lit(True).alias("_j"))
    parts_side = (parts_by_job(spark, folder)
                  .select("job", F.col("cost").alias("_pc"), F.col("sell").alias("_ps"), F.lit(True).alias("_p")))
    out = jobs_side.join(parts_side, "job", "full")
    side = (F.when(F.col("_j") & F.col("_p"), "both").when(F.col("_j"), "jobs_only").otherwise("parts_only"))
    return out.select(
        "job", side.alias("side"), "export_cost", "export_sell",
        nz("_pc").alias("parts_cost"), nz("_ps").alias("parts_sell"),
        F.when(F.col("_j").isNotNull(), nz("export_sell") - nz("_ps")).alias("gap_sell"))


def engineer_parts_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units and value of parts fitted per engineer per pay month."""
    p = _lines(spark, folder).filter(F.col("visit_start").isNotNull())
    p = p.withColumns({"engineer": F.when(F.length("engineer") > 0, F.col("engineer")),
                       "pay_month": pay_month(F.to_date("visit_start")), "job": _job()})
    return p.groupBy("engineer", "pay_month").agg(
        F.sum("n").cast("long").alias("units"), F.sum(F.col("n") * F.col("part_cost")).alias("cost"),
        F.sum(F.col("n") * F.col("part_sell")).alias("sell"), F.count_distinct("job").alias("jobs"))
