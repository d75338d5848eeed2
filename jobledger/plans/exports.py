"""Inbox and export-file views: routing, per-file quality counts, duplicate
records, late rows, file statistics and the merged current visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.functions.exprs import blank_to_null, norm, strip
from jobledger.functions.parsing import parse_money, parse_timestamps
from jobledger.operators.cleaning import TIME_COLUMNS, export_lines, require_columns, with_row_id
from jobledger.plans import common
from jobledger.policy import Policy
from jobledger.sources.exports import export_kind, is_jobs_export, is_parts_export, route_exports as _route

def route_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every inbox file classified as a jobs export, a parts export or neither."""
    return _route(common.tables(spark, folder).export_files)


def export_validation(spark: SparkSession, folder: str, policy: Policy = Policy()) -> DataFrame:
    """Per jobs export, counts of the row problems the reports tolerate."""
    raw = common.tables(spark, folder).job_visits
    require_columns(raw)
    data_cols = [c for c in raw.columns if c != "line_no"]
    lines = export_lines(raw.filter(is_jobs_export("source_file")))
    checked = ("job_travel", "time_on_site", "time_off_site")
    times = [c for c in TIME_COLUMNS if c in lines.columns]
    lines = lines.withColumns({f"_t_{c}": F.col(c) for c in times})
    lines = parse_timestamps(lines.withColumnsRenamed({f"_t_{c}": f"_p_{c}" for c in times}),
                             [f"_p_{c}" for c in times])
    bad = {f"_bad_{c}": F.col(c).isNotNull() & F.col(f"_p_{c}").isNull() for c in checked if c in lines.columns}
    latest = F.greatest(*[F.col(f"_p_{c}") for c in times])
    flags = with_row_id(lines, {
        **bad,
        "_no_worker": blank_to_null("engineer").isNull(),
        "_bad_sell": F.col("total_sell").isNotNull() & parse_money("total_sell").isNull(),
        "_neg": F.coalesce(F.col("_p_time_off_site") < F.col("_p_time_on_site"), F.lit(False)),
        "_cancelled": F.coalesce(norm("status") == "CANCELLED", F.lit(False)),
        "_future": F.coalesce(F.to_date(latest) > F.lit(policy.as_of), F.lit(False)),
    })
    counts = flags.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_no_worker").alias("no_worker"),
        F.count_if("_bad_job_travel").alias("bad_travel"),
        F.count_if("_bad_time_on_site").alias("bad_on_site"),
        F.count_if("_bad_time_off_site").alias("bad_off_site"),
        F.count_if("_bad_sell").alias("bad_sell"),
        F.count_if("_neg").alias("negative_hours"),
        F.count_if("_cancelled").alias("cancelled"),
        F.count_if("_future").alias("future"))
    # Repeats: rows equal in every column but the line number, as exported.
    repeated = (raw.filter(is_jobs_export("source_file"))
                .groupBy("source_file", record_hash(data_cols).alias("record")).count()
                .groupBy("source_file").agg(F.sum(F.col("count") - 1).alias("repeated")))
    return counts.join(repeated, "source_file", "left").select(
        "source_file", "rows", "no_worker", "bad_travel", "bad_on_site", "bad_off_site", "bad_sell",
        "negative_hours", "cancelled", "future", F.coalesce("repeated", F.lit(0)).alias("repeated"))


def record_hash(cols: list[str]) -> Column:
    """Hash of a record's text: equal for equal records (nulls included)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def duplicate_visit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Visit records exported more than once, within or across files.

    Grouped by a hash of the record, so only hashes, files and lines are
    shuffled; one group may hold very many copies, and it is combined map-side.
    """
    raw = common.tables(spark, folder).job_visits.filter(F.lower("source_file").endswith(".csv"))
    rec = [c for c in raw.columns if c not in ("source_file", "line_no")]
    g = raw.select("source_file", "line_no", record_hash(rec).alias("record_hash")).groupBy("record_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min(F.struct("source_file", "line_no")).alias("_first"))
    return (g.filter(F.col("copies") >= 2)
            .select(F.col("_first.source_file").alias("first_file"), F.col("_first.line_no").alias("first_line"),
                    "copies", "files", "record_hash"))


STAMP = r"^(.*)(\d{8})(.*)$"


def file_stamps(files: DataFrame) -> DataFrame:
    """``stamp_date`` (last 8-digit yyyyMMdd group of the name), ``series``
    (the name without it) and ``prev_stamp`` (the series' latest earlier stamp)."""
    has = F.col("file_name").rlike(STAMP)
    digits = F.regexp_extract("file_name", STAMP, 2)
    stamp = F.to_date(F.try_make_timestamp_ntz(
        F.substring(digits, 1, 4).try_cast("int"), F.substring(digits, 5, 2).try_cast("int"),
        F.substring(digits, 7, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")))
    f = files.select("file_name", F.when(has, stamp).alias("stamp_date"),
                     F.when(has, F.regexp_replace("file_name", STAMP, "$1$3")).alias("series"))
    stamps = (f.filter(F.col("stamp_date").isNotNull()).select("series", "stamp_date").distinct()
              .withColumn("prev_stamp", F.lag("stamp_date").over(Window.partitionBy("series").orderBy("stamp_date"))))
    return f.join(stamps, ["series", "stamp_date"], "left")


def late_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per jobs export, visits dated no later than the series' previous export."""
    t = common.tables(spark, folder)
    stamps = file_stamps(t.export_files).select(
        F.col("file_name").alias("source_file"), "stamp_date", "prev_stamp")
    v = common.clean(spark, folder).filter(is_jobs_export("source_file"))
    v = v.join(stamps, "source_file", "left")
    late = F.coalesce(F.to_date("job_travel") <= F.col("prev_stamp"), F.lit(False))
    return v.groupBy("source_file").agg(
        F.any_value("stamp_date").alias("stamp_date"), F.any_value("prev_stamp").alias("prev_stamp"),
        F.count(F.lit(1)).alias("visits"), F.count_if(late).alias("late"),
        F.min("job_travel").alias("oldest_travel"))


def export_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, workers, jobs and time range of each inbox file."""
    t = common.tables(spark, folder)
    jv = export_lines(t.job_visits.filter(is_jobs_export("source_file")))
    jv = parse_timestamps(jv.select("source_file", "engineer", "job_number", "job_travel"), ["job_travel"])
    jobs_stats = jv.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(blank_to_null("engineer")).alias("workers"),
        F.count_distinct("job_number").alias("jobs"),
        F.min("job_travel").alias("first_ts"), F.max("job_travel").alias("last_ts"))
    pl = export_lines(t.part_lines.filter(is_parts_export("source_file")))
    pl = parse_timestamps(pl.select("source_file", "engineer", "job_id", "visit_start_date"), ["visit_start_date"])
    parts_stats = pl.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(blank_to_null("engineer")).alias("workers"),
        F.count_distinct(blank_to_null("job_id")).alias("jobs"),
        F.min("visit_start_date").alias("first_ts"), F.max("visit_start_date").alias("last_ts"))
    stats = jobs_stats.withColumn("_k", F.lit("jobs")).unionByName(parts_stats.withColumn("_k", F.lit("parts")))
    files = t.export_files.select("file_name", export_kind("file_name").alias("kind"), "modified_at", "size_bytes")
    out = files.join(stats, (files["file_name"] == stats["source_file"]) & (files["kind"] == stats["_k"]), "left")
    return out.select("file_name", "kind", "modified_at", "size_bytes",
                      F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("workers", F.lit(0)).alias("workers"),
                      F.coalesce("jobs", F.lit(0)).alias("jobs"), "first_ts", "last_ts")


MERGE_KEY = ("job_number", "worker", "job_travel")
MERGED_COLUMNS = ("source_file", "line_no", "time_on_site", "time_off_site", "home_time", "total_sell",
                  "material_sell", "material_cost", "labour")


def versioned_visits(visits: DataFrame, files: DataFrame) -> DataFrame:
    """Clean visits with their file's ``modified_at`` and the natural key
    (trimmed job number, worker, travel); rows with a null key part are left out."""
    mod = files.select(F.col("file_name").alias("source_file"), "modified_at")
    v = visits.withColumn("job_number", strip("job_number")).join(mod, "source_file", "left")
    return v.filter(F.col("job_number").isNotNull() & F.col("worker").isNotNull()
                    & F.col("job_travel").isNotNull())


def merge_versions(v: DataFrame) -> DataFrame:
    """One row per natural key: the version of the latest modified file, ties
    to the larger file name, then the larger line; ``versions`` counts them."""
    win = F.struct(F.col("modified_at"), F.col("source_file"), F.col("line_no"))
    latest = F.max_by(F.struct(*[F.col(c) for c in MERGED_COLUMNS]), win)
    g = v.groupBy(*MERGE_KEY).agg(latest.alias("_v"), F.count(F.lit(1)).alias("versions"))
    return g.select(*MERGE_KEY, *[F.col(f"_v.{c}").alias(c) for c in MERGED_COLUMNS], "versions")


def merge_visit_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The current visits table across overlapping exports."""
    t = common.tables(spark, folder)
    return merge_versions(versioned_visits(common.clean(spark, folder), t.export_files))
