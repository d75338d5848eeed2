"""Typing and row rules of the jobs export: from raw text lines to clean visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.functions.exprs import blank_to_null, norm, nz, secs
from jobledger.functions.parsing import null_tokens_to_null, parse_money, parse_timestamps
from jobledger.sources.exports import is_export

TIME_COLUMNS = ("job_travel", "time_on_site", "time_off_site", "home_time")
MONEY_COLUMNS = ("total_sell", "material_sell", "material_cost", "job_ref_1")
# Columns of the jobs export that no report uses.
UNUSED_COLUMNS = (
    "job_ref_2", "expense_cost", "expense_sell", "reference_number",
    "quoted_number", "completed_date", "total_cost_per_job",
)
REQUIRED_COLUMNS = ("engineer", "job_travel")


def require_columns(df: DataFrame, names=REQUIRED_COLUMNS) -> None:
    """Reject an export that lacks a column the reports cannot do without."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"jobs export lacks required column(s): {', '.join(missing)}")


def export_lines(raw: DataFrame) -> DataFrame:
    """Lines of export files only (name ends '.csv' in any case), every text
    cell with the missing-value tokens turned into null."""
    text = [f.name for f in raw.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name != "source_file"]
    lines = raw.filter(is_export("source_file"))
    return lines.withColumns({c: null_tokens_to_null(c) for c in text})


def drop_cancelled(lines: DataFrame) -> DataFrame:
    """Leave out visits with the status 'cancelled'; a null status stays."""
    return lines.filter(~norm("status").eqNullSafe("CANCELLED")) if "status" in lines.columns else lines


def with_row_id(df: DataFrame, typed: dict) -> DataFrame:
    """Add the ``typed`` columns together with ``rid``, a row id used only to
    break ties between otherwise identical copies.

    The id makes this projection non-deterministic, so later row filters are
    not pushed below it and each parsed value is computed once rather than
    again inside every filter that reads it.
    """
    return df.withColumns({**typed, "rid": F.monotonically_increasing_id()})


def type_visit_fields(lines: DataFrame) -> DataFrame:
    """Typed columns of export lines: the four times as zone-less timestamps
    (day-first or ISO text) and the four money columns as doubles."""
    lines = parse_timestamps(lines, [c for c in TIME_COLUMNS if c in lines.columns])
    return with_row_id(lines, {c: parse_money(c) for c in MONEY_COLUMNS if c in lines.columns})


def parse_visit_fields(raw: DataFrame) -> DataFrame:
    """Typed visit rows: the four times as zone-less timestamps (day-first or
    ISO text) and the four money columns as doubles. Other columns are kept
    as cleaned text; absent optional columns stay absent."""
    require_columns(raw)
    return type_visit_fields(export_lines(raw))


def clean_visits(parsed: DataFrame, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """The jobs report's row filters and revenue fixes.

    Drops cancelled visits (a null status stays), fills a missing travel time
    with the on-site time, drops visits whose latest time is dated after
    ``as_of``, gives PPM jobs without a sell value their Job Ref 1 value, nets
    materials out of quoted 'Q0' jobs, derives labour, and names the worker by
    the trimmed engineer name.
    """
    df = drop_cancelled(parsed)
    if "time_on_site" in df.columns:
        df = df.withColumn("job_travel", F.coalesce("job_travel", "time_on_site"))
    times = [c for c in TIME_COLUMNS if c in df.columns]
    latest = F.greatest(*times) if len(times) > 1 else F.col(times[0])
    df = df.filter(latest.isNull() | (F.to_date(latest) <= F.lit(as_of)))
    jtype = norm("job_type") if "job_type" in df.columns else F.lit(None).cast("string")
    if "total_sell" in df.columns:
        if "job_ref_1" in df.columns:
            ppm_unset = (jtype == "PPM") & (F.col("total_sell").isNull() | (F.col("total_sell") == 0))
            df = df.withColumn("total_sell", F.when(F.coalesce(ppm_unset, F.lit(False)), F.col("job_ref_1"))
                               .otherwise(F.col("total_sell")))
        if "material_sell" in df.columns:
            quoted = (jtype == "QUOTED") & norm("job_number").startswith("Q0")
            df = df.withColumn("total_sell", F.when(F.coalesce(quoted, F.lit(False)),
                                                    nz("total_sell") - nz("material_sell"))
                               .otherwise(F.col("total_sell")))
    if "total_sell" in df.columns and "material_sell" in df.columns:
        df = df.withColumn("labour", nz("total_sell") - nz("material_sell"))
    else:
        df = df.withColumn("labour", F.lit(None).cast("double"))
    if "worker" not in df.columns:  # else the rows are partitioned by it already
        df = df.withColumn("worker", blank_to_null("engineer"))
    drop = [c for c in ("job_ref_1",) + UNUSED_COLUMNS if c in df.columns]
    return df.drop(*drop)


def visit_hours(visits: DataFrame) -> DataFrame:
    """On-site time per visit: ``seconds`` (whole, 0 when either end is null,
    may be negative) and ``hours`` = seconds / 3600."""
    s = nz(secs("time_on_site", "time_off_site"), 0)
    return visits.withColumn("seconds", s).withColumn("hours", F.col("seconds") / F.lit(3600.0))
