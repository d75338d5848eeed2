"""The jobs report pipeline, assembled from the operators.

Physical shape of the plan (one lazy plan per report run):

    scan -> parse -> clean
      -> shuffle by (file, worker)             home time, work date
      -> roster join (broadcast when small)
      -> shuffle by (file, base job, suffix)   shares, allocation, recalls
      -> aggregate by shift (partial, then final) -> rates, pay, cost, profit
      -> join shift measures back to visits    row cost, visit profit, labels

Every key includes the export file, so any number of exports run in one plan
while each is still costed on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.operators.allocation import CHUNK_KEYS, allocate_job_value, job_families, visit_shares, with_chunk_salt
from jobledger.operators.cleaning import (
    clean_visits,
    drop_cancelled,
    export_lines,
    parse_visit_fields,
    require_columns,
    type_visit_fields,
    visit_hours,
)
from jobledger.operators.dims import ROSTER_COLUMNS, attach_roster, ensure_unique_keys, rate_intervals
from jobledger.operators.labels import assign_role, assign_shift_type
from jobledger.operators.payroll import shift_pay_hours, shift_rate, shift_wages
from jobledger.operators.profit import (
    VISIT_PROFITS,
    row_cost,
    shift_bonus,
    shift_margins,
    shift_overhead,
    shift_profit,
    visit_profit,
)
from jobledger.operators.materialize import materialize
from jobledger.operators.recalls import RECALL_COLUMNS, attribute_recalls, recall_candidates
from jobledger.operators.shifts import (
    SHIFT_JOIN_KEY,
    assistant_status,
    by_worker,
    mark_shift_summary,
    number_visits,
    report_position,
    shift_durations,
    shift_totals,
    visits_before,
    with_shift_key,
    worker_sequence,
)
from jobledger.policy import Policy

COSTING_COLUMNS = ("home_time", "material_cost", "material_sell")


def can_cost_shifts(df: DataFrame) -> bool:
    """Shift costing needs home time and both material columns."""
    return all(c in df.columns for c in COSTING_COLUMNS)


def clean(raw_visits: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Parsed and cleaned visits with on-site seconds and hours."""
    return visit_hours(clean_visits(parse_visit_fields(raw_visits), policy.as_of))


def sequenced(raw_visits: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Clean visits with home time filled and work dates assigned.

    The lines are partitioned by worker before they are typed and cleaned:
    the worker window needs that shuffle anyway, and parsing after it runs
    spread over every task whatever the layout of the input files.
    """
    require_columns(raw_visits)
    lines = by_worker(drop_cancelled(export_lines(raw_visits)))
    cleaned = visit_hours(clean_visits(type_visit_fields(lines), policy.as_of))
    return worker_sequence(cleaned, policy, partitioned=True).drop("worker_salt")


def staffed(raw_visits: DataFrame, roster: DataFrame, policy: Policy = Policy(), checked: bool = False) -> DataFrame:
    """Sequenced visits with roster attributes, assistant status and role.
    Fails on duplicate roster keys before any visit is read, unless the roster
    was ``checked`` already."""
    if not checked:
        ensure_unique_keys(roster)
    v = attach_roster(sequenced(raw_visits, policy), roster)
    return assign_shift_type(assign_role(assistant_status(v)))


def allocated(raw_visits: DataFrame, roster: DataFrame, policy: Policy = Policy(), checked: bool = False,
              leave_out: Sequence[str] = ()) -> DataFrame:
    """Staffed visits with job families, shares, allocated amounts and
    recall attribution. Without the costing columns, amounts stay as
    exported (shares are still computed). Columns to ``leave_out`` are read
    for the row rules at most, and neither shuffled nor stored."""
    return with_job_values(staffed(raw_visits, roster, policy, checked), leave_out)


def with_job_values(staffed_visits: DataFrame, leave_out: Sequence[str] = ()) -> DataFrame:
    """The steps of ``allocated`` on visits that are staffed already."""
    v = recall_candidates(visit_shares(with_chunk_salt(job_families(staffed_visits))))
    # Read below by the recall carry-in, the shift roll-up and the costed
    # visits: computed once, lineage cut.
    v = attribute_recalls(materialize(v.drop(*leave_out)))
    if can_cost_shifts(v):
        v = allocate_job_value(v)
    return v


def recalled(staffed_visits: DataFrame) -> DataFrame:
    """The visits that recall earlier work (source_file, line_no, engineer_recall),
    as in ``with_job_values`` but without working out job values."""
    v = recall_candidates(with_chunk_salt(job_families(staffed_visits)))
    v = v.select(*CHUNK_KEYS, "line_no", "worker", "job_type", "is_assistant", *RECALL_COLUMNS)
    return attribute_recalls(materialize(v)).filter("engineer_recall is not null").select("source_file", "line_no", "engineer_recall")


def base_shifts(visits: DataFrame, policy: Policy = Policy(), roster: DataFrame | None = None) -> DataFrame:
    """One row per shift with totals, durations, pay month, the pay scheme's
    hours and overhead: everything that needs no pay rate. Visits may lack the
    roster's columns if ``roster`` is given."""
    s = shift_durations(shift_totals(visits))
    if "in_roster" not in s.columns:
        s = attach_roster(s, roster, "work_date")
    return shift_overhead(shift_pay_hours(s, policy), policy)


def paid_shifts(visits: DataFrame, rate_changes: DataFrame, policy: Policy = Policy(),
                roster: DataFrame | None = None) -> DataFrame:
    """Base shifts with their pay rate and wages, which need no job values:
    ``visits`` may come from ``staffed``."""
    return shift_wages(shift_rate(base_shifts(visits, policy, roster), rate_intervals(rate_changes), policy), policy)


def costed_shifts(visits: DataFrame, roster: DataFrame, rate_changes: DataFrame,
                  policy: Policy = Policy(), checked: bool = False) -> DataFrame:
    """One row per shift with durations, pay month, rate, pay hours, wages,
    overhead, profit, margins and bonus. ``visits`` come from ``allocated``.
    Fails on duplicate roster or rate keys, unless they were ``checked`` already."""
    if not checked:
        ensure_unique_keys(roster, rate_changes)
    return shift_bonus(shift_margins(shift_profit(paid_shifts(visits, rate_changes, policy, roster))), policy)


SHIFT_MEASURES = (
    "visits", "seconds", "hours", "shift_start", "shift_end", "first_on", "last_off", "start_date",
    "pay_month", "material_cost", "material_sell", "labour", "parts_profit", "total", "shift_hours",
    "first_to_last_hours", "per_hour", "basic_wage", "overtime_wage", "total_pay", "employer_cost",
    "overhead", "total_cost", "labour_profit", "labour_margin", "combined_margin", "total_profit",
    "bonus", "office_only", "rate", "scheme",
)


PER_VISIT = ("per_hour", "pay_month")
"""Shift measures that reports show on every visit."""


def costed_visits(visits: DataFrame, shifts: DataFrame) -> DataFrame:
    """Visits with their shift's measures as ``shift_<name>``, ``is_summary``,
    ``row_cost`` and visit profit."""
    measures = [m for m in (*SHIFT_MEASURES, "before") if m in shifts.columns]
    sm = shifts.select(*SHIFT_JOIN_KEY, *[F.col(m).alias(f"shift_{m}") for m in measures])
    v = with_shift_key(visits).join(sm, list(SHIFT_JOIN_KEY), "left")
    return visit_profit(row_cost(mark_shift_summary(v)))


SHOWN_ONLY = ("quote_number", "customer_order_number", "status", "job_category", "customer_name", "site_name", "engineer")
"""Texts of the export that reports show as they are; costing never reads them."""


COSTED_BEFORE = (*ROSTER_COLUMNS, "raw_share", "day", "filled", "moved_back")
"""Columns that no report reads once visits have their job values: shifts get the
roster's anew, being fewer."""


def shown_texts(raw_visits: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Set texts aside that only the final report shows.

    Returns the lines with ``text_key``, a hash of the line's number and these
    texts, and the texts by (source_file, text_key), once for equal lines.
    """
    keyed = raw_visits.withColumn("text_key", F.xxhash64("line_no", *columns))
    copies = Window.partitionBy("source_file", "text_key").orderBy("text_key")
    texts = export_lines(keyed.select("source_file", "text_key", *columns)).withColumn("copy", F.row_number().over(copies))
    return keyed, texts.filter("copy = 1").drop("copy")


def jobs_report_visits(raw_visits: DataFrame, roster: DataFrame, rate_changes: DataFrame,
                       policy: Policy = Policy(), numbered: bool = False, shown: Sequence[str] = ()) -> DataFrame:
    """``jobs_visits`` with all texts of a report, ``shown`` naming further ones.

    Texts make up most of a line, so they don't travel through the windows, the
    checkpoint and the shift join: costing works on keys, times and amounts, and
    the texts are joined back once at the end. Shift measures that reports show
    once per shift (all but ``PER_VISIT``) are null except on its summary visit,
    and the profits of visits are worked out after that join.
    """
    late = [c for c in (*SHOWN_ONLY, *shown) if c in raw_visits.columns]
    lines, texts = shown_texts(raw_visits, late)
    v = jobs_visits(lines, roster, rate_changes, policy, numbered, leave_out=(*late, *COSTED_BEFORE))
    v = v.drop(*VISIT_PROFITS)
    once = [c for c in v.columns if c in {f"shift_{m}" for m in SHIFT_MEASURES if m not in PER_VISIT}]
    v = v.withColumns({c: F.when(F.col("is_summary"), F.col(c)) for c in once})
    v = v.join(texts, ["source_file", "text_key"], "left").drop("text_key")
    return visit_profit(v) if "row_cost" in v.columns else v


def jobs_visits(raw_visits: DataFrame, roster: DataFrame, rate_changes: DataFrame,
                policy: Policy = Policy(), numbered: bool = False, leave_out: Sequence[str] = ()) -> DataFrame:
    """Every surviving visit, fully costed (or labelled only, when the export
    lacks the costing columns). ``numbered`` adds ``position``, the visit's
    number in its file in report order."""
    ensure_unique_keys(roster, rate_changes)
    v = allocated(raw_visits, roster, policy, checked=True, leave_out=leave_out)
    if not can_cost_shifts(v):
        return number_visits(v) if numbered else v
    shifts = costed_shifts(v, roster, rate_changes, policy, checked=True)
    if not numbered:
        return costed_visits(v, shifts)
    return costed_visits(v, visits_before(shifts, v)).withColumn("position", report_position())
