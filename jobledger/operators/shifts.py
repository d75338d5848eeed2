"""Shifts: a worker's visits of one work date within one export file.

The worker window (``source_file``, ``worker``) orders each worker's visits
by travel time; it closes working stretches (home time) and moves night work
after midnight back to the previous day. A worker's visits within one file
are bounded by a person's working time, so each window partition stays
small; rows without a worker have no neighbours and are spread by their row
id instead of piling into one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.calendar import pay_month
from jobledger.functions.exprs import blank_to_null, norm, nz, r2, secs
from jobledger.operators.ranking import day_bucket, ordinal_within
from jobledger.policy import Policy

SHIFT_KEY = ("source_file", "worker", "work_date")
# Non-null stand-ins for the shift key, so that shifts of unnamed or undated
# visits group as their own values and the roll-up, the join back to visits
# and the summary window all share one hash partitioning.
SHIFT_JOIN_KEY = ("source_file", "sk_worker", "sk_worker_null", "sk_date", "sk_date_null")


def with_shift_key(visits: DataFrame) -> DataFrame:
    return visits.withColumns({
        "sk_worker": F.coalesce(F.col("worker"), F.lit("")),
        "sk_worker_null": F.col("worker").isNull(),
        "sk_date": F.coalesce(F.col("work_date"), F.lit("1970-01-01").cast("date")),
        "sk_date_null": F.col("work_date").isNull(),
    })


WORKER_KEYS = ("source_file", "worker", "worker_salt")


def with_worker_keys(lines: DataFrame) -> DataFrame:
    """Adds ``worker`` (trimmed engineer, null if blank) and ``worker_salt``:
    -1 for named workers, a hash of the line for unnamed ones, whose rows have
    no neighbours and so are spread instead of sharing one partition."""
    out = lines.withColumn("worker", blank_to_null("engineer"))
    salt = F.when(F.col("worker").isNull(), F.xxhash64("source_file", "line_no")).otherwise(F.lit(-1))
    return out.withColumn("worker_salt", salt)


def by_worker(lines: DataFrame) -> DataFrame:
    """Partition export lines by worker (the one shuffle the worker window
    needs), so that the parsing after it also runs spread over all tasks."""
    return with_worker_keys(lines).repartition(*WORKER_KEYS)


def worker_window() -> Window:
    return (Window.partitionBy(*WORKER_KEYS)
            .orderBy(F.col("job_travel").asc_nulls_last(), "line_no", "rid"))


def worker_sequence(visits: DataFrame, policy: Policy = Policy(), partitioned: bool = False) -> DataFrame:
    """Fill home times and assign work dates in one pass over the worker window.

    * ``home_time``: a missing one becomes the off-site time when the
      worker's next visit starts its travel more than the rest gap later;
      ``filled`` tells which rows changed. The last visit, and rows without a
      worker, are never filled.
    * ``work_date``: the travel date, minus one day when the travel hour is
      before the night cut-off and the previous visit left site less than the
      rest gap earlier (a negative gap counts); ``moved_back`` tells which.
    * ``worker_visit``: the visit's number among those of its worker.

    ``partitioned`` says the rows already went through ``by_worker``.
    """
    gap = int(policy.rest_gap_hours * 3600)
    w = worker_window()
    has_worker = F.col("worker").isNotNull()
    travel = F.col("job_travel")
    out = visits if partitioned else by_worker(visits)
    if "home_time" in visits.columns:
        nxt = F.lead("job_travel").over(w)
        fill = (F.col("home_time").isNull() & F.col("time_off_site").isNotNull() & has_worker
                & F.coalesce(secs("time_off_site", nxt) > gap, F.lit(False)))
        out = out.withColumns({
            "filled": fill,
            "home_time": F.when(fill, F.col("time_off_site")).otherwise(F.col("home_time")),
        })
    prev_off = F.lag("time_off_site").over(w) if "time_off_site" in visits.columns else F.lit(None)
    moved = (has_worker & (F.hour(travel) < policy.night_cutoff_hour) & prev_off.isNotNull()
             & (secs(prev_off, travel) < gap))
    moved = F.coalesce(moved, F.lit(False))
    return out.withColumns({
        "moved_back": moved,
        "worker_visit": F.row_number().over(w),
        "work_date": F.when(moved, F.date_sub(F.to_date(travel), 1)).otherwise(F.to_date(travel)),
    }).drop("worker_salt")


def assistant_on(day: Column) -> Column:
    """Costed as an assistant on ``day``: on the assistant list and not yet
    promoted (a null day or promotion date leaves an assistant an assistant)."""
    return F.col("cost_assistant") & ~F.coalesce(day >= F.col("promoted_on"), F.lit(False))


def assistant_status(visits: DataFrame) -> DataFrame:
    """``day`` (work date, else travel date) and ``is_assistant`` per visit;
    needs the roster attached."""
    day = F.coalesce(F.col("work_date"), F.to_date("job_travel"))
    return visits.withColumn("day", day).withColumn("is_assistant", assistant_on(F.col("day")))


def shift_totals(visits: DataFrame) -> DataFrame:
    """Roll visits up to one row per shift (``source_file``, ``worker``,
    ``work_date``; null worker or date group as their own values).

    Sums of the allocated amounts and of on-site seconds, the shift's time
    bounds, the office-only test and the worker's roster attributes. A
    hash aggregate with fixed-width buffers: rows are combined map-side
    before the shuffle, so even a large group of undated or unnamed visits
    costs one partial row per task.
    """
    office = F.coalesce(norm("job_type") == "OFFICE VISIT", F.lit(False))
    if "sk_worker" not in visits.columns:
        visits = with_shift_key(visits)
    has = set(visits.columns)
    aggs = [
        F.count(F.lit(1)).alias("visits"),
        F.sum("seconds").alias("seconds"),
        F.min("job_travel").alias("shift_start"),
        F.min("time_on_site").alias("first_on") if "time_on_site" in has else F.lit(None).alias("first_on"),
        F.max("time_off_site").alias("last_off") if "time_off_site" in has else F.lit(None).alias("last_off"),
        F.bool_and(office).alias("office_only"),
    ]
    for c in ("material_cost", "material_sell", "labour"):
        if c in has:
            # Whole pence: their sum doesn't depend on the order of rows.
            aggs.append((F.sum(F.round(F.col(c) * 100).cast("long")) / 100.0).alias(c))
    if "home_time" in has:
        aggs.append(F.max("home_time").alias("shift_end"))
    attrs = [c for c in ("in_roster", "weekday_rate", "weekend_rate", "promoted_on", "cost_assistant",
                         "role_assistant", "subcontractor", "role_subcontractor", "ten_hour",
                         "on_site_pay", "special_overhead", "zero_overhead", "management", "night")
             if c in has]
    aggs += [F.any_value(c).alias(c) for c in attrs]
    s = visits.groupBy(*SHIFT_JOIN_KEY).agg(*aggs)
    s = s.withColumns({
        "worker": F.when(~F.col("sk_worker_null"), F.col("sk_worker")),
        "work_date": F.when(~F.col("sk_date_null"), F.col("sk_date")),
        "hours": F.col("seconds") / F.lit(3600.0),
        "start_date": F.to_date("shift_start"),
    })
    if "material_sell" in has and "material_cost" in has:
        s = s.withColumn("parts_profit", F.col("material_sell") - F.col("material_cost"))
    return s.withColumn("pay_month", pay_month("start_date"))


def _hours_between(a: str, b: str) -> Column:
    return F.greatest(nz(secs(a, b), 0), F.lit(0)) / F.lit(3600.0)


def shift_durations(shifts: DataFrame) -> DataFrame:
    """Shift lengths in hours used by the pay rules (null differences as 0,
    floored at 0): ``total`` travel start to home, ``pre_home`` to leaving
    the last job, ``home_travel``; ``shift_hours`` = rounded total and
    ``first_to_last_hours`` = rounded first-on to last-off (not floored)."""
    end = "shift_end" if "shift_end" in shifts.columns else None
    total = _hours_between("shift_start", end) if end else F.lit(0.0)
    home_travel = _hours_between("last_off", end) if end else F.lit(0.0)
    return shifts.withColumns({
        "total": total,
        "pre_home": _hours_between("shift_start", "last_off"),
        "home_travel": home_travel,
    }).withColumns({
        "shift_hours": r2("total"),
        "first_to_last_hours": r2(nz(secs("first_on", "last_off"), 0) / F.lit(3600.0)),
    })


def summary_window() -> Window:
    """Visits of a shift from last to first in report order (travel
    ascending, nulls last, then line): the first row is the summary visit."""
    return (Window.partitionBy(*SHIFT_JOIN_KEY)
            .orderBy(F.col("job_travel").desc_nulls_first(), F.col("line_no").desc(), F.col("rid").desc()))


def mark_shift_summary(visits: DataFrame) -> DataFrame:
    """Adds ``is_summary``: true on exactly one visit per shift, the last in
    travel order (a visit with null travel wins, ties to the larger line)."""
    if "sk_worker" not in visits.columns:
        visits = with_shift_key(visits)
    return visits.withColumn("is_summary", F.row_number().over(summary_window()) == 1)


def _place() -> dict[str, Column]:
    """Keys, in report order, of the visits that are numbered together: those of
    a named worker, or the unnamed ones of a date."""
    unnamed = F.col("sk_worker_null")
    return {"_undated": unnamed & F.col("sk_date_null"), "_date": F.when(unnamed, F.col("sk_date")).otherwise(F.lit(dt.date(1970, 1, 1)))}


def visits_before(shifts: DataFrame, visits: DataFrame) -> DataFrame:
    """Adds ``before`` to shifts: how many of ``visits`` the report shows earlier
    in the file, being of an earlier worker or, among unnamed visits (which
    come last), of an earlier date. Counts one row per worker of a file. Only
    the shifts' keys are shuffled for it, not their measures."""
    keys = ["source_file", "sk_worker_null", "sk_worker", "_undated", "_date"]
    own = with_shift_key(visits).groupBy(*SHIFT_JOIN_KEY).agg(F.count(F.lit(1)).alias("_visits")).withColumns(_place())
    counts = own.groupBy(*keys).agg(F.sum("_visits").alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return shifts.join(own.join(counts, keys).select(*SHIFT_JOIN_KEY, "before"), list(SHIFT_JOIN_KEY))


def number_visits(visits: DataFrame) -> DataFrame:
    """Adds ``position``, a visit's number in its file by worker, travel time (nulls
    last for both) and line, for visits without shifts."""
    unnamed = F.col("worker").isNull()
    # A worker's visits are few; those of nobody are cut by day.
    bucket = F.struct(unnamed.alias("unnamed"), nz("worker", "").alias("worker"), F.when(unnamed, day_bucket("job_travel")).otherwise(0).alias("day"))
    order = [F.col("worker").asc_nulls_last(), F.col("job_travel").asc_nulls_last(), "line_no", "rid"]
    return ordinal_within(visits, ["source_file"], order, bucket)


def report_position() -> Column:
    """A visit's number in its file by worker, travel time (nulls last for both)
    and line, from ``visits_before`` its shift. An unnamed visit's shift is
    its date, within which the summary window runs backwards."""
    within = F.when(F.col("sk_worker_null"), F.col("shift_visits") - F.row_number().over(summary_window()) + 1)
    return (F.col("shift_before") + F.coalesce(within, F.col("worker_visit"))).cast("long")
