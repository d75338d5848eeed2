"""Overhead, cost, profit, margins and bonus per shift, and the push-down
of shift cost to visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.exprs import nz, r2
from jobledger.operators.shifts import assistant_on
from jobledger.policy import Policy


def _no_overhead(day: Column) -> Column:
    return assistant_on(day) | F.col("zero_overhead") | F.col("management")


def shift_overhead(shifts: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Adds ``overhead_full`` (the fixed charge ignoring the office-only rule,
    which margins use), ``overhead`` (0 for office-only shifts too) and
    ``per_hour`` (overhead per on-site hour, shown on every visit).

    The fixed charge is the standard or special figure per shift whatever
    its length; nothing for assistants (on the work date), zero-overhead and
    management workers. The hourly figure judges assistants on the start
    date and is 0 without positive hours.
    """
    base = F.when(F.col("special_overhead"), policy.special_overhead).otherwise(policy.overhead_per_shift)
    full = F.when(_no_overhead(F.col("work_date")), F.lit(0.0)).otherwise(base)
    H = nz("hours")
    per_hour = (F.when(_no_overhead(F.col("start_date")) | F.col("office_only") | (H <= 0), F.lit(0.0))
                .otherwise(r2(base / H)))
    return shifts.withColumns({
        "overhead_full": full,
        "overhead": F.when(F.col("office_only"), F.lit(0.0)).otherwise(full),
        "per_hour": per_hour,
    })


def shift_profit(shifts: DataFrame) -> DataFrame:
    """Adds ``total_cost`` (employer cost plus overhead), ``labour_profit``
    and ``total_profit`` (labour profit plus parts profit)."""
    s = shifts.withColumn("total_cost", r2(nz("employer_cost") + nz("overhead")))
    s = s.withColumn("labour_profit", r2(nz("labour") - F.col("total_cost")))
    return s.withColumn("total_profit", r2(F.col("labour_profit") + nz("parts_profit")))


def shift_margins(shifts: DataFrame) -> DataFrame:
    """Adds ``labour_margin`` and ``combined_margin`` in percent, always with
    the full overhead (office-only shifts keep margins computed with it);
    a zero divisor gives 0."""
    lp = r2(nz("labour") - r2(nz("employer_cost") + F.col("overhead_full")))
    s = shifts.withColumn("_lp", lp)
    lab = F.col("labour")
    lm = F.when(lab.isNull() | (lab == 0), F.lit(0.0)).otherwise(r2(F.col("_lp") / lab * 100.0))
    div = nz("labour") + nz("material_sell")
    cm = F.when(div == 0, F.lit(0.0)).otherwise(r2((F.col("_lp") + nz("parts_profit")) / div * 100.0))
    return s.withColumns({"labour_margin": lm, "combined_margin": cm}).drop("_lp")


def bonus_band(m: Column, policy: Policy = Policy()) -> Column:
    """Bonus for a rounded combined margin ``m``: the first band is
    ``m <= edge0``, later ones ``m < edge``."""
    edges, amounts = policy.bonus_edges, policy.bonus_amounts
    expr = F.when(m <= edges[0], F.lit(amounts[0]))
    for edge, amount in zip(edges[1:], amounts[1:]):
        expr = expr.when(m < edge, F.lit(amount))
    return expr.otherwise(F.lit(amounts[-1]))


def shift_bonus(shifts: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Adds ``bonus``: banded by combined margin; 0 for flat-rate and
    management workers and office-only shifts."""
    none = F.col("on_site_pay") | F.col("management") | F.col("office_only")
    b = F.when(none, F.lit(0)).otherwise(bonus_band(F.col("combined_margin"), policy))
    return shifts.withColumn("bonus", b.cast("int"))


def row_cost(visits: DataFrame) -> DataFrame:
    """Visit share of its shift's total cost, by on-site hours:
    ``r2(total_cost x hours / shift hours)``, 0 when the shift has no
    positive hours. Needs ``shift_total_cost`` and ``shift_seconds``."""
    S = F.col("shift_seconds") / F.lit(3600.0)
    rc = F.when(S > 0, r2(F.col("shift_total_cost") * F.col("hours") / S)).otherwise(F.lit(0.0))
    return visits.withColumn("row_cost", rc)


VISIT_PROFITS = ("visit_labour_profit", "visit_parts_profit", "visit_profit")


def visit_profit(visits: DataFrame) -> DataFrame:
    """Per visit: ``visit_labour_profit`` (labour less row cost),
    ``visit_parts_profit`` (material sell less cost) and ``visit_profit``."""
    out = visits.withColumns({
        "visit_labour_profit": r2(nz("labour") - F.col("row_cost")),
        "visit_parts_profit": r2(nz("material_sell") - nz("material_cost")),
    })
    return out.withColumn("visit_profit", r2(F.col("visit_labour_profit") + F.col("visit_parts_profit")))
