"""Shift pay: the rate in force, the pay scheme's hours, wages and employer cost.

All of it is column arithmetic on the shift table except the rate lookup,
an as-of join of shifts to rate validity intervals on the worker key with
``effective_date <= start_date < valid_to`` as a range condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.exprs import nz, r2
from jobledger.policy import Policy


def is_weekend(d: str | Column) -> Column:
    """Saturday or Sunday; a null date counts as a weekday."""
    d = F.col(d) if isinstance(d, str) else d
    return F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False))


def shift_rate(shifts: DataFrame, intervals: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Adds ``is_weekend``, ``rate_source`` ('change', 'roster' or 'none'),
    ``rate_effective`` (the change used) and ``rate``.

    The pay rise in force on the shift's start date wins over the roster;
    the weekend rate applies at weekends when it is known, else the weekday
    rate, else 0. Needs the roster attached (``in_roster``, rates).
    """
    iv = intervals.select(
        F.col("worker").alias("_iw"), F.col("effective_date").alias("rate_effective"),
        F.col("valid_to").alias("_ito"), F.col("weekday_rate").alias("_iwd"),
        F.col("weekend_rate").alias("_iwe"))
    cond = ((shifts["worker"] == iv["_iw"]) & (iv["rate_effective"] <= shifts["start_date"])
            & (iv["_ito"].isNull() | (shifts["start_date"] < iv["_ito"])))
    s = shifts.join(iv, cond, "left").withColumn("is_weekend", is_weekend("start_date"))
    changed = F.col("_iw").isNotNull()
    wd = F.when(changed, F.col("_iwd")).otherwise(F.col("weekday_rate"))
    we = F.when(changed, F.col("_iwe")).otherwise(F.col("weekend_rate"))
    return s.withColumns({
        "rate_source": F.when(changed, "change").when(F.col("in_roster"), "roster").otherwise("none"),
        "rate": F.coalesce(F.when(F.col("is_weekend"), we), wd, F.lit(0.0)).cast("double"),
    }).drop("_iw", "_ito", "_iwd", "_iwe")


def shift_pay_hours(shifts: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Adds ``scheme`` (first match: 'subcontractor', 'on_site', 'weekend',
    'weekday') and its ``basic_hours``, ``overtime_hours``, ``drive_hours``
    and ``factor``. Needs durations and ``hours``."""
    H = nz("hours")
    total, pre_home, home_travel = F.col("total"), F.col("pre_home"), F.col("home_travel")
    scheme = (F.when(F.col("subcontractor"), "subcontractor").when(F.col("on_site_pay"), "on_site")
              .when(is_weekend("start_date"), "weekend").otherwise("weekday"))
    day = F.when(F.col("ten_hour"), policy.long_day_hours).otherwise(policy.basic_day_hours)
    long = total > policy.overtime_after_hours
    weekday_basic = F.when(total > 0, day).otherwise(0.0)
    weekday_ot = F.when(long, F.greatest(pre_home - policy.overtime_after_hours, F.lit(0.0))).otherwise(0.0)
    weekday_drive = F.when(long, F.least(total - policy.overtime_after_hours, home_travel)).otherwise(0.0)
    s = shifts.withColumn("scheme", scheme)
    sc = F.col("scheme")
    return s.withColumns({
        "basic_hours": F.when(sc == "weekday", weekday_basic)
        .when(sc == "on_site", F.greatest(H, F.lit(policy.on_site_min_hours))).otherwise(0.0),
        "overtime_hours": F.when(sc == "weekday", weekday_ot)
        .when(sc == "weekend", F.greatest(H, F.lit(policy.weekend_min_hours))).otherwise(0.0),
        "drive_hours": F.when(sc == "weekday", weekday_drive).otherwise(0.0),
        "factor": F.when(sc == "weekday", policy.overtime_factor).otherwise(1.0),
    })


def subcontractor_pay(seconds: Column, policy: Policy = Policy()) -> Column:
    """Tariff: the first-hour charge when any time was on site, plus the
    hourly rate for every started billing step beyond the first hour."""
    step_pay = policy.sub_hourly * policy.sub_step_seconds / 3600.0
    steps = F.ceil(F.greatest(seconds - F.lit(3600), F.lit(0)) / F.lit(policy.sub_step_seconds))
    return (F.when(seconds > 0, F.lit(policy.sub_first_hour)).otherwise(F.lit(0.0)) + steps * step_pay)


def shift_wages(shifts: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Adds ``sub_pay``, ``basic_wage``, ``overtime_wage``, ``total_pay`` and
    ``employer_cost`` (pension on the basic wage plus total pay, uplifted by
    the employer multiplier). Subcontractors are paid their tariff with no
    overtime or uplift; management and special-overhead workers draw no
    wage here."""
    rate = F.col("rate")
    s = shifts.withColumn("sub_pay", subcontractor_pay(nz("seconds", 0), policy))
    basic = r2(F.col("basic_hours") * rate)
    ot = r2(F.col("overtime_hours") * rate * F.col("factor") + F.col("drive_hours") * rate)
    s = s.withColumns({"_bw": basic, "_ow": ot})
    s = s.withColumn("_tp", r2(F.col("_bw") + F.col("_ow")))
    s = s.withColumn("_ec", r2((F.col("_bw") * policy.pension_rate + F.col("_tp")) * policy.employer_multiplier))
    sub = F.col("subcontractor")
    exempt = F.col("management") | F.col("special_overhead")

    def pick(normal: str, tariff: Column) -> Column:
        return F.when(exempt, F.lit(0.0)).when(sub, tariff).otherwise(F.col(normal))

    return s.withColumns({
        "basic_wage": pick("_bw", F.col("sub_pay")),
        "overtime_wage": pick("_ow", F.lit(0.0)),
        "total_pay": pick("_tp", F.col("sub_pay")),
        "employer_cost": pick("_ec", F.col("sub_pay")),
    }).drop("_bw", "_ow", "_tp", "_ec")
