"""Business parameters of the jobs report, in one frozen value.

The defaults are the company's standing rules; callers override single fields
with ``dataclasses.replace`` rather than editing code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Visits dated after this day are treated as typos and dropped.
    as_of: dt.date = dt.date(2025, 12, 31)
    # A gap longer than this closes a working stretch (home time fill) and a
    # shorter one before the night cut-off keeps a visit on the previous day.
    rest_gap_hours: float = 8.0
    night_cutoff_hour: int = 7
    # Weekday pay: basic day, the long basic day of ten-hour workers,
    # the overtime threshold and the overtime factor.
    basic_day_hours: float = 9.0
    long_day_hours: float = 10.0
    overtime_after_hours: float = 9.0
    overtime_factor: float = 1.5
    # Minimum paid hours for flat-rate (on-site) workers and weekend shifts.
    on_site_min_hours: float = 7.0
    weekend_min_hours: float = 5.0
    # Fixed overhead per shift, and the higher figure for special workers.
    overhead_per_shift: float = 471.03
    special_overhead: float = 600.0
    # Subcontractor tariff: first-hour charge, later hours, billing step.
    sub_first_hour: float = 90.0
    sub_hourly: float = 60.0
    sub_step_seconds: int = 900
    # Employer cost uplift: pension on basic wage, then the NI multiplier.
    pension_rate: float = 0.03
    employer_multiplier: float = 1.1435
    # Bonus bands on the rounded combined margin (percent):
    # m <= 0 -> -20; m < 25 -> 0; m < 35 -> 20; m < 50 -> 50; else 100.
    bonus_edges: tuple[float, ...] = (0.0, 25.0, 35.0, 50.0)
    bonus_amounts: tuple[int, ...] = (-20, 0, 20, 50, 100)
    # Parts lines expand to unit rows in blocks of this many units, so one
    # bulk line never becomes a single task's unbounded output.
    unit_block: int = 1024
