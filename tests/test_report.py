"""Every display column of the jobs report, and the shape of the shared plan."""

import contextlib
import datetime as dt
import io

import pytest
from helpers import no_rates, roster, visits

from conftest import data_dir
from jobledger.operators.dims import InvalidDimensionError
from jobledger.plans import jobs, shifts

LINES = [
    dict(job_number="M01", quote_number="Q9", customer_order_number="PO1", job_category="Boiler", customer_name="Acme",
         site_name="Depot", engineer="Ann", job_travel="10/06/2025 08:00", time_on_site="10/06/2025 09:00",
         time_off_site="10/06/2025 11:00", material_cost="40", material_sell="60", total_sell="260", status="Invoiced"),
    dict(job_number="M02", engineer="Ann", job_travel="10/06/2025 11:00", time_on_site="10/06/2025 12:00",
         time_off_site="10/06/2025 14:00", home_time="10/06/2025 15:00", material_cost="10", material_sell="30",
         total_sell="530"),
]


def test_shift_measures_travel_once_per_shift(spark):
    """Only the summary visit carries them to the join with the report's texts."""
    staff = roster(spark, [{"worker": "Ann", "weekday_rate": 20.0, "weekend_rate": 30.0}])
    first, last = jobs.jobs_report_visits(visits(spark, LINES), staff, no_rates(spark)).orderBy("line_no").collect()
    assert (first.shift_total_pay, first.shift_hours, first.shift_shift_start) == (None, None, None)
    assert last.shift_total_pay > 0 and last.shift_hours == 4.0
    assert first.shift_per_hour == last.shift_per_hour > 0 and first.shift_pay_month == last.shift_pay_month


def test_duplicate_workers_stop_every_shift_query(spark):
    staff = roster(spark, [{"worker": "Ann"}, {"worker": "Ann "}])
    for build in (jobs.staffed, jobs.allocated):
        with pytest.raises(InvalidDimensionError):
            build(visits(spark, LINES), staff)


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_timed_shifts_take_two_shuffles(spark):
    """One for the worker window and one for the shifts, which are hashed."""
    text = plan(shifts.shift_durations(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") <= 3  # the third, if any, is the roster's
    assert text.count("hashpartitioning(source_file") == 2
    assert "SortAggregate" not in text and "RDDScan" not in text and "ExistingRDD" not in text


def test_shift_money_does_not_depend_on_partitions(spark):
    folder, seen = data_dir("sf0.001"), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        seen.append(sorted(map(str, shifts.shift_profit(spark, folder).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == seen[1]


def test_visits_carry_no_roster_columns_once_labelled(spark, monkeypatch):
    """Shifts get them anew, so neither the checkpoint nor later shuffles hold them per visit."""
    kept, real = [], jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df: kept.append(set(df.columns)) or real(df))
    staff = roster(spark, [{"worker": "Ann", "weekday_rate": 20.0, "ten_hour": True}])
    lines = [*LINES, dict(job_number="M03", engineer=None, job_travel="10/06/2025 08:00")]
    got = {r.line_no: r for r in jobs.jobs_report_visits(visits(spark, lines), staff, no_rates(spark)).collect()}
    assert kept and not kept[0] & {"in_roster", "weekday_rate", "ten_hour", "management", "raw_share"}
    assert got[2].shift_rate == 20.0 and got[2].shift_basic_wage == 200.0 and got[3].shift_rate == 0.0
