"""Hand-worked cases for each rule's thresholds and quirks (made-up rows)."""

import datetime as dt

import pytest
from helpers import D, rates, roster, visits
from pyspark.sql import functions as F

from jobledger.functions import pay_month, parse_money, parse_quantity, parse_timestamp, r2, week_end
from jobledger.operators.allocation import job_families
from jobledger.operators.dims import InvalidDimensionError
from jobledger.plans import jobs


def one(df, col):
    return [r[col] for r in df.orderBy("line_no").collect()]


def test_money_parsing(spark):
    df = spark.createDataFrame([("£1,234.50",), ("(12.50)",), ("PO 123",), ("1.2.3",), ("",), (" £ 9 ",)], "s string")
    got = [r.v for r in df.select(parse_money("s").alias("v")).collect()]
    assert got == [1234.5, 12.5, 123.0, None, None, 9.0]


def test_timestamp_parsing(spark):
    texts = ["03/06/2025 07:00", "3/6/2025 7:00:30", "2025-06-03 07:00:00", "2025-06-03 07:00", " 03/06/2025 ",
             "31/02/2025 09:00", "00/00/0000 00:00", "TBC", "1/1/2024 23:59:60", "1/1/2024 24:00", "2025-06-03T07:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_timestamp("s").alias("v")).collect()]
    assert got == [dt.datetime(2025, 6, 3, 7), dt.datetime(2025, 6, 3, 7, 0, 30), dt.datetime(2025, 6, 3, 7),
                   dt.datetime(2025, 6, 3, 7), dt.datetime(2025, 6, 3), None, None, None, None, None, None]


def test_quantity_rule(spark):
    df = spark.createDataFrame([("2.9",), ("0",), ("-3",), ("x",), (None,), ("250",)], "q string")
    assert [r.n for r in df.select(parse_quantity("q").alias("n")).collect()] == [2, 1, 1, 1, 1, 250]


def test_r2_rounds_half_to_even_and_drops_negative_zero(spark):
    # Scale, round half to even, scale back: 2.675 * 100 is exactly 267.5 in
    # binary floating point, so it rounds to 268.
    df = spark.createDataFrame([(0.125,), (0.135,), (-0.001,), (2.675,), (0.005,)], "x double")
    assert [r.v for r in df.select(r2("x").alias("v")).collect()] == [0.12, 0.14, 0.0, 2.68, 0.0]


def test_pay_calendar(spark):
    days = [D(2024, 1, 29), D(2024, 1, 30), D(2025, 6, 23), D(2025, 6, 24), D(2025, 12, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(pay_month("d").alias("m"), week_end("d").alias("w")).collect()
    assert [r.m for r in got] == ["2024-01", "2024-02", "2025-06", "2025-07", "2026-01"]
    assert got[1].w == D(2024, 2, 5) and got[0].w == D(2024, 1, 29)


def test_job_families(spark):
    df = spark.createDataFrame([(n,) for n in ["M1", "M1/", "M1/002", "M1/A", "M1/1/2", None]], "job_number string")
    got = job_families(df).collect()
    assert [r.seq for r in got] == [-1, -1, 2, 9999, 9999, None]
    assert [r.base_job for r in got] == ["M1", "M1", "M1", "M1", "M1", None]


def test_quoted_jobs_net_materials_twice(spark):
    v = visits(spark, [dict(job_number="Q01", job_type="Quoted", engineer="A", job_travel="03/06/2025 07:00",
                            time_on_site="03/06/2025 08:00", time_off_site="03/06/2025 09:00",
                            total_sell="1000", material_sell="300")])
    c = jobs.clean(v).collect()[0]
    assert (c.total_sell, c.labour) == (700.0, 400.0)


def test_cancelled_and_future_rows_dropped(spark):
    v = visits(spark, [dict(engineer="A", status=" cancelled", job_travel="03/06/2025 07:00"),
                       dict(engineer="A", job_travel="03/06/2025 07:00", time_off_site="03/06/2031 09:00"),
                       dict(engineer="A", status=None)])
    assert [r.line_no for r in jobs.clean(v).collect()] == [3]


def test_home_time_fill_needs_a_gap_over_eight_hours(spark):
    v = visits(spark, [
        dict(engineer="A", job_travel="02/06/2025 08:00", time_on_site="02/06/2025 09:00", time_off_site="02/06/2025 16:00"),
        dict(engineer="A", job_travel="03/06/2025 00:00", time_on_site="03/06/2025 01:00", time_off_site="03/06/2025 02:00"),
        dict(engineer="B", job_travel="02/06/2025 08:00", time_on_site="02/06/2025 09:00", time_off_site="02/06/2025 16:00"),
        dict(engineer="B", job_travel="03/06/2025 00:01", time_on_site="03/06/2025 01:00", time_off_site="03/06/2025 02:00"),
    ])
    got = jobs.sequenced(v).orderBy("line_no").collect()
    assert [r.home_time for r in got] == [None, None, dt.datetime(2025, 6, 2, 16), None]


def test_night_work_moves_back_a_day(spark):
    v = visits(spark, [
        dict(engineer="A", job_travel="02/06/2025 22:00", time_on_site="02/06/2025 22:30", time_off_site="02/06/2025 23:00"),
        dict(engineer="A", job_travel="03/06/2025 06:59", time_on_site="03/06/2025 07:10", time_off_site="03/06/2025 07:30"),
        dict(engineer="B", job_travel="02/06/2025 20:00", time_on_site="02/06/2025 21:00", time_off_site="02/06/2025 23:00"),
        dict(engineer="B", job_travel="03/06/2025 07:00", time_on_site="03/06/2025 07:10", time_off_site="03/06/2025 07:30"),
        dict(engineer="C", job_travel="02/06/2025 20:00", time_on_site="02/06/2025 21:00", time_off_site="02/06/2025 22:00"),
        dict(engineer="C", job_travel="03/06/2025 06:00", time_on_site="03/06/2025 06:10", time_off_site="03/06/2025 06:30"),
    ])
    got = one(jobs.sequenced(v), "work_date")
    assert got == [D(2025, 6, 2), D(2025, 6, 2), D(2025, 6, 2), D(2025, 6, 3), D(2025, 6, 2), D(2025, 6, 3)]


def _job(engineer, start, hours, job="M1"):
    on = dt.datetime(2025, 6, 3, start)
    off = on + dt.timedelta(hours=hours)
    f = "%d/%m/%Y %H:%M"
    return dict(job_number=job, engineer=engineer, job_travel=on.strftime(f), time_on_site=on.strftime(f),
                time_off_site=off.strftime(f), home_time=off.strftime(f), total_sell="900",
                material_sell="0", material_cost="0")


def test_shares_move_from_assistants_to_engineers(spark):
    r = roster(spark, [dict(worker="E1", weekday_rate=20.0), dict(worker="E2", weekday_rate=20.0),
                       dict(worker="AS", weekday_rate=0.0, cost_assistant=True, role_assistant=True)])
    v = visits(spark, [_job("E1", 8, 2), _job("E2", 8, 1), _job("AS", 8, 3)])
    assert one(jobs.allocated(v, r), "total_sell") == [600.0, 300.0, 0.0]
    v = visits(spark, [_job("E1", 8, 0), _job("AS", 8, 3)])
    assert one(jobs.allocated(v, r), "total_sell") == [0.0, 0.0]


def test_recall_attribution(spark):
    r = roster(spark, [dict(worker="B", weekday_rate=0.0, cost_assistant=True)] +
               [dict(worker=w, weekday_rate=20.0) for w in "ACD"])
    v = visits(spark, [dict(_job("A", 8, 1, "M1")), dict(_job("B", 9, 1, "M1/1"), job_type="Recall"),
                       dict(_job("C", 10, 1, "M1/2"), job_type="Recall"),
                       dict(_job("D", 11, 1, "M1/3"), job_type="Recall")])
    assert one(jobs.allocated(v, r), "engineer_recall") == [None, None, "A", "C"]


def test_recall_carry_crosses_suffix_blocks(spark):
    # Suffixes far apart land in different scan blocks; the carry must cross them.
    r = roster(spark, [dict(worker=w, weekday_rate=20.0) for w in "AE"])
    v = visits(spark, [dict(_job("A", 8, 1, "F1/1")), dict(_job("E", 9, 1, "F1/5000"), job_type="Recall"),
                       dict(_job("A", 10, 1, "F1/90000"), job_type=" RECALL")])
    assert one(jobs.allocated(v, r), "engineer_recall") == [None, "A", "E"]


def test_rate_changes_apply_from_their_day(spark):
    r = roster(spark, [dict(worker="W3", weekday_rate=16.0, weekend_rate=35.0)])
    rc = rates(spark, [("W3", D(2024, 1, 9), 18.0, 36.0), ("W3 ", D(2024, 1, 23), 21.0, 38.0)])
    days = ["08/01/2024", "09/01/2024", "13/01/2024", "23/01/2024"]
    v = visits(spark, [dict(engineer="W3", job_travel=f"{d} 08:00", time_on_site=f"{d} 09:00",
                            time_off_site=f"{d} 10:00", home_time=f"{d} 11:00", material_cost="0",
                            material_sell="0", total_sell="0") for d in days])
    s = jobs.costed_shifts(jobs.allocated(v, r), r, rc).orderBy("start_date").collect()
    assert [x.rate for x in s] == [16.0, 18.0, 36.0, 21.0]


def _shift(spark, rows, roster_rows, rate_rows=()):
    r = roster(spark, roster_rows)
    v = visits(spark, rows)
    return jobs.costed_shifts(jobs.allocated(v, r), r, rates(spark, list(rate_rows))).collect()


def test_subcontractor_tariff(spark):
    got = []
    for minutes in (0, 60, 61, 130):
        on = dt.datetime(2025, 6, 3, 8)
        off = on + dt.timedelta(minutes=minutes)
        f = "%d/%m/%Y %H:%M"
        s = _shift(spark, [dict(engineer="S", job_travel=on.strftime(f), time_on_site=on.strftime(f),
                                time_off_site=off.strftime(f), home_time=off.strftime(f), material_cost="0",
                                material_sell="0", total_sell="0")],
                   [dict(worker="S", weekday_rate=0.0, subcontractor=True, role_subcontractor=True)])
        got.append(s[0].total_pay)
    assert got == [0.0, 90.0, 105.0, 165.0]


def test_ten_hour_worker_pay(spark):
    s = _shift(spark, [dict(engineer="T", job_travel="03/06/2025 07:00", time_on_site="03/06/2025 08:00",
                            time_off_site="03/06/2025 16:30", home_time="03/06/2025 17:00",
                            material_cost="0", material_sell="0", total_sell="0")],
               [dict(worker="T", weekday_rate=15.0, weekend_rate=35.0, ten_hour=True)])[0]
    assert (s.basic_wage, s.overtime_wage) == (150.0, 18.75)


def test_weekday_shift_without_home_time_earns_nothing(spark):
    s = _shift(spark, [dict(engineer="W", job_travel="03/06/2025 07:00", time_on_site="03/06/2025 08:00",
                            time_off_site="03/06/2025 16:30", material_cost="0", material_sell="0", total_sell="0")],
               [dict(worker="W", weekday_rate=20.0, weekend_rate=35.0)])[0]
    assert s.total_pay == 0.0


def test_weekend_and_flat_rate_pay(spark):
    sat = _shift(spark, [dict(engineer="W", job_travel="07/06/2025 08:00", time_on_site="07/06/2025 08:00",
                              time_off_site="07/06/2025 11:00", home_time="07/06/2025 12:00",
                              material_cost="0", material_sell="0", total_sell="0")],
                 [dict(worker="W", weekday_rate=20.0, weekend_rate=35.0)])[0]
    assert (sat.overtime_wage, sat.employer_cost) == (175.0, 200.11)
    flat = _shift(spark, [dict(engineer="F", job_travel="03/06/2025 08:00", time_on_site="03/06/2025 08:00",
                               time_off_site="03/06/2025 12:00", home_time="03/06/2025 13:00",
                               material_cost="0", material_sell="0", total_sell="0")],
                  [dict(worker="F", weekday_rate=25.0, weekend_rate=25.0, on_site_pay=True, cost_assistant=True)])[0]
    assert (flat.basic_wage, flat.employer_cost) == (175.0, 206.12)


COMPLETE = dict(job_number="M1", engineer="W", job_travel="03/06/2025 07:00", time_on_site="03/06/2025 08:00",
                time_off_site="03/06/2025 17:00", home_time="03/06/2025 18:00", total_sell="£1,200.00",
                material_sell="200", material_cost="120")


def test_complete_shift(spark):
    s = _shift(spark, [COMPLETE], [dict(worker="W", weekday_rate=20.0, weekend_rate=35.0)])[0]
    assert (s.hours, s.shift_hours, s.basic_wage, s.overtime_wage, s.total_pay) == (9.0, 11.0, 180.0, 50.0, 230.0)
    assert (s.employer_cost, s.overhead, s.total_cost, s.per_hour) == (269.18, 471.03, 740.21, 52.34)
    assert (s.labour_profit, s.labour_margin, s.parts_profit, s.total_profit) == (259.79, 25.98, 80.0, 339.79)
    assert (s.combined_margin, s.bonus, s.pay_month) == (28.32, 20, "2025-06")


def test_office_only_shift_keeps_margins_with_overhead(spark):
    s = _shift(spark, [dict(COMPLETE, job_type="Office Visit")],
               [dict(worker="W", weekday_rate=20.0, weekend_rate=35.0)])[0]
    assert (s.overhead, s.total_cost, s.labour_profit, s.bonus, s.combined_margin) == (0.0, 269.18, 730.82, 0, 28.32)


def test_bonus_bands(spark):
    from jobledger.operators.profit import bonus_band
    df = spark.createDataFrame([(m,) for m in (0.0, 0.01, 24.99, 25.0, 35.0, 50.0)], "m double")
    assert [r.b for r in df.select(bonus_band(F.col("m")).alias("b")).collect()] == [-20, 0, 0, 20, 50, 100]


def test_duplicate_rate_change_fails_payroll(spark):
    r = roster(spark, [dict(worker="W", weekday_rate=20.0)])
    rc = rates(spark, [("W", D(2024, 1, 9), 18.0, 36.0), ("W ", D(2024, 1, 9), 19.0, 36.0)])
    with pytest.raises(InvalidDimensionError):
        jobs.costed_shifts(jobs.allocated(visits(spark, [COMPLETE]), r), r, rc)


def test_missing_required_column_is_rejected(spark):
    with pytest.raises(ValueError, match="engineer"):
        jobs.clean(visits(spark, [COMPLETE]).drop("engineer"))


def test_a_recall_counts_for_every_customer_of_its_family(spark):
    from jobledger.plans.visits import recalled_families

    rows = [{**COMPLETE, "job_number": job, "job_type": kind, "customer_name": customer} for job, kind, customer in (
        ("M1", "Reactive", "Mill"), ("M1/002", "recall ", "Mill"), ("M1/003", "PPM", "Dock"), ("M2", "Reactive", "Dock"), (None, "Recall", "Dock"))]
    got = {r.customer: (r.families, r.recalled, r.rate) for r in recalled_families(jobs.clean(visits(spark, rows))).collect()}
    assert got == {"Mill": (1, 1, 1.0), "Dock": (2, 1, 0.5)}
