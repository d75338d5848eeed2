"""Visits exported twice, and rate intervals, on lines made up for the tests."""

import datetime as dt
import os

import pytest
from helpers import D, rates, roster, visits

from jobledger.plans import shifts


def at(day, hour):
    return f"{day:02}/06/2025 {hour:02}:00"


def visit(job, day, start, end, **more):
    return dict(job_number=job, engineer="Ann", job_travel=at(day, start), time_on_site=at(day, start),
                time_off_site=at(day, end), home_time=at(day, end), material_cost="0", material_sell="0", total_sell="100") | more


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two exports that share a visit; one day is split between them."""
    base = str(tmp_path_factory.mktemp("exports"))
    first = visits(spark, [visit("M1", 10, 8, 10), visit("M2", 10, 9, 12), visit("M3", 11, 8, 9)], "Jobs_A_20250611.csv")
    second = visits(spark, [visit("M1", 10, 8, 10), visit("M4", 10, 12, 13), visit("M5", 12, 8, 9)], "Jobs_B_20250618.csv")
    files = [(f, dt.datetime(2025, 6, d), 1, "x") for f, d in (("Jobs_A_20250611.csv", 12), ("Jobs_B_20250618.csv", 19))]
    tables = {"job_visits": first.unionByName(second), "roster": roster(spark, [{"worker": "Ann", "weekday_rate": 10.0}]),
              "rate_changes": rates(spark, [("Ann ", D(2025, 6, 11), 20.0, None)]),
              "export_files": spark.createDataFrame(files, "file_name string, modified_at timestamp_ntz, size_bytes long, uploaded_by string")}
    for name, df in tables.items():
        df.write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_shifts_by_rate_interval(spark, folder):
    first, second = shifts.worker_rate_history(spark, folder).orderBy("valid_from").collect()
    assert (first.valid_from, first.valid_to, first.weekday_rate, first.shifts) == (None, D(2025, 6, 11), 10.0, 2)
    assert (second.valid_from, second.valid_to, second.weekday_rate, second.shifts, second.hours) == (D(2025, 6, 11), None, 20.0, 2, 2.0)
