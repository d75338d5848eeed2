"""Company-wide views against plain Python, on visits, parts and shifts made up for the test."""

import datetime as dt
import random

import pytest
from conftest import data_dir
from helpers import roster

from jobledger.plans import parts, visits

START = dt.datetime(2025, 3, 3)


def test_recalls_are_attributed_without_job_values(spark):
    from conftest import data_dir
    from jobledger.plans import common, jobs

    staffed = common.staffed(spark, data_dir("sf0.001"))
    want = jobs.with_job_values(staffed).filter("engineer_recall is not null").select("source_file", "line_no", "engineer_recall")
    assert sorted(jobs.recalled(staffed).collect()) == sorted(want.collect()) != []
