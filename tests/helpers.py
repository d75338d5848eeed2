"""Builders of small export, roster and rate tables for hand-worked cases.

All names, jobs and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

VISIT_COLUMNS = (
    "source_file", "line_no", "job_number", "quote_number", "customer_order_number", "job_type", "status",
    "job_category", "customer_name", "site_name", "engineer", "job_travel", "time_on_site", "time_off_site",
    "home_time", "material_cost", "material_sell", "total_sell", "job_ref_1",
)

ROSTER_SCHEMA = (
    "worker string, weekday_rate double, weekend_rate double, promoted_on date, cost_assistant boolean, "
    "role_assistant boolean, subcontractor boolean, role_subcontractor boolean, ten_hour boolean, "
    "on_site_pay boolean, special_overhead boolean, zero_overhead boolean, management boolean, "
    "night boolean, branch string"
)
FLAGS = ("cost_assistant", "role_assistant", "subcontractor", "role_subcontractor", "ten_hour",
         "on_site_pay", "special_overhead", "zero_overhead", "management", "night")


def visits(spark: SparkSession, rows: list[dict], file: str = "JobsExport_T_20250610.csv") -> DataFrame:
    data = []
    for i, r in enumerate(rows, start=1):
        full = {c: None for c in VISIT_COLUMNS}
        full.update(source_file=file, line_no=i, job_type="Reactive", status="Complete")
        full.update(r)
        data.append(tuple(full[c] for c in VISIT_COLUMNS))
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in VISIT_COLUMNS)
    return spark.createDataFrame(data, schema)


def roster(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = []
    for r in rows:
        full = {"weekday_rate": None, "weekend_rate": None, "promoted_on": None, "branch": "T"}
        full.update({f: False for f in FLAGS})
        full.update(r)
        data.append(tuple(full[c.split()[0]] for c in ROSTER_SCHEMA.split(", ")))
    return spark.createDataFrame(data, ROSTER_SCHEMA)


def rates(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "worker string, effective_date date, weekday_rate double, weekend_rate double")


def no_rates(spark: SparkSession) -> DataFrame:
    return rates(spark, [])


D = dt.date
