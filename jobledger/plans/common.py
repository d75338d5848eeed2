"""Shared entry points of the query functions: each query takes a
``SparkSession`` and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.cleaning import UNUSED_COLUMNS
from jobledger.operators.dims import ensure_unique_keys
from jobledger.plans import jobs
from jobledger.policy import Policy
from jobledger.sources.tables import Tables

DEFAULT = Policy()

REPORT_ONLY = ("quote_number", "customer_order_number", "job_category", "site_name", *UNUSED_COLUMNS)
"""Export columns that only the jobs report shows; analyses of job values
neither read nor checkpoint them."""


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def clean(spark: SparkSession, folder: str, policy: Policy = DEFAULT) -> DataFrame:
    return jobs.clean(tables(spark, folder).job_visits, policy)


def sequenced(spark: SparkSession, folder: str, policy: Policy = DEFAULT) -> DataFrame:
    return jobs.sequenced(tables(spark, folder).job_visits, policy)


def staffed(spark: SparkSession, folder: str, policy: Policy = DEFAULT) -> DataFrame:
    t = tables(spark, folder)
    return jobs.staffed(t.job_visits, t.roster, policy)


def allocated(spark: SparkSession, folder: str, policy: Policy = DEFAULT) -> DataFrame:
    t = tables(spark, folder)
    return jobs.allocated(t.job_visits.drop(*REPORT_ONLY, "customer_name"), t.roster, policy)


def base_shifts(spark: SparkSession, folder: str, policy: Policy = DEFAULT) -> DataFrame:
    """Shifts with totals, durations, pay month, pay hours and overhead (no
    rates needed)."""
    return jobs.base_shifts(allocated(spark, folder, policy), policy)


def timed_shifts(spark: SparkSession, folder: str, policy: Policy = DEFAULT) -> DataFrame:
    """Shifts with durations, pay month, pay hours and overhead. Job values are
    not split, so the amounts on them are the export's."""
    return jobs.base_shifts(staffed(spark, folder, policy), policy)


def paid_shifts(spark: SparkSession, folder: str, policy: Policy = DEFAULT) -> DataFrame:
    """Timed shifts with their rates and wages."""
    t = tables(spark, folder)
    ensure_unique_keys(t.roster, t.rate_changes)
    return jobs.paid_shifts(jobs.staffed(t.job_visits, t.roster, policy, checked=True), t.rate_changes, policy)


def costed_shifts(spark: SparkSession, folder: str, policy: Policy = DEFAULT) -> DataFrame:
    t = tables(spark, folder)
    ensure_unique_keys(t.roster, t.rate_changes)
    visits = jobs.allocated(t.job_visits, t.roster, policy, checked=True, leave_out=(*REPORT_ONLY, "customer_name"))
    return jobs.costed_shifts(visits, t.roster, t.rate_changes, policy, checked=True)


def costed_visits(spark: SparkSession, folder: str, policy: Policy = DEFAULT) -> DataFrame:
    t = tables(spark, folder)
    return jobs.jobs_visits(t.job_visits.drop(*REPORT_ONLY), t.roster, t.rate_changes, policy)
