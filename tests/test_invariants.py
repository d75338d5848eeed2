"""Invariants of the jobs pipeline over the test tables, and plan shape."""

import contextlib
import io

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from jobledger.operators.ranking import ordinal_within, top_k
from jobledger.plans import jobs, shifts
from jobledger.sources.tables import Tables


@pytest.fixture(scope="module")
def costed(spark):
    t = Tables(spark, data_dir("sf0.001"))
    return jobs.jobs_visits(t.job_visits, t.roster, t.rate_changes).cache()


def test_one_summary_visit_per_shift(costed):
    per = costed.groupBy("source_file", "worker", "work_date").agg(F.count_if("is_summary").alias("n"))
    assert per.filter("n != 1").count() == 0


def test_shares_sum_to_one_when_an_engineer_has_time(costed):
    jobs_ = (costed.filter(F.col("job_number").isNotNull())
             .groupBy("source_file", "job_number")
             .agg(F.sum("share").alias("s"), F.min("seconds").alias("mn"), F.sum("seconds").alias("J"),
                  F.sum(F.when(~F.col("is_assistant"), F.col("seconds"))).alias("eng"),
                  F.count_if(F.col("worker").isNull()).alias("nulls")))
    ok = jobs_.filter((F.col("mn") >= 0) & (F.col("eng") > 0) & (F.col("nulls") == 0))
    assert ok.count() > 0
    assert ok.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_row_costs_add_back_to_shift_cost(spark):
    rec = shifts.row_cost_reconciliation(spark, data_dir("sf0.001"))
    assert rec.filter(~F.col("within")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    t = Tables(spark, data_dir("sf0.001"))
    cols = ["source_file", "line_no", "share", "engineer_recall", "row_cost", "is_summary"]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.jobs_visits(t.job_visits, t.roster, t.rate_changes).select(*cols).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = jobs.jobs_visits(t.job_visits, t.roster, t.rate_changes).select(*cols).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(a) == sorted(b)


def test_files_are_costed_independently(spark):
    t = Tables(spark, data_dir("sf0.001"))
    files = sorted(r.source_file for r in t.job_visits.select("source_file").distinct().collect())[:2]
    cols = ["source_file", "line_no", "total_sell", "row_cost", "engineer_recall"]

    def run(names):
        raw = t.job_visits.filter(F.col("source_file").isin(names))
        return jobs.jobs_visits(raw, t.roster, t.rate_changes).select(*cols).collect()

    assert sorted(run(files)) == sorted(run(files[:1]) + run(files[1:]))


def test_ordinal_within_numbers_every_group_from_one(spark):
    # Many partitions, groups spanning several of them, and identical copies.
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") % 977).alias("k"))
    out = ordinal_within(df.repartition(7), ["g"], ["k"], F.floor(F.col("k") / 100)).collect()
    for g in range(3):
        rows = sorted((r.position, r.k) for r in out if r.g == g)
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert [k for _, k in rows] == sorted(k for _, k in rows)


def test_top_k_matches_a_plain_ranking(spark):
    df = spark.range(0, 3000).select((F.col("id") % 4).alias("g"), ((F.col("id") * 7919) % 1000).alias("v"),
                                      F.col("id").cast("string").alias("name"))
    got = top_k(df, ["g"], [F.col("v").desc(), F.col("name")], 5, "name").collect()
    for g in range(4):
        mine = [(r.rank, r.name) for r in sorted(got, key=lambda r: r.rank) if r.g == g]
        expect = sorted(((-r.v, r.name) for r in df.filter(F.col("g") == g).collect()))[:5]
        assert [n for _, n in mine] == [n for _, n in expect]
