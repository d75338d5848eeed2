"""Approximate queries against exact answers computed here."""

import math

from conftest import data_dir
from pyspark.sql import functions as F

from jobledger.functions.exprs import blank_to_null, strip
from jobledger.plans import common, shifts, visits


def test_distinct_sites_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.dimension, r.name): (r.visits, r.sites) for r in visits.approx_distinct_sites(spark, folder).collect()}
    v = common.clean(spark, folder).withColumns({
        "site": F.when(F.length(strip("site_name")) > 0, F.upper(strip("site_name"))),
        "customer": blank_to_null("customer_name")})
    exact = {}
    for dim, col in (("worker", "worker"), ("customer", "customer")):
        rows = v.filter(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("site").alias("s")).collect()
        exact |= {(dim, r[col]): (r.n, r.s) for r in rows}
    assert set(got) == set(exact)
    for k, (n, s) in exact.items():
        gn, gs = got[k]
        assert gn == n
        assert abs(gs - s) <= (1 if s < 20 else 0.05 * s)


def test_quantiles_are_values_near_the_exact_rank(spark):
    folder = data_dir("sf0.01")
    got = shifts.approx_shift_hours_quantiles(spark, folder).collect()
    vals = {}
    for r in common.base_shifts(spark, folder).filter("pay_month is not null").select("pay_month", "total", "hours").collect():
        m = vals.setdefault(r.pay_month, {"total": [], "hours": []})
        m["total"].append(r.total)
        m["hours"].append(r.hours)
    assert {r.pay_month for r in got} == set(vals)
    for r in got:
        n = len(vals[r.pay_month]["total"])
        assert r.shifts == n
        for col, key, q in (("p50_total", "total", 0.5), ("p90_total", "total", 0.9),
                            ("p50_hours", "hours", 0.5), ("p90_hours", "hours", 0.9)):
            xs = sorted(vals[r.pay_month][key])
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == getattr(r, col)]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
