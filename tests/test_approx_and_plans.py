"""Approximate jobs stay within their stated error bounds, and plans keep the shape the
jobs rely on at scale: broadcast joins for bounded dimensions, pruned scans, no Python
per row."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brewvault.plans import elt, prepare, reports
from tests.conftest import data_root


def rank_ok(values_sorted, v, p, tol):
    """``v`` occurs in the values and one of its ranks is within ``tol`` of p(n-1)."""
    lo = bisect.bisect_left(values_sorted, v)
    hi = bisect.bisect_right(values_sorted, v) - 1
    if lo > hi:
        return False
    target = p * (len(values_sorted) - 1)
    return (lo - tol) <= target <= (hi + tol)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_approx_clip_bounds(spark, sf):
    root = data_root(sf)
    inp = prepare._clip_input(spark, root)
    out = {r.column_name: r for r in prepare.approx_clip_bounds(spark, root).collect()}
    for c in ("unit_price", "transaction_qty"):
        vals = sorted(r[0] for r in inp.select(c).collect() if r[0] is not None)
        r = out[c]
        n = len(vals)
        assert r.n_values == n
        assert rank_ok(vals, r.q1, 0.25, 0.001 * n) and rank_ok(vals, r.q3, 0.75, 0.001 * n)
        assert r.lo == r.q1 - 1.5 * (r.q3 - r.q1) and r.hi == r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.n_below == sum(1 for v in vals if v < r.lo) and r.n_above == sum(1 for v in vals if v > r.hi)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_approx_revenue_quantiles(spark, sf):
    root = data_root(sf)
    by_cat = defaultdict(list)
    for r in elt.elt_wide_fact(spark, root).select("product_category_mapped", "gross_revenue").collect():
        by_cat[r[0]].append(r[1])
    out = {r.product_category_mapped: r for r in elt.approx_revenue_quantiles(spark, root).collect()}
    assert set(out) == set(by_cat)
    for cat, vals in by_cat.items():
        vals.sort()
        r = out[cat]
        assert r.n_rows == len(vals)
        assert rank_ok(vals, r.approx_median, 0.5, 0.01 * len(vals))
        assert rank_ok(vals, r.approx_p99, 0.99, 0.01 * len(vals))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_approx_daily_unique_transactions(spark, sf):
    root = data_root(sf)
    exact = {
        r.sale_date: r.n
        for r in elt.elt_wide_fact(spark, root).groupBy("sale_date")
        .agg(F.count_distinct("transaction_key").alias("n")).collect()
    }
    approx = {r.sale_date: r.approx_unique_tx for r in elt.approx_daily_unique_transactions(spark, root).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert approx[d] == n
        else:
            assert abs(approx[d] - n) <= 0.05 * n


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_fact_plan(spark):
    df = elt.elt_wide_fact(spark, data_root("sf0.001"))
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "coffee_transactions" in line]
    assert scan and all("product_detail" not in s and "store_location" not in s for s in scan)


def test_reports_never_shuffle_the_fact_into_a_join(spark):
    df = reports.category_trend_avg(spark, data_root("sf0.001"))
    plan = plan_text(df)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_star_fact_pushes_the_key_filter_to_the_scan(spark):
    df = elt.elt_star_fact(spark, data_root("sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(transaction_id)" in plan
    assert "SortAggregate" in plan and "partial_min" in plan
