"""Jobs without a reference query, checked by restating them directly or by round trip."""

import os

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from brewvault.functions.text import snake_case
from brewvault.plans import elt, prepare, profiles, reports
from brewvault.sources.tables import INPUT_TABLES
from tests.compare import rows_of_spark
from tests.conftest import data_root


def test_column_name_normalize(spark):
    root = data_root("odd")
    got = {(r.table_name, r.position): (r.original, r.normalized, r.collides)
           for r in prepare.column_name_normalize(spark, root).collect()}
    want = {}
    for t in INPUT_TABLES:
        names = pq.read_schema(os.path.join(root, f"{t}.parquet")).names
        norm = [snake_case(n) for n in names]
        for i, (n, m) in enumerate(zip(names, norm), start=1):
            want[(t, i)] = (n, m, norm.count(m) > 1)
    assert got == want


def test_table_profile(spark):
    root = data_root("odd")
    got = {(r.table_name, r.column_name): (r.position, r.n_rows, r.n_non_null)
           for r in profiles.table_profile(spark, root).collect()}
    con = duckdb.connect()
    want = {}
    for t in INPUT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        names = pq.read_schema(path).names
        counts = con.execute(
            "SELECT count(*), " + ", ".join(f'count("{n}")' for n in names) + f" FROM read_parquet('{path}')"
        ).fetchone()
        for i, n in enumerate(names, start=1):
            want[(t, n)] = (i, counts[0], counts[i])
    assert got == want
    types = {(r.table_name, r.column_name): r.data_type for r in profiles.table_profile(spark, root).collect()}
    assert types[("coffee_transactions", "ingested_at")] == "timestamp"
    assert types[("stage_runs", "dq_rules")] == "array<struct<rule:string,target:string,ok:boolean>>"


def test_export_report_suite_round_trip(spark):
    root = data_root("sf0.001")
    exported = {r.query_name: (r.n_rows, r.path) for r in reports.export_report_suite(spark, root).collect()}
    direct = {
        "total_revenue": reports.total_revenue, "revenue_by_month": reports.revenue_by_month,
        "revenue_by_category": reports.revenue_by_category,
        "avg_rev_per_unit_by_category": reports.avg_rev_per_unit_by_category,
        "weekend_vs_weekday": reports.weekend_vs_weekday, "top_revenue_days": reports.top_revenue_days,
        "trend_vs_revenue_daily": reports.trend_vs_revenue_daily, "category_trend_avg": reports.category_trend_avg,
        "join_integrity": elt.join_integrity, "monthly_category_revenue": reports.monthly_category_revenue,
    }
    assert set(exported) == set(direct)

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    for name, fn in direct.items():
        want = fn(spark, root)
        got = spark.read.parquet(exported[name][1]).select(*want.columns)
        assert exported[name][0] == got.count()
        assert sorted(rows_of_spark(got), key=key) == sorted(rows_of_spark(want), key=key)


def test_one_hot_category_job(spark):
    root = data_root("odd")
    out = prepare.one_hot_category(spark, root)
    flags = [c for c in out.columns if c.startswith("product_category_")]
    assert "product_category" not in out.columns and flags
    inp = prepare._clip_input(spark, root)
    values = sorted(r[0] for r in inp.select("product_category").distinct().collect() if r[0] is not None)
    assert [c.split("#")[0] for c in flags] == [f"product_category_{v}" for v in values]
    hot = sum(F.col(f"`{c}`").cast("int") for c in flags)
    assert out.filter(hot != 1).count() == 0 and out.count() == inp.count()
