"""Rows whose key occurs once are neither shuffled nor sorted to find the first row per key."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewvault.operators import dedup, reports
from brewvault.plans import landing_reports, outcomes, prepare, versions

SCHEMA = (
    "transaction_id bigint, transaction_date string, transaction_time string, transaction_qty double, store_id bigint, "
    "store_location string, product_id bigint, unit_price string, product_category string, product_type string, "
    "product_detail string, source_file string, source_line bigint, ingested_at timestamp"
)
TERMS = "scheme string, category string, priority int, match string, term string, term_id int"


def line(number, key, qty=1.0, day=1):
    return (key, "2024-01-01", "08:00:00", qty, 1, "A", 2, "3.5", "Coffee", "Latte", "Small", "f", number, dt.datetime(2024, 1, day))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [line(1, 10, 2.0, 2), line(2, 10, 1.0), line(3, 11), line(4, None, 5.0), line(5, None, 4.0, 2), line(6, 12), line(6, 12)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/coffee_transactions.parquet")
    spark.createDataFrame([("regex", "coffee", 1, "word", "latte", 1)], TERMS).write.parquet(f"{root}/category_terms.parquet")
    return root


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    prepare.clip_and_scale_measures,
    prepare.one_hot_category,
    prepare._clip_input,
    prepare.impute_missing_values,
    prepare.attach_category_first_row,
    prepare.dedup_keep_first,
])
def test_first_rows_without_a_shuffle(spark, tables, job):
    out = job(spark, tables)
    assert "hashpartitioning" not in plan_of(out)
    keys = sorted(r.transaction_key or "" for r in out.collect())
    assert keys == ["10", "11", "12"] if job is prepare.attach_category_first_row else ["", "10", "11", "12"]


@pytest.mark.parametrize("most", [0, 10])
def test_first_rows_equal_the_grouped_ones(spark, tables, monkeypatch, most):
    monkeypatch.setattr(dedup, "MAX_REPEATED", most)
    sales = prepare.read_sales(spark, tables)
    found, known = (f(sales, ["transaction_id"], count_col="n") for f in (dedup.first_rows, dedup.first_per_key))
    assert found.columns == known.columns and sorted(map(str, found.collect())) == sorted(map(str, known.collect()))


def test_late_lines_are_counted_without_a_shuffle_of_lines(spark, tables):
    out = landing_reports.late_line_report(spark, tables)
    plan = plan_of(out)
    assert "hashpartitioning(transaction_id" not in plan and "source_line" not in "".join(x for x in plan.splitlines() if "hashpartitioning" in x)
    assert sorted(tuple(r) for r in out.collect()) == [("f", 0, 4, 0), ("f", 1, 2, 1)]


def test_only_repeated_sales_are_put_in_order(spark, tables):
    out = versions.versions(prepare.read_sales(spark, tables))
    assert "LeftSemi" in plan_of(out)
    found = sorted((r.source_line, r.version, r.is_current) for r in out.collect())
    assert found == [(1, 2, True), (2, 1, False), (3, 1, True), (4, 1, True), (5, 1, True), (6, 1, True)]


def test_only_lines_of_repeated_sales_are_joined(spark, tables):
    lines = prepare.read_sales(spark, tables).distinct().selectExpr("*", "if(source_line = 3, 'excluded', null) as outcome")
    out = outcomes.trace_lines(lines)
    assert "LeftSemi" in plan_of(out)
    found = {r.source_line: (r.outcome, r.loaded_line) for r in out.collect()}
    assert found == {1: ("repeated_id", 2), 2: ("loaded", 2), 3: ("excluded", None), 4: ("repeated_id", None), 5: ("repeated_id", None), 6: ("loaded", 6)}


@pytest.mark.parametrize("most", [0, 10])
def test_distinct_keys_are_counted_from_repeated_ones(spark, monkeypatch, most):
    monkeypatch.setattr(dedup, "MAX_REPEATED", most)
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (1, "b"), (1, None), (1, None), (2, None), (2, "c"), (2, "d")], "g int, k string")
    flagged = dedup.flag_repeated(rows, "k")
    assert {r.k for r in flagged.where(~flagged[dedup.REPEATED]).collect()} == ({"b", "c", "d"} if most else set())
    found = flagged.groupBy("g").agg(dedup.distinct_keys(flagged, "k").alias("n"))
    assert {r.g: r.n for r in found.collect()} == {1: 2, 2: 3}


def test_daily_marts_hold_only_repeated_keys(spark):
    fact = spark.createDataFrame([(1, "a", 2.0), (1, "a", 2.0), (1, "b", 1.0)], "sale_date int, transaction_key string, gross_revenue double")
    mart = reports.trend_vs_revenue_daily(dedup.flag_repeated(fact.withColumn("trend_for_product", F.lit(1.0)), "transaction_key"))
    assert "hashpartitioning(sale_date" in plan_of(mart) and "hashpartitioning(sale_date, transaction_key" not in plan_of(mart)
    assert [tuple(r) for r in mart.collect()] == [(1, 3, 2, 5.0, 1.0)]
