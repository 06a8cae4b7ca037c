"""Invariants of the transform-first route, which has no single reference query: keys,
encodings, the funnel of removed rows, the star's references and the mart's totals."""

import pytest
from pyspark.sql import functions as F

from brewvault.plans import etl
from brewvault.sources.tables import read_sales
from tests.conftest import data_root


@pytest.fixture(scope="module")
def enriched(spark):
    return etl.enrich(spark, data_root("odd"))


def test_enriched_rows(spark, enriched):
    rows, report, counts = enriched
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("transaction_key").alias("k"),
        F.count_if(F.col("transaction_key").isNull()).alias("null_keys"),
        F.count_if(F.col("date_key") == 0).alias("zero_keys"),
        F.count_if(F.col("product_category_mapped").isNull()).alias("unmapped"),
        F.count_if(F.col("gross_revenue") < 0).alias("negative"),
    ).first()
    assert agg.n > 0 and agg.n == agg.k and agg.null_keys == 0
    assert agg.zero_keys == 0 and agg.unmapped == 0 and agg.negative == 0
    flags = [c for c in rows.columns if c.startswith("product_category_") and c != "product_category_mapped"]
    assert flags and "product_category" not in rows.columns
    hot = sum(F.col(f"`{c}`").cast("int") for c in flags)
    assert rows.filter(hot != 1).count() == 0
    assert sorted(r.rule for r in report.filter("pass = 1").collect()) == sorted(
        r.rule for r in report.filter("pass = 2").collect())
    raw = read_sales(spark, data_root("odd"))
    groups = raw.select("transaction_id").distinct().count()
    assert counts["dup_removed"] == raw.count() - groups


def test_star_and_mart(spark, enriched):
    rows = enriched[0]
    star = etl.etl_star(rows)
    fact, dc, dt = star["fact_sales"], star["dim_product_category"], star["dim_trend"]
    assert fact.count() == rows.count() == fact.select("transaction_key").distinct().count()
    assert fact.join(dc, "product_category_id", "left_anti").count() == 0
    assert fact.join(dt, "trend_id", "left_anti").count() == 0
    assert dt.select("trend_id").distinct().count() == dt.count()
    mart = star["mart_daily_category_sales"]
    assert mart.agg(F.sum("n_transactions")).first()[0] == rows.count()
    per_day = rows.groupBy("sale_date").agg(F.sum("gross_revenue").alias("s"))
    joined = mart.groupBy("sale_date").agg(F.sum("daily_revenue").alias("m")).join(per_day, "sale_date")
    assert joined.filter(F.abs(F.col("m") - F.col("s")) > 0.02 * 4).count() == 0


def test_star_reports_total(spark, enriched):
    rows = enriched[0]
    total = rows.agg(F.sum(F.col("gross_revenue").cast("decimal(38,10)"))).first()[0]
    from brewvault.operators.reports import total_revenue

    star = etl.etl_star(rows)
    got = total_revenue(star["fact_sales"]).first().total_revenue
    assert abs(got - float(round(total, 2))) < 1e-9
