"""Amounts beyond the exact decimal range stop no report and do not disappear. The amounts are
made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from brewvault.functions.numbers import add_totals, as_double, rounded, rounded_mean, total
from brewvault.operators import reports


def sums(spark, values):
    rows = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "g int, v double")
    v = F.col("v")
    once = rows.agg(as_double(total(v)), rounded(total(v)), rounded_mean(v)).first()
    twice = rows.groupBy("g").agg(total(v).alias("t")).agg(rounded(add_totals(F.col("t")))).first()
    assert twice[0] == once[1] or math.isnan(once[1])
    return tuple(once)


def test_totals(spark):
    assert sums(spark, [0.1, 0.2, None, 0.125]) == (0.425, 0.43, 0.14)
    assert sums(spark, [1e28, 1.0, -1e28, 2.0])[0] == 3.0
    assert sums(spark, [1e28, 1.0]) == (1e28, 1e28, 5e27)
    assert sums(spark, [None, None]) == (None, None, None)
    assert sums(spark, [math.inf, 1.0])[:2] == (math.inf, math.inf)
    assert math.isnan(sums(spark, [math.nan, 1.0])[0])


def test_reports_with_one_oversize_sale(spark):
    fact = spark.createDataFrame([(1, 20240101, 1e28), (1, 20240102, 2.5)], "product_category_id bigint, date_key bigint, gross_revenue double")
    dates = spark.createDataFrame([(20240101, 2024, 1, 0), (20240102, 2024, 1, 0)], "date_key bigint, year int, month int, is_weekend int")
    categories = spark.createDataFrame([(1, "tea")], "product_category_id bigint, product_category_mapped string")
    assert reports.total_revenue(fact).first()[0] == pytest.approx(1e28)
    assert reports.revenue_by_month(fact, dates).first().revenue == pytest.approx(1e28)
    assert reports.weekend_vs_weekday(fact, dates).first().avg_revenue_per_tx == pytest.approx(5e27)
    assert reports.revenue_by_category(fact, categories).first().revenue == pytest.approx(1e28)
