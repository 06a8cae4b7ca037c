"""What the transform-first jobs store on the way, and that it does not change their rows."""

import datetime as dt
import re

import pytest

from brewvault.operators import quality as rules
from brewvault.plans import etl, quality
from brewvault.session import materialize
from tests.test_single_keys import SCHEMA, TERMS, line, plan_of


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [line(1, 10, 2.0, 2), line(2, 10, 1.0), line(3, 11), line(4, None, 5.0), line(5, 12, None), line(5, 12, None)]
    undated = (13, " 2024-02-30", None, 1.0, 1, None, 2, "x", None, "Latte", None, "f", 6, dt.datetime(2024, 1, 3))
    spark.createDataFrame([*rows, undated], SCHEMA).write.parquet(f"{root}/coffee_transactions.parquet")
    spark.createDataFrame([("regex", "coffee", 1, "word", "latte", 1)], TERMS).write.parquet(f"{root}/category_terms.parquet")
    pulls = [(dt.date(2024, 1, 1), 40.0, 10.0, None, 5.0), (dt.date(2024, 1, 1), 60.0, 10.0, None, 5.0)]
    spark.createDataFrame(pulls, "date date, coffee double, bakery double, tea double, chocolate double").write.parquet(f"{root}/interest_pulls.parquet")
    return root


def test_rows_are_stored_twice_and_without_unread_text(spark, tables, monkeypatch):
    stored = {}

    def store(df, label, **options):
        stored[label] = df.columns
        return materialize(df, label, **options)

    for module in (etl, quality, rules):
        monkeypatch.setattr(module, "materialize", store)
    etl._enriched_rows(spark, tables)
    assert list(stored) == ["etl_first_rows", "etl_enriched"]
    assert not {"transaction_time", "store_location", "product_detail"} & {c for columns in stored.values() for c in columns}


def test_wanted_columns_have_the_same_rows(spark, tables):
    every, report, counts = etl.enrich(spark, tables)
    some, same_report, same_counts = etl.enrich(spark, tables, etl.STAR_COLUMNS)
    assert sorted(map(str, every.select(*etl.STAR_COLUMNS).collect())) == sorted(map(str, some.collect()))
    assert sorted(map(str, report.collect())) == sorted(map(str, same_report.collect())) and counts == same_counts
    found = {r.transaction_key: (r.transaction_qty, r.gross_revenue, r.trend_for_product) for r in some.collect()}
    assert found == {"10": (1.0, 3.5, 50.0), "11": (1.0, 3.5, 50.0), "12": (1.0, 3.5, 50.0)}


def test_dimensions_are_found_once(spark, tables):
    star = etl.etl_star(etl._enriched_rows(spark, tables))
    assert "Aggregate" not in plan_of(star["fact_sales"]) and "Aggregate" not in plan_of(star["dim_date"])
    assert star["fact_sales"].count() == 3


def test_daily_report_shuffles_only_repeated_keys(spark, tables):
    out = etl.etl_star_reports(spark, tables)
    plan = plan_of(out)
    assert "hashpartitioning(sale_date" in plan and not re.search(r"hashpartitioning\(sale_date#\d+, transaction_key#", plan)
    assert '"n_unique_tx":3' in "".join(r.row_json for r in out.collect())
