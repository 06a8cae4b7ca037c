"""Late files, inputs without an upper limit, and runs that fail."""

import os
import time

import pytest
from pyspark.sql import functions as F

from brewvault.functions.classify import Term, keyword_category, load_terms
from brewvault.operators.encode import one_hot
from brewvault.operators.quantiles import exact_percentiles
from brewvault.plans import elt
from brewvault.plans.etl import etl_star_reports
from brewvault.plans.prepare import timeframe
from brewvault.sources import landing
from brewvault.sources.warehouse import Warehouse, read_audit
from brewvault.streaming.jobs import category_mart_stream, daily_gross_stream, land_stream
from tests.conftest import data_root


def _parquet_file(df, folder):
    df.coalesce(1).write.parquet(folder)
    return next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_streams_count_a_file_that_is_older_than_those_seen(spark, scratch_dir):
    root = data_root("sf0.001")
    sales = spark.read.parquet(f"{root}/coffee_transactions.parquet")
    source = os.path.join(scratch_dir, "sales")
    os.makedirs(source)
    halves = [sales.where("source_line % 2 = 0"), sales.where("source_line % 2 = 1")]
    jobs = {
        "lines": lambda: land_stream(spark, source),
        "gross": lambda: daily_gross_stream(spark, source),
        "mart": lambda: category_mart_stream(spark, root, source),
    }
    before = {}
    for i, half in enumerate(halves):
        target = os.path.join(source, f"part-{i}.parquet")
        os.link(_parquet_file(half, os.path.join(scratch_dir, f"half-{i}")), target)
        if i:
            weeks_ago = time.time() - 40 * 86400
            os.utime(target, (weeks_ago, weeks_ago))
        results = {name: job() for name, job in jobs.items()}
        sums = {
            "lines": results["lines"].count(),
            "gross": results["gross"].agg(F.sum("n_transactions")).first()[0],
            "mart": results["mart"].agg(F.sum("n_transactions")).first()[0],
        }
        if i:
            assert sums["lines"] == sales.select("source_file", "source_line").distinct().count()
            assert all(sums[k] > before[k] for k in sums)
        before = sums


def test_many_values_and_terms(spark):
    wide = one_hot(spark.range(1_001).select(F.concat(F.lit("v"), F.col("id").cast("string")).alias("kind")), "kind")
    assert len(wide.columns) == 1_001
    rows = spark.range(10_001).selectExpr(
        "'keyword' AS scheme", "'c' AS category", "1 AS priority", "'part' AS match", "concat('<', id, '>') AS term", "id AS term_id"
    )
    assert len(load_terms(rows, "keyword")) == 10_001
    terms = [Term("c", 1, "part", f"<{i}>", i) for i in range(2_000)]
    found = spark.createDataFrame([("a<1999>",), ("none",)], "t string").select(keyword_category(F.col("t"), terms)).collect()
    assert [r[0] for r in found] == ["c", None]


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [3.0, 1.0, 2.0, None], [1.0] * 50 + [9.0, -4.0, 2.5]])
def test_exact_percentiles(spark, values):
    df = spark.createDataFrame([(v, None) for v in values], "x double, y double").repartition(3)
    known = sorted(v for v in values if v is not None)
    want = []
    for p in (0.0, 0.25, 0.5, 0.99, 1.0):
        at = p * (len(known) - 1)
        low, high = known[int(at)], known[min(int(at) + 1, len(known) - 1)]
        want.append(low + (at - int(at)) * (high - low))
    found = exact_percentiles(df, {"x": [0.0, 0.25, 0.5, 0.99, 1.0], "y": [0.5]})
    assert found["x"] == pytest.approx(want) and found["y"] is None


def test_timeframe_fails_even_if_only_counted(spark):
    undated = spark.createDataFrame([(None,)], "sale_date date")
    with pytest.raises(Exception, match="no sale date parses"):
        timeframe(undated).count()


def test_failed_count_keeps_the_table_and_the_whole_error(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, os.path.join(scratch_dir, "raw"))
    landing.land_table(spark, wh, "t", spark.range(3).toDF("id"), "raw_load")

    def fail(df):
        raise RuntimeError("x" * 5_000)

    monkeypatch.setattr(landing, "count_rows", fail)
    again = Warehouse(spark, wh.root)
    with pytest.raises(RuntimeError):
        landing.land_table(spark, again, "t", spark.range(9).toDF("id"), "raw_load")
    assert wh.table("t").count() == 3
    assert len(read_audit(spark, wh.root).where("status = 'failed'").first().message) == 5_000


def test_star_with_a_repeated_key_writes_nothing(spark, monkeypatch):
    root = data_root("sf0.001")
    star = elt.star_tables

    def broken(*args, **kwargs):
        tables = star(*args, **kwargs)
        return tables | {"fact_sales": tables["fact_sales"].unionByName(tables["fact_sales"].limit(1))}

    elt.elt_star_warehouse(spark, root)
    wh = Warehouse(spark, elt.warehouse_root(spark, "elt_star"))
    before = wh.manifest()
    monkeypatch.setattr(elt, "star_tables", broken)
    with pytest.raises(elt.ConstraintViolation, match="fact_sales.transaction_key"):
        elt.elt_star_warehouse(spark, root)
    assert wh.manifest() == before
    failed = read_audit(spark, wh.root).where("status = 'failed'").collect()
    assert any("fact_sales.transaction_key" in r.message for r in failed)


def test_reports_are_numbered_in_their_own_order(spark):
    rows = etl_star_reports(spark, data_root("sf0.001")).where("query_name = 'top_revenue_days'").orderBy("row_number")
    revenue = [r[0] for r in rows.select(F.get_json_object("row_json", "$.revenue").cast("double")).collect()]
    assert len(revenue) > 1 and revenue == sorted(revenue, reverse=True)
