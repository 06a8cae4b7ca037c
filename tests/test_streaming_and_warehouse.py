"""Streaming jobs resume after a stop and tolerate replayed batches; warehouse refresh
is all-or-nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brewvault.plans.elt import daily_category_mart, elt_wide_fact
from brewvault.session import materialize
from brewvault.sources.warehouse import Warehouse
from brewvault.streaming import jobs as streams
from brewvault.streaming.batches import stream_base
from brewvault.streaming.jobs import (
    DailyGross,
    LineLanding,
    category_mart_stream,
    daily_gross_stream,
    land_stream,
)
from tests.compare import duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root


def split_sales(spark, root, folder, parts):
    """Write the sales table as ``parts`` files in landing order under ``folder``."""
    sales = spark.read.parquet(os.path.join(root, "coffee_transactions.parquet"))
    days = sorted(r[0] for r in sales.select(F.to_date("ingested_at")).distinct().collect())
    cuts = [days[i * len(days) // parts] for i in range(parts)] + [None]
    paths = []
    for i in range(parts):
        cond = F.to_date("ingested_at") >= F.lit(cuts[i])
        if cuts[i + 1] is not None:
            cond = cond & (F.to_date("ingested_at") < F.lit(cuts[i + 1]))
        p = os.path.join(folder, f"part-{i:03d}")
        sales.filter(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def stage_files(paths, target, upto):
    os.makedirs(target, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(target, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


def sorted_rows(df):
    return sorted(rows_of_spark(df), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_streams_resume_after_stop(spark, scratch_dir):
    root = data_root("sf0.001")
    paths = split_sales(spark, root, os.path.join(scratch_dir, "parts"), 4)
    src = os.path.join(scratch_dir, "landing")
    stage_files(paths, src, 2)
    land_stream(spark, src, max_files_per_trigger=1)
    daily_gross_stream(spark, src, max_files_per_trigger=1)
    category_mart_stream(spark, root, src, max_files_per_trigger=1)
    stage_files(paths, src, 4)
    landed = land_stream(spark, src, max_files_per_trigger=1)
    gross = daily_gross_stream(spark, src, max_files_per_trigger=1)
    mart = category_mart_stream(spark, root, src, max_files_per_trigger=1)

    con = duck(root)
    from brewvault.streaming import jobs

    assert sorted_rows(landed) == sorted(rows_of_duck(con, jobs.STREAM_LAND_RAW_SALES_SQL),
                                         key=lambda r: tuple((v is None, str(v)) for v in r))
    from tests.compare import assert_same

    assert_same(gross, con, jobs.STREAM_DAILY_GROSS_SALES_SQL)
    assert_same(mart, con, jobs.STREAM_DAILY_CATEGORY_MART_SQL)
    batch = daily_category_mart(elt_wide_fact(spark, root))
    assert sorted_rows(batch) == sorted_rows(mart.select(*batch.columns))


def test_replayed_batches_do_not_double_count(spark, scratch_dir):
    root = data_root("sf0.001")
    sales = spark.read.parquet(os.path.join(root, "coffee_transactions.parquet"))
    base = stream_base(spark, "replay-test", scratch_dir)
    landing, gross = LineLanding(spark, base + "/l"), DailyGross(spark, base + "/g")
    for sink in (landing, gross):
        sink(sales, 0)
        sink(sales, 0)  # the same batch delivered again after a failure
        sink(sales, 1)  # every line delivered twice
    assert landing.table(sales.schema).count() == sales.dropDuplicates(["source_file", "source_line"]).count()
    from brewvault.streaming import jobs
    from tests.compare import assert_same

    assert_same(gross.table(), duck(root), jobs.STREAM_DAILY_GROSS_SALES_SQL)


def test_warehouse_refresh_is_all_or_nothing(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.replace({"a": spark.range(3), "b": spark.range(5)})
    assert wh.table("a").count() == 3 and wh.table("b").count() == 5
    failing = spark.range(2).select(F.when(F.col("id") == 1, F.raise_error(F.lit("boom"))).alias("id"))
    with pytest.raises(Exception):
        Warehouse(spark, wh.root).replace({"a": spark.range(7), "b": failing})
    again = Warehouse(spark, wh.root)
    assert again.table("a").count() == 3 and again.table("b").count() == 5
    again.replace({"a": spark.range(4)})
    assert Warehouse(spark, wh.root).table("a").count() == 4


def test_landing_records_runs_and_keeps_table_on_failure(spark, scratch_dir):
    from brewvault.sources.landing import land_table
    from brewvault.sources.warehouse import read_audit

    wh = Warehouse(spark, os.path.join(scratch_dir, "raw"))
    sales = spark.read.parquet(os.path.join(data_root("sf0.001"), "coffee_transactions.parquet"))
    land_table(spark, wh, "raw_sales", sales, "raw_load")
    failing = sales.withColumn("transaction_id", F.raise_error(F.lit("landing failed")).cast("bigint"))
    with pytest.raises(Exception):
        land_table(spark, Warehouse(spark, wh.root), "raw_sales", failing, "raw_load")
    assert Warehouse(spark, wh.root).table("raw_sales").count() == sales.count()
    runs = {r.status: r for r in read_audit(spark, wh.root).collect()}
    assert runs["success"].rows == sales.count() and runs["success"].cols == 14
    assert runs["success"].stage == "raw_load" and runs["success"].exec_seconds > 0
    assert "landing failed" in runs["failed"].message


def test_mart_stream_keeps_only_the_columns_it_reads(spark, scratch_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(streams, "materialize", lambda df, label: kept.append(df.columns) or materialize(df, label))
    row = (1, "2024-01-01", "08:00:00", 2.0, 1, "A", 2, "3.5", "Coffee", "Latte", "Small", "f", 1, dt.datetime(2024, 1, 1))
    source = f"{scratch_dir}/lines.parquet"
    spark.createDataFrame([row], spark.read.parquet(f"{data_root('sf0.001')}/coffee_transactions.parquet").schema).write.parquet(source)
    mart = streams.category_mart_stream(spark, data_root("sf0.001"), source).collect()
    assert [(r.n_transactions, r.daily_revenue) for r in mart] == [(1, 7.0)]
    assert len(kept) == 1 and not {"source_file", "source_line", "ingested_at", "coffee"} & set(kept[0])
