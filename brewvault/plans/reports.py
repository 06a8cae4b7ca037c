"""Report jobs over the load-first star, and the export of the whole report suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.operators import reports as r
from brewvault.plans import sql as q
from brewvault.plans.elt import (
    DIM_DATE_FROM_RAW_SQL,
    DIM_PRODUCT_CATEGORY_SQL,
    ELT_STAR_FACT_SQL,
    ELT_WIDE_FACT_SQL,
    keyed_wide_fact,
    join_integrity_counts,
    star_tables,
)
from brewvault.session import materialize
from brewvault.sources.warehouse import Warehouse, warehouse_root

_FD = f"({ELT_STAR_FACT_SQL}) f JOIN ({DIM_DATE_FROM_RAW_SQL}) d ON f.date_key = d.date_key"
_FC = f"({ELT_STAR_FACT_SQL}) f JOIN ({DIM_PRODUCT_CATEGORY_SQL}) c ON f.product_category_id = c.product_category_id"


def _star(spark, root):
    t = star_tables(spark, root)
    return t["fact_sales"], t["dim_date"], t["dim_product_category"]


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total gross revenue of the load-first star fact."""
    fact, _, _ = _star(spark, root)
    return r.total_revenue(fact)


TOTAL_REVENUE_SQL = f"SELECT {q.sum_round('gross_revenue')} AS total_revenue FROM ({ELT_STAR_FACT_SQL})"


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and revenue per calendar month of the load-first star."""
    fact, dd, _ = _star(spark, root)
    return r.revenue_by_month(fact, dd)


REVENUE_BY_MONTH_SQL = f"""
SELECT d.year, d.month, count(*) AS n_transactions, {q.sum_round('f.gross_revenue')} AS revenue
FROM {_FD} GROUP BY d.year, d.month
"""


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, revenue and mean revenue per transaction for each category."""
    fact, _, dc = _star(spark, root)
    return r.revenue_by_category(fact, dc)


REVENUE_BY_CATEGORY_SQL = f"""
SELECT c.product_category_mapped, count(*) AS n_transactions, {q.sum_round('f.gross_revenue')} AS revenue,
  {q.avg_round('f.gross_revenue')} AS avg_revenue_per_tx
FROM {_FC} GROUP BY c.product_category_mapped
"""


def avg_rev_per_unit_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean revenue per unit for each category, to 3 places."""
    fact, _, dc = _star(spark, root)
    return r.avg_rev_per_unit_by_category(fact, dc)


AVG_REV_PER_UNIT_BY_CATEGORY_SQL = f"""
SELECT c.product_category_mapped, {q.avg_round('f.rev_per_unit', 3)} AS avg_rev_per_unit
FROM {_FC} GROUP BY c.product_category_mapped
"""


def weekend_vs_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and revenue on weekend days against weekdays."""
    fact, dd, _ = _star(spark, root)
    return r.weekend_vs_weekday(fact, dd)


WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT d.is_weekend, count(*) AS n_transactions, {q.sum_round('f.gross_revenue')} AS revenue,
  {q.avg_round('f.gross_revenue')} AS avg_revenue_per_tx
FROM {_FD} GROUP BY d.is_weekend
"""


def top_revenue_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten sale dates with the highest revenue; ties go to the earlier date."""
    fact, dd, _ = _star(spark, root)
    return r.top_revenue_days(fact, dd)


TOP_REVENUE_DAYS_SQL = f"""
SELECT d.sale_date, {q.sum_round('f.gross_revenue')} AS revenue
FROM {_FD} GROUP BY d.sale_date ORDER BY revenue DESC, d.sale_date ASC LIMIT 10
"""


def trend_vs_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows, distinct transactions, revenue and mean category interest of the
    wide fact, to set demand beside search interest."""
    return r.trend_vs_revenue_daily(keyed_wide_fact(spark, root))


TREND_VS_REVENUE_DAILY_SQL = f"""
SELECT sale_date, count(*) AS n_transactions, count(DISTINCT transaction_key) AS n_unique_tx,
  {q.sum_round('gross_revenue')} AS daily_revenue, {q.avg_round('trend_for_product')} AS avg_trend_for_product
FROM ({ELT_WIDE_FACT_SQL}) GROUP BY sale_date
"""


def category_trend_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean own-category interest over each category's sales, with its revenue."""
    fact, _, dc = _star(spark, root)
    return r.category_trend_avg(fact, dc)


CATEGORY_TREND_AVG_SQL = f"""
SELECT c.product_category_mapped, {q.avg_round('f.trend_for_product')} AS avg_trend_for_product,
  {q.sum_round('f.gross_revenue')} AS revenue
FROM {_FC} GROUP BY c.product_category_mapped
"""


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month and category."""
    fact, dd, dc = _star(spark, root)
    return r.monthly_category_revenue(fact, dd, dc)


MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT d.year, d.month, c.product_category_mapped, {q.sum_round('f.gross_revenue')} AS revenue
FROM ({ELT_STAR_FACT_SQL}) f JOIN ({DIM_DATE_FROM_RAW_SQL}) d ON f.date_key = d.date_key
JOIN ({DIM_PRODUCT_CATEGORY_SQL}) c ON f.product_category_id = c.product_category_id
GROUP BY d.year, d.month, c.product_category_mapped
"""


def report_suite(fact: DataFrame, dim_date: DataFrame, dim_category: DataFrame, dim_trend: DataFrame,
                 daily_rows: DataFrame, with_unique: bool = True) -> dict[str, DataFrame]:
    """The ten report queries over one star, by name."""
    dims = {"dim_date": dim_date, "dim_product_category": dim_category, "dim_trend_daily": dim_trend}
    return {
        "total_revenue": r.total_revenue(fact),
        "revenue_by_month": r.revenue_by_month(fact, dim_date),
        "revenue_by_category": r.revenue_by_category(fact, dim_category),
        "avg_rev_per_unit_by_category": r.avg_rev_per_unit_by_category(fact, dim_category),
        "weekend_vs_weekday": r.weekend_vs_weekday(fact, dim_date),
        "top_revenue_days": r.top_revenue_days(fact, dim_date),
        "trend_vs_revenue_daily": r.trend_vs_revenue_daily(daily_rows, with_unique),
        "category_trend_avg": r.category_trend_avg(fact, dim_category),
        "join_integrity": join_integrity_counts(fact, dims),
        "monthly_category_revenue": r.monthly_category_revenue(fact, dim_date, dim_category),
    }


def export_report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run every report over the load-first star and export each result as its own
    dataset under the report's name (replaced together). Returns one row per report:
    its name, row count and location."""
    t = star_tables(spark, root, stored=True)
    t["fact_sales"] = materialize(t["fact_sales"], "fact_sales")
    wh = Warehouse(spark, warehouse_root(spark, "reports"))
    suite = report_suite(t["fact_sales"], t["dim_date"], t["dim_product_category"], t["dim_trend_daily"], t["_wide"])
    wh.replace({name: df.coalesce(1) for name, df in suite.items()})
    manifest = wh.manifest()
    out = None
    for name in suite:
        df = spark.read.parquet(manifest[name]).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("query_name"), "n_rows", F.lit(manifest[name]).alias("path")
        )
        out = df if out is None else out.unionByName(df)
    return out
