"""Sales by store and product, sales against search interest, and the wide fact's reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.measures import gross_revenue_elt
from brewvault.functions.numbers import add_totals, as_double, price_lenient, total
from brewvault.operators import reports as r
from brewvault.operators.dedup import first_per_key, flag_repeated
from brewvault.operators.signals import daily_signal_mean
from brewvault.plans import sql as q
from brewvault.plans.elt import ELT_STAR_LINES_SQL, ELT_WIDE_LINES_SQL, classified_valid_sales, daily_category_mart, keyed_wide_fact, wide_rows
from brewvault.presets import KEYWORDS, LANDING_ORDER
from brewvault.session import broadcast_if_small
from brewvault.sources.tables import read_pulls, read_table
from brewvault.sources.warehouse import Warehouse, warehouse_root

MAX_LAG = 14


def counted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the wide fact with the store, product and time of their landed line."""
    revenue = gross_revenue_elt(price_lenient(F.col("unit_price")), F.col("transaction_qty"))
    rows = classified_valid_sales(spark, root).where("product_category_mapped is not null")
    return rows.select(
        "transaction_id", *LANDING_ORDER, "store_id", "product_id", "sale_date", "transaction_time", "transaction_qty",
        revenue.alias("revenue"),
    )


def store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and revenue per store and day, with the store's share of what its group
    of stores sold that day."""
    sales = first_per_key(counted_sales(spark, root).where("transaction_id is not null").drop("product_id", "transaction_time", "transaction_qty"), ["transaction_id"])
    daily = sales.groupBy("store_id", "sale_date").agg(F.count(F.lit(1)).alias("n_transactions"), total(F.col("revenue")).alias("s"))
    groups = read_table(spark, root, "stores").groupBy("store_id").agg(F.min("group_id").alias("group_id"))
    daily = daily.join(broadcast_if_small(groups), "store_id", "left")
    groups_total = daily.where("group_id is not null").groupBy("group_id", "sale_date").agg(add_totals(F.col("s")).alias("t"))
    share = F.when(as_double(F.col("t")) != 0, as_double(F.col("s")) / as_double(F.col("t")))
    return daily.join(groups_total, ["group_id", "sale_date"], "left").select(
        "store_id", "sale_date", "group_id", "n_transactions", as_double(F.col("s")).alias("revenue"), share.alias("group_share")
    )


_LINES_SQL = "SELECT DISTINCT ON (source_file, source_line) source_file, source_line, store_id, product_id FROM coffee_transactions"

STORE_DAILY_REVENUE_SQL = f"""
WITH d AS (SELECT l.store_id, s.sale_date, count(*) AS n, sum({q.dec('s.gross_revenue')}) AS r
  FROM ({ELT_STAR_LINES_SQL}) s JOIN ({_LINES_SQL}) l USING (source_file, source_line) GROUP BY ALL),
g AS (SELECT d.*, m.group_id FROM d LEFT JOIN (SELECT store_id, min(group_id) AS group_id FROM stores GROUP BY store_id) m USING (store_id)),
t AS (SELECT *, CAST(sum(r) OVER (PARTITION BY group_id, sale_date) AS DOUBLE) AS total FROM g)
SELECT store_id, sale_date, group_id, n AS n_transactions, CAST(r AS DOUBLE) AS revenue,
  CASE WHEN group_id IS NOT NULL AND total <> 0 THEN CAST(r AS DOUBLE) / total END AS group_share
FROM t
"""


def product_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows, quantity and revenue per product and day, with the product's share of the
    day's rows."""
    daily = counted_sales(spark, root).groupBy("product_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n_rows"), as_double(total(F.col("transaction_qty"))).alias("total_qty"),
        as_double(total(F.col("revenue"))).alias("revenue"),
    )
    day = daily.groupBy("sale_date").agg(F.sum("n_rows").alias("day_rows"))
    return daily.join(day, "sale_date").select("product_id", "sale_date", "n_rows", "total_qty", "revenue", (F.col("n_rows") / F.col("day_rows")).alias("row_share"))


PRODUCT_DAILY_MIX_SQL = f"""
SELECT l.product_id, w.sale_date, count(*) AS n_rows, CAST(sum({q.dec('w.transaction_qty')}) AS DOUBLE) AS total_qty,
  CAST(sum({q.dec('w.gross_revenue')}) AS DOUBLE) AS revenue, count(*) / sum(count(*)) OVER (PARTITION BY w.sale_date) AS row_share
FROM ({ELT_WIDE_LINES_SQL}) w JOIN ({_LINES_SQL}) l USING (source_file, source_line)
GROUP BY l.product_id, w.sale_date
"""


def interest_sales_lag(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each keyword's daily interest with its category's sales 0 to
    ``MAX_LAG`` days later."""
    signal = daily_signal_mean(read_pulls(spark, root))
    mart = daily_category_mart(keyed_wide_fact(spark, root)).select("sale_date", F.col("product_category").alias("keyword"), "n_transactions", "daily_revenue")
    keywords = F.explode(F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(k).cast("double").alias("interest")) for k in KEYWORDS]))
    lags = F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG))).alias("lag_days")
    last = signal.agg(F.max("trend_date").alias("last"))
    days = signal.select("trend_date", keywords.alias("k")).select("trend_date", "k.*").where("interest is not null").select("*", lags)
    pairs = (
        days.withColumn("sale_date", F.expr("date_add(trend_date, lag_days)"))
        .join(F.broadcast(last)).where("sale_date <= last").join(mart, ["sale_date", "keyword"])
    )

    def corr(c: str) -> F.Column:
        varies = (F.min("interest") < F.max("interest")) & (F.min(c) < F.max(c))
        return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("interest", c))))

    found = pairs.groupBy("keyword", "lag_days").agg(
        F.count(F.lit(1)).alias("n"), corr("n_transactions").alias("corr_transactions"), corr("daily_revenue").alias("corr_revenue")
    )
    every = spark.createDataFrame([(k,) for k in KEYWORDS], "keyword string").select("keyword", lags)
    return every.join(found, ["keyword", "lag_days"], "left").select(
        "keyword", "lag_days", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_days"), "corr_transactions", "corr_revenue"
    )


_REPORT_COLUMNS = (
    "report string, sale_date date, year int, month int, day_of_week int, is_weekend int, product_category_mapped string, "
    "n_transactions bigint, n_unique_tx bigint, total_qty double, revenue double, avg_revenue_per_tx double, "
    "avg_rev_per_unit double, avg_trend_for_product double"
)


def wide_fact_reports(spark: SparkSession, root: str, queries: dict[str, str] | None = None) -> DataFrame:
    """The load-first reports over the wide fact, where every landed sale counts.

    Each report is exported under its name. ``queries`` adds reports of the caller's own, as
    SQL over the exported ones and the table ``wide_fact``. Returns all rows together, with
    null where a report lacks a column.
    """
    wh = Warehouse(spark, warehouse_root(spark, "wide_reports"))
    try:
        # The reports read the table that is about to be published, so it is written once.
        wide = spark.read.parquet(wh.stage("wide_fact", wide_rows(spark, root)))
        suite = _wide_suite(wide)
        wh.replace(suite)
    except Exception:
        wh.abort()
        raise
    if queries:
        wh.replace({name: wh.sql(sql) for name, sql in queries.items()})
    empty = spark.createDataFrame([], _REPORT_COLUMNS)
    parts = [wh.table(name).withColumn("report", F.lit(name)) for name in suite]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty).select(*empty.columns)


def _wide_suite(wide: DataFrame) -> dict[str, DataFrame]:
    """The reports over the wide fact by their names."""
    keyed = flag_repeated(wide, "transaction_key")
    # The wide fact carries its calendar and category, so these stand in for dimensions.
    fact = wide.withColumn("product_category_id", F.col("product_category_mapped"))
    dates = wide.select("date_key", "sale_date", "year", "month", "day_of_week", "is_weekend").distinct()
    categories = wide.select("product_category_mapped", F.col("product_category_mapped").alias("product_category_id")).distinct()
    return {
        "total_revenue": r.total_revenue(fact).withColumnRenamed("total_revenue", "revenue"),
        "revenue_by_month": r.revenue_by_month(fact, dates),
        "revenue_by_category": r.revenue_by_category(fact, categories),
        "avg_rev_per_unit_by_category": r.avg_rev_per_unit_by_category(fact, categories),
        "weekend_vs_weekday": r.weekend_vs_weekday(fact, dates),
        "top_revenue_days": r.top_revenue_days(fact, dates),
        "trend_vs_revenue_daily": r.trend_vs_revenue_daily(keyed).withColumnRenamed("daily_revenue", "revenue"),
        "category_trend_avg": r.category_trend_avg(fact, categories),
        "daily_category_report": daily_category_mart(keyed).drop("trend_avg_overall", "trend_max_overall")
        .withColumnsRenamed({"product_category": "product_category_mapped", "daily_revenue": "revenue"}),
    }
