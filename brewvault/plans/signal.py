"""Signal jobs: the daily search-interest table, its statistics and dimension, and the
enrichment of sales with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.classify import keyword_category, regex_category
from brewvault.operators.enrich import join_daily, trend_for_product_elt, trend_for_product_etl
from brewvault.operators.signals import daily_signal_mean as _daily_mean
from brewvault.operators.stitch import stitch_pulls
from brewvault.plans import sql as q
from brewvault.plans.common import dated_sales, keyword_terms, regex_terms, signal_stats, trend_dimension
from brewvault.presets import KEYWORDS
from brewvault.sources.tables import read_pulls

_KW = ", ".join(KEYWORDS)


def daily_signal_mean(spark: SparkSession, root: str) -> DataFrame:
    """One row per signal day: keyword means over all readings, and their number."""
    return _daily_mean(read_pulls(spark, root))


DAILY_SIGNAL_MEAN_SQL = """
SELECT date AS trend_date, avg(coffee) AS coffee, avg(bakery) AS bakery, avg(tea) AS tea,
  avg(chocolate) AS chocolate, count(*) AS n_readings
FROM interest_pulls WHERE date IS NOT NULL GROUP BY date
"""

_STATS_SQL = f"""
SELECT trend_date, {_KW},
  CASE WHEN n > 0 THEN s / n END AS trend_avg_skip,
  greatest(coffee, bakery, tea, chocolate) AS trend_max_skip,
  (coalesce(coffee, 0.0) + coalesce(bakery, 0.0) + coalesce(tea, 0.0) + coalesce(chocolate, 0.0)) / 4.0 AS trend_avg_zero,
  greatest(coalesce(coffee, 0.0), coalesce(bakery, 0.0), coalesce(tea, 0.0), coalesce(chocolate, 0.0)) AS trend_max_zero
FROM (SELECT *, (coffee IS NOT NULL)::INT + (bakery IS NOT NULL)::INT + (tea IS NOT NULL)::INT + (chocolate IS NOT NULL)::INT AS n,
  coalesce(coffee, 0.0) + coalesce(bakery, 0.0) + coalesce(tea, 0.0) + coalesce(chocolate, 0.0) AS s
  FROM ({DAILY_SIGNAL_MEAN_SQL}))
"""


def daily_trend_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per signal day: keyword means, their skip-null and zero-fill average and max."""
    return signal_stats(spark, root)


DAILY_TREND_STATS_SQL = _STATS_SQL


def dim_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Load-first trend dimension: one row per signal day, ids in date order."""
    return trend_dimension(spark, root)


DIM_TREND_DAILY_SQL = f"""
SELECT row_number() OVER (ORDER BY trend_date) AS trend_id, trend_date, {_KW},
  trend_avg_zero AS trend_avg, trend_max_zero AS trend_max FROM ({_STATS_SQL})
"""


def _enriched(spark: SparkSession, root: str, daily: DataFrame) -> DataFrame:
    sales = dated_sales(spark, root).select("source_file", "source_line", "transaction_id", "product_type", "sale_date")
    return join_daily(sales, daily)


def enrich_sales_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the day's keyword means by exact sale date (null without signal)."""
    daily = _daily_mean(read_pulls(spark, root)).drop("n_readings")
    return _enriched(spark, root, daily).select(
        "source_file", "source_line", "transaction_id", "product_type", "sale_date", *KEYWORDS
    )


_SALES_DATED_SQL = f"""
SELECT source_file, source_line, transaction_id, product_type, {q.mixed_date('transaction_date')} AS sale_date
FROM coffee_transactions
"""

ENRICH_SALES_BY_DATE_SQL = f"""
SELECT s.source_file, s.source_line, s.transaction_id, s.product_type, s.sale_date, d.coffee, d.bakery, d.tea, d.chocolate
FROM ({_SALES_DATED_SQL}) s LEFT JOIN ({DAILY_SIGNAL_MEAN_SQL}) d ON s.sale_date = d.trend_date
"""


def sales_trend_for_product(spark: SparkSession, root: str) -> DataFrame:
    """Each sale's search interest of its own category under both fallback rules."""
    stats = signal_stats(spark, root)
    rows = _enriched(spark, root, stats)
    ce = regex_category(F.col("product_type"), regex_terms(spark, root))
    cl = keyword_category(F.col("product_type"), keyword_terms(spark, root))
    rows = rows.withColumns({"category_etl": ce, "category_elt": cl})
    return rows.select(
        "source_file", "source_line", "transaction_id", "category_etl", "category_elt",
        trend_for_product_etl(F.col("category_etl"), F.col("trend_avg_skip")).alias("trend_for_product_etl"),
        trend_for_product_elt(F.col("category_elt"), F.col("trend_avg_zero")).alias("trend_for_product_elt"),
    )


def _pick(cat: str, zero: bool) -> str:
    v = (lambda k: f"coalesce(d.{k}, 0.0)") if zero else (lambda k: f"d.{k}")
    return "CASE " + " ".join(f"WHEN {cat} = '{k}' THEN {v(k)}" for k in KEYWORDS) + " END"


SALES_TREND_FOR_PRODUCT_SQL = f"""
WITH s AS (SELECT *, {q.regex_case('product_type')} AS ce, {q.keyword_case('product_type')} AS cl FROM ({_SALES_DATED_SQL}))
SELECT s.source_file, s.source_line, s.transaction_id, s.ce AS category_etl, s.cl AS category_elt,
  coalesce({_pick('s.ce', False)}, d.trend_avg_skip, 0.0) AS trend_for_product_etl,
  CASE WHEN s.cl IN ('coffee', 'bakery', 'tea', 'chocolate') THEN {_pick('s.cl', True)}
       ELSE coalesce(d.trend_avg_zero, 0.0) END AS trend_for_product_elt
FROM s LEFT JOIN ({_STATS_SQL}) d ON s.sale_date = d.trend_date
"""


def signal_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of sales left without each keyword's interest after the date join."""
    rows = enrich_sales_by_date(spark, root)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(k).isNull()).alias(k) for k in KEYWORDS],
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(k).alias("n_null")) for k in KEYWORDS]))
    long = agg.select("n_rows", pairs.alias("p"))
    return long.select(
        F.col("p.keyword").alias("keyword"),
        "n_rows",
        F.col("p.n_null").alias("n_null"),
        F.try_divide(F.col("p.n_null").cast("double"), F.col("n_rows")).alias("null_rate"),
    )


SIGNAL_NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS keyword, count(*) AS n_rows, count(*) FILTER (WHERE {k} IS NULL) AS n_null, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE {k} IS NULL)) / count(*) END AS null_rate "
    f"FROM ({ENRICH_SALES_BY_DATE_SQL})"
    for k in KEYWORDS
)


def _coverage(days: DataFrame, source: str) -> DataFrame:
    agg = days.agg(
        F.count_distinct("d").alias("n_days"), F.min("d").alias("first_day"), F.max("d").alias("last_day")
    )
    return agg.select(
        F.lit(source).alias("source"),
        "n_days",
        "first_day",
        "last_day",
        (F.date_diff("last_day", "first_day") + 1 - F.col("n_days")).cast("bigint").alias("n_missing_days"),
    )


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Days, date range and missing days of the daily signal and of the sales days."""
    signal = _daily_mean(read_pulls(spark, root)).select(F.col("trend_date").alias("d"))
    sales = dated_sales(spark, root).select(F.col("sale_date").alias("d")).filter(F.col("d").isNotNull())
    return _coverage(signal, "signal").unionByName(_coverage(sales, "sales"))


DATE_COVERAGE_SQL = f"""
SELECT 'signal' AS source, count(DISTINCT d) AS n_days, min(d) AS first_day, max(d) AS last_day,
  (max(d) - min(d)) + 1 - count(DISTINCT d) AS n_missing_days
FROM (SELECT trend_date AS d FROM ({DAILY_SIGNAL_MEAN_SQL}))
UNION ALL
SELECT 'sales', count(DISTINCT d), min(d), max(d), (max(d) - min(d)) + 1 - count(DISTINCT d)
FROM (SELECT {q.mixed_date('transaction_date')} AS d FROM coffee_transactions) WHERE d IS NOT NULL
"""


def stitched_interest_index(spark: SparkSession, root: str) -> DataFrame:
    """The search-interest index of all pulls on one scale, so that days of different pulls
    can be compared. Days that no chain of pulls links each have a scale of their own."""
    pulls = read_pulls(spark, root).dropDuplicates(["date", "pull_id"])
    values = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(k).cast("double").alias("value")) for k in KEYWORDS])
    readings = pulls.select("pull_id", F.col("date").alias("trend_date"), F.inline(values))
    return stitch_pulls(readings.where("value > 0"))
