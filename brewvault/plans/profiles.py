"""Profiling jobs over the raw sales and every input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.operators.profile import column_profile
from brewvault.plans import sql as q
from brewvault.plans.common import dated_sales
from brewvault.sources.tables import INPUT_TABLES, read_sales, read_table


def sales_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Real nulls in the raw sale date, price and quantity columns."""
    return read_sales(spark, root).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("transaction_date").isNull()).alias("null_date"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price"),
        F.count_if(F.col("transaction_qty").isNull()).alias("null_qty"),
    )


SALES_NULL_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE transaction_date IS NULL) AS null_date,
  count(*) FILTER (WHERE unit_price IS NULL) AS null_price, count(*) FILTER (WHERE transaction_qty IS NULL) AS null_qty
FROM coffee_transactions
"""


def date_parse_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw sale dates that parse, with the earliest and latest parsed date."""
    agg = dated_sales(spark, root).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("sale_date").alias("n_parsed"),
        F.min("sale_date").alias("min_date"),
        F.max("sale_date").alias("max_date"),
    )
    return agg.select(
        "n_rows", "n_parsed", F.try_divide(F.col("n_parsed").cast("double"), F.col("n_rows")).alias("parse_rate"),
        "min_date", "max_date",
    )


DATE_PARSE_PROFILE_SQL = f"""
SELECT count(*) AS n_rows, count(d) AS n_parsed, CASE WHEN count(*) = 0 THEN NULL ELSE count(d) / count(*) END AS parse_rate,
  min(d) AS min_date, max(d) AS max_date
FROM (SELECT {q.mixed_date('transaction_date')} AS d FROM coffee_transactions)
"""


def raw_date_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per distinct raw date text (compared exactly; null is its own group)."""
    return read_sales(spark, root).groupBy("transaction_date").agg(F.count(F.lit(1)).alias("n_rows"))


RAW_DATE_VALUE_COUNTS_SQL = "SELECT transaction_date, count(*) AS n_rows FROM coffee_transactions GROUP BY transaction_date"


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of each input table: type, row count and non-null count."""
    out = None
    for t in INPUT_TABLES:
        p = column_profile(read_table(spark, root, t), t)
        out = p if out is None else out.unionByName(p)
    return out
