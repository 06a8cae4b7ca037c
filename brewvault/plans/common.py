"""Shared building blocks of the jobs: the typed, dated and classified sales views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.classify import keyword_category, load_terms, regex_category
from brewvault.functions.dates import mixed_date
from brewvault.operators.signals import daily_signal_mean, daily_trend_stats, dim_trend_daily
from brewvault.sources.tables import read_pulls, read_sales, read_terms


def regex_terms(spark: SparkSession, root: str):
    return load_terms(read_terms(spark, root), "regex")


def keyword_terms(spark: SparkSession, root: str):
    return load_terms(read_terms(spark, root), "keyword")


def dated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales with ``sale_date`` parsed row by row (load-first rule)."""
    return read_sales(spark, root).withColumn("sale_date", mixed_date(F.col("transaction_date")))


def signal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per signal day: keyword means with skip-null and zero-fill statistics."""
    return daily_trend_stats(daily_signal_mean(read_pulls(spark, root)))


def trend_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Load-first daily trend dimension with ids in date order."""
    return dim_trend_daily(signal_stats(spark, root))


def classify_types(df: DataFrame, column: str, regex_terms_, keyword_terms_) -> DataFrame:
    """Add ``category_etl`` and ``category_elt`` for the text ``column``."""
    return df.withColumns(
        {
            "category_etl": regex_category(F.col(column), regex_terms_),
            "category_elt": keyword_category(F.col(column), keyword_terms_),
        }
    )
