"""Readers for the four raw input tables.

Each table is a Parquet dataset named after the table under one root folder
(``<root>/coffee_transactions.parquet`` and so on). Readers return the stored columns as
they are; cleaning is left to the operators, so Catalyst can prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "coffee_transactions"
PULLS = "interest_pulls"
TERMS = "category_terms"
RUNS = "stage_runs"

INPUT_TABLES = (SALES, PULLS, TERMS, RUNS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """Landed point-of-sale lines, one row per delivered line."""
    return read_table(spark, root, SALES)


def read_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Search-interest readings, one row per day per pull."""
    return read_table(spark, root, PULLS)


def read_terms(spark: SparkSession, root: str) -> DataFrame:
    """Classifier terms: category, priority, match mode and term per scheme."""
    return read_table(spark, root, TERMS)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Logged runs of pipeline stages."""
    return read_table(spark, root, RUNS)
