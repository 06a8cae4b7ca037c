"""Row filters of the two routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.functions.dates import mixed_date
from brewvault.operators.columns import with_columns_once
from brewvault.presets import ELT, ETL, Preset


def allowed(preset: Preset) -> Column:
    """Whether the lower-cased, untrimmed category and type are sold under ``preset``; nulls are."""
    keep = ~F.lower(F.coalesce(F.col("product_category"), F.lit(""))).isin(*preset.excluded_categories)
    if preset.excluded_types:
        keep = keep & ~F.lower(F.coalesce(F.col("product_type"), F.lit(""))).isin(*preset.excluded_types)
    return keep


def exclude_categories(sales: DataFrame, preset: Preset = ETL) -> DataFrame:
    """Drop rows whose category or type is excluded."""
    return sales.filter(allowed(preset))


def filter_valid_sales(sales: DataFrame, preset: Preset = ELT) -> DataFrame:
    """Load-first filter: a parsable sale date and an allowed category and type.
    Adds ``sale_date``."""
    dated = with_columns_once(sales, {"sale_date": mixed_date(F.col("transaction_date"))})
    return exclude_categories(dated.filter(F.col("sale_date").isNotNull()), preset)
