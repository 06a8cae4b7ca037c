"""Typed reading of landed sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewvault.functions.numbers import price_lenient, price_strict
from brewvault.functions.text import null_tokens
from brewvault.presets import SALES_TEXT_COLUMNS


def clean_text_columns(sales: DataFrame, columns=SALES_TEXT_COLUMNS) -> DataFrame:
    """Turn null tokens ('', 'NA', 'null', ...) of the text columns into null."""
    return sales.withColumns({c: null_tokens(F.col(c)) for c in columns})


def type_sales(sales: DataFrame) -> DataFrame:
    """Typed sales: text null tokens become null and ``unit_price`` is read twice,
    strictly (``price_etl``) and leniently (``price_elt``). One row per input row."""
    typed = clean_text_columns(sales)
    return typed.select(
        "transaction_id",
        "transaction_date",
        "transaction_time",
        F.col("transaction_qty").cast("double").alias("transaction_qty"),
        "store_id",
        "store_location",
        "product_id",
        price_strict(F.col("unit_price")).alias("price_etl"),
        price_lenient(F.col("unit_price")).alias("price_elt"),
        "product_category",
        "product_type",
        "product_detail",
        "source_file",
        "source_line",
        "ingested_at",
    )


def key_text(c) -> F.Column:
    """A transaction id written as plain decimal text (null stays null)."""
    return c.cast("bigint").cast("string")
