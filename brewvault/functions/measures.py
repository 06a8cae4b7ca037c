"""Revenue measures of a sale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewvault.functions.numbers import price_strict


def gross_revenue_etl(price: Column, qty: Column) -> Column:
    """Price times quantity; null when either is missing."""
    return price * qty


def rev_per_unit_etl(revenue: Column, qty: Column) -> Column:
    """Revenue (null read as 0) per unit when the quantity is positive, else 0.0."""
    return F.when(qty > 0, F.coalesce(revenue, F.lit(0.0)) / qty).otherwise(F.lit(0.0))


def gross_revenue_elt(price: Column, qty: Column) -> Column:
    """Price times quantity with missing values read as 0."""
    return F.coalesce(price, F.lit(0.0)) * F.coalesce(qty, F.lit(0.0))


def revenue_source(price: Column, qty: Column, columns: list[str]) -> Column:
    """Load-first revenue of a table with ``columns``: price times quantity where it has both,
    else its ``total_bill``, else 0. A missing or unreadable value counts as 0."""
    if {"unit_price", "transaction_qty"} <= set(columns):
        return gross_revenue_elt(price, qty)
    bill = price_strict(F.col("total_bill").cast("string")) if "total_bill" in columns else F.lit(None).cast("double")
    return F.coalesce(bill, F.lit(0.0))


def rev_per_unit_elt(revenue: Column, qty: Column) -> Column:
    """Revenue per unit when the quantity is neither null nor 0, else 0.0."""
    return F.when(qty.isNotNull() & (qty != 0), revenue / qty).otherwise(F.lit(0.0))
