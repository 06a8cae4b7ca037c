"""Enrichment of sales with the daily signal and per-category trend picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.presets import KEYWORDS
from brewvault.session import broadcast_if_small


def join_daily(sales: DataFrame, daily: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Left-join one signal row per day onto each sale by exact date.

    The daily side has at most one row per calendar day, so it is broadcast after a
    size check and the sales side is never shuffled. A sale without a matching day
    keeps null signal columns; a null date never matches.
    """
    side = broadcast_if_small(daily)
    return sales.join(side, sales[date_col] == side["trend_date"], "left").drop(side["trend_date"])


def pick_keyword(category: Column, keywords=KEYWORDS, zero_fill: bool = False) -> Column:
    """The keyword column named by ``category`` (null when no keyword matches)."""
    expr = None
    for k in keywords:
        v = F.coalesce(F.col(k), F.lit(0.0)) if zero_fill else F.col(k)
        expr = F.when(category == k, v) if expr is None else expr.when(category == k, v)
    return expr


def trend_for_product_etl(category: Column, trend_avg: Column, keywords=KEYWORDS) -> Column:
    """Transform-first pick: the category's value, else the day's average, else 0."""
    return F.coalesce(pick_keyword(category, keywords), trend_avg, F.lit(0.0))


def trend_for_product_elt(category: Column, trend_avg: Column, keywords=KEYWORDS) -> Column:
    """Load-first pick: the category's value with null read as 0; an unknown category
    takes the day's average, or 0 when the day has no signal."""
    known = category.isin(*keywords)
    return F.when(known, pick_keyword(category, keywords, zero_fill=True)).otherwise(
        F.coalesce(trend_avg, F.lit(0.0))
    )
