"""Revenue report queries over a star (fact plus date and category dimensions).

Each report first reduces the fact to one row per date key or category id with a
partial aggregate, and only those few rows meet the dimensions; the fact itself is
never shuffled to a join. Sums and means are exact decimals rounded half away from
zero at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.functions.numbers import add_totals, rounded, rounded_mean, total
from brewvault.operators.dedup import distinct_keys

# Order of each report's rows; a leading minus sign means descending. Reports of one row
# are left out.
REPORT_ORDER = {
    "revenue_by_month": ("year", "month"),
    "revenue_by_category": ("-revenue", "product_category_mapped"),
    "avg_rev_per_unit_by_category": ("-avg_rev_per_unit", "product_category_mapped"),
    "weekend_vs_weekday": ("is_weekend",),
    "top_revenue_days": ("-revenue", "sale_date"),
    "trend_vs_revenue_daily": ("sale_date",),
    "category_trend_avg": ("-avg_trend_for_product", "product_category_mapped"),
    "monthly_category_revenue": ("year", "month", "-revenue", "product_category_mapped"),
}


def report_order(name: str) -> list[Column]:
    """The sort expressions of a report's rows."""
    return [F.col(c[1:]).desc() if c[0] == "-" else F.col(c).asc() for c in REPORT_ORDER.get(name, ())] or [F.lit(0)]


def _by_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per = fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("n"), total(F.col("gross_revenue")).alias("s")
    )
    return per.join(dim_date, "date_key", "inner")


def _by_category(fact: DataFrame, dim_category: DataFrame, *aggs) -> DataFrame:
    per = fact.groupBy("product_category_id").agg(*aggs)
    return per.join(dim_category, "product_category_id", "inner")


def total_revenue(fact: DataFrame) -> DataFrame:
    return fact.agg(rounded(total(F.col("gross_revenue"))).alias("total_revenue"))


def revenue_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return (
        _by_date(fact, dim_date)
        .groupBy("year", "month")
        .agg(F.sum("n").cast("bigint").alias("n_transactions"), rounded(add_totals(F.col("s"))).alias("revenue"))
        .orderBy("year", "month")
    )


def revenue_by_category(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    g = F.col("gross_revenue")
    per = _by_category(
        fact, dim_category, F.count(F.lit(1)).alias("n_transactions"), total(g).alias("s"), rounded_mean(g).alias("a")
    )
    return per.select(
        "product_category_mapped",
        "n_transactions",
        rounded(F.col("s")).alias("revenue"),
        F.col("a").alias("avg_revenue_per_tx"),
    ).orderBy(F.col("revenue").desc(), "product_category_mapped")


def avg_rev_per_unit_by_category(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    per = _by_category(fact, dim_category, rounded_mean(F.col("rev_per_unit"), 3).alias("avg_rev_per_unit"))
    return per.select(
        "product_category_mapped", "avg_rev_per_unit"
    ).orderBy(F.col("avg_rev_per_unit").desc(), "product_category_mapped")


def weekend_vs_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per = _by_date(fact, dim_date).groupBy("is_weekend").agg(F.sum("n").alias("n"), add_totals(F.col("s")).alias("s"))
    return per.select(
        "is_weekend",
        F.col("n").cast("bigint").alias("n_transactions"),
        rounded(F.col("s")).alias("revenue"),
        rounded(F.col("s"), n=F.col("n")).alias("avg_revenue_per_tx"),
    ).orderBy("is_weekend")


def top_revenue_days(fact: DataFrame, dim_date: DataFrame, n: int = 10) -> DataFrame:
    per = _by_date(fact, dim_date).groupBy("sale_date").agg(rounded(add_totals(F.col("s"))).alias("revenue"))
    return per.orderBy(F.col("revenue").desc(), F.col("sale_date").asc()).limit(n)


def category_trend_avg(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    per = _by_category(
        fact, dim_category,
        rounded_mean(F.col("trend_for_product")).alias("t"), total(F.col("gross_revenue")).alias("s"),
    )
    return per.select(
        "product_category_mapped",
        F.col("t").alias("avg_trend_for_product"),
        rounded(F.col("s")).alias("revenue"),
    ).orderBy(F.col("avg_trend_for_product").desc(), "product_category_mapped")


def monthly_category_revenue(fact: DataFrame, dim_date: DataFrame, dim_category: DataFrame) -> DataFrame:
    per = fact.groupBy("date_key", "product_category_id").agg(total(F.col("gross_revenue")).alias("s"))
    joined = per.join(dim_date, "date_key", "inner").join(dim_category, "product_category_id", "inner")
    return (
        joined.groupBy("year", "month", "product_category_mapped")
        .agg(rounded(add_totals(F.col("s"))).alias("revenue"))
        .orderBy("year", "month", F.col("revenue").desc(), "product_category_mapped")
    )


def trend_vs_revenue_daily(rows: DataFrame, with_unique: bool = True) -> DataFrame:
    """Per sale date of a row-level fact: rows, distinct keys, revenue, mean interest."""
    aggs = [F.count(F.lit(1)).alias("n_transactions")]
    if with_unique:
        aggs.append(distinct_keys(rows, "transaction_key").alias("n_unique_tx"))
    aggs += [
        rounded(total(F.col("gross_revenue"))).alias("daily_revenue"),
        rounded_mean(F.col("trend_for_product")).alias("avg_trend_for_product"),
    ]
    return rows.groupBy("sale_date").agg(*aggs).orderBy("sale_date")
