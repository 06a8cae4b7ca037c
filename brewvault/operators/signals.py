"""Daily search-interest signal: per-day means, trend statistics and the day dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewvault.presets import KEYWORDS


def daily_signal_mean(pulls: DataFrame, keywords=KEYWORDS) -> DataFrame:
    """One row per day: the mean of each keyword over all readings of the day
    (repeated pulls and partial days included), and the number of readings."""
    return (
        pulls.filter(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("trend_date"))
        .agg(
            *[F.avg(F.col(k).cast("double")).alias(k) for k in keywords],
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


def _sum_of(cols):
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def trend_avg_skip(keywords=KEYWORDS):
    """Mean of the non-null keyword values; null when all are null."""
    vals = [F.col(k) for k in keywords]
    n = _sum_of([v.isNotNull().cast("int") for v in vals])
    total = _sum_of([F.coalesce(v, F.lit(0.0)) for v in vals])
    return F.when(n > 0, total / n)


def trend_max_skip(keywords=KEYWORDS):
    """Largest non-null keyword value; null when all are null."""
    return F.greatest(*[F.col(k) for k in keywords])


def trend_avg_zero(keywords=KEYWORDS):
    """Sum of the keyword values with null read as 0, divided by their number."""
    return _sum_of([F.coalesce(F.col(k), F.lit(0.0)) for k in keywords]) / F.lit(float(len(keywords)))


def trend_max_zero(keywords=KEYWORDS):
    """Largest keyword value with null read as 0."""
    return F.greatest(*[F.coalesce(F.col(k), F.lit(0.0)) for k in keywords])


def daily_trend_stats(daily: DataFrame, keywords=KEYWORDS) -> DataFrame:
    """Per signal day: the keyword means with their average and maximum under the
    skip-null and the zero-fill conventions."""
    return daily.select(
        "trend_date",
        *keywords,
        trend_avg_skip(keywords).alias("trend_avg_skip"),
        trend_max_skip(keywords).alias("trend_max_skip"),
        trend_avg_zero(keywords).alias("trend_avg_zero"),
        trend_max_zero(keywords).alias("trend_max_zero"),
    )


def dim_trend_daily(stats: DataFrame, keywords=KEYWORDS) -> DataFrame:
    """Load-first trend dimension: one row per signal day, ids 1.. in date order.

    The id window has no partition key, so it runs in one task; it only ever sees one
    row per calendar day.
    """
    return stats.select(
        F.row_number().over(Window.orderBy("trend_date")).cast("bigint").alias("trend_id"),
        "trend_date",
        *keywords,
        F.col("trend_avg_zero").alias("trend_avg"),
        F.col("trend_max_zero").alias("trend_max"),
    )
