"""One scale for index readings that each pull has scaled to its own peak."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_links(readings: DataFrame) -> DataFrame:
    """The equations of the days' levels: one row per keyword and pair of days that share a
    pull, with the pair's ``weight`` and, on a day's pair with itself, its ``target``.

    With logarithms, a reading is its pull's factor plus its day's level. The best factor of
    a pull is the mean of what its days leave over, which takes the pulls out of the
    equations. A pull pairs at most its own days, and Spark adds the pairs up, so the
    result grows with the calendar and not with the number of pulls.
    """
    pulls = readings.groupBy("keyword", "pull_id").agg(
        F.collect_list(F.struct("trend_date", F.ln("value").alias("y"))).alias("days"), F.count(F.lit(1)).alias("size"),
        F.avg(F.ln("value")).alias("mean"),
    )
    pairs = pulls.select("keyword", "days", "size", "mean", F.inline("days")).withColumnsRenamed({"trend_date": "day", "y": "own"})
    pairs = pairs.select("keyword", "day", "own", "size", "mean", F.inline("days"))
    same = F.col("day") == F.col("trend_date")
    return pairs.groupBy("keyword", "day", F.col("trend_date").alias("other")).agg(
        F.sum(F.when(same, 1.0).otherwise(0.0) - 1 / F.col("size")).alias("weight"),
        F.sum(F.when(same, F.col("own") - F.col("mean")).otherwise(0.0)).alias("target"), F.count_if(same).alias("n_readings"),
    )


def solve_levels(links: pd.DataFrame) -> pd.DataFrame:
    """The level of each day of one keyword, the highest of each linked set of days being 100."""
    days, a = np.unique(links["day"].to_numpy(), return_inverse=True)
    b = np.searchsorted(days, links["other"].to_numpy())
    weight, n = links["weight"].to_numpy(), len(days)
    target = np.bincount(a, links["target"].to_numpy(), n)

    # Conjugate gradients: the equations have one free constant per linked set, which stays 0.
    level, rest = np.zeros(n), target.copy()
    step, size = rest.copy(), rest @ rest
    enough = 1e-24 * max(size, 1e-300)
    for _ in range(20 * n):
        if size <= enough:
            break
        along = np.bincount(a, weight * step[b], n)
        rate = size / (step @ along)
        level, rest = level + rate * step, rest - rate * along
        size, before = rest @ rest, size
        step = rest + size / before * step

    linked = np.arange(n)
    while True:
        lower = linked.copy()
        np.minimum.at(lower, a, linked[b])
        if (lower == linked).all():
            break
        linked = lower
    top = np.full(n, -np.inf)
    np.maximum.at(top, linked, level)
    readings = np.bincount(a, links["n_readings"].to_numpy(), n).astype("int64")
    return pd.DataFrame({
        "keyword": links["keyword"].iloc[0], "trend_date": days, "interest_index": 100 * np.exp(level - top[linked]), "n_readings": readings,
    })


def stitch_pulls(readings: DataFrame) -> DataFrame:
    """Each day's level per keyword, from readings above 0 (``keyword``, ``pull_id``,
    ``trend_date``, ``value``). One task solves a keyword: it holds the pairs of calendar
    days that share a pull, however many pulls there are."""
    return day_links(readings).groupBy("keyword").applyInPandas(
        solve_levels, "keyword string, trend_date date, interest_index double, n_readings bigint"
    )
