"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.llm.offsets import with_global_position


def balanced_shards(rows: DataFrame, size: str, order: list[Column], shards: int) -> DataFrame:
    """Deal ``rows`` into ``shards`` contiguous runs of ``order`` with nearly equal sums of
    the ``size`` column.

    The byte range of all rows is cut at equal targets, and a row goes to the shard that
    holds its middle byte, so a shard's sum is off its target by at most one row. Adds
    ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0, without gaps).
    Null order values come first; rows with equal order values keep their input order.
    Sizes must be positive. An empty table gives an empty result.
    """
    placed = with_global_position(rows, order, size).withColumn(
        "shard",
        F.expr(f"cast(least({shards - 1}, ((2 * _bv_before + {size}) * {shards}) div (2 * _bv_total)) as int)"),
    )
    # One row per shard: the shard count bounds what is broadcast.
    first = placed.groupBy("shard").agg(F.min("_bv_row").alias("_bv_first"))
    return (
        placed.join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("_bv_row") - F.col("_bv_first"))
        .drop("_bv_before", "_bv_row", "_bv_total", "_bv_first")
    )
