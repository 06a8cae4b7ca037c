"""Running positions over all rows of a table without one global sort task.

Rows are dealt into ordered ranges, each range is summed on its own, and the few range
totals give every range its starting position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewvault.session import materialize


def range_starts(totals: DataFrame, part: str, measures: dict[str, str]) -> DataFrame:
    """Exclusive running sums over parts: ``measures`` maps a total's column to the name
    of its start. One row per part (a range of the table), so the window stays small."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        part,
        *[F.coalesce(F.sum(total).over(before), F.lit(0)).alias(start) for total, start in measures.items()],
    )


def with_global_position(rows: DataFrame, order: list[Column], size: str) -> DataFrame:
    """Add ``_bv_before`` (sum of ``size`` over all earlier rows), ``_bv_row`` (number of
    earlier rows) and ``_bv_total`` (sum over all rows).

    Equal ``order`` values are separated by input position, so a value shared by very many
    rows still spreads over several ranges. The ranged rows are stored once: later steps
    read the same ranges, also after the loss of an executor.
    """
    keys = [*[f"_bv_key{i}" for i in range(len(order))], "_bv_tie"]
    ranged = materialize(
        rows.select("*", *[o.alias(k) for o, k in zip(order, keys)], F.monotonically_increasing_id().alias("_bv_tie"))
        .repartitionByRange(*keys)
        .withColumn("_bv_part", F.spark_partition_id()),
        "ranged-rows",
    )
    totals = ranged.groupBy("_bv_part").agg(F.sum(size).alias("_bv_bytes"), F.count(F.lit(1)).alias("_bv_rows"))
    starts = range_starts(totals, "_bv_part", {"_bv_bytes": "_bv_bytes0", "_bv_rows": "_bv_rows0"})
    total = totals.agg(F.sum("_bv_bytes").alias("_bv_total"))
    inner = Window.partitionBy("_bv_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(starts, "_bv_part")
        .join(F.broadcast(total))
        .withColumn("_bv_before", F.col("_bv_bytes0") + F.coalesce(F.sum(size).over(inner), F.lit(0)))
        .withColumn("_bv_row", F.col("_bv_rows0") + F.count(F.lit(1)).over(inner))
        .drop(*keys, "_bv_part", "_bv_bytes0", "_bv_rows0")
    )
