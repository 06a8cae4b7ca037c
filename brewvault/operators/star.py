"""Star-schema building blocks: surrogate ids, key and foreign-key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(labels: DataFrame, label: str, id_col: str) -> DataFrame:
    """Ids 1.. for the distinct non-null values of ``label`` in ascending order.

    The values are reduced to distinct ones first (a partial aggregate), so the
    ordering window without a partition key only sees the dimension's rows.
    """
    distinct = labels.select(label).filter(F.col(label).isNotNull()).distinct()
    return distinct.select(F.row_number().over(Window.orderBy(label)).cast("bigint").alias(id_col), label)


def key_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Null keys plus rows beyond the first of each repeated key, as one row with a column
    ``table.key`` for each of ``keys``."""
    return df.agg(*[(F.count(F.lit(1)) - F.count_distinct(key)).alias(f"{table}.{key}") for key in keys])


def violation_rows(counts: DataFrame) -> DataFrame:
    """One row of counts as rows of constraint name and count."""
    pairs = [F.struct(F.lit(c).alias("constraint_name"), F.col(f"`{c}`").cast("bigint").alias("n_violations")) for c in counts.columns]
    return counts.select(F.inline(F.array(*pairs)))
