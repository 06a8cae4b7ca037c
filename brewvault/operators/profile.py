"""Profiles of raw tables: null counts, parse rates and per-column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per top-level column: position, Spark SQL type, row count and non-null count,
    all from one aggregate over the table."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}")
                                                         for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("n_non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return stats.select(F.col("_rows").alias("n_rows"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.position").cast("int").alias("position"),
        F.col("e.data_type").alias("data_type"),
        "n_rows",
        F.col("e.n_non_null").alias("n_non_null"),
    )
