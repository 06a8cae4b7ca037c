"""Adding computed columns that later filters depend on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each expression is evaluated once per row.

    A filter on a computed column is normally pushed below the projection that
    computes it, with the expression copied into the filter, so costly parsing or
    matching runs twice. Producing the values from a one-row generator keeps the
    filter above them.
    """
    packed = F.struct(*[e.alias(k) for k, e in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
