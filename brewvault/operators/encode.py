"""One-hot encoding of a low-cardinality text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hot_names(column: str, values: list[str]) -> list[str]:
    """Column names ``<column>_<value>`` with the value's case and spaces kept.

    Spark resolves column names without regard to case, so a value that differs from an
    earlier one only by case gets a ``#2``, ``#3``... suffix to stay addressable.
    """
    seen: dict[str, int] = {}
    names = []
    for v in values:
        name = f"{column}_{v}"
        k = name.lower()
        seen[k] = seen.get(k, 0) + 1
        names.append(name if seen[k] == 1 else f"{name}#{seen[k]}")
    return names


def one_hot_values(df: DataFrame, column: str) -> list[str]:
    """The sorted distinct non-null values of ``column``; each becomes a column."""
    return sorted(r[0] for r in df.select(column).distinct().filter(F.col(column).isNotNull()).collect())


def one_hot(df: DataFrame, column: str, values: list[str] | None = None) -> DataFrame:
    """Replace ``column`` with one Boolean column per distinct non-null value, in sorted
    order (``values`` when given, fitted on ``df`` otherwise). A null value is False in
    every column."""
    values = one_hot_values(df, column) if values is None else values
    names = one_hot_names(column, values)
    flags = [F.coalesce(F.col(column) == F.lit(v), F.lit(False)).alias(n) for v, n in zip(values, names)]
    keep = [F.col(c) for c in df.columns if c != column]
    return df.select(*keep, *flags)
