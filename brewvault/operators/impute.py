"""Missing-value imputation with fitted medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewvault.operators.quantiles import exact_percentiles

IMPUTE_NUMERIC = ("transaction_qty", "store_id", "product_id", "unit_price")
IMPUTE_TEXT = (
    "transaction_date",
    "transaction_time",
    "store_location",
    "product_category",
    "product_type",
    "product_detail",
)
FILL_TEXT = "unknown"


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count) over all rows; None
    for a column with no value."""
    return {c: q and q[0] for c, q in exact_percentiles(df, {c: [0.5] for c in columns}).items()}


def impute_missing(
    df: DataFrame,
    numeric: Sequence[str] = IMPUTE_NUMERIC,
    text: Sequence[str] = IMPUTE_TEXT,
    medians: dict[str, float | None] | None = None,
) -> DataFrame:
    """Numeric nulls become the column median (columns widen to double); text nulls
    become 'unknown'. A numeric column without any value stays null."""
    medians = fit_medians(df, numeric) if medians is None else medians
    filled = {}
    for c in numeric:
        v = F.col(c).cast("double")
        m = medians.get(c)
        filled[c] = v if m is None else F.coalesce(v, F.lit(float(m)))
    for c in text:
        filled[c] = F.coalesce(F.col(c), F.lit(FILL_TEXT))
    return df.withColumns(filled)
