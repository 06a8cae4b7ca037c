"""Parameter presets of the two routes.

The transform-first (``ETL``) and load-first (``ELT``) routes share one operator library;
they differ only in the values below.
"""

from __future__ import annotations

from dataclasses import dataclass

# Text values that typed reading turns into null (compared exactly, untrimmed).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# The four search-interest keywords, in the order the signal stores them.
KEYWORDS = ("coffee", "bakery", "tea", "chocolate")

# Columns of a landed point-of-sale line, in landing order.
SALES_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "transaction_time",
    "transaction_qty",
    "store_id",
    "store_location",
    "product_id",
    "unit_price",
    "product_category",
    "product_type",
    "product_detail",
    "source_file",
    "source_line",
    "ingested_at",
)

# Text columns of a sales line that carry null tokens.
SALES_TEXT_COLUMNS = (
    "transaction_date",
    "transaction_time",
    "store_location",
    "product_category",
    "product_type",
    "product_detail",
)

# Landing order: the first row of a group is the smallest by these columns.
LANDING_ORDER = ("ingested_at", "source_file", "source_line")


@dataclass(frozen=True)
class Preset:
    name: str
    term_scheme: str
    excluded_categories: tuple[str, ...]
    excluded_types: tuple[str, ...]


# Categories dropped by the transform-first route (lower-cased, untrimmed).
ETL = Preset(
    name="etl",
    term_scheme="regex",
    excluded_categories=("branded", "flavours", "flavors"),
    excluded_types=(),
)

# Categories and product types dropped by the load-first route (lower-cased, untrimmed).
ELT = Preset(
    name="elt",
    term_scheme="keyword",
    excluded_categories=("branded", "flavours", "flavors", "housewares"),
    excluded_types=("housewares", "clothing"),
)
