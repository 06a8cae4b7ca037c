"""Keep-first deduplication and content keys.

"First" means first in landing order (``ingested_at``, ``source_file``,
``source_line``). The first row of each group is taken with one aggregate,
``min(struct(order..., payload...))``, instead of a ``row_number`` window: the aggregate
runs a partial step on the map side, so even a key that holds a third of all rows (the
null id, say) reaches the shuffle as one row per map task rather than as one huge sorted
window partition.

Most keys of landed lines occur once. :func:`split_repeated` tells their rows from the others
by the keys alone, so that only rows whose key repeats are sorted and shuffled whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.presets import LANDING_ORDER
from brewvault.session import materialize

# Repeated keys that every executor takes as 64-bit hashes (about 150 MB). With more of them,
# all rows are grouped.
MAX_REPEATED = 4_000_000
REPEATED = "_repeated"

SURROGATE_KEY_COLUMNS = (
    "transaction_date",
    "transaction_time",
    "store_location",
    "product_id",
    "product_type",
    "product_category",
)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LANDING_ORDER,
    count_col: str | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (nulls form one group): the group's first row by
    ``order``, with all columns of ``df``. ``count_col`` adds the group's row count."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + payload])
    aggs = [F.min(packed).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col("_first")[c].alias(c) for c in list(order) + payload]
    if count_col:
        out.append(F.col(count_col))
    return grouped.select(*out).select(*df.columns, *([count_col] if count_col else []))


def _repeated_marks(marked: DataFrame) -> DataFrame | None:
    """Hashes in column ``_mark`` that occur more than once; None if they are too many to broadcast."""
    marks = materialize(marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_mark"), "repeated-keys")
    return None if marks.count() > MAX_REPEATED else F.broadcast(marks)


def flag_repeated(df: DataFrame, key: str, among: DataFrame | None = None) -> DataFrame:
    """Add the column ``REPEATED``, false where ``key`` occurs once, for :func:`distinct_keys`.

    ``among`` may name a table that is cheaper to read and holds all keys of ``df``.
    """
    marks = _repeated_marks((df if among is None else among).select(F.xxhash64(key).alias("_mark")))
    if marks is None:
        return df.withColumn(REPEATED, F.lit(True))
    return df.join(marks, F.xxhash64(df[key]) == marks["_mark"], "left").withColumn(REPEATED, F.col("_mark").isNotNull()).drop("_mark")


def distinct_keys(df: DataFrame, key: str) -> Column:
    """Aggregate: the number of distinct values of ``key`` in ``df``. After :func:`flag_repeated`,
    only repeated keys are held and shuffled to tell them apart; the others are counted."""
    if REPEATED not in df.columns:
        return F.count_distinct(key)
    again = F.col(REPEATED)
    return F.count(F.when(~again, F.col(key))) + F.count_distinct(F.when(again, F.col(key)))


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``keys`` occur once, and all other rows.

    Keys are compared by a 64-bit hash. Two keys with one hash only bring rows of single keys
    among the others, which therefore still have to be grouped by the keys themselves.
    """
    marked = df.withColumn("_mark", F.xxhash64(*keys))
    found = _repeated_marks(marked)
    if found is None:
        return df.where(F.lit(False)), df
    return tuple(marked.join(found, "_mark", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LANDING_ORDER, count_col: str | None = None) -> DataFrame:
    """The same rows as :func:`first_per_key`, for large tables and results that are read more
    than once: rows with a key of their own stay where they are, the other groups' first
    rows are stored."""
    single, several = split_repeated(df, keys)
    if count_col:
        single = single.withColumn(count_col, F.lit(1).cast("bigint"))
    return single.unionByName(materialize(first_per_key(several, keys, order, count_col), "first-rows"))


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``, for tables in which few rows have a copy."""
    single, several = split_repeated(df, keys)
    return single.unionByName(materialize(several.dropDuplicates(list(keys)), "single-copies"))


def keep_first(df: DataFrame, key: str, order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """The first row per ``key`` and ``n_dropped``, the group's other rows."""
    first = first_rows(df, [key], order, count_col="_n")
    return first.withColumn("n_dropped", F.col("_n") - 1).drop("_n")


def content_key(columns: Sequence[str]) -> F.Column:
    """A 64-bit content key of the given columns.

    The values are serialised as a JSON object first, so a value moved from one field
    to another, or a null in another place, gives a different key.
    """
    return F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in columns])))


def surrogate_key_groups(sales: DataFrame, columns: Sequence[str] = SURROGATE_KEY_COLUMNS) -> DataFrame:
    """Rows without a transaction id, grouped by their content fields (nulls equal):
    rows per group and distinct landed lines per group."""
    return (
        sales.filter(F.col("transaction_id").isNull())
        .groupBy(*columns)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("source_file", "source_line").alias("n_lines"),
        )
    )
