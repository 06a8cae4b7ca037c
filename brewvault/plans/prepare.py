"""Sales preparation jobs: typing, keys, dedup, imputation, clipping, encoding,
filters, date parsing, calendar attributes, revenue measures and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.classify import keyword_category, regex_category
from brewvault.functions.dates import calendar_columns, mixed_date, single_format_date
from brewvault.functions.measures import (
    gross_revenue_elt,
    gross_revenue_etl,
    rev_per_unit_elt,
    rev_per_unit_etl,
)
from brewvault.functions.text import WHITE_SPACE, snake_case
from brewvault.operators.clip import approx_fences, clip_and_scale
from brewvault.operators.dedup import first_rows, keep_first, surrogate_key_groups as _groups
from brewvault.operators.encode import one_hot
from brewvault.operators.filters import exclude_categories, filter_valid_sales
from brewvault.operators.impute import impute_missing
from brewvault.operators.typing import key_text, type_sales
from brewvault.plans import sql as q
from brewvault.plans.common import dated_sales, keyword_terms, regex_terms
from brewvault.presets import ELT, ETL, LANDING_ORDER, SALES_COLUMNS
from brewvault.sources.tables import INPUT_TABLES, read_sales, read_table

_SALES_COLS = ", ".join(SALES_COLUMNS)


def typed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales with null tokens as null and the price read strictly and leniently."""
    return type_sales(read_sales(spark, root))


TYPED_SALES_SQL = f"""
SELECT transaction_id, {q.null_tok('transaction_date')} AS transaction_date,
  {q.null_tok('transaction_time')} AS transaction_time, transaction_qty, store_id,
  {q.null_tok('store_location')} AS store_location, product_id,
  {q.price_etl('unit_price')} AS price_etl, {q.price_elt('unit_price')} AS price_elt,
  {q.null_tok('product_category')} AS product_category, {q.null_tok('product_type')} AS product_type,
  {q.null_tok('product_detail')} AS product_detail, source_file, source_line, ingested_at
FROM coffee_transactions
"""


def column_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Snake-case names of every input table's columns, with collisions flagged."""
    rows = []
    for t in INPUT_TABLES:
        names = read_table(spark, root, t).columns
        norm = [snake_case(n) for n in names]
        for i, (orig, n) in enumerate(zip(names, norm), start=1):
            rows.append((t, i, orig, n, norm.count(n) > 1))
    return spark.createDataFrame(
        rows, "table_name string, position int, original string, normalized string, collides boolean"
    )


def surrogate_key_groups(spark: SparkSession, root: str) -> DataFrame:
    """Rows without an id grouped by their content key: rows and landed lines per key."""
    return _groups(read_sales(spark, root))


SURROGATE_KEY_GROUPS_SQL = """
SELECT transaction_date, transaction_time, store_location, product_id, product_type,
  product_category, count(*) AS n_rows, count(DISTINCT (source_file, source_line)) AS n_lines
FROM coffee_transactions WHERE transaction_id IS NULL
GROUP BY ALL
"""


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First landed row per transaction id (nulls as one group) and rows removed."""
    first = keep_first(read_sales(spark, root), "transaction_id")
    cols = [c for c in SALES_COLUMNS if c != "transaction_id"]
    return first.select(key_text(F.col("transaction_id")).alias("transaction_key"), *cols, "n_dropped")


DEDUP_KEEP_FIRST_SQL = f"""
SELECT CAST(transaction_id AS VARCHAR) AS transaction_key,
  {", ".join(c for c in SALES_COLUMNS if c != "transaction_id")}, n - 1 AS n_dropped
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, source_line) AS rn,
  count(*) OVER (PARTITION BY transaction_id) AS n FROM coffee_transactions)
WHERE rn = 1
"""


def _deduped_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales after keep-first dedup, price read strictly, key as text."""
    typed = type_sales(first_rows(read_sales(spark, root), ["transaction_id"]))
    return typed.select(
        key_text(F.col("transaction_id")).alias("transaction_key"),
        "transaction_date",
        "transaction_time",
        "transaction_qty",
        "store_id",
        "store_location",
        "product_id",
        F.col("price_etl").alias("unit_price"),
        "product_category",
        "product_type",
        "product_detail",
    )


def impute_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated typed sales with numeric nulls as medians and text nulls 'unknown'."""
    return impute_missing(_deduped_typed(spark, root))


_DEDUP_TYPED_SQL = f"""
SELECT CAST(transaction_id AS VARCHAR) AS transaction_key,
  {q.null_tok('transaction_date')} AS transaction_date, {q.null_tok('transaction_time')} AS transaction_time,
  transaction_qty, CAST(store_id AS DOUBLE) AS store_id, {q.null_tok('store_location')} AS store_location,
  CAST(product_id AS DOUBLE) AS product_id, {q.price_etl('unit_price')} AS unit_price,
  {q.null_tok('product_category')} AS product_category, {q.null_tok('product_type')} AS product_type,
  {q.null_tok('product_detail')} AS product_detail
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, source_line) AS rn
      FROM coffee_transactions) WHERE rn = 1
"""

IMPUTE_MISSING_VALUES_SQL = f"""
WITH d AS ({_DEDUP_TYPED_SQL}),
m AS (SELECT quantile_cont(transaction_qty, 0.5) AS q, quantile_cont(store_id, 0.5) AS s,
  quantile_cont(product_id, 0.5) AS p, quantile_cont(unit_price, 0.5) AS u FROM d)
SELECT transaction_key, coalesce(transaction_date, 'unknown') AS transaction_date,
  coalesce(transaction_time, 'unknown') AS transaction_time, coalesce(transaction_qty, m.q) AS transaction_qty,
  coalesce(store_id, m.s) AS store_id, coalesce(store_location, 'unknown') AS store_location,
  coalesce(product_id, m.p) AS product_id, coalesce(unit_price, m.u) AS unit_price,
  coalesce(product_category, 'unknown') AS product_category, coalesce(product_type, 'unknown') AS product_type,
  coalesce(product_detail, 'unknown') AS product_detail
FROM d, m
"""


def _clip_input(spark: SparkSession, root: str) -> DataFrame:
    return exclude_categories(impute_missing(_deduped_typed(spark, root)), ETL)


def clip_and_scale_measures(spark: SparkSession, root: str) -> DataFrame:
    """Price and quantity clipped to the IQR fences, with min-max scaled copies."""
    out = clip_and_scale(_clip_input(spark, root))
    return out.select(
        "transaction_key", "unit_price", "transaction_qty", "unit_price_minmax", "transaction_qty_minmax"
    )


_CLIP_INPUT_SQL = f"""
SELECT * FROM ({IMPUTE_MISSING_VALUES_SQL})
WHERE lower(product_category) NOT IN ('branded', 'flavours', 'flavors')
"""

CLIP_AND_SCALE_MEASURES_SQL = f"""
WITH d AS ({_CLIP_INPUT_SQL}),
f AS (SELECT quantile_cont(unit_price, 0.25) AS pq1, quantile_cont(unit_price, 0.75) AS pq3,
  quantile_cont(transaction_qty, 0.25) AS qq1, quantile_cont(transaction_qty, 0.75) AS qq3 FROM d),
b AS (SELECT pq1 - 1.5 * (pq3 - pq1) AS plo, pq3 + 1.5 * (pq3 - pq1) AS phi,
  qq1 - 1.5 * (qq3 - qq1) AS qlo, qq3 + 1.5 * (qq3 - qq1) AS qhi FROM f),
c AS (SELECT transaction_key,
  CASE WHEN unit_price < plo THEN plo WHEN unit_price > phi THEN phi ELSE unit_price END AS unit_price,
  CASE WHEN transaction_qty < qlo THEN qlo WHEN transaction_qty > qhi THEN qhi ELSE transaction_qty END AS transaction_qty
  FROM d, b),
r AS (SELECT min(unit_price) AS pmin, max(unit_price) AS pmax, min(transaction_qty) AS qmin, max(transaction_qty) AS qmax FROM c)
SELECT transaction_key, unit_price, transaction_qty,
  CASE WHEN pmax = pmin OR pmax IS NULL THEN 0.0 ELSE (unit_price - pmin) / (pmax - pmin) END AS unit_price_minmax,
  CASE WHEN qmax = qmin OR qmax IS NULL THEN 0.0 ELSE (transaction_qty - qmin) / (qmax - qmin) END AS transaction_qty_minmax
FROM c, r
"""


def approx_clip_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Clipping fences from approximate quartiles, with exact counts outside them."""
    return approx_fences(_clip_input(spark, root))


def one_hot_category(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sales with the product category replaced by one Boolean per value."""
    return one_hot(_clip_input(spark, root), "product_category")


def exclude_categories_etl(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales without the transform-first excluded categories."""
    return exclude_categories(read_sales(spark, root), ETL)


EXCLUDE_CATEGORIES_ETL_SQL = f"""
SELECT {_SALES_COLS} FROM coffee_transactions
WHERE lower(coalesce(product_category, '')) NOT IN ('branded', 'flavours', 'flavors')
"""


def filter_valid_sales_elt(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales with a parsable date and an allowed category and type, dated."""
    return filter_valid_sales(read_sales(spark, root), ELT)


FILTER_VALID_SALES_ELT_SQL = f"""
SELECT * FROM (SELECT {_SALES_COLS}, {q.mixed_date('transaction_date')} AS sale_date FROM coffee_transactions)
WHERE sale_date IS NOT NULL
  AND lower(coalesce(product_category, '')) NOT IN ('branded', 'flavours', 'flavors', 'housewares')
  AND lower(coalesce(product_type, '')) NOT IN ('housewares', 'clothing')
"""


def first_date_is_slash(sales: DataFrame) -> bool:
    """Whether the first landed non-blank date text uses '/', which fixes the format
    of the whole column (the transform-first rule). One small aggregate."""
    c = F.col("transaction_date")
    blank = c.rlike(f"^{WHITE_SPACE}*$")
    row = (
        sales.filter(c.isNotNull() & ~blank)
        .agg(F.min(F.struct(*LANDING_ORDER, c.contains("/").alias("slash"))).alias("f"))
        .first()
    )
    return bool(row.f and row.f.slash)


def parse_dates_single_format(spark: SparkSession, root: str) -> DataFrame:
    """Sale dates parsed with the one format chosen from the first landed value."""
    sales = read_sales(spark, root)
    slash = first_date_is_slash(sales)
    return sales.select(
        "source_file", "source_line", "transaction_date",
        single_format_date(F.col("transaction_date"), slash).alias("parsed_date"),
    )


_FIRST_SLASH_SQL = f"""(SELECT strpos(t, '/') > 0 FROM (SELECT {q.strip('transaction_date')} AS t, ingested_at,
  source_file, source_line FROM coffee_transactions) WHERE t IS NOT NULL AND t <> ''
  ORDER BY ingested_at, source_file, source_line LIMIT 1)"""

PARSE_DATES_SINGLE_FORMAT_SQL = f"""
SELECT source_file, source_line, transaction_date,
  CASE WHEN {_FIRST_SLASH_SQL} THEN {q.single_date('transaction_date', True)}
       ELSE {q.single_date('transaction_date', False)} END AS parsed_date
FROM coffee_transactions
"""


def normalize_mixed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sale dates parsed row by row, month/day/year or ISO."""
    return read_sales(spark, root).select(
        "source_file", "source_line", "transaction_date",
        mixed_date(F.col("transaction_date")).alias("sale_date"),
    )


NORMALIZE_MIXED_DATES_SQL = f"""
SELECT source_file, source_line, transaction_date, {q.mixed_date('transaction_date')} AS sale_date
FROM coffee_transactions
"""


def _calendar(spark: SparkSession, root: str, sunday: bool) -> DataFrame:
    days = dated_sales(spark, root).select("sale_date").distinct()
    if sunday:
        days = days.filter(F.col("sale_date").isNotNull())
    cal = calendar_columns(F.col("sale_date"), week_starts_sunday=sunday)
    return days.select("sale_date", *[v.alias(k) for k, v in cal.items()])


def calendar_monday0(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes per distinct sale date (and null), Monday as day 0."""
    return _calendar(spark, root, sunday=False)


def calendar_sunday0(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes per distinct sale date, Sunday as day 0."""
    return _calendar(spark, root, sunday=True)


CALENDAR_MONDAY0_SQL = f"""
SELECT sale_date, coalesce({q.date_key('sale_date')}, 0) AS date_key, year(sale_date)::INT AS year,
  month(sale_date)::INT AS month, isodow(sale_date)::INT - 1 AS day_of_week,
  CASE WHEN isodow(sale_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT {q.mixed_date('transaction_date')} AS sale_date FROM coffee_transactions)
"""

CALENDAR_SUNDAY0_SQL = f"""
SELECT sale_date, {q.date_key('sale_date')} AS date_key, year(sale_date)::INT AS year,
  month(sale_date)::INT AS month, dayofweek(sale_date)::INT AS day_of_week,
  CASE WHEN dayofweek(sale_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT {q.mixed_date('transaction_date')} AS sale_date FROM coffee_transactions)
WHERE sale_date IS NOT NULL
"""


def revenue_measures(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue and revenue per unit of every sale under both rules."""
    t = type_sales(read_sales(spark, root))
    qty = F.col("transaction_qty")
    g_etl = gross_revenue_etl(F.col("price_etl"), qty)
    g_elt = gross_revenue_elt(F.col("price_elt"), qty)
    return t.select(
        "source_file", "source_line", "transaction_id",
        g_etl.alias("gross_revenue_etl"), rev_per_unit_etl(g_etl, qty).alias("rev_per_unit_etl"),
        g_elt.alias("gross_revenue_elt"), rev_per_unit_elt(g_elt, qty).alias("rev_per_unit_elt"),
    )


REVENUE_MEASURES_SQL = f"""
SELECT source_file, source_line, transaction_id, ge AS gross_revenue_etl,
  CASE WHEN transaction_qty > 0 THEN coalesce(ge, 0) / transaction_qty ELSE 0.0 END AS rev_per_unit_etl,
  gl AS gross_revenue_elt,
  CASE WHEN transaction_qty IS NOT NULL AND transaction_qty <> 0 THEN gl / transaction_qty ELSE 0.0 END AS rev_per_unit_elt
FROM (SELECT *, {q.price_etl('unit_price')} * transaction_qty AS ge,
  coalesce({q.price_elt('unit_price')}, 0) * coalesce(transaction_qty, 0) AS gl FROM coffee_transactions)
"""


def classify_product_regex(spark: SparkSession, root: str) -> DataFrame:
    """Transform-first category of each distinct product type, with its row count."""
    terms = regex_terms(spark, root)
    counts = read_sales(spark, root).groupBy("product_type").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("product_type", regex_category(F.col("product_type"), terms).alias("category_etl"), "n_rows")


def classify_product_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Load-first category of each distinct product type, with its row count."""
    terms = keyword_terms(spark, root)
    counts = read_sales(spark, root).groupBy("product_type").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "product_type", keyword_category(F.col("product_type"), terms).alias("category_elt"), "n_rows"
    )


CLASSIFY_PRODUCT_REGEX_SQL = f"""
SELECT product_type, {q.regex_case('product_type')} AS category_etl, n_rows
FROM (SELECT product_type, count(*) AS n_rows FROM coffee_transactions GROUP BY product_type)
"""

CLASSIFY_PRODUCT_KEYWORDS_SQL = f"""
SELECT product_type, {q.keyword_case('product_type')} AS category_elt, n_rows
FROM (SELECT product_type, count(*) AS n_rows FROM coffee_transactions GROUP BY product_type)
"""


def attach_category_first_row(spark: SparkSession, root: str) -> DataFrame:
    """Transform-first category of the first landed row of each transaction id."""
    terms = regex_terms(spark, root)
    sales = read_sales(spark, root).filter(F.col("transaction_id").isNotNull())
    first = first_rows(sales.select("transaction_id", "product_type", *LANDING_ORDER), ["transaction_id"])
    return first.select(
        key_text(F.col("transaction_id")).alias("transaction_key"),
        "product_type",
        regex_category(F.col("product_type"), terms).alias("product_category_mapped"),
    )


ATTACH_CATEGORY_FIRST_ROW_SQL = f"""
SELECT CAST(transaction_id AS VARCHAR) AS transaction_key, product_type,
  {q.regex_case('product_type')} AS product_category_mapped
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, source_line) AS rn
      FROM coffee_transactions WHERE transaction_id IS NOT NULL) WHERE rn = 1
"""


def unmapped_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose product type maps to no category, per preset.

    Rows are counted per distinct product type first (a partial aggregate on the map
    side), so the classifiers only run on the distinct values.
    """
    counts = read_sales(spark, root).groupBy("product_type").agg(F.count(F.lit(1)).alias("n"))
    etl = regex_category(F.col("product_type"), regex_terms(spark, root))
    elt = keyword_category(F.col("product_type"), keyword_terms(spark, root))
    totals = counts.agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(etl.isNull(), F.col("n")).otherwise(0)).alias("etl"),
        F.sum(F.when(elt.isNull(), F.col("n")).otherwise(0)).alias("elt"),
    )
    long = totals.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.explode(
            F.array(
                F.struct(F.lit("etl").alias("preset"), F.col("etl").alias("n")),
                F.struct(F.lit("elt").alias("preset"), F.col("elt").alias("n")),
            )
        ).alias("p"),
    )
    return long.select(
        F.col("p.preset").alias("preset"),
        "n_rows",
        F.coalesce(F.col("p.n"), F.lit(0)).cast("bigint").alias("n_unmapped"),
        F.try_divide(F.coalesce(F.col("p.n"), F.lit(0)).cast("double"), F.col("n_rows")).alias("share_unmapped"),
    )


UNMAPPED_PRODUCT_COUNTS_SQL = f"""
WITH c AS (SELECT product_type, count(*) AS n FROM coffee_transactions GROUP BY product_type),
k AS (SELECT n, {q.regex_case('product_type')} AS ce, {q.keyword_case('product_type')} AS cl FROM c)
SELECT 'etl' AS preset, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n) FILTER (WHERE ce IS NULL), 0)::BIGINT AS n_unmapped,
  CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL ELSE coalesce(sum(n) FILTER (WHERE ce IS NULL), 0) / sum(n) END AS share_unmapped FROM k
UNION ALL
SELECT 'elt', coalesce(sum(n), 0)::BIGINT, coalesce(sum(n) FILTER (WHERE cl IS NULL), 0)::BIGINT,
  CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL ELSE coalesce(sum(n) FILTER (WHERE cl IS NULL), 0) / sum(n) END FROM k
"""


def timeframe(dated: DataFrame) -> DataFrame:
    """Earliest and latest sale date as one row; the job fails when none parses."""
    agg = dated.agg(F.min("sale_date").alias("s"), F.max("sale_date").alias("e"))
    fail = F.raise_error(F.lit("no sale date parses: cannot derive the sales timeframe"))
    # A filter, so that the check also runs when nobody reads the dates.
    agg = agg.where(F.when(F.col("s").isNull(), fail.cast("boolean")).otherwise(F.lit(True)))
    return agg.select(
        F.col("s").alias("start_date"),
        F.col("e").alias("end_date"),
        F.concat_ws(" ", F.date_format("s", "yyyy-MM-dd"), F.date_format("e", "yyyy-MM-dd")).alias("timeframe"),
    )


def sales_timeframe(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest parsable sale date, the window of the signal extract."""
    return timeframe(dated_sales(spark, root))


SALES_TIMEFRAME_SQL = f"""
SELECT min(d) AS start_date, max(d) AS end_date, strftime(min(d), '%Y-%m-%d') || ' ' || strftime(max(d), '%Y-%m-%d') AS timeframe
FROM (SELECT {q.mixed_date('transaction_date')} AS d FROM coffee_transactions)
"""
