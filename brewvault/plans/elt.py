"""Load-first route: wide fact, dimensions, keyed star fact, constraint checks, daily
marts and the warehouse jobs that write them."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.classify import keyword_category
from brewvault.functions.dates import calendar_columns
from brewvault.functions.measures import gross_revenue_elt, rev_per_unit_elt
from brewvault.functions.numbers import price_lenient, rounded, rounded_mean, total
from brewvault.operators.columns import with_columns_once
from brewvault.operators.dedup import distinct_keys, first_per_key, flag_repeated
from brewvault.operators.enrich import join_daily, pick_keyword
from brewvault.operators.filters import filter_valid_sales
from brewvault.operators.star import dense_ids, key_violations, violation_rows
from brewvault.operators.typing import key_text
from brewvault.plans import sql as q
from brewvault.plans.common import keyword_terms, signal_stats, trend_dimension
from brewvault.plans.signal import DIM_TREND_DAILY_SQL
from brewvault.presets import ELT, KEYWORDS, LANDING_ORDER
from brewvault.session import materialize
from brewvault.sources.tables import read_pulls, read_sales
from brewvault.sources.warehouse import Warehouse, audited, count_rows, warehouse_root

CALENDAR = ("date_key", "year", "month", "day_of_week", "is_weekend")
WIDE_COLUMNS = (
    "transaction_key", "sale_date", *CALENDAR, "product_category_mapped", "unit_price", "transaction_qty",
    "gross_revenue", "rev_per_unit", *KEYWORDS, "trend_avg", "trend_max", "trend_for_product",
)
LINEAGE = ("transaction_id", *LANDING_ORDER, "trend_id")
STAR_FACT_COLUMNS = (
    "transaction_key", "date_key", "product_category_id", "trend_id", "unit_price", "transaction_qty",
    "gross_revenue", "rev_per_unit", "trend_for_product",
)


# --- wide fact -----------------------------------------------------------------

def classified_valid_sales(spark: SparkSession, root: str, sales: DataFrame | None = None) -> DataFrame:
    """Valid sales (load-first filter) with their keyword category (may be null)."""
    sales = read_sales(spark, root) if sales is None else sales
    cat = keyword_category(F.col("product_type"), keyword_terms(spark, root))
    return with_columns_once(filter_valid_sales(sales, ELT), {"product_category_mapped": cat})


def wide_rows(spark: SparkSession, root: str, sales: DataFrame | None = None,
              trend_dim: DataFrame | None = None, revenue: Column | None = None, unmapped: bool = False) -> DataFrame:
    """Wide fact rows with their lineage columns (id, landing order, trend id). ``revenue``
    replaces price times quantity for sales that lack one of them. ``unmapped`` adds the
    valid sales without a category."""
    rows = classified_valid_sales(spark, root, sales)
    if not unmapped:
        rows = rows.filter(F.col("product_category_mapped").isNotNull())
    dim = trend_dimension(spark, root) if trend_dim is None else trend_dim
    joined = join_daily(rows, dim)
    price = price_lenient(F.col("unit_price"))
    qty = F.col("transaction_qty")
    revenue = gross_revenue_elt(price, qty) if revenue is None else revenue
    cal = calendar_columns(F.col("sale_date"), week_starts_sunday=True)
    cat = F.col("product_category_mapped")
    return joined.select(
        key_text(F.col("transaction_id")).alias("transaction_key"),
        "sale_date",
        *[v.alias(k) for k, v in cal.items()],
        "product_category_mapped",
        price.alias("unit_price"),
        qty.alias("transaction_qty"),
        revenue.alias("gross_revenue"),
        rev_per_unit_elt(revenue, qty).alias("rev_per_unit"),
        *KEYWORDS,
        "trend_avg",
        "trend_max",
        F.coalesce(pick_keyword(cat, zero_fill=True), F.lit(0.0)).alias("trend_for_product"),
        *LINEAGE,
    )


def elt_wide_fact(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised load-first sales fact: valid, classified sales with calendar,
    revenue and the day's search-interest columns."""
    return wide_rows(spark, root).select(*WIDE_COLUMNS)


_VALID_SQL = f"""
SELECT *, {q.price_elt('unit_price')} AS p FROM (SELECT *, {q.mixed_date('transaction_date')} AS sale_date FROM coffee_transactions)
WHERE sale_date IS NOT NULL
  AND lower(coalesce(product_category, '')) NOT IN ('branded', 'flavours', 'flavors', 'housewares')
  AND lower(coalesce(product_type, '')) NOT IN ('housewares', 'clothing')
"""

_CLASSIFIED_SQL = f"""
SELECT v.*, c.cat FROM ({_VALID_SQL}) v
LEFT JOIN (SELECT product_type AS pt, {q.keyword_case('product_type')} AS cat
           FROM (SELECT DISTINCT product_type FROM coffee_transactions)) c
ON v.product_type IS NOT DISTINCT FROM c.pt
"""

# The wide fact with the landed line behind each row.
ELT_WIDE_LINES_SQL = f"""
SELECT CAST(s.transaction_id AS VARCHAR) AS transaction_key, s.sale_date, {q.date_key('s.sale_date')} AS date_key,
  year(s.sale_date)::INT AS year, month(s.sale_date)::INT AS month, dayofweek(s.sale_date)::INT AS day_of_week,
  CASE WHEN dayofweek(s.sale_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  s.cat AS product_category_mapped, s.p AS unit_price, s.transaction_qty,
  coalesce(s.p, 0) * coalesce(s.transaction_qty, 0) AS gross_revenue,
  CASE WHEN s.transaction_qty IS NOT NULL AND s.transaction_qty <> 0
       THEN coalesce(s.p, 0) * coalesce(s.transaction_qty, 0) / s.transaction_qty ELSE 0.0 END AS rev_per_unit,
  d.coffee, d.bakery, d.tea, d.chocolate, d.trend_avg, d.trend_max,
  coalesce(CASE s.cat WHEN 'coffee' THEN coalesce(d.coffee, 0.0) WHEN 'bakery' THEN coalesce(d.bakery, 0.0)
    WHEN 'tea' THEN coalesce(d.tea, 0.0) WHEN 'chocolate' THEN coalesce(d.chocolate, 0.0) END, 0.0) AS trend_for_product,
  s.transaction_id, s.ingested_at, s.source_file, s.source_line, d.trend_id
FROM ({_CLASSIFIED_SQL}) s LEFT JOIN ({DIM_TREND_DAILY_SQL}) d ON s.sale_date = d.trend_date
WHERE s.cat IS NOT NULL
"""

ELT_WIDE_FACT_SQL = f"SELECT {', '.join(WIDE_COLUMNS)} FROM ({ELT_WIDE_LINES_SQL})"


# --- dimensions ----------------------------------------------------------------

def elt_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """One calendar row per sale date present in the wide fact."""
    return elt_wide_fact(spark, root).select("date_key", "sale_date", *CALENDAR[1:]).distinct()


ELT_DIM_DATE_SQL = f"SELECT DISTINCT date_key, sale_date, year, month, day_of_week, is_weekend FROM ({ELT_WIDE_FACT_SQL})"


def date_dimension(valid: DataFrame) -> DataFrame:
    days = valid.select("sale_date").distinct()
    cal = calendar_columns(F.col("sale_date"), week_starts_sunday=True)
    return days.select(cal["date_key"].alias("date_key"), "sale_date", *[cal[k].alias(k) for k in CALENDAR[1:]])


def dim_date_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Load-first star date dimension: every date of a valid sale, mapped or not."""
    return date_dimension(filter_valid_sales(read_sales(spark, root), ELT))


DIM_DATE_FROM_RAW_SQL = f"""
SELECT {q.date_key('sale_date')} AS date_key, sale_date, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
  dayofweek(sale_date)::INT AS day_of_week, CASE WHEN dayofweek(sale_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT sale_date FROM ({_VALID_SQL}))
"""


def category_dimension(classified: DataFrame) -> DataFrame:
    return dense_ids(classified, "product_category_mapped", "product_category_id").select(
        "product_category_id", "product_category_mapped"
    )


def dim_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct mapped categories of valid sales, ids 1.. in alphabetical order."""
    return category_dimension(day_category_pairs(classified_valid_sales(spark, root)))


DIM_PRODUCT_CATEGORY_SQL = f"""
SELECT row_number() OVER (ORDER BY cat) AS product_category_id, cat AS product_category_mapped
FROM (SELECT DISTINCT cat FROM ({_CLASSIFIED_SQL}) WHERE cat IS NOT NULL)
"""


# --- star fact -----------------------------------------------------------------

def star_fact(wide: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per transaction key from its first landed row, with category ids.

    The category dimension holds at most one row per category of the classifier
    terms (a fixed configuration), so it is broadcast without a size check.
    """
    # Only the fact's own columns go into the keep-first aggregate: fields inside its
    # struct cannot be pruned later, and every one of them is sorted on the map side.
    needed = ["transaction_id", *LANDING_ORDER, "product_category_mapped",
              *[c for c in STAR_FACT_COLUMNS if c not in ("product_category_id",)]]
    keyed = wide.filter(F.col("transaction_id").isNotNull()).select(*needed)
    first = first_per_key(keyed, ["transaction_id"])
    cats = F.broadcast(categories)
    joined = first.join(cats, "product_category_mapped", "inner")
    return joined.select(*STAR_FACT_COLUMNS)


def elt_star_fact(spark: SparkSession, root: str) -> DataFrame:
    """Load-first star fact: one row per transaction key with date, category and
    trend ids; repeated keys keep their first landed row."""
    sales = read_sales(spark, root)
    wide = wide_rows(spark, root, sales)
    cats = category_dimension(day_category_pairs(classified_valid_sales(spark, root, sales)))
    return star_fact(wide, cats)


ELT_STAR_FACT_SQL = f"""
SELECT w.transaction_key, w.date_key, c.product_category_id, w.trend_id, w.unit_price, w.transaction_qty,
  w.gross_revenue, w.rev_per_unit, w.trend_for_product
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, source_line) AS rn
      FROM ({ELT_WIDE_LINES_SQL}) WHERE transaction_id IS NOT NULL) w
JOIN ({DIM_PRODUCT_CATEGORY_SQL}) c ON w.product_category_mapped = c.product_category_mapped
WHERE w.rn = 1
"""


# The landed line behind each row of the star fact, with what the fact takes from it.
ELT_STAR_LINES_SQL = f"""
SELECT DISTINCT ON (transaction_id) transaction_id, source_file, source_line, sale_date, gross_revenue
FROM ({ELT_WIDE_LINES_SQL}) WHERE transaction_id IS NOT NULL
ORDER BY transaction_id, ingested_at, source_file, source_line
"""


def day_category_pairs(classified: DataFrame) -> DataFrame:
    """Distinct (sale date, category) pairs of valid sales, category null when
    unmapped: one small aggregate from which both dimensions are read, so the valid
    sales are parsed and classified once for the two of them."""
    return classified.groupBy("sale_date", "product_category_mapped").agg(F.count(F.lit(1)).alias("n"))


def star_tables(spark: SparkSession, root: str, stored: bool = False) -> dict[str, DataFrame]:
    """Dimensions and fact of the load-first star (and the wide rows under ``_wide``).

    With ``stored`` the valid sales and the trend dimension are written once to the
    checkpoint folder and everything else is derived from the stored rows, for jobs
    that run many queries over the same star: the landed lines are then parsed once.
    """
    sales = read_sales(spark, root)
    trend = trend_dimension(spark, root)
    if stored:
        trend = materialize(trend, "dim_trend_daily")
        valid = materialize(wide_rows(spark, root, sales, trend, unmapped=True), "valid-sales")
        pairs = materialize(day_category_pairs(valid), "day_category_pairs")
        wide = valid.filter(F.col("product_category_mapped").isNotNull())
    else:
        pairs = day_category_pairs(classified_valid_sales(spark, root, sales))
        wide = wide_rows(spark, root, sales, trend)
    cats = category_dimension(pairs)
    return {
        "dim_date": date_dimension(pairs),
        "dim_product_category": cats,
        "dim_trend_daily": trend,
        "fact_sales": star_fact(wide, cats),
        "_wide": wide,
    }


def constraint_report(
    tables: dict[str, DataFrame], candidate_fact: DataFrame, trend_keys: dict[str, list[str]] | None = None
) -> DataFrame:
    """Violations of the star's key, uniqueness, not-null and foreign-key constraints.

    The fact is read twice, a few columns each time: for its distinct transaction keys, and
    for the number of rows per combination of foreign keys; only these numbers meet the
    dimensions. ``trend_keys`` names the trend dimension and its unique columns.
    """
    (trend, keys), = (trend_keys or {"dim_trend_daily": ["trend_id", "trend_date"]}).items()
    # Rows without a key and rows beyond the first of each key.
    extra = candidate_fact.agg((F.count(F.lit(1)) - F.count_distinct("transaction_key")).alias("fact_sales.transaction_key"))
    missing = missing_references(candidate_fact, tables["dim_date"], tables["dim_product_category"], tables[trend])
    out = violation_rows(extra).unionByName(violation_rows(missing))
    for name, unique in (
        ("dim_date", ["date_key"]),
        ("dim_product_category", ["product_category_id", "product_category_mapped"]),
        (trend, keys),
    ):
        out = out.unionByName(violation_rows(key_violations(tables[name], name, unique)))
    return out.withColumn("ok", F.col("n_violations") == 0)


def missing_references(fact: DataFrame, dates: DataFrame, categories: DataFrame, trend: DataFrame) -> DataFrame:
    """Per foreign key of the fact, the rows whose value is in no dimension row. A null counts
    as missing, except for the trend: a day may have no signal."""
    found = fact.groupBy("date_key", "product_category_id", "trend_id").agg(F.count(F.lit(1)).alias("n"))
    keys = {"date_key": dates, "product_category_id": categories, "trend_id": trend}
    for key, dim in keys.items():
        found = found.join(dim.select(key).distinct().withColumn(f"{key} found", F.lit(True)), key, "left")

    def rows(key: str) -> Column:
        lost = F.col(f"{key} found").isNull()
        if key == "trend_id":
            lost = lost & F.col(key).isNotNull()
        return F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).alias(f"fact_sales.{key}")

    return found.agg(*[rows(key) for key in keys])


def star_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Key, uniqueness, not-null and foreign-key violations of the load-first star, with null
    and repeated transaction keys still in the fact. The landed lines are parsed once, and only
    the keys of the valid sales are stored for the checks."""
    trend = materialize(trend_dimension(spark, root), "dim_trend_daily")
    keys = ["transaction_key", "sale_date", "date_key", "product_category_mapped", "trend_id"]
    valid = materialize(wide_rows(spark, root, trend_dim=trend, unmapped=True).select(*keys), "sale-keys")
    pairs = materialize(day_category_pairs(valid), "day_category_pairs")
    tables = {"dim_date": date_dimension(pairs), "dim_product_category": category_dimension(pairs), "dim_trend_daily": trend}
    mapped = valid.filter(F.col("product_category_mapped").isNotNull())
    # At most one category per classifier category.
    fact = mapped.join(F.broadcast(tables["dim_product_category"]), "product_category_mapped", "left")
    return constraint_report(tables, fact)


def join_integrity_counts(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose date, category or trend key finds no dimension row; with an
    empty fact all three are null."""
    per = fact.groupBy("date_key", "product_category_id", "trend_id").agg(F.count(F.lit(1)).alias("_n"))
    d = dims["dim_date"].select(F.col("date_key").alias("_d")).distinct()
    c = dims["dim_product_category"].select(F.col("product_category_id").alias("_c")).distinct()
    t = dims["dim_trend_daily"].select(F.col("trend_id").alias("_t")).distinct()
    j = (
        per.join(d, per["date_key"] == d["_d"], "left")
        .join(c, per["product_category_id"] == c["_c"], "left")
        .join(t, per["trend_id"] == t["_t"], "left")
    )
    return j.agg(
        F.sum(F.when(F.col("_d").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("missing_date_fk"),
        F.sum(F.when(F.col("_c").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("missing_category_fk"),
        F.sum(F.when(F.col("_t").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("missing_trend_fk"),
    )


def join_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the load-first star whose foreign keys find no dimension row."""
    tables = star_tables(spark, root)
    return join_integrity_counts(tables["fact_sales"], tables)


JOIN_INTEGRITY_SQL = f"""
SELECT sum(CASE WHEN d.date_key IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_date_fk,
  sum(CASE WHEN c.product_category_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_category_fk,
  sum(CASE WHEN t.trend_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_trend_fk
FROM ({ELT_STAR_FACT_SQL}) f
LEFT JOIN ({DIM_DATE_FROM_RAW_SQL}) d ON f.date_key = d.date_key
LEFT JOIN ({DIM_PRODUCT_CATEGORY_SQL}) c ON f.product_category_id = c.product_category_id
LEFT JOIN ({DIM_TREND_DAILY_SQL}) t ON f.trend_id = t.trend_id
"""


# --- marts ---------------------------------------------------------------------

def keyed_wide_fact(spark: SparkSession, root: str) -> DataFrame:
    """The wide fact with repeated transaction keys flagged, for counts of distinct ones."""
    keys = read_sales(spark, root).select(key_text(F.col("transaction_id")).alias("transaction_key"))
    return flag_repeated(elt_wide_fact(spark, root), "transaction_key", keys)


def daily_sales_mart(wide: DataFrame) -> DataFrame:
    return wide.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        rounded(total(F.col("gross_revenue"))).alias("daily_revenue"),
        rounded_mean(F.col("trend_for_product")).alias("avg_trend_for_product"),
    )


def daily_category_mart(wide: DataFrame) -> DataFrame:
    return wide.groupBy("sale_date", F.col("product_category_mapped").alias("product_category")).agg(
        F.min("year").alias("year"),
        F.min("month").alias("month"),
        F.min("day_of_week").alias("day_of_week"),
        F.min("is_weekend").alias("is_weekend"),
        distinct_keys(wide, "transaction_key").alias("n_transactions"),
        rounded(total(F.col("transaction_qty"))).alias("total_qty"),
        rounded(total(F.col("gross_revenue"))).alias("daily_revenue"),
        rounded_mean(F.col("gross_revenue")).alias("avg_revenue_per_tx"),
        rounded_mean(F.col("trend_for_product")).alias("avg_trend_for_product"),
        rounded_mean(F.col("trend_avg")).alias("trend_avg_overall"),
        rounded_mean(F.col("trend_max")).alias("trend_max_overall"),
    )


def elt_daily_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date: rows, revenue and mean category interest of the wide fact;
    written to the load-first warehouse, replacing earlier contents."""
    wh = Warehouse(spark, warehouse_root(spark, "elt"))
    wh.replace({"elt_daily_sales_trend": daily_sales_mart(elt_wide_fact(spark, root))})
    return wh.table("elt_daily_sales_trend")


ELT_DAILY_SALES_MART_SQL = f"""
SELECT sale_date, count(*) AS n_transactions, {q.round2(f"sum({q.dec('gross_revenue')})")} AS daily_revenue,
  {q.avg_round('trend_for_product')} AS avg_trend_for_product
FROM ({ELT_WIDE_FACT_SQL}) GROUP BY sale_date
"""


def elt_daily_category_mart(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date and category: calendar, distinct transactions, quantity, revenue
    and interest averages; written to the load-first warehouse."""
    wh = Warehouse(spark, warehouse_root(spark, "elt"))
    wh.replace({"elt_daily_category_sales_trend": daily_category_mart(keyed_wide_fact(spark, root))})
    return wh.table("elt_daily_category_sales_trend")


ELT_DAILY_CATEGORY_MART_SQL = f"""
SELECT sale_date, product_category_mapped AS product_category, min(year) AS year, min(month) AS month,
  min(day_of_week) AS day_of_week, min(is_weekend) AS is_weekend, count(DISTINCT transaction_key) AS n_transactions,
  {q.round2(f"sum({q.dec('transaction_qty')})")} AS total_qty, {q.round2(f"sum({q.dec('gross_revenue')})")} AS daily_revenue,
  {q.avg_round('gross_revenue')} AS avg_revenue_per_tx,
  {q.avg_round('trend_for_product')} AS avg_trend_for_product,
  {q.avg_round('trend_avg')} AS trend_avg_overall, {q.avg_round('trend_max')} AS trend_max_overall
FROM ({ELT_WIDE_FACT_SQL}) GROUP BY sale_date, product_category_mapped
"""


def daily_category_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily category mart without its two overall interest columns, in date and
    category order."""
    mart = daily_category_mart(keyed_wide_fact(spark, root))
    return mart.drop("trend_avg_overall", "trend_max_overall").orderBy("sale_date", "product_category")


DAILY_CATEGORY_REPORT_SQL = f"""
SELECT sale_date, product_category, year, month, day_of_week, is_weekend, n_transactions, total_qty,
  daily_revenue, avg_revenue_per_tx, avg_trend_for_product FROM ({ELT_DAILY_CATEGORY_MART_SQL})
"""


def latest_transactions_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent wide-fact sales in a fully stated order, ranked."""
    cols = ["sale_date", "transaction_key", "product_category_mapped", "transaction_qty", "gross_revenue"]
    top = (
        elt_wide_fact(spark, root)
        .select(*cols)
        .orderBy(
            F.col("sale_date").desc_nulls_last(),
            F.col("transaction_key").asc_nulls_last(),
            F.col("product_category_mapped").asc_nulls_last(),
            F.col("transaction_qty").asc_nulls_last(),
            F.col("gross_revenue").asc_nulls_last(),
        )
        .limit(n)
    )
    from pyspark.sql import Window

    w = Window.orderBy(
        F.col("sale_date").desc_nulls_last(), F.col("transaction_key").asc_nulls_last(),
        F.col("product_category_mapped").asc_nulls_last(), F.col("transaction_qty").asc_nulls_last(),
        F.col("gross_revenue").asc_nulls_last(),
    )
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


LATEST_TRANSACTIONS_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY sale_date DESC NULLS LAST, transaction_key ASC NULLS LAST,
  product_category_mapped ASC NULLS LAST, transaction_qty ASC NULLS LAST, gross_revenue ASC NULLS LAST)::INT AS rank,
  sale_date, transaction_key, product_category_mapped, transaction_qty, gross_revenue
FROM ({ELT_WIDE_FACT_SQL})
ORDER BY rank LIMIT 20
"""


# Sketch size of approximate distinct counts: 2^16 buckets, relative standard error
# about 0.4%; small sets are held exactly as lists of hashes.
HLL_LG_K = 16


def approx_daily_unique_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct transactions per sale date from mergeable HLL sketches."""
    wide = elt_wide_fact(spark, root)
    return wide.groupBy("sale_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("transaction_key", HLL_LG_K)).cast("bigint").alias("approx_unique_tx")
    )


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of gross revenue per category."""
    wide = elt_wide_fact(spark, root)
    return wide.groupBy("product_category_mapped").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("gross_revenue", [0.5, 0.99], 10_000).alias("_q"),
    ).select("product_category_mapped", "n_rows", F.col("_q")[0].alias("approx_median"),
             F.col("_q")[1].alias("approx_p99"))


# --- warehouse jobs ------------------------------------------------------------

def elt_wide_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw tables, then build the daily signal table, wide fact, date and
    category dimensions and both daily marts; all tables are replaced together or not
    at all. Returns the wide fact as written."""
    wh = Warehouse(spark, warehouse_root(spark, "elt"))
    try:
        with audited(spark, wh.root, "elt_transform") as info:
            wh.stage("raw_sales", read_sales(spark, root))
            wh.stage("raw_trends", read_pulls(spark, root))
            trend = trend_dimension(spark, root)
            wh.stage("elt_dim_trend_daily", trend.drop("trend_id"))
            # The wide fact is partitioned by month, so date-bounded reads prune folders.
            wide_path = wh.stage("elt_fact_sales", wide_rows(spark, root, trend_dim=trend).select(*WIDE_COLUMNS),
                                 partition_by=["year", "month"])
            wide = spark.read.parquet(wide_path).select(*WIDE_COLUMNS)
            wh.stage("elt_dim_date", wide.select("date_key", "sale_date", *CALENDAR[1:]).distinct())
            wh.stage("elt_dim_product_category", wide.select("product_category_mapped").distinct())
            wh.stage("elt_daily_sales_trend", daily_sales_mart(wide))
            wh.stage("elt_daily_category_sales_trend", daily_category_mart(flag_repeated(wide, "transaction_key")))
            wh.commit()
            info.update(output_file=wide_path, cols=len(WIDE_COLUMNS))
    except Exception:
        wh.abort()
        raise
    return wh.table("elt_fact_sales").select(*WIDE_COLUMNS)


class ConstraintViolation(RuntimeError):
    pass


def require_constraints(report: DataFrame) -> None:
    """Raise ConstraintViolation with the names of all violated constraints."""
    bad = [r.constraint_name for r in report.collect() if not r.ok]
    if bad:
        raise ConstraintViolation("constraint violated: " + ", ".join(bad))


def elt_star_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Write the load-first star (dimensions before the fact) after checking every key,
    uniqueness and foreign-key constraint on the staged tables; on a violation nothing
    becomes visible and the failed run names the constraint. Returns the fact."""
    wh = Warehouse(spark, warehouse_root(spark, "elt_star"))
    try:
        with audited(spark, wh.root, "load") as info:
            # The wide rows and the day/category pairs are stored once, so the raw sales are
            # parsed twice (pairs, wide rows) rather than once per table written.
            tables = star_tables(spark, root, stored=True)
            staged = {}
            for name in ("dim_date", "dim_product_category", "dim_trend_daily", "fact_sales"):
                staged[name] = spark.read.parquet(wh.stage(name, tables[name]))
            require_constraints(constraint_report(staged, staged["fact_sales"]))
            info.update(rows=count_rows(staged["fact_sales"]), cols=len(STAR_FACT_COLUMNS))
            wh.commit()
    except Exception:
        wh.abort()
        raise
    return wh.table("fact_sales")


STAR_CONSTRAINT_CHECK_SQL = f"""
WITH d AS ({DIM_DATE_FROM_RAW_SQL}), c AS ({DIM_PRODUCT_CATEGORY_SQL}), t AS ({DIM_TREND_DAILY_SQL}),
f AS (SELECT w.transaction_key, w.date_key, c.product_category_id, w.trend_id
      FROM ({ELT_WIDE_LINES_SQL}) w LEFT JOIN c ON w.product_category_mapped = c.product_category_mapped),
v AS (
  SELECT 'dim_date.date_key' AS constraint_name,
    count(*) FILTER (WHERE date_key IS NULL) + count(date_key) - count(DISTINCT date_key) AS n_violations FROM d
  UNION ALL SELECT 'dim_product_category.product_category_id', count(*) FILTER (WHERE product_category_id IS NULL)
    + count(product_category_id) - count(DISTINCT product_category_id) FROM c
  UNION ALL SELECT 'dim_product_category.product_category_mapped', count(*) FILTER (WHERE product_category_mapped IS NULL)
    + count(product_category_mapped) - count(DISTINCT product_category_mapped) FROM c
  UNION ALL SELECT 'dim_trend_daily.trend_id', count(*) FILTER (WHERE trend_id IS NULL)
    + count(trend_id) - count(DISTINCT trend_id) FROM t
  UNION ALL SELECT 'dim_trend_daily.trend_date', count(*) FILTER (WHERE trend_date IS NULL)
    + count(trend_date) - count(DISTINCT trend_date) FROM t
  UNION ALL SELECT 'fact_sales.transaction_key', count(*) FILTER (WHERE transaction_key IS NULL)
    + count(transaction_key) - count(DISTINCT transaction_key) FROM f
  UNION ALL SELECT 'fact_sales.date_key', count(*) FILTER (WHERE f.date_key IS NULL OR f.date_key NOT IN (SELECT date_key FROM d)) FROM f
  UNION ALL SELECT 'fact_sales.product_category_id', count(*) FILTER (WHERE f.product_category_id IS NULL
    OR f.product_category_id NOT IN (SELECT product_category_id FROM c)) FROM f
  UNION ALL SELECT 'fact_sales.trend_id', count(*) FILTER (WHERE f.trend_id IS NOT NULL
    AND f.trend_id NOT IN (SELECT trend_id FROM t)) FROM f)
SELECT constraint_name, n_violations::BIGINT AS n_violations, n_violations = 0 AS ok FROM v
"""
