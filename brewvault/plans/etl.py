"""Transform-first route: raw sales and signal to the enriched, validated sales table,
then a star with a value-keyed trend dimension, a daily category mart and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewvault.functions.classify import regex_category
from brewvault.functions.dates import calendar_columns, single_format_date
from brewvault.functions.measures import gross_revenue_etl, rev_per_unit_etl
from brewvault.functions.numbers import round_half_even, rounded, rounded_mean, total
from brewvault.operators.clip import clip_and_scale
from brewvault.operators.dedup import SURROGATE_KEY_COLUMNS, content_key, first_rows, flag_repeated
from brewvault.operators.encode import one_hot, one_hot_values
from brewvault.operators.enrich import join_daily, trend_for_product_etl
from brewvault.operators.filters import exclude_categories
from brewvault.operators.impute import IMPUTE_NUMERIC, IMPUTE_TEXT, fit_medians, impute_missing
from brewvault.operators.signals import daily_signal_mean, trend_avg_skip, trend_max_skip
from brewvault.operators.reports import report_order
from brewvault.operators.star import dense_ids
from brewvault.functions.numbers import price_strict
from brewvault.operators.typing import clean_text_columns, key_text
from brewvault.plans.common import regex_terms
from brewvault.plans.elt import constraint_report, require_constraints
from brewvault.plans.prepare import first_date_is_slash
from brewvault.plans.quality import run_suite
from brewvault.plans.reports import report_suite
from brewvault.presets import ETL, KEYWORDS, LANDING_ORDER
from brewvault.session import broadcast_if_small, materialize
from brewvault.sources.tables import read_pulls, read_sales
from brewvault.sources.warehouse import Warehouse, audited, count_rows, warehouse_root

TREND_VECTOR = (*KEYWORDS, "trend_avg", "trend_max")
OTHER = "other"
# The enriched columns that the star and the mart are made of.
STAR_COLUMNS = (
    "transaction_key", *LANDING_ORDER, "sale_date", "date_key", "year", "month", "day_of_week", "is_weekend",
    "product_category_mapped", "transaction_qty", "gross_revenue", "rev_per_unit", "trend_for_product", *TREND_VECTOR,
)
FACT_COLUMNS = (
    "transaction_key", "date_key", "product_category_id", "trend_id",
    "gross_revenue", "rev_per_unit", "trend_for_product",
)


def enrich(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame, dict]:
    """The transform-first job. Returns the enriched rows, the quality report of both
    suite passes and the run's counts (duplicates and unmapped rows removed).

    ``columns`` names the enriched columns that are wanted, if not all. Every step still runs,
    but landed fields that neither a step nor the result reads are not stored."""
    sales = read_sales(spark, root)
    if "transaction_id" not in sales.columns:
        # Without a till id, a content key of the sale's own fields identifies it.
        present = [c for c in SURROGATE_KEY_COLUMNS if c in sales.columns]
        if not present:
            raise ValueError("sales have neither an id nor a field to tell them apart: " + ", ".join(sales.columns))
        sales = sales.withColumn("transaction_id", content_key(present))
    slash = first_date_is_slash(sales)
    terms = regex_terms(spark, root)

    # Key, dedup (first landed row per id), and what is read from that row's text: category,
    # price and date. They are stored, so that no later step parses text again.
    first = first_rows(clean_text_columns(sales), ["transaction_id"], LANDING_ORDER, count_col="_n")
    first = first.withColumn("product_category_mapped", regex_category(F.col("product_type"), terms))
    typed = typed_first_rows(first).withColumn("sale_date", single_format_date(F.col("transaction_date"), slash))
    if columns is not None:
        typed = typed.drop(*[c for c in IMPUTE_TEXT if c not in columns and c != "product_category"])
    typed = materialize(typed, "etl_first_rows")
    typed = typed.select(*typed.columns[:-1], key_text(F.col("transaction_id")).alias("transaction_key"), "sale_date")

    # The run's counts and the unmapped rows that survive the exclusion.
    excluded = F.lower(F.coalesce(F.col("product_category"), F.lit(""))).isin(*ETL.excluded_categories)
    fit = typed.agg(
        F.sum(F.col("_n") - 1).alias("_dup"),
        F.count_if(~excluded & F.col("product_category_mapped").isNull()).alias("_unmapped"),
    ).first()
    medians = fit_medians(typed, IMPUTE_NUMERIC)

    # Impute, exclude categories, clip and scale.
    texts = [c for c in IMPUTE_TEXT if c in typed.columns]
    imputed = impute_missing(typed.drop("_n"), text=texts, medians=medians)
    kept = exclude_categories(imputed, ETL)
    scaled = clip_and_scale(kept)
    # The encoding's values are fitted here; the columns are added to the final rows, as
    # no later step reads them.
    categories = one_hot_values(scaled, "product_category")

    # Calendar and measures.
    cal = calendar_columns(F.col("sale_date"), week_starts_sunday=False)
    revenue = gross_revenue_etl(F.col("unit_price"), F.col("transaction_qty"))
    feats = scaled.withColumns({**cal, "gross_revenue": revenue}).withColumn(
        "rev_per_unit", rev_per_unit_etl(F.col("gross_revenue"), F.col("transaction_qty"))
    )
    mapped = feats.filter(F.col("product_category_mapped").isNotNull())

    # Quality suite twice. Its rows are the stored ones with a little arithmetic, so they are
    # not stored again.
    checked, report = run_suite(mapped.withColumnRenamed("sale_date", "parsed_date"), passes=2, stored=True)
    checked = checked.withColumnRenamed("parsed_date", "sale_date")

    # Signal, which no quality rule reads, and the final cleanup.
    daily = daily_signal_mean(read_pulls(spark, root)).drop("n_readings")
    daily = daily.withColumns({"trend_avg": trend_avg_skip(), "trend_max": trend_max_skip()})
    joined = join_daily(checked.filter(F.col("date_key") != 0), daily)
    joined = joined.select(*scaled.columns, *TREND_VECTOR, *[c for c in feats.columns if c not in scaled.columns])
    final = joined.withColumn(
        "trend_for_product", trend_for_product_etl(F.col("product_category_mapped"), F.col("trend_avg"))
    ).fillna(0.0, subset=["gross_revenue", "rev_per_unit", "trend_for_product"])
    final = one_hot(final, "product_category", values=categories)
    if columns is not None:
        final = final.select(*columns)
    return final, report, {"dup_removed": int(fit._dup or 0), "dropped_unmapped": int(fit._unmapped)}


def typed_first_rows(first: DataFrame) -> DataFrame:
    """Typed first rows with the strict price as ``unit_price`` and the category kept."""
    return first.withColumns(
        {"unit_price": price_strict(F.col("unit_price")), "transaction_qty": F.col("transaction_qty").cast("double")}
    )


def etl_enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    """Transform-first job: cleaned, deduplicated, imputed, clipped, scaled, encoded,
    enriched and validated sales, written with the quality report of both passes."""
    wh = Warehouse(spark, warehouse_root(spark, "etl"))
    with audited(spark, wh.root, "transform") as info:
        rows, report, counts = enrich(spark, root)
        try:
            # Partitioned by month, so date-bounded reads prune folders.
            path = wh.stage("enriched_sales", rows, partition_by=["year", "month"])
            wh.stage("dq_report", report)
            # Counted before the commit: a run that fails here has replaced nothing.
            out = spark.read.parquet(path)
            info.update(output_file=path, rows=count_rows(out), cols=len(out.columns), details=counts)
            wh.commit()
        except Exception:
            wh.abort()
            raise
    return wh.table("enriched_sales").select(*rows.columns)


# --- star --------------------------------------------------------------------

def etl_dim_date(rows: DataFrame) -> DataFrame:
    return rows.select("date_key", "sale_date", "year", "month", "day_of_week", "is_weekend").distinct()


def etl_dim_category(rows: DataFrame) -> DataFrame:
    labels = rows.select(F.coalesce(F.col("product_category_mapped"), F.lit(OTHER)).alias("product_category_mapped"))
    return dense_ids(labels, "product_category_mapped", "product_category_id")


def dim_trend_by_value_table(rows: DataFrame) -> DataFrame:
    """Distinct six-value trend vectors, ids in order of first appearance (landing
    order). Nulls compare equal, so a day without signal forms its own vector. One
    vector per signal day at most, so the id window sees few rows."""
    firsts = rows.groupBy(*TREND_VECTOR).agg(F.min(F.struct(*LANDING_ORDER)).alias("_first"))
    return firsts.select(
        F.row_number().over(Window.orderBy("_first")).cast("bigint").alias("trend_id"), *TREND_VECTOR
    )


def etl_fact(rows: DataFrame, dim_category: DataFrame, dim_trend: DataFrame) -> DataFrame:
    """Seven-column fact: category id by label (a miss takes 'other', else the lowest
    id) and trend id by null-safe value match (a miss takes id 1)."""
    cats = F.broadcast(dim_category)
    fallback = dim_category.agg(
        F.coalesce(F.min(F.when(F.col("product_category_mapped") == OTHER, F.col("product_category_id"))),
                   F.min("product_category_id")).alias("_fallback")
    )
    trend = broadcast_if_small(dim_trend.select(*[F.col(c).alias(f"_t_{c}") for c in TREND_VECTOR], "trend_id"))
    cond = None
    for c in TREND_VECTOR:
        e = rows[c].eqNullSafe(trend[f"_t_{c}"])
        cond = e if cond is None else cond & e
    with_trend = rows.join(trend, cond, "left")
    with_cat = with_trend.join(cats, "product_category_mapped", "left")
    fb = fallback.first()._fallback
    return with_cat.select(
        "transaction_key",
        "date_key",
        F.coalesce(F.col("product_category_id"), F.lit(fb).cast("bigint")).alias("product_category_id"),
        F.coalesce(F.col("trend_id"), F.lit(1).cast("bigint")).alias("trend_id"),
        "gross_revenue",
        "rev_per_unit",
        "trend_for_product",
    )


def etl_mart(rows: DataFrame) -> DataFrame:
    """Transform-first daily category mart: counts, quantity, revenue and interest
    summaries per day and category, rounded half to even."""
    r = round_half_even
    return rows.groupBy("sale_date", F.col("product_category_mapped").alias("product_category")).agg(
        F.min("year").alias("year"),
        F.min("month").alias("month"),
        F.min("day_of_week").alias("day_of_week"),
        F.min("is_weekend").alias("is_weekend"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("transaction_qty").alias("total_qty"),
        rounded(total(F.col("gross_revenue")), rule=r).alias("daily_revenue"),
        rounded_mean(F.col("gross_revenue"), rule=r).alias("avg_revenue_per_tx"),
        rounded_mean(F.col("trend_for_product"), rule=r).alias("avg_trend_for_product"),
        rounded_mean(F.col("trend_avg"), rule=r).alias("trend_avg_overall"),
        r(F.max("trend_max").cast("decimal(38,10)")).alias("trend_max_overall"),
    )


def _enriched_rows(spark: SparkSession, root: str) -> DataFrame:
    """The enriched rows with the columns of the star, stored."""
    rows, _, _ = enrich(spark, root, STAR_COLUMNS)
    return materialize(rows, "etl_enriched")


def etl_daily_category_mart(spark: SparkSession, root: str) -> DataFrame:
    """Daily category mart of the transform-first route."""
    return etl_mart(_enriched_rows(spark, root))


def dim_trend_by_value(spark: SparkSession, root: str) -> DataFrame:
    """Value-keyed trend dimension with the number of fact rows its lookup finds."""
    rows = _enriched_rows(spark, root)
    dim = materialize(dim_trend_by_value_table(rows), "etl_dim_trend")
    fact = etl_fact(rows, materialize(etl_dim_category(rows), "etl_dim_category"), dim)
    counts = fact.groupBy("trend_id").agg(F.count(F.lit(1)).alias("n_fact_rows"))
    return dim.join(counts, "trend_id", "left").fillna(0, subset=["n_fact_rows"]).orderBy("trend_id")


def etl_star(rows: DataFrame) -> dict[str, DataFrame]:
    """The star's tables. The dimensions are stored: the fact and every report read them, and
    each time they would be found from all rows again."""
    dd = materialize(etl_dim_date(rows), "etl_dim_date")
    dc = materialize(etl_dim_category(rows), "etl_dim_category")
    dt = materialize(dim_trend_by_value_table(rows), "etl_dim_trend")
    return {"dim_date": dd, "dim_product_category": dc, "dim_trend": dt,
            "fact_sales": etl_fact(rows, dc, dt), "mart_daily_category_sales": etl_mart(rows)}


def etl_star_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Transform-first load: date, category and value-keyed trend dimensions, the
    seven-column fact and the daily category mart, replaced together after the same key
    and reference checks as the load-first star. Returns the fact."""
    rows = _enriched_rows(spark, root)
    wh = Warehouse(spark, warehouse_root(spark, "etl_star"))
    with audited(spark, wh.root, "load") as info:
        try:
            staged = {name: spark.read.parquet(wh.stage(name, table)) for name, table in etl_star(rows).items()}
            require_constraints(constraint_report(staged, staged["fact_sales"], {"dim_trend": ["trend_id"]}))
            info.update(rows=count_rows(staged["fact_sales"]), cols=len(FACT_COLUMNS), details={"tables": list(staged)})
            wh.commit()
        except Exception:
            wh.abort()
            raise
    return wh.table("fact_sales")


def etl_star_reports(spark: SparkSession, root: str) -> DataFrame:
    """The ten report queries over the transform-first star, one output row per
    report row: the report's name, the row's position and the row as JSON."""
    rows = _enriched_rows(spark, root)
    star = etl_star(rows)
    fact = materialize(star["fact_sales"], "etl_fact")
    daily = fact.join(F.broadcast(star["dim_date"].select("date_key", "sale_date")), "date_key", "inner")
    daily = flag_repeated(daily, "transaction_key", among=fact)
    suite = report_suite(fact, star["dim_date"], star["dim_product_category"], star["dim_trend"], daily)
    out = None
    for name, df in suite.items():
        part = df.select(
            F.lit(name).alias("query_name"),
            F.row_number().over(Window.orderBy(*report_order(name))).cast("int").alias("row_number"),
            F.to_json(F.struct(*df.columns)).alias("row_json"),
        )
        out = part if out is None else out.unionByName(part)
    return out
