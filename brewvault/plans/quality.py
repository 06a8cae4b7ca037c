"""Quality-rule jobs of the transform-first route: the rows the rules run on, each
rule alone with its repair, and the two-pass suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.operators.quantiles import exact_percentiles
from brewvault.functions.dates import date_key, single_format_date
from brewvault.functions.measures import gross_revenue_etl
from brewvault.functions.numbers import as_double, price_strict, total
from brewvault.operators import quality as dq
from brewvault.operators.typing import key_text
from brewvault.plans import sql as q
from brewvault.plans.prepare import _FIRST_SLASH_SQL, first_date_is_slash
from brewvault.session import materialize
from brewvault.sources.tables import read_sales
from brewvault.sources.warehouse import Warehouse, warehouse_root


def candidate_rows(sales: DataFrame) -> DataFrame:
    """Key, parsed date, date key and gross revenue of every landed sale."""
    slash = first_date_is_slash(sales)
    parsed = single_format_date(F.col("transaction_date"), slash)
    return sales.select(
        "source_file",
        "source_line",
        "ingested_at",
        key_text(F.col("transaction_id")).alias("transaction_key"),
        parsed.alias("parsed_date"),
        F.coalesce(date_key(parsed), F.lit(0).cast("bigint")).alias("date_key"),
        gross_revenue_etl(price_strict(F.col("unit_price")), F.col("transaction_qty")).alias("gross_revenue"),
    )


def dq_candidate_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows the transform-first quality rules run on."""
    return candidate_rows(read_sales(spark, root))


DQ_CANDIDATE_ROWS_SQL = f"""
SELECT source_file, source_line, ingested_at, CAST(transaction_id AS VARCHAR) AS transaction_key, parsed_date,
  coalesce({q.date_key('parsed_date')}, 0) AS date_key, {q.price_etl('unit_price')} * transaction_qty AS gross_revenue
FROM (SELECT *, CASE WHEN {_FIRST_SLASH_SQL} THEN {q.single_date('transaction_date', True)}
       ELSE {q.single_date('transaction_date', False)} END AS parsed_date FROM coffee_transactions)
"""

_REPORT = "rule string, target string, ok boolean, n_failing bigint"


def _keep_rows(spark: SparkSession, table: str, result: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Write a rule's repaired rows as warehouse table ``table``, replacing its earlier
    contents, and return the rule's report."""
    report, repaired = result
    Warehouse(spark, warehouse_root(spark, "quality")).replace({table: repaired})
    return report


def repaired_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows that a quality job has repaired, by the job's name."""
    return Warehouse(spark, warehouse_root(spark, "quality")).table(table)


def uniqueness(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report and repaired rows of the uniqueness rule."""
    first = materialize(dq.dedup_first(rows), "first-rows")
    report = first.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_failing"),
        F.count(F.lit(1)).alias("n_rows_after"),
    ).select(
        F.lit(dq.UNIQUENESS[0]).alias("rule"), F.lit(dq.UNIQUENESS[1]).alias("target"),
        (F.col("n_failing") == 0).alias("ok"), "n_failing", "n_rows_after",
    )
    return report, first.drop("_n")


def dq_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness rule: rows beyond the first per key; repair keeps the first. The
    repaired rows become a warehouse table of this name, as those of every quality job."""
    return _keep_rows(spark, "dq_uniqueness", uniqueness(dq_candidate_rows(spark, root)))


DQ_UNIQUENESS_SQL = f"""
SELECT 'uniqueness_check' AS rule, 'transaction_id' AS target, n - g = 0 AS ok, n - g AS n_failing, g AS n_rows_after
FROM (SELECT count(*) AS n, count(DISTINCT transaction_key) + max(CASE WHEN transaction_key IS NULL THEN 1 ELSE 0 END) AS g
      FROM ({DQ_CANDIDATE_ROWS_SQL}))
"""


def not_null(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    stats = rows.agg(
        F.count_if(dq.not_null_fail()).alias("n_failing"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("transaction_key").isNotNull()).alias("k"),
    )
    report = stats.select(
        F.lit(dq.NOT_NULL[0]).alias("rule"), F.lit(dq.NOT_NULL[1]).alias("target"),
        (F.col("n_failing") == 0).alias("ok"), "n_failing",
        F.when(F.col("n_failing") == 0, F.col("n")).otherwise(F.col("k")).alias("n_rows_after"),
    )
    return report, dq.repair_not_null(rows)


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Not-null rule on key, date key and revenue; repair drops keyless rows and
    zero-fills the other two."""
    return _keep_rows(spark, "dq_not_null", not_null(dq_candidate_rows(spark, root)))


DQ_NOT_NULL_SQL = f"""
SELECT 'null_check' AS rule, 'transaction_id,date_key,gross_revenue' AS target, f = 0 AS ok, f AS n_failing,
  CASE WHEN f = 0 THEN n ELSE k END AS n_rows_after
FROM (SELECT count(*) FILTER (WHERE transaction_key IS NULL OR date_key IS NULL OR gross_revenue IS NULL) AS f,
  count(*) AS n, count(transaction_key) AS k FROM ({DQ_CANDIDATE_ROWS_SQL}))
"""


def range_rule(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    fixed = dq.repair_range(rows)
    report = rows.agg(
        F.count_if(F.col("gross_revenue") < 0).alias("n_failing"),
        as_double(total(F.when(F.col("gross_revenue") < 0, F.lit(0.0)).otherwise(F.col("gross_revenue"))))
        .alias("total_revenue_after"),
    )
    report = report.select(
        F.lit(dq.RANGE[0]).alias("rule"), F.lit(dq.RANGE[1]).alias("target"),
        (F.col("n_failing") == 0).alias("ok"), "n_failing", "total_revenue_after",
    )
    return report, fixed


def dq_range(spark: SparkSession, root: str) -> DataFrame:
    """Range rule: revenue is not negative; repair sets negative revenue to 0."""
    return _keep_rows(spark, "dq_range", range_rule(dq_candidate_rows(spark, root)))


DQ_RANGE_SQL = f"""
SELECT 'range_check' AS rule, 'gross_revenue>=0' AS target, f = 0 AS ok, f AS n_failing, t AS total_revenue_after
FROM (SELECT count(*) FILTER (WHERE gross_revenue < 0) AS f,
  CAST(sum({q.dec('CASE WHEN gross_revenue < 0 THEN 0.0 ELSE gross_revenue END')}) AS DOUBLE) AS t
  FROM ({DQ_CANDIDATE_ROWS_SQL}))
"""


def date_consistency(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    stats = rows.agg(
        F.count_if(F.col("date_key").isNull()).alias("dt"),
        F.count_if(dq.referential_fail()).alias("ri"),
    )
    pairs = F.explode(F.array(
        F.struct(F.lit(dq.DATATYPE[0]).alias("rule"), F.lit(dq.DATATYPE[1]).alias("target"), F.col("dt").alias("n")),
        F.struct(F.lit(dq.REFERENTIAL[0]).alias("rule"), F.lit(dq.REFERENTIAL[1]).alias("target"),
                 F.col("ri").alias("n")),
    ))
    report = stats.select(pairs.alias("p")).select(
        "p.rule", "p.target", (F.col("p.n") == 0).alias("ok"), F.col("p.n").alias("n_failing")
    )
    return report, dq.repair_referential(dq.repair_datatype(rows))


def dq_date_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Datatype and referential rules of the date key; repair zeroes keys of dateless rows."""
    return _keep_rows(spark, "dq_date_consistency", date_consistency(dq_candidate_rows(spark, root)))


DQ_DATE_CONSISTENCY_SQL = f"""
WITH c AS ({DQ_CANDIDATE_ROWS_SQL})
SELECT 'datatype_consistency' AS rule, 'date_key:int64' AS target, count(*) FILTER (WHERE date_key IS NULL) = 0 AS ok,
  count(*) FILTER (WHERE date_key IS NULL) AS n_failing FROM c
UNION ALL
SELECT 'referential_integrity', 'date_key <-> transaction_date',
  count(*) FILTER (WHERE (coalesce(date_key, 0) <> 0) <> (parsed_date IS NOT NULL)) = 0,
  count(*) FILTER (WHERE (coalesce(date_key, 0) <> 0) <> (parsed_date IS NOT NULL)) FROM c
"""


def distribution(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report and repaired rows of the distribution rule (exact percentiles)."""
    median, p99 = exact_percentiles(rows, {"gross_revenue": [0.5, 0.99]})["gross_revenue"] or (None, None)
    ok = dq.distribution_ok(median, p99)
    fixed = rows if ok or p99 is None else dq.cap_revenue(rows, p99)
    n_capped = F.lit(0).cast("bigint") if ok or p99 is None else F.count_if(F.col("gross_revenue") > F.lit(p99))
    report = rows.agg(n_capped.alias("n_capped")).select(
        F.lit(dq.DISTRIBUTION[0]).alias("rule"), F.lit(dq.DISTRIBUTION[1]).alias("target"),
        F.lit(ok).alias("ok"), F.lit(median).cast("double").alias("median"),
        F.lit(p99).cast("double").alias("p99"), F.col("n_capped").cast("bigint").alias("n_capped"),
    )
    return report, fixed


def dq_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution rule: p99 of revenue at most fifty times the median; repair caps
    revenue at p99."""
    return _keep_rows(spark, "dq_distribution", distribution(dq_candidate_rows(spark, root)))


DQ_DISTRIBUTION_SQL = f"""
WITH c AS ({DQ_CANDIDATE_ROWS_SQL}),
s AS (SELECT quantile_cont(gross_revenue, 0.5) AS m, quantile_cont(gross_revenue, 0.99) AS p FROM c),
o AS (SELECT m, p, CASE WHEN m IS NULL THEN false WHEN m = 0 THEN true ELSE p / m <= 50 END AS ok FROM s)
SELECT 'distribution_check' AS rule, 'gross_revenue p99/median<=50' AS target, ok, m AS median, p AS p99,
  CASE WHEN ok THEN 0 ELSE (SELECT count(*) FROM c WHERE gross_revenue > o.p) END AS n_capped
FROM o
"""


def run_suite(rows: DataFrame, passes: int = 2, rules: str = "full", stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """Run the quality rules in order ``passes`` times; the rows repaired by every pass
    and every pass's report. ``rules`` is ``"full"`` (six rules) or ``"basic"``
    (uniqueness, not-null keeping keyless rows, range). The input is written to
    the checkpoint folder, so every check reads stored rows instead of recomputing them;
    ``stored`` says that they already come from a stored table at little cost."""
    spark = rows.sparkSession
    run = {"full": dq.run_pass, "basic": dq.run_basic_pass}[rules]
    report = []
    current = rows if stored else materialize(rows, "dq_input")
    for n in range(1, passes + 1):
        result = run(current, f"dq_{rules}_pass_{n}")
        report += [(n, *r) for r in result.report]
        current = result.rows
    return current, spark.createDataFrame(report, "pass int, " + _REPORT)


def dq_suite_report(spark: SparkSession, root: str) -> DataFrame:
    """Both passes' reports of the six-rule quality suite."""
    repaired, report = run_suite(dq_candidate_rows(spark, root))
    Warehouse(spark, warehouse_root(spark, "quality")).replace({"dq_suite": repaired, "dq_suite_report": report})
    return report


def validated_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales with every repair of the quality suite applied, beside the revenue they
    landed with. They become warehouse table ``validated_sales``; both passes' reports are
    kept as ``validated_sales_report``."""
    rows = dq_candidate_rows(spark, root)
    repaired, report = run_suite(rows.withColumn("landed_revenue", F.col("gross_revenue")))
    wh = Warehouse(spark, warehouse_root(spark, "quality"))
    wh.replace({"validated_sales": repaired.select(*rows.columns, "landed_revenue"), "validated_sales_report": report})
    return wh.table("validated_sales")


def _suite_pass_sql(rows: str) -> str:
    """One pass of the six rules; each repair leaves rows that pass its rule as they are."""
    return f"""
SELECT * EXCLUDE (m, p) REPLACE (CASE WHEN p > 50 * m AND m <> 0 AND gross_revenue > p THEN p ELSE gross_revenue END AS gross_revenue)
FROM (SELECT *, quantile_cont(gross_revenue, 0.5) OVER () AS m, quantile_cont(gross_revenue, 0.99) OVER () AS p
  FROM (SELECT * REPLACE (greatest(coalesce(gross_revenue, 0), 0) AS gross_revenue,
      CASE WHEN parsed_date IS NULL THEN 0 ELSE date_key END AS date_key)
    FROM (SELECT DISTINCT ON (transaction_key) * FROM ({rows}) WHERE transaction_key IS NOT NULL
      ORDER BY transaction_key, ingested_at, source_file, source_line)))
"""


VALIDATED_SALES_SQL = _suite_pass_sql(_suite_pass_sql(f"SELECT *, gross_revenue AS landed_revenue FROM ({DQ_CANDIDATE_ROWS_SQL})"))
