"""Jobs over the log of pipeline stage runs.

A run record shipped twice appears as identical rows with the same ``run_id``; counts
use distinct run ids, and the jobs that need one row per run drop the copies first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.text import strip_space
from brewvault.plans import sql as q
from brewvault.sources.tables import read_runs


def norm_status(c):
    """Status trimmed and lower-cased; null stays null."""
    return F.lower(strip_space(c))


def unique_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["run_id"])


def failed_run_messages(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs per stage and first line of their error message."""
    runs = read_runs(spark, root).filter(norm_status(F.col("status")) == "failed")
    line = strip_space(F.regexp_extract(F.col("message"), r"^([^\r\n]*)", 1))
    error_line = F.when(F.col("message").isNull(), F.lit(None).cast("string")).otherwise(line)
    return runs.groupBy("stage", error_line.alias("error_line")).agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )


FAILED_RUN_MESSAGES_SQL = f"""
SELECT stage, CASE WHEN message IS NULL THEN NULL ELSE {q.strip("regexp_extract(message, '^([^\\r\\n]*)', 1)")} END AS error_line,
  count(DISTINCT run_id) AS n_runs, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM stage_runs WHERE lower({q.strip('status')}) = 'failed'
GROUP BY ALL
"""


def dq_rule_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pass rate of each logged quality rule across runs."""
    runs = unique_runs(read_runs(spark, root).select("run_id", "dq_rules"))
    checks = runs.select("run_id", F.explode("dq_rules").alias("r"))
    return checks.groupBy(F.col("r.rule").alias("rule"), F.col("r.target").alias("target")).agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if(F.col("r.ok") == F.lit(True)).alias("n_ok"),
    ).withColumn("pass_rate", F.col("n_ok") / F.col("n_checks"))


DQ_RULE_PASS_RATES_SQL = """
SELECT r.rule AS rule, r.target AS target, count(DISTINCT run_id) AS n_runs, count(*) AS n_checks,
  count(*) FILTER (WHERE r.ok) AS n_ok, (count(*) FILTER (WHERE r.ok)) / count(*) AS pass_rate
FROM (SELECT run_id, unnest(dq_rules) AS r FROM (SELECT DISTINCT ON (run_id) * FROM stage_runs))
GROUP BY ALL
"""


def latest_loaded_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each warehouse table from the latest successful load of it."""
    runs = read_runs(spark, root).filter(
        (norm_status(F.col("status")) == "success") & F.col("tables_loaded").isNotNull()
    )
    loads = runs.select("run_id", "logged_at", F.explode("tables_loaded").alias("t"))
    latest = loads.groupBy(F.col("t.table_name").alias("table_name")).agg(
        F.max(F.struct("logged_at", "run_id", F.col("t.n_rows").alias("n_rows"))).alias("m")
    )
    return latest.select("table_name", "m.run_id", "m.logged_at", "m.n_rows")


LATEST_LOADED_TABLE_ROWS_SQL = f"""
SELECT table_name, arg_max(run_id, (logged_at, run_id)) AS run_id, max(logged_at) AS logged_at,
  arg_max(n_rows, (logged_at, run_id)) AS n_rows
FROM (SELECT run_id, logged_at, t.table_name AS table_name, t.n_rows AS n_rows
      FROM (SELECT run_id, logged_at, unnest(tables_loaded) AS t FROM stage_runs
            WHERE lower({q.strip('status')}) = 'success' AND tables_loaded IS NOT NULL))
GROUP BY table_name
"""


def stage_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stage and normalised status: runs, duration median and max, rows, span."""
    runs = unique_runs(read_runs(spark, root).select("run_id", "stage", "status", "exec_seconds", "rows", "logged_at"))
    return runs.groupBy("stage", norm_status(F.col("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.percentile(F.col("exec_seconds"), 0.5).alias("median_seconds"),
        F.max("exec_seconds").alias("max_seconds"),
        F.sum("rows").cast("bigint").alias("total_rows"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )


STAGE_RUN_SUMMARY_SQL = f"""
SELECT stage, lower({q.strip('status')}) AS status, count(*) AS n_runs, quantile_cont(exec_seconds, 0.5) AS median_seconds,
  max(exec_seconds) AS max_seconds, sum(rows)::BIGINT AS total_rows, min(logged_at) AS first_logged_at,
  max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT ON (run_id) * FROM stage_runs) GROUP BY ALL
"""
