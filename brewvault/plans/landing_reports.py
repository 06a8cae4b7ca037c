"""Reports on how sales lines land: delays and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.dates import utc_date
from brewvault.operators.dedup import drop_copies, first_rows
from brewvault.plans import sql as q
from brewvault.plans.common import dated_sales
from brewvault.presets import LANDING_ORDER
from brewvault.sources.tables import read_sales

# Fields of a sale that a correction may change, in landing order.
SALE_FIELDS = (
    "transaction_date", "transaction_time", "transaction_qty", "store_id", "store_location", "product_id",
    "unit_price", "product_category", "product_type", "product_detail",
)


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per source file and landing delay in days, and how many of them repeat the id
    of an earlier line. A line delivered twice counts once. Landing days are UTC days, whatever
    the session's time zone."""
    landed = utc_date(F.col("ingested_at"))
    lines = drop_copies(dated_sales(spark, root).select(
        "transaction_id", *LANDING_ORDER, F.datediff(landed, "sale_date").alias("delay_days")
    ), ["source_file", "source_line"])
    named = F.col("transaction_id").isNotNull()
    # A line with an id is a correction unless it is the first of that id, so the first
    # lines are taken off again; no line has to meet the others of its id.
    first = first_rows(lines.where(named), ["transaction_id"])
    both = lines.select("source_file", "delay_days", F.lit(1).alias("n"), named.cast("int").alias("c")).unionByName(
        first.select("source_file", "delay_days", F.lit(0).alias("n"), F.lit(-1).alias("c"))
    )
    return both.groupBy("source_file", "delay_days").agg(F.sum("n").alias("n_lines"), F.sum("c").alias("n_corrections"))


LATE_LINE_REPORT_SQL = f"""
WITH l AS (SELECT DISTINCT ON (source_file, source_line) *, {q.mixed_date('transaction_date')} AS d FROM coffee_transactions),
n AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, source_line) AS rn FROM l)
SELECT source_file, date_diff('day', d, ingested_at::DATE)::INT AS delay_days, count(*) AS n_lines,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND rn > 1) AS n_corrections
FROM n GROUP BY 1, 2
"""


def correction_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction id with several rows: the rows after the first, and the fields in
    which any of them differs from it. Values are compared as landed, nulls as equal."""
    n = F.count(F.lit(1))
    # Some row differs from the first exactly if the values are not all the same.
    differs = [(F.count(c) != 0) & ((F.count(c) != n) | (F.min(c) != F.max(c))) for c in SALE_FIELDS]
    changed = F.concat_ws(",", *[F.when(d, F.lit(c)) for d, c in zip(differs, SALE_FIELDS)])
    rows = read_sales(spark, root).where("transaction_id is not null")
    return rows.groupBy("transaction_id").agg((n - 1).alias("n_later_rows"), changed.alias("changed_fields")).where("n_later_rows > 0")


CORRECTION_CHANGES_SQL = "SELECT r.transaction_id, count(*) AS n_later_rows, concat_ws(',', {}) AS changed_fields FROM r JOIN f USING (transaction_id) WHERE r.rn > 1 GROUP BY 1".format(
    ", ".join(f"CASE WHEN bool_or(r.{c} IS DISTINCT FROM f.{c}) THEN '{c}' END" for c in SALE_FIELDS)
)
CORRECTION_CHANGES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, source_line) AS rn
  FROM coffee_transactions WHERE transaction_id IS NOT NULL), f AS (SELECT * FROM r WHERE rn = 1)
{CORRECTION_CHANGES_SQL}
"""
