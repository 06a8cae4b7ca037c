"""How each day's revenue changed as late lines and corrections landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewvault.functions.dates import utc_date
from brewvault.functions.measures import gross_revenue_elt
from brewvault.functions.numbers import as_double, price_lenient, total
from brewvault.plans import sql as q
from brewvault.plans.elt import classified_valid_sales
from brewvault.plans.versions import SALE_VERSIONS_SQL, versions
from brewvault.sources.tables import read_sales


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue of each sale date as known at the end of each UTC day on which they
    could change, and the change since the row before.

    Each version of a sale adds its revenue on the day it begins and takes it back on the day
    it is replaced. These steps are summed per day first, so the running totals only see
    calendar days. Versions that the load-first route drops add nothing, but still replace
    the version before them.
    """
    counting = classified_valid_sales(spark, root, versions(read_sales(spark, root))).where("product_category_mapped is not null")
    revenue = gross_revenue_elt(price_lenient(F.col("unit_price")), F.col("transaction_qty"))
    begin = F.struct(utc_date(F.col("valid_from")).alias("known_on"), F.lit(1).alias("n"), revenue.alias("revenue"))
    end = F.struct(utc_date(F.col("valid_to")).alias("known_on"), F.lit(-1).alias("n"), (-revenue).alias("revenue"))
    steps = counting.select("sale_date", F.inline(F.array(begin, end))).where("known_on is not null")
    daily = steps.groupBy("sale_date", "known_on").agg(F.sum("n").alias("n"), total(F.col("revenue")).alias("change"))
    so_far = Window.partitionBy("sale_date").orderBy("known_on")
    known = F.struct(*[F.sum(f"change.{part}").over(so_far).alias(part) for part in ("exact", "oversize")])
    return daily.select(
        "sale_date", "known_on", F.sum("n").over(so_far).alias("n_sales"), known.alias("known"), "change"
    ).select("sale_date", "known_on", "n_sales", as_double(F.col("known")).alias("revenue"), as_double(F.col("change")).alias("revenue_change"))


REVENUE_RESTATEMENTS_SQL = f"""
WITH v AS (SELECT *, {q.mixed_date('transaction_date')} AS sale_date, {q.dec(f"coalesce({q.price_elt('unit_price')}, 0) * coalesce(transaction_qty, 0)")} AS r
  FROM ({SALE_VERSIONS_SQL})),
c AS (SELECT v.sale_date, v.r, v.valid_from::DATE AS since, v.valid_to::DATE AS until FROM v
  JOIN (SELECT product_type AS pt, {q.keyword_case('product_type')} AS cat FROM (SELECT DISTINCT product_type FROM coffee_transactions)) t
    ON v.product_type IS NOT DISTINCT FROM t.pt
  WHERE t.cat IS NOT NULL AND v.sale_date IS NOT NULL
    AND lower(coalesce(v.product_category, '')) NOT IN ('branded', 'flavours', 'flavors', 'housewares')
    AND lower(coalesce(v.product_type, '')) NOT IN ('housewares', 'clothing')),
k AS (SELECT sale_date, since AS known_on FROM c UNION SELECT sale_date, until FROM c WHERE until IS NOT NULL),
s AS (SELECT k.sale_date, k.known_on, count(c.since) AS n_sales, coalesce(sum(c.r), 0) AS revenue
  FROM k LEFT JOIN c ON c.sale_date = k.sale_date AND c.since <= k.known_on AND (c.until IS NULL OR c.until > k.known_on)
  GROUP BY k.sale_date, k.known_on)
SELECT sale_date, known_on, n_sales, CAST(revenue AS DOUBLE) AS revenue,
  CAST(revenue - lag(revenue, 1, 0) OVER (PARTITION BY sale_date ORDER BY known_on) AS DOUBLE) AS revenue_change
FROM s
"""
