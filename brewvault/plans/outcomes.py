"""What became of each landed line: loaded into the load-first star, or set aside and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.classify import keyword_category
from brewvault.functions.dates import mixed_date
from brewvault.functions.measures import gross_revenue_elt
from brewvault.functions.numbers import price_lenient
from brewvault.operators.columns import with_columns_once
from brewvault.operators.dedup import drop_copies, split_repeated
from brewvault.operators.filters import allowed
from brewvault.plans import sql as q
from brewvault.plans.common import keyword_terms
from brewvault.plans.elt import ELT_STAR_LINES_SQL
from brewvault.presets import ELT, LANDING_ORDER
from brewvault.session import materialize
from brewvault.sources.tables import read_sales
from brewvault.sources.warehouse import Warehouse, warehouse_root


def trace_lines(lines: DataFrame) -> DataFrame:
    """Complete the ``outcome`` of landed lines, where it is null for every line that could be
    loaded, and name the line that was loaded for its sale.

    Lines without an id have no sale to look up. They stay out of the join, where a null id
    would bring them all to one task. The only line of a sale needs no join either.
    """
    only, several = split_repeated(lines, ["transaction_id"])
    first = several.where("outcome is null").groupBy("transaction_id").agg(F.min(F.struct(*LANDING_ORDER)).alias("first"))
    named = several.where("transaction_id is not null").join(first, "transaction_id", "left")
    itself = F.when(F.col("transaction_id").isNotNull() & F.col("outcome").isNull(), F.struct(*LANDING_ORDER))
    unnamed = only.unionByName(several.where("transaction_id is null")).withColumn("first", itself)
    own = F.struct("source_file", "source_line") == F.struct("first.source_file", "first.source_line")
    return named.unionByName(unnamed).select(
        *lines.drop("outcome").columns,
        F.coalesce("outcome", F.when(own, "loaded").otherwise("repeated_id")).alias("outcome"),
        F.col("first.source_file").alias("loaded_file"), F.col("first.source_line").alias("loaded_line"),
    )


def landed_line_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed line with its outcome, its revenue and the line loaded for its sale.

    The lines that were not loaded become warehouse table ``quarantined_lines`` with all
    their columns, so that they can be repaired and landed again. A line delivered twice
    counts once.
    """
    sales = read_sales(spark, root)
    judged = with_columns_once(drop_copies(sales, ["source_file", "source_line"]), {
        "sale_date": mixed_date(F.col("transaction_date")),
        "category": keyword_category(F.col("product_type"), keyword_terms(spark, root)),
    })
    reason = (
        F.when(F.col("sale_date").isNull(), "bad_date").when(~allowed(ELT), "excluded")
        .when(F.col("category").isNull(), "unmapped").when(F.col("transaction_id").isNull(), "no_id")
    )
    revenue = gross_revenue_elt(price_lenient(F.col("unit_price")), F.col("transaction_qty"))
    judged = judged.select(*sales.columns, reason.alias("outcome"), revenue.alias("gross_revenue"))
    traced = trace_lines(materialize(judged, "judged-lines"))
    wh = Warehouse(spark, warehouse_root(spark, "line_outcomes"))
    wh.replace({"quarantined_lines": traced.where("outcome <> 'loaded'").select(*sales.columns, "outcome")})
    return traced.select("source_file", "source_line", "transaction_id", "outcome", "gross_revenue", "loaded_file", "loaded_line")


LANDED_LINE_OUTCOMES_SQL = f"""
SELECT l.source_file, l.source_line, l.transaction_id,
  CASE WHEN {q.mixed_date('l.transaction_date')} IS NULL THEN 'bad_date'
    WHEN lower(coalesce(l.product_category, '')) IN ('branded', 'flavours', 'flavors', 'housewares')
      OR lower(coalesce(l.product_type, '')) IN ('housewares', 'clothing') THEN 'excluded'
    WHEN c.cat IS NULL THEN 'unmapped' WHEN l.transaction_id IS NULL THEN 'no_id'
    WHEN s.source_file = l.source_file AND s.source_line = l.source_line THEN 'loaded' ELSE 'repeated_id' END AS outcome,
  coalesce({q.price_elt('l.unit_price')}, 0) * coalesce(l.transaction_qty, 0) AS gross_revenue,
  s.source_file AS loaded_file, s.source_line AS loaded_line
FROM (SELECT DISTINCT ON (source_file, source_line) * FROM coffee_transactions) l
LEFT JOIN (SELECT product_type AS pt, {q.keyword_case('product_type')} AS cat
           FROM (SELECT DISTINCT product_type FROM coffee_transactions)) c ON l.product_type IS NOT DISTINCT FROM c.pt
LEFT JOIN ({ELT_STAR_LINES_SQL}) s ON l.transaction_id = s.transaction_id
"""
