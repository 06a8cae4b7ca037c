"""Versions of each sale over time, so that revenue can be restated as known on any day."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewvault.operators.dedup import drop_copies, split_repeated
from brewvault.plans.landing_reports import SALE_FIELDS
from brewvault.presets import LANDING_ORDER
from brewvault.sources.tables import read_sales
from brewvault.sources.warehouse import Warehouse, warehouse_root

LINE = ("source_file", "source_line", "ingested_at", "transaction_id", *SALE_FIELDS)


def versions(lines: DataFrame) -> DataFrame:
    """One row per version of a sale, with the time from and to which it was valid.

    A version starts with a sale's first line and with each line that differs from the one
    before it, nulls being equal. Lines without an id are sales of their own and take no
    part in the windows, however many there are, nor do the only lines of their sale. A line
    delivered twice counts once.
    """
    only, several = split_repeated(drop_copies(lines.select(*LINE), ["source_file", "source_line"]), ["transaction_id"])
    sale = Window.partitionBy("transaction_id").orderBy(*LANDING_ORDER)
    fields = F.struct(*SALE_FIELDS)
    named = (
        several.where("transaction_id is not null")
        .withColumn("changed", ~fields.eqNullSafe(F.lag(fields).over(sale)))
        .where("changed")
        .withColumn("version", F.row_number().over(sale))
        .withColumn("valid_to", F.lead("ingested_at").over(sale))
        .withColumn("is_current", F.lead("version").over(sale).isNull())
    )
    single = only.unionByName(several.where("transaction_id is null")).select(
        "*", F.lit(1).alias("version"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current")
    )
    return named.drop("changed").unionByName(single).select(
        "source_file", "source_line", "transaction_id", "version", *SALE_FIELDS,
        F.col("ingested_at").cast("timestamp").alias("valid_from"), F.col("valid_to").cast("timestamp").alias("valid_to"), "is_current",
    )


def add_lines(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Add landed lines to the stored versions and return them all.

    Lines that come again change nothing. A line that lands out of order takes its place
    among the stored versions by its landing time; lines that started no version are not
    stored, so ``lines`` must then hold all lines of that sale, as the landed table does.
    """
    lines = lines.select(*LINE)
    if "sale_versions" in wh.manifest():
        stored = wh.table("sale_versions").withColumnRenamed("valid_from", "ingested_at").select(*LINE)
        lines = lines.withColumn("ingested_at", F.col("ingested_at").cast("timestamp")).unionByName(stored)
    wh.replace({"sale_versions": versions(lines)})
    return wh.table("sale_versions")


def sale_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each sale. Each source folder has its own stored versions."""
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return add_lines(Warehouse(spark, warehouse_root(spark, f"sale_versions/{source}")), read_sales(spark, root))


SALE_VERSIONS_SQL = """
WITH l AS (SELECT DISTINCT ON (source_file, source_line) *, row({fields}) AS f FROM coffee_transactions),
b AS (SELECT *, lag(f) OVER w AS before, row_number() OVER w AS n FROM l
  WINDOW w AS (PARTITION BY transaction_id ORDER BY ingested_at, source_file, source_line)),
v AS (SELECT *, CASE WHEN transaction_id IS NULL THEN source_file || ':' || source_line END AS own
  FROM b WHERE transaction_id IS NULL OR n = 1 OR f IS DISTINCT FROM before)
SELECT source_file, source_line, transaction_id, (row_number() OVER w)::INT AS version, {fields},
  ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY transaction_id, own ORDER BY ingested_at, source_file, source_line)
""".format(fields=", ".join(SALE_FIELDS))
