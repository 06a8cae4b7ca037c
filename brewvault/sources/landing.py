"""Landing jobs: copy raw inputs into the warehouse unchanged, with an audit record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.dates import mixed_date
from brewvault.plans import sql as _q
from brewvault.presets import KEYWORDS, SALES_COLUMNS
from brewvault.sources.tables import read_pulls, read_sales
from brewvault.sources.warehouse import Warehouse, audited, count_rows, warehouse_root


def land_table(spark: SparkSession, wh: Warehouse, name: str, df: DataFrame, stage: str,
               details: dict | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` as it is and record the run; a failed run
    records its error and leaves the previous table in place."""
    with audited(spark, wh.root, stage, details=details or {}) as info:
        try:
            path = wh.stage(name, df)
            landed = spark.read.parquet(path)
            # Counted before the commit: a run that fails here has replaced nothing.
            info.update(output_file=path, rows=count_rows(landed), cols=len(landed.columns))
            wh.commit()
        except Exception:
            wh.abort()
            raise
    return wh.table(name)


LAND_RAW_SALES_SQL = "SELECT * FROM coffee_transactions"


def land_raw_sales(spark: SparkSession, root: str) -> DataFrame:
    """Land every point-of-sale line unchanged as the raw sales table."""
    wh = Warehouse(spark, warehouse_root(spark, "raw"))
    sales = read_sales(spark, root).select(*SALES_COLUMNS)
    return land_table(spark, wh, "raw_sales", sales, "raw_load")


def interest_window(sales: DataFrame, pulls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Signal rows whose day lies in the sales timeframe, and the timeframe itself.

    The timeframe is one aggregate row; the signal is filtered against it with a
    broadcast range condition, so the signal table is scanned once and never shuffled.
    The job fails at run time when no sale date parses.
    """
    bounds = sales.agg(F.min(mixed_date(F.col("transaction_date"))).alias("s"),
                       F.max(mixed_date(F.col("transaction_date"))).alias("e"))
    fail = F.raise_error(F.lit("no sale date parses: cannot derive the sales timeframe"))
    bounds = bounds.select(F.when(F.col("s").isNull(), fail.cast("date")).otherwise(F.col("s")).alias("s"), "e")
    b = F.broadcast(bounds)
    rows = pulls.join(b, (pulls["date"] >= b["s"]) & (pulls["date"] <= b["e"]), "left_semi")
    return rows.select("date", *KEYWORDS), bounds


def land_interest_window(spark: SparkSession, root: str) -> DataFrame:
    """Land the signal rows within the sales timeframe (date and the four keywords)."""
    rows, bounds = interest_window(read_sales(spark, root), read_pulls(spark, root))
    b = bounds.first()
    timeframe = f"{b.s.isoformat()} {b.e.isoformat()}"
    wh = Warehouse(spark, warehouse_root(spark, "raw"))
    return land_table(spark, wh, "raw_trends", rows, "extract",
                      details={"keywords": list(KEYWORDS), "timeframe": timeframe})


LAND_INTEREST_WINDOW_SQL = """
SELECT date, coffee, bakery, tea, chocolate FROM interest_pulls
WHERE date BETWEEN (SELECT min(d) FROM (SELECT {d} AS d FROM coffee_transactions))
              AND (SELECT max(d) FROM (SELECT {d} AS d FROM coffee_transactions))
""".format(d=_q.mixed_date("transaction_date"))
