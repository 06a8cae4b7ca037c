"""Streaming jobs: raw landing with line dedup, daily gross sales with first-row
semantics, and the load-first daily category mart kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from brewvault.functions.dates import mixed_date
from brewvault.functions.measures import gross_revenue_elt
from brewvault.functions.numbers import EXACT, exact, price_lenient, round_half_up
from brewvault.operators.dedup import drop_copies, first_per_key
from brewvault.plans import sql as _q
from brewvault.plans.common import trend_dimension
from brewvault.plans.elt import ELT_DAILY_CATEGORY_MART_SQL
from brewvault.plans.elt import wide_rows
from brewvault.presets import LANDING_ORDER, SALES_COLUMNS
from brewvault.session import materialize, temporary_tables
from brewvault.sources.tables import SALES, table_path
from brewvault.sources.warehouse import Warehouse, warehouse_root
from brewvault.streaming.batches import BatchLog, stream_base

_COUNT = DecimalType(20, 0)


# Files of one batch unless a caller says otherwise, so that a first run over a large
# table goes in steps.
FILES_PER_BATCH = 1_000


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed sales lines as a file stream with the table's schema.

    A file counts however old it is when it arrives; by default Spark would skip files more
    than a week older than the newest one seen.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(source)
    # A single file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Run ``handler(batch_df, batch_id)`` over the stream; with ``available_now`` the
    call returns once every file present at the start has been processed."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# --- raw landing -------------------------------------------------------------

class LineLanding:
    """Append each batch's new lines; a line delivered twice lands once."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.log = BatchLog(spark, base)
        self.schema = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = drop_copies(batch.select(*SALES_COLUMNS), ["source_file", "source_line"])
        self.schema = rows.schema
        files = [r.source_file for r in batch.select("source_file").distinct().collect()]
        landed = self.log.read("lines", rows.schema, before=batch_id).select(*SALES_COLUMNS)
        if files:
            landed = landed.filter(F.col("source_file").isin(files))
        new = rows.join(landed.select("source_file", "source_line"), ["source_file", "source_line"], "left_anti")
        # Stored by source file, so the next batches read only the files they share.
        # Rebalancing groups each file's lines into few output files; adaptive execution
        # splits a file that holds an outsized share of the batch.
        out = new.select(*SALES_COLUMNS).hint("rebalance", "source_file")
        self.log.write("lines", batch_id, out, partition_by=["source_file"])

    def table(self, schema) -> DataFrame:
        return self.log.read("lines", schema).select(*SALES_COLUMNS)


def land_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land sales lines from ``source`` continuously (until caught up) and return the
    landed table: one row per distinct (source_file, source_line)."""
    base = stream_base(spark, "land_raw_sales", source)
    sink = LineLanding(spark, base)
    run_stream(sales_stream(spark, source, max_files_per_trigger), sink, f"{base}/_checkpoint")
    return sink.table(spark.read.parquet(source).select(*SALES_COLUMNS).schema)


def stream_land_raw_sales(spark: SparkSession, root: str) -> DataFrame:
    """Streaming raw landing of the sales table with duplicate lines dropped."""
    return land_stream(spark, table_path(root, SALES))


# --- daily gross sales -------------------------------------------------------

_FIRST_SCHEMA = (
    "transaction_id bigint, ingested_at timestamp, source_file string, source_line bigint, "
    "sale_date date, revenue decimal(38,10)"
)
_DELTA_SCHEMA = "sale_date date, n bigint, s decimal(38,10)"


class DailyGross:
    """Per batch: the batch's first row per id, compared with the first row counted so
    far for that id (the earlier one wins, so out-of-order lines retract and replace),
    and the resulting count and revenue changes per sale date."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.log = BatchLog(spark, base)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("transaction_id").isNotNull()).select(
            "transaction_id", *LANDING_ORDER,
            mixed_date(F.col("transaction_date")).alias("sale_date"),
            exact(gross_revenue_elt(price_lenient(F.col("unit_price")), F.col("transaction_qty"))).alias("revenue"),
        )
        firsts = first_per_key(rows, ["transaction_id"], LANDING_ORDER)
        seen = self.log.read("firsts", _FIRST_SCHEMA, before=batch_id)
        prev = seen.join(firsts.select("transaction_id"), "transaction_id", "left_semi").groupBy("transaction_id").agg(
            F.min(F.struct(*LANDING_ORDER, "sale_date", "revenue")).alias("p")
        )
        cand = firsts.join(prev, "transaction_id", "left")
        order = F.struct(*LANDING_ORDER)
        prev_order = F.struct(*[F.col("p")[c] for c in LANDING_ORDER])
        # Two outputs read the winners: keep them for the length of the batch.
        winners = cand.filter(F.col("p").isNull() | (order < prev_order)).persist()
        self.log.write("firsts", batch_id, winners.drop("p"))
        plus = winners.select("sale_date", F.lit(1).alias("n"), F.col("revenue").alias("s"))
        minus = winners.filter(F.col("p").isNotNull()).select(
            F.col("p.sale_date").alias("sale_date"), F.lit(-1).alias("n"), (-F.col("p.revenue")).alias("s")
        )
        delta = plus.unionByName(minus).filter(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
            F.sum("n").cast("bigint").alias("n"), F.sum("s").cast(EXACT).alias("s")
        )
        self.log.write("deltas", batch_id, delta)
        winners.unpersist()

    def table(self) -> DataFrame:
        d = self.log.read("deltas", _DELTA_SCHEMA)
        agg = d.groupBy("sale_date").agg(F.sum("n").cast("bigint").alias("n_transactions"), F.sum("s").alias("s"))
        return agg.filter(F.col("n_transactions") > 0).select(
            "sale_date", "n_transactions", round_half_up(F.col("s")).alias("gross_revenue")
        )


def daily_gross_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    base = stream_base(spark, "daily_gross_sales", source)
    sink = DailyGross(spark, base)
    run_stream(sales_stream(spark, source, max_files_per_trigger), sink, f"{base}/_checkpoint")
    return sink.table()


def stream_daily_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    """Gross revenue and transactions per sale date maintained from the sales stream."""
    return daily_gross_stream(spark, table_path(root, SALES))


# --- daily category mart -----------------------------------------------------

_PARTIAL_SCHEMA = (
    "sale_date date, product_category string, year int, month int, day_of_week int, is_weekend int, "
    "new_keys bigint, n_rows bigint, qty_s decimal(38,10), qty_n bigint, rev_s decimal(38,10), "
    "tfp_s decimal(38,10), tfp_n bigint, tavg_s decimal(38,10), tavg_n bigint, tmax_s decimal(38,10), tmax_n bigint"
)
_KEY_SCHEMA = "sale_date date, product_category string, transaction_key string"


class CategoryMart:
    """Per batch: partial sums and counts per (sale date, category), plus the keys not
    seen before for that day and category (anti-join pruned to the batch's dates)."""

    def __init__(self, spark: SparkSession, root: str, base: str, trend: DataFrame):
        self.spark = spark
        self.root = root
        self.log = BatchLog(spark, base)
        self.trend = trend

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self._add(batch, batch_id)
        Warehouse(self.spark, warehouse_root(self.spark, "stream")).replace(
            {"elt_daily_category_sales_trend": self.table()}
        )

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        # Keys and partial sums both read the batch's wide rows, each its own columns of them.
        wide = materialize(wide_rows(self.spark, self.root, sales=batch, trend_dim=self.trend).select(
            "transaction_key", "sale_date", F.col("product_category_mapped").alias("product_category"), "year", "month",
            "day_of_week", "is_weekend", "transaction_qty", "gross_revenue", "trend_for_product", "trend_avg", "trend_max",
        ), "batch-rows")
        keys = wide.filter(F.col("transaction_key").isNotNull()).select(
            "sale_date", "product_category", "transaction_key"
        ).distinct()
        days = [r.sale_date for r in keys.select("sale_date").distinct().collect()]
        seen = self.log.read("keys", _KEY_SCHEMA, before=batch_id).select("sale_date", "product_category",
                                                                         "transaction_key")
        if days:
            seen = seen.filter(F.col("sale_date").isin(days))
        new_keys = keys.join(seen, ["sale_date", "product_category", "transaction_key"], "left_anti")
        # Stored by sale date, so a batch reads only the keys of the days it touches.
        self.log.write("keys", batch_id, new_keys.hint("rebalance", "sale_date"), partition_by=["sale_date"])
        n_new = new_keys.groupBy("sale_date", "product_category").agg(F.count(F.lit(1)).alias("new_keys"))

        def s(c):
            return F.sum(exact(F.col(c))).cast(EXACT)

        part = wide.groupBy("sale_date", "product_category").agg(
            F.min("year").alias("year"), F.min("month").alias("month"),
            F.min("day_of_week").alias("day_of_week"), F.min("is_weekend").alias("is_weekend"),
            F.count(F.lit(1)).alias("n_rows"),
            s("transaction_qty").alias("qty_s"), F.count("transaction_qty").alias("qty_n"),
            s("gross_revenue").alias("rev_s"),
            s("trend_for_product").alias("tfp_s"), F.count("trend_for_product").alias("tfp_n"),
            s("trend_avg").alias("tavg_s"), F.count("trend_avg").alias("tavg_n"),
            s("trend_max").alias("tmax_s"), F.count("trend_max").alias("tmax_n"),
        )
        part = part.join(n_new, ["sale_date", "product_category"], "left").fillna(0, subset=["new_keys"])
        self.log.write("partials", batch_id, part.select(*[f.split()[0] for f in _PARTIAL_SCHEMA.split(", ")]))

    def table(self) -> DataFrame:
        p = self.log.read("partials", _PARTIAL_SCHEMA)
        g = p.groupBy("sale_date", "product_category").agg(
            F.min("year").alias("year"), F.min("month").alias("month"),
            F.min("day_of_week").alias("day_of_week"), F.min("is_weekend").alias("is_weekend"),
            F.sum("new_keys").alias("k"), F.sum("n_rows").alias("n"),
            F.sum("qty_s").alias("qs"), F.sum("qty_n").alias("qn"), F.sum("rev_s").alias("rs"),
            F.sum("tfp_s").alias("ts"), F.sum("tfp_n").alias("tn"), F.sum("tavg_s").alias("as_"),
            F.sum("tavg_n").alias("an"), F.sum("tmax_s").alias("ms"), F.sum("tmax_n").alias("mn"),
        )

        def mean(total, n):
            return F.when(F.col(n) > 0, round_half_up(F.col(total) / F.col(n).cast(_COUNT)))

        return g.select(
            "sale_date", "product_category", "year", "month", "day_of_week", "is_weekend",
            F.col("k").cast("bigint").alias("n_transactions"),
            F.when(F.col("qn") > 0, round_half_up(F.col("qs"))).alias("total_qty"),
            round_half_up(F.col("rs")).alias("daily_revenue"),
            mean("rs", "n").alias("avg_revenue_per_tx"),
            mean("ts", "tn").alias("avg_trend_for_product"),
            mean("as_", "an").alias("trend_avg_overall"),
            mean("ms", "mn").alias("trend_max_overall"),
        )


def category_mart_stream(spark: SparkSession, root: str, source: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    base = stream_base(spark, "daily_category_mart", source)
    sink = CategoryMart(spark, root, base, trend_dimension(spark, root))
    run_stream(sales_stream(spark, source, max_files_per_trigger), sink, f"{base}/_checkpoint")
    return sink.table()


def stream_daily_category_mart(spark: SparkSession, root: str) -> DataFrame:
    """The load-first daily category mart kept current from the sales stream."""
    return category_mart_stream(spark, root, table_path(root, SALES))


STREAM_LAND_RAW_SALES_SQL = "SELECT DISTINCT ON (source_file, source_line) * FROM coffee_transactions"

STREAM_DAILY_GROSS_SALES_SQL = f"""
SELECT sale_date, count(*) AS n_transactions, {_q.sum_round('g')} AS gross_revenue
FROM (SELECT {_q.mixed_date('transaction_date')} AS sale_date,
        coalesce({_q.price_elt('unit_price')}, 0) * coalesce(transaction_qty, 0) AS g
      FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, source_line) AS rn
            FROM coffee_transactions WHERE transaction_id IS NOT NULL) WHERE rn = 1)
WHERE sale_date IS NOT NULL GROUP BY sale_date
"""

STREAM_DAILY_CATEGORY_MART_SQL = ELT_DAILY_CATEGORY_MART_SQL
