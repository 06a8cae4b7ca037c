"""One record per product out of its differently typed lines, and prices repaired with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.functions.measures import gross_revenue_elt
from brewvault.functions.numbers import leading_number, price_lenient, price_strict
from brewvault.functions.text import WHITE_SPACE, null_tokens
from brewvault.plans import sql as q
from brewvault.session import broadcast_if_small, materialize
from brewvault.sources.tables import read_sales

# Text of a landed line that describes its product, by the name it has in the product record.
LABELS = {"product_name": "product_detail", "product_type": "product_type", "product_category": "product_category"}


def tidy_text(c: Column) -> Column:
    """Runs of white space as one space, none around the text, and null when nothing is left."""
    text = F.trim(F.regexp_replace(null_tokens(c), f"{WHITE_SPACE}+", " "))
    return F.when(text != "", text)


def products(lines: DataFrame) -> DataFrame:
    """Each product's most frequent name, type, category and price among its landed lines.

    Values that differ only in case are one value, shown in its most frequent spelling. Ties
    go to the first by code point, or the lowest price. Lines are counted per spelling before
    anything else, so a product that sells much is no larger than its number of spellings.
    """
    price = price_strict(F.col("unit_price"))
    no_text, no_price = F.lit(None).cast("string"), F.lit(None).cast("double")

    def value(label: str, text: Column = no_text, price: Column = no_price) -> Column:
        return F.struct(F.lit(label).alias("label"), text.alias("text"), price.alias("price"))

    values = [value("line"), value("list_price", price=F.when(price > 0, price)), *[value(k, tidy_text(F.col(c))) for k, c in LABELS.items()]]
    counted = (
        lines.where("product_id is not null").select("product_id", F.inline(F.array(*values)))
        .where("label = 'line' or text is not null or price is not null")
        .groupBy("product_id", "label", "text", "price").agg(F.count(F.lit(1)).alias("n"))
    )
    spelled = counted.groupBy("product_id", "label", F.lower("text").alias("value"), "price").agg(
        F.sum("n").alias("n"), F.min(F.struct((-F.col("n")).alias("n"), "text"))["text"].alias("text")
    )
    best = F.min(F.struct((-F.col("n")).alias("n"), "value", "price", "text"))
    chosen = spelled.groupBy("product_id", "label").agg(best.alias("best"), F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("n"))

    def of(label: str, c: str) -> Column:
        return F.max(F.when(F.col("label") == label, F.col(c)))

    return chosen.groupBy("product_id").agg(
        *[of(k, "best.text").alias(k) for k in LABELS], of("list_price", "best.price").alias("list_price"),
        F.coalesce(of("product_name", "n_values"), F.lit(0)).cast("bigint").alias("n_names"), of("line", "n").alias("n_lines"),
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_sales(spark, root).dropDuplicates(["source_file", "source_line"])


def product_master(spark: SparkSession, root: str) -> DataFrame:
    """One name, type, category and list price per product, so that reports can go down to
    products. ``n_names`` above 1 shows an id used for several products or much misspelt."""
    return products(_lines(spark, root))


def _label_sql(column: str) -> str:
    tidy = f"nullif(trim(regexp_replace({q.null_tok(column)}, '{q.WS}+', ' ', 'g')), '')"
    return f"""
SELECT DISTINCT ON (product_id) product_id, t, count(*) OVER (PARTITION BY product_id) AS n_values
FROM (SELECT DISTINCT ON (product_id, lower(t)) product_id, t, sum(n) OVER (PARTITION BY product_id, lower(t)) AS total
  FROM (SELECT product_id, {tidy} AS t, count(*) AS n FROM l GROUP BY ALL) WHERE t IS NOT NULL
  ORDER BY product_id, lower(t), n DESC, t)
ORDER BY product_id, total DESC, lower(t)"""


PRODUCT_MASTER_SQL = f"""
WITH l AS (SELECT DISTINCT ON (source_file, source_line) * FROM coffee_transactions WHERE product_id IS NOT NULL),
p AS (SELECT DISTINCT ON (product_id) product_id, price FROM (SELECT product_id, {q.price_etl('unit_price')} AS price, count(*) AS n
  FROM l GROUP BY ALL) WHERE price > 0 ORDER BY product_id, n DESC, price)
SELECT a.product_id, d.t AS product_name, t.t AS product_type, c.t AS product_category, p.price AS list_price,
  coalesce(d.n_values, 0) AS n_names, a.n_lines
FROM (SELECT product_id, count(*) AS n_lines FROM l GROUP BY product_id) a
LEFT JOIN ({_label_sql('product_detail')}) d USING (product_id) LEFT JOIN ({_label_sql('product_type')}) t USING (product_id)
LEFT JOIN ({_label_sql('product_category')}) c USING (product_id) LEFT JOIN p USING (product_id)
"""


def price_reading(c: Column) -> Column:
    """The price meant by a text such as ``$2.10``, ``2,10`` or ``2.1x``; null unless above 0."""
    text = F.regexp_replace(c, rf"^{WHITE_SPACE}*\$?", "")
    text = F.when(text.contains("."), F.replace(text, F.lit(","), F.lit(""))).otherwise(F.replace(text, F.lit(","), F.lit(".")))
    number = leading_number(text)
    return F.when(number > 0, number)


def repaired_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each landed line's unit price as the till meant it, with what was wrong with it.

    A price a hundred times too high was exported in cents; a missing one is taken from the
    product's list price. Revenue is given before and after the repair.
    """
    lines = _lines(spark, root)
    listed = broadcast_if_small(materialize(products(lines).select("product_id", "list_price"), "list-prices"))
    read = lines.select("source_file", "source_line", "product_id", "unit_price", "transaction_qty", price_reading(F.col("unit_price")).alias("reading"))
    reading, usual, cents = F.col("reading"), F.col("list_price"), F.col("reading") / 100
    repair = (
        F.when(reading.isNull(), "missing").when((cents >= usual / 2) & (cents <= usual * 2), "cents")
        .when(price_strict(F.col("unit_price")).isNull(), "format").otherwise("none")
    )
    price = F.when(F.col("repair") == "missing", usual).when(F.col("repair") == "cents", cents).otherwise(reading)
    qty = F.col("transaction_qty")
    return read.join(listed, "product_id", "left").withColumn("repair", repair).select(
        "source_file", "source_line", "product_id", "unit_price", "repair", price.alias("price"),
        gross_revenue_elt(price_lenient(F.col("unit_price")), qty).alias("revenue_before"), gross_revenue_elt(price, qty).alias("revenue_after"),
    )


_BARE_PRICE_SQL = f"regexp_replace(unit_price, '^{q.WS}*[$]?', '')"

REPAIRED_PRICES_SQL = f"""
WITH m AS ({PRODUCT_MASTER_SQL}),
t AS (SELECT DISTINCT ON (source_file, source_line) *, replace({_BARE_PRICE_SQL}, ',',
    CASE WHEN contains({_BARE_PRICE_SQL}, '.') THEN '' ELSE '.' END) AS bare FROM coffee_transactions),
r AS (SELECT *, TRY_CAST(nullif(regexp_extract(bare, '^({q.NUMBER})', 1), '') AS DOUBLE) AS number FROM t),
j AS (SELECT r.*, CASE WHEN number > 0 THEN number END AS reading, m.list_price FROM r LEFT JOIN m USING (product_id)),
p AS (SELECT *, CASE WHEN reading IS NULL THEN 'missing'
    WHEN reading / 100 BETWEEN list_price / 2 AND list_price * 2 THEN 'cents'
    WHEN {q.price_etl('unit_price')} IS NULL THEN 'format' ELSE 'none' END AS repair FROM j),
f AS (SELECT *, CASE repair WHEN 'missing' THEN list_price WHEN 'cents' THEN reading / 100 ELSE reading END AS price FROM p)
SELECT source_file, source_line, product_id, unit_price, repair, price,
  coalesce({q.price_elt('unit_price')}, 0) * coalesce(transaction_qty, 0) AS revenue_before,
  coalesce(price, 0) * coalesce(transaction_qty, 0) AS revenue_after
FROM f
"""
