"""The busiest hour of each store and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewvault.functions.numbers import add_totals, as_double, total
from brewvault.functions.text import WHITE_SPACE
from brewvault.operators.dedup import first_per_key
from brewvault.plans import sql as q
from brewvault.plans.breakdowns import counted_sales
from brewvault.plans.elt import ELT_STAR_LINES_SQL

_TIME = r"([01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_HOUR = 3600


def second_of_day(c: Column) -> Column:
    """Seconds since midnight of a time such as ``7:05`` or ``07:05:00``; null for other text."""
    parts = F.split(F.regexp_extract(c, f"^{WHITE_SPACE}*({_TIME}){WHITE_SPACE}*$", 1), ":")
    hour, minute, second = (F.get(parts, F.lit(i)).try_cast("int") for i in range(3))
    return hour * _HOUR + minute * 60 + F.coalesce(second, F.lit(0))


def busiest_hours(sales: DataFrame) -> DataFrame:
    """The sixty minutes with the most sales per store and day, from ``store_id``,
    ``sale_date``, ``second`` and ``revenue`` of each sale.

    Sales are first counted per second, so a store's day is at most 86,400 rows however
    much it sells. Running counts then give each window without adding it up anew.
    """
    seconds = sales.groupBy("store_id", "sale_date", "second").agg(F.count(F.lit(1)).alias("n"), total(F.col("revenue")).alias("revenue"))
    day = Window.partitionBy("store_id", "sale_date")
    until = day.orderBy("second")

    def sold(last: int) -> Column:
        return F.coalesce(F.sum("n").over(until.rangeBetween(Window.unboundedPreceding, last)), F.lit(0))

    counted = seconds.withColumn("in_window", sold(_HOUR - 1) - sold(-1))
    # The most sales, then the earliest start.
    peak = counted.withColumn("peak", F.max(F.struct("in_window", (-F.col("second")).alias("start"))).over(day))
    since = F.col("second") + F.col("peak.start")
    found = peak.groupBy("store_id", "sale_date").agg(
        F.sum("n").alias("n_transactions"), F.max("peak").alias("peak"),
        add_totals(F.when((since >= 0) & (since < _HOUR), F.col("revenue"))).alias("revenue"),
    )
    start = -F.col("peak.start")
    clock = F.format_string("%02d:%02d:%02d", (start / _HOUR).cast("int"), (start % _HOUR / 60).cast("int"), start % 60)
    return found.select(
        "store_id", "sale_date", "n_transactions", clock.alias("peak_start"), F.col("peak.in_window").alias("peak_transactions"),
        as_double(F.col("revenue")).alias("peak_revenue"),
    )


def store_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """The busiest sixty minutes of each store and sale date, to plan staff for the rush.
    Sales without a store or a readable time are left out."""
    sales = counted_sales(spark, root).where("transaction_id is not null").drop("product_id", "transaction_qty")
    timed = first_per_key(sales, ["transaction_id"]).withColumn("second", second_of_day(F.col("transaction_time")))
    return busiest_hours(timed.where("store_id is not null and second is not null"))


STORE_PEAK_HOURS_SQL = f"""
WITH t AS (SELECT l.store_id, s.sale_date, s.gross_revenue, {q.strip('l.transaction_time')} AS c
  FROM ({ELT_STAR_LINES_SQL}) s
  JOIN (SELECT DISTINCT ON (source_file, source_line) * FROM coffee_transactions) l USING (source_file, source_line)),
r AS (SELECT *, split_part(c, ':', 1)::INT * 3600 + split_part(c, ':', 2)::INT * 60
    + coalesce(nullif(split_part(c, ':', 3), '')::INT, 0) AS sec
  FROM t WHERE store_id IS NOT NULL AND regexp_full_match(c, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')),
w AS (SELECT a.store_id, a.sale_date, a.sec, count(*) AS n, CAST(sum({q.dec('b.gross_revenue')}) AS DOUBLE) AS revenue
  FROM (SELECT DISTINCT store_id, sale_date, sec FROM r) a
  JOIN r b ON a.store_id = b.store_id AND a.sale_date = b.sale_date AND b.sec >= a.sec AND b.sec < a.sec + 3600
  GROUP BY a.store_id, a.sale_date, a.sec)
SELECT store_id, sale_date, (SELECT count(*) FROM r WHERE r.store_id = p.store_id AND r.sale_date = p.sale_date) AS n_transactions,
  printf('%02d:%02d:%02d', sec // 3600, sec % 3600 // 60, sec % 60) AS peak_start, n AS peak_transactions, revenue AS peak_revenue
FROM (SELECT DISTINCT ON (store_id, sale_date) * FROM w ORDER BY store_id, sale_date, n DESC, sec) p
"""
