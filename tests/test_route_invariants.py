"""Route invariants: the load-first wide fact and star agree once keys are unique, joins
never add rows, and rerunning a warehouse job over the same input writes the same tables."""

from pyspark.sql import functions as F

from brewvault.plans import elt
from tests.compare import rows_of_spark
from tests.conftest import data_root


def _sorted(df):
    return sorted(rows_of_spark(df), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_wide_and_star_agree_on_unique_keys(spark):
    root = data_root("odd")
    wide = elt.wide_rows(spark, root)
    firsts = wide.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min(F.struct("ingested_at", "source_file", "source_line", "gross_revenue")).alias("f"))
    want = firsts.agg(F.sum(F.col("f.gross_revenue").cast("decimal(38,10)"))).first()[0]
    star = elt.elt_star_fact(spark, root)
    got = star.agg(F.sum(F.col("gross_revenue").cast("decimal(38,10)"))).first()[0]
    assert got == want
    assert star.count() == firsts.count()


def test_enrichment_never_adds_rows(spark):
    root = data_root("odd")
    valid = elt.classified_valid_sales(spark, root).filter(F.col("product_category_mapped").isNotNull())
    assert elt.elt_wide_fact(spark, root).count() == valid.count()


def test_rerun_writes_the_same_tables(spark):
    root = data_root("sf0.001")
    first = _sorted(elt.elt_star_warehouse(spark, root))
    second = _sorted(elt.elt_star_warehouse(spark, root))
    assert first == second
    a = _sorted(elt.elt_wide_warehouse(spark, root))
    b = _sorted(elt.elt_wide_warehouse(spark, root))
    assert a == b
