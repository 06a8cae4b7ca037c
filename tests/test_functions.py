"""Hand-made edge cases for the column rules and small operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewvault.functions.classify import Term, keyword_category, regex_category
from brewvault.functions.dates import calendar_columns, mixed_date, single_format_date
from brewvault.functions.numbers import price_lenient, price_strict, round_half_even, round_half_up
from brewvault.functions.text import null_tokens, snake_case
from brewvault.operators.clip import clip_and_scale
from brewvault.operators.dedup import keep_first
from brewvault.operators.encode import one_hot, one_hot_names
from brewvault.operators.enrich import join_daily, trend_for_product_elt, trend_for_product_etl
from brewvault.operators.filters import exclude_categories, filter_valid_sales
from brewvault.operators.impute import impute_missing
from brewvault.operators.signals import daily_signal_mean, daily_trend_stats
from brewvault.presets import ELT, ETL


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_snake_case():
    assert snake_case(" Unit-Price ($) ") == "unit_price_"
    assert snake_case("isPartial") == "ispartial"
    assert snake_case("Unnamed: 0") == "unnamed_0"
    assert snake_case("Café  Name") == "café_name"


def test_null_tokens_are_exact(spark):
    rows = one_col(spark, ["", "NA", " NA", "null", "Null", "None", "x", None]).select(null_tokens(F.col("v"))).collect()
    assert [r[0] for r in rows] == [None, None, " NA", None, "Null", None, "x", None]


def test_price_rules(spark):
    vals = ["2.10", " 2.1 ", "$2.10", "2,10", "2.1x", "abc", "", "-", None, "-3.5", "2.", ".5", "1e3", "+1.5E-1 ", "1e", ".", "\u00a07"]
    rows = one_col(spark, vals).select(price_strict(F.col("v")), price_lenient(F.col("v"))).collect()
    strict = [r[0] for r in rows]
    lenient = [r[1] for r in rows]
    assert strict == [2.1, 2.1, None, None, None, None, None, None, None, -3.5, 2.0, 0.5, 1000.0, 0.15, None, None, 7.0]
    assert lenient == [2.1, 2.1, 0.0, 2.0, 2.1, 0.0, 0.0, 0.0, None, -3.5, 2.0, 0.5, 1000.0, 0.15, 1.0, 0.0, 7.0]


def test_mixed_dates(spark):
    vals = ["1/5/2024", " 01/05/2024 07:00", "2024-01-05 07:00:00", "2024/01/05", "13/1/2024", "", None,
            "1/5/24", "2/30/2024", "1/5/2024x", "2024-01-05T07:00"]
    got = [r[0] for r in one_col(spark, vals).select(mixed_date(F.col("v"))).collect()]
    d = dt.date(2024, 1, 5)
    assert got == [d, d, d, None, None, None, None, None, None, None, d]


def test_single_format_dates(spark):
    vals = ["1/5/2024", " 01/05/2024 07:00", "2024-01-05", "2/30/2024", None, "  "]
    df = one_col(spark, vals)
    slash = [r[0] for r in df.select(single_format_date(F.col("v"), True)).collect()]
    iso = [r[0] for r in df.select(single_format_date(F.col("v"), False)).collect()]
    d = dt.date(2024, 1, 5)
    assert slash == [d, d, None, None, None, None]
    assert iso == [None, None, d, None, None, None]


def test_calendar_conventions(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (None,)], "d date")
    mon = df.select(*[v.alias(k) for k, v in calendar_columns(F.col("d"), False).items()]).collect()
    sun = df.select(*[v.alias(k) for k, v in calendar_columns(F.col("d"), True).items()]).collect()
    assert mon[0].asDict() == {"date_key": 20240107, "year": 2024, "month": 1, "day_of_week": 6, "is_weekend": 1}
    assert mon[1].date_key == 0 and mon[1].is_weekend == 0 and mon[1].day_of_week is None
    assert sun[0].day_of_week == 0 and sun[0].is_weekend == 1


# Classifier terms made up for the test in the shape of the configuration table.
REGEX_TERMS = [
    Term("coffee", 1, "word", "coffee", 1), Term("coffee", 1, "word", "brewed", 2),
    Term("coffee", 1, "part", "cold brew", 3),
    Term("tea", 2, "word", "tea", 4), Term("tea", 2, "part", "chai", 5),
    Term("chocolate", 3, "word", "chocolate", 6), Term("chocolate", 3, "word_end", "choc", 7),
    Term("bakery", 4, "part", "croissant", 8),
]
KEYWORD_TERMS = [
    Term("coffee", 1, "part", "coffee", 1), Term("coffee", 1, "part", "beans", 2),
    Term("coffee", 1, "part", "cold brew", 3),
    Term("tea", 2, "part", "tea", 4), Term("tea", 2, "part", "chai", 5),
    Term("chocolate", 3, "part", "chocolate", 6), Term("bakery", 4, "part", "croissant", 7),
]


def test_classifiers(spark):
    # No-break spaces count as white space for the regex rule but not for the keyword rule.
    vals = ["Brewed Chai tea", "Organic Beans", "Steak pie", "Chocolate croissant", None,
            "  COLD\u00a0\tBREW ", "cold\u00a0brew", "Teapot", "choc-chip", "chocolates"]
    df = one_col(spark, vals).select(
        regex_category(F.col("v"), REGEX_TERMS).alias("e"), keyword_category(F.col("v"), KEYWORD_TERMS).alias("l")
    )
    got = [(r.e, r.l) for r in df.collect()]
    assert got == [
        ("coffee", "tea"), (None, "coffee"), (None, "tea"), ("chocolate", "chocolate"), (None, None),
        ("coffee", None), ("coffee", None), (None, "tea"), ("chocolate", None), (None, "chocolate"),
    ]


def test_iqr_clip_and_minmax(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "k int, x double")
    out = clip_and_scale(df, ["x"]).orderBy("k").collect()
    assert [r.x for r in out] == [1.0, 2.0, 3.0, 9.25, None]
    assert out[0].x_minmax == 0.0 and out[3].x_minmax == 1.0 and out[4].x_minmax is None
    flat = spark.createDataFrame([(v,) for v in [5.0, 5.0, 5.0, 5.0, 100.0]], "x double")
    out = clip_and_scale(flat, ["x"]).collect()
    assert [r.x for r in out] == [5.0] * 5 and {r.x_minmax for r in out} == {0.0}


def test_impute_median_and_unknown(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, None), (None, "b"), (3.0, "c"), (10.0, "d")], "q double, t string")
    out = impute_missing(df, numeric=["q"], text=["t"]).collect()
    assert [r.q for r in out] == [1.0, 2.0, 2.5, 3.0, 10.0]
    assert [r.t for r in out] == ["a", "unknown", "b", "c", "d"]


def test_keep_first_uses_landing_order(spark):
    ts = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, ts, "b", 1, "late"), (1, ts, "a", 9, "early"), (2, ts, "c", 3, "only"), (None, ts, "z", 1, "n1"),
         (None, ts, "y", 1, "n2")],
        "id bigint, ingested_at timestamp, source_file string, source_line bigint, v string",
    )
    out = {r.id: (r.v, r.n_dropped) for r in keep_first(df, "id").collect()}
    assert out == {1: ("early", 1), 2: ("only", 0), None: ("n2", 1)}


def test_one_hot_keeps_case_and_spaces(spark):
    df = spark.createDataFrame([("Tea",), ("Coffee beans",), ("tea",), (None,)], "product_category string")
    out = one_hot(df, "product_category")
    assert out.columns == ["product_category_Coffee beans", "product_category_Tea", "product_category_tea#2"]
    rows = out.collect()
    assert [tuple(r) for r in rows] == [(False, True, False), (True, False, False), (False, False, True),
                                        (False, False, False)]
    assert one_hot_names("c", ["A", "a", "b"]) == ["c_A", "c_a#2", "c_b"]


def test_exclusions(spark):
    df = spark.createDataFrame(
        [("BRANDED", "x", "1/1/2024"), (" branded", "x", "1/1/2024"), ("Housewares", "x", "1/1/2024"),
         (None, "Clothing", "1/1/2024"), ("Tea", None, "bad")],
        "product_category string, product_type string, transaction_date string",
    )
    assert [r.product_category for r in exclude_categories(df, ETL).collect()] == [
        " branded", "Housewares", None, "Tea"]
    assert [r.product_category for r in filter_valid_sales(df, ELT).collect()] == [" branded"]


def test_daily_mean_and_trend_picks(spark):
    pulls = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 60, None, 40, None), (dt.date(2024, 1, 1), 80, None, 40, None)],
        "date date, coffee int, bakery int, tea int, chocolate int",
    )
    stats = daily_trend_stats(daily_signal_mean(pulls)).collect()[0]
    assert stats.coffee == 70.0 and stats.trend_avg_skip == 55.0 and stats.trend_avg_zero == 27.5
    assert stats.trend_max_skip == 70.0 and stats.trend_max_zero == 70.0
    sales = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "bakery"), (2, dt.date(2024, 1, 2), "bakery"), (3, None, "coffee")],
        "id int, sale_date date, cat string",
    )
    daily = daily_trend_stats(daily_signal_mean(pulls))
    out = join_daily(sales, daily).select(
        "id", trend_for_product_etl(F.col("cat"), F.col("trend_avg_skip")).alias("e"),
        trend_for_product_elt(F.col("cat"), F.col("trend_avg_zero")).alias("l"),
    ).orderBy("id").collect()
    assert [(r.e, r.l) for r in out] == [(55.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_rounding_helpers(spark):
    df = spark.createDataFrame([("0.125",), ("-0.125",), ("2.675",)], "v string").select(
        F.col("v").cast("decimal(38,10)").alias("d"))
    up = [r[0] for r in df.select(round_half_up(F.col("d"))).collect()]
    even = [r[0] for r in df.select(round_half_even(F.col("d"))).collect()]
    assert up == [0.13, -0.13, 2.68]
    assert even == [0.12, -0.12, 2.68]


@pytest.mark.parametrize("n_days", [11])
def test_top_days_tie_break(spark, n_days):
    from brewvault.operators.reports import top_revenue_days

    days = [dt.date(2024, 1, d) for d in range(1, n_days + 1)]
    fact = spark.createDataFrame([(int(d.strftime("%Y%m%d")), 5.0) for d in days], "date_key bigint, gross_revenue double")
    dim = spark.createDataFrame([(int(d.strftime("%Y%m%d")), d) for d in days], "date_key bigint, sale_date date")
    got = [r.sale_date for r in top_revenue_days(fact, dim).collect()]
    assert got == days[:10]


def test_row_helpers_do_not_use_python_udfs(spark):
    df = one_col(spark, ["1/5/2024"]).select(mixed_date(F.col("v")), price_lenient(F.col("v")),
                                             regex_category(F.col("v"), REGEX_TERMS))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_timeframe_fails_when_no_date_parses(spark):
    from brewvault.plans.prepare import timeframe
    from brewvault.sources.landing import interest_window

    ok = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 2, 1),), (None,)], "sale_date date")
    r = timeframe(ok).collect()[0]
    assert (r.start_date, r.end_date, r.timeframe) == (dt.date(2024, 1, 5), dt.date(2024, 2, 1), "2024-01-05 2024-02-01")
    with pytest.raises(Exception):
        timeframe(spark.createDataFrame([(None,)], "sale_date date")).collect()
    sales = spark.createDataFrame([("bad",), (None,)], "transaction_date string")
    pulls = spark.createDataFrame([(dt.date(2024, 1, 5), 1, 2, 3, 4)],
                                  "date date, coffee int, bakery int, tea int, chocolate int")
    rows, _ = interest_window(sales, pulls)
    with pytest.raises(Exception):
        rows.collect()
