"""The two-pass quality suite against a direct, row-by-row restatement of its rules."""

import datetime as dt

import numpy as np

import pytest

from brewvault.operators import quality as rules
from brewvault.plans import quality
from brewvault.plans.quality import distribution, run_suite
from tests.conftest import data_root

T0 = dt.datetime(2024, 1, 1)


def brute_force(rows, passes=2):
    """The six rules applied literally, in order, on Python dictionaries."""
    report = []
    for n in range(1, passes + 1):
        rows = sorted(rows, key=lambda r: (r["ingested_at"], r["source_file"], r["source_line"]))
        seen, first = set(), []
        for r in rows:
            if r["transaction_key"] not in seen:
                seen.add(r["transaction_key"])
                first.append(dict(r))
        fail = len(rows) - len(first)
        report.append((n, "uniqueness_check", fail == 0, fail))
        rows = first if fail else rows
        fail = sum(1 for r in rows if r["transaction_key"] is None or r["date_key"] is None or r["gross_revenue"] is None)
        report.append((n, "null_check", fail == 0, fail))
        if fail:
            rows = [dict(r, gross_revenue=0.0 if r["gross_revenue"] is None else r["gross_revenue"],
                         date_key=0 if r["date_key"] is None else r["date_key"])
                    for r in rows if r["transaction_key"] is not None]
        fail = sum(1 for r in rows if r["gross_revenue"] is not None and r["gross_revenue"] < 0)
        report.append((n, "range_check", fail == 0, fail))
        if fail:
            rows = [dict(r, gross_revenue=0.0 if r["gross_revenue"] < 0 else r["gross_revenue"]) for r in rows]
        fail = sum(1 for r in rows if r["date_key"] is None)
        report.append((n, "datatype_consistency", fail == 0, fail))
        fail = sum(1 for r in rows if (r["date_key"] != 0) != (r["parsed_date"] is not None))
        report.append((n, "referential_integrity", fail == 0, fail))
        if fail:
            rows = [dict(r, date_key=0 if r["parsed_date"] is None else r["date_key"]) for r in rows]
        vals = np.array([r["gross_revenue"] for r in rows if r["gross_revenue"] is not None], dtype=float)
        med, p99 = (np.quantile(vals, 0.5), np.quantile(vals, 0.99)) if len(vals) else (None, None)
        ok = False if med is None else (med == 0 or p99 / med <= 50)
        capped = 0
        if not ok and p99 is not None:
            capped = int((vals > p99).sum())
            rows = [dict(r, gross_revenue=min(r["gross_revenue"], p99)) for r in rows]
        report.append((n, "distribution_check", bool(ok), capped))
    return rows, report


def make_rows():
    """Made-up candidate rows: repeated keys, a null key, null revenue, negative
    revenue, a dateless row with a key, a valid date with key 0, and an outlier."""
    d = dt.date(2024, 1, 5)
    spec = [
        ("1", d, 20240105, 3.0, 1), ("1", d, 20240105, 9.0, 2), ("2", d, 20240105, None, 3),
        (None, d, 20240105, 4.0, 4), ("3", None, 20240105, 5.0, 5), ("4", d, 0, 2.0, 6),
        ("5", d, 20240105, -6.0, 7), ("6", d, None, 1.0, 8), ("7", d, 20240105, 10000.0, 9),
    ] + [(str(10 + i), d, 20240105, 1.0, 10 + i) for i in range(40)]
    return [
        {"source_file": "f", "source_line": line, "ingested_at": T0, "transaction_key": k,
         "parsed_date": pd_, "date_key": dk, "gross_revenue": g}
        for k, pd_, dk, g, line in spec
    ]


SCHEMA = ("source_file string, source_line bigint, ingested_at timestamp, transaction_key string, "
          "parsed_date date, date_key bigint, gross_revenue double")


def test_suite_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    fixed, report = run_suite(df, passes=2)
    want_rows, want_report = brute_force(rows)
    got = sorted((r.pass_, r.rule, r.ok, r.n_failing) for r in report.withColumnRenamed("pass", "pass_").collect())
    assert got == sorted(want_report)
    got_rows = sorted((r.transaction_key, r.date_key, round(r.gross_revenue, 9)) for r in fixed.collect())
    want = sorted((r["transaction_key"], r["date_key"], round(r["gross_revenue"], 9)) for r in want_rows)
    assert got_rows == want


def test_passes_over_unique_keys_store_no_copy(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(rules, "materialize", lambda df, label: stored.append(label) or df)
    rows = [r for r in make_rows() if r["source_line"] != 2]
    fixed, report = run_suite(spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA), passes=2)
    assert stored == [] and fixed.count() == len(rows) - 1
    assert {(r["pass"], r.rule) for r in report.where("not ok").collect()} >= {(1, "null_check"), (1, "range_check")}


def test_distribution_example(spark):
    df = spark.createDataFrame([(1.0,)] * 99 + [(10000.0,)], "gross_revenue double")
    report, fixed = distribution(df)
    r = report.collect()[0]
    assert not r.ok and abs(r.p99 - 100.99) < 1e-9 and r.n_capped == 1
    assert max(x.gross_revenue for x in fixed.collect()) == r.p99
    empty = spark.createDataFrame([], "gross_revenue double")
    r = distribution(empty)[0].collect()[0]
    assert r.ok is False and r.median is None and r.n_capped == 0


def test_suite_on_real_rows_matches_brute_force(spark):
    from brewvault.plans.quality import dq_candidate_rows
    from tests.conftest import data_root

    cand = dq_candidate_rows(spark, data_root("odd"))
    rows = [r.asDict() for r in cand.collect()]
    _, report = run_suite(cand, passes=2)
    _, want = brute_force(rows)
    got = sorted((r["pass"], r.rule, r.ok, r.n_failing) for r in report.collect())
    assert got == sorted(want)


def brute_force_basic(rows):
    """The basic rule set applied literally: uniqueness, not-null (keyless rows kept),
    range."""
    rows = sorted(rows, key=lambda r: (r["ingested_at"], r["source_file"], r["source_line"]))
    seen, first = set(), []
    for r in rows:
        if r["transaction_key"] not in seen:
            seen.add(r["transaction_key"])
            first.append(dict(r))
    report = [("uniqueness_check", len(rows) == len(first), len(rows) - len(first))]
    nn = sum(1 for r in first if r["transaction_key"] is None or r["date_key"] is None or r["gross_revenue"] is None)
    report.append(("null_check", nn == 0, nn))
    filled = [dict(r, gross_revenue=r["gross_revenue"] or 0.0, date_key=r["date_key"] or 0) for r in first]
    rng = sum(1 for r in filled if r["gross_revenue"] < 0)
    report.append(("range_check", rng == 0, rng))
    fixed = [dict(r, gross_revenue=max(r["gross_revenue"], 0.0)) for r in filled]
    return fixed, report


def test_basic_rules_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    fixed, report = run_suite(df, passes=1, rules="basic")
    want_rows, want_report = brute_force_basic(rows)
    assert sorted((r.rule, r.ok, r.n_failing) for r in report.collect()) == sorted(want_report)
    got = sorted((str(r.transaction_key), r.date_key, r.gross_revenue) for r in fixed.collect())
    assert got == sorted((str(r["transaction_key"]), r["date_key"], r["gross_revenue"]) for r in want_rows)


def repaired(rule, rows):
    """The rows one rule leaves, restated row by row."""
    revenue = [r["gross_revenue"] for r in rows if r["gross_revenue"] is not None]
    if rule == "dq_uniqueness":
        first = {}
        for r in sorted(rows, key=lambda r: (r["ingested_at"], r["source_file"], r["source_line"])):
            first.setdefault(r["transaction_key"], r)
        return list(first.values())
    if rule == "dq_not_null":
        return [dict(r, gross_revenue=r["gross_revenue"] or 0.0, date_key=r["date_key"] or 0) for r in rows if r["transaction_key"] is not None]
    if rule == "dq_range":
        return [dict(r, gross_revenue=None if r["gross_revenue"] is None else max(r["gross_revenue"], 0.0)) for r in rows]
    if rule == "dq_date_consistency":
        return [dict(r, date_key=r["date_key"] if r["parsed_date"] else 0) for r in rows]
    median, p99 = np.quantile(revenue, [0.5, 0.99])
    cap = np.inf if median == 0 or p99 / median <= 50 else p99
    return [dict(r, gross_revenue=None if r["gross_revenue"] is None else min(r["gross_revenue"], cap)) for r in rows]


@pytest.mark.parametrize("rule", ["dq_uniqueness", "dq_not_null", "dq_range", "dq_date_consistency", "dq_distribution"])
def test_each_rule_stores_its_repaired_rows(spark, rule):
    root = data_root("odd")
    rows = [r.asDict() for r in quality.dq_candidate_rows(spark, root).collect()]
    getattr(quality, rule)(spark, root)
    found = [r.asDict() for r in quality.repaired_rows(spark, rule).collect()]
    values = lambda rows: sorted((tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for _, v in sorted(r.items())) for r in rows))
    assert values(found) == values(repaired(rule, rows))


def test_the_suite_stores_rows_and_reports(spark):
    root = data_root("sf0.001")
    report = {tuple(r) for r in quality.dq_suite_report(spark, root).collect()}
    rows, expected = brute_force([r.asDict() for r in quality.dq_candidate_rows(spark, root).collect()])
    assert {tuple(r) for r in quality.repaired_rows(spark, "dq_suite_report").collect()} == report
    assert {(r[0], r[1], r[3], r[4]) for r in report} == set(expected)
    found = quality.repaired_rows(spark, "dq_suite").collect()
    assert sorted((r.transaction_key, round(r.gross_revenue, 6)) for r in found) == sorted((r["transaction_key"], round(r["gross_revenue"], 6)) for r in rows)
