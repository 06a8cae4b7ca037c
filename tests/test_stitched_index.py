"""Pulls of an index on one scale. The pulls are made up for the test."""

import datetime as dt

import numpy as np
import pytest

from brewvault.operators.stitch import stitch_pulls
from brewvault.plans.signal import stitched_interest_index
from brewvault.presets import KEYWORDS
from brewvault.sources.tables import read_pulls
from tests.conftest import data_root

START = dt.date(2024, 1, 1)


def stitched(spark, pulls):
    rows = [("tea", p, START + dt.timedelta(d), float(v)) for p, days in pulls.items() for d, v in days.items()]
    out = stitch_pulls(spark.createDataFrame(rows, "keyword string, pull_id bigint, trend_date date, value double")).collect()
    return {(r.trend_date - START).days: (r.interest_index, r.n_readings) for r in out}


def test_a_chain_of_pulls_gives_back_the_levels(spark):
    levels = 20 + 80 * np.abs(np.sin(np.arange(60) / 7))
    pulls = {p: {d: levels[d] * (p + 1) for d in range(p * 5, p * 5 + 10)} for p in range(11)}
    got = stitched(spark, pulls)
    assert [got[d][0] for d in range(60)] == pytest.approx(100 * levels / levels.max(), rel=1e-6)
    assert got[0][1] == 1 and got[7][1] == 2


def test_unlinked_pulls_have_their_own_peaks(spark):
    got = stitched(spark, {1: {0: 10, 1: 5}, 2: {8: 3, 9: 12}, 3: {20: 7}})
    assert {d: round(v, 6) for d, (v, _) in got.items()} == {0: 100, 1: 50, 8: 25, 9: 100, 20: 100}


def test_no_readings(spark):
    assert stitched(spark, {}) == {}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_least_squares_over_all_readings(spark, sf):
    root = data_root(sf)
    got = {(r.keyword, r.trend_date): (r.interest_index, r.n_readings) for r in stitched_interest_index(spark, root).collect()}
    pulls = read_pulls(spark, root).toPandas().drop_duplicates(["date", "pull_id"])
    n = 0
    for k in KEYWORDS:
        rows = pulls[pulls[k] > 0]
        days, d = np.unique(rows["date"], return_inverse=True)
        ids, p = np.unique(rows["pull_id"], return_inverse=True)
        a = np.zeros((len(rows), len(days) + len(ids)))
        a[np.arange(len(rows)), d] = a[np.arange(len(rows)), len(days) + p] = 1
        level = np.linalg.lstsq(a, np.log(rows[k].to_numpy(float)), rcond=None)[0][: len(days)]
        # A day shares its scale with the days of its pulls, and of theirs.
        linked = (a.T @ a > 0)
        for _ in range(12):
            linked = (linked.astype(float) @ linked) > 0
        for i, day in enumerate(days):
            peak = level[linked[i, : len(days)]].max()
            value, count = got[k, day]
            assert value == pytest.approx(100 * np.exp(level[i] - peak), rel=1e-5)
            assert count == (d == i).sum()
        n += len(days)
    assert len(got) == n
