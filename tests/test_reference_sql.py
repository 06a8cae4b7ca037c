"""Every job that has reference SQL gives the same rows as DuckDB over the same tables,
on the smallest table set and on the small copy with nulls, repeats and repeated keys."""

import importlib

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root

MODULES = (
    "brewvault.plans.prepare",
    "brewvault.plans.signal",
    "brewvault.plans.elt",
    "brewvault.plans.reports",
    "brewvault.plans.quality",
    "brewvault.plans.profiles",
    "brewvault.plans.runs",
    "brewvault.plans.landing_reports",
    "brewvault.plans.versions",
    "brewvault.plans.breakdowns",
    "brewvault.plans.outcomes",
    "brewvault.plans.peak_hours",
    "brewvault.plans.restatements",
    "brewvault.plans.products",
    "brewvault.sources.landing",
    "brewvault.streaming.jobs",
)

# Warehouse jobs return the table they wrote; it must equal the named table's SQL.
WRITTEN = {
    ("brewvault.plans.elt", "elt_wide_warehouse"): "ELT_WIDE_FACT_SQL",
    ("brewvault.plans.elt", "elt_star_warehouse"): "ELT_STAR_FACT_SQL",
}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                if callable(getattr(mod, fn, None)):
                    out.append((m, fn, name))
    for (m, fn), const in WRITTEN.items():
        out.append((m, fn, const))
    return sorted(out)


PAIRS = _pairs()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,fn,const", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_reference_sql(spark, sf, module, fn, const):
    root = data_root(sf)
    mod = importlib.import_module(module)
    df = getattr(mod, fn)(spark, root)
    assert_same(df, duck(root), getattr(mod, const))
