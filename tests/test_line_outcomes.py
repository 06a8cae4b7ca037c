"""Lines that were not loaded are kept with all their columns."""

from brewvault.plans.outcomes import landed_line_outcomes
from brewvault.sources.tables import read_sales
from brewvault.sources.warehouse import Warehouse, warehouse_root
from tests.conftest import data_root


def test_every_line_is_loaded_or_quarantined(spark):
    root = data_root("odd")
    sales = read_sales(spark, root)
    outcomes = {(r.source_file, r.source_line): r.outcome for r in landed_line_outcomes(spark, root).collect()}
    kept = Warehouse(spark, warehouse_root(spark, "line_outcomes")).table("quarantined_lines")
    assert kept.columns == [*sales.columns, "outcome"]
    rows = {(r.source_file, r.source_line): r for r in kept.collect()}
    assert {k: r.outcome for k, r in rows.items()} == {k: o for k, o in outcomes.items() if o != "loaded"}
    assert len(outcomes) == sales.select("source_file", "source_line").distinct().count()
    landed = {(r.source_file, r.source_line): r for r in sales.collect()}
    assert all(tuple(r)[:-1] == tuple(landed[k]) for k, r in rows.items())
