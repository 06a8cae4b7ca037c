"""Stored sale versions grow with newly landed lines only. The sales are made up for the test."""

import datetime as dt

from brewvault.plans.versions import LINE, add_lines
from brewvault.sources.tables import read_sales
from brewvault.sources.warehouse import Warehouse
from tests.conftest import data_root


def test_versions_grow_with_new_lines(spark, scratch_dir):
    schema = read_sales(spark, data_root("sf0.001")).select(*LINE).schema

    def line(n, day, sale, price):
        values = dict.fromkeys(LINE) | {"source_file": "a", "source_line": n, "transaction_id": sale, "unit_price": price}
        return tuple((values | {"ingested_at": dt.datetime(2024, 1, day)}).values())

    def land(*lines):
        rows = add_lines(Warehouse(spark, scratch_dir), spark.createDataFrame(lines, schema)).collect()
        return sorted((r.source_line, r.version, r.valid_to and r.valid_to.day, r.is_current) for r in rows)

    first = [line(1, 1, 7, "2.1"), line(2, 2, 7, "2.1"), line(3, 3, None, None), line(4, 3, None, None)]
    stored = [(1, 1, None, True), (3, 1, None, True), (4, 1, None, True)]
    assert land(*first) == stored
    assert land(*first, first[0]) == stored
    grown = [(1, 1, 5, False), (3, 1, None, True), (4, 1, None, True), (5, 2, 6, False), (6, 3, None, True)]
    assert land(line(5, 5, 7, None), line(6, 6, 7, "2.1")) == grown
    assert land() == grown
