"""CSV landing files, SQL over the warehouse and schema conforming."""

import datetime as dt
import os

import pytest
from brewvault.sources.warehouse import Warehouse


def test_warehouse_sql(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.replace({"a": spark.range(5)})
    assert wh.sql("SELECT sum(id) AS s FROM a").first().s == 10
