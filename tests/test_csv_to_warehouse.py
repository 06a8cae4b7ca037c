"""From CSV exports to the wide fact: headers, exact text, required columns, fixed columns of a
table, and dates from keys. All sales are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brewvault.functions.dates import date_from_key, date_key
from brewvault.sources.warehouse import ColumnMismatch, Warehouse, warehouse_root

SIGNAL = ",coffee,Bakery,tea,chocolate,isPartial\n2024-01-05,10,20,30,40,False\n2024-01-05,20,20,,40,False\nnot a day,1,1,1,1,False\n"


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def warehouse(spark):
    return Warehouse(spark, warehouse_root(spark, "csv_wide"))


def test_a_table_keeps_its_declared_columns(spark, scratch_dir):
    kinds = spark.createDataFrame([], "day date, n long, share double").schema
    rows = spark.sql("select date'2024-01-05' as day, 1 as n, 0.5D as share")
    Warehouse(spark, scratch_dir).stage("t", rows)  # staged by a run that never commits
    first = Warehouse(spark, scratch_dir)
    first.stage("t", rows, columns=kinds)
    first.commit()
    for wrong in (rows.withColumn("note", F.lit("x")), rows.withColumn("n", F.lit("1")), rows.withColumn("n", F.lit(1.5))):
        with pytest.raises(ColumnMismatch):
            Warehouse(spark, scratch_dir).replace({"t": wrong})
    assert Warehouse(spark, scratch_dir).table("t").schema.simpleString() == kinds.simpleString()
    Warehouse(spark, scratch_dir).replace({"t": rows.select("n"), "other": rows.select("day")})
    assert [tuple(r) for r in Warehouse(spark, scratch_dir).table("t").collect()] == [(None, 1, None)]
    assert Warehouse(spark, scratch_dir).columns("other") is None and Warehouse(spark, scratch_dir).columns("t") == kinds


def test_dates_from_keys(spark):
    days = [dt.date(2024, 2, 29), dt.date(1999, 12, 31)]
    back = spark.createDataFrame([(d,) for d in days], "d date").select(date_from_key(date_key(F.col("d"))))
    assert [r[0] for r in back.collect()] == days
    bad = spark.createDataFrame([(k,) for k in (0, None, 20240230, 2024011, 202401011, -2024010)], "k long").select(date_from_key(F.col("k")))
    assert [r[0] for r in bad.collect()] == [None] * 6
