"""Warehouse writes: whole or not at all, once for each load, replaced in one step."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import as_set
from pyspark.sql import functions as F

from shoplake.plans.daily import fresh_warehouse
from shoplake.schemas import RAW_CATALOG_TABLE as TABLE

D1, D2, D3 = (dt.date(2024, 7, d) for d in (1, 2, 3))


def products(spark, *rows):
    """Product rows from (id, load date) pairs."""
    return spark.createDataFrame([(p, d) for p, d in rows], "product_id STRING, load_date DATE")


def ids(wh):
    return [(r.product_id, r.load_date) for r in wh.table(TABLE).orderBy("product_id", "load_date").collect()]


def test_replacing_dates_swaps_their_rows_and_empties_the_rest(spark):
    wh = fresh_warehouse(spark, "swap")
    wh.write(TABLE, products(spark, ("a", D1), ("b", D2), ("c", D3)), [D1, D2, D3])
    wh.write(TABLE, products(spark, ("a2", D1)), [D1])
    wh.write(TABLE, products(spark, ("x", D1)), [D1, D2], mode="replace")
    assert ids(wh) == [("c", D3), ("x", D1)]
    assert len(wh.loads(TABLE, [D1])) == 1


def test_a_load_written_again_replaces_only_itself(spark):
    wh = fresh_warehouse(spark, "again")
    wh.write(TABLE, products(spark, ("a", D1)), [D1])
    for rows in ([("s", D1), ("t", D2)], [("s", D1), ("t", D2)], [("u", D1)]):
        wh.write(TABLE, products(spark, *rows), [D1, D2], load_id="stream-1")
    assert ids(wh) == [("a", D1), ("u", D1)]
    with pytest.raises(ValueError, match="load id"):
        wh.write(TABLE, products(spark, ("a", D1)), [D1], load_id="a/b' ")


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_a_write_that_breaks_off_leaves_the_old_rows(spark, monkeypatch, mode):
    wh = fresh_warehouse(spark, "crash")
    wh.write(TABLE, products(spark, ("a", D1), ("b", D2)), [D1, D2])
    # Made up for the test: one row of many fails while the others are already written.
    rows = spark.range(1000).select(
        F.when(F.col("id") == 999, F.raise_error(F.lit("lost"))).otherwise(F.col("id").cast("string")).alias("product_id"), F.lit(D1).alias("load_date"))
    with pytest.raises(Exception, match="lost"):
        wh.write(TABLE, rows.repartition(8), [D1], mode)
    assert ids(wh) == [("a", D1), ("b", D2)]

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(wh, "_switch", stopped)
        wh.write(TABLE, products(spark, ("z", D1)), [D1], mode)
    assert ids(wh) == [("a", D1), ("b", D2)]
    wh.write(TABLE, products(spark, ("z", D1)), [D1], "replace")
    assert ids(wh) == [("b", D2), ("z", D1)]


def test_columns_bind_by_name_and_lengths_are_checked(spark):
    wh = fresh_warehouse(spark, "names")
    wh.write(TABLE, spark.createDataFrame([(D1, 1, "x", "extra", "mine")], "load_date DATE, price INT, product_id STRING, other STRING, load_id STRING"), [D1])
    assert as_set(wh.table(TABLE)) == [("x", None, None, 1.0, D1)]
    with pytest.raises(Exception, match="LENGTH"):
        wh.write(TABLE, products(spark, ("p" * 129, D1)), [D1])
    assert wh.table(TABLE).count() == 1


def test_tables_are_written_with_zstd(spark):
    wh = fresh_warehouse(spark, "codec")
    wh.write(TABLE, products(spark, ("a", D1), ("b", D2)), [D1, D2])
    assert {f.split(".", 1)[1] for f in wh.table(TABLE).inputFiles()} == {"c000.zstd.parquet"}
