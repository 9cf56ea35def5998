"""Edge cases of the loading, curation and report semantics."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import DAY, as_set, catalog_landing, sales_landing

from shoplake.plans import daily
from shoplake.plans.customers import customer_rfm
from shoplake.plans.ingest import raw_catalog, raw_sales
from shoplake.plans.model import model_from_landing
from shoplake.plans.reports import (
    average_order_value,
    revenue_by_category,
    revenue_by_product,
    top_products,
)
from shoplake.schemas import CURATED_SALES_TABLE, PRODUCT_TABLE, RAW_SALES_TABLE

TS = "2024-07-04T10:00:00"


def model(spark, sales, catalog):
    return model_from_landing(sales_landing(spark, sales), catalog_landing(spark, catalog))


def test_best_selling_means_revenue_not_units(spark):
    m = model(spark, [("t1", "C1", "X", 100, 1.0, TS), ("t2", "C1", "Y", 1, 500.0, TS)],
              [("X", "x", "K", "1"), ("Y", "y", "K", "1")])
    assert [r.product_id for r in top_products(m.products, m.sales, k=1).collect()] == ["Y"]


def test_repricing_uses_highest_positive_sale_of_the_date(spark):
    m = model(spark, [("t1", "C1", "P", 1, 30.0, TS), ("t2", "C1", "P", 1, 40.0, TS)],
              [("P", "p", "K", "50")])
    assert [r.price for r in m.products.collect()] == [40.0]
    assert [r.revenue for r in revenue_by_category(m.products, m.sales).collect()] == [70.0]


def test_same_id_different_quantity_both_survive(spark):
    m = model(spark, [("t1", "C1", "P", 1, 1.0, TS), ("t1", "C1", "P", 2, 1.0, TS),
                      ("t1", "C1", "P", 2, 1.0, TS)], [])
    assert m.sales.count() == 2


def test_only_zero_price_survives_among_empty_zero_negative(spark):
    m = model(spark, [], [("A", "a", "K", None), ("B", "b", "K", "0"), ("C", "c", "K", "-1")])
    assert as_set(m.products.select("product_id", "price")) == [("B", 0.0)]


def test_sentinel_is_repriced_from_sales(spark):
    m = model(spark, [("t1", "C1", "P", 1, 25.0, TS)], [("P", "p", "K", "invalid_price")])
    assert [r.price for r in m.products.collect()] == [25.0]


@pytest.mark.parametrize("sale", [
    ("t1", "C1", "P", 1, 0.0, TS),
    ("t1", "C1", "P", 1, -5.0, TS),
    ("t1", "C1", "P", 1, 99.0, TS, dt.date(2024, 7, 6)),
])
def test_listed_price_kept_without_positive_sale_that_date(spark, sale):
    m = model(spark, [sale], [("P", "p", "K", "50")])
    assert [r.price for r in m.products.collect()] == [50.0]


def test_rows_made_identical_by_repricing_all_stay(spark):
    m = model(spark, [("t1", "C1", "P", 1, 20.0, TS)],
              [("P", "p", "K", "10"), ("P", "p", "K", "12")])
    assert [r.price for r in m.products.collect()] == [20.0, 20.0]
    assert [r.revenue for r in revenue_by_category(m.products, m.sales).collect()] == [40.0]


def test_null_amount_counts_in_divisor(spark):
    m = model(spark, [("t1", "C1", "P", 1, 100.0, TS), ("t2", "C1", "P", 1, None, TS)], [])
    assert [r.average_order for r in average_order_value(m.sales).collect()] == [50.0]


def test_all_null_ids_give_null_average(spark):
    m = model(spark, [(None, "C1", "P", 1, 100.0, TS), (None, "C1", "P", 2, 100.0, TS)], [])
    assert [r.average_order for r in average_order_value(m.sales).collect()] == [None]


def test_unlisted_sale_counts_for_customer_only(spark):
    m = model(spark, [("t1", "C1", "Z", 1, 10.0, TS)], [("P", "p", "K", "5")])
    assert [r.average_order for r in average_order_value(m.sales).collect()] == [10.0]
    assert as_set(revenue_by_product(m.products, m.sales)) == [("P", 0.0)]
    assert as_set(revenue_by_category(m.products, m.sales)) == [("K", 0.0)]


def test_null_category_is_one_group_and_negatives_sum(spark):
    m = model(spark, [("t1", "C1", "P", 1, 100.0, TS), ("t2", "C1", "Q", 1, -30.0, TS)],
              [("P", "p", None, "1"), ("Q", "q", None, "1")])
    assert as_set(revenue_by_category(m.products, m.sales)) == [(None, 70.0)]


def test_ties_go_to_lower_product_id(spark):
    m = model(spark, [("t1", "C1", p, 1, 10.0, TS) for p in ("P3", "P1", "P2")],
              [(p, p, "K", "1") for p in ("P3", "P1", "P2")])
    assert [r.product_id for r in top_products(m.products, m.sales).collect()] == ["P1", "P2"]


def test_case_and_padding_make_different_ids(spark):
    m = model(spark, [("t1", "C1", "p1", 1, 10.0, TS), ("t2", "C1", "P1 ", 1, 10.0, TS)],
              [("P1", "x", "K", "1")])
    assert as_set(revenue_by_product(m.products, m.sales)) == [("P1", 0.0)]


def test_bad_timestamp_rejects_whole_batch_only(spark):
    other = dt.date(2024, 7, 6)
    txn = sales_landing(spark, [("t1", "C1", "P", 1, 1.0, "2024-02-30T00:00:00"),
                                ("t2", "C1", "P", 1, 1.0, TS),
                                ("t3", "C1", "P", 1, 1.0, TS, other),
                                ("t4", "C1", "P", 1, 1.0, None, other)])
    rows = raw_sales(txn).collect()
    assert sorted(r.transaction_id for r in rows) == ["t3", "t4"]
    assert [r.timestamp for r in rows if r.transaction_id == "t3"] == [dt.datetime(2024, 7, 4, 10)]


@pytest.mark.parametrize("text", ["2024-1-05T00:00:00", "2024-01-05 00:00:00", "", "2024-01-05T24:00:00",
                                  "2024-01-05T10:00:60", "20240-01-05T00:00:00"])
def test_invalid_event_time_layouts_are_rejected(spark, text):
    assert raw_sales(sales_landing(spark, [("t1", "C1", "P", 1, 1.0, text)])).count() == 0


@pytest.mark.parametrize("price", ["n/a", "12,50", "USD 15.00", "1e5"])
def test_junk_price_rejects_catalog_batch(spark, price):
    cat = catalog_landing(spark, [("P", "p", "K", price), ("Q", "q", "K", "1.5")])
    assert raw_catalog(cat).count() == 0


def test_over_long_text_rejects_catalog_batch(spark):
    cat = catalog_landing(spark, [("P", "x" * 129, "K", "1"), ("Q", "q", "K", "1.5")])
    assert raw_catalog(cat).count() == 0
    cat = catalog_landing(spark, [("P", "é" * 128, "K", "1")])
    assert raw_catalog(cat).count() == 1


def test_numeric_only_catalog_loads_and_doubles_are_exact(spark):
    cat = catalog_landing(spark, [("P", "p", "K", "19.99"), ("Q", "q", "K", "+.5")])
    assert as_set(raw_catalog(cat).select("product_id", "price")) == [("P", 19.99), ("Q", 0.5)]


def test_texts_are_copied_unchanged(spark):
    cat = catalog_landing(spark, [(" p1", "Ünïcode  ", "Toys ", "1")])
    assert as_set(raw_catalog(cat).select("product_id", "product_name", "category")) == [
        (" p1", "Ünïcode  ", "Toys ")]


def test_transform_of_date_without_raw_rows_writes_nothing(spark):
    wh = daily.fresh_warehouse(spark, "empty")
    daily.curate_transactions(wh, [dt.date(2024, 1, 1)])
    daily.curate_products(wh, [dt.date(2024, 1, 1)])
    assert wh.table(CURATED_SALES_TABLE).count() == 0
    assert wh.table(PRODUCT_TABLE).count() == 0


def test_ingesting_twice_then_curating_once_equals_one_run(spark):
    txn = sales_landing(spark, [("t1", "C1", "P", 1, 1.0, TS), ("t1", "C1", "P", 1, 1.0, TS)])
    cat = catalog_landing(spark, [("P", "p", "K", "1")])
    wh = daily.fresh_warehouse(spark, "twice")
    daily.ingest_transactions(wh, txn, [DAY])
    daily.ingest_transactions(wh, txn, [DAY])
    daily.ingest_catalog(wh, cat, [DAY])
    daily.curate_transactions(wh, [DAY])
    daily.curate_products(wh, [DAY])
    assert wh.table(RAW_SALES_TABLE).count() == 4
    assert wh.table(CURATED_SALES_TABLE).count() == 1


def test_full_load_in_empty_database_reprices(spark):
    txn = sales_landing(spark, [("t1", "C1", "P", 1, 30.0, TS), ("t2", "C1", "P", 1, 40.0, TS)])
    cat = catalog_landing(spark, [("P", "p", "K", "50")])
    wh = daily.fresh_warehouse(spark, "r13")
    daily.run_daily_load(wh, txn, cat)
    assert [r.price for r in wh.table(PRODUCT_TABLE).collect()] == [40.0]


def test_same_named_table_elsewhere_does_not_block_creation(spark):
    other = daily.fresh_warehouse(spark, "other")
    other.ensure_table(PRODUCT_TABLE)
    wh = daily.fresh_warehouse(spark, "ours")
    assert not wh.exists(PRODUCT_TABLE)
    wh.ensure_table(PRODUCT_TABLE)
    assert wh.exists(PRODUCT_TABLE)


def test_long_sale_id_loads_with_the_other_dates(spark):
    wh, day = daily.fresh_warehouse(spark, "long"), dt.date(2024, 7, 6)
    rows = sales_landing(spark, [("t" * 129, "C1", "P", 1, 1.0, TS), ("t2", "C1", "P", 1, 1.0, TS, day)])
    assert daily.ingest_transactions(wh, rows, [DAY, day]) == []
    assert sorted(len(r.transaction_id) for r in wh.table(RAW_SALES_TABLE).collect()) == [2, 129]


def test_restart_from_a_date_neither_loses_nor_doubles(spark):
    d1, d2, d3 = dt.date(2024, 7, 1), dt.date(2024, 7, 2), dt.date(2024, 7, 3)
    txn = sales_landing(spark, [("t1", "C1", "P", 1, 1.0, TS, d1), ("t2", "C1", "P", 1, 2.0, TS, d2),
                                ("t2", "C1", "P", 1, 2.0, TS, d2), ("t3", "C1", "P", 1, 3.0, TS, d3)])
    cat = catalog_landing(spark, [("P", "p", "K", "1", d) for d in (d1, d2, d3)])
    clean = daily.fresh_warehouse(spark, "clean")
    daily.run_daily_load(clean, txn, cat)
    wh = daily.fresh_warehouse(spark, "stopped")
    daily.run_daily_load(wh, txn, cat, [d1])
    daily.ingest_transactions(wh, txn, [d2])
    daily.curate_transactions(wh, [d2])
    daily.curate_transactions(wh, [d2])
    daily.restart_daily_load(wh, txn, cat, d2)
    for name in (RAW_SALES_TABLE, CURATED_SALES_TABLE, PRODUCT_TABLE):
        assert as_set(wh.table(name)) == as_set(clean.table(name))
    daily.run_daily_load(wh, txn, cat, [d2], mode="replace")
    assert as_set(wh.table(CURATED_SALES_TABLE)) == as_set(clean.table(CURATED_SALES_TABLE))


def test_replace_empties_a_date_that_now_fails(spark):
    good = sales_landing(spark, [("t1", "C1", "P", 1, 1.0, TS)])
    bad = sales_landing(spark, [("t1", "C1", "P", 1, 1.0, "bad")])
    cat = catalog_landing(spark, [("P", "p", "K", "1")])
    wh = daily.fresh_warehouse(spark, "refail")
    daily.run_daily_load(wh, good, cat)
    daily.run_daily_load(wh, bad, cat, mode="replace")
    assert wh.table(RAW_SALES_TABLE).count() == 0
    assert wh.table(CURATED_SALES_TABLE).count() == 0


def test_rfm_recency_counts_days_to_latest_load(spark):
    m = model(spark, [("t1", "C1", "P", 2, 5.0, "2024-07-01T08:00:00"),
                      ("t2", "C1", "P", 1, None, "2024-07-03T09:00:00")], [])
    row = customer_rfm(m.sales).collect()[0]
    assert (row.active_days, row.sales, row.spend, row.recency_days) == (2, 2, 10.0, 2)
