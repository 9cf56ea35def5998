"""The shop's sample: five sales each sent four times, six catalog rows."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import catalog_landing, sales_landing

from shoplake.plans import daily
from shoplake.plans.model import model_from_landing
from shoplake.plans.reports import average_order_value, revenue_by_category, top_products
from shoplake.schemas import CURATED_SALES_TABLE, PRODUCT_TABLE, RAW_CATALOG_TABLE, RAW_SALES_TABLE

# Made-up sample sales: (id, customer, product, quantity, unit price).
SALES = [
    ("1f0e1c1a-0000-4000-8000-000000000001", "C001", "P003", 6, 150.0),
    ("1f0e1c1a-0000-4000-8000-000000000002", "C003", "P001", 10, 100.0),
    ("1f0e1c1a-0000-4000-8000-000000000003", "C001", "P001", 5, 100.0),
    ("1f0e1c1a-0000-4000-8000-000000000004", "C002", "P002", 3, 200.0),
    ("1f0e1c1a-0000-4000-8000-000000000005", "C003", "P002", 1, 200.0),
]
# Made-up sample catalog: a negative price, a missing name, the sentinel.
CATALOG = [
    ("P001", "Widget", "A", "-100.0"),
    ("P002", "Gadget", "B", "200.0"),
    ("P003", "Doohickey", "A", "150.0"),
    ("P004", None, "C", "300.0"),
    ("P005", "Gizmo", "C", "invalid_price"),
    ("P001", "Widget", "A", "100.0"),
]
DAY1 = dt.date(2024, 7, 5)
DAY2 = dt.date(2024, 7, 6)


def landing(spark, days=(DAY1,)):
    txn = sales_landing(spark, [s + (f"2024-07-0{d.day - 1}T10:00:00", d) for d in days
                                for s in SALES for _ in range(4)])
    cat = catalog_landing(spark, [c + (d,) for d in days for c in CATALOG])
    return txn, cat


def reports_of(products, sales):
    return (
        sorted((r.product_id, r.sales_volume) for r in top_products(products, sales).collect()),
        sorted((r.customer_id, r.average_order) for r in average_order_value(sales).collect()),
        sorted((r.category, r.revenue) for r in revenue_by_category(products, sales).collect()),
    )


ONE_RUN = (
    [("P001", 1500.0), ("P003", 900.0)],
    [("C001", 700.0), ("C002", 600.0), ("C003", 600.0)],
    [("A", 2400.0), ("B", 800.0), ("C", 0.0)],
)
TWO_RUNS = (
    [("P001", 6000.0), ("P003", 3600.0)],
    [("C001", 700.0), ("C002", 600.0), ("C003", 600.0)],
    [("A", 9600.0), ("B", 3200.0), ("C", 0.0)],
)


def test_in_memory_model_matches_hand_results(spark):
    txn, cat = landing(spark)
    m = model_from_landing(txn, cat)
    assert m.raw_sales.count() == 20
    assert m.raw_catalog.count() == 6
    assert m.sales.count() == 5
    assert m.products.count() == 5
    prices = dict((r.product_id, r.price) for r in m.products.collect())
    assert prices == {"P001": 100.0, "P002": 200.0, "P003": 150.0, "P004": 300.0, "P005": 0.0}
    assert reports_of(m.products, m.sales) == ONE_RUN


@pytest.mark.parametrize("dates_per_run", [None, 1])
def test_warehouse_one_run(spark, dates_per_run):
    txn, cat = landing(spark)
    wh = daily.fresh_warehouse(spark, "golden")
    daily.run_daily_load(wh, txn, cat, dates_per_run=dates_per_run)
    assert wh.table(RAW_SALES_TABLE).count() == 20
    assert wh.table(RAW_CATALOG_TABLE).count() == 6
    assert wh.table(CURATED_SALES_TABLE).count() == 5
    assert wh.table(PRODUCT_TABLE).count() == 5
    assert reports_of(wh.table(PRODUCT_TABLE), wh.table(CURATED_SALES_TABLE)) == ONE_RUN


def test_two_appending_runs_on_one_date_quadruple_revenue(spark):
    txn, cat = landing(spark)
    wh = daily.fresh_warehouse(spark, "golden2")
    daily.run_daily_load(wh, txn, cat)
    daily.run_daily_load(wh, txn, cat)
    assert wh.table(RAW_SALES_TABLE).count() == 40
    assert wh.table(CURATED_SALES_TABLE).count() == 10
    assert wh.table(PRODUCT_TABLE).count() == 10
    assert reports_of(wh.table(PRODUCT_TABLE), wh.table(CURATED_SALES_TABLE)) == TWO_RUNS


def test_same_files_on_two_dates_quadruple_revenue(spark):
    txn, cat = landing(spark, days=(DAY1, DAY2))
    m = model_from_landing(txn, cat)
    assert m.sales.count() == 10 and m.products.count() == 10
    assert reports_of(m.products, m.sales) == TWO_RUNS


def test_replace_mode_twice_equals_one_run(spark):
    txn, cat = landing(spark)
    wh = daily.fresh_warehouse(spark, "golden3")
    daily.run_daily_load(wh, txn, cat, mode="replace")
    daily.run_daily_load(wh, txn, cat, mode="replace")
    assert wh.table(RAW_SALES_TABLE).count() == 20
    assert wh.table(CURATED_SALES_TABLE).count() == 5
    assert reports_of(wh.table(PRODUCT_TABLE), wh.table(CURATED_SALES_TABLE)) == ONE_RUN


def test_combined_reports_have_three_reports(spark):
    txn, cat = landing(spark)
    wh = daily.fresh_warehouse(spark, "golden4")
    daily.run_daily_load(wh, txn, cat)
    rows = daily.combined_reports(wh).collect()
    assert {r.report for r in rows} == set(daily.REPORT_NAMES)
    assert len(rows) == 2 + 3 + 3


def test_command_line_load_and_reports(spark, tmp_path):
    from shoplake import cli

    txn, cat = landing(spark)
    landing_dir = tmp_path / "landing"
    txn.write.parquet(str(landing_dir / "txn_landing.parquet"))
    cat.write.parquet(str(landing_dir / "catalog_landing.parquet"))
    db = daily.unique_name("cli")
    location = str(tmp_path / "wh.db")
    cli.main(["daily-load", "--landing", str(landing_dir), "--database", db, "--location", location])
    cli.main(["restart", "--landing", str(landing_dir), "--database", db, "--location", location,
              "--from-date", DAY1.isoformat()])
    cli.main(["reports", "--database", db, "--location", location, "--out", str(tmp_path / "out")])
    top = spark.read.parquet(str(tmp_path / "out" / "top_products")).collect()
    assert sorted((r.product_id, r.sales_volume) for r in top) == ONE_RUN[0]
