"""The daily load: ingest both feeds, curate sales, then curate products.

Every step works on a set of load dates in one Spark job: a daily run passes
one date, a backfill passes many, and the result is the same because each
date's work depends only on that date's rows (and, for products, that
date's curated sales). The load date is always an argument, never read from
the clock.

Steps for the dates of a run, in order:

1. ``ingest_transactions``: landed records -> raw sales; a batch with an
   unparsable event time writes nothing, other batches load.
2. ``ingest_catalog``: landed rows -> raw catalog; a batch with junk price
   text or over-long text writes nothing.
3. ``curate_transactions``: raw sales of the dates -> distinct records.
4. ``curate_products``: raw catalog and curated sales of the dates -> valid
   distinct rows repriced by the date's highest positive sale price.

``mode="append"`` adds the dates' rows; ``mode="replace"`` rewrites exactly
those dates' partitions (emptying them when a date now writes nothing), so
rerunning dates after a stop neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.curate import CURATED_TABLES_SQL, curated_sales, product_rows
from shoplake.plans.ingest import (
    rejected_catalog_batches,
    rejected_sales_batches,
    typed_catalog,
    typed_sales,
)
from shoplake.plans.reports import average_order_value, revenue_by_category, top_products
from shoplake.schemas import (
    CATALOG_COLUMNS,
    CURATED_SALES_TABLE,
    PRODUCT_TABLE,
    RAW_CATALOG_TABLE,
    RAW_SALES_TABLE,
    SALES_COLUMNS,
)
from shoplake.session import scratch_folder, unique_name
from shoplake.sources.files import read_catalog_files, read_sale_files
from shoplake.sources.landing import read_landing_table
from shoplake.sources.warehouse import Warehouse

REPORT_NAMES = ("top_products", "average_order_value", "revenue_by_category")


@dataclass
class LoadResult:
    """Load dates of a run, and the batches each feed rejected."""

    load_dates: list[dt.date]
    rejected_sales: list[dt.date] = field(default_factory=list)
    rejected_catalog: list[dt.date] = field(default_factory=list)


def _dates(load_dates: Sequence[dt.date] | dt.date) -> list[dt.date]:
    if isinstance(load_dates, dt.date):
        return [load_dates]
    return sorted(set(load_dates))


def ingest_transactions(wh: Warehouse, landing: DataFrame, load_dates, mode: str = "append") -> list[dt.date]:
    """Load the dates' landed records into the raw sales table; returns the
    rejected dates. Only the few rejected dates reach the driver."""
    dates = _dates(load_dates)
    batch = landing.where(F.col("load_date").isin(dates))
    rejected = sorted(r["load_date"] for r in rejected_sales_batches(batch).collect())
    rows = typed_sales(batch.where(~F.col("load_date").isin(rejected)) if rejected else batch)
    wh.write(RAW_SALES_TABLE, rows.select(*SALES_COLUMNS), dates, mode)
    return rejected


def ingest_catalog(wh: Warehouse, landing: DataFrame, load_dates, mode: str = "append") -> list[dt.date]:
    """Load the dates' landed catalog rows into the raw catalog table;
    returns the rejected dates."""
    dates = _dates(load_dates)
    batch = landing.where(F.col("load_date").isin(dates))
    rejected = sorted(r["load_date"] for r in rejected_catalog_batches(batch).collect())
    rows = typed_catalog(batch.where(~F.col("load_date").isin(rejected)) if rejected else batch)
    wh.write(RAW_CATALOG_TABLE, rows.select(*CATALOG_COLUMNS), dates, mode)
    return rejected


def curate_transactions(wh: Warehouse, load_dates, mode: str = "append") -> None:
    """Append (or replace) the dates' distinct raw sales records."""
    dates = _dates(load_dates)
    wh.ensure_table(RAW_SALES_TABLE)
    rows = curated_sales(wh.rows_for_dates(RAW_SALES_TABLE, dates))
    wh.write(CURATED_SALES_TABLE, rows, dates, mode)


def curate_products(wh: Warehouse, load_dates, mode: str = "append") -> None:
    """Append (or replace) the dates' valid product rows, repriced from the
    same dates' curated sales. Run after :func:`curate_transactions`."""
    dates = _dates(load_dates)
    wh.ensure_table(RAW_CATALOG_TABLE)
    wh.ensure_table(CURATED_SALES_TABLE)
    rows = product_rows(wh.rows_for_dates(RAW_CATALOG_TABLE, dates),
                        wh.rows_for_dates(CURATED_SALES_TABLE, dates))
    wh.write(PRODUCT_TABLE, rows, dates, mode)


def load_dates(wh: Warehouse, txn_landing: DataFrame, catalog_landing: DataFrame,
               dates, mode: str = "append") -> LoadResult:
    """Run the four steps, in order, for a set of load dates."""
    ds = _dates(dates)
    result = LoadResult(ds)
    result.rejected_sales = ingest_transactions(wh, txn_landing, ds, mode)
    result.rejected_catalog = ingest_catalog(wh, catalog_landing, ds, mode)
    curate_transactions(wh, ds, mode)
    curate_products(wh, ds, mode)
    return result


def load_files(wh: Warehouse, load_date: dt.date, sales_path: str, framing: str, catalog_path: str,
               mode: str = "append") -> LoadResult:
    """Load one date from its landed files: JSON sales in the given framing and
    CSV catalog rows. Every row is stamped with ``load_date``."""
    sales = read_sale_files(wh.spark, sales_path, framing).withColumn("load_date", F.lit(load_date))
    catalog = read_catalog_files(wh.spark, catalog_path).withColumn("load_date", F.lit(load_date))
    return load_dates(wh, sales, catalog, [load_date], mode)


def landed_dates(txn_landing: DataFrame, catalog_landing: DataFrame) -> list[dt.date]:
    """Distinct load dates of both feeds, ascending (one row per date reaches the driver)."""
    both = txn_landing.select("load_date").unionByName(catalog_landing.select("load_date")).distinct()
    return sorted(r["load_date"] for r in both.collect() if r["load_date"] is not None)


def run_daily_load(wh: Warehouse, txn_landing: DataFrame, catalog_landing: DataFrame,
                   dates: Sequence[dt.date] | None = None, mode: str = "append",
                   dates_per_run: int | None = None) -> list[LoadResult]:
    """Load the given dates (default: every landed date) in ascending order.

    ``dates_per_run=1`` runs the four steps date by date, as a daily
    schedule would; ``None`` runs all dates through each step at once, which
    gives the same tables with four jobs instead of four per date.
    """
    ds = _dates(dates) if dates is not None else landed_dates(txn_landing, catalog_landing)
    size = dates_per_run or max(1, len(ds))
    return [load_dates(wh, txn_landing, catalog_landing, ds[i:i + size], mode)
            for i in range(0, len(ds), size)]


def restart_daily_load(wh: Warehouse, txn_landing: DataFrame, catalog_landing: DataFrame,
                       from_date: dt.date, dates: Sequence[dt.date] | None = None,
                       dates_per_run: int | None = None) -> list[LoadResult]:
    """Resume after a stop part-way through ``from_date``: rerun it and every
    later date in replace mode, rewriting each table's partitions of those
    dates so that nothing is lost or doubled."""
    ds = _dates(dates) if dates is not None else landed_dates(txn_landing, catalog_landing)
    return run_daily_load(wh, txn_landing, catalog_landing, [d for d in ds if d >= from_date],
                          mode="replace", dates_per_run=dates_per_run)


def reports(wh: Warehouse) -> dict[str, DataFrame]:
    """The three reports over every date of the curated tables."""
    sales, products = wh.table(CURATED_SALES_TABLE), wh.table(PRODUCT_TABLE)
    return {
        "top_products": top_products(products, sales),
        "average_order_value": average_order_value(sales),
        "revenue_by_category": revenue_by_category(products, sales),
    }


def combined_reports(wh: Warehouse) -> DataFrame:
    """The three reports as one DataFrame: ``report, group_key, value``."""
    r = reports(wh)
    parts = [
        r["top_products"].select(F.lit("top_products").alias("report"),
                                 F.col("product_id").alias("group_key"),
                                 F.col("sales_volume").alias("value")),
        r["average_order_value"].select(F.lit("average_order_value").alias("report"),
                                        F.col("customer_id").alias("group_key"),
                                        F.col("average_order").alias("value")),
        r["revenue_by_category"].select(F.lit("revenue_by_category").alias("report"),
                                        F.col("category").alias("group_key"),
                                        F.col("revenue").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty database in a new folder under the checkpoint root."""
    return Warehouse(spark, unique_name(purpose), scratch_folder(spark, purpose))


def _table_after_load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A warehouse table after the steps that lead to it, over every landed date."""
    txn, catalog = (read_landing_table(spark, folder, n) for n in ("txn_landing", "catalog_landing"))
    wh, dates = fresh_warehouse(spark, "load"), landed_dates(txn, catalog)
    if name != RAW_CATALOG_TABLE:
        ingest_transactions(wh, txn, dates)
    if name in (RAW_CATALOG_TABLE, PRODUCT_TABLE):
        ingest_catalog(wh, catalog, dates)
    if name in (CURATED_SALES_TABLE, PRODUCT_TABLE):
        curate_transactions(wh, dates)
    if name == PRODUCT_TABLE:
        curate_products(wh, dates)
    return wh.table(name)


def run_ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales table after loading every landed batch once."""
    return _table_after_load(spark, folder, RAW_SALES_TABLE)


def run_ingest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog table after loading every landed batch once."""
    return _table_after_load(spark, folder, RAW_CATALOG_TABLE)


def run_curate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Curated sales table after loading and curating every landed date once."""
    return _table_after_load(spark, folder, CURATED_SALES_TABLE)


def run_curate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product table after loading and curating every landed date once."""
    return _table_after_load(spark, folder, PRODUCT_TABLE)


def run_daily_load_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed date of ``folder`` into an empty warehouse, then
    return the three reports."""
    wh = fresh_warehouse(spark, "daily")
    run_daily_load(wh, read_landing_table(spark, folder, "txn_landing"),
                   read_landing_table(spark, folder, "catalog_landing"))
    return combined_reports(wh)


# DuckDB statement of the combined reports after a full load, used to test
# the warehouse path end to end.
DAILY_LOAD_AND_REPORT_SQL = CURATED_TABLES_SQL + """,
by_product AS (
    SELECT m.product_id, COALESCE(SUM(s.quantity * s.price), 0.0) AS v
    FROM products m LEFT JOIN curated_sales s ON m.product_id = s.product_id
    GROUP BY m.product_id ORDER BY v DESC, m.product_id ASC NULLS LAST LIMIT 2
),
by_customer AS (
    SELECT customer_id, COALESCE(SUM(quantity * price), 0.0) / NULLIF(COUNT(transaction_id), 0) AS v
    FROM curated_sales GROUP BY customer_id
),
by_category AS (
    SELECT m.category, COALESCE(SUM(s.quantity * s.price), 0.0) AS v
    FROM products m LEFT JOIN curated_sales s ON m.product_id = s.product_id GROUP BY m.category
)
SELECT 'top_products' AS report, product_id AS group_key, v AS value FROM by_product
UNION ALL SELECT 'average_order_value', customer_id, v FROM by_customer
UNION ALL SELECT 'revenue_by_category', category, v FROM by_category"""
