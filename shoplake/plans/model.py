"""The sales model: raw, curated and product tables derived from landing data.

Reports take the curated sales (S) and product rows (M) as DataFrames, so a
caller can pass warehouse tables, one batch of them, or the in-memory result
of the loading and curation jobs over a folder of landing tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.curate import curated_sales, price_reconciliation, product_rows
from shoplake.plans.ingest import raw_catalog, raw_sales
from shoplake.sources.landing import read_landing_table


@dataclass(frozen=True)
class SalesModel:
    """The four tables of one full load, as lazy DataFrames."""

    raw_sales: DataFrame
    raw_catalog: DataFrame
    sales: DataFrame
    products: DataFrame


def model_from_landing(txn_landing: DataFrame, catalog_landing: DataFrame) -> SalesModel:
    """Load every batch once and curate every loaded date once.

    Repricing takes the highest positive sale price of a date; a maximum is
    the same over the raw rows as over their distinct rows, so the product
    rows read the raw sales and the plan shuffles the sales for the
    deduplication only once.
    """
    rs = raw_sales(txn_landing)
    rc = raw_catalog(catalog_landing)
    s = curated_sales(rs)
    return SalesModel(rs, rc, s, product_rows(rc, rs))


def model_at(spark: SparkSession, folder: str) -> SalesModel:
    """:func:`model_from_landing` over the landing tables kept in ``folder``."""
    return model_from_landing(read_landing_table(spark, folder, "txn_landing"),
                              read_landing_table(spark, folder, "catalog_landing"))


def run_price_reconciliation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Listed, observed and kept price of every valid catalog row per date."""
    m = model_at(spark, folder)
    return price_reconciliation(m.raw_catalog, m.raw_sales)
