"""Curation: deduplicated sales and repriced product rows.

Both steps work per load date and never look across dates: the same record
landed on two dates is kept once per date, and a product row is repriced
only from sales of its own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import reconcile_price
from shoplake.operators.dedup import distinct_rows
from shoplake.plans.ingest import RAW_TABLES_SQL
from shoplake.schemas import CATALOG_COLUMNS, SALES_COLUMNS


def curated_sales(raw_sales: DataFrame) -> DataFrame:
    """The curated sales table: one row per distinct record and load date.

    Rows that share a transaction id but differ in any other column all
    survive; repeats within a date collapse to one.
    """
    return distinct_rows(raw_sales, SALES_COLUMNS)


def observed_prices(curated: DataFrame) -> DataFrame:
    """Highest sale price above 0 per load date and product:
    ``load_date, product_id, observed_price``. Repeated rows do not change
    a maximum, so raw (not yet deduplicated) sales give the same result."""
    return (curated.where(F.col("price") > 0)
            .groupBy("load_date", "product_id")
            .agg(F.max("price").alias("observed_price")))


def price_reconciliation(raw_catalog: DataFrame, curated: DataFrame) -> DataFrame:
    """Each valid distinct catalog row of a date with its listed price, the
    date's highest positive sale price of the product and the price kept.

    Valid means a price of 0 or more; NULL and negative prices are dropped,
    the sentinel (already 0.0) passes. Both join sides are reduced to one
    row per key before the join, so a product that dominates the sales
    cannot skew it.
    """
    valid = distinct_rows(raw_catalog.where(F.col("price") >= 0), CATALOG_COLUMNS)
    joined = valid.join(observed_prices(curated), ["load_date", "product_id"], "left")
    return joined.select(
        "load_date", "product_id", "product_name", "category",
        F.col("price").alias("listed_price"),
        "observed_price",
        reconcile_price("observed_price", "price").alias("final_price"),
        F.col("observed_price").isNotNull().alias("repriced"),
    )


def product_rows(raw_catalog: DataFrame, curated: DataFrame) -> DataFrame:
    """The product table: valid distinct catalog rows of each date, priced by
    the date's highest positive sale price when there is one.

    Rows that the repricing makes identical all stay.
    """
    audit = price_reconciliation(raw_catalog, curated)
    return audit.select("product_id", "product_name", "category",
                        F.col("final_price").alias("price"), "load_date")


# DuckDB statement of the curated sales (S) and product rows (M), built on
# RAW_TABLES_SQL; every report's test statement starts with it.
CURATED_TABLES_SQL = "WITH" + RAW_TABLES_SQL + """,
curated_sales AS (SELECT DISTINCT * FROM raw_sales),
observed_prices AS (
    SELECT load_date, product_id, max(price) AS observed_price
    FROM curated_sales WHERE price > 0 GROUP BY load_date, product_id
),
valid_catalog AS (SELECT DISTINCT * FROM raw_catalog WHERE price >= 0),
price_audit AS (
    SELECT v.load_date, v.product_id, v.product_name, v.category, v.price AS listed_price,
           o.observed_price, COALESCE(o.observed_price, v.price) AS final_price,
           o.observed_price IS NOT NULL AS repriced
    FROM valid_catalog v
    LEFT JOIN observed_prices o ON v.load_date = o.load_date AND v.product_id = o.product_id
),
products AS (
    SELECT product_id, product_name, category, final_price AS price, load_date FROM price_audit
)
"""

CURATE_TRANSACTIONS_SQL = CURATED_TABLES_SQL + "SELECT * FROM curated_sales"
CURATE_PRODUCTS_SQL = CURATED_TABLES_SQL + "SELECT * FROM products"
INGEST_TRANSACTIONS_SQL = "WITH" + RAW_TABLES_SQL + "\nSELECT * FROM raw_sales"
INGEST_CATALOG_SQL = "WITH" + RAW_TABLES_SQL + "\nSELECT * FROM raw_catalog"
PRICE_RECONCILIATION_AUDIT_SQL = CURATED_TABLES_SQL + "SELECT * FROM price_audit"
OBSERVED_PRICE_RANGE_SQL = CURATED_TABLES_SQL + """
SELECT load_date, product_id, min(price) AS min_price, max(price) AS max_price, count(*) AS sales
FROM curated_sales WHERE price > 0 GROUP BY load_date, product_id"""


def observed_price_range(curated: DataFrame) -> DataFrame:
    """Per load date and product, the lowest and highest positive sale price
    and the number of such sales; ``max_price`` is what repricing uses."""
    return (curated.where(F.col("price") > 0)
            .groupBy("load_date", "product_id")
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.count(F.lit(1)).alias("sales")))

