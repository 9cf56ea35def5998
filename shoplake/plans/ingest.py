"""Loading landed records into the raw tables.

A load date is one batch. A batch is loaded whole or not at all: one record
that cannot be converted rejects its whole batch, and other batches still
load. These functions express that over any number of batches at once, so a
backfill of every date is a single Spark job instead of one job per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import (
    bad_event_time,
    bad_price_text,
    event_time_or_null,
    price_from_text,
    too_long,
)
from shoplake.operators.batches import failed_batches, keep_loadable_batches
from shoplake.schemas import CATALOG_COLUMNS, MAX_TEXT_LENGTH, SALES_COLUMNS


def sale_record_rejected(landing: DataFrame) -> Column:
    """True for a landed sale whose non-NULL event time is not a valid time."""
    return bad_event_time(landing["timestamp"])


def catalog_row_rejected(landing: DataFrame) -> Column:
    """True for a landed catalog row with junk price text or over-long text."""
    return (bad_price_text(landing["price"])
            | too_long(landing["product_id"], MAX_TEXT_LENGTH)
            | too_long(landing["product_name"], MAX_TEXT_LENGTH)
            | too_long(landing["category"], MAX_TEXT_LENGTH))


def typed_sales(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed sale records in the raw table's shape: columns by name, extra
    fields dropped (except those named in ``keep``), event time parsed
    (NULL stays NULL)."""
    return landing.select(
        F.col("transaction_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("product_id").cast("string"),
        F.col("quantity").cast("int"),
        F.col("price").cast("double"),
        event_time_or_null(F.col("timestamp")).alias("timestamp"),
        F.col("load_date").cast("date"),
        *keep,
    )


def typed_catalog(landing: DataFrame) -> DataFrame:
    """Landed catalog rows in the raw table's shape: sentinel price to 0.0,
    plain decimals to DOUBLE, texts unchanged."""
    return landing.select(
        F.col("product_id").cast("string"),
        F.col("product_name").cast("string"),
        F.col("category").cast("string"),
        price_from_text(F.col("price").cast("string")).alias("price"),
        F.col("load_date").cast("date"),
    )


def rejected_sales_batches(landing: DataFrame) -> DataFrame:
    """Load dates whose transaction batch fails: ``load_date`` only."""
    return failed_batches(landing, sale_record_rejected(landing))


def rejected_catalog_batches(landing: DataFrame) -> DataFrame:
    """Load dates whose catalog batch fails: ``load_date`` only."""
    return failed_batches(landing, catalog_row_rejected(landing))


def raw_sales(landing: DataFrame) -> DataFrame:
    """The raw sales table after loading every batch of ``landing`` once.

    One row per landed record of a loadable batch, repeats kept, ids and
    amounts copied unchanged.
    """
    kept = keep_loadable_batches(landing, sale_record_rejected(landing))
    return typed_sales(kept).select(*SALES_COLUMNS)


def raw_catalog(landing: DataFrame) -> DataFrame:
    """The raw catalog table after loading every batch of ``landing`` once.

    One row per landed row of a loadable batch, repeats, zero and negative
    prices kept; the sentinel becomes 0.0.
    """
    kept = keep_loadable_batches(landing, catalog_row_rejected(landing))
    return typed_catalog(kept).select(*CATALOG_COLUMNS)


# DuckDB statement of the two raw tables, used to test the Spark jobs. The
# landing tables are views named txn_landing and catalog_landing.
RAW_TABLES_SQL = r"""
rejected_sales_dates AS (
    SELECT DISTINCT load_date FROM txn_landing
    WHERE timestamp IS NOT NULL
      AND (NOT regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
           OR try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') IS NULL)
),
raw_sales AS (
    SELECT transaction_id, customer_id, product_id, quantity, price,
           CAST(try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS timestamp,
           load_date
    FROM txn_landing
    WHERE load_date NOT IN (SELECT load_date FROM rejected_sales_dates)
),
rejected_catalog_dates AS (
    SELECT DISTINCT load_date FROM catalog_landing
    WHERE (price IS NOT NULL AND price <> 'invalid_price'
           AND NOT regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
       OR length(product_id) > 128 OR length(product_name) > 128 OR length(category) > 128
),
raw_catalog AS (
    SELECT product_id, product_name, category,
           CASE WHEN price = 'invalid_price' THEN 0.0 ELSE TRY_CAST(price AS DOUBLE) END AS price,
           load_date
    FROM catalog_landing
    WHERE load_date NOT IN (SELECT load_date FROM rejected_catalog_dates)
)"""
