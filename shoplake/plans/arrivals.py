"""Loading files by the day they arrive.

The run of a day loads the files that arrived on it and stamps that day on every
row. It owns these rows: run again, for instance after a crash or when another file
arrived in the evening, it puts the day's files in place of what it loaded before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import batch_date
from shoplake.plans.ingest import catalog_row_rejected, sale_record_rejected, typed_catalog, typed_sales
from shoplake.schemas import RAW_CATALOG_TABLE, RAW_SALES_TABLE
from shoplake.sources.arrivals import files_under, listed_files, read_arrived_catalog, read_arrived_sales
from shoplake.sources.warehouse import Warehouse

#: Names these runs among the loads of a date.
LOAD_ID = "arrivals"


@dataclass(frozen=True)
class ArrivalResult:
    """Files that were loaded, and those left out for a value that cannot be converted."""

    loaded: list[str]
    rejected: list[str]


def whole_files(records: DataFrame, rejected: Column) -> tuple[DataFrame, list[str]]:
    """The records of files without a rejected one, and the names of the other files."""
    bad = sorted(r.source_file for r in records.where(rejected).select("source_file").distinct().collect())
    return records.where(~F.col("source_file").isin(bad)) if bad else records, bad


def load_arrived_files(wh: Warehouse, landing_root: str, manifest: DataFrame,
                       run_dates: dt.date | Sequence[dt.date]) -> ArrivalResult:
    """Load the files under ``landing_root`` that arrived on ``run_dates`` into the raw tables.

    ``manifest`` has ``file_name``, ``framing`` (``json_array``, ``json_lines`` or ``csv``)
    and ``arrived_at`` of each file. Its day is the load date of the file's rows; dates
    in paths do not matter. A file with a value that cannot be converted is left out
    whole, while others load; a file that cannot be read in its framing, or a CSV file
    without one of the columns, fails the run before anything is written. Several
    dates, as in a backfill, go through together and give the same tables.
    """
    dates = [run_dates] if isinstance(run_dates, dt.date) else sorted(set(run_dates))
    arrived = manifest.withColumn("load_date", batch_date("arrived_at")).where(F.col("load_date").isin(dates))
    files, _ = listed_files(files_under(wh.spark, landing_root), landing_root, arrived)
    sale_files, catalog_files = ([f for f in files if (f.framing == "csv") == csv] for csv in (False, True))

    sales, catalog = read_arrived_sales(wh.spark, sale_files), read_arrived_catalog(wh.spark, catalog_files)
    sales, bad_sales = whole_files(sales, sale_record_rejected(sales))
    catalog, bad_catalog = whole_files(catalog, catalog_row_rejected(catalog))
    wh.write(RAW_SALES_TABLE, typed_sales(sales), dates, load_id=LOAD_ID)
    wh.write(RAW_CATALOG_TABLE, typed_catalog(catalog), dates, load_id=LOAD_ID)
    bad = {*bad_sales, *bad_catalog}
    return ArrivalResult(sorted({f.name for f in files} - bad), sorted(bad))


def both_raw_tables(wh: Warehouse) -> DataFrame:
    """All rows of the two raw tables, marked by ``feed``; columns that a feed lacks are NULL."""
    sales = wh.table(RAW_SALES_TABLE).withColumn("feed", F.lit("transactions"))
    catalog = wh.table(RAW_CATALOG_TABLE).withColumn("feed", F.lit("catalog"))
    return sales.unionByName(catalog, allowMissingColumns=True).select(
        "feed", "transaction_id", "customer_id", "product_id", "product_name", "category", "quantity", "price", "timestamp", "load_date")


#: The same rows from the landing tables, for tests: each file is dated by its arrival and loads whole or not at all.
LOAD_FILES_BY_RUN_DATE_SQL = r"""
WITH sales AS (
    SELECT t.*, f.arrived_at, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS event_time,
           timestamp IS NOT NULL AND (event_time IS NULL OR NOT regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')) AS bad
    FROM txn_landing t JOIN landing_files f ON f.file_name = t.source_file
),
catalog AS (
    SELECT c.*, f.arrived_at,
           (price IS NOT NULL AND price <> 'invalid_price' AND NOT regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           OR coalesce(greatest(length(product_id), length(product_name), length(category)), 0) > 128 AS bad
    FROM catalog_landing c JOIN landing_files f ON f.file_name = c.source_file
)
SELECT 'transactions' AS feed, transaction_id, customer_id, product_id, NULL AS product_name, NULL AS category,
       quantity, price, CAST(event_time AS TIMESTAMP) AS timestamp, CAST(arrived_at AS DATE) AS load_date
FROM sales WHERE source_file NOT IN (SELECT source_file FROM sales WHERE bad)
UNION ALL
SELECT 'catalog', NULL, NULL, product_id, product_name, category, NULL,
       CASE WHEN price = 'invalid_price' THEN 0.0 ELSE TRY_CAST(price AS DOUBLE) END, NULL, CAST(arrived_at AS DATE)
FROM catalog WHERE source_file NOT IN (SELECT source_file FROM catalog WHERE bad)"""
