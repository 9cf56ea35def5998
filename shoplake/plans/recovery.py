"""Loading the dates whose batch failed.

A daily load rejects a whole batch for one value that cannot be converted. This job
loads such dates after all: event times whose meaning is certain are repaired, and the
records that remain unconvertible go to the quarantine tables as they were landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import daily
from shoplake.plans.curate import CURATED_TABLES_SQL
from shoplake.plans.ingest import (
    catalog_row_rejected,
    rejected_catalog_batches,
    rejected_sales_batches,
    sale_record_rejected,
    typed_catalog,
    typed_sales,
)
from shoplake.plans.quality import catalog_rejection_reasons
from shoplake.schemas import (
    CATALOG_QUARANTINE_TABLE,
    CURATED_SALES_TABLE,
    RAW_CATALOG_TABLE,
    RAW_SALES_TABLE,
    SALES_QUARANTINE_TABLE,
)
from shoplake.sources.landing import read_landing_table
from shoplake.sources.warehouse import Warehouse

# Year, month, day, hour, minute and second, with a T or one space between date and time.
_LOOSE_EVENT_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def repaired_event_time(text: Column | str) -> Column:
    """The event time text with leading zeros and the ``T`` put in where only these
    are missing; any other text as it is."""
    t = F.col(text) if isinstance(text, str) else text
    year, month, day, hour, minute, second = (F.lpad(F.regexp_extract(t, _LOOSE_EVENT_TIME, k), 4 if k == 1 else 2, "0") for k in range(1, 7))
    whole = F.concat(F.concat_ws("-", year, month, day), F.lit("T"), F.concat_ws(":", hour, minute, second))
    return F.when(t.rlike(_LOOSE_EVENT_TIME), whole).otherwise(t)


def recover_failed_dates(wh: Warehouse, txn_landing: DataFrame, catalog_landing: DataFrame) -> list[dt.date]:
    """Load every date whose sales or catalog batch the daily load rejects.

    Their rows in the raw, quarantine and curated tables are replaced, so the job can
    be run again, and other dates stay as they are. A recovered date's products are
    curated again, since its sales now count for their prices. Returns the dates whose
    sales were recovered.
    """
    sales_dates, catalog_dates = (sorted(r.load_date for r in batches.collect() if r.load_date is not None)
                                  for batches in (rejected_sales_batches(txn_landing), rejected_catalog_batches(catalog_landing)))
    if sales_dates:
        landed = txn_landing.where(F.col("load_date").isin(sales_dates)).withColumns(
            {"landed_time": F.col("timestamp"), "timestamp": repaired_event_time("timestamp")})
        bad = sale_record_rejected(landed)
        wh.write(RAW_SALES_TABLE, typed_sales(landed.where(~bad)), sales_dates, "replace")
        wh.write(SALES_QUARANTINE_TABLE, landed.where(bad).withColumns({"timestamp": F.col("landed_time"), "reason": F.lit("bad_timestamp")}),
                 sales_dates, "replace")
        daily.curate_transactions(wh, sales_dates, "replace")
    if catalog_dates:
        rows = catalog_landing.where(F.col("load_date").isin(catalog_dates))
        bad = catalog_row_rejected(rows)
        wh.write(RAW_CATALOG_TABLE, typed_catalog(rows.where(~F.coalesce(bad, F.lit(False)))), catalog_dates, "replace")
        wh.write(CATALOG_QUARANTINE_TABLE, rows.where(bad).withColumn("reasons", catalog_rejection_reasons(rows)), catalog_dates, "replace")
    if sales_dates or catalog_dates:
        daily.curate_products(wh, sorted({*sales_dates, *catalog_dates}), "replace")
    return sales_dates


def run_recover_failed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Curated sales of the dates that a full daily load rejected, after their recovery."""
    txn, catalog = (read_landing_table(spark, folder, n) for n in ("txn_landing", "catalog_landing"))
    wh = daily.fresh_warehouse(spark, "recovery")
    daily.run_daily_load(wh, txn, catalog)
    return wh.rows_for_dates(CURATED_SALES_TABLE, recover_failed_dates(wh, txn, catalog))


RECOVER_FAILED_DATES_SQL = CURATED_TABLES_SQL + r""",
pieces AS (
    SELECT *, regexp_extract(timestamp, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                             ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM txn_landing WHERE load_date IN (SELECT load_date FROM rejected_sales_dates)
),
read AS (
    SELECT *, try_strptime(concat(p.y, '-', p.mo, '-', p.d, ' ', p.h, ':', p.mi, ':', p.s), '%Y-%m-%d %H:%M:%S') AS event_time
    FROM pieces
)
SELECT DISTINCT transaction_id, customer_id, product_id, quantity, price, CAST(event_time AS TIMESTAMP) AS timestamp, load_date
FROM read WHERE timestamp IS NULL OR event_time IS NOT NULL"""
