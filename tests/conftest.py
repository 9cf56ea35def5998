"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shoplake.session import build_session

LANDING_TXN_DDL = ("transaction_id STRING, customer_id STRING, product_id STRING, quantity INT, "
                   "price DOUBLE, timestamp STRING, load_date DATE, source_file STRING")
LANDING_CATALOG_DDL = ("product_id STRING, product_name STRING, category STRING, price STRING, "
                       "load_date DATE, source_file STRING")
DAY = dt.date(2024, 7, 5)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            conf={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def sales_landing(spark, rows):
    """Landing sale records from tuples
    (transaction_id, customer_id, product_id, quantity, price, timestamp[, load_date[, file]])."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 6:
            r = r + (DAY,)
        if len(r) == 7:
            r = r + (f"landing/transactions/{r[6]}/s00.json",)
        full.append(r)
    return spark.createDataFrame(full, LANDING_TXN_DDL)


def catalog_landing(spark, rows):
    """Landing catalog rows from tuples (product_id, name, category, price text[, load_date[, file]])."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 4:
            r = r + (DAY,)
        if len(r) == 5:
            r = r + (f"landing/catalog/{r[4]}/s00.csv",)
        full.append(r)
    return spark.createDataFrame(full, LANDING_CATALOG_DDL)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())
