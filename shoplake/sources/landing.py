"""Landing data as tables: records already extracted from landed files.

A landing folder holds three Parquet tables: ``txn_landing`` (one row per
transaction record with its ``load_date`` and ``source_file``),
``catalog_landing`` (one row per catalog line, price as text) and
``landing_files`` (the manifest: one row per landed file with its feed,
framing, load date and arrival time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("txn_landing", "catalog_landing", "landing_files")


def read_landing_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table from ``folder``; filters and column selections
    applied later are pushed into the Parquet scan."""
    if name not in LANDING_TABLES:
        raise ValueError(f"unknown landing table {name!r}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
