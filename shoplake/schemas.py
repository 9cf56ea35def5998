"""Column lists, reader schemas and table definitions of the data model.

Every column is nullable and no table declares a key: the landing feeds are
dirty on purpose and the pipeline keeps what it cannot prove wrong.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six business columns of a sale record, in table order.
SALE_RECORD_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "quantity", "price", "timestamp",
)
# Raw and curated sales tables: the record plus the batch date.
SALES_COLUMNS = SALE_RECORD_COLUMNS + ("load_date",)

# The four business columns of a catalog row, in table order.
CATALOG_RECORD_COLUMNS = ("product_id", "product_name", "category", "price")
# Raw catalog and product tables: the row plus the batch date.
CATALOG_COLUMNS = CATALOG_RECORD_COLUMNS + ("load_date",)

# Typed schema of the raw and curated sales tables.
SALES_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("load_date", T.DateType()),
])

# Typed schema of the raw catalog and product tables.
CATALOG_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("load_date", T.DateType()),
])

# Declared schema for reading landed transaction files (JSON). The event time
# stays text so that the loader, not the reader, decides what is valid.
SALE_FILE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

# Longest text the warehouse tables accept in a catalog column.
MAX_TEXT_LENGTH = 128

# Warehouse table names, as the pipeline creates them in its database.
RAW_SALES_TABLE = "raw_customer_transaction"
RAW_CATALOG_TABLE = "raw_product_catalog"
CURATED_SALES_TABLE = "tnx_customer"
PRODUCT_TABLE = "mst_product"
# Landed records that could not be converted, as they were landed.
SALES_QUARANTINE_TABLE = "sales_quarantine"
CATALOG_QUARANTINE_TABLE = "catalog_quarantine"
# Partition column of every table: which load wrote the rows. Reads leave it out.
LOAD_COLUMN = "load_id"
# Partition column of tables that are updated by key: the hash part of the key. Reads leave it out.
PART_COLUMN = "hash_part"

# Most of a sale is its random id, which zstd shrinks and Spark's default codec stores as it is.
_SALES_DDL = """(
    transaction_id STRING,
    customer_id    STRING,
    product_id     STRING,
    quantity       INT,
    price          DOUBLE,
    timestamp      TIMESTAMP_NTZ,
    load_date      DATE,
    load_id        STRING
) USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (load_date, load_id)"""

_CATALOG_DDL = """(
    product_id   VARCHAR(128),
    product_name VARCHAR(128),
    category     VARCHAR(128),
    price        DOUBLE,
    load_date    DATE,
    load_id      STRING
) USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (load_date, load_id)"""

_SALES_QUARANTINE_DDL = """(
    transaction_id STRING,
    customer_id    STRING,
    product_id     STRING,
    quantity       INT,
    price          DOUBLE,
    timestamp      STRING,
    source_file    STRING,
    reason         STRING,
    load_date      DATE,
    load_id        STRING
) USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (load_date, load_id)"""

_CATALOG_QUARANTINE_DDL = """(
    product_id   STRING,
    product_name STRING,
    category     STRING,
    price        STRING,
    source_file  STRING,
    reasons      ARRAY<STRING>,
    load_date    DATE,
    load_id      STRING
) USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (load_date, load_id)"""

# Column definitions of each warehouse table, used by CREATE TABLE IF NOT EXISTS.
TABLE_DDL = {
    RAW_SALES_TABLE: _SALES_DDL,
    CURATED_SALES_TABLE: _SALES_DDL,
    RAW_CATALOG_TABLE: _CATALOG_DDL,
    PRODUCT_TABLE: _CATALOG_DDL,
    SALES_QUARANTINE_TABLE: _SALES_QUARANTINE_DDL,
    CATALOG_QUARANTINE_TABLE: _CATALOG_QUARANTINE_DDL,
}
