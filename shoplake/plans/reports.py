"""Reports that pair product rows with sales: products and categories.

Pairing rule (shared by every report here): every product row (M) pairs
with every curated sale (S) of the same ``product_id``, exact text, NULL
matching nothing. A product listed n times counts each of its sales n
times; sales of products absent from M count nowhere here. The reports read
all load dates; pass one date's rows to report on a single batch.

Plans follow :mod:`shoplake.operators.pairing`: sales are reduced per
product before the join, never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import amount, calendar_month, zero_if_null
from shoplake.operators.pairing import listings_by_product, paired, sales_by_product
from shoplake.operators.ranking import top_k, top_k_per_group
from shoplake.plans.curate import CURATED_TABLES_SQL
from shoplake.plans.model import model_at

# Precision of the per-product customer sketches (2^14 buckets, about 0.8%
# relative standard error).
SKETCH_LG_K = 14


def revenue_by_product(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue of every listed product (NULL id being one group), 0.0 when unsold."""
    listed = listings_by_product(products)
    sold = sales_by_product(sales.where(F.col("product_id").isNotNull()))
    return (listed.join(sold, "product_id", "left")
            .select("product_id",
                    zero_if_null(F.col("amount") * F.col("listings")).alias("sales_volume")))


def top_products(products: DataFrame, sales: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` best-selling products by revenue (not units), ties to the lower id."""
    ranked = revenue_by_product(products, sales)
    return top_k(ranked, k, [F.desc("sales_volume"), F.asc_nulls_last("product_id")])


def average_order_value(sales: DataFrame) -> DataFrame:
    """Per customer (NULL being one group): spend over rows with a transaction id.

    The divisor counts rows with a non-NULL id, repeated ids each time; a row
    with a NULL amount still counts, a row with a NULL id adds only to the
    spend. A zero divisor gives NULL.
    """
    return (sales.groupBy("customer_id")
            .agg(zero_if_null(F.sum(amount())).alias("spend"),
                 F.count("transaction_id").alias("n"))
            .select("customer_id", F.try_divide("spend", "n").alias("average_order")))


def revenue_by_category(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue per category as stored (case and spaces distinguish, NULL is
    one category), 0.0 for categories without sales."""
    pairs = paired(products, sales, product_keys=["category"])
    return pairs.groupBy("category").agg(zero_if_null(F.sum("amount")).alias("revenue"))


def category_share_of_revenue(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all category revenue (NULL
    when that total is 0). The total is a scalar subquery, so no row moves
    to a single task."""
    rev = revenue_by_category(products, sales)
    total = rev.agg(F.sum("revenue")).scalar()
    return rev.select("category", "revenue", F.try_divide("revenue", total).alias("share"))


def top_products_per_category(products: DataFrame, sales: DataFrame, k: int = 2) -> DataFrame:
    """Per category, the ``k`` products with the highest revenue within that
    category, ties to the lower id; ``rank`` runs from 1."""
    listed = listings_by_product(products.where(F.col("product_id").isNotNull()), ["category"])
    sold = sales_by_product(sales.where(F.col("product_id").isNotNull()))
    volume = (listed.join(sold, "product_id", "left")
              .select("category", "product_id",
                      zero_if_null(F.col("amount") * F.col("listings")).alias("sales_volume")))
    best = top_k_per_group(volume, ["category"], k,
                           [F.desc("sales_volume"), F.asc("product_id")])
    return best.select("category", F.col("rank").cast("int"), "product_id", "sales_volume")


def customer_category_revenue(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue and number of pairs per customer and category having a pair."""
    pairs = paired(products, sales, product_keys=["category"], sale_keys=["customer_id"],
                   keep_unpaired=False)
    return (pairs.groupBy("customer_id", "category")
            .agg(zero_if_null(F.sum("amount")).alias("revenue"),
                 F.sum("pairs").cast("long").alias("sales")))


def customers_by_category(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Exact number of distinct customers among each category's pairs (0 when none).

    Sales are first reduced to distinct (product, customer) pairs, then
    joined to the distinct (product, category) pairs; AQE splits the join
    partition of a product bought by very many customers.
    """
    categories = products.select("category").distinct()
    buyers = (sales.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("product_id", "customer_id").distinct())
    listed = products.where(F.col("product_id").isNotNull()).select("product_id", "category").distinct()
    counted = (listed.join(buyers, "product_id").select("category", "customer_id").distinct()
               .groupBy("category").agg(F.count(F.lit(1)).alias("customers")))
    return (categories.join(counted, categories["category"].eqNullSafe(counted["category"]), "left")
            .select(categories["category"], F.coalesce(counted["customers"], F.lit(0)).alias("customers")))


def approx_distinct_customers_by_category(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Estimated distinct customers per category, from mergeable HLL sketches.

    Each product's customers become one sketch (built with map-side partial
    aggregation, so a hot product costs nothing extra); the sketches are
    joined to the product's categories and unioned per category. No
    customer-level row is ever shuffled. Categories without pairs get 0.
    """
    sketches = (sales.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
                .groupBy("product_id")
                .agg(F.hll_sketch_agg("customer_id", SKETCH_LG_K).alias("sketch")))
    listed = products.select("product_id", "category").distinct()
    merged = (listed.join(sketches, "product_id", "left").groupBy("category")
              .agg(F.hll_union_agg("sketch", True).alias("sketch")))
    return merged.select(
        "category",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("customers_estimate"))


def category_revenue_by_month(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue per category and calendar month of the sale (NULL month for
    NULL times), for groups with at least one pair."""
    dated = sales.withColumn("month", calendar_month("timestamp"))
    pairs = paired(products, dated, product_keys=["category"], sale_keys=["month"],
                   keep_unpaired=False)
    return pairs.groupBy("category", "month").agg(zero_if_null(F.sum("amount")).alias("revenue"))


def listed_vs_sold_by_category(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Per category: distinct listed products, those sold at least once, and the rest."""
    listed = products.select("category", "product_id").distinct()
    sold = sales.where(F.col("product_id").isNotNull()).select("product_id").distinct() \
        .withColumn("sold", F.lit(True))
    flagged = listed.join(sold, "product_id", "left")
    out = flagged.groupBy("category").agg(
        F.count("product_id").alias("listed_products"),
        F.count(F.when(F.col("sold") & F.col("product_id").isNotNull(), 1)).alias("sold_products"))
    return out.select("category", "listed_products", "sold_products",
                      (F.col("listed_products") - F.col("sold_products")).alias("unsold_products"))


def unlisted_product_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales of products no product row lists (a padded or lower-case
    variant of a listed id counts as unlisted); NULL ids are one group.

    Sales are aggregated per product first, then joined. This is an outer join,
    as Spark may move an anti join below the aggregation, where all sales of a
    product meet in one task."""
    per_product = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"),
        zero_if_null(F.sum(amount())).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))
    listed = (products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
              .withColumn("listed", F.lit(True)))
    return per_product.join(listed, "product_id", "left").where("listed IS NULL").drop("listed")


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Listed products with no sale on any date: listings, first listing
    date, and the category of the earliest row (lowest text, NULL last)."""
    sold = sales.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    earliest = F.min(F.struct(F.col("load_date"), F.col("category").isNull(), F.col("category")))
    out = (products.where(F.col("product_id").isNotNull())
           .join(sold, "product_id", "left_anti")
           .groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("listings"), earliest.alias("first")))
    return out.select("product_id", "listings", F.col("first.load_date").alias("first_listed"),
                      F.col("first.category").alias("category"))


# Runs over a folder of landing tables: load, curate, report.

def run_top_products(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return top_products(m.products, m.sales)


def run_revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return revenue_by_product(m.products, m.sales)


def run_average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return average_order_value(model_at(spark, folder).sales)


def run_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return revenue_by_category(m.products, m.sales)


def run_category_share_of_revenue(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return category_share_of_revenue(m.products, m.sales)


def run_top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return top_products_per_category(m.products, m.sales)


def run_customer_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return customer_category_revenue(m.products, m.sales)


def run_customers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return customers_by_category(m.products, m.sales)


def run_approx_distinct_customers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return approx_distinct_customers_by_category(m.products, m.sales)


def run_category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return category_revenue_by_month(m.products, m.sales)


def run_listed_vs_sold_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return listed_vs_sold_by_category(m.products, m.sales)


def run_unlisted_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return unlisted_product_sales(m.products, m.sales)


def run_unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return unsold_products(m.products, m.sales)


# DuckDB statements of the same reports, pairing rows one by one, used to
# test the pre-aggregated Spark plans.
REVENUE_BY_PRODUCT_SQL = CURATED_TABLES_SQL + """
SELECT m.product_id, COALESCE(SUM(s.quantity * s.price), 0.0) AS sales_volume
FROM products m LEFT JOIN curated_sales s ON m.product_id = s.product_id
GROUP BY m.product_id"""

TOP_PRODUCTS_SQL = REVENUE_BY_PRODUCT_SQL + """
ORDER BY sales_volume DESC, product_id ASC NULLS LAST LIMIT 2"""

AVERAGE_ORDER_VALUE_SQL = CURATED_TABLES_SQL + """
SELECT customer_id,
       COALESCE(SUM(quantity * price), 0.0) / NULLIF(COUNT(transaction_id), 0) AS average_order
FROM curated_sales GROUP BY customer_id"""

REVENUE_BY_CATEGORY_SQL = CURATED_TABLES_SQL + """
SELECT m.category, COALESCE(SUM(s.quantity * s.price), 0.0) AS revenue
FROM products m LEFT JOIN curated_sales s ON m.product_id = s.product_id
GROUP BY m.category"""

CATEGORY_SHARE_OF_REVENUE_SQL = CURATED_TABLES_SQL + """,
rev AS (
    SELECT m.category, COALESCE(SUM(s.quantity * s.price), 0.0) AS revenue
    FROM products m LEFT JOIN curated_sales s ON m.product_id = s.product_id
    GROUP BY m.category
)
SELECT category, revenue, revenue / NULLIF(SUM(revenue) OVER (), 0) AS share FROM rev"""

TOP_PRODUCTS_PER_CATEGORY_SQL = CURATED_TABLES_SQL + """,
vol AS (
    SELECT m.category, m.product_id, COALESCE(SUM(s.quantity * s.price), 0.0) AS sales_volume
    FROM products m LEFT JOIN curated_sales s ON m.product_id = s.product_id
    WHERE m.product_id IS NOT NULL
    GROUP BY m.category, m.product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category
                                 ORDER BY sales_volume DESC, product_id) AS rank
    FROM vol
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, sales_volume FROM ranked WHERE rank <= 2"""

CUSTOMER_CATEGORY_REVENUE_SQL = CURATED_TABLES_SQL + """
SELECT s.customer_id, m.category, COALESCE(SUM(s.quantity * s.price), 0.0) AS revenue,
       COUNT(*) AS sales
FROM products m JOIN curated_sales s ON m.product_id = s.product_id
GROUP BY s.customer_id, m.category"""

CUSTOMERS_BY_CATEGORY_SQL = CURATED_TABLES_SQL + """
SELECT m.category, COUNT(DISTINCT s.customer_id) AS customers
FROM products m LEFT JOIN curated_sales s ON m.product_id = s.product_id
GROUP BY m.category"""

CATEGORY_REVENUE_BY_MONTH_SQL = CURATED_TABLES_SQL + """
SELECT m.category, CAST(date_trunc('month', s.timestamp) AS DATE) AS month,
       COALESCE(SUM(s.quantity * s.price), 0.0) AS revenue
FROM products m JOIN curated_sales s ON m.product_id = s.product_id
GROUP BY ALL"""

LISTED_VS_SOLD_BY_CATEGORY_SQL = CURATED_TABLES_SQL + """,
sold AS (SELECT DISTINCT product_id FROM curated_sales WHERE product_id IS NOT NULL),
listed AS (SELECT DISTINCT category, product_id FROM products)
SELECT l.category, COUNT(l.product_id) AS listed_products,
       COUNT(s.product_id) AS sold_products,
       COUNT(l.product_id) - COUNT(s.product_id) AS unsold_products
FROM listed l LEFT JOIN sold s ON l.product_id = s.product_id
GROUP BY l.category"""

UNLISTED_PRODUCT_SALES_SQL = CURATED_TABLES_SQL + """
SELECT product_id, COUNT(*) AS sales, COALESCE(SUM(quantity * price), 0.0) AS revenue,
       COUNT(DISTINCT customer_id) AS customers
FROM curated_sales s
WHERE NOT EXISTS (SELECT 1 FROM products m WHERE m.product_id = s.product_id)
GROUP BY product_id"""

UNSOLD_PRODUCTS_SQL = CURATED_TABLES_SQL + """
SELECT product_id, COUNT(*) AS listings, MIN(load_date) AS first_listed,
       first(category ORDER BY load_date, category ASC NULLS LAST) AS category
FROM products m
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM curated_sales s WHERE s.product_id = m.product_id)
GROUP BY product_id"""
