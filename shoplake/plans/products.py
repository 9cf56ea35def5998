"""Product analyses: returns, sales summaries, listings and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import amount, zero_if_null
from shoplake.operators.ranking import top_k
from shoplake.plans.curate import CURATED_TABLES_SQL, observed_price_range
from shoplake.plans.model import model_at

# Number of products listed by the quick revenue ranking.
DASHBOARD_TOP_PRODUCTS = 20


def product_returns(sales: DataFrame) -> DataFrame:
    """Per product (NULL one group): units sold, units returned (negative
    quantities) and returned over sold, NULL when nothing sold."""
    q = F.col("quantity")
    per = sales.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("sold_units"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("returned_units"))
    return per.withColumn("return_rate", F.try_divide(F.col("returned_units").cast("double"),
                                                      F.col("sold_units")))


def product_sales_summary(sales: DataFrame) -> DataFrame:
    """Per sold product, from the sales alone (each sale counted once)."""
    return sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("long").alias("units"),
        zero_if_null(F.sum(amount())).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))


def new_listings_by_date(products: DataFrame) -> DataFrame:
    """Per load date of the product table: rows, distinct listed products and
    products listed for the first time that date."""
    per_date = products.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("product_id").alias("listed_products"))
    first = (products.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.min("load_date").alias("load_date"))
             .groupBy("load_date").agg(F.count(F.lit(1)).alias("new_products")))
    return (per_date.join(first, "load_date", "left")
            .select("load_date", "rows", "listed_products",
                    F.coalesce("new_products", F.lit(0)).alias("new_products")))


def product_price_history(products: DataFrame) -> DataFrame:
    """One row per period in which a product's price stayed the same.

    A product's price on a date is its highest price that date. The window
    runs over one row per product and date, so a product's partition holds
    at most one row per load date however many sales or listings it has.
    """
    daily = (products.where(F.col("product_id").isNotNull())
             .groupBy("product_id", "load_date").agg(F.max("price").alias("price")))
    by_date = Window.partitionBy("product_id").orderBy("load_date")
    changes = (daily.withColumn("prev", F.lag("price").over(by_date))
               .where(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col("price"))))
    periods = changes.withColumn("valid_to", F.lead("load_date").over(by_date))
    return periods.select("product_id", F.col("load_date").alias("valid_from"), "valid_to",
                          "price", F.col("valid_to").isNull().alias("is_current"))


def approx_top_products(sales: DataFrame, k: int = DASHBOARD_TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products with the highest revenue in the sales alone.

    One partially aggregated pass gives every product's revenue exactly (it
    costs the same as a sketch in Spark: one row per product and task is all
    that is shuffled), and a top-k keeps k rows per task. The estimates are
    therefore exact, well inside the dashboard's error budget.
    """
    per = (sales.where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(zero_if_null(F.sum(amount())).alias("revenue_estimate")))
    best = top_k(per, k, [F.desc("revenue_estimate"), F.asc("product_id")], rank_col="rank")
    return best.select(F.col("rank").cast("int"), "product_id", "revenue_estimate")


def run_product_returns(spark: SparkSession, folder: str) -> DataFrame:
    return product_returns(model_at(spark, folder).sales)


def run_product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return product_sales_summary(model_at(spark, folder).sales)


def run_new_listings_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return new_listings_by_date(model_at(spark, folder).products)


def run_product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return product_price_history(model_at(spark, folder).products)


def run_observed_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return observed_price_range(model_at(spark, folder).sales)


def run_approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products(model_at(spark, folder).sales)


PRODUCT_RETURNS_SQL = CURATED_TABLES_SQL + """
SELECT product_id,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
       CAST(COALESCE(-SUM(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       COALESCE(-SUM(quantity) FILTER (WHERE quantity < 0), 0)
         / NULLIF(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0), 0) AS return_rate
FROM curated_sales GROUP BY product_id"""

PRODUCT_SALES_SUMMARY_SQL = CURATED_TABLES_SQL + """
SELECT product_id, COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS units,
       COALESCE(SUM(quantity * price), 0.0) AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM curated_sales GROUP BY product_id"""

NEW_LISTINGS_BY_DATE_SQL = CURATED_TABLES_SQL + """,
firsts AS (SELECT product_id, MIN(load_date) AS d FROM products
           WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT load_date, COUNT(*) AS rows, COUNT(DISTINCT product_id) AS listed_products,
       (SELECT COUNT(*) FROM firsts WHERE d = p.load_date) AS new_products
FROM products p GROUP BY load_date"""

PRODUCT_PRICE_HISTORY_SQL = CURATED_TABLES_SQL + """,
daily AS (SELECT product_id, load_date, MAX(price) AS price FROM products
          WHERE product_id IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY load_date) AS prev
           FROM daily),
changes AS (SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM price)
SELECT product_id, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY product_id ORDER BY load_date) AS valid_to, price,
       lead(load_date) OVER (PARTITION BY product_id ORDER BY load_date) IS NULL AS is_current
FROM changes"""

APPROX_TOP_PRODUCTS_SQL = CURATED_TABLES_SQL + """,
per AS (SELECT product_id, COALESCE(SUM(quantity * price), 0.0) AS revenue_estimate
        FROM curated_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY revenue_estimate DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue_estimate
FROM per ORDER BY revenue_estimate DESC, product_id LIMIT 20"""
