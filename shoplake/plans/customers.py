"""Customer behaviour over the curated sales.

Customer ids are compared as stored (exact text). Amounts are units times
unit price; NULL amounts are skipped, negative ones (returns) included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import amount, calendar_month, normal_text, zero_if_null
from shoplake.operators.quantiles import approx_quantiles, exact_quantiles
from shoplake.operators.ranking import top_k
from shoplake.plans.curate import CURATED_TABLES_SQL
from shoplake.plans.model import model_at
from shoplake.plans.reports import average_order_value

# Quantiles reported for the distribution of customers' average order value.
ORDER_VALUE_PROBABILITIES = (0.5, 0.9, 0.99)
# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per non-NULL customer.

    ``recency_days`` counts days from the last purchase's date to the latest
    load date of all sales, a scalar computed once and broadcast.
    """
    latest_load = sales.agg(F.max("load_date")).scalar()
    per = (sales.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.min("timestamp").alias("first_purchase"),
                F.max("timestamp").alias("last_purchase"),
                F.count_distinct(F.to_date("timestamp")).alias("active_days"),
                F.count(F.lit(1)).alias("sales"),
                zero_if_null(F.sum(amount())).alias("spend")))
    return per.withColumn(
        "recency_days", F.date_diff(latest_load, F.to_date("last_purchase")).cast("int"))


def monthly_active_customers(sales: DataFrame) -> DataFrame:
    """Per calendar month: customers who bought, and those buying for the first time."""
    active = (sales.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
              .select("customer_id", calendar_month("timestamp").alias("month")).distinct())
    per_month = active.groupBy("month").agg(F.count(F.lit(1)).alias("active_customers"))
    first = (active.groupBy("customer_id").agg(F.min("month").alias("month"))
             .groupBy("month").agg(F.count(F.lit(1)).alias("new_customers")))
    return (per_month.join(first, "month", "left")
            .select("month", "active_customers",
                    F.coalesce("new_customers", F.lit(0)).alias("new_customers")))


def repeat_customers(sales: DataFrame) -> DataFrame:
    """One row: customers, those buying on two or more calendar days, and their share."""
    per = (sales.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count_distinct(F.to_date("timestamp")).alias("days")))
    out = per.agg(F.count(F.lit(1)).alias("customers"),
                  F.count(F.when(F.col("days") >= 2, 1)).alias("repeat_customers"))
    return out.select("customers", "repeat_customers",
                      F.try_divide(F.col("repeat_customers").cast("double"),
                                   F.col("customers")).alias("repeat_rate"))


def customer_sales_summary(sales: DataFrame) -> DataFrame:
    """Per customer (NULL one group): rows, counted ids, distinct transactions,
    spend and the average order value of :func:`average_order_value`."""
    per = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("transaction_id").alias("counted_ids"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
        zero_if_null(F.sum(amount())).alias("spend"))
    return per.withColumn("average_order", F.try_divide("spend", "counted_ids"))


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend, ties to the lower id."""
    per = (sales.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(zero_if_null(F.sum(amount())).alias("spend"), F.count(F.lit(1)).alias("sales")))
    best = top_k(per, k, [F.desc("spend"), F.asc("customer_id")], rank_col="rank")
    return best.select(F.col("rank").cast("int"), "customer_id", "spend", "sales")


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Exact nearest-rank quantiles of customers' average order values."""
    return exact_quantiles(average_order_value(sales), "average_order", ORDER_VALUE_PROBABILITIES)


def approx_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate quantiles of customers' average order values (rank error <= 0.01%)."""
    return approx_quantiles(average_order_value(sales), "average_order", ORDER_VALUE_PROBABILITIES)


def approx_distinct_customers_by_day(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers per load date (HLL++, partially aggregated)."""
    return sales.groupBy("load_date").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers_estimate"))


def average_order_value_by_month(sales: DataFrame) -> DataFrame:
    """Shop-wide average order value per calendar month of the sale."""
    per = (sales.withColumn("month", calendar_month("timestamp")).groupBy("month")
           .agg(zero_if_null(F.sum(amount())).alias("spend"),
                F.count("transaction_id").alias("counted_ids"),
                F.count_distinct("customer_id").alias("customers")))
    return per.select("month", "spend", "counted_ids",
                      F.try_divide("spend", "counted_ids").alias("average_order"), "customers")


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per first-purchase month (cohort) and months since it: how many of the
    cohort's customers bought in that month, and their share of the cohort.

    Sales are first reduced to distinct (customer, month) pairs, so a heavy
    customer contributes at most one row per month to the joins.
    """
    active = (sales.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
              .select("customer_id", calendar_month("timestamp").alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.year("month") * 12 + F.month("month")
              - F.year("cohort_month") * 12 - F.month("cohort_month"))
    counts = (active.join(first, "customer_id")
              .groupBy("cohort_month", offset.cast("int").alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since_first", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def basket_pairs_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale day and pair of categories, the customers who bought from both.

    Categories are compared by their normal form. A customer's day is one sorted
    list of distinct categories, which the catalog bounds, so pairs are formed
    without joining sales with each other and are counted before the shuffle.
    """
    bought = (sales.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
              .select("product_id", "customer_id", F.to_date("timestamp").alias("sale_date")).distinct())
    categories = (products.where(F.col("category").isNotNull())
                  .select("product_id", normal_text("category").alias("category")).distinct())
    baskets = (bought.join(categories, "product_id").groupBy("sale_date", "customer_id")
               .agg(F.array_sort(F.collect_set("category")).alias("basket")).where(F.size("basket") > 1))
    firsts = baskets.select("sale_date", "basket", F.posexplode("basket").alias("place", "category_a"))
    pairs = firsts.select("sale_date", "category_a", F.explode(
        F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("category_b"))
    return pairs.groupBy("sale_date", "category_a", "category_b").agg(F.count(F.lit(1)).alias("customers"))


def run_basket_pairs_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = model_at(spark, folder)
    return basket_pairs_by_category(m.sales, m.products)


def run_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm(model_at(spark, folder).sales)


def run_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_active_customers(model_at(spark, folder).sales)


def run_customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohort_retention(model_at(spark, folder).sales)


def run_repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_customers(model_at(spark, folder).sales)


def run_customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customer_sales_summary(model_at(spark, folder).sales)


def run_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers(model_at(spark, folder).sales)


def run_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return order_value_quantiles(model_at(spark, folder).sales)


def run_approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_value_quantiles(model_at(spark, folder).sales)


def run_approx_distinct_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_by_day(model_at(spark, folder).sales)


def run_average_order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return average_order_value_by_month(model_at(spark, folder).sales)


CUSTOMER_RFM_SQL = CURATED_TABLES_SQL + """
SELECT customer_id, MIN(timestamp) AS first_purchase, MAX(timestamp) AS last_purchase,
       COUNT(DISTINCT CAST(timestamp AS DATE)) AS active_days, COUNT(*) AS sales,
       COALESCE(SUM(quantity * price), 0.0) AS spend,
       CAST(date_diff('day', CAST(MAX(timestamp) AS DATE),
                      (SELECT MAX(load_date) FROM curated_sales)) AS INTEGER) AS recency_days
FROM curated_sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = CURATED_TABLES_SQL + """,
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', timestamp) AS DATE) AS month
    FROM curated_sales WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
),
firsts AS (SELECT customer_id, MIN(month) AS month FROM active GROUP BY customer_id)
SELECT a.month, COUNT(*) AS active_customers,
       COUNT(*) FILTER (WHERE f.month = a.month) AS new_customers
FROM active a JOIN firsts f USING (customer_id) GROUP BY a.month"""

CUSTOMER_COHORT_RETENTION_SQL = CURATED_TABLES_SQL + """,
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', timestamp) AS DATE) AS month
    FROM curated_sales WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
),
firsts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since_first,
       COUNT(*) AS customers, s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM active a JOIN firsts f USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_since_first, s.cohort_size"""

REPEAT_CUSTOMERS_SQL = CURATED_TABLES_SQL + """,
per AS (
    SELECT customer_id, COUNT(DISTINCT CAST(timestamp AS DATE)) AS days
    FROM curated_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE days >= 2) AS repeat_customers,
       COUNT(*) FILTER (WHERE days >= 2) / NULLIF(COUNT(*), 0) AS repeat_rate
FROM per"""

CUSTOMER_SALES_SUMMARY_SQL = CURATED_TABLES_SQL + """
SELECT customer_id, COUNT(*) AS rows, COUNT(transaction_id) AS counted_ids,
       COUNT(DISTINCT transaction_id) AS distinct_transactions,
       COALESCE(SUM(quantity * price), 0.0) AS spend,
       COALESCE(SUM(quantity * price), 0.0) / NULLIF(COUNT(transaction_id), 0) AS average_order
FROM curated_sales GROUP BY customer_id"""

TOP_CUSTOMERS_SQL = CURATED_TABLES_SQL + """,
per AS (
    SELECT customer_id, COALESCE(SUM(quantity * price), 0.0) AS spend, COUNT(*) AS sales
    FROM curated_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, spend, sales
FROM per ORDER BY spend DESC, customer_id LIMIT 10"""

ORDER_VALUE_QUANTILES_SQL = CURATED_TABLES_SQL + """,
aov AS (
    SELECT COALESCE(SUM(quantity * price), 0.0) / NULLIF(COUNT(transaction_id), 0) AS v
    FROM curated_sales GROUP BY customer_id
),
vals AS (SELECT v, row_number() OVER (ORDER BY v) AS r, COUNT(*) OVER () AS n
         FROM aov WHERE v IS NOT NULL),
ps AS (SELECT unnest([0.5, 0.9, 0.99]) AS p)
SELECT CAST(ps.p AS DOUBLE) AS p,
       (SELECT v FROM vals WHERE r = CEIL(CAST(ps.p AS DECIMAL(10, 4)) * n)) AS value
FROM ps"""

APPROX_DISTINCT_CUSTOMERS_BY_DAY_SQL = CURATED_TABLES_SQL + """
SELECT load_date, COUNT(DISTINCT customer_id) AS customers_estimate
FROM curated_sales GROUP BY load_date"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = CURATED_TABLES_SQL + """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month,
       COALESCE(SUM(quantity * price), 0.0) AS spend, COUNT(transaction_id) AS counted_ids,
       COALESCE(SUM(quantity * price), 0.0) / NULLIF(COUNT(transaction_id), 0) AS average_order,
       COUNT(DISTINCT customer_id) AS customers
FROM curated_sales GROUP BY 1"""

BASKET_PAIRS_BY_CATEGORY_SQL = CURATED_TABLES_SQL + r""",
bought AS (SELECT DISTINCT CAST(s.timestamp AS DATE) AS sale_date, s.customer_id,
                  lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) AS category
           FROM curated_sales s JOIN products p USING (product_id)
           WHERE s.customer_id IS NOT NULL AND s.timestamp IS NOT NULL AND p.category IS NOT NULL)
SELECT sale_date, a.category AS category_a, b.category AS category_b, COUNT(*) AS customers
FROM bought a JOIN bought b USING (sale_date, customer_id)
WHERE a.category < b.category GROUP BY ALL"""
