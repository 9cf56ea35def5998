"""Sales over time: per load date, per event day and per hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import amount, zero_if_null
from shoplake.plans.curate import CURATED_TABLES_SQL
from shoplake.plans.model import model_at


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Per load date of the curated sales: rows, revenue and distinct customers."""
    return sales.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("sales"),
        zero_if_null(F.sum(amount())).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))


def revenue_by_event_day(sales: DataFrame) -> DataFrame:
    """Per calendar day of the sale (NULL for unknown times): rows, revenue,
    and rows loaded more than one day after that day."""
    day = F.to_date("timestamp")
    return (sales.withColumn("event_day", day).groupBy("event_day").agg(
        F.count(F.lit(1)).alias("sales"),
        zero_if_null(F.sum(amount())).alias("revenue"),
        F.count(F.when(F.date_diff("load_date", "event_day") > 1, 1)).alias("late_sales")))


def sales_by_hour_of_day(sales: DataFrame) -> DataFrame:
    """Per hour of the day (0-23, no zone shift): rows, revenue, customers."""
    return (sales.where(F.col("timestamp").isNotNull())
            .groupBy(F.hour("timestamp").cast("int").alias("hour")).agg(
                F.count(F.lit(1)).alias("sales"),
                zero_if_null(F.sum(amount())).alias("revenue"),
                F.count_distinct("customer_id").alias("customers")))


def run_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue(model_at(spark, folder).sales)


def run_revenue_by_event_day(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_event_day(model_at(spark, folder).sales)


def run_sales_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_hour_of_day(model_at(spark, folder).sales)


DAILY_REVENUE_SQL = CURATED_TABLES_SQL + """
SELECT load_date, COUNT(*) AS sales, COALESCE(SUM(quantity * price), 0.0) AS revenue,
       COUNT(DISTINCT customer_id) AS customers
FROM curated_sales GROUP BY load_date"""

REVENUE_BY_EVENT_DAY_SQL = CURATED_TABLES_SQL + """
SELECT CAST(timestamp AS DATE) AS event_day, COUNT(*) AS sales,
       COALESCE(SUM(quantity * price), 0.0) AS revenue,
       COUNT(*) FILTER (WHERE load_date - CAST(timestamp AS DATE) > 1) AS late_sales
FROM curated_sales GROUP BY 1"""

SALES_BY_HOUR_OF_DAY_SQL = CURATED_TABLES_SQL + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, COUNT(*) AS sales,
       COALESCE(SUM(quantity * price), 0.0) AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM curated_sales WHERE timestamp IS NOT NULL GROUP BY 1"""
