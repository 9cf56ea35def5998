"""Stock classes: which products carry the revenue, and how steady their demand is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import amount, zero_if_null
from shoplake.operators.running import sum_above
from shoplake.plans.model import model_at
from shoplake.plans.settled import WEEKLY_DEMAND_TABLES_SQL, settled_sales, weekly_product_demand

# Products belong to A until those above them hold 80% of the revenue, then to B until 95%.
A_SHARE, B_SHARE = 0.8, 0.95


def stock_classes(settled: DataFrame) -> DataFrame:
    """One row per product of the settled sales, with its class and the variation of its weekly demand.

    ``share_above`` is the part of all revenue that products with a higher revenue
    hold; a revenue below 0 counts as 0, and without revenue it is NULL and the class C.
    ``demand_variation`` is the standard deviation of a product's weekly units over
    their mean, without the current week; NULL where the mean is not above 0.
    """
    revenue = (settled.where(F.col("product_id").isNotNull()).groupBy("product_id")
               .agg(F.round(zero_if_null(F.sum(amount())), 2).alias("revenue"))
               # Decimals, so that a sum does not depend on the order of its terms.
               .withColumn("worth", F.greatest(F.col("revenue"), F.lit(0.0)).cast("decimal(25,2)")))
    shares = sum_above(revenue, "worth", "worth").select(
        "worth", F.try_divide(F.col("above").cast("double"), F.col("total").cast("double")).alias("share_above"))
    current = F.trunc(settled.agg(F.max("load_date")).scalar(), "week")
    demand = (weekly_product_demand(settled).where(F.col("week_start") < current).groupBy("product_id")
              .agg(F.avg("units").alias("mean"), F.stddev_pop("units").alias("deviation"))
              .select("product_id", F.when(F.col("mean") > 0, F.col("deviation") / F.col("mean")).alias("demand_variation")))
    stock_class = F.when(F.col("share_above") < A_SHARE, "A").when(F.col("share_above") < B_SHARE, "B").otherwise("C")
    return (revenue.join(shares, "worth").join(demand, "product_id", "left")
            .select("product_id", "revenue", "share_above", stock_class.alias("stock_class"), "demand_variation"))


def run_stock_classes(spark: SparkSession, folder: str) -> DataFrame:
    model = model_at(spark, folder)
    return stock_classes(settled_sales(model.sales, model.products).checkpoint())


STOCK_CLASSES_SQL = WEEKLY_DEMAND_TABLES_SQL + """,
revenues AS (SELECT product_id, ROUND(COALESCE(SUM(quantity * price), 0.0), 2) AS revenue
             FROM settled WHERE product_id IS NOT NULL GROUP BY ALL),
worths AS (SELECT *, GREATEST(revenue, 0)::DECIMAL(25, 2) AS worth FROM revenues),
shares AS (SELECT product_id, revenue,
                  COALESCE(SUM(worth) OVER (ORDER BY worth DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0)::DOUBLE
                  / NULLIF(SUM(worth) OVER (), 0)::DOUBLE AS share_above FROM worths),
variations AS (SELECT product_id, CASE WHEN AVG(units) > 0 THEN STDDEV_POP(units) / AVG(units) END AS demand_variation
               FROM expected WHERE week_start < (SELECT date_trunc('week', MAX(load_date)) FROM settled) GROUP BY ALL)
SELECT product_id, revenue, share_above,
       CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS stock_class, demand_variation
FROM shares LEFT JOIN variations USING (product_id)"""
