"""Settled sales and what builds on them: price changes and weekly demand.

A settled sale is a transaction in its latest correction, counted once, with
the details of its product as they stood when it was loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.curate import CURATED_TABLES_SQL
from shoplake.plans.model import SalesModel, model_at
from shoplake.plans.products import product_price_history

# Weeks whose mean is the demand expected of the next one.
WEEKS_AVERAGED = 4


def latest_until(keys: DataFrame, facts: DataFrame, value: str) -> DataFrame:
    """For each ``(product_id, load_date)`` of ``keys``, the ``value`` of the
    product's latest fact up to that date, NULL without one.

    ``facts`` has one row per product and date, and ``keys`` is reduced to that
    first, so the window sees a few rows per load date even of a product that
    holds most of the sales.
    """
    on = ["product_id", "load_date"]
    until = Window.partitionBy("product_id").orderBy("load_date")
    wanted = keys.where(F.col("product_id").isNotNull()).select(*on).distinct().withColumn("wanted", F.lit(True))
    return (wanted.join(facts.select(*on, value), on, "full")
            .withColumn(value, F.last(value, ignorenulls=True).over(until))
            .where("wanted").drop("wanted"))


def settled_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row per transaction id: its latest version and the product's details.

    A version dates from its first load, so a file sent again never revives an
    old one. Ties go to the highest values, details to the highest price.
    """
    version = ["transaction_id", "customer_id", "product_id", "quantity", "price", "timestamp"]
    versions = (sales.where(F.col("transaction_id").isNotNull())
                .groupBy(*version).agg(F.min("load_date").alias("load_date")))
    latest = F.max(F.struct("load_date", "quantity", "price", "timestamp", "product_id", "customer_id"))
    settled = (versions.groupBy("transaction_id").agg(latest.alias("v"))
               .select("transaction_id", "v.customer_id", "v.product_id", "v.quantity", "v.price",
                       "v.timestamp", "v.load_date"))
    best = F.min(F.struct((-F.col("price")).alias("minus_price"),
                          F.col("product_name").isNull().alias("no_name"), "product_name",
                          F.col("category").isNull().alias("no_category"), "category"))
    details = (products.where(F.col("product_id").isNotNull())
               .groupBy("product_id", "load_date").agg(best.alias("details")))
    return (settled.join(latest_until(settled, details, "details"), ["product_id", "load_date"], "left")
            .select(*version, "load_date", "details.product_name", "details.category",
                    F.abs("details.minus_price").alias("product_price")))


def price_change_effect(settled: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per day in the periods before and after each price change.

    Days are the dates on which any sale was loaded: a date whose load failed
    counts for no product. NULL for a period without such days.
    """
    periods = product_price_history(products)
    units = (settled.where(F.col("product_id").isNotNull())
             .groupBy("product_id", "load_date").agg(F.sum("quantity").alias("units")))
    starts = periods.select("product_id", F.col("valid_from").alias("load_date"), "valid_from")
    sold = (units.join(latest_until(units, starts, "valid_from"), ["product_id", "load_date"])
            .groupBy("product_id", "valid_from").agg(F.sum("units").alias("units")))
    # As many dates as the calendar has.
    loaded = settled.agg(F.collect_set("load_date")).scalar()
    inside = lambda day: (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    rated = (periods.join(sold, ["product_id", "valid_from"], "left").withColumn("loaded", loaded)
             .withColumn("rate", F.try_divide(F.coalesce("units", F.lit(0)).cast("double"),
                                              F.size(F.filter("loaded", inside)))))
    by_date = Window.partitionBy("product_id").orderBy("valid_from")
    return (rated.withColumn("before", F.lag(F.struct("price", "rate")).over(by_date))
            .where(F.col("before").isNotNull())
            .select("product_id", F.col("valid_from").alias("changed_on"),
                    F.col("before.price").alias("old_price"), F.col("price").alias("new_price"),
                    F.col("before.rate").alias("old_units_per_day"), F.col("rate").alias("new_units_per_day")))


def weekly_product_demand(settled: DataFrame) -> DataFrame:
    """Units per product and week, and the mean of the weeks before.

    Every product has all weeks from its first sale to the week of the latest
    load, quiet ones with 0 units; sales dated after that week are left out.
    """
    current = F.trunc(settled.agg(F.max("load_date")).scalar(), "week")
    weekly = (settled.where(F.col("product_id").isNotNull() & F.col("timestamp").isNotNull())
              .withColumn("week_start", F.trunc(F.to_date("timestamp"), "week"))
              .groupBy("product_id", "week_start").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
              .withColumn("current", current).where("week_start <= current"))
    weeks = (weekly.groupBy("product_id").agg(F.min("week_start").alias("first"), F.max("current").alias("current"))
             .select("product_id", F.explode(F.expr("sequence(first, current, interval 7 days)")).alias("week_start")))
    before = Window.partitionBy("product_id").orderBy("week_start").rowsBetween(-WEEKS_AVERAGED, -1)
    return (weeks.join(weekly.drop("current"), ["product_id", "week_start"], "left")
            .withColumn("units", F.coalesce("units", F.lit(0)).cast("long"))
            .withColumn("expected_units", F.avg("units").over(before)))


def _settled(model: SalesModel) -> DataFrame:
    return settled_sales(model.sales, model.products)


def run_settled_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _settled(model_at(spark, folder))


def run_price_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    model = model_at(spark, folder)
    return price_change_effect(_settled(model), model.products)


def run_weekly_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_product_demand(_settled(model_at(spark, folder)))


SETTLED_TABLES_SQL = CURATED_TABLES_SQL + """,
versions AS (SELECT transaction_id, customer_id, product_id, quantity, price, timestamp,
                    MIN(load_date) AS load_date
             FROM curated_sales WHERE transaction_id IS NOT NULL GROUP BY ALL),
latest AS (SELECT * FROM versions QUALIFY ROW_NUMBER() OVER (
               PARTITION BY transaction_id
               ORDER BY load_date DESC, quantity DESC NULLS LAST, price DESC NULLS LAST,
                        timestamp DESC NULLS LAST, product_id DESC NULLS LAST,
                        customer_id DESC NULLS LAST) = 1),
details AS (SELECT * FROM products QUALIFY ROW_NUMBER() OVER (
                PARTITION BY product_id, load_date
                ORDER BY price DESC, product_name NULLS LAST, category NULLS LAST) = 1),
settled AS (SELECT l.transaction_id, l.customer_id, l.product_id, l.quantity, l.price, l.timestamp,
                   l.load_date, d.product_name, d.category, d.price AS product_price
            FROM latest l ASOF LEFT JOIN details d
              ON l.product_id = d.product_id AND l.load_date >= d.load_date)
"""

SETTLED_SALES_SQL = SETTLED_TABLES_SQL + "SELECT * FROM settled"

PRICE_CHANGE_EFFECT_SQL = SETTLED_TABLES_SQL + """,
prices AS (SELECT product_id, load_date, MAX(price) AS price FROM products
           WHERE product_id IS NOT NULL GROUP BY ALL),
changes AS (SELECT * FROM prices QUALIFY
                LAG(price) OVER (PARTITION BY product_id ORDER BY load_date) IS DISTINCT FROM price),
periods AS (SELECT product_id, price, load_date AS valid_from,
                   COALESCE(LEAD(load_date) OVER (PARTITION BY product_id ORDER BY load_date),
                            DATE '9999-12-31') AS valid_to FROM changes),
rates AS (SELECT *,
    (SELECT COALESCE(SUM(quantity), 0) FROM settled s WHERE s.product_id = p.product_id
        AND s.load_date >= p.valid_from AND s.load_date < p.valid_to)::DOUBLE
    / NULLIF((SELECT COUNT(DISTINCT load_date) FROM settled s
              WHERE s.load_date >= p.valid_from AND s.load_date < p.valid_to), 0) AS rate
    FROM periods p)
SELECT b.product_id, b.valid_from AS changed_on, a.price AS old_price, b.price AS new_price,
       a.rate AS old_units_per_day, b.rate AS new_units_per_day
FROM rates a JOIN rates b ON a.product_id = b.product_id AND a.valid_to = b.valid_from"""

WEEKLY_DEMAND_TABLES_SQL = SETTLED_TABLES_SQL + """,
dated AS (SELECT product_id, CAST(date_trunc('week', timestamp) AS DATE) AS week_start, quantity
          FROM settled WHERE product_id IS NOT NULL AND timestamp IS NOT NULL),
weeks AS (SELECT product_id, CAST(UNNEST(generate_series(
              MIN(week_start)::TIMESTAMP, (SELECT date_trunc('week', MAX(load_date)) FROM settled)::TIMESTAMP,
              INTERVAL 7 DAY)) AS DATE) AS week_start
          FROM dated GROUP BY product_id),
demand AS (SELECT w.product_id, w.week_start, CAST(COALESCE(SUM(d.quantity), 0) AS BIGINT) AS units
           FROM weeks w LEFT JOIN dated d USING (product_id, week_start) GROUP BY ALL),
expected AS (SELECT *, AVG(units) OVER (PARTITION BY product_id ORDER BY week_start
                                        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS expected_units
             FROM demand)
"""

WEEKLY_PRODUCT_DEMAND_SQL = WEEKLY_DEMAND_TABLES_SQL + "SELECT * FROM expected"
