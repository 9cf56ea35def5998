"""Physical plans: pruning, pushdown, pre-aggregation, top-k, no Python."""

from __future__ import annotations

from conftest import DAY, sales_landing

from shoplake.plans import daily
from shoplake.plans.model import model_at
from shoplake.plans.reports import revenue_by_category, top_products, unlisted_product_sales
from shoplake.schemas import RAW_SALES_TABLE


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_products_is_a_take_ordered(spark, data_dir):
    m = model_at(spark, f"{data_dir}/sf0.001")
    p = plan(top_products(m.products, m.sales))
    assert "TakeOrderedAndProject" in p


def test_reports_run_without_python_and_prune_columns(spark, data_dir):
    m = model_at(spark, f"{data_dir}/sf0.001")
    df = revenue_by_category(m.products, m.sales)
    p = plan(df)
    assert "PythonUDF" not in p and "EvalPython" not in p and "ArrowEvalPython" not in p
    reads = [line for line in formatted(df).split("\n") if line.startswith("ReadSchema")]
    assert reads and all("source_file" not in r for r in reads)


def test_sales_are_aggregated_before_the_pairing_join(spark, data_dir):
    m = model_at(spark, f"{data_dir}/sf0.001")
    p = plan(revenue_by_category(m.products, m.sales))
    assert p.count("partial_sum") >= 2


def test_sales_are_added_up_before_listed_products_are_taken_out(spark):
    # Ranges have a known small size, at which Spark moves an anti join below the aggregation.
    sales = spark.range(9).selectExpr("concat('P', id % 3) AS product_id", "1 AS quantity", "2.0D AS price", "'C1' AS customer_id")
    df = unlisted_product_sales(spark.range(2).selectExpr("concat('P', id) AS product_id"), sales)
    tree = df._jdf.queryExecution().optimizedPlan().toString()
    assert tree.index("Join") < tree.index("Aggregate")
    assert [tuple(r) for r in df.collect()] == [("P2", 3, 6.0, 1)]


def test_rejected_batches_are_broadcast_not_shuffled_with_the_rows(spark, data_dir):
    m = model_at(spark, f"{data_dir}/sf0.001")
    assert "BroadcastHashJoin" in plan(m.raw_sales) and "LeftAnti" in plan(m.raw_sales)


def test_reading_one_date_prunes_partitions(spark):
    wh = daily.fresh_warehouse(spark, "prune")
    daily.ingest_transactions(wh, sales_landing(spark, [("t", "C", "P", 1, 1.0, None)]), [DAY])
    df = wh.rows_for_dates(RAW_SALES_TABLE, [DAY])
    assert "PartitionFilters: [isnotnull(load_date" in formatted(df)
