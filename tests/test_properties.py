"""Properties on random small inputs with repeats, NULLs and odd ids."""

from __future__ import annotations

from conftest import catalog_landing, sales_landing
from hypothesis import given, settings
from hypothesis import strategies as st
from oracle import same_rows
from pyspark.sql import functions as F

from shoplake.plans.curate import curated_sales
from shoplake.plans.ingest import raw_sales
from shoplake.plans.model import model_from_landing
from shoplake.plans.reports import (
    customer_category_revenue,
    revenue_by_category,
    revenue_by_product,
)

ids = st.sampled_from(["P1", "P2", "p1", "P1 ", None])
sale = st.tuples(st.sampled_from(["t1", "t2", None]), st.sampled_from(["C1", "C2", None]), ids,
                 st.one_of(st.none(), st.integers(-3, 5)),
                 st.one_of(st.none(), st.sampled_from([0.0, 1.25, -2.5, 10.0])),
                 st.sampled_from(["2024-07-04T10:00:00", None]))
listing = st.tuples(ids, st.sampled_from(["a", None]), st.sampled_from(["K", "k", "K ", None]),
                    st.sampled_from(["1", "0", "-1", None, "invalid_price", "2.5"]))


def naive_pairs(products, sales):
    m, s = products.alias("m"), sales.alias("s")
    return m.join(s, F.col("m.product_id") == F.col("s.product_id"), "left")


@settings(max_examples=4, deadline=None)
@given(st.lists(sale, max_size=12))
def test_repeating_rows_does_not_change_curation(spark, rows):
    once = curated_sales(raw_sales(sales_landing(spark, rows)))
    twice = curated_sales(raw_sales(sales_landing(spark, rows + rows)))
    assert same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])


@settings(max_examples=4, deadline=None)
@given(st.lists(sale, max_size=12), st.lists(listing, max_size=8))
def test_pre_aggregated_pairing_equals_plain_join(spark, sales_rows, catalog_rows):
    m = model_from_landing(sales_landing(spark, sales_rows), catalog_landing(spark, catalog_rows))
    joined = naive_pairs(m.products, m.sales)
    amount = F.col("s.quantity") * F.col("s.price")
    by_category = joined.groupBy("m.category").agg(F.coalesce(F.sum(amount), F.lit(0.0)))
    by_product = joined.groupBy("m.product_id").agg(F.coalesce(F.sum(amount), F.lit(0.0)))
    by_customer = (joined.where(F.col("s.product_id").isNotNull())
                   .groupBy("s.customer_id", "m.category")
                   .agg(F.coalesce(F.sum(amount), F.lit(0.0)), F.count(F.lit(1))))
    for fast, slow in ((revenue_by_category(m.products, m.sales), by_category),
                       (revenue_by_product(m.products, m.sales), by_product),
                       (customer_category_revenue(m.products, m.sales), by_customer)):
        assert same_rows([tuple(r) for r in fast.collect()], [tuple(r) for r in slow.collect()])
