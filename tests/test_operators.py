"""Operators checked against brute force on small inputs the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random

from conftest import DAY, as_set, catalog_landing, sales_landing
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.operators.quantiles import approx_quantiles, exact_quantiles
from shoplake.plans.customers import approx_distinct_customers_by_day
from shoplake.plans.model import model_from_landing
from shoplake.plans.products import approx_top_products
from shoplake.plans.reports import approx_distinct_customers_by_category, customers_by_category

PROBS = (0.5, 0.9, 0.99)


def nearest_rank(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    from decimal import Decimal
    return vals[max(1, math.ceil(Decimal(repr(p)) * len(vals))) - 1]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), max_size=60))
def test_exact_quantiles_match_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = {r.p: r.value for r in exact_quantiles(df, "v", PROBS).collect()}
    assert got == {p: nearest_rank(values, p) for p in PROBS}


def test_exact_quantiles_with_heavy_ties_and_more_ranges_than_values(spark):
    rng = random.Random(7)
    values = [float(rng.choice([1, 2, 2, 3, 3, 3, 100])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = {r.p: r.value for r in exact_quantiles(df, "v", PROBS, ranges=50).collect()}
    assert got == {p: nearest_rank(values, p) for p in PROBS}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-20, 20).map(float)), min_size=1, max_size=200))
def test_exact_quantiles_over_many_small_ranges(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = {r.p: r.value for r in
           exact_quantiles(df, "v", PROBS, ranges=30).collect()}
    assert got == {p: nearest_rank(values, p) for p in PROBS}


def test_exact_quantiles_over_wide_spread_and_one_hot_value(spark):
    rng = random.Random(11)
    # one value holds a third of the rows; the rest spread widely
    values = [7.0 if i % 3 == 0 else rng.uniform(-1e6, 1e6) for i in range(4000)]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    probs = (0.001, 0.3, 0.5, 0.9, 0.99, 1.0)
    got = {r.p: r.value for r in
           exact_quantiles(df, "v", probs, ranges=100).collect()}
    assert got == {p: nearest_rank(values, p) for p in probs}


def test_approx_quantiles_within_rank_bound(spark):
    values = [float(i % 997) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    ordered = sorted(values)
    n = len(values)
    for r in approx_quantiles(df, "v", PROBS).collect():
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.value]
        assert any(abs(k - r.p * n) <= 0.01 * n for k in ranks)
    empty = spark.createDataFrame([], "v DOUBLE")
    assert [r.value for r in approx_quantiles(empty, "v", PROBS).collect()] == [None] * 3


def test_approx_distinct_within_five_percent(spark):
    rows = [(f"t{i}", f"C{i % 700}", f"P{i % 5}", 1, 1.0, "2024-07-04T10:00:00") for i in range(4000)]
    rows += [("z", None, "P9", 1, 1.0, "2024-07-04T10:00:00")]
    cat = [(f"P{k}", "x", f"K{k % 3}", "1") for k in range(5)] + [("P9", "y", "EMPTY", "1"),
                                                                    ("P8", "y", "NONE", "1")]
    m = model_from_landing(sales_landing(spark, rows), catalog_landing(spark, cat))
    exact = dict(as_set(customers_by_category(m.products, m.sales)))
    approx = dict(as_set(approx_distinct_customers_by_category(m.products, m.sales)))
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (approx[k] == 0) if v == 0 else abs(approx[k] - v) <= 0.05 * v
    [(day, estimate)] = as_set(approx_distinct_customers_by_day(m.sales))
    assert day == DAY and abs(estimate - 700) <= 0.05 * 700


def test_approx_top_products_exact_on_small_input(spark):
    rows = [(f"t{i}", "C1", f"P{i % 30}", 1, float(i % 30), "2024-07-04T10:00:00") for i in range(300)]
    m = model_from_landing(sales_landing(spark, rows), catalog_landing(spark, []))
    got = [(r["rank"], r.product_id) for r in approx_top_products(m.sales).collect()]
    assert got[:3] == [(1, "P29"), (2, "P28"), (3, "P27")] and len(got) == 20


def current(spark, rows):
    df = spark.createDataFrame(rows, "product_id STRING, product_name STRING, category STRING, "
                                     "price DOUBLE, load_date DATE")
    return df


def test_cohort_retention_matches_brute_force(spark):
    from shoplake.plans.customers import customer_cohort_retention
    rng = random.Random(3)
    rows = []
    for i in range(400):
        month = rng.randint(1, 6)
        rows.append((f"t{i}", rng.choice(["C1", "C2", "C3", "C4", None]), "P", 1, 1.0,
                     f"2024-0{month}-1{rng.randint(0, 9)}T10:00:00"))
    rows.append(("x", "C9", "P", 1, 1.0, None))
    m = model_from_landing(sales_landing(spark, rows), catalog_landing(spark, []))
    active = {}
    for _, c, _, _, _, ts in rows:
        if c and ts:
            active.setdefault(c, set()).add(int(ts[5:7]))
    expected = {}
    for c, months in active.items():
        first = min(months)
        for mth in months:
            key = (dt.date(2024, first, 1), mth - first)
            expected[key] = expected.get(key, 0) + 1
    sizes = {}
    for c, months in active.items():
        sizes[dt.date(2024, min(months), 1)] = sizes.get(dt.date(2024, min(months), 1), 0) + 1
    got = {(r.cohort_month, r.months_since_first): (r.customers, r.cohort_size)
           for r in customer_cohort_retention(m.sales).collect()}
    assert got == {k: (v, sizes[k[0]]) for k, v in expected.items()}
