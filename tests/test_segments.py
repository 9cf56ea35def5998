"""Customer segments: near their own mean, numbered by spend, one for equal customers."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from shoplake.plans.customers import run_customer_rfm
from shoplake.plans.segments import customer_segments, run_customer_segments

RFM = "customer_id STRING, last_purchase TIMESTAMP_NTZ, recency_days INT, sales BIGINT, spend DOUBLE"


def made_up(spark, *figures):
    """Invented customers from (recency, sales, spend) triples."""
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(f"C{k}", day, *f) for k, f in enumerate(figures)], RFM)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_segments_of_the_landed_sales(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rfm = {r.customer_id: r for r in run_customer_rfm(spark, path).collect() if r.last_purchase}
    got = {r.customer_id: r.segment for r in run_customer_segments(spark, path).collect()}
    assert set(got) == set(rfm) and set(got.values()) == {1, 2, 3, 4, 5}
    keys = sorted(got)
    x = np.log1p(np.maximum([[rfm[k].recency_days, rfm[k].sales, round(rfm[k].spend, 2)] for k in keys], 0).astype(float))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    own = np.array([got[k] for k in keys])
    means = np.array([x[own == s].mean(axis=0) for s in range(1, 6)])
    distance = ((x[:, None] - means) ** 2).sum(axis=2)
    inside = distance[np.arange(len(x)), own - 1]
    assert (distance.min(axis=1) < inside - 1e-12).mean() <= 0.02
    assert inside.sum() <= 0.5 * (x ** 2).sum()
    spend = [np.mean([rfm[k].spend for k in keys if got[k] == s]) for s in range(1, 6)]
    assert spend == sorted(spend, reverse=True)


def test_few_different_customers_have_a_segment_each(spark):
    rfm = made_up(spark, (1, 2, 3.0), (1, 2, 3.0), (9, 1, 50.0), (1, 2, -4.0), (1, 2, 0.0))
    assert [tuple(r) for r in customer_segments(rfm).orderBy("customer_id").collect()] == [("C0", 2), ("C1", 2), ("C2", 1), ("C3", 3), ("C4", 3)]
    assert {r.segment for r in customer_segments(made_up(spark, *[(1, 1, 1.0)] * 9)).collect()} == {1}
    assert customer_segments(rfm.limit(0)).count() == 0
