"""Recovery of failed dates, and stock classes."""

from __future__ import annotations

import datetime as dt
import random

from conftest import as_set, catalog_landing, sales_landing

from shoplake.operators.running import sum_above
from shoplake.plans import daily
from shoplake.plans.recovery import recover_failed_dates
from shoplake.schemas import CATALOG_QUARANTINE_TABLE, CURATED_SALES_TABLE, PRODUCT_TABLE, RAW_SALES_TABLE, SALES_QUARANTINE_TABLE

GOOD, BAD = dt.date(2024, 3, 6), dt.date(2024, 3, 7)


def test_failed_dates_load_without_the_records_that_cannot_be_repaired(spark):
    # Deliberately damaged times, made up for the test.
    beyond_repair = ["", "2024-13-01T00:00:00", "2024-3-5  9:07:00", "24-3-5T9:07:00", "2024-3-5T9:07", "2024-3-5T9:07:00\n", "2024-2-30 1:1:1"]
    times = ["2024-3-5T9:07:00", "2024-03-05T09:07:00", "2024-03-05 9:7:0", None, *beyond_repair]
    sale = [("same", "C", "P1", 1, 8.0, t, BAD) for t in times]
    txn = sales_landing(spark, [*sale, ("good", "C", "P1", 1, 3.0, "2024-03-05T09:07:00", GOOD)])
    cat = catalog_landing(spark, [("P1", "n", "K", "2", BAD), ("P2", "n", "K", "n/a", BAD), ("P3", "n", None, None, BAD), ("P1", "n", "K", "2", GOOD)])
    wh = daily.fresh_warehouse(spark, "recovery")
    daily.run_daily_load(wh, txn, cat)
    assert wh.table(CURATED_SALES_TABLE).count() == 1
    for _ in range(2):
        assert recover_failed_dates(wh, txn, cat) == [BAD]
        kept = wh.rows_for_dates(CURATED_SALES_TABLE, [BAD]).select("timestamp").collect()
        assert {r[0] for r in kept} == {dt.datetime(2024, 3, 5, 9, 7), None} and len(kept) == 2
        assert wh.table(RAW_SALES_TABLE).count() == 5 and wh.rows_for_dates(CURATED_SALES_TABLE, [GOOD]).count() == 1
        assert as_set(wh.table(SALES_QUARANTINE_TABLE).select("timestamp")) == sorted((t,) for t in beyond_repair)
        assert as_set(wh.table(CATALOG_QUARANTINE_TABLE).select("product_id", "price")) == [("P2", "n/a")]
        assert as_set(wh.table(PRODUCT_TABLE).select("product_id", "price", "load_date")) == [("P1", 3.0, GOOD), ("P1", 8.0, BAD)]


def test_sums_above_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(-5, 40), rng.randint(0, 9)) for _ in range(300)]
    got = as_set(sum_above(spark.createDataFrame(rows, "v INT, w INT"), "v", "w"))
    assert got == sorted((v, sum(w for x, w in rows if x > v), sum(w for _, w in rows)) for v in {v for v, _ in rows})
    assert sum_above(spark.createDataFrame([], "v INT, w INT"), "v", "w").count() == 0
