"""Top-k selection, overall and within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best k
    rows and only those reach the final merge, so nothing but k rows per
    task crosses the network. With ``rank_col`` a 1-based rank is added;
    it is computed over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with a 1-based rank.

    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so each task sends at most k rows per group. Groups are whole
    aggregates here (one row per product and category), never raw rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
