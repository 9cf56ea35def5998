"""Whole-batch rejection.

A batch (all rows sharing a ``load_date``) is loaded entirely or not at all:
one bad row rejects its batch, and the other batches still load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_batches(df: DataFrame, bad_row: Column, batch_col: str = "load_date") -> DataFrame:
    """Distinct batch keys having at least one row flagged by ``bad_row``.

    The filter runs before the shuffle and the distinct is partially
    aggregated on the map side, so only one row per batch and task moves.
    """
    return df.where(bad_row).select(batch_col).distinct()


def keep_loadable_batches(df: DataFrame, bad_row: Column,
                          batch_col: str = "load_date") -> DataFrame:
    """Rows of the batches that contain no row flagged by ``bad_row``.

    The rejected batch keys are calendar dates, so their number is bounded by
    the days the feed covers (a few thousand at most, a few kilobytes), not
    by the data volume: that bound is what makes the broadcast safe. The big
    side is never shuffled, which matters when one date holds a large share
    of all rows.
    """
    rejected = failed_batches(df, bad_row, batch_col)
    return df.join(F.broadcast(rejected), batch_col, "left_anti")
