"""Whole-row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns``, NULL equal to NULL.

    Never deduplicate on a subset of the columns: rows that share an id but
    differ elsewhere (corrections) must all survive. Planned as a two-phase
    hash aggregate, so repeats collapse inside each map task before the
    shuffle; the key spans every column, so no single hot value skews it.
    """
    return df.select(*columns).distinct()
