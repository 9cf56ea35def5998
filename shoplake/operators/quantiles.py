"""Quantiles of a numeric column, exact (nearest rank) and approximate."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy of the quantile passes: rank error at most N/ACCURACY.
APPROX_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles from one partially aggregated sketch pass.

    Each value is one of the column's values with rank error at most
    ``N / accuracy``. NULL values are ignored; with no values every quantile
    is NULL. The result stays lazy: one row per probability.
    """
    probs = [float(p) for p in probabilities]
    nulls = F.array(*[F.lit(None).cast("double") for _ in probs])
    q = df.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("q"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                          F.coalesce(F.col("q"), nulls).alias("value"))
    return q.select(F.inline(zipped)).select(
        F.col("p").cast("double").alias("p"), F.col("value").cast("double").alias("value"))


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], ranges: int | None = None) -> DataFrame:
    """Exact nearest-rank quantiles: the value at rank ceil(p*N), 1-based.

    The distinct values and their counts are dealt out by range. The counts of the
    ranges tell in which one a rank lies and how many values lie below it, and only
    those ranges are ordered. So a task orders one range at most, and nothing comes
    to the driver. ``ranges`` is their number; the session's shuffle partitions
    decide if it is None.

    NULL values are ignored; with no values every quantile is NULL. One row for each
    probability, ``p`` and ``value``.
    """
    counts = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL").groupBy("v").agg(F.count("*").alias("n"))
    dealt = counts.repartitionByRange(ranges, "v") if ranges else counts.repartitionByRange("v")
    # Written, as the bounds of the ranges are drawn anew when a lost task is repeated.
    values = dealt.select("v", "n", F.spark_partition_id().alias("part")).checkpoint()

    below = Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sizes = (values.groupBy("part").agg(F.min("v").alias("low"), F.sum("n").alias("size"))
             .withColumns({"below": F.coalesce(F.sum("size").over(below), F.lit(0)), "total": F.sum("size").over(Window.partitionBy())}))
    probs = [float(p) for p in probabilities]
    ranks = F.array(*[F.struct(F.lit(p).alias("p"), F.greatest(F.lit(1), F.ceil(F.lit(Decimal(repr(p))) * F.col("total").cast("decimal(19,0)"))).cast("long").alias("rank"))
                      for p in probs])
    sought = sizes.select("part", "below", "size", F.inline(ranks)).where("rank > below AND rank <= below + size")
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy("p").orderBy("v"))
    found = values.join(sought, "part").withColumn("up_to", up_to).where("up_to >= rank").groupBy("p").agg(F.min("v").alias("value"))
    return df.sparkSession.createDataFrame([(p,) for p in probs], "p DOUBLE").join(found, "p", "left")
