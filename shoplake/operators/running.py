"""Running sums over a whole table, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sum_above(values: DataFrame, column: str, weight: str) -> DataFrame:
    """For each distinct ``column``: ``above``, the ``weight`` of all rows with a higher
    value, and ``total``, that of all rows. No row has a NULL ``column``.

    Values are dealt out by range; the sums of the ranges, one row each, tell what lies
    above a range, so a task orders the values of one range only.
    """
    sums = values.groupBy(column).agg(F.sum(weight).alias("weight"))
    # Written, as the bounds of the ranges are drawn anew when a lost task is repeated.
    dealt = sums.repartitionByRange(column).withColumn("part", F.spark_partition_id()).checkpoint()
    higher = Window.orderBy(F.desc("top")).rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    ranges = (dealt.groupBy("part").agg(F.max(column).alias("top"), F.sum("weight").alias("size"))
              .select("part", F.sum("size").over(higher).alias("ranges_above"), F.sum("size").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("part").orderBy(F.desc(column)).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("inside", F.sum("weight").over(inside)).join(ranges, "part")
            .select(column, (F.coalesce("inside", F.lit(0)) + F.coalesce("ranges_above", F.lit(0))).alias("above"), "total"))
