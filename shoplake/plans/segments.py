"""Customer segments: groups of similar recency, frequency and spend.

Many customers share their figures, so clustering runs over the distinct ones, each
weighted by its customers. What it has to hold grows with the variety of behaviour,
not with the number of customers, and equal customers always share a segment.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.customers import customer_rfm
from shoplake.plans.model import model_at

SEGMENTS = 5
MEASURES = ("recency_days", "sales", "spend")
#: Starts of the clustering at most. The first one counts that fills every segment and leaves no more than this share of the variance inside them.
STARTS, MOST_INSIDE = 8, 0.5


def _scaled(rfm: DataFrame) -> DataFrame:
    """``rfm`` with ``point``: the logarithms of its measures, each scaled to mean 0 and standard deviation 1 (0 if constant)."""
    logs = {c: F.log1p(F.greatest(F.round(F.col(c).cast("double"), 2), F.lit(0.0))) for c in MEASURES}
    about = rfm.agg(*[f(x).alias(f"{name}_{c}") for c, x in logs.items() for name, f in (("mean", F.mean), ("sd", F.stddev_pop))]).first()

    def scaled(c: str) -> Column:
        sd = about[f"sd_{c}"]
        return (logs[c] - about[f"mean_{c}"]) / sd if sd and sd > 1e-9 else F.lit(0.0)

    return rfm.withColumn("point", F.array(*[scaled(c) for c in MEASURES]))


def _grouped(points: DataFrame, segments: int):
    """A function from ``point`` to one of at most ``segments`` groups; ``points`` has each distinct point and its ``customers``."""
    few = [r.point for r in points.select("point").limit(segments + 1).collect()]
    if len(few) <= segments:
        return lambda df: df.withColumn("group", F.array_position(F.array(*[F.array(*map(F.lit, p)) for p in few]), F.col("point")))
    vectors = points.select(array_to_vector("point").alias("vector"), F.col("customers").cast("double").alias("customers"))
    total = points.agg(F.sum(F.col("customers") * F.aggregate("point", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    best = None
    for seed in range(STARTS):
        model = KMeans(k=segments, featuresCol="vector", weightCol="customers", predictionCol="group", maxIter=100, tol=1e-4, seed=seed).fit(vectors)
        filled, inside = sum(size > 0 for size in model.summary.clusterSizes), model.summary.trainingCost / total
        if best is None or (filled, -inside) > best[0]:
            best = (filled, -inside), model
        if filled == segments and inside <= MOST_INSIDE:
            break
    return lambda df: best[1].transform(df.withColumn("vector", array_to_vector("point"))).drop("vector")


def customer_segments(rfm: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """``(customer_id, segment)`` for each customer with a known last purchase.

    ``rfm`` is the result of :func:`customer_rfm`. Segments are numbered from 1 by
    falling mean spend; there are fewer only if fewer different customers exist.
    """
    known = _scaled(rfm.where(F.col("last_purchase").isNotNull()).select("customer_id", *MEASURES).checkpoint())
    group = _grouped(known.groupBy("point").agg(F.count("*").alias("customers")).checkpoint(), segments)
    placed = group(known)
    # One row for each segment.
    spend = placed.groupBy("group").agg(F.mean("spend").alias("spend")).orderBy(F.desc("spend"), "group").collect()
    if not spend:
        return known.select("customer_id", F.lit(None).cast("int").alias("segment"))
    number = F.array_position(F.array(*[F.lit(r.group) for r in spend]), F.col("group"))
    return placed.select("customer_id", number.cast("int").alias("segment"))


def run_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of all customers, from the curated sales of every date."""
    return customer_segments(customer_rfm(model_at(spark, folder).sales))
