"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its ``NEAREST`` reference points in order of nearness.
Vectors that lie close together see the same pivots nearest, so an inverted list
is kept for each pair of pivots: two vectors meet in it when they share both.
Vectors that meet are compared exactly. No two pivots lie close together, so the
members of a dense group share their nearest ones, however large the group is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import components, read_table, settled

#: Pivots that describe a vector. Measured recall at a cosine of exactly 0.9 is over 0.99.
NEAREST = 8
#: With fewer pivots their lists would compare more pairs than there are, so one list takes all vectors.
FEW = 40
#: More than there are pivots: the list of the pivots p and q is p * PLACES + q.
PLACES = 1 << 31
#: Vectors of a list that one task compares with as many others; longer lists are split into blocks.
BLOCK = 2_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    number = vector.cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(number, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def apart(pivots: np.ndarray, threshold: float) -> np.ndarray:
    """``pivots`` without those near an earlier one: within twice the squared distance of a link.

    Where fewer than ``FEW`` remain, two that describe every vector alike.
    """
    kept, count = np.empty_like(pivots), 0
    for pivot in pivots:
        if not (kept[:count] @ pivot >= 2 * threshold - 1).any():
            kept[count] = pivot
            count += 1
    return kept[:count] if count >= FEW else pivots[:2]


def describe(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``classes`` with ``pivots``: numbers of the nearest reference points of the vector's length, nearest first.

    Numbers run through all lengths, so vectors of different lengths share none.
    """
    first = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist(), strict=False))
    shared = classes.sparkSession.sparkContext.broadcast((pivots, first))

    def find(vectors: pa.Array) -> pa.Array:
        own, start = shared.value
        sizes, found = pc.list_value_length(vectors).to_numpy(), np.empty(len(vectors), object)
        for size in np.unique(sizes).tolist():
            where = np.flatnonzero(sizes == size)
            near = np.argsort(-(unit(matrix(vectors.take(pa.array(where)))) @ own[size].T), axis=1, kind="stable")[:, :NEAREST]
            found[where] = list(near + start[size])
        return pa.array(found, pa.list_(pa.int32()))

    return classes.withColumn("pivots", F.arrow_udf(find, "array<int>")("vector"))


def draw_pivots(classes: DataFrame, threshold: float) -> dict[int, np.ndarray]:
    """Reference points for each length that two vectors or more have."""
    # One row for each length.
    counts = {r["size"]: r["count"] for r in classes.groupBy(F.size("vector").alias("size")).count().where("count > 1").collect()}
    if not counts:
        return {}
    # Lists stay as long as they are when the number of pivots grows with the root of the vectors.
    rates = {size: min(1.0, min(65_535, max(64, math.isqrt(count))) / count) for size, count in counts.items()}
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.size("vector")]
    drawn = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < rate * (1 << 30)).orderBy(F.xxhash64("id"), "id")
    vectors = drawn.select("vector").toArrow().column("vector").combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy()
    return {size: apart(unit(matrix(vectors.filter(pa.array(sizes == size)))), threshold) for size in sorted(counts)}


def find_links(classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of ids, a < b, whose vectors have one length, share two pivots and reach the cosine.

    ``classes`` has ``id`` and ``vector``; the vectors are distinct and usable.
    """
    pivots = draw_pivots(classes, threshold)
    if not pivots:
        return classes.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    described = settled(describe(classes.where(F.size("vector").isin(list(pivots))), pivots), "pivot-index")
    ordered = F.array_sort("pivots")
    pairs = F.flatten(F.transform(ordered, lambda p, i: F.transform(
        F.slice(ordered, i + 2, NEAREST), lambda q: p.cast("long") * PLACES + q)))
    posted = described.select(F.explode(pairs).alias("list"), "id")
    lists = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    posted = described.select(F.explode(pairs).alias("list"), "id", "vector", "pivots").join(lists.drop("n"), "list")
    # Every two blocks of a list meet in one group: (low, high), low <= high.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    posted = posted.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    posted = posted.select("list", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "vector", "pivots")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        place, own = group["list"][0].as_py(), group["own"].to_numpy()
        ids, rows = group["id"].to_numpy(), unit(matrix(group["vector"].combine_chunks()))
        near = matrix(group["pivots"].combine_chunks()).astype(np.int64)
        left = np.flatnonzero(own == group["low"][0].as_py())
        right = np.flatnonzero(own == group["high"][0].as_py())
        linked = rows[left] @ rows[right].T >= threshold
        if group["low"][0] == group["high"][0]:
            linked &= ids[left][:, None] < ids[right]
        some, others = linked.any(axis=1), linked.any(axis=0)
        left, right, linked = left[some], right[others], linked[some][:, others]
        # A pair is reported by the first list that both are in: they share no further pivot before its second one.
        one, two = divmod(place, PLACES)
        sides = []
        both = np.intersect1d(near[left], near[right])
        both = both[(both < two) & (both != one)]
        for side in (left, right):
            holds = np.zeros((len(side), len(both)), np.float32)
            for pivots in near[side].T if len(both) else ():
                at = np.minimum(np.searchsorted(both, pivots), len(both) - 1)
                holds[np.arange(len(side)), at] += both[at] == pivots
            sides.append(holds)
        a, b = np.nonzero(linked & (sides[0] @ sides[1].T == 0))
        a, b = ids[left[a]], ids[right[b]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return posted.groupBy("list", "low", "high").applyInArrow(compare, "a long, b long")


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Links join vectors of one length with a cosine of at least ``threshold``. Equal vectors
    enter the index once and count as often as they occur. Vectors without a
    direction (null, zero, with null or non-finite components) or without a key
    link with nothing and are kept.
    """
    rows = vectors.select(F.col(key).alias("id"), F.when(usable(F.col(vector)), F.col(vector)).alias("vector"))
    classes = settled(rows.where("id IS NOT NULL AND vector IS NOT NULL").groupBy("vector")
                      .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    links = settled(find_links(classes, threshold), "vector-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("linked"))
    classes = classes.join(linked, "id", "left").join(components(links), "id", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    found = rows.join(classes, "vector", "left")
    known = F.col("id").isNotNull() & F.col("component").isNotNull()
    component = F.when(known, F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(key), F.when(known, F.col("n_links")).otherwise(0).alias("n_links"),
                        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links among all embeddings at a cosine of 0.9."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
