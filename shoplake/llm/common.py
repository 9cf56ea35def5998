"""Helpers the operators share: settled tables, text buffers and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import scratch_folder


#: What this worker process keeps between tasks, by purpose.
_kept: dict[str, tuple] = {}


def kept(purpose: str, key, make: Callable):
    """``make()``, kept in this process for later tasks that ask with the same ``key``.

    A process serves every stage of a job, one after another. It keeps one purpose's
    value at a time, so that no stage runs in the room that an earlier one left over.
    """
    if purpose not in _kept or _kept[purpose][0] != key:
        _kept.clear()
        _kept[purpose] = (key, make())
    return _kept[purpose][1]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    Cuts the lineage at a table that outlives any executor, and fixes values
    (such as row positions) that a recomputed task could give differently.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def renewed(df: DataFrame) -> DataFrame:
    """``df`` with columns of its own, so that grouping it stays clear after joins of one table with itself."""
    return df.select([F.col(c).alias(c) for c in df.columns])


def shuffle_parts(spark: SparkSession) -> int:
    """How many parts keys are dealt to: the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another and their n + 1 offsets; null is empty."""
    column = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(keys: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the 0, 1, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for each id in the pairs ``(a, b)``: the smallest id it reaches.

    Large-star and small-star steps: each round links a node's larger
    neighbours, then its smaller ones, to the smallest id around it, until no
    pair changes. A hub's pairs are rewritten one by one from its aggregated
    minimum, so no neighbourhood is held in one task's memory. Each round is a
    written table.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = settled(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = least(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = least(large)
        small = (large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct())
        edges = settled(small, "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    flat = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return flat.unionByName(flat.select(F.col("component").alias("id"), "component").distinct())
