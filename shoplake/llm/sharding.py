"""Stable shards for documents by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.llm.common import read_table, settled


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, without a ring table.

    A key jumps ahead through the shard numbers by its own random sequence;
    the last number below ``shards`` is its shard. With one more shard, a key
    stays or moves to the new one.
    """
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        steps = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / steps)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column of any type; null is a key like any other."""
    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its shard and its place there.

    Returns ``key``, ``size`` (UTF-8 bytes + 1), ``text_crc32``, ``law``
    (``key``: key and shard count alone decide), ``shard``, ``slot`` (0, 1, ...
    within the shard, by key) and ``grown_shard`` (the shard when there is one
    more). A null text counts as empty; rows that repeat a key share its shard
    and get slots of their own; no rows give no rows.

    Slots need no task that sees a whole shard: rows are range-sorted by shard
    and key, and each sorted chunk starts where the chunks before it end.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key), (F.octet_length(content) + 1).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"))
    rows = rows.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)})
    order = ["shard", key, "text_crc32", "size"]
    place = F.monotonically_increasing_id()
    rows = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumns({"chunk": F.shiftright(place, 33), "place": place.bitwiseAND(2**33 - 1)}), "shards")
    # One row for each chunk and shard it holds: as few as chunks and shards together.
    starts = rows.groupBy("shard", "chunk").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("start", F.coalesce(F.sum("held").over(before), F.lit(0)))
    return (rows.join(F.broadcast(starts), ["shard", "chunk"])
            .select(key, "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place") - F.col("first")).alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over eight shards."""
    return assign_shards(read_table(spark, folder, "documents"), 8)
