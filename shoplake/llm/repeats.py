"""What finding repeated passages needs, whatever the unit: blocks, anchors and exchanges.

Documents are stored in blocks of some megabytes. Every window of ``size``
consecutive units has an anchor: the least hash among the shorter strings in it.
Equal windows have equal anchors, and neighbouring windows mostly share one, so
few anchors stand for all windows. Blocks send their distinct anchors to the
parts that the anchors' values name; a part tells each block which of them other
blocks have as well. Only windows with shared anchors can repeat elsewhere.

Blocks sum up before they send: a passage that a third of all documents hold
costs one entry for each block, never one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import pieces, settled, shuffle_parts, text_buffer

BLOCK_BYTES = 3 << 19
#: Stands for a null key, which counts as larger than all others.
NO_KEY = np.iinfo(np.int64).max
MESSAGE = "part int, block long, known boolean, starts binary, ends binary, docs binary, buckets binary, body binary"


def squeeze(values: np.ndarray) -> bytes:
    """Packed and compressed; the bytes of equal weight stand together."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(raw).tobytes(), 1)


def expand(packed: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


@dataclass
class Block:
    """Texts one after another; text k has key ``keys[k]`` and the bytes from ``offsets[k]`` to ``offsets[k + 1]``."""

    number: int
    keys: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        return cls(row["block"], expand(row["keys"], np.int64), expand(row["offsets"], np.int64), expand(row["data"], np.uint8))


def store_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The documents in blocks, written once for all later steps. ``key`` is an integer column; null texts are empty."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            data, offsets = text_buffer(table.column("text").combine_chunks())
            keys = table.column("key").combine_chunks().fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            return pa.RecordBatch.from_arrays([pa.array([squeeze(x)], pa.binary()) for x in (keys, offsets, data)], names=["keys", "offsets", "data"])

        for batch in pieces(batches, "text", BLOCK_BYTES // 4):
            held.append(batch)
            size += int(text_buffer(batch.column("text"))[1][-1])
            if size >= BLOCK_BYTES:
                yield block()
                held, size = [], 0
        if held:
            yield block()

    return settled(rows.mapInArrow(build, "keys binary, offsets binary, data binary")
                   .select(F.monotonically_increasing_id().alias("block"), "*"), "text-blocks")


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        values, have = np.minimum(values[:-have], values[have:]) if len(values) > have else values[:0], have * 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values[:0] if rest else values


@dataclass
class Runs:
    """Longest runs of neighbouring windows with one anchor, each within one document.

    The windows of run k start at the units from ``first[k]`` up to ``last[k]``.
    """

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray


def find_runs(short: np.ndarray, width: int, size: int, bounds: np.ndarray) -> Runs:
    """Runs over windows of ``size`` units, from the hashes ``short`` of the strings in them, ``width`` to a window.

    Document k has the units from ``bounds[k]`` to ``bounds[k + 1]``.
    """
    anchor = sliding_min(short, width)
    inside = np.zeros(len(anchor) + 1, np.int32)
    fits = np.flatnonzero(np.diff(bounds) >= size)
    inside[bounds[fits]] += 1
    inside[bounds[fits + 1] - size + 1] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    begins[bounds[fits]] = True
    first = np.flatnonzero(begins)
    doc = np.searchsorted(bounds, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(anchor)) - 1, bounds[doc + 1] - size)
    return Runs(anchor[first], first, last, doc)


def deal(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each part, the places of its entries, in their order."""
    order = np.argsort(part.astype(np.uint16) if len(part) and part.max() < 65_536 else part, kind="stable")
    names, starts = np.unique(part[order], return_index=True)
    yield from zip(names.tolist(), np.split(order, starts[1:]), strict=False) if len(names) else ()


def messages(block: int, rows: list[dict]) -> pa.Table:
    names = [x.split()[0] for x in MESSAGE.split(", ")]
    kinds = {"part": pa.int32(), "block": pa.int64(), "known": pa.bool_()}
    return pa.table({n: pa.array([block if n == "block" else r.get(n) for r in rows], kinds.get(n, pa.binary())) for n in names})


def anchor_spread(blocks: DataFrame, anchors_of: Callable[[Block], np.ndarray]) -> DataFrame:
    """``(block, part, spread)``: how widely a block's distinct anchors in a part are spread.

    ``spread`` has a number for each, in ascending order: 0 when no other block
    holds it, else the binary logarithm of how many do, rounded down. It is the
    same for every block that asks. Half of an anchor's bits tell it from others
    of its part; a rare chance match only lets a few more windows through to the
    exact comparison.
    """
    parts = shuffle_parts(blocks.sparkSession)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors = np.unique(anchors_of(Block.of(row)))
                dealt = [(part, (anchors[where] >> np.uint64(32)).astype(np.uint32).tobytes()) for part, where in deal(anchors % np.uint64(parts))]
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in dealt], pa.int32()), pa.array([row["block"]] * len(dealt), pa.int64()),
                                                  pa.array([x[1] for x in dealt], pa.binary())], names=["part", "block", "anchors"])

    def answer(group: pa.Table) -> pa.Table:
        held = group["anchors"].to_pylist()
        entries = np.frombuffer(b"".join(held), np.uint32).astype(np.uint64) << np.uint64(32)
        entries |= np.arange(len(entries), dtype=np.uint64)
        entries.sort()
        first = np.flatnonzero(np.append(True, entries[1:] >> np.uint64(32) != entries[:-1] >> np.uint64(32)))
        count = np.diff(np.append(first, len(entries)))
        spread = np.zeros(len(entries), np.uint8)
        spread[(entries & np.uint64(0xFFFFFFFF)).astype(np.int64)] = np.repeat(np.log2(count).astype(np.uint8), count)
        each = np.split(spread, np.cumsum([len(x) // 4 for x in held])[:-1])
        return pa.table({"block": group["block"], "part": group["part"], "spread": pa.array([squeeze(x) for x in each], pa.binary())})

    asked = blocks.mapInArrow(ask, "part int, block long, anchors binary")
    return asked.groupBy("part").applyInArrow(answer, "block long, part int, spread binary")


def shared_anchors(anchor: np.ndarray, key: np.ndarray, told: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an anchor that another key holds, here or in other blocks, and the spread that the parts told."""
    distinct, place = np.unique(anchor, return_inverse=True)
    least, most = np.full(len(distinct), NO_KEY), np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(least, place, key)
    np.maximum.at(most, place, key)
    spread, by_part = np.zeros(len(distinct), np.uint8), dict(zip(told["part"].to_pylist(), told["spread"].to_pylist(), strict=True))
    for part, where in deal(distinct % np.uint64(parts)):
        spread[where] = expand(by_part[part], np.uint8)
    return ((least < most) | (spread > 0))[place], spread[place]


def first_holders(content: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The least key among entries of equal content, for each entry."""
    order = np.lexsort((key, content))
    starts = np.append(True, content[order][1:] != content[order][:-1]) if len(order) else np.zeros(0, bool)
    least = np.zeros(len(order), np.int64)
    least[order] = key[order][np.flatnonzero(starts)][np.cumsum(starts) - 1] if len(order) else 0
    return least


def covered(length: int, intervals: pa.Table) -> np.ndarray:
    """Which of ``length`` units lie in one of the intervals (rows of ``starts`` and ``ends``)."""
    change = np.zeros(length + 1, np.int32)
    for starts, ends in zip(intervals["starts"].to_pylist(), intervals["ends"].to_pylist(), strict=True):
        np.add.at(change, expand(starts, np.int32), 1)
        np.add.at(change, expand(ends, np.int32), -1)
    return np.cumsum(change[:-1]) > 0
