"""Removal of repeated passages, byte by byte, with suffix arrays.

Text that may repeat (see ``repeats``) is dealt to parts by its anchors, so equal
passages meet. Each part sorts the suffixes of what it received in two stages:
suffixes smaller than their successors are sorted directly, all others follow
from them in one scan over the buckets of first bytes. Common prefixes of
neighbours in that order then tell which windows are equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import mixed, read_table, shuffle_parts
from shoplake.llm.hashing import BYTE_VALUES, base_powers
from shoplake.llm.repeats import (
    MESSAGE,
    NO_KEY,
    Block,
    Runs,
    covered,
    deal,
    expand,
    find_runs,
    first_holders,
    shared_anchors,
    messages,
    anchor_spread,
    squeeze,
    store_blocks,
)

WINDOW = 50
#: Length of the strings whose least hash is a window's anchor.
ANCHOR = 20
#: Text that one suffix array is built over, unless a single bucket of anchors holds more.
ARRAY_BYTES = 2 << 20


def byte_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * base_powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def byte_runs(block: Block) -> Runs:
    sums = byte_sums(block.data)
    count = max(0, len(block.data) - ANCHOR + 1)
    short = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * base_powers(len(sums))[1][:count]) if count else sums[:0]
    return find_runs(short, WINDOW - ANCHOR + 1, WINDOW, block.offsets)


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of ``data`` at ``starts``, one after another."""
    return data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class Suffixes:
    """Order of the suffixes of ``text`` by their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int):
        self.depth, self.text = depth, np.concatenate([text, np.zeros(depth + 16, np.uint8)])
        self.eight = np.ndarray(len(self.text) - 7, ">u8", self.text.data, strides=(1,))  # eight bytes from each place on
        differs = np.flatnonzero(self.text[:-1] != self.text[1:])
        step = differs[np.minimum(np.searchsorted(differs, np.arange(len(text))), max(0, len(differs) - 1))] if len(differs) else np.zeros(len(text), int)
        # A suffix compares with its successor as the first two unequal neighbouring bytes do.
        self.smaller = self.text[step] < self.text[step + 1]

    def sort_directly(self, places: np.ndarray) -> np.ndarray:
        """``places`` by the bytes that follow them; eight more are compared wherever there is still a tie."""
        places = places[np.argsort(self.eight[places].astype(np.uint64))]
        key = self.eight[places].astype(np.uint64)
        new = np.append(True, key[1:] != key[:-1])
        for ahead in range(8, self.depth, 8):
            tied = np.flatnonzero(~new | ~np.append(new[1:], True))
            if not len(tied):
                break
            group = np.cumsum(new)[tied].astype(np.uint64)
            values, rank = np.unique(self.eight[places[tied] + ahead].astype(np.uint64), return_inverse=True)
            mixed_key = group * np.uint64(len(values)) + rank.astype(np.uint64)
            order = np.argsort(mixed_key)
            places[tied], mixed_key = places[tied[order]], mixed_key[order]
            new[tied] |= np.append(True, mixed_key[1:] != mixed_key[:-1])
        return places

    def sort(self, wanted: np.ndarray) -> np.ndarray:
        """The places that the mask ``wanted`` names, in suffix order."""
        # A larger suffix follows from its successor, so chains up to the next smaller one are needed too.
        smaller = np.flatnonzero(self.smaller)
        ends = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
        after = np.searchsorted(smaller, ends)
        chain = np.append(smaller, len(wanted) - 1)[after]
        change = np.zeros(len(wanted) + 1, np.int32)
        np.add.at(change, ends, 1)
        np.add.at(change, chain + 1, -1)
        needed = wanted | (np.cumsum(change[:-1]) > 0)
        larger = needed & ~self.smaller
        direct = np.flatnonzero(needed & self.smaller)
        if needed[-1] and larger[-1]:  # the last suffix has no successor to follow from
            larger[-1] = False
            direct = np.append(direct, len(wanted) - 1)
        direct = self.sort_directly(direct) if len(direct) else direct
        bucket = np.searchsorted(self.text[direct], np.arange(257))
        follow: list[list[np.ndarray]] = [[] for _ in range(256)]
        result = []
        for byte in range(256):
            found = [direct[:0], *follow[byte]]
            front = np.concatenate(found)
            while len(front):  # runs of one byte continue in their own bucket
                front = front[front > 0] - 1
                front = front[larger[front] & (self.text[front] == byte)]
                found.append(front)
            here = np.concatenate([*found, direct[bucket[byte]:bucket[byte + 1]]])
            result.append(here)
            before = here[here > 0] - 1
            before = before[larger[before] & (self.text[before] > byte)]
            for head, where in deal(self.text[before]):
                follow[head].append(before[where])
        order = np.concatenate(result)
        return order[wanted[order]]

    def share_prefix(self, order: np.ndarray) -> np.ndarray:
        """Whether each place after the first has ``depth`` bytes in common with the one before it."""
        same = np.ones(max(0, len(order) - 1), bool)
        for ahead in [*range(0, self.depth - 8, 8), self.depth - 8]:
            at = np.flatnonzero(same)
            same[at] = self.eight[order[at] + ahead] == self.eight[order[at + 1] + ahead]
        return same


def earliest(text: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least key that holds each window, at the window's start, and which places start one.

    Piece k of ``text`` runs from ``bounds[k]`` to ``bounds[k + 1]`` and belongs to ``keys[k]``.
    """
    size = np.diff(bounds)
    piece = np.repeat(np.arange(len(size)), size)
    wanted = np.arange(len(text)) <= (bounds[1:] - WINDOW)[piece]
    suffixes = Suffixes(text, WINDOW)
    order = suffixes.sort(wanted)
    first = np.flatnonzero(np.append(True, ~suffixes.share_prefix(order)))
    least = np.full(len(text), NO_KEY)
    if len(order):
        lowest = np.minimum.reduceat(keys[piece[order]], first)
        least[order] = np.repeat(lowest, np.diff(np.append(first, len(order))))
    return least, wanted


def compare(text: np.ndarray, at: np.ndarray, size: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What of the pieces of ``text`` smaller keys hold: numbers of pieces, and ranges of bytes in them."""
    pieces = gather(text, at, size)
    begin, sums = np.cumsum(size) - size, byte_sums(pieces)
    content = mixed((sums[begin + size] - sums[begin]) * base_powers(len(sums))[1][begin] + size.astype(np.uint64))
    # Equal pieces enter the suffix array once, for the least key.
    _, one, same = np.unique(content, return_index=True, return_inverse=True)
    holder = np.full(len(one), NO_KEY)
    np.minimum.at(holder, same, keys)
    bounds = np.append(0, np.cumsum(size[one]))
    least, wanted = earliest(gather(pieces, begin[one], size[one]), bounds, holder)
    # All of a piece repeats for every later holder; for the first, what even smaller keys hold.
    later = np.flatnonzero(keys > holder[same])
    piece = np.repeat(np.arange(len(one)), np.diff(bounds))
    hit = wanted & (least < holder[piece])
    starts, stops = hit & ~np.append(False, hit[:-1]), hit & ~np.append(hit[1:], False)
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + WINDOW
    of = piece[starts]
    first = np.flatnonzero(keys == holder[same])
    first = first[np.argsort(same[first], kind="stable")]
    low, high = np.searchsorted(same[first], of), np.searchsorted(same[first], of, "right")
    many = high - low
    entry = first[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
    return (np.concatenate([later, entry]), np.concatenate([np.zeros(len(later), np.int64), np.repeat(starts - bounds[of], many)]),
            np.concatenate([size[later], np.repeat(stops - bounds[of], many)]))


def repeated_intervals(blocks: DataFrame) -> DataFrame:
    """``(block, starts, ends)``: bytes covered by windows that a smaller key holds too."""
    parts = shuffle_parts(blocks.sparkSession)

    def ask(held: pa.Table, told: pa.Table) -> pa.Table:
        block = Block.of(held.to_pylist()[0])
        runs, sums = byte_runs(block), byte_sums(block.data)
        shared = np.flatnonzero(shared_anchors(runs.anchor, block.keys[runs.doc], told, parts)[0])
        start, end, key = runs.first[shared], runs.last[shared] + WINDOW, block.keys[runs.doc[shared]]
        content = mixed((sums[end] - sums[start]) * base_powers(len(sums))[1][start] + (end - start).astype(np.uint64))
        # Of equal pieces in a block, only the first document's are compared with other blocks.
        later = key > first_holders(content, key)
        rows = [{"part": block.number % parts, "known": True, "starts": squeeze(start[later].astype(np.int32)), "ends": squeeze(end[later].astype(np.int32))}]
        start, end, key, anchor = start[~later], end[~later], key[~later], runs.anchor[shared][~later]
        for part, where in deal(anchor % np.uint64(parts)):
            s, e = start[where], end[where]
            rows.append({"part": part, "known": False, "starts": squeeze(s.astype(np.int32)), "ends": squeeze(e.astype(np.int32)),
                         "docs": squeeze(key[where]),
                         "buckets": squeeze((anchor[where] // np.uint64(parts)).astype(np.uint8)), "body": squeeze(gather(block.data, s, e - s))})
        return messages(block.number, rows)

    def answer(group: pa.Table) -> pa.Table:
        known = group.filter(group["known"]).select(["block", "starts", "ends"])
        rows = group.filter(pc.invert(group["known"])).to_pylist()
        if not rows:
            return known
        columns = (("starts", np.int32), ("ends", np.int32), ("docs", np.int64), ("buckets", np.uint8))
        starts, ends, keys, bucket = ([expand(r[c], k) for r in rows] for c, k in columns)
        owner = np.repeat(np.arange(len(rows)), [len(x) for x in starts])
        starts, ends, keys, bucket = (np.concatenate(x).astype(np.int64) for x in (starts, ends, keys, bucket))
        text, size = np.concatenate([expand(r["body"], np.uint8) for r in rows]), ends - starts
        at = np.cumsum(size) - size
        # Equal windows have equal anchors, so buckets of anchors can be sorted one after another.
        turn = np.cumsum(np.bincount(bucket, size, 256)) // ARRAY_BYTES
        found = []
        for _, some in deal(turn[bucket].astype(np.int64)):
            entry, begin, end = compare(text, at[some], size[some], keys[some])
            entry = some[entry]
            found.append((owner[entry], begin + starts[entry], end + starts[entry]))
        owner, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
        told = [(rows[k]["block"], squeeze(starts[where].astype(np.int32)), squeeze(ends[where].astype(np.int32))) for k, where in deal(owner)]
        return pa.concat_tables([known, pa.table({"block": pa.array([x[0] for x in told], pa.int64()), "starts": pa.array([x[1] for x in told], pa.binary()),
                                                  "ends": pa.array([x[2] for x in told], pa.binary())})])

    asked = blocks.groupBy("block").cogroup(anchor_spread(blocks, lambda block: byte_runs(block).anchor).groupBy("block")).applyInArrow(ask, MESSAGE)
    return asked.groupBy("part").applyInArrow(answer, "block long, starts binary, ends binary")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    Removes every byte covered by a ``WINDOW``-byte string that also starts in a
    document with a smaller key. Strings never cross documents and are judged on
    the input. A null text is empty; a null key counts as the largest; rows that
    repeat a key do not count as smaller than each other. ``kept`` holds the
    remaining bytes, which may end inside a character.
    """
    blocks = store_blocks(docs, key, text)

    def cut(held: pa.Table, intervals: pa.Table) -> pa.Table:
        block = Block.of(held.to_pylist()[0])
        gone = covered(len(block.data), intervals)
        begins = np.append(gone & ~np.append(False, gone[:-1]), False)
        inner = block.offsets[:-1][np.diff(block.offsets) > 0]
        begins[inner] = gone[inner]
        removed, spans = (np.append(0, np.cumsum(x)) for x in (gone, begins))
        kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        return pa.table({
            "key": pa.array(block.keys, mask=block.keys == NO_KEY), "n_bytes": np.diff(block.offsets),
            "n_removed": np.diff(removed[block.offsets]), "n_spans": np.diff(spans[block.offsets]),
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "kept": pa.array(kept, pa.binary())})

    return (blocks.groupBy("block").cogroup(repeated_intervals(blocks).groupBy("block"))
            .applyInArrow(cut, "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("key", key))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return remove_repeats(read_table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
