"""Removal of repeated word sequences, found by the hashes of windows around shared seeds.

Seeds are winnowed anchors: the least hash among the short word strings of each
window. Where two documents share a seed, every window of ``WINDOW`` words around
it is hashed and traced to the first document that holds an equal one.
Neighbouring windows join into maximal repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.common import read_table, shuffle_parts
from shoplake.llm.hashing import SPACES, WordRule, Words, find_words, window_hashes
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

WINDOW = 13
#: Words of a seed.
SEED = 5
WORDS = WordRule(SPACES)


def word_runs(words: Words) -> Runs:
    """Neighbouring windows around one seed."""
    seeds = window_hashes(words.hashes, SEED) if len(words.hashes) >= SEED else words.hashes[:0]
    return find_runs(seeds, WINDOW - SEED + 1, WINDOW, words.first)


def joined(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal repeats, as ranges of words, from the ascending starts of repeated windows."""
    new = np.append(True, starts[1:] > starts[:-1] + 1)[:len(starts)]
    last = np.append(new[1:], True)[:len(starts)]
    return starts[new].astype(np.int32), (starts[last] + WINDOW).astype(np.int32)


def repeated_phrases(blocks: DataFrame) -> DataFrame:
    """``(block, starts, ends)``: words covered by windows that a smaller key holds too."""
    parts = shuffle_parts(blocks.sparkSession)

    def extend(held: pa.Table, told: pa.Table) -> pa.Table:
        block = Block.of(held.to_pylist()[0])
        words = find_words(block.data, block.offsets, WORDS)
        runs = word_runs(words)
        shared, _ = shared_anchors(runs.anchor, block.keys[runs.doc], told, parts)
        first, size = runs.first[shared], (runs.last - runs.first + 1)[shared]
        start = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        if not len(start):
            return messages(block.number, [])
        content, key = window_hashes(words.hashes, WINDOW)[start], np.repeat(block.keys[runs.doc[shared]], size)
        # Of equal windows in a block, only the first document's are compared with other blocks.
        later = key > first_holders(content, key)
        starts, ends = joined(start[later])
        rows = [{"part": block.number % parts, "known": True, "starts": squeeze(starts), "ends": squeeze(ends)}]
        start, key, content = start[~later], key[~later], content[~later]
        for part, where in deal(content % np.uint64(parts)):
            rows.append({"part": part, "known": False, "starts": squeeze(start[where].astype(np.int32)), "docs": squeeze(key[where]), "body": squeeze(content[where])})
        return messages(block.number, rows)

    def trace(group: pa.Table) -> pa.Table:
        known = group.filter(group["known"]).select(["block", "starts", "ends"])
        rows = group.filter(pc.invert(group["known"])).to_pylist()
        if not rows:
            return known
        starts, keys, content = ([expand(r[c], k) for r in rows] for c, k in (("starts", np.int32), ("docs", np.int64), ("body", np.uint64)))
        owner = np.repeat(np.arange(len(rows)), [len(x) for x in starts])
        starts, keys, content = (np.concatenate(x) for x in (starts, keys, content))
        repeated = keys > first_holders(content, keys)
        owner, starts = owner[repeated], starts[repeated]
        told = [(rows[k]["block"], *map(squeeze, joined(starts[where]))) for k, where in deal(owner)]
        return pa.concat_tables([known, pa.table({"block": pa.array([x[0] for x in told], pa.int64()), "starts": pa.array([x[1] for x in told], pa.binary()),
                                                  "ends": pa.array([x[2] for x in told], pa.binary())})])

    seeds = anchor_spread(blocks, lambda block: word_runs(find_words(block.data, block.offsets, WORDS)).anchor)
    asked = blocks.groupBy("block").cogroup(seeds.groupBy("block")).applyInArrow(extend, MESSAGE)
    return asked.groupBy("part").applyInArrow(trace, "block long, starts binary, ends binary")


def remove_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``.

    Removes every word covered by a window of ``WINDOW`` words whose sequence
    also starts in a document with a smaller key; windows are judged on the
    input. Words are what stands between ASCII white space, unchanged; ``kept``
    joins the others by single spaces. A null text has no words; a null key
    counts as the largest; rows that repeat a key do not count as smaller than
    each other.
    """
    blocks = store_blocks(docs, key, text)

    def cut(held: pa.Table, intervals: pa.Table) -> pa.Table:
        block = Block.of(held.to_pylist()[0])
        words = find_words(block.data, block.offsets, WORDS)
        gone = covered(len(words.hashes), intervals)
        # Kept bytes: those of kept words, and one after each word that another kept word of its document follows.
        stays = np.flatnonzero(~gone)
        doc = np.searchsorted(words.first, stays, "right") - 1
        follows = np.append(doc[1:] == doc[:-1], False)[:len(stays)]
        change = np.zeros(len(block.data) + 2, np.int32)
        change[words.starts[stays]] += 1
        change[words.ends[stays] + follows] -= 1
        data = block.data.copy()
        data[words.ends[stays[follows]]] = 0x20
        keep = np.cumsum(change[:len(data)]) > 0
        kept = [data[a:b][keep[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        removed = np.append(0, np.cumsum(gone))
        return pa.table({
            "key": pa.array(block.keys, mask=block.keys == NO_KEY), "n_words": np.diff(words.first), "n_removed": np.diff(removed[words.first]),
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return (blocks.groupBy("block").cogroup(repeated_phrases(blocks).groupBy("block"))
            .applyInArrow(cut, "key long, n_words long, n_removed long, kept_sha256 string, kept string").withColumnRenamed("key", key))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the word sequences that earlier documents hold."""
    return remove_phrases(read_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
