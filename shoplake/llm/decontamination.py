"""Benchmark passages in training text, found with a distributed positional inverted index.

The index has a row for each segment, some megabytes of whole documents: the
terms that occur, sorted, and for each its ascending word positions. Phrases are
looked up in every segment at once. A phrase starts from the postings of its
rarest term; each further term, in order of rarity, keeps the starts that its
own postings, moved by its place in the phrase, confirm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import pieces, read_table, settled, text_buffer
from shoplake.llm.hashing import WordRule, find_words

#: Words are runs of digits, letters a-z (A-Z folded) and everything beyond ASCII.
WORDS = WordRule(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True)
WINDOW = 10
SEGMENT_BYTES = 8 << 20
TEXT_BYTES = 1 << 20
#: Passages that are looked up together; more are taken in turns, so that what tasks receive stays small.
ITEMS_PER_TURN = 20_000
#: An item is near where all but one of its rarest terms stand within so many words of another.
NEAR_TERMS, NEAR_WORDS = 4, 30
#: Places of terms that a task looks around at a time, which bounds its memory.
PLACES_AT_ONCE = 2_000_000


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Segments of the positional index over every word of every text.

    ``keys`` and ``counts`` hold the documents and their numbers of words. Word
    positions run through a segment with one left free after each document, so no
    phrase crosses over. ``terms``, ``ends`` and ``places`` are packed arrays:
    the places of ``terms[k]`` end at ``ends[k]``. Null texts have no words.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def segment(keys: list, hashes: list, counts: list) -> pa.RecordBatch:
        words, count = np.concatenate(hashes), np.concatenate(counts)
        place = np.arange(len(words)) + np.repeat(np.arange(len(count)), count)
        terms, term = np.unique(words, return_inverse=True)
        posted = np.sort((term.astype(np.uint64) << np.uint64(32)) | place.astype(np.uint64))
        ends = np.searchsorted(posted, (np.arange(len(terms), dtype=np.uint64) + np.uint64(1)) << np.uint64(32))
        packed = [terms.tobytes(), ends.astype(np.uint32).tobytes(), posted.astype(np.uint32).tobytes()]
        return pa.RecordBatch.from_arrays(
            [pa.array([pa.concat_arrays(keys).to_pylist()]).cast(pa.list_(keys[0].type)), pa.array([count.astype(np.int32)]),
             *[pa.array([x], pa.binary()) for x in packed]], names=["keys", "counts", "terms", "ends", "places"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, hashes, counts, held = [], [], [], 0
        for batch in pieces(batches, "text", TEXT_BYTES):
            data, offsets = text_buffer(batch.column("text"))
            words = find_words(data, offsets, WORDS)
            keys.append(batch.column("key"))
            hashes.append(words.hashes)
            counts.append(np.diff(words.first))
            held += len(data)
            if held >= SEGMENT_BYTES:
                yield segment(keys, hashes, counts)
                keys, hashes, counts, held = [], [], [], 0
        if keys:
            yield segment(keys, hashes, counts)

    return (rows.mapInArrow(build, f"keys array<{kind}>, counts array<int>, terms binary, ends binary, places binary")
            .select(F.monotonically_increasing_id().alias("segment"), "*"))


@dataclass
class Passages:
    """Windows of benchmark items, as numbers into the sorted ``terms``; -1 after the end of a short one."""

    items: list
    terms: np.ndarray
    windows: np.ndarray
    item: np.ndarray
    lists: list[np.ndarray]

    @classmethod
    def of(cls, items: list, texts: pa.Array, window: int) -> Passages:
        data, offsets = text_buffer(texts)
        words = find_words(data, offsets, WORDS)
        terms, numbers = np.unique(words.hashes, return_inverse=True)
        lists = np.split(numbers, words.first[1:-1]) if len(items) else []
        rows, item = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        for k, x in enumerate(lists):
            if len(x):
                short = np.full(max(0, window - len(x)), -1)
                own = np.unique(np.lib.stride_tricks.sliding_window_view(np.concatenate([x, short]), window), axis=0)
                rows.append(own)
                item.append(np.full(len(own), k))
        return cls(items, terms, np.concatenate(rows), np.concatenate(item), lists)


class Segment:
    """Postings of the looked-up terms in one segment."""

    def __init__(self, row: dict, wanted: np.ndarray):
        terms, ends = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["ends"], np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(terms, wanted), max(0, len(terms) - 1))
        found = terms[at] == wanted if len(terms) else np.zeros(len(wanted), bool)
        begins = np.concatenate([[0], ends])[at] if len(terms) else np.zeros(len(wanted), np.int64)
        self.count = np.where(found, ends[at] - begins, 0) if len(terms) else np.zeros(len(wanted), np.int64)
        self.first = np.cumsum(self.count) - self.count
        index = np.repeat(begins - self.first, self.count) + np.arange(self.count.sum())
        self.places = np.frombuffer(row["places"], np.uint32)[index].astype(np.int64)
        self.posted = (np.repeat(np.arange(len(wanted)), self.count) << 32) | self.places

    def postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of each of ``terms``, and which of them a place belongs to."""
        count = self.count[terms]
        of = np.repeat(np.arange(len(terms)), count)
        inner = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        return self.places[self.first[terms][of] + inner], of

    def holds(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the term has a place from ``low`` to ``high``."""
        at = np.searchsorted(self.posted, (terms << 32) | np.maximum(low, 0))
        return (at < len(self.posted)) & (self.posted[np.minimum(at, len(self.posted) - 1)] <= ((terms << 32) | high)) & (high >= 0)


def find_phrases(segment: Segment, windows: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and first place of every occurrence of a window."""
    possible = np.flatnonzero(((windows < 0) | (segment.count[windows] > 0)).all(axis=1))
    windows = windows[possible]
    order = np.argsort(np.where(windows < 0, np.iinfo(np.int64).max, rarity[windows]), axis=1, kind="stable")
    if not len(windows):
        return possible, possible
    places, of = segment.postings(windows[np.arange(len(windows)), order[:, 0]])
    start = places - order[of, 0]
    for k in range(1, windows.shape[1]):
        slot = order[of, k]
        term = windows[of, slot]
        kept = term < 0
        kept[~kept] = segment.holds(term[~kept], (start + slot)[~kept], (start + slot)[~kept])
        start, of = start[kept], of[kept]
    return possible[of], start


@dataclass
class RareTerms:
    """For each item that can be near, the rarest of its terms that occur, -1 after
    the last, and how many of them must stand together."""

    owner: np.ndarray
    terms: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, lists: list[np.ndarray], rarity: np.ndarray) -> RareTerms:
        rows = []
        for k, words in enumerate(lists):
            terms = np.unique(words)
            # An item of few terms must be there with all of them.
            needed = NEAR_TERMS - 1 if len(terms) >= NEAR_TERMS else len(terms)
            occurring = terms[rarity[terms] > 0]
            rare = occurring[np.argsort(rarity[occurring], kind="stable")][:NEAR_TERMS]
            if len(terms) and len(rare) >= needed:
                rows.append([k, needed, *rare, *[-1] * (NEAR_TERMS - len(rare))])
        table = np.array(rows, np.int64).reshape(-1, NEAR_TERMS + 2)
        return cls(table[:, 0], table[:, 2:], table[:, 1])


def find_near(segment: Segment, rare: RareTerms, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows ``(document, item)`` wherever enough of an item's rare terms stand close by.

    One of them may be missing, so the places of the rarest and of the second are looked
    around, up to the ends of their documents, which start at ``first`` and have ``counts`` words.
    """
    there = (rare.terms >= 0) & (segment.count[rare.terms] > 0)
    possible = np.flatnonzero(there.sum(axis=1) >= rare.needed)
    found = [np.zeros((0, 2), np.int64)]
    for anchor in (0, 1):
        rows = possible[there[possible, anchor]]
        turn = np.cumsum(segment.count[rare.terms[rows, anchor]]) // PLACES_AT_ONCE
        for some in np.split(rows, np.flatnonzero(np.diff(turn)) + 1):
            places, of = segment.postings(rare.terms[some, anchor])
            of, doc = some[of], np.searchsorted(first, places, "right") - 1
            low, high = np.maximum(places - NEAR_WORDS, first[doc]), np.minimum(places + NEAR_WORDS, first[doc] + counts[doc] - 1)
            together = np.zeros(len(of), np.int64)
            for terms in rare.terms[of].T:
                together += (terms >= 0) & segment.holds(np.maximum(terms, 0), low, high)
            kept = together >= rare.needed[of]
            found.append(np.unique(np.stack([doc[kept], rare.owner[of[kept]]], axis=1), axis=0))
    return np.concatenate(found)


def look_up(index: DataFrame, items: list, texts: pa.Array, window: int = WINDOW) -> DataFrame:
    """``(segment, doc, words, items, near)`` for each document that holds or comes near one of the items.

    ``doc`` counts the documents of a segment, ``words`` lists the words inside
    phrases, ``items`` the items with phrases there, ``near`` those of which all but
    one of the rarest terms that occur anywhere stand close together.
    """
    spark, passages = index.sparkSession, Passages.of(items, texts, window)
    shared = spark.sparkContext.broadcast(passages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = shared.value.terms, np.zeros(len(shared.value.terms), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                terms, ends = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["ends"], np.uint32).astype(np.int64)
                _, here, there = np.intersect1d(wanted, terms, assume_unique=True, return_indices=True)
                total[here] += np.diff(ends, prepend=0)[there]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    # How often each looked-up term occurs in all segments.
    counted = index.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    rarity = np.zeros(len(passages.terms), np.int64)
    rarity[counted["term"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    rare = RareTerms.of(passages.lists, rarity)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                segment = Segment(row, given.terms)
                counts = np.array(row["counts"], np.int64)
                first = np.cumsum(counts + 1) - counts - 1
                window, start = find_phrases(segment, given.windows, rarity)
                size = (given.windows >= 0).sum(axis=1)[window]
                hit = np.unique(np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum()))
                found: dict[int, tuple[list, set, set]] = {}
                for doc, word in zip(np.searchsorted(first, hit, "right") - 1, hit, strict=True):
                    found.setdefault(int(doc), ([], set(), set()))[0].append(int(word - first[doc]))
                for doc, k in set(zip((np.searchsorted(first, start, "right") - 1).tolist(), given.item[window].tolist(), strict=True)):
                    found[doc][1].add(k)
                for doc, k in find_near(segment, rare, first, counts).tolist():
                    found.setdefault(doc, ([], set(), set()))[2].add(k)
                docs = sorted(found)
                names = [[[given.items[k] for k in sorted(found[d][part])] for d in docs] for part in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["segment"]] * len(docs), pa.int64()), pa.array(docs, pa.int32()), pa.array([found[d][0] for d in docs], pa.list_(pa.int32())),
                     *[pa.array(x, pa.list_(pa.string())) for x in names]], names=["segment", "doc", "words", "items", "near"])

    return index.select("segment", "counts", "terms", "ends", "places").mapInArrow(
        match, "segment long, doc int, words array<int>, items array<string>, near array<string>")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit``, ``items`` and ``near_items``.

    A word is hit when it lies in an occurrence of ``WINDOW`` consecutive words
    of an item, or of a whole item with fewer. ``items`` (as strings, sorted) have
    such an occurrence. ``near_items`` have ``NEAR_TERMS - 1`` of their ``NEAR_TERMS`` rarest
    words close together, so they are found when words were replaced; words that no
    text holds don't count, and an item of fewer different words needs all of them.
    Null texts have no words; null item ids are left out of the lists but their
    text is looked up. Rows that repeat a key keep a row each.
    """
    index = settled(build_index(docs, key, text), "positional-index")
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("\0")).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    turns = -(-items.count() // ITEMS_PER_TURN)
    found = None
    for turn in range(max(1, turns)):
        # ITEMS_PER_TURN passages on average.
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(max(1, turns))) == turn).toArrow()
        texts = some.column("text").combine_chunks() if len(some) else pa.array([], pa.string())
        one = look_up(index, some.column("item").to_pylist(), texts)
        found = one if found is None else found.unionByName(one)
    found = found.groupBy("segment", "doc").agg(*[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("words", "items", "near")])
    rows = index.select("segment", F.posexplode(F.arrays_zip("keys", "counts")).alias("doc", "one"))

    def named(column: str) -> F.Column:
        return F.filter(F.coalesce(column, F.array().cast("array<string>")), lambda x: x != "\0")

    return rows.join(found, ["segment", "doc"], "left").select(
        F.col("one.keys").alias(key), F.col("one.counts").cast("long").alias("n_words"),
        F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_hit"), named("items").alias("items"), named("near").alias("near_items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged with all their columns.

    Null texts hold none; rows that repeat a ``doc_id`` are judged each by its text.
    """
    row = F.xxhash64("doc_id", "text")
    found = find_benchmark(docs.select(row.alias("row"), "text"), benchmark, key="row").where("n_hit > 0").select("row").distinct()
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["row"], "left_anti")
