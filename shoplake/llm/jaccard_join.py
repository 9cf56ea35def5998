"""Near-duplicate documents by a Jaccard join over a token-group matrix.

A document's tokens are its distinct ``SHINGLE``-word strings. Similar documents
form groups, by their least token hash, and are compared within them first. The
matrix then lists the tokens of each group's union. A document probes it for
groups with documents it is not connected to yet. The overlap of document and
union bounds the overlap with every member, so a group is opened, and its
members compared one by one, only if that bound reaches the threshold.

Only documents that share enough of their tokens with others take part, and
equal token sets take part once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import components, mixed, read_table, renewed, settled, shuffle_parts
from shoplake.llm.hashing import SPACES, WordRule, base_powers, find_words
from shoplake.llm.repeats import NO_KEY, Block, anchor_spread, shared_anchors, store_blocks

SHINGLE = 5
#: Documents link when ``PERCENT`` of the union's tokens are common.
PERCENT = 75
#: Documents of a group; what would be more is split into groups that share one document.
GROUP = 256
WORDS = WordRule(SPACES, lower=True)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a block, sorted and distinct within each document, and where each document's begin.

    A document with fewer than ``SHINGLE`` words has its whole sequence as one token.
    """
    words = find_words(block.data, block.offsets, WORDS)
    up, down = base_powers(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * up[:len(words.hashes)], out=sums[1:])
    count = np.diff(words.first)
    tokens = np.where(count == 0, 0, np.maximum(1, count - SHINGLE + 1))
    bounds = np.append(0, np.cumsum(tokens))
    start = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], tokens)
    end = np.minimum(start + SHINGLE, np.repeat(words.first[1:], tokens))
    hashes = mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate([hashes[:0], *sets]), np.append(0, np.cumsum([len(x) for x in sets])).astype(np.int64)


def token_sets(blocks: DataFrame) -> DataFrame:
    """``(key, n, name, tokens, least, shared, probes)`` for each document.

    ``name`` stands for the token set. ``tokens`` (packed) is null when less than
    ``PERCENT`` of the document's tokens occur elsewhere: it links with nothing.
    ``least`` is its least token, ``shared`` the number of those that others hold.
    ``probes`` are its rarest ones (by spread, then value), so many that two linked
    documents share one; without those that no other document holds.
    """
    parts = shuffle_parts(blocks.sparkSession)

    def build(held: pa.Table, told: pa.Table) -> pa.Table:
        block = Block.of(held.to_pylist()[0])
        tokens, bounds = shingles(block)
        size = np.diff(bounds)
        doc = np.repeat(np.arange(len(size)), size)
        common, spread = shared_anchors(tokens, doc, told, parts)
        shared = np.append(0, np.cumsum(common))
        linked = (size > 0) & (100 * np.diff(shared[bounds]) >= PERCENT * size)
        sums = np.append(np.uint64(0), np.cumsum(mixed(tokens + np.uint64(1)), dtype=np.uint64))
        name = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + size.astype(np.uint64)).view(np.int64)
        each = [tokens[a:b] if x else None for a, b, x in zip(bounds[:-1], bounds[1:], linked, strict=True)]
        probes = []
        for start, x in zip(bounds, each, strict=False):
            if x is None:
                probes.append(None)
                continue
            rare = np.argsort(spread[start:start + len(x)], kind="stable")[:len(x) - -(-PERCENT * len(x) // 100) + 1]
            probes.append(x[rare[common[start + rare]]].view(np.int64))
        return pa.table({"key": pa.array(block.keys), "n": size, "name": name, "shared": np.diff(shared[bounds]), "tokens": pa.array([None if x is None else x.tobytes() for x in each], pa.binary()),
                         "least": pa.array([None if x is None else int(x[0].view(np.int64)) for x in each], pa.int64()), "probes": pa.array(probes, pa.list_(pa.int64()))})

    return (blocks.groupBy("block").cogroup(anchor_spread(blocks, lambda block: shingles(block)[0]).groupBy("block"))
            .applyInArrow(build, "key long, n long, name long, shared long, tokens binary, least long, probes array<long>"))


class Group:
    """Documents by their tokens, and the union of these."""

    def __init__(self, tokens: list[bytes]):
        self.sets = [np.frombuffer(x, np.uint64) for x in tokens]
        self.size = np.array([len(x) for x in self.sets])
        self.union, self.column = np.unique(np.concatenate(self.sets), return_inverse=True)
        self.starts = np.cumsum(self.size) - self.size

    def linked(self, query: np.ndarray) -> np.ndarray:
        """The documents that link with ``query``; opens the group only if its union may hold one."""
        at = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        at = at[self.union[at] == query]
        if 100 * len(at) < PERCENT * max(len(query), self.size.min()):
            return at[:0]
        common = np.zeros(len(self.union), np.int64)
        common[at] = 1
        common = np.add.reduceat(common[self.column], self.starts)
        return np.flatnonzero(100 * common >= PERCENT * (self.size + len(query) - common))


def link_within(grouped: DataFrame) -> DataFrame:
    """Links ``(a, b)`` among the documents of each group."""
    def compare(group: pa.Table) -> pa.Table:
        keys, own = group["key"].to_numpy(), Group(group["tokens"].to_pylist())
        pairs = [(keys[k], keys[j]) for k, tokens in enumerate(own.sets) for j in own.linked(tokens) if j > k]
        return pa.table({"a": pa.array([x[0] for x in pairs], pa.int64()), "b": pa.array([x[1] for x in pairs], pa.int64())})

    return renewed(grouped.select("least", "share", "key", "tokens")).groupBy("least", "share").applyInArrow(compare, "a long, b long")


def link_across(sets: DataFrame, grouped: DataFrame, near: DataFrame, narrow: bool) -> DataFrame:
    """Links between documents that the components ``near`` do not connect yet.

    When ``narrow``, a single document of each component asks a single group for
    each token: few questions, which connect most of what a large family has in
    common, so that the full search that follows has little left to ask.

    Tokens have one order everywhere. The first that two documents share leaves
    them ``rest`` common tokens at most, itself included: those that come no
    earlier and that others hold. A token asks only where that can reach the
    threshold, which holds for the first shared token of every linked pair.
    """
    placed = grouped.select("key", "n", "shared", "least", "share", "probes").join(near, "key")
    posted = (placed.select("key", "n", "shared", "component", "least", "share", F.posexplode("probes").alias("place", "token"))
              .withColumn("rest", F.col("shared") - F.col("place")).drop("shared", "place").repartition("token"))
    # A token that only connected documents have leads nowhere new.
    posted = settled(renewed(posted).join(posted.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y"), "token"), "open-tokens")
    matrix = posted.groupBy("token", "component", "least", "share").agg(F.min("n").alias("low"), F.max("rest").alias("most"))
    probes = posted.select("token", "key", F.col("component").alias("own"), F.col("n").alias("size"), "rest").distinct()
    if narrow:
        matrix = matrix.groupBy("token").agg(F.min(F.struct("component", "least", "share", "low", "most")).alias("one")).select("token", "one.*")
        probes = probes.groupBy("token", "own").agg(F.min(F.struct("key", "size", "rest")).alias("one")).select("token", "own", "one.*")
    fits = (F.col("own") > F.col("component")) & ((100 + PERCENT) * F.least("rest", "most") >= PERCENT * (F.col("size") + F.col("low")))
    asked = probes.join(matrix, "token").where(fits).select("key", "least", "share").distinct()
    asked = settled(asked, "asked-groups")

    def compare(members: pa.Table, queries: pa.Table) -> pa.Table:
        pairs = []
        if len(members) and len(queries):
            keys, group = members["key"].to_numpy(), Group(members["tokens"].to_pylist())
            for key, tokens in zip(queries["key"].to_pylist(), queries["tokens"].to_pylist(), strict=True):
                pairs += [(key, keys[j]) for j in group.linked(np.frombuffer(tokens, np.uint64)) if keys[j] != key]
        return pa.table({"a": pa.array([x[0] for x in pairs], pa.int64()), "b": pa.array([x[1] for x in pairs], pa.int64())})

    members = grouped.select("least", "share", "key", "tokens").join(asked.select("least", "share").distinct(), ["least", "share"])
    return renewed(members).groupBy("least", "share").cogroup(renewed(asked.join(sets.select("key", "tokens"), "key")).groupBy("least", "share")).applyInArrow(compare, "a long, b long")


def group_similar(sets: DataFrame) -> DataFrame:
    """``sets`` with their group: the least token hash, ``least``, and a ``share`` of about ``GROUP`` documents.

    Every share of a large group also holds the group's first document, through
    which its near copies connect.
    """
    sizes = sets.groupBy("least").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("shares"), F.min("key").alias("head"))
    # Few rows: at most one for every GROUP documents.
    split = settled(sizes.where("shares > 1"), "large-groups")
    sets = sets.join(split, "least", "left")
    own = F.pmod(F.xxhash64("key"), F.col("shares")).cast("int")
    share = F.when(F.col("shares").isNull(), F.array(F.lit(0))).when(F.col("key") == F.col("head"), F.sequence(F.lit(0), F.col("shares") - 1)).otherwise(F.array(own))
    return sets.withColumn("share", F.explode(share)).drop("shares", "head")


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when their token sets have a Jaccard similarity of at least
    ``PERCENT`` / 100; ``component_id`` is the smallest key that links reach, the
    document's own included. Words are what stands between ASCII white space, A-Z
    folded. Null or empty texts have no tokens and link with nothing. A null key
    counts as the largest and is never reported as a component. Rows that repeat
    a key are judged each by its text.
    """
    rows = settled(token_sets(store_blocks(docs, key, text)), "token-sets")
    able = rows.where("tokens IS NOT NULL")
    one = F.min(F.struct("key", "n", "shared", "tokens", "least", "probes")).alias("one")
    sets = settled(able.groupBy("name").agg(one).select("name", "one.*"), "distinct-sets")
    grouped = group_similar(sets)
    near = components(link_within(grouped)).withColumnRenamed("id", "key")
    near = settled(sets.select("key").distinct().join(near, "key", "left").select("key", F.coalesce("component", "key").alias("component")), "group-components")
    for narrow in (True, False):
        links = link_across(sets, grouped, near, narrow)
        for side in ("a", "b"):
            links = links.join(near.select(F.col("key").alias(side), F.col("component").alias(f"of_{side}")), side)
        further = components(links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))).select(F.col("id").alias("component"), F.col("component").alias("further"))
        near = settled(near.join(further, "component", "left").select("key", F.coalesce("further", "component").alias("component")), "joined-components")
    found = sets.join(near, "key").select("name", "component")
    own = F.when(F.col("tokens").isNotNull(), F.col("component"))
    return rows.join(found, "name", "left").select(
        F.nullif("key", F.lit(NO_KEY)).alias(key), F.col("n").alias("n_shingles"), F.nullif(F.coalesce(own, "key"), F.lit(NO_KEY)).alias("component_id"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return join_similar(read_table(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest key, and all others, with all their columns.

    Texts without words and rows without a ``doc_id`` stay. Rows that share a
    ``doc_id`` stay or go together.
    """
    found = join_similar(docs.select("doc_id", "text")).where("doc_id > component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(found, docs["doc_id"] == found["copy"], "left_anti")
