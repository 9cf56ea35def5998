"""Prefix trie of conversations: which openings are shared, and what a cache of them would save.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it. Subtree totals are rolled up in bands of a fixed number of
depths: a node's own figures go only to its ancestors in the same band, and the
finished total of a band's top node then goes to the band above. A trie of depth
D needs about sqrt(D) rounds, and no node gives more than about sqrt(D) rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import settled

#: Range of conversation ids that are joined to one text before they are digested.
IDS_PER_CHUNK = 1_000
NODE = "struct<depth:int,a:bigint,b:bigint>"
ROOT = "named_struct('depth', 0, 'a', 0L, 'b', 0L)"
NO_DIGEST = hashlib.sha256(b"").hexdigest()


def prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, node, chars, last)`` for every turn.

    ``node`` names the sequence of turns up to this one: its length and 128 bits of
    hashes of each turn with its place. They are combined as a window moves along,
    so a conversation of any length is read row by row. ``chars`` is the length of
    the turn's text, ``last`` says that no turn follows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.char_length(text).cast("long").alias("chars"), said.alias("said"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = F.struct("depth", F.bit_xor(F.xxhash64("depth", "said")).over(so_far).alias("a"),
                    F.bit_xor(F.xxhash64("said", "depth")).over(so_far).alias("b"))
    return (rows.withColumn("depth", F.row_number().over(order))
            .select("conv_id", node.alias("node"), "chars", F.lead("depth").over(order).isNull().alias("last")))


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` from ``(node, conv_id)``: SHA-256 of each node's ids in ascending order, joined by commas.

    Ids are joined in chunks first; then a task feeds a node's chunks to the digest
    one after another, so it holds few ids at a time, however many end at one node.
    """
    chunks = ends.groupBy("node", F.expr(f"conv_id div {IDS_PER_CHUNK}").alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            nodes, done = batch.column("node"), []
            for k, ids in enumerate(batch.column("ids")):
                here = nodes[k].as_py()
                if here == node:
                    state.update(b",")
                else:
                    if state:
                        done.append({"node": node, "ends_sha256": state.hexdigest()})
                    node, state = here, hashlib.sha256()
                state.update(ids.as_buffer())
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("node", pa.struct([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
    ordered = chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
    return ordered.mapInArrow(digest, f"node {NODE}, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` ``(conv_id, turn, role, text)``.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below
    it), ``saved_tokens`` (characters that are not read again if each node at or below
    it is read once), ``ends_sha256`` (digest of the ids of conversations ending here).

    ``conversations`` lists further ``conv_id`` values, so that those without a turn
    count as members of the root. ``band`` is the number of depths in a band.

    Turns are ordered by ``turn``, null first; those with an equal one by a digest of
    their role and text. A null role or text equals an empty one, a repeated row is a
    turn of its own, rows without a ``conv_id`` are left out, further columns are
    ignored. Without a conversation there are no rows.
    """
    rows = settled(prefixes(turns), "prefixes")
    deepest = rows.agg(F.max("node.depth")).first()[0] or 0
    band = band or max(4, math.isqrt(deepest) + 1)
    nodes, ends = _nodes(rows, conversations, band)
    nodes = settled(_within_bands(nodes, band), "bands")

    # From the deepest band up: the totals of its top nodes are complete and go to every ancestor in the band above.
    passed = []
    for depth in range(deepest // band * band, 0, -band):
        tops = nodes.where(F.col("node.depth") == depth).select("node", "above", "n_leaves", "saved_tokens")
        tops = _added(tops, passed[-1]) if passed else tops
        passed.append(settled(tops.select(F.explode("above").alias("node"), "n_leaves", "saved_tokens")
                              .groupBy("node").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")), "passed"))
    if passed:
        nodes = _added(nodes, reduce(DataFrame.unionByName, passed))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.withColumn("parent", F.try_element_at("above", F.lit(-1)))
            .join(parents, "parent", "left").join(end_digests(ends), "node", "left")
            .select("conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_DIGEST)).alias("ends_sha256")))


def _nodes(rows: DataFrame, conversations: DataFrame | None, band: int) -> tuple[DataFrame, DataFrame]:
    """The nodes with their own figures, and ``(node, conv_id)`` of each conversation's last node.

    ``above`` holds the ancestors that a node's total goes to, the parent last: those
    in its band or, for a band's top node, all of the band above.
    """
    before = Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(-band, -1)
    root = F.expr(f"IF(node.depth <= {band}, array({ROOT}), CAST(array() AS array<{NODE}>))")
    start = F.expr(f"(node.depth - 1) div {band} * {band}")
    rows = rows.withColumn("above", F.filter(F.concat(root, F.collect_list("node").over(before)), lambda x: x["depth"] >= start))
    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.every("last").alias("childless"), F.first("above").alias("above"))

    ids = rows.where("last").select("conv_id", F.lit(True).alias("turns"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(False).alias("turns")))
    ids = ids.groupBy("conv_id").agg(F.max("turns").alias("turns"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.lit(0).cast("long").alias("chars"),
                   (~F.max("turns")).alias("childless")).where("n_convs > 0").select(
        F.expr(ROOT).alias("node"), "*", F.expr(f"CAST(array() AS array<{NODE}>)").alias("above"))
    ends = rows.where("last").select("node", "conv_id").unionByName(ids.where("NOT turns").select(F.expr(ROOT).alias("node"), "conv_id"))
    return nodes.unionByName(root), ends


def _within_bands(nodes: DataFrame, band: int) -> DataFrame:
    """Children of each node, and the totals of the part of its subtree that lies in its band."""
    nodes = nodes.select("node", "conv_id", "n_convs", "above", F.col("childless").cast("long").alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    own = F.struct("node", F.lit(0).cast("long").alias("children"), "leaves", "saved")
    top = F.col("node.depth") % band == 0  # its total is not complete yet

    def given(ancestor, place):
        child = (place == F.size("above") - 1).cast("long")
        return F.struct(ancestor.alias("node"), child.alias("children"), F.when(top, 0).otherwise(F.col("leaves")).alias("leaves"),
                        F.when(top, 0).otherwise(F.col("saved")).alias("saved"))

    sums = (nodes.select(F.explode(F.concat(F.array(own), F.transform("above", given))).alias("x")).select("x.*")
            .groupBy("node").agg(F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    return nodes.drop("leaves", "saved").join(sums, "node")


def _added(nodes: DataFrame, more: DataFrame) -> DataFrame:
    return (nodes.join(more, "node", "left")
            .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)))
            .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)))
            .drop("more_leaves", "more_saved"))
