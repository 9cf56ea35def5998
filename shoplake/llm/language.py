"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, up to ``ORDER`` bytes deep, holds how
often each byte followed. A byte costs its code length in the deepest context
that knows it; every deeper context that was seen without it adds its escape.
The statistics are frozen after training, so the cost of a byte is a function of
the ``ORDER`` + 1 bytes that end with it, and whole columns of texts are scored
by array lookups. A text's language is the one that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import kept, pieces, read_table, text_buffer

ORDER = 3
#: Labelled documents of each language that statistics come from, drawn by a hash. Every context in them is kept.
SAMPLE_DOCS = 2_000
UNDETERMINED = "und"
#: Share of the held-out documents that set what a text in a known language may cost, and how much more it may be.
USUAL, MARGIN = 0.999, 1.25
#: Bytes that cost nothing, as a few words tell too little to reject a text.
SHORT = 16
TEXT_BYTES = 512 << 10
#: What stands before every text, so that its first bytes have a context of their own.
BEFORE = b"\n" * ORDER


def grams(data: np.ndarray) -> np.ndarray:
    """For each byte from ``ORDER`` on, it and the ``ORDER`` bytes before it as one number."""
    wide = data.astype(np.uint32)
    out = np.zeros(max(0, len(data) - ORDER), np.uint32)
    for k in range(ORDER + 1):
        out = (out << np.uint32(8)) | wide[k:k + len(out)]
    return out


@dataclass
class Children:
    """Which bytes follow each node of a level: a bit for each byte, in four words a node.

    Children are numbered from 1 in the order of their parents and bytes, so the bits
    below a child's own, added to the ``first`` child of its word, give its number.
    """

    words: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, parents: np.ndarray, following: np.ndarray, count: int) -> Children:
        """``parents``, ascending, and the byte ``following`` each; ``count`` nodes in all."""
        slot = parents * 4 + (following >> 6)
        words = np.zeros(count * 4, np.uint64)
        np.bitwise_or.at(words, slot, np.uint64(1) << (following & 63).astype(np.uint64))
        return cls(words, np.searchsorted(slot, np.arange(count * 4)).astype(np.int32) + 1)

    def find(self, parents: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The child of each parent for a byte, 0 where it has none."""
        slot, bit = parents * 4 + (following >> 6), np.uint64(1) << (following & 63).astype(np.uint64)
        word = self.words[slot]
        return np.where(word & bit, self.first[slot] + np.bitwise_count(word & (bit - np.uint64(1))), 0).astype(np.int32)


@dataclass
class ContextTrees:
    """Frozen statistics: ``step[k]`` finds the node of k + 1 bytes, ``cost[k]`` and ``escape[k]`` hold bits by node and language."""

    languages: list[str]
    step: list[Children] = field(default_factory=list)
    cost: list[np.ndarray] = field(default_factory=list)
    escape: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def from_counts(cls, languages: list[str], seen: np.ndarray, counts: np.ndarray) -> ContextTrees:
        """``counts[i, l]``: how often language l has the bytes ``seen[i]`` (see ``grams``)."""
        model = cls(languages)
        levels = []
        for k in range(ORDER + 1):  # strings of k + 1 bytes
            strings, where = np.unique(seen & np.uint32((1 << 8 * (k + 1)) - 1), return_inverse=True)
            total = np.zeros((len(strings), len(languages)))
            np.add.at(total, where, counts)
            levels.append((strings, total))
        shorter = np.zeros(0, np.uint32)
        below = np.full((1, len(languages)), 8.0)  # without any context, a byte takes 8 bits
        for k, (strings, total) in enumerate(levels):
            context, of = np.unique(strings >> np.uint32(8), return_inverse=True)
            sums, kinds = np.zeros((2, len(context), len(languages)))
            np.add.at(sums, of, total)
            np.add.at(kinds, of, total > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(sums > 0, -np.log2(kinds / (sums + kinds)), 0.0)
                direct = -np.log2(total / (sums + kinds)[of])
            if k:
                # All but those that begin before a text, where no shorter string ends.
                kept = np.flatnonzero(np.isin(strings >> np.uint32(8), shorter) & np.isin(strings & np.uint32((1 << 8 * k) - 1), shorter))
                tail = np.searchsorted(shorter, strings[kept] & np.uint32((1 << 8 * k) - 1)) + 1
                head = np.searchsorted(shorter, strings[kept] >> np.uint32(8)) + 1
            else:
                kept, tail, head = np.arange(len(strings)), np.zeros(len(strings), int), np.zeros(len(strings), int)
            # Node 0 stands for every string that is not in the tree.
            cost = np.zeros((len(kept) + 1, len(languages)), np.float32)
            cost[1:] = np.where(total[kept] > 0, direct[kept], escape[of[kept]] + below[tail])
            step = Children.of(head, (strings[kept] & np.uint32(255)).astype(np.int64), len(shorter) + 1)
            leave = np.zeros((len(shorter) + 1, len(languages)), np.float32)
            if k:
                known = np.isin(context, shorter)
                leave[np.searchsorted(shorter, context[known]) + 1] = escape[known]
            else:
                leave[0] = escape[0] if len(escape) else 0
            model.step.append(step)
            model.cost.append(cost)
            model.escape.append(leave)
            shorter, below = strings[kept], cost
        return model

    def bits(self, data: np.ndarray) -> np.ndarray:
        """Code length of each byte from ``ORDER`` on, by language."""
        node, paths = np.zeros(len(data), np.int32), []
        for step in self.step:
            before = np.concatenate([[0], node[:-1]]) if paths else node
            node = step.find(before, data)
            paths.append((before, node))
        out = self.cost[-1][node[ORDER:]]
        at, owed = np.flatnonzero(node[ORDER:] == 0), 0.0
        for k in range(ORDER, -1, -1):  # bytes that a context does not know escape to the next shorter one
            if not len(at):
                break
            owed = owed + self.escape[k][paths[k][0][at + ORDER]]
            shorter = paths[k - 1][1][at + ORDER] if k else np.ones(len(at), np.int32)
            out[at] = owed + (self.cost[k - 1][shorter] if k else 8.0)
            at, owed = at[shorter == 0], owed[shorter == 0]
        return out


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, text: str = "text", language: str = "lang") -> ContextTrees:
    """Context trees from about ``sample_docs`` whole documents of each language.

    Rows without a text or a language teach nothing.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    # One row for each language.
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not sizes:
        return ContextTrees([])
    languages = sorted(sizes)
    rate = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample_docs / sizes[name]))])
    drawn = F.pmod(F.xxhash64(*[f.name for f in docs.schema if f.name != language and "map<" not in f.dataType.simpleString()]), F.lit(1 << 30)) < rate[F.col(language)] * (1 << 30)
    rows = labelled.where(drawn).select(F.col(language).alias("language"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept("language", None, lambda: None)
        for batch in pieces(batches, "text", 16 * TEXT_BYTES):
            for name in pc.unique(batch.column("language")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("language"), name)).to_pylist()
                found = [grams(np.frombuffer(BEFORE + t.encode(), np.uint8)) for t in texts]
                seen, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(n, pa.int64())],
                                                 names=["language", "gram", "n"])

    # At most one row for each byte of the sample.
    counted = rows.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    seen, row = np.unique(counted["gram"].to_numpy(np.uint32), return_inverse=True)
    counts = np.zeros((len(seen), len(languages)))
    counts[row, np.searchsorted(languages, counted["language"].to_numpy(str))] = counted["n"]
    return ContextTrees.from_counts(languages, seen, counts)


def guess(spark: SparkSession, model: ContextTrees, text: Column) -> Column:
    """The language of a text, its score (see ``identify``) and its cost: bits for each byte, of which ``SHORT`` are free."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        kept("language", None, lambda: None)
        trees, names, scores, costs = shared.value, [], [], []
        for batch in pieces([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", TEXT_BYTES):
            padded = pc.binary_join_element_wise(BEFORE.decode(), pc.fill_null(batch.column("text"), ""), "")
            data, offsets = text_buffer(padded)
            bits = np.zeros((len(data) + 1, len(trees.languages)))
            bits[ORDER:-1] = trees.bits(data)
            starts = np.stack([offsets[:-1] + ORDER, offsets[1:]], axis=1)
            total = np.add.reduceat(bits, starts.ravel())[::2]
            total[starts[:, 0] == starts[:, 1]] = 0
            best = total.argmin(axis=1)
            chance = np.exp2(total.min(axis=1, keepdims=True) - total)
            names += [trees.languages[k] for k in best]
            scores.append(1 / chance.sum(axis=1))
            costs.append(total.min(axis=1) / (np.diff(starts, axis=1)[:, 0] + SHORT))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), *[pa.array(np.concatenate([*x, []])) for x in (scores, costs)]], names=["lang", "score", "cost"])

    return F.arrow_udf(score, "lang string, score double, cost double")(text)


def lettered(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: ContextTrees, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    The score is the probability of the language given the whole text when all
    are equally likely before. A null text, one without a letter, or a model
    without languages gives ``und`` and 0. Ties go to the first name.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    known = lettered(F.col(text))
    fields = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.withColumn("_guess", guess(docs.sparkSession, model, F.col(text))).select(
        *fields, F.when(known, F.col("_guess.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("_guess.score")).otherwise(0.0).alias("score")))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in five, by its key. A null key is kept from it."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out; predict for all."""
    rows = docs.select("doc_id", "text", "lang")
    model = train(rows.where(~held_out(F.col("doc_id"))))
    return identify(rows.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents."""
    return identify_held_out(read_table(spark, folder, "documents")).select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in a language that the labelled ones teach, unchanged.

    A text without a letter goes, and so does one that the model codes in more bits
    than it has, if that is also over ``MARGIN`` times what all but the oddest
    labelled documents cost that were held out. Where nothing is labelled, every
    text with a letter stays.
    """
    apart = held_out(F.col("doc_id"))
    model = train(docs.where(~apart))
    docs = docs.where(lettered(F.col("text")))
    if not model.languages:
        return docs
    cost = guess(docs.sparkSession, model, F.col("text"))["cost"]
    usual = docs.where(apart & F.col("lang").isNotNull()).select(cost.alias("cost")).agg(F.percentile_approx("cost", USUAL, 10_000)).first()[0]
    return docs if usual is None else docs.where(cost <= max(8.0, MARGIN * usual))
