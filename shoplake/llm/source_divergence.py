"""How far the sources of a language differ in the terms they use.

Every two sources of a language are compared over all its terms. The work is a cube
of cells (block of sources, block of sources, block of terms): a cell gets the two
slices of the term counts that it needs, adds up the differences of its own pairs
over its own terms, and a pair's partial sums are then added along the term axis. So
no task holds a whole vocabulary or all sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.common import pieces, read_table, renewed, settled
from shoplake.llm.text_words import byte_map, mapped, numbered, words_of

#: Bytes that end a term: all of ASCII but letters.
BREAKS = bytes(b for b in range(128) if not chr(b).isalpha())
#: A term counts if so many documents of its language hold it.
LEAST_DOCUMENTS = 30
#: Added to every count, so that no probability is 0.
SMOOTHING = 5
#: Probabilities are whole multiples of 1 / SCALE, so that sums do not depend on their order.
SCALE = 1_000_000_000
#: Terms reported for a source.
TOP_TERMS = 50
SOURCES_PER_BLOCK = 16
TERMS_PER_BLOCK = 8_192
#: Bytes of text whose terms are counted at a time.
PIECE = 8 << 20


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: how often a source uses a term, and in how many documents."""
    table = byte_map(BREAKS, lower=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE):
            words, rows = words_of(mapped(batch.column("text"), table))
            words = words.dictionary_encode()
            held = pa.table({"row": rows, "term": words.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
            held = (held.append_column("lang", batch.column("lang").take(held["row"])).append_column("source", batch.column("source").take(held["row"]))
                    .group_by(["lang", "source", "term"], use_threads=False).aggregate([("count_all", "sum"), ("count_all", "count")]))
            found = pa.table([held["lang"], held["source"], words.dictionary.cast(pa.string()).take(held["term"].combine_chunks()),
                              held["count_all_sum"], held["count_all_count"]], ["lang", "source", "term", "n", "docs"])
            yield from found.to_batches()

    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (named.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed probability of a term, in whole multiples of 1 / SCALE; null without terms."""
    exact = "decimal(38,0)"
    top = (count + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + SMOOTHING * terms).cast("decimal(28,0)")
    return F.when(terms > 0, 1 + F.call_function("div", top.cast(exact), below)).cast("long")


def source_divergence(docs: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` has a row for every other source of the language: ``value`` is the sum
    of the absolute differences of their probabilities over the language's terms, in
    units of 1 / SCALE. Part ``term`` has the TOP_TERMS terms that a source uses most
    beyond the language as a whole. Ranks go by falling value, then by item.

    ``docs`` has ``lang``, ``source`` and ``text``; null is taken as empty, a source of
    documents without any term is still compared, a repeated row counts again, further
    columns are ignored. No documents give no rows.
    """
    by_term = Window.partitionBy("lang", "term")
    kept = (count_terms(docs)
            .withColumns({"all_docs": F.sum("docs").over(by_term), "all_n": F.sum("n").over(by_term),
                          "first": F.row_number().over(by_term.orderBy("source")) == 1})
            .where(F.col("all_docs") >= LEAST_DOCUMENTS)
            .select("lang", "source", "term", "n", "all_n", "first"))
    kept = settled(kept, "terms")
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_n"))
    sources = (docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
               .join(renewed(kept).groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
               .join(langs, "lang", "left").fillna(0, ["source_n", "terms", "lang_n"])
               .withColumn("block", F.expr(f"(row_number() OVER (PARTITION BY lang ORDER BY source) - 1) div {SOURCES_PER_BLOCK}")))
    sources = settled(sources.withColumn("absent", _share(F.lit(0), F.col("source_n"), F.col("terms"))), "sources")
    used = kept.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("source_n"), F.col("terms")))

    above = F.col("p") - _share(F.col("all_n"), F.col("lang_n"), F.col("terms"))
    terms = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    return _ranked(_pairs(used, sources)).unionByName(_ranked(terms).where(F.col("rank") <= TOP_TERMS))


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def _pairs(used: DataFrame, sources: DataFrame) -> DataFrame:
    """Each source beside each other one of its language, with the sum of their differences.

    A term that neither uses differs by the same amount for all such terms. Cells only
    see terms that some source of theirs uses, and give what these add to that amount.
    """
    blocks = renewed(sources.groupBy("lang").agg(F.max("block").alias("last")))
    last_slice = F.expr(f"terms div {TERMS_PER_BLOCK}")
    cells = used.select("lang", "source", "block", "absent", F.pmod(F.xxhash64("term"), last_slice + 1).alias("slice"), "term", "p")
    # A source takes part in every slice, also where it uses none of the terms.
    cells = cells.unionByName(sources.where("terms > 0").select(
        "lang", "source", "block", "absent", F.explode(F.sequence(F.lit(0).cast("bigint"), last_slice)).alias("slice")), allowMissingColumns=True)
    cells = cells.join(blocks, "lang").withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), "last"))).drop("last")
    cells = cells.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("other")

    def cell(rows: pa.Table) -> pa.Table:
        names, rows = rows["source"].combine_chunks().dictionary_encode(), rows.combine_chunks()
        absent, block = np.zeros((2, len(names.dictionary)), np.int64)
        source = names.indices.to_numpy()
        absent[source], block[source] = rows["absent"].to_numpy(), rows["block"].to_numpy()
        used = rows["term"].is_valid().to_numpy()
        column = numbered(rows["term"].combine_chunks().drop_null())
        p = np.repeat(absent[:, None], column.max(initial=-1) + 1, axis=1)
        p[source[used], column] = rows["p"].drop_null().to_numpy()
        a, b = (np.flatnonzero(block == rows[side][0].as_py()) for side in ("one", "two"))
        more = [np.abs(p[b] - p[k]).sum(axis=1) - p.shape[1] * np.abs(absent[b] - absent[k]) for k in a]
        left, right, more = np.repeat(a, len(b)), np.tile(b, len(a)), np.concatenate([*more, np.zeros(0, np.int64)])
        if rows["one"][0] != rows["two"][0]:  # a pair of two blocks has this cell alone
            left, right, more = np.concatenate([left, right]), np.concatenate([right, left]), np.tile(more, 2)
        return pa.table({"lang": pa.repeat(rows["lang"][0], len(left)), "source": names.dictionary.take(pa.array(left)),
                         "item": names.dictionary.take(pa.array(right)), "more": more})

    sums = (cells.groupBy("lang", "one", "two", "slice").applyInArrow(cell, "lang string, source string, item string, more bigint")
            .groupBy("lang", "source", "item").agg(F.sum("more").alias("more")))
    others = renewed(sources).select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = sources.select("lang", "source", "terms", "absent").join(others, "lang").where("source <> item")
    value = F.col("terms") * F.abs(F.col("absent") - F.col("other_absent")) + F.coalesce("more", F.lit(0))
    return (pairs.join(sums, ["lang", "source", "item"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(value, F.lit(0)).cast("long").alias("value")))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """What sets the sources of all documents apart."""
    return source_divergence(read_table(spark, folder, "documents"))


#: The same figures by plain joins of every two sources.
SOURCE_DIVERGENCE_SQL = """
WITH docs AS (SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS doc,
                     regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS words
              FROM documents),
words AS (SELECT lang, source, doc, unnest(words) AS term FROM docs),
terms AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(n) AS n FROM terms GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT s.lang, s.source, t.term, t.n AS lang_count, count(w.term) AS n
           FROM sources s JOIN terms t ON s.lang = t.lang LEFT JOIN words w ON (w.lang, w.source, w.term) = (s.lang, s.source, t.term) GROUP BY ALL),
shares AS (SELECT c.*, 1 + (1000000000::HUGEINT * (c.n + 5)) // (sum(c.n) OVER (PARTITION BY lang, source) + 5 * l.v) AS p,
                  1 + (1000000000::HUGEINT * (lang_count + 5)) // (l.n + 5 * l.v) AS q
           FROM counts c JOIN langs l USING (lang)),
found AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
          FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN shares x ON (x.lang, x.source) = (a.lang, a.source)
          LEFT JOIN shares y ON (y.lang, y.source, y.term) = (b.lang, b.source, x.term) GROUP BY ALL
          UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
WHERE part = 'pair' OR rank <= 50
"""
