"""Quality rules for documents: repeated words, and lines that a host puts on many pages.

Navigation, licence notes and other boilerplate look like prose inside one document.
They show by how many documents of the same host hold the same line. Such lines are
removed, and a document that loses most of its words with them is rejected.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import pieces, read_table, settled
from shoplake.llm.text_words import numbered, words_of

LEAST_WORDS = 10
#: Most percent of a document's words that may lie in repeated windows.
MOST_REPEATED = 20
#: Words in a window.
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
#: A line goes if more different documents of its host hold it.
DOCUMENTS_PER_LINE = 10
#: Least percent of its words that a document must keep when such lines are gone.
LEAST_LEFT = 50
#: Bytes of text looked at together.
PIECE = 8 << 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(words: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """For each text, how many of its words lie in a WINDOW that occurs in it more than once.

    ``words`` are numbers of the words and ``rows`` the positions of their texts.
    Windows are numbered through the numbers of their halves, so different ones never mix.
    """
    n = len(words) - WINDOW + 1
    if n <= 0:
        return np.zeros(n_rows, np.int64)
    span = len(words) + 1
    pairs = numbered(words[:-1] * span + words[1:])
    fours = numbered(pairs[:-2] * span + pairs[2:])
    windows = numbered(fours[:n] * span + words[WINDOW - 1:])
    inside = np.flatnonzero(rows[:n] == rows[WINDOW - 1:])  # not across two texts
    windows = numbered(windows[inside] * n_rows + rows[inside])
    again = inside[np.bincount(windows, minlength=1)[windows] > 1]
    change = np.zeros(len(words) + 1, np.int64)
    change[again] += 1
    change[again + WINDOW] -= 1
    return np.bincount(rows[np.cumsum(change[:-1]) > 0], minlength=n_rows)


def line_digest(line: str) -> bytes:
    """Equal for lines that differ only in case, white space or digits."""
    return hashlib.blake2b(re.sub(r"\d", "0", " ".join(line.lower().split())).encode(), digest_size=16).digest()


def _measured(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
    split = pc.split_pattern(texts, "\n")
    lines, row_of_line = split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    words, line_of_word = words_of(lines)
    rows, n = row_of_line[line_of_word], len(texts)

    filled = np.flatnonzero(np.bincount(line_of_word, minlength=len(lines)))
    of_row, encoded = row_of_line[filled], lines.take(pa.array(filled)).dictionary_encode()
    different = np.unique(encoded.indices.to_numpy().astype(np.int64) * n + of_row)
    lines_of_row = np.bincount(of_row, minlength=n)
    digests = pa.array([line_digest(line) for line in encoded.dictionary.to_pylist()], pa.binary())
    first = np.searchsorted(row_of_line, np.arange(n))
    found = pa.StructArray.from_arrays([
        pa.array(filled - first[of_row], pa.int64()), digests.take(encoded.indices), pa.array(np.bincount(line_of_word, minlength=len(lines))[filled], pa.int64())],
        ["at", "line", "words"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(lines_of_row)]), pa.int32())
    return pa.RecordBatch.from_arrays([
        *[batch.column(c) for c in ("doc_id", "host", "copy")],
        pa.array(np.bincount(rows, minlength=n), pa.int64()),
        pa.array(np.bincount(rows, pc.utf8_length(words).to_numpy(), minlength=n), pa.float64()).cast(pa.int64()),
        pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        pa.array(lines_of_row - np.bincount(different % n, minlength=n), pa.int64()),
        pa.array(repeated_window_words(numbered(words), rows, n), pa.int64()),
        pa.ListArray.from_arrays(offsets, found)], ["doc_id", "host", "copy", *COUNTS, "lines"])


def measure(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` its ``doc_id``, ``host``, a digest of its text (``copy``), COUNTS, and its lines with a word.

    Null text and source are taken as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE):
            if batch.num_rows:
                yield _measured(batch)

    named = docs.select("doc_id", *_text_key(), "text")
    return named.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, host string, copy string, "
                            + ", ".join(f"{c} bigint" for c in COUNTS) + ", lines array<struct<at:bigint,line:binary,words:bigint>>")


def _text_key():
    return F.coalesce("source", F.lit("")).alias("host"), F.md5(F.coalesce("text", F.lit(""))).alias("copy")


def common_lines(measured: DataFrame) -> DataFrame:
    """``(host, copy, lost, places)`` for each text with lines that too many different texts of its host hold:
    the words of these lines, and their places in the text."""
    texts = measured.groupBy("host", "copy").agg(F.first("lines").alias("lines"))  # exact copies are one document
    lines = texts.select("host", "copy", F.explode("lines").alias("x")).select("host", "copy", "x.*")
    common = (lines.groupBy("host", "line").agg(F.count_distinct("copy").alias("held_by"))
              .where(F.col("held_by") > DOCUMENTS_PER_LINE).drop("held_by"))
    return lines.join(common, ["host", "line"]).groupBy("host", "copy").agg(F.sum("words").alias("lost"), F.collect_list("at").alias("places"))


def _verdicts(measured: DataFrame) -> DataFrame:
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return (measured.drop("lines").join(common_lines(measured), ["host", "copy"], "left")
            .withColumn("n_common_words", F.coalesce("lost", F.lit(0).cast("long")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * left >= LEAST_LEFT * F.col("n_words"))))


def assess(docs: DataFrame) -> DataFrame:
    """``doc_id``, COUNTS, ``base_failed``, ``kept`` and ``n_common_words`` for each row of ``docs``.

    ``base_failed``: under LEAST_WORDS words, or over MOST_REPEATED percent of them in
    repeated windows. ``kept``: neither that, nor under LEAST_LEFT percent of the words
    left without the lines that are common on the host.

    ``docs`` has ``doc_id``, ``text`` and ``source``, the host. Null text and source are
    taken as empty, a null ``doc_id`` stays, rows with the same text count once for a line
    and each get a verdict, further columns are ignored. No documents give no rows.
    """
    return _verdicts(settled(measure(docs), "measures")).select("doc_id", *COUNTS, "base_failed", "kept", "n_common_words")


def clean(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`assess` keeps, without their host's common lines.

    All other columns stay as they are, whatever their names; repeated rows all stay.
    """
    kept = (_verdicts(settled(measure(docs), "measures")).where("kept")
            .groupBy("host", "copy").agg(F.first("places").alias("places")))
    rows = docs.select(F.struct("*").alias("doc"), *_text_key()).join(kept, ["host", "copy"])
    text = F.col("doc").getField("text")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("places", at.cast("long"))), "\n")
    text = F.when(F.col("places").isNull(), text).otherwise(left)
    return rows.select([(text if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it stays."""
    return assess(read_table(spark, folder, "documents"))
