"""Byte-level BPE encoding and decoding with recursive SQL inside each partition.

Spark deals out the documents; in each task an embedded DuckDB holds the merge
table. One row for each token position of a word joins that table, the word's
leftmost pair of minimum rank is contracted, and the query recurs until no word
has a pair left. An ordered aggregation over the tokens' bytes decodes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import kept, pieces, read_table
from shoplake.llm.words import REMEMBERED_WORDS, WordMemory

#: The split pattern that the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_BYTES = 4 << 20
#: Words contracted in one query; bounds the memory of a recursion.
WORDS_PER_QUERY = 50_000
DUCKDB_SETTINGS = {"threads": 1, "memory_limit": "400MB"}

#: A pair's rank and position share one number, whose minimum is the leftmost pair of minimum rank.
ENCODE_SQL = """
WITH RECURSIVE step(word, ids) USING KEY (word) AS (
    SELECT word, ids FROM start
  UNION
    SELECT word, list_concat(ids[:(best & 4294967295) - 1], [(best >> 32)::INTEGER], ids[(best & 4294967295) + 2:])
    FROM step JOIN (
        SELECT word, min((merged_id::BIGINT << 32) | pos) AS best
        FROM (SELECT word, unnest(ids[:-2]) AS left_id, unnest(ids[2:]) AS right_id,
                     generate_subscripts(ids[2:], 1) AS pos FROM step)
        JOIN merges USING (left_id, right_id)
        GROUP BY word) USING (word)
)
SELECT word, ids FROM step ORDER BY word
"""

#: All words in one ordered aggregation: a sort for each word would take most of the time.
DECODE_SQL = """
SELECT string_agg(bytes, '' ORDER BY word, pos) AS bytes
FROM (SELECT word, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM encoded)
JOIN vocabulary USING (id)
"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the lines of a rank file; a token's rank is its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class RecursiveBpe:
    """Encodes and decodes words with one embedded database."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.size_of = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_of[list(ranks.values())] = [len(t) for t in ranks]
        self.db = duckdb.connect(config=DUCKDB_SETTINGS)
        # Any two tokens that make up a third can merge into it.
        merges = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
                  if t[:k] in ranks and t[k:] in ranks]
        left, right, merged = (pa.array(x, pa.int32()) for x in zip(*merges)) if merges else [pa.array([], pa.int32())] * 3
        self._create("merges", pa.table({"left_id": left, "right_id": right, "merged_id": merged}))
        self._create("vocabulary", pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": [t.hex() for t in ranks]}))

    def _create(self, name: str, table: pa.Table) -> None:
        self.db.register("given", table)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def _contract(self, words: list[bytes]) -> list[tuple[bytes, bytes]]:
        """For each word, its ids as packed 32-bit integers and the bytes that they decode to."""
        ends = np.cumsum([0, *map(len, words)])
        self._create("start", pa.table({
            "word": np.arange(len(words), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.of_byte[np.frombuffer(b"".join(words), np.uint8)])}))
        self.db.execute(f"CREATE OR REPLACE TABLE encoded AS {ENCODE_SQL}")
        ids = self.db.sql("SELECT ids FROM encoded ORDER BY word").to_arrow_table().column("ids").combine_chunks()
        decoded = bytes.fromhex(self.db.execute(DECODE_SQL).fetchall()[0][0] or "")
        values, ends = ids.flatten().to_numpy().astype(np.int32), np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
        places = np.append(0, np.cumsum(self.size_of[values]))[ends].tolist()
        packed, ends = values.tobytes(), (ends * 4).tolist()
        return [(packed[a:b], decoded[c:d]) for a, b, c, d in zip(ends, ends[1:], places, places[1:], strict=False)]

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """As ``_contract``, for texts of any number of words."""
        split = [self.split(t) for t in texts]
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        distinct = list({w for words in split for w in words}.difference(known))
        for k in range(0, len(distinct), WORDS_PER_QUERY):
            some = distinct[k:k + WORDS_PER_QUERY]
            known.update(zip(some, self._contract([w.encode() for w in some]), strict=True))
        for words in split:
            if len(words) == 1:
                yield known[words[0]]
            else:
                yield b"".join(known[w][0] for w in words), b"".join(known[w][1] for w in words)


def _memory(lines: bytes, pattern: str) -> WordMemory:
    return kept("bpe", hash((lines, pattern)), lambda: WordMemory(RecursiveBpe(parse_ranks(lines), pattern).encode))


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``(key, ids, decoded)``: token ids of each whole text and the bytes they decode to.

    No special tokens. A null or empty text has no ids and decodes to no bytes.
    Repeated keys keep a row each.
    """
    with open(ranks_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(shared.value, pattern)
        for batch in pieces(batches, "text", TEXT_BYTES):
            coded = memory.encode_texts(batch.column("text").to_pylist())
            ids = [b"".join([w[0] for w in words]) for words in coded]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), np.int32)),
                 pa.array([b"".join([w[1] for w in words]) for words in coded], pa.binary())], names=["key", "ids", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>, decoded binary").withColumnRenamed("key", key)


def token_digests(docs: DataFrame) -> DataFrame:
    """Number of ids of each document, and digests of its ids and of the decoded text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents."""
    return token_digests(read_table(spark, folder, "documents"))
