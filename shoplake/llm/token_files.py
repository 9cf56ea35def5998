"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

``write_token_files`` stores two tables under a path. ``codes`` holds the code
length of each id; canonical codes follow from the lengths alone. ``blocks``
holds whole documents in ascending key order, about ``BLOCK_TOKENS`` ids a row:
``part`` and ``block`` (the order), ``keys`` and ``counts`` (key and number of
ids of each document), ``bits`` (the codes, first bit highest) and ``steps``
(bits taken by every ``STEP`` ids). The running sum of ``steps`` gives bit
offsets from which decoding can start, so a block is decoded at many places at
once, and any block without the others.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.llm.common import pieces, read_table, settled
from shoplake.llm.words import WordMemory
from shoplake.session import scratch_folder

BLOCK_TOKENS = 1 << 16
STEP = 64
#: Longest code in bits; a decoding table has 2 ** LONGEST entries.
LONGEST = 16
TEXT_BYTES = 4 << 20

_memories: dict[int, WordMemory] = {}


def _memory(tokenizer_json: str) -> WordMemory:
    key = hash(tokenizer_json)
    if key not in _memories:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        for token in tokenizer.get_added_tokens_decoder().values():
            if token.lstrip or token.rstrip or any(c.isspace() for c in token.content):
                raise ValueError(f"texts are encoded word by word, which the added token {token.content!r} does not allow")

        def encode(words: list[str]) -> Iterator[bytes]:
            for start in range(0, len(words), 10_000):
                for x in tokenizer.encode_batch_fast(words[start:start + 10_000], add_special_tokens=False):
                    yield array("I", x.ids).tobytes()

        _memories.clear()
        _memories[key] = WordMemory(encode)
    return _memories[key]


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``(key, n_tokens, ids)``: ids of each whole text and ``end_id``, packed.

    Special tokens in a text get their ids, as the library does by default. A null
    text counts as empty and gives the end id alone. The tokenizer must split its
    input at spaces the way byte-level patterns do, and its added tokens must be
    free of white space.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, last = _memory(shared.value), array("I", [end_id]).tobytes()
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in pieces(batches, "text", TEXT_BYTES):
            ids = [b"".join(x) + last for x in memory.encode_texts(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([squeeze(planes(np.frombuffer(x, np.uint32))) for x in ids], pa.binary())],
                names=["key", "n_tokens", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, n_tokens long, ids binary")


def planes(ids: np.ndarray) -> bytes:
    """The lowest bytes of all ids, then the next ones, and so on: easier to compress."""
    return np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpacked(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).view("<u4").ravel()


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code without codes over ``longest`` bits (package-merge).

    Ids that do not occur get length 0. A single id gets one bit.
    """
    lengths, used = np.zeros(len(counts), np.uint8), np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    levels, row, is_single = [], single, np.ones(len(single), bool)
    for _ in range(longest):
        levels.append(is_single)
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        by_weight = np.argsort(both, kind="stable")
        row, is_single = both[by_weight], by_weight < len(single)
    take = 2 * len(single) - 2
    for is_single in reversed(levels):
        chosen = int(is_single[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id's code, moved to the top of LONGEST bits, and the ids in code order."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = np.left_shift(1, LONGEST - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint16)
    codes[order] = (np.cumsum(width) - width).astype(np.uint16)
    return codes, order


def encode_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` one after another, and the bits of every ``STEP`` ids."""
    size = lengths[ids]
    bits = np.unpackbits(codes[ids].astype(">u2").view(np.uint8)).reshape(-1, LONGEST)
    packed = np.packbits(bits[np.arange(LONGEST, dtype=np.uint8) < size[:, None]]).tobytes()
    return packed, np.add.reduceat(size.astype(np.int64), np.arange(0, len(ids), STEP)).astype("<u2")


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every possible next LONGEST bits."""
    _, order = canonical_codes(lengths)
    width = np.left_shift(1, LONGEST - lengths[order].astype(np.int64))
    symbols, sizes = np.zeros(1 << LONGEST, np.uint32), np.ones(1 << LONGEST, np.int64)
    filled = int(width.sum())
    symbols[:filled], sizes[:filled] = np.repeat(order, width), np.repeat(lengths[order], width)
    return symbols, sizes


def decode_bits(bits: bytes, steps: bytes, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` ids of a block, read from all its checkpoints at once."""
    symbols, sizes = table
    data = np.frombuffer(bits + b"\0\0\0\0", np.uint8).astype(np.uint32)
    ahead = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]  # the 24 bits from each byte on
    step = np.frombuffer(steps, "<u2").astype(np.int64)
    at, out = np.cumsum(step) - step, np.zeros((STEP, len(step)), np.uint32)
    end = len(ahead) - 1
    for k in range(STEP):
        found = (ahead[np.minimum(at >> 3, end)] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
        out[k] = symbols[found]
        at += sizes[found]
    return out.T.ravel()[:count]


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``encode_documents`` rows as Huffman blocks under the new folder ``path``.

    Code lengths come from the counts of all ids. Rows are range-partitioned and
    sorted by key (nulls first), so the files follow ascending keys.
    """
    spark = tokens.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column("ids").to_pylist():
                one = np.bincount(unpacked(packed), minlength=len(total))
                one[:len(total)] += total
                total = one
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])

    # As many rows as the vocabulary has ids.
    counted = (tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 0, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/codes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = canonical_codes(lengths)
        keys, ids, held, block = [], [], 0, 0

        def row() -> pa.RecordBatch:
            bits, steps = encode_bits(np.concatenate(ids), codes, lengths)
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([keys]).cast(pa.list_(kind)),
                 pa.array([[len(x) for x in ids]], pa.list_(pa.int64())), pa.array([bits], pa.binary()),
                 pa.array([steps.tobytes()], pa.binary())], names=["block", "keys", "counts", "bits", "steps"])

        for batch in batches:
            kind = batch.column("key").type
            for key, packed in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                keys.append(key)
                ids.append(unpacked(packed))
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    yield row()
                    keys, ids, held, block = [], [], 0, block + 1
        if keys:
            yield row()

    kind = tokens.schema["key"].dataType.simpleString()
    ordered = tokens.repartitionByRange("key", "n_tokens").sortWithinPartitions("key", "n_tokens", "ids")
    (ordered.select("key", "ids").mapInArrow(pack, f"block long, keys array<{kind}>, counts array<long>, bits binary, steps binary")
     .select(F.spark_partition_id().alias("part"), "*").write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(key, start, n_tokens, ids_crc32, ids)`` of each document, decoded from the files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers, of which ``ids_crc32`` is the unsigned checksum.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first()["lengths"], np.uint8)
    held = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # Parts are as few as the tasks that wrote them; blocks are counted within their part.
    parts = held.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("earlier"))
    starts = held.select("part", "block", F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("block")), F.lit(0)).alias("start"))
    starts = starts.join(F.broadcast(parts), "part").select("part", "block", (F.col("start") + F.col("earlier")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                keys, counts, bits, steps, start = (batch.column(c)[k] for c in ("keys", "counts", "bits", "steps", "start"))
                counts = np.array(counts.as_py(), np.int64)
                ends = np.cumsum(counts)
                ids = decode_bits(bits.as_py(), steps.as_py(), int(ends[-1]), table).astype("<u4")
                each = [x.tobytes() for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(ends - counts + start.as_py()), pa.array(counts),
                     pa.array([zlib.crc32(x) for x in each], pa.int64()), pa.array(each, pa.binary())],
                    names=["key", "start", "n_tokens", "ids_crc32", "ids"])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return blocks.join(starts, ["part", "block"]).mapInArrow(
        decode, f"key {kind}, start long, n_tokens long, ids_crc32 long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = settled(encode_documents(read_table(spark, folder, "documents"), tokenizer, end_id=2), "token-ids")
    path = scratch_folder(spark, "token-files")
    write_token_files(tokens, path)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
