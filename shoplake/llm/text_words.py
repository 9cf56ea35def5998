"""Words of whole columns of text at once, as Arrow arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplake.llm.common import text_buffer

SPACE = 0x20


def byte_map(breaks: bytes, lower: bool = False) -> np.ndarray:
    """Maps each byte of ``breaks`` to a space, with ``lower`` A-Z to a-z, and all others to themselves."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(breaks, np.uint8)] = SPACE
    return table


def mapped(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts with every byte replaced by ``table``, which maps ASCII to ASCII and leaves other bytes alone; null is empty."""
    data, offsets = text_buffer(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(table[data]))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs without ASCII white space, and for each the position of its text."""
    split = pc.ascii_split_whitespace(texts)
    words, rows = split.flatten(), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(words), 0)  # white space at either end gives an empty word
    return words.filter(filled), rows.filter(filled).to_numpy(zero_copy_only=False).astype(np.int64)


def numbered(values: pa.Array | np.ndarray) -> np.ndarray:
    """A number below ``len(values)`` for each value, the same for equal ones only."""
    return (values if isinstance(values, pa.Array) else pa.array(values)).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
