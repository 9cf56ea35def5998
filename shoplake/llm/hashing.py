"""Words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shoplake.llm.common import kept, mixed, powers

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
SPACES = bytes([0x20, *range(0x09, 0x0E)])


def base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, ``count`` at least."""
    size = 1 << max(16, int(count).bit_length())
    return kept("powers", size, lambda: (powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive 64-bit values."""
    up, down = base_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[:max(0, len(values) - size + 1)])


@dataclass(frozen=True)
class WordRule:
    """What a word is: a longest run of bytes that are not ``breaks``; ``lower`` folds A-Z first."""

    breaks: bytes
    lower: bool = False

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        inside, values = np.ones(256, bool), BYTE_VALUES.copy()
        if self.lower:
            values[65:91] = values[97:123]
        inside[np.frombuffer(self.breaks, np.uint8)] = False
        if self.lower:
            inside[65:91] = inside[97:123]
        return inside, values


@dataclass
class Words:
    """Words of several texts: text k has those from ``first[k]`` to ``first[k + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Words of the texts in ``data`` (see ``text_buffer``), with their byte ranges."""
    inside, values = rule.tables()
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = inside[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = word[:-1]
    before[offsets[:-1]] = False  # a text's first byte follows nothing
    starts = np.flatnonzero(word & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = word[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    up, down = base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
