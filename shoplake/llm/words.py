"""Tokenizing whole texts word by word, each distinct word once for a worker process."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

# A space after a non-space character always starts a new match of the byte-level split patterns, so a text cut there gives the tokens of the whole text.
WORD_START = re.compile(r"(?<=\S)(?= )")
SPACE_INSIDE_RUN = re.compile(r"\s ")
#: Words a process remembers at most; beyond it, it starts afresh. Only speed depends on it.
REMEMBERED_WORDS = 400_000


class WordMemory:
    """Results of ``encode`` by word.

    ``encode`` takes a list of words and gives a value for each. Most words of a
    corpus are repeats, so whole texts cost little more than dictionary lookups.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        self.encode = encode
        self.spaced: dict = {}  # by what follows a single space
        self.plain: dict = {}

    def _learn(self, known: dict, words: set[str], prefix: str) -> None:
        new = list(words.difference(known))
        if new:
            known.update(zip(new, self.encode([prefix + w for w in new]), strict=True))

    def encode_texts(self, texts: list[str]) -> list[list]:
        """For each text, the values of its words in order."""
        if len(self.spaced) + len(self.plain) > REMEMBERED_WORDS:
            self.spaced.clear()
            self.plain.clear()
        rows, spaced, plain = [], set(), set()
        for text in texts:
            if SPACE_INSIDE_RUN.search(text):
                first, *rest = WORD_START.split(text)
                rest = [w[1:] for w in rest]
            else:
                first, *rest = text.split(" ")
            plain.add(first)
            spaced.update(rest)
            rows.append((first, rest))
        self._learn(self.spaced, spaced, " ")
        self._learn(self.plain, plain, "")
        get, start = self.spaced.__getitem__, self.plain
        return [[start[first], *map(get, rest)] for first, rest in rows]
