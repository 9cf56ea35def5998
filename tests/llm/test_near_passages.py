"""Edited benchmark passages, found by the words that they keep, against brute force."""

from __future__ import annotations

import random

import numpy as np

from shoplake.llm import decontamination
from shoplake.llm.decontamination import NEAR_TERMS, NEAR_WORDS


def near_by_hand(texts: dict[int, list[str]], item: list[str]) -> set[int]:
    """Documents in which enough of the item's rarest occurring words stand around one of the two rarest."""
    count = {w: sum(t.count(w) for t in texts.values()) for w in set(item)}
    rare = sorted((w for w in count if count[w]), key=count.get)[:NEAR_TERMS]
    needed = NEAR_TERMS - 1 if len(count) >= NEAR_TERMS else len(count)
    return {doc for doc, words in texts.items() for p, word in enumerate(words)
            if word in rare[:2] and sum(r in words[max(0, p - NEAR_WORDS):p + NEAR_WORDS + 1] for r in rare) >= needed}


def test_items_with_replaced_words_are_near(spark):
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(40)]
    # Word k occurs k + 1 times, so that no two are equally rare.
    words = [w for k, w in enumerate(vocabulary) for _ in range(k + 1)] + ["filler"] * 900
    rng.shuffle(words)
    texts = {k: words[k * 60:(k + 1) * 60] for k in range(-(-len(words) // 60))}
    items = {k: rng.sample(vocabulary, rng.randint(1, 8)) + [f"absent{j}" for j in range(k % 4)] for k in range(60)}
    items[100] = ["absent", "words", "only", "here"]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string")
    got = {r.doc_id: set(r.near_items) for r in decontamination.find_benchmark(docs, benchmark).collect()}
    want = {doc: {str(k) for k, item in items.items() if doc in near_by_hand(texts, item)} for doc in texts}
    assert got == want and sum(map(len, want.values())) > 20


def test_places_are_looked_around_in_turns(monkeypatch):
    rng = np.random.default_rng(3)
    words, counts = rng.integers(0, 12, 400), np.full(8, 50)
    first = np.arange(8) * 51
    place = np.arange(400) + np.repeat(np.arange(8), 50)
    order = np.lexsort([place, words])
    row = {"terms": np.arange(12, dtype=np.uint64).tobytes(), "ends": np.cumsum(np.bincount(words)).astype(np.uint32).tobytes(),
           "places": place[order].astype(np.uint32).tobytes()}
    segment = decontamination.Segment(row, np.arange(12, dtype=np.uint64))
    rare = decontamination.RareTerms.of([rng.integers(0, 12, 6) for _ in range(9)], np.bincount(words))
    at_once = decontamination.find_near(segment, rare, first, counts)
    monkeypatch.setattr(decontamination, "PLACES_AT_ONCE", 40)
    in_turns = decontamination.find_near(segment, rare, first, counts)
    assert len(at_once) and set(map(tuple, at_once)) == set(map(tuple, in_turns))
