"""The conversation trie against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from shoplake.llm.prefix_trie import build_trie

TURNS = "conv_id long, turn int, role string, text string, node string"


def trie_of(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for key, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(key)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(k) for k in sorted(ids) if len(conversations[k]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
                     len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("band", [None, 1, 2, 3, 50])
def test_every_node_equals_brute_force(spark, band):
    rng = random.Random(1)
    # Invented turns; few different ones, so that conversations share openings of many lengths.
    conversations = {k: [(rng.choice(["user", ""]), rng.choice(["é", "abc", ""])) for _ in range(rng.choice([1, 2, 3, 9]))] for k in range(-20, 60)}
    conversations |= {k: conversations[0] for k in range(5_000, 5_040)} | {7_000: [("a", "b")] * 23}
    rows = [(k, turn, role or None, text or None, "x") for k, said in conversations.items() for turn, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    got = build_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], TURNS), band=band)
    assert sorted(map(tuple, got.collect()), key=str) == trie_of(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([(3, None, "user", "first", ""), (3, 0, "user", "second", ""), (3, 0, "user", "second", "")], TURNS)
    ids = spark.createDataFrame([(3,), (2,), (9,), (9,), (None,)], "conv_id long")
    got = sorted(map(tuple, build_trie(turns, ids).collect()), key=str)
    assert got == trie_of({3: [("user", "first"), ("user", "second"), ("user", "second")], 2: [], 9: []})
    assert [tuple(r)[:7] for r in build_trie(turns.limit(0), ids).collect()] == [(2, 0, None, 3, 0, 1, 0)]
    assert build_trie(turns.limit(0)).count() == 0
