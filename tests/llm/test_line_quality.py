"""Quality rules against brute force on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplake.llm import line_quality

DOCS = "doc_id long, text string, source string, host string, copy int, places map<string,int>"


def made_up_documents() -> list[tuple]:
    """Invented texts with shared lines, repeated phrases, copies, odd white space, nulls and a long text."""
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcéß#&*", k=rng.randint(1, 5))) for _ in range(400)]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(300)]
    texts = []
    for _ in range(150):
        own = rng.choices(lines, k=rng.randint(1, 6))
        own += [f"Page {rng.randint(1, 99)} of  99 all rights reserved by the site"] * rng.randint(0, 2)
        own += [" ".join(rng.choices(vocabulary[:4], k=30))] if rng.random() < 0.2 else []
        texts.append(rng.choice(["\n", "\n\n", "\n \t"]).join(own))
    odd = [None, "", "\n", "a b c d e a b c d e", "a b \x1c c\x0bd\x0ce\rf", " ".join(rng.choices(vocabulary, k=5_000)), "x " * 3_000]
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, "h", 1, {"a": 1}) for k, t in enumerate(texts + texts[:40] + odd)]
    return [*rows, rows[3], (None, *rows[4][1:])]


def measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for k, w in enumerate(windows) if often[w] > 1 for j in range(k, k + 5)}
    return len(words), sum(map(len, words)), len(re.findall(line_quality.SYMBOLS, text)), len(lines) - len(set(lines)), len(repeated)


def split_line(line: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", line)


@pytest.mark.parametrize("piece", [8 << 20, 300])
def test_measures_and_verdicts_equal_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(line_quality, "PIECE", piece)
    rows = made_up_documents()
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if split_line(line):
                holders[r[2] or "", line_quality.line_digest(line)].add(r[1])
    want, cleaned = [], []
    for r in rows:
        text = r[1] or ""
        counts = measures(text)
        common = [split_line(x) and len(holders[r[2] or "", line_quality.line_digest(x)]) > 10 for x in text.split("\n")]
        lost = sum(len(split_line(x)) for x, gone in zip(text.split("\n"), common, strict=True) if gone)
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        kept = not failed and 2 * (counts[0] - lost) >= counts[0]
        want.append((r[0], *counts, failed, kept, lost))
        if kept:
            cleaned.append((r[0], "\n".join(x for x, gone in zip(text.split("\n"), common, strict=True) if not gone), *r[2:]))
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    assert sorted(map(tuple, line_quality.assess(docs).collect()), key=str) == sorted(want, key=str)
    assert {w[-2] for w in want if not w[-3]} == {True, False}  # the line rule decides some
    assert sorted(map(tuple, line_quality.clean(docs).collect()), key=str) == sorted(cleaned, key=str)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert line_quality.assess(docs).count() == 0 and line_quality.clean(docs).count() == 0
