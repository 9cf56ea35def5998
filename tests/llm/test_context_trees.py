"""Code lengths of the context trees against a direct computation over every context."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from shoplake.llm.language import BEFORE, ORDER, ContextTrees, grams


def bits_by_hand(counts: Counter, past: bytes, byte: int) -> float:
    """The byte's cost in the longest context that knows it, and the escapes of the longer ones."""
    owed = 0.0
    for k in range(ORDER, -1, -1):
        after = Counter()
        for gram, n in counts.items():
            if gram[ORDER - k:ORDER] == past[ORDER - k:]:
                after[gram[ORDER]] += n
        if after[byte]:
            return owed - math.log2(after[byte] / (after.total() + len(after)))
        if after:
            owed -= math.log2(len(after) / (after.total() + len(after)))
    return owed + 8


def test_every_context_counts():
    rng = random.Random(2)
    # Enough different strings that no level is small.
    known = bytes(rng.choices(range(97, 123), k=60_000))
    data = np.frombuffer(known, np.uint8)
    seen, n = np.unique(grams(data), return_counts=True)
    model = ContextTrees.from_counts(["xx"], seen, n[:, None].astype(float))
    assert len(model.cost[ORDER]) > 50_000
    counts = Counter({int(g).to_bytes(4, "big"): int(c) for g, c in zip(seen, n, strict=True)})
    text = BEFORE + known[500:512] + b"qz\xc3\xa9a"
    got = model.bits(np.frombuffer(text, np.uint8))[:, 0]
    want = [bits_by_hand(counts, text[i - ORDER:i], text[i]) for i in range(ORDER, len(text))]
    assert np.allclose(got, want, atol=1e-3)
