"""The whole corpus pipeline over a small invented corpus."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from shoplake.llm.common import settled
from shoplake.session import scratch_folder

#: Columns beside the usual ones, some named like those that operators use inside.
EXTRA = ["_row", "_found", "_kept", "_copy", "_key", "_digest", "key", "copy", "row", "kept", "of", "found"]


def corpus(spark):
    """Invented prose in one language, with a near copy, a benchmark passage, a made-up secret and texts to reject."""
    rng = random.Random(8)
    words = "the harbour was quiet when morning came and nobody had seen her boat leave before dawn so we walked home along river".split()
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=14))
    texts[10] = texts[9] + " again"
    texts[20] += " " + passage
    texts[30] += ' password = "abcdefgh12345678"'
    texts += [None, "12 34", ""]
    rows = [(k, t, "en", "s", None if t is None else len(t), {"a": k}, *[f"{c}{k}" for c in EXTRA]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, tags map<string,int>, "
                                 + ", ".join(f"{c} string" for c in EXTRA))
    return docs, spark.createDataFrame([("q1", passage)], "item_id string, text string")


def test_stages_take_effect_and_leave_other_columns_alone(spark):
    docs, benchmark = corpus(spark)
    folder = scratch_folder(spark, "corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = settled(stage(spark, kept, folder), "stage")
        assert kept.columns == docs.columns, name
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(texts) - set(rows) == {10, 20, 60, 61, 62}
    assert "abcdefgh12345678" not in rows[30].text and rows[30].n_chars == len(rows[30].text)
    assert all(r.text == texts[k] for k, r in rows.items() if k != 30)
    assert all(r.tags == {"a": k} and all(r[c] == f"{c}{k}" for c in EXTRA) for k, r in rows.items())

    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(tokens) == set(rows)
    assert all(tokens[k].decoded_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for k, r in rows.items())
