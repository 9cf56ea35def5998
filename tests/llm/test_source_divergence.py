"""The source audit against its SQL and on odd input."""

from __future__ import annotations

import random

import duckdb
import pytest

from shoplake.llm import source_divergence
from shoplake.llm.source_divergence import SOURCE_DIVERGENCE_SQL

DOCS = "doc_id long, text string, lang string, source string, term string, n int"


def made_up_documents() -> list[tuple]:
    """Invented texts: 23 sources in two languages, rare and common terms, nulls and texts without a term."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcéß", k=rng.randint(1, 4))) for _ in range(150)]
    rows = []
    for k in range(900):
        source, lang = f"s{rng.randint(0, 22) // 2 * 2}", rng.choice(["xx", "yy", None])
        own = vocabulary[:60] if source < "s2" else vocabulary
        rows.append((k, " ".join(rng.choices(own, k=rng.randint(1, 30))).title() + rng.choice(["", "! 12_x", "\n"]), lang, source, "t", 1))
    return [*rows, *rows[:3], (900, None, "xx", None, "t", 1), (901, "12 3", "xx", "digits", "t", 1), (902, "one Word", "zz", "alone", "t", 1), (903, "", "zz", "other", "t", 1)]


@pytest.mark.parametrize("sources, terms", [(16, 8_192), (2, 20)])
def test_divergence_equals_its_sql(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(source_divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", terms)
    docs = spark.createDataFrame(made_up_documents(), DOCS).repartition(3)
    got = source_divergence.source_divergence(docs).collect()
    with duckdb.connect() as db:
        db.register("documents", docs.toArrow())
        want = db.sql(SOURCE_DIVERGENCE_SQL).fetchall()
    assert len(want) > 500 and sorted(map(tuple, got)) == sorted(want)


def test_no_documents_give_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0
