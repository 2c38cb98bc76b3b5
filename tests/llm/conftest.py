"""Small made-up corpora with the odd rows that real ones have."""

from __future__ import annotations

import random

import pytest

from drivelens.llm import blocks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(seed: int, n: int) -> list[tuple]:
    """Documents of invented words: shared passages, copies, nulls, empty texts and repeated rows."""
    pick = random.Random(seed)
    words = ["aa", "Bé", "cc.", "dd", "ee\n", "ff\t", "gg", "the", "of", "#x"]
    shared = [" ".join(pick.choice(words) for _ in range(30)) for _ in range(4)]
    rows = []
    for i in range(n):
        passage = pick.choice(shared).split(" ")
        low = pick.randrange(25)
        text = " ".join([pick.choice(words) for _ in range(pick.randrange(12))] + passage[low : low + pick.randrange(20)])
        rows.append((i, pick.choice([text, text, text, pick.choice(shared)]), pick.choice(["en", None]), "web", len(text)))
    rows += [(n, None, None, None, None), (n + 1, "", "en", "web", 0), (n + 2, " \n ", "en", "web", 3), (n + 3, "aa " * 3000, "en", "web", 9000)]
    return rows + [rows[3], (5, "another text with the id of a row above", "en", "web", 1), (None, rows[4][1], "en", "web", 1)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return sentences(1, 60)


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table, with more columns named like those that the operators use inside."""
    extra = "0 AS block, 'x' AS bucket, 1 AS hash, 2 AS label, 3 AS fingerprint, 4 AS spans, 5 AS kept, 6 AS start"
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *extra.split(", "))


@pytest.fixture()
def small_blocks(monkeypatch):
    """Make small corpora take several blocks and buckets."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 700)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 1500)
