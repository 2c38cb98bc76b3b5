"""Groups of similar documents, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from drivelens.llm import lsh_forest
from drivelens.llm.lsh_forest import group_similar_documents


def word_pairs(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return frozenset(zip(words, words[1:], strict=False)) or frozenset([tuple(words)] if words else [])


def expected(rows: list[tuple]) -> list[tuple]:
    sets = [(doc_id, word_pairs(text)) for doc_id, text in rows]
    label = list(range(len(rows)))

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i, (a_id, a) in enumerate(sets):
        for j, (b_id, b) in enumerate(sets[:i]):
            if a and b and a_id is not None and b_id is not None and 100 * len(a & b) >= 80 * len(a | b):
                label[root(i)] = root(j)
    first: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(sets):
        if doc_id is not None:
            first[root(i)] = min(first.get(root(i), doc_id), doc_id)
    out = [(doc_id, len(own), None if doc_id is None else first[root(i)]) for i, (doc_id, own) in enumerate(sets)]
    return sorted(((*row, row[0] == row[2]) for row in out), key=str)


def near_copies(seed: int, n: int) -> list[tuple]:
    """Made-up texts, each a changed copy of an earlier one, so similarities lie on both sides of the limit."""
    pick = random.Random(seed)
    texts = [" ".join(str(pick.randrange(3000)) for _ in range(pick.choice([1, 2, 5, 40, 150]))) for _ in range(n // 8)]
    while len(texts) < n:
        words = pick.choice(texts).split(" ")
        for _ in range(pick.randrange(1 + len(words) // 9)):
            words[pick.randrange(len(words))] = str(pick.randrange(3000))
        texts.append(" ".join(words[: max(1, len(words) - pick.randrange(3))]))
    return list(enumerate(texts))


def test_groups_equal_those_of_all_pairs(spark, docs, rows):
    assert sorted(map(tuple, group_similar_documents(docs).collect()), key=str) == expected([r[:2] for r in rows])
    table = near_copies(1, 900)
    found = group_similar_documents(spark.createDataFrame(table, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, found.collect()), key=str) == expected(table)


def test_groups_larger_than_a_part(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "PART_BYTES", 20_000)
    table = near_copies(2, 300)
    found = group_similar_documents(spark.createDataFrame(table, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(table)


def test_empty_table(spark, docs):
    assert group_similar_documents(docs.limit(0)).count() == 0
