"""Ranked search, against scores worked out document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from drivelens.llm import lexical_search
from drivelens.llm.lexical_search import DocumentTree, rank_documents

LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def expected(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    held = [(doc_id, own) for doc_id, own in ((d[0], terms(d[1])) for d in docs) if own]
    total = sum(own.total() for _, own in held)
    df = Counter(term for _, own in held for term in own)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, own in held:
            m = 50 + 50 * own.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in terms(text) if own[t])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def test_ranks_equal_those_of_all_scores(spark, docs, rows):
    # Made-up items: rare and common words, words that no document has, no words, and a repeated item.
    items = [(1, "the AA; ee of-the #x"), (2, "bé Bé nowhere"), (3, None), (4, ""), (5, "another id"), (5, "another id"), (6, "aa"), (None, "gg dd")]
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS rank", "2 AS score")
    for top in (3, 50):
        found = rank_documents(docs.repartition(3), table, top).collect()
        assert sorted(map(tuple, found), key=str) == expected(rows, items, top)


def test_tree_finds_the_best_documents_and_skips_others():
    pick = np.random.default_rng(3)
    n = 2000
    vectors = [np.sort(pick.choice(60, pick.integers(1, 12), replace=False, p=np.arange(60, 0, -1) / 1830)) for _ in range(n)]
    vectors[500:900] = [vectors[500]] * 400  # copies share one path
    sizes = np.array([len(v) for v in vectors])
    flat, norm = np.concatenate(vectors), pick.integers(50, 200, n)
    tf = pick.integers(1, 6, len(flat))
    tree = DocumentTree(np.arange(n), sizes, flat, tf, norm, leaf_docs=8)
    value = lexical_search.term_value(tf, np.repeat(norm, sizes))
    for _ in range(50):
        query = np.unique(pick.integers(0, 70, 5))
        weights = pick.integers(0, 5000, len(query))
        weight = np.zeros(70, np.int64)
        weight[query] = weights
        scores = np.bincount(np.repeat(np.arange(n), sizes), weight[flat] * value, n).astype(int)
        best: list = []
        tree.search(query, weights, best, 10)
        assert sorted(best, reverse=True) == sorted(((s, -i) for i, s in enumerate(scores.tolist()) if s), reverse=True)[:10]


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "aa")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
