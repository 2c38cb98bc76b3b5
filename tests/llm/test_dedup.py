"""Duplicate removal against brute force over small corpora."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from drivelens.llm import simhash, suffix_dedup
from drivelens.llm.substring_dedup import find_duplicate_passages
from drivelens.llm.suffix_dedup import merge_suffixes, remove_repeats
from drivelens.operators.components import connected_components

LAST = 1 << 62  # rows without an id come last


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("size", [3, 13])
def test_copied_passages_are_those_an_earlier_document_holds(docs, rows, small_blocks, size):
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        parts = words(text)
        for i in range(len(parts) - size + 1):
            phrase = tuple(parts[i : i + size])
            first[phrase] = min(first.get(phrase, LAST), LAST if doc_id is None else doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        parts, gone = words(text), set()
        for i in range(len(parts) - size + 1):
            if first[tuple(parts[i : i + size])] < (LAST if doc_id is None else doc_id):
                gone.update(range(i, i + size))
        expected[doc_id, len(parts), len(gone), " ".join(w for i, w in enumerate(parts) if i not in gone)] += 1
    found = find_duplicate_passages(docs, size).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text.decode()) for r in found) == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in found)


@pytest.mark.parametrize("most", [0, 4096])
@pytest.mark.parametrize("size", [5, 40])
def test_repeated_bytes_go_wherever_they_stand(docs, rows, small_blocks, monkeypatch, size, most):
    monkeypatch.setattr(suffix_dedup, "MERGED_SEGMENTS", most)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    seen = Counter(text[i : i + size] for _, text in texts for i in range(len(text) - size + 1))
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        n_spans = len(re.findall("1+", "".join("01"[x] for x in gone.astype(int))))
        expected[doc_id, len(text), int(gone.sum()), n_spans, kept] += 1
    found = remove_repeats(docs, size).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) for r in found) == expected


def test_no_task_merges_all_texts_around_a_common_line(spark, small_blocks, monkeypatch):
    pick, most = random.Random(7), 8
    letters = "abcdefghijklmnopqrstuvwxyz "
    line, shared = ("".join(pick.choices(letters, k=k)) for k in (190, 30))
    around = [("".join(pick.choices(letters, k=250)), "".join(pick.choices(letters, k=250))) for _ in range(60)]
    texts = [before + line + after for before, after in around]
    texts[50] = around[50][0] + line + shared + around[50][1]
    texts[55] = around[55][0] + line + shared + around[55][1]

    def merge_few(segments, places, size):
        anchors = Counter(bytes(s[at : at + suffix_dedup.ANCHOR_BYTES]) for s, at in zip(segments, places, strict=True))
        assert max(anchors.values()) <= most
        return merge_suffixes(segments, places, size)

    monkeypatch.setattr(suffix_dedup, "merge_suffixes", merge_few)
    monkeypatch.setattr(suffix_dedup, "MERGED_SEGMENTS", most, raising=False)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.kept_text.decode() for r in remove_repeats(table).collect()}
    assert kept == dict(enumerate(texts)) | {i: "".join(around[i]) for i in (50, 55)}


def test_merged_suffixes_give_the_repeated_part_of_each_segment():
    texts = [b"xxabcdefyy", b"zabcdefz", b"qqqdqqqqq"]  # aligned at the "d"
    start, end = merge_suffixes([np.frombuffer(t, np.uint8) for t in texts], np.array([5, 4, 3]), 4)
    assert [t[a:b] for t, a, b in zip(texts, start, end, strict=True)] == [b"abcdef", b"abcdef", b""]


def fingerprint(text: str | None) -> int:
    parts = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i : i + 3]) for i in range(len(parts) - 2)] or [" ".join(parts)] * bool(parts)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("group_rows", [3, 2048])
def test_near_duplicates_are_linked_by_fingerprint(docs, rows, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    max_bits = 3
    prints = [fingerprint(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group, strict=True))
    found = simhash.group_near_duplicates(docs, max_bits=max_bits).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == expected
    kept = simhash.keep_one_of_each(docs, max_bits=max_bits)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted({s for s in smallest.values() if s is not None})


def test_close_fingerprints_are_linked_even_in_one_large_group(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 16)
    chain = [(1 << i) - 1 for i in range(60)]  # each differs from the next in one bit
    links = simhash.link_fingerprints(spark.createDataFrame([(c,) for c in chain], "fingerprint long"), 1)
    assert {r.root for r in connected_components(links).collect()} == {0}


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)} | {201: 200}
