"""Alignment of two tokenizers, against one that takes every text by itself."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from drivelens.llm import alignment, bpe


def ends(tokens: list[bytes]) -> list[int]:
    out, at = [], 0
    for token in tokens:
        at += len(token)
        out.append(at)
    return out


def groups_of(text: str | None, a: Tokenizer, b: SentencePieceProcessor, letters: dict[str, int]) -> list[tuple[list[int], list[int]]]:
    """The groups of one text, straight from the two libraries."""
    if not text:
        return []
    encoded = a.encode(" " + text, add_special_tokens=False)
    left, right = encoded.ids, b.encode(text)
    left_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in left]
    right_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in right]
    if not b"".join(left_bytes) == b"".join(right_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = ends(left_bytes), ends(right_bytes)
    out, i, k = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        j, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        out.append((left[i:j], right[k:m]))
        i, k = j, m
    return out


def expected(rows: list[tuple]) -> Counter:
    a = Tokenizer.from_str(bpe.read_tokenizer())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_FILE))
    letters = {c: i for i, c in enumerate(bpe._byte_letters())}
    found = [(doc_id, groups_of(text, a, b, letters)) for doc_id, text in rows]
    links = [[(i, j) for left, right in groups for i in left for j in right] for _, groups in found]
    counts = Counter(pair for own in links for pair in set(own))
    best: dict[int, int] = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    out = Counter()
    for (doc_id, groups), own in zip(found, links, strict=True):
        spoken = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        digest = hashlib.sha256(spoken.encode()).hexdigest() if groups else ""
        n_best = sum(counts[pair] == best[pair[0]] for pair in own)
        sizes = sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups)
        out[doc_id, *sizes, len(groups), len(own), n_best, sum(counts[pair] for pair in own), digest] += 1
    return out


def test_links_equal_those_of_each_text_by_itself(spark, docs, rows):
    # Made-up texts with characters that only one side knows, spaces of all kinds, and names of special tokens.
    odd = [" ", "  x  y", "a<|endoftext|>b <s> </s> <0x0A>", "▁a ▁", "née 漢字🙂🙂 ﬁ Ǻ", "\r\n\t a b c", "=" * 700, "x\x00y", "aaaa" * 900 + " b", "﻿ a"]
    table = docs.select("*").unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"), allowMissingColumns=True)
    found = alignment.rate_links(alignment.align_documents(table.repartition(3), bpe.read_tokenizer(), alignment.read_piece_model(), block_bytes=1500))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    pairs = [(r[0], r[1]) for r in rows] + [(1000 + i, t) for i, t in enumerate(odd)]
    assert Counter(map(tuple, found.select(columns).collect())) == expected(pairs)


def test_most_frequent_partner_of_a_token(spark):
    table = spark.createDataFrame([(1, "the cat"), (2, "the dog"), (3, "the the")], "doc_id long, text string")
    counts = alignment.count_pairs(alignment.align_documents(table, bpe.read_tokenizer(), alignment.read_piece_model()))
    the = Tokenizer.from_str(bpe.read_tokenizer()).token_to_id("Ġthe")
    assert [(r.n_docs, r.is_best) for r in counts.where(f"a_id = {the}").collect()] == [(3, True)]
