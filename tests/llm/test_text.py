"""Hashes of words and longer spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from drivelens.llm import bpe
from drivelens.llm.text import equal_spans, find_words, span_hashes, text_bytes


def balanced(length: int) -> tuple[str, str]:
    """Two words of a and b, each the other's opposite, whose letter sums agree to a high order."""
    bits = [i.bit_count() % 2 for i in range(length)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_regular_long_words_have_different_hashes_and_tokens():
    encoder = bpe.Encoder(bpe.read_tokenizer())
    for length in (64, 127, 128, 1024, 1 << 16):
        pair = balanced(length)
        data, offsets = text_bytes(pa.array([" ".join([*pair, *pair])]))
        words = find_words(data, offsets)
        hashes = span_hashes(data, words.start, words.end)
        assert hashes[0] == hashes[2] != hashes[1] == hashes[3]
        assert equal_spans(data, words.start, words.end, np.array([2, 0, 0, 1])).tolist() == [True, False, True, True]
        ids = list(encoder.encode(pa.array([" ".join(pair)])))[0]
        assert encoder.decode(ids) == " ".join(pair)
