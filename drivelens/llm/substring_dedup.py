"""Remove passages that an earlier document already holds, by relative Lempel-Ziv parsing.

The corpus serves as its own reference: blocks of documents are indexed by phrase, and each document
is parsed against the index of every block. From the first phrase that an earlier document holds, a
factor grows greedily, word by word, as long as its last phrase is known too. Where a factor ends and
another begins, the phrases across the boundary are looked up like all others, so a passage put
together from two sources leaves no gap. Factors of at least one phrase become duplicate spans.

The index is built in two steps, because most phrases occur once. Every phrase has an anchor, the
five-word run with the smallest hash in it, which equal phrases share. Anchors are few; only phrases
whose anchor occurs in two documents are then compared themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from drivelens.llm.blocks import bucket_slices, by_doc, coverage, hashes, into_blocks, is_in, joined, rows
from drivelens.llm.text import find_words, phrase_hashes, phrase_starts, sliding_min, span_hashes, text_bytes

PHRASE_WORDS = 13
ANCHOR_WORDS = 5

_ANCHORS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("n_alone", pa.int64()), ("keys", pa.binary())])
_PHRASES = pa.schema(
    [("bucket", pa.int64()), ("block", pa.int64()), ("docs", pa.binary()), ("counts", pa.binary()), ("keys", pa.binary())]
)
_ANSWER = pa.schema([("block", pa.int64()), ("keys", pa.binary())])
_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("n_factors", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept_text", pa.binary()),
    ]
)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])): "array<struct<start:long,end:long>>"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


@dataclass
class _Block:
    """The phrases of a block of documents, in the order of their ids."""

    ids: np.ndarray
    texts: pa.Array
    doc: np.ndarray
    start: np.ndarray
    phrase: np.ndarray
    first: np.ndarray
    word_hashes: np.ndarray

    def anchors(self, size: int) -> np.ndarray:
        """For each phrase, the hash of its anchor."""
        runs = phrase_hashes(self.word_hashes, min(ANCHOR_WORDS, size))
        return sliding_min(runs, size - min(ANCHOR_WORDS, size) + 1)[self.start]


def _read(table: pa.Table, size: int) -> _Block:
    ids, texts = by_doc(table)
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    word_hashes = span_hashes(data, words.start, words.end)
    phrases = phrase_hashes(word_hashes, size)
    start = np.flatnonzero(phrase_starts(words.first, size, len(phrases)))
    return _Block(ids, texts, words.doc[start], start, phrases[start], words.first, word_hashes)


def _first_docs(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the first and the last document of each; `doc` is ascending."""
    if not len(keys):
        return keys, doc, doc
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    ends = np.append(begins[1:], len(keys)) - 1
    return ordered[begins], doc[order[begins]], doc[order[ends]]


def _block_anchors(block: _Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors that one document of the block has, and those that several have."""
    anchors, doc = block.anchors(size), block.doc
    if len(anchors):
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1]))
        anchors, doc = anchors[new], doc[new]
    keys, first, last = _first_docs(anchors, block.ids[doc])
    return keys[first == last], keys[first != last]


def find_duplicate_passages(docs: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Each document without the passages that a document with a smaller id holds.

    A word is removed if it lies in a phrase of `phrase_words` words that also starts in a document
    with a smaller `doc_id`; phrases are judged on the texts as given. Returns `doc_id`, `n_words`,
    `n_removed`, `n_factors`, the removed `spans` (word positions, end exclusive) and `kept_text`,
    the remaining words joined by single spaces, as UTF-8 bytes.

    A null or empty text has no words and stays empty. Rows with the same id are one document as far
    as removal goes: they do not remove each other's words. Rows without an id count as later than
    all others. Columns other than `doc_id` and `text` are ignored.
    """
    size = phrase_words
    blocks, n_buckets = into_blocks(docs)

    def send_anchors(table: pa.Table) -> pa.Table:
        number = table.column("block")[0].as_py()
        alone, several = _block_anchors(_read(table, size), size)
        out: dict[int, list[np.ndarray]] = {}
        for bucket, at in bucket_slices(alone, n_buckets):
            out[bucket] = [alone[at], several[:0]]
        for bucket, at in bucket_slices(several, n_buckets):
            out.setdefault(bucket, [alone[:0], several[:0]])[1] = several[at]
        return rows(_ANCHORS, [(b, number, len(x), np.concatenate([x, y]).tobytes()) for b, (x, y) in out.items()])

    def answer_anchors(table: pa.Table) -> pa.Table:
        sent, n_alone = hashes(table.column("keys")), table.column("n_alone").to_pylist()
        keys = np.sort(joined(sent))
        repeated = keys[1:][keys[1:] == keys[:-1]]
        several = np.sort(joined([x[n:] for x, n in zip(sent, n_alone, strict=True)]))
        shared = np.union1d(repeated, several)
        answers = [x[:n][is_in(x[:n], shared)] for x, n in zip(sent, n_alone, strict=True)]
        return rows(_ANSWER, [(b, x.tobytes()) for b, x in zip(table.column("block").to_pylist(), answers, strict=True) if len(x)])

    def send_phrases(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return rows(_PHRASES, [])
        number, block = table.column("block")[0].as_py(), _read(table, size)
        _, several = _block_anchors(block, size)
        shared = np.sort(joined([several, *hashes(answers.column("keys"))]))
        wanted = is_in(block.anchors(size), shared)
        keys, first, _ = _first_docs(block.phrase[wanted], block.ids[block.doc[wanted]])
        out = []
        for bucket, at in bucket_slices(keys, n_buckets):
            at = at[np.argsort(first[at], kind="stable")]
            ids, counts = np.unique(first[at], return_counts=True)
            out.append((bucket, number, ids.tobytes(), counts.tobytes(), keys[at].tobytes()))
        return rows(_PHRASES, out)

    def answer_phrases(table: pa.Table) -> pa.Table:
        sent = hashes(table.column("keys"))
        ids = [
            np.repeat(np.frombuffer(d.as_buffer(), np.int64), np.frombuffer(c.as_buffer(), np.int64))
            for d, c in zip(table.column("docs"), table.column("counts"), strict=True)
        ]
        keys, doc = joined(sent), np.concatenate(ids)
        order = np.lexsort((doc, keys))
        begins = np.append(True, keys[order][1:] != keys[order][:-1])
        known, first = keys[order][begins], doc[order][begins]
        answers = [x[first[np.searchsorted(known, x)] < d] for x, d in zip(sent, ids, strict=True)]
        return rows(_ANSWER, [(b, x.tobytes()) for b, x in zip(table.column("block").to_pylist(), answers, strict=True) if len(x)])

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return rows(_RESULT, [])
        block = _read(table, size)
        keys, first, _ = _first_docs(block.phrase, block.ids[block.doc])
        own = first[np.searchsorted(keys, block.phrase)] < block.ids[block.doc]
        known = own | is_in(block.phrase, np.sort(joined(hashes(answers.column("keys")))))
        removed = coverage(block.start[known], size, len(block.word_hashes))
        phrase_known = np.zeros(len(removed) + 1, bool)
        phrase_known[block.start[known]] = True
        out = []
        for i, text in enumerate(block.texts):
            low, high = block.first[i], block.first[i + 1]
            gone = removed[low:high]
            words = (text.as_py() or b"").split()
            spans = _runs(gone)
            if spans:
                words = [w for w, x in zip(words, gone.tolist(), strict=True) if not x]
            n_factors = len(_runs(phrase_known[low:high]))
            out.append((i, high - low, int(gone.sum()), n_factors, spans, b" ".join(words)))
        ids = pa.array(block.ids, mask=block.ids == np.iinfo(np.int64).max)
        return rows(_RESULT, [(ids[i].as_py(), *rest) for i, *rest in out])

    by_block = blocks.groupBy("block")
    anchors = by_block.applyInArrow(send_anchors, _ddl(_ANCHORS)).groupBy("bucket").applyInArrow(answer_anchors, _ddl(_ANSWER))
    phrases = by_block.cogroup(anchors.groupBy("block")).applyInArrow(send_phrases, _ddl(_PHRASES))
    known = phrases.groupBy("bucket").applyInArrow(answer_phrases, _ddl(_ANSWER))
    return by_block.cogroup(known.groupBy("block")).applyInArrow(parse, _ddl(_RESULT))


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    """The maximal runs of true flags, as start and end."""
    if not flags.any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
