"""Remove byte strings that occur more than once in a corpus, by merging suffix orders.

A suffix array over the corpus would show repeated strings as neighbours with a long common prefix.
It is never built whole. Each string of the given length has an anchor, the 32-byte run with the
smallest hash in it, so equal strings share their anchor and stand equally far from it. Blocks of
documents cut their texts into the segments around anchors, and only segments whose anchor occurs
elsewhere can hold a repeat:

* a segment that occurs twice as a whole is repeated throughout, which hashes show;
* the others begin or end a repeated passage. Their suffixes are merged across blocks as
  Burrows-Wheeler transforms are: the order of all suffixes one byte further left follows from the
  present order by a stable distribution on the byte before each, and the common prefixes of
  neighbours follow from the present ones. No suffixes are sorted or compared.

A merge takes place in one task. An anchor inside a line that very many documents share, each with
other text around it, has too many segments for that. Their strings of the given length are dealt
out by hash instead, each to meet its copies, so no task holds all segments of such an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens.llm.blocks import bucket_slices, by_doc, hashes, into_blocks, is_in, joined, rows
from drivelens.llm.text import row_slices, rolling_hashes, sliding_min, span_hashes, text_bytes

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
MERGED_SEGMENTS = 4096  # most different segments of one anchor to merge

_PAIRS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary()), ("segments", pa.binary()), ("several", pa.binary())])
_TEXTS = pa.schema([("kind", pa.string()), ("bucket", pa.int64()), ("block", pa.int64()), ("segments", pa.binary()), ("places", pa.binary()), ("texts", pa.binary())])
_ANSWER = pa.schema([("block", pa.int64()), ("kind", pa.string()), ("segments", pa.binary()), ("places", pa.binary())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_text", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


@dataclass
class _Segments:
    """Segments of a block: anchor and content hashes, byte range, and the anchor's place in it."""

    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    end: np.ndarray
    place: np.ndarray


def _segments(texts: pa.Array, size: int) -> _Segments:
    """Cut texts into segments; each string of `size` bytes lies in exactly the one of its anchor."""
    gram = min(ANCHOR_BYTES, size)
    found, base = [], 0
    for _, _, data, offsets in row_slices(texts, 1 << 20):
        if len(data) >= size:
            grams = rolling_hashes(data, gram)
            low_half = np.uint64(0xFFFFFFFF)
            least = sliding_min((grams & ~low_half) | np.arange(len(grams), dtype=np.uint64), size - gram + 1)
            left = np.repeat(offsets[1:], np.diff(offsets))[: len(least)] - np.arange(len(least))
            starts = np.flatnonzero(left >= size)
            at = (least[starts] & low_half).astype(np.int64)
            begins = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else at
            ends = np.append(begins[1:], len(at))[: len(begins)] - 1
            start, end, at = starts[begins], starts[ends] + size, at[begins]
            found.append((grams[at], span_hashes(data, start, end), start + base, end + base, at - start))
        base += len(data)
    if not found:
        return _Segments(*[np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)])
    return _Segments(*[np.concatenate(parts) for parts in zip(*found, strict=True)])


def _strings(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and hash of every string of `size` bytes inside a text, some texts at a time."""
    base = 0
    for _, _, data, offsets in row_slices(texts, 1 << 20):
        if len(data) >= size:
            left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
            starts = np.flatnonzero(left >= size)
            yield starts + base, rolling_hashes(data, size)[starts]
        base += len(data)


def _of_kind(answers: pa.Table, kind: str) -> np.ndarray:
    """The hashes in all answers of a kind, in ascending order."""
    return np.sort(joined(hashes(answers.filter(pc.equal(answers.column("kind"), kind)).column("segments"))))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands, in the order of the keys, and how often it occurs."""
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return first, counts


def merge_suffixes(texts: list[np.ndarray], places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each segment that other segments repeat, as start and end (equal if none).

    Segments are aligned at their anchors (`places`), one column per distance. Columns are taken from
    the right. `order` has the suffixes that begin at the present column in ascending order, and
    `common` how many bytes each shares with its predecessor there.
    """
    n, lengths = len(texts), np.array([len(t) for t in texts])
    origin = int(places.max())
    row = np.repeat(np.arange(n), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(origin - places, lengths)
    width = int(column.max()) + 1
    symbols = np.zeros((width, n), np.uint16)  # 0: the segment does not reach this column
    symbols[column, row] = np.concatenate(texts).astype(np.uint16) + 1
    order, common = np.arange(n), np.zeros(n + 1, np.int32)
    first, last = np.full(n, width), np.full(n, -1)
    for at in range(width - 1, -1, -1):
        before = symbols[at, order]
        step = np.argsort(before, kind="stable")
        before, order = before[step], order[step]
        shared = np.minimum.reduceat(common, step + 1)[:-1] + 1
        common[0] = common[n] = 0
        common[1:n] = np.where((before[1:] == before[:-1]) & (before[1:] > 0), shared, 0)
        long = common >= size
        hit = order[long[:n] | long[1:]]
        first[hit] = at
        last[hit] = np.maximum(last[hit], at)
    start = first - (origin - places)
    return np.where(last < 0, 0, start), np.where(last < 0, 0, last - first + start + size)


def remove_repeats(docs: DataFrame, repeat_bytes: int = REPEAT_BYTES) -> DataFrame:
    """Each document without the byte strings that occur anywhere else, in it or in another.

    A byte is removed if it lies in a string of `repeat_bytes` bytes of the UTF-8 text that also
    starts at another position of the corpus; overlapping occurrences count, and no string crosses
    from one document to the next. All copies go, the first one too. Returns `doc_id`, `n_bytes`,
    `n_removed`, `n_spans` (maximal removed runs) and `kept_text`, the remaining bytes, which need
    not be valid UTF-8 where a run ends inside a character.

    A null text is empty. Every row counts as a document, also if its id repeats or is null, so the
    text of a repeated row is removed from both. Columns other than `doc_id` and `text` are ignored.
    """
    size, most = repeat_bytes, MERGED_SEGMENTS
    blocks, n_buckets = into_blocks(docs)

    def send_hashes(table: pa.Table) -> pa.Table:
        number, found = table.column("block")[0].as_py(), _segments(table.column("text").combine_chunks(), size)
        first, counts = _distinct(found.content)
        anchors, contents, several = found.anchor[first], found.content[first], counts > 1
        return rows(_PAIRS, [
            (bucket, number, anchors[at].tobytes(), contents[at].tobytes(), several[at].tobytes())
            for bucket, at in bucket_slices(anchors, n_buckets)
        ])

    def answer_hashes(table: pa.Table) -> pa.Table:
        sent = hashes(table.column("segments"))
        anchors, contents = joined(hashes(table.column("anchors"))), joined(sent)
        several = np.concatenate([np.frombuffer(x.as_buffer(), bool) for x in table.column("several")])
        source = np.repeat(np.arange(len(sent)), [len(x) for x in sent])
        order = np.lexsort((source, contents, anchors))
        anchors, contents, several, source = anchors[order], contents[order], several[order], source[order]
        new_anchor = np.append(True, anchors[1:] != anchors[:-1])
        new = np.append(True, contents[1:] != contents[:-1]) | new_anchor
        group, family = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
        again = (np.bincount(group, 1.0 + several) > 1)[group]
        # An anchor with several segments, one of them without a copy: compare one copy of each.
        different = np.bincount(family, new)
        compare = (different > 1) & (np.bincount(family, ~again) > 0)
        send, many = compare[family] & new, (different > most)[family]
        out = []
        for kind, chosen in (("whole", again), ("merge", send & ~many), ("split", send & many)):
            keys, rows_of = contents[chosen], source[chosen]
            at = np.argsort(rows_of, kind="stable")
            edges = np.searchsorted(rows_of[at], np.arange(len(sent) + 1))
            for i, block in enumerate(table.column("block").to_pylist()):
                if edges[i + 1] > edges[i]:
                    out.append((block, kind, keys[at[edges[i] : edges[i + 1]]].tobytes(), b""))
        return rows(_ANSWER, out)

    def send_texts(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return rows(_TEXTS, [])
        number, texts = table.column("block")[0].as_py(), table.column("text").combine_chunks()
        data, _ = text_bytes(texts)
        found = _segments(texts, size)
        first, _ = _distinct(found.content)
        merge, split = (first[is_in(found.content[first], _of_kind(answers, kind))] for kind in ("merge", "split"))
        out = []
        for bucket, at in bucket_slices(found.anchor[merge], n_buckets):
            at = merge[at]
            places = np.stack([found.place[at], found.end[at] - found.start[at]]).astype(np.int64)
            content = b"".join(data[a:b].tobytes() for a, b in zip(found.start[at], found.end[at], strict=True))
            out.append(("merge", bucket, number, found.content[at].tobytes(), places.tobytes(), content))
        if len(split):
            # Segments may overlap, but a string starts in only one of them.
            begins, ends = found.start[split], found.end[split] - size + 1
            inside = np.cumsum(np.bincount(begins, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)) > 0
            strings = np.concatenate([keys[inside[starts]] for starts, keys in _strings(texts, size)])
            first, counts = _distinct(strings)
            strings, several = strings[first], counts > 1
            for bucket, at in bucket_slices(strings, n_buckets):
                out.append(("split", bucket, number, strings[at].tobytes(), several[at].tobytes(), b""))
        return rows(_TEXTS, out)

    def answer_strings(table: pa.Table) -> pa.Table:
        sent = hashes(table.column("segments"))
        several = np.concatenate([np.frombuffer(x.as_buffer(), bool) for x in table.column("places")])
        ordered = np.sort(np.concatenate([*sent, joined(sent)[several]]))
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        hits = [keys[is_in(keys, again)] for keys in sent]
        blocks_of = table.column("block").to_pylist()
        return rows(_ANSWER, [(block, "string", keys.tobytes(), b"") for block, keys in zip(blocks_of, hits, strict=True) if len(keys)])

    def answer_texts(table: pa.Table) -> pa.Table:
        if table.column("kind")[0].as_py() == "split":
            return answer_strings(table)
        sent = hashes(table.column("segments"))
        places = [np.frombuffer(x.as_buffer(), np.int64).reshape(2, -1) for x in table.column("places")]
        texts = [
            part
            for cell, (_, lengths) in zip(table.column("texts"), places, strict=True)
            for part in np.split(np.frombuffer(cell.as_buffer(), np.uint8), np.cumsum(lengths)[:-1])
        ]
        start, end = merge_suffixes(texts, np.concatenate([p[0] for p in places]), size)
        out, low = [], 0
        for block, keys in zip(table.column("block").to_pylist(), sent, strict=True):
            a, b = start[low : low + len(keys)], end[low : low + len(keys)]
            hit = b > a
            if hit.any():
                out.append((block, "part", keys[hit].tobytes(), np.stack([a[hit], b[hit]]).astype(np.int64).tobytes()))
            low += len(keys)
        return rows(_ANSWER, out)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return rows(_RESULT, [])
        ids, texts = by_doc(table)
        data, offsets = text_bytes(texts)
        found = _segments(texts, size)
        kinds = np.array(answers.column("kind").to_pylist(), object)
        keys = hashes(answers.column("segments"))
        whole = is_in(found.content, _of_kind(answers, "whole"))
        starts, ends = [found.start[whole]], [found.end[whole]]
        strings = _of_kind(answers, "string")
        if len(strings):
            for at, string in _strings(texts, size):
                starts.append(at[is_in(string, strings)])
                ends.append(starts[-1] + size)
        parts = joined([k for k, kind in zip(keys, kinds, strict=True) if kind == "part"])
        if len(parts):
            cells = [c for c, kind in zip(answers.column("places"), kinds, strict=True) if kind == "part"]
            ranges = np.concatenate([np.frombuffer(c.as_buffer(), np.int64).reshape(2, -1) for c in cells], axis=1)
            order = np.argsort(parts)
            parts, ranges = parts[order], ranges[:, order]
            hit = np.flatnonzero(is_in(found.content, parts))
            low, high = ranges[:, np.searchsorted(parts, found.content[hit])]
            starts.append(found.start[hit] + low)
            ends.append(found.start[hit] + high)
        depth = np.bincount(np.concatenate(starts), minlength=len(data) + 1) - np.bincount(np.concatenate(ends), minlength=len(data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        out = []
        for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            removed = gone[low:high]
            n_spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            out.append((i, int(high - low), int(removed.sum()), n_spans, data[low:high][~removed].tobytes()))
        known = pa.array(ids, mask=ids == np.iinfo(np.int64).max)
        return rows(_RESULT, [(known[i].as_py(), *rest) for i, *rest in out])

    by_block = blocks.groupBy("block")
    pairs = by_block.applyInArrow(send_hashes, _ddl(_PAIRS)).groupBy("bucket").applyInArrow(answer_hashes, _ddl(_ANSWER))
    wanted = pairs.where(F.col("kind").isin("merge", "split"))
    segments = by_block.cogroup(wanted.groupBy("block")).applyInArrow(send_texts, _ddl(_TEXTS))
    parts = segments.groupBy("kind", "bucket").applyInArrow(answer_texts, _ddl(_ANSWER))
    known = pairs.where(F.col("kind") == "whole").unionByName(parts)
    return by_block.cogroup(known.groupBy("block")).applyInArrow(cut, _ddl(_RESULT))
