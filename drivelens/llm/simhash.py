"""Group documents whose SimHash fingerprints differ in a few bits.

Fingerprints are cut into blocks of bits. Two that differ in at most `max_bits` places agree on all
but that many blocks, so with two blocks more than that every close pair shares some two blocks:
pairs are only looked for among fingerprints that do, and then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens.llm.components import join_labels
from drivelens.llm.text import ascii_lower, row_slices
from drivelens.operators.components import connected_components
from drivelens.sources.tables import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
GROUP_ROWS = 2048

_BATCH_HASHES = 1 << 16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.split()
    if not words:
        return 0
    plain = b" ".join(words)
    starts = np.cumsum([0, *map(len, words[:-1])]) + np.arange(len(words))
    size = min(shingle_words, len(words))
    ends = np.append(starts[size:] - 1, len(plain))
    hashes = [xxhash.xxh64_intdigest(plain[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist(), strict=False)]
    counts = np.zeros(64, np.int64)
    for low in range(0, len(hashes), _BATCH_HASHES):
        part = np.array(hashes[low : low + _BATCH_HASHES], np.uint64)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a long.

    A-Z are lower-cased, and each shingle's XXH64 (seed 42) votes on every bit. A text shorter than a
    shingle is one shingle; one without words, or a null, has the fingerprint 0.
    """

    def hashed(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offsets in row_slices(texts):
            lower = ascii_lower(data).tobytes()
            out += [_fingerprint(lower[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.array(out, pa.int64())

    return F.arrow_udf(hashed, "long")(text.cast("binary"))


def _block_keys(value: Column, max_bits: int) -> Column:
    """One key for every two blocks of a fingerprint: the number of the pair, and its bits."""
    n_blocks = max_bits + 2
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    return F.array(*[F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


def _links(group: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the close fingerprints of each group; at most one for each row."""
    label = np.arange(len(value))
    rows = np.arange(len(value) - 1)
    step = 1
    while len(rows):
        rows = rows[rows + step < len(value)]
        rows = rows[group[rows] == group[rows + step]]
        close = rows[np.bitwise_count(value[rows] ^ value[rows + step]) <= max_bits]
        join_labels(label, close, close + step)
        step += 1
    linked = np.flatnonzero(label != np.arange(len(label)))
    return value[linked], value[label[linked]]


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct `fingerprint`s at most `max_bits` bits apart.

    Fingerprints that share two blocks form a group. Groups of more than `GROUP_ROWS` are cut into
    parts, and every two parts are compared in a task of their own, so none grows with the data. A
    group gives a spanning set of links, not all its pairs.
    """
    keys = fingerprints.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_bits)).alias("key"))
    sizes = keys.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / GROUP_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    units = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, own), F.greatest(i, own)))
    grouped = keys.join(sizes, "key").withColumn("parts", parts).select("fingerprint", "key", F.explode(units).alias("unit"))
    group = F.xxhash64("key", "unit").alias("group")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, value = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            group = np.append(group, batch.column(0).to_numpy())
            value = np.append(value, batch.column(1).to_numpy().view(np.uint64))
            done = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            yield found(group[:done], value[:done])
            group, value = group[done:], value[done:]
        yield found(group, value)

    def found(group: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        a, b = _links(group, value, max_bits)
        return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    ordered = grouped.select(group, "fingerprint").repartition("group").sortWithinPartitions("group")
    return ordered.mapInArrow(link, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id` of every document.

    Documents are linked if their fingerprints differ in at most `max_bits` bits; `component_id` is
    the smallest id that links lead to, the document's own included. Texts without words are linked
    like any others, by their fingerprint 0. Rows without an id belong to a group but never name it;
    a group of such rows only has a null `component_id`. Columns other than `doc_id` and `text` are
    ignored.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    root = F.coalesce("root", "fingerprint")
    named = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", root.alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs`, with all their columns, that have the smallest id of their group.

    Of rows with the same id one stays; rows without an id all stay, as nothing tells them apart.
    """
    groups = group_near_duplicates(docs, shingle_words, max_bits)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where(F.col("doc_id").isNull()))
