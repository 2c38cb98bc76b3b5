"""Group documents that share most of their word pairs, with a forest of sorted MinHash signatures.

A signature has one letter for each of many hash functions: that of the shingle with the smallest hash.
Two sets agree in a letter as often as they are similar. Each tree of the forest is the list of all
signatures, sorted from another letter on. Similar documents share the first letters in some tree, and
there they stand close together. A document is compared with the neighbours that share the longest
prefixes: few letters where signatures are sparse, and many where they are dense.

Neighbours whose signatures agree well form loose groups. The full shingle sets of a group then decide
which of its documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens.llm.components import join_labels
from drivelens.llm.text import ascii_lower, find_words, mix, phrase_hashes, phrase_starts, row_slices, span_hashes, text_bytes
from drivelens.operators.components import connected_components
from drivelens.sources.tables import saved

SHINGLE_WORDS = 2
MIN_PERCENT = 80

# With 21 trees of three letters each, a pair at 80 % similarity shares none of the prefixes once in 10**6 times.
LETTERS = 64
PREFIX = 3
TREES = LETTERS // PREFIX

# Letters that two signatures must share: at 80 % similarity they share fewer once in 10**6 times.
MIN_SHARED = 35
NEIGHBOURS = 128
PART_BYTES = 16 << 20

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, LETTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles, as ascending hashes; a text with fewer words is one shingle."""
    words = find_words(data, offsets)
    hashes = span_hashes(ascii_lower(data), words.start, words.end)
    phrases = phrase_hashes(hashes, size)
    inside = phrase_starts(words.first, size, len(phrases))
    edges = np.searchsorted(words.doc[: len(phrases)][inside], np.arange(len(offsets)))
    found = np.split(phrases[inside], edges[1:-1])
    for i in np.flatnonzero((np.diff(edges) == 0) & (np.diff(words.first) > 0)).tolist():
        found[i] = np.array([xxhash.xxh64_intdigest(hashes[words.first[i] : words.first[i + 1]].tobytes())], np.uint64)
    return [np.unique(own) for own in found]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The letters of each set, which must not be empty."""
    flat = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), LETTERS), np.uint8)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = mix(np.minimum.reduceat(flat * factor, first)) >> np.uint64(56)
    return out


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each set; equal sets have the same."""
    return np.array([xxhash.xxh64_intdigest(own.tobytes(), 1) for own in sets], np.uint64).view(np.int64)


def sign_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, key (of the shingle set) and signature of every document; the last two are null without words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in row_slices(batch.column("text")):
                sets = shingle_sets(data, offsets, shingle_words)
                n = np.array([len(own) for own in sets], np.int64)
                filled = [own for own in sets if len(own)]
                at = pa.array(np.cumsum(n > 0) - 1, mask=n == 0)
                letters = [row.tobytes() for row in _signatures(filled)] if filled else []
                columns = [batch.column("doc_id").slice(low, high - low), pa.array(n), pa.array(_keys(filled)).take(at), pa.array(letters, pa.binary()).take(at)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "signature"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(signed, "doc_id long, n_shingles long, key long, signature binary")


def _close_neighbours(tree: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted signatures that agree well: a spanning set, at most one for each row."""
    label = np.arange(len(tree))
    rows = label[:-1]
    for step in range(1, NEIGHBOURS + 1):
        rows = rows[rows + step < len(tree)]
        rows = rows[(tree[rows] == tree[rows + step]) & (letters[rows, :PREFIX] == letters[rows + step, :PREFIX]).all(axis=1)]
        if not len(rows):
            break
        new = rows[label[rows] != label[rows + step]]
        close = new[np.count_nonzero(letters[new] == letters[new + step], axis=1) >= MIN_SHARED]
        join_labels(label, close, close + step)
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def candidate_links(signed: DataFrame) -> DataFrame:
    """Links (a, b) between the keys of signatures that stand close together in some tree and agree well.

    Trees are sorted by Spark in ranges. A pair that the border of two ranges parts in one tree still
    meets in others.
    """
    turned = [F.concat(F.substring("signature", i * PREFIX + 1, LETTERS), F.substring("signature", 1, i * PREFIX)) for i in range(TREES)]
    trees = F.posexplode(F.array(*turned)).alias("tree", "letters")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            letters = text_bytes(rows["letters"])[0].reshape(-1, LETTERS)
            key = rows["key"].to_numpy()
            a, b = _close_neighbours(rows["tree"].to_numpy(), letters)
            yield pa.RecordBatch.from_pydict({"a": key[a], "b": key[b]})
            rest = rows.slice(max(0, len(rows) - NEIGHBOURS))

    ordered = signed.select("key", trees).repartitionByRange("tree", "letters").sortWithinPartitions("tree", "letters")
    return ordered.mapInArrow(linked, "a long, b long").distinct()


def similar_sets(sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of which two share `min_percent` of their union, without listing every pair.

    Each set is compared at once with all that no link has reached yet.
    """
    sizes = np.array([len(own) for own in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    own = [flat[a : a + n] for a, n in zip(first.tolist(), sizes.tolist(), strict=True)]
    waiting, links = np.arange(len(sets)), []
    held = np.zeros(len(values), bool)
    reached: list[int] = []
    while len(waiting):
        if not reached:
            reached.append(int(waiting[0]))
            waiting, flat = waiting[1:], flat[sizes[waiting[0]] :]
            continue
        i = reached.pop()
        held[own[i]] = True
        n = sizes[waiting]
        shared = np.add.reduceat(held[flat], np.cumsum(n) - n, dtype=np.int64)
        held[own[i]] = False
        close = 100 * shared >= min_percent * (sizes[i] + n - shared)
        if close.any():
            links += [(i, j) for j in waiting[close].tolist()]
            reached += waiting[close].tolist()
            waiting, flat = waiting[~close], flat[np.repeat(~close, n)]
    return links


def _confirmed_links(docs: DataFrame, groups: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links (a, b) between the keys of similar sets inside loose groups (first, key, n_shingles, root).

    A group whose sets fill more than one part is compared part by part, every two in a task of their own.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in row_slices(batch.column("text")):
                sets = shingle_sets(data, offsets, shingle_words)
                same = pa.array(_keys(sets) == batch.column("key").slice(low, high - low).to_numpy())
                part = [batch.column(name).slice(low, high - low) for name in ("root", "unit", "key")]
                yield pa.RecordBatch.from_arrays([*part, pa.array([own.tobytes() for own in sets], pa.binary())], ["root", "unit", "key", "shingles"]).filter(same)

    def linked(group: pa.Table) -> pa.Table:
        keys, at = np.unique(group["key"].to_numpy(), return_index=True)
        cells = group["shingles"]
        links = similar_sets([np.frombuffer(cells[i].as_buffer(), np.uint64) for i in at.tolist()], min_percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": keys[a], "b": keys[b]})

    size = groups.groupBy("root").agg(F.sum("n_shingles").alias("size"))
    parts = F.ceil(F.col("size") * 8 / PART_BYTES).cast("int")
    own = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    units = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.least(i, own) * F.col("parts").cast("long") + F.greatest(i, own))
    members = groups.join(size, "root").withColumn("parts", parts).select(F.col("first").alias("doc_id"), "key", "root", units.alias("units"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    placed = texts.join(members, "doc_id").select("root", F.explode("units").alias("unit"), "key", "text")
    sets = placed.mapInArrow(hashed, "root long, unit long, key long, shingles binary")
    return sets.groupBy("root", "unit").applyInArrow(linked, "a long, b long")


def group_similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` of every document.

    Documents are linked if they share at least `min_percent` of all distinct shingles of the two.
    `component_id` is the smallest id that links lead to, the document's own included, and `kept` marks
    the documents with that id. Texts with fewer words than a shingle are one shingle; those without words,
    and nulls, have none and are linked with nothing. Rows that share an id are compared each by its own
    text. A row without an id is linked with nothing, has no component and is kept. Other columns are ignored.
    """
    signed = saved(sign_documents(docs, shingle_words), "signatures")
    named = signed.where("key IS NOT NULL AND doc_id IS NOT NULL")
    distinct = named.groupBy("key").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    distinct = saved(distinct, "distinct")
    loose = connected_components(candidate_links(distinct))
    roots = loose.select("root").distinct().select(F.col("root").alias("node"), "root")
    members = distinct.select("first", F.col("key").alias("node"), "n_shingles").join(loose.unionByName(roots), "node")
    links = _confirmed_links(docs, members.withColumnRenamed("node", "key"), shingle_words, min_percent)
    found = connected_components(links)

    root = F.coalesce("root", "key")
    placed = distinct.select("key", "first").join(found, F.col("key") == F.col("node"), "left").select("key", "first", root.alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component"))
    groups = saved(placed.join(smallest, "root").select("key", "component"), "groups")
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), "doc_id")
    result = signed.join(groups, "key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
