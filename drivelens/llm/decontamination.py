"""Find benchmark items inside training documents by MinHash containment search.

A test item is short and a document may be long, so their similarity says little; what counts is how
much of the item the document contains. Items are partitioned by size, and every partition has its
own sketch length: as many of an item's shingles as a document can lack and still contain enough of the
item, plus one. A document that contains enough therefore always shares one with the sketch, whichever
they are. The sketch takes those that the fewest documents hold, the smallest hash first, so a phrase
that many texts share pairs nothing. Documents that share one are verified on the exact shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelens.llm.text import ascii_lower, find_words, phrase_hashes, phrase_starts, row_slices, span_hashes
from drivelens.sources.tables import saved

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.8

# Bits of the filter that every task gets: 8 MB, however many items there are.
_FILTER_BITS = 26
_CHUNK_BITS = 15


def _shingles(data: np.ndarray, offsets: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size in words: the row and hash of every shingle of a batch; A-Z count as a-z."""
    words = find_words(data, offsets)
    own = span_hashes(ascii_lower(data), words.start, words.end)
    for size in sizes:
        hashes = phrase_hashes(own, size)
        inside = phrase_starts(words.first, size, len(hashes))
        yield size, words.doc[: len(hashes)][inside], hashes[inside]


def _sketch_length(n: int, min_contained: float) -> int:
    """Smallest hashes to keep for an item of `n` shingles: those of the largest item of its partition."""
    largest = (1 << int(n).bit_length()) - 1
    return largest - int(np.ceil(min_contained * largest - 1e-9)) + 1


def item_shingles(items: DataFrame, shingle_words: int = SHINGLE_WORDS, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """Every distinct shingle of every item: item_id, item (a key for its text), n_shingles, n_sketch, size (in words), hash.

    An item with fewer words than a shingle is one shingle of its own size.
    """

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in row_slices(batch.column("text")):
                n_words = np.diff(find_words(data, offsets).first)
                for size, row, hashes in _shingles(data, offsets, list(range(1, shingle_words + 1))):
                    edges = np.searchsorted(row, np.arange(high - low + 1))
                    wanted = np.minimum(n_words, shingle_words) == size
                    own = [np.unique(hashes[a:b] if use else hashes[:0]) for a, b, use in zip(edges[:-1], edges[1:], wanted, strict=True)]
                    n = np.array([len(x) for x in own])
                    at = pa.array(np.repeat(np.arange(low, high), n))
                    yield pa.RecordBatch.from_pydict({
                        "item_id": batch.column("item_id").take(at),
                        "item": batch.column("item").take(at),
                        "n_shingles": np.repeat(n, n),
                        "n_sketch": np.repeat([_sketch_length(x, min_contained) for x in n], n),
                        "size": np.full(len(at), size),
                        "hash": np.concatenate(own).view(np.int64),
                    })

    keyed = items.select(F.col("item_id").cast("long").alias("item_id"), F.xxhash64("item_id", "text").alias("item"), F.col("text").cast("binary").alias("text"))
    return keyed.distinct().mapInArrow(shingled, "item_id long, item long, n_shingles long, n_sketch long, size long, hash long")


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for every hash, by its lowest bits; its size does not depend on the number of hashes."""
    bit = F.col("hash").bitwiseAND((1 << _FILTER_BITS) - 1)

    def chunk(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << _CHUNK_BITS, np.uint8)
        bits[table.column("bit").to_numpy() & ((1 << _CHUNK_BITS) - 1)] = 1
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"chunk": table.column("chunk").slice(0, 1), "bits": pa.array([packed], pa.binary())})

    placed = hashes.select(F.shiftright(bit, _CHUNK_BITS).alias("chunk"), bit.alias("bit")).distinct()
    out = np.zeros((1 << (_FILTER_BITS - _CHUNK_BITS), 1 << (_CHUNK_BITS - 3)), np.uint8)
    for row in placed.groupBy("chunk").applyInArrow(chunk, "chunk long, bits binary").collect():
        out[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64((1 << _FILTER_BITS) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def find_contained_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, min_contained: float = MIN_CONTAINED
) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles) for each item that a document contains.

    A document contains an item if it has at least `min_contained` of the item's distinct shingles,
    wherever they stand; an item of fewer than `shingle_words` words must occur whole. Null texts and
    those without words match nothing. Rows with the same `doc_id` count as one document; items that
    share an id are searched for one by one, and the best match is returned. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    known = saved(item_shingles(items, shingle_words, min_contained), "shingles")
    sizes = sorted(row["size"] for row in known.select("size").distinct().collect())
    shingles = spark.sparkContext.broadcast(_filter(known))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for low, _, data, offsets in row_slices(batch.column("text")):
                for _, row, hashes in _shingles(data, offsets, sizes):
                    hit = _passes(shingles.value, hashes)
                    yield pa.RecordBatch.from_pydict({"doc_id": ids.take(pa.array(row[hit] + low)), "hash": hashes[hit].view(np.int64)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    probes = texts.mapInArrow(probe, "doc_id long, hash long").distinct()
    probes = saved(probes.join(known.select("hash").distinct(), "hash", "left_semi"), "probes")

    held = probes.groupBy("hash").agg(F.count(F.lit(1)).alias("n_docs"))
    by_rarity = Window.partitionBy("item_id", "item").orderBy(F.coalesce("n_docs", F.lit(0)), "hash")
    sketches = known.join(held, "hash", "left").withColumn("rank", F.row_number().over(by_rarity)).where("rank <= n_sketch")
    pairs = probes.join(sketches.select("hash", "item_id", "item", "n_shingles"), "hash").drop("hash").distinct()
    wanted = pairs.join(known.select("item", F.col("item_id").alias("own_id"), "hash"), "item").where(F.col("own_id").eqNullSafe(F.col("item_id")))
    same = wanted["doc_id"].eqNullSafe(probes["doc_id"]) & (wanted["hash"] == probes["hash"])
    shared = wanted.join(probes, same, "left_semi").groupBy("doc_id", "item_id", "item", "n_shingles").agg(F.count(F.lit(1)).alias("n_shared"))
    enough = shared.where(F.col("n_shared") >= min_contained * F.col("n_shingles") - 1e-9)
    best: Column = F.max(F.struct(F.col("n_shared") / F.col("n_shingles"), "n_shared", "n_shingles"))
    return enough.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.n_shared", "best.n_shingles")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, min_contained: float = MIN_CONTAINED
) -> DataFrame:
    """The rows of `docs`, with all their columns, that contain no item; rows without an id stay."""
    found = find_contained_items(docs, items, shingle_words, min_contained).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
