"""Cut a corpus into blocks of bounded size that exchange hashes through buckets.

Finding what repeats across a corpus needs every phrase to meet its copies. Instead of one shuffled
row per phrase, a block of documents sends each bucket of the hash space one packed array of its
distinct hashes, and the bucket answers each block with those that matter to it. A phrase that
occurs in a third of all documents so travels once per block, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20


def into_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """The documents as (block, doc_id, text bytes), and the number of hash buckets to use.

    Documents are dealt to blocks of about 8 MB of text by a hash of their id and length, so the
    deal is the same whenever it is repeated. A longer text makes its block that much larger.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = -(-size // BLOCK_BYTES) + 1
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_blocks))
    return texts.select(block.alias("block"), "doc_id", "text"), size // BUCKET_BYTES + 1


def by_doc(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Ids and texts of a block in the order of their ids; documents without an id come last."""
    ids = table.column("doc_id").combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], table.column("text").combine_chunks().take(pa.array(order))


def bucket_slices(keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket that gets any of the hashes: its number, and their positions in order."""
    bucket = keys % np.uint64(n_buckets)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    for i, at in zip(found.tolist(), np.split(order, first[1:]), strict=False):
        yield i, at


def is_in(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys occur in an ascending array."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def hashes(cells: pa.ChunkedArray) -> list[np.ndarray]:
    """The packed hash arrays of a column, one per row."""
    return [np.frombuffer(cell.as_buffer(), np.uint64) for cell in cells]


def joined(parts: list[np.ndarray]) -> np.ndarray:
    """All hashes of several arrays, which may be none."""
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def rows(schema: pa.Schema, found: list[tuple]) -> pa.Table:
    """A table from row tuples, also when there are none."""
    columns = zip(*found, strict=True) if found else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def coverage(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n positions lie in one of the windows of `width` that begin at `starts`."""
    depth = np.zeros(n + 1, np.int32)
    depth[starts] += 1  # starts are distinct
    depth[starts + width] -= 1
    return np.cumsum(depth)[:-1] > 0
