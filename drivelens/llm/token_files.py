"""Token files: encoded documents in fixed-width bit packing, in the order of their ids.

Each id takes as many bits as the vocabulary needs. A file holds one shard as a Parquet table with one
row per block of whole documents:

* `shard`, `start`, `n_ids`: the block's shard, its first position in it, and its ids;
* `doc_ids`, `doc_ends`: its documents, and where each ends within the block;
* `bits`, `packed`: the width of an id, and the ids, lowest bit first.

Positions count the ids of all documents before. Shards hold ascending ranges of document ids, so the
position of a block is its `start` plus the lengths of the shards before its own, and any stretch of
the corpus is read from the blocks that overlap it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelens.llm.bpe import encoder

SHARD_BYTES = 32 << 20
BLOCK_IDS = 1 << 16

_BLOCKS = (
    "shard long, start long, n_ids long, doc_ids array<long>, doc_ends array<long>, bits int, packed binary"
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids in `bits` bits each."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from position `start` to `end` of a packed block; only their bytes are touched."""
    low = start * bits // 8
    octets = np.frombuffer(packed, np.uint8)[low : -(-end * bits // 8)]
    out = np.zeros((end - start, 4), np.uint8)
    if bits % 8 == 0:
        out[:, : bits // 8] = octets.reshape(-1, bits // 8)
    else:
        flat = np.unpackbits(octets, bitorder="little")[start * bits - low * 8 :][: (end - start) * bits]
        wide = np.zeros((end - start, 32), np.uint8)
        wide[:, :bits] = flat.reshape(-1, bits)
        out = np.packbits(wide, axis=1, bitorder="little")
    return out.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every document, close it with `end_id`, and write all in ascending order of `doc_id`.

    `tokenizer` is the content of a tokenizer file. Null texts are empty and hold the end id alone;
    rows without an id come first, and rows with the same id in the order of a hash of their text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = texts.repartitionByRange(size // SHARD_BYTES + 1, order[0]).sortWithinPartitions(*order)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, shard = encoder(tokenizer), TaskContext.get().partitionId()
        bits = max(own.size - 1, end_id).bit_length()
        start, names, parts, ends = 0, [], [], [0]

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            cells = [shard, start, len(ids), names, ends[1:], bits, pack(ids, bits)]
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.int32(), pa.binary()]
            columns = [field.split()[0] for field in _BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(cells, kinds, strict=True)], columns)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id"), own.encode(batch.column("text")), strict=True):
                parts.append(ids + end)
                names.append(doc_id.as_py())
                ends.append(ends[-1] + len(parts[-1]) // 4)
                if ends[-1] >= BLOCK_IDS:
                    yield block()
                    start, names, parts, ends = start + ends[-1], [], [], [0]
        if names:
            yield block()

    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of token files, with `start` counted from the first shard.

    What is broadcast has one row for each shard of 32 MB, so the blocks stay where they are read.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start`, `n_tokens` and `token_ids` of every document in token files.

    `start` counts the ids of all documents before; `token_ids` are little-endian unsigned 32-bit
    integers and include the end id.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, ends, bits, packed = (column[row] for column in batch.columns)
                edges = np.append(0, ends.values.to_numpy())
                ids = unpack(packed.as_buffer(), bits.as_py(), 0, int(edges[-1])).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": names.values,
                    "start": edges[:-1] + start.as_py(),
                    "n_tokens": np.diff(edges),
                    "token_ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()),
                })

    columns = ["start", "doc_ids", "doc_ends", "bits", "packed"]
    return _placed_blocks(spark, path).select(columns).mapInArrow(documents, "doc_id long, start long, n_tokens long, token_ids binary")


def read_ids(spark: SparkSession, path: str, start: int, length: int) -> np.ndarray:
    """The `length` token ids from position `start` of the corpus, for example one training sequence."""
    end = start + length
    near = _placed_blocks(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start))
    parts = [
        unpack(b["packed"], b["bits"], max(start - b["start"], 0), min(end - b["start"], b["n_ids"]))
        for b in near.orderBy("start").select("start", "n_ids", "bits", "packed").toLocalIterator()
    ]
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
