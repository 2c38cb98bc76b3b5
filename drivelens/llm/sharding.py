"""Deal documents to shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a document's hash. All documents begin in one shard; only a shard
over the limit is split, on one more bit, so shards of a growing corpus split where they must and
every other document stays where it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens.sources.tables import saved

MAX_SHARD_BYTES = 64 << 20

_HASH_BITS = 64
_ID_BITS = 48
_STEP_BITS = 12


def _prefix(bits: Column | int) -> Column:
    """The first bits of a document's hash, as a number; no bits give 0."""
    shift = F.lit(_HASH_BITS) - bits
    return F.when(shift >= _HASH_BITS, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", F.col("hash"), shift.cast("int")))


def _split(pending: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """The directory below `depth`: for each prefix `_STEP_BITS` longer, how many bits its shard uses.

    `bits` is null where even the longest prefix holds too much.
    """
    deep = min(depth + _STEP_BITS, _HASH_BITS)
    sizes = pending.groupBy(_prefix(deep).alias("prefix")).agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_docs"))
    parent = F.call_function("shiftrightunsigned", F.col("prefix"), (F.lit(deep) - F.col("bits")).cast("int"))
    parent = F.when(F.col("bits") == 0, F.lit(0)).otherwise(parent)
    levels = sizes.withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(deep)))).withColumn("parent", parent)
    totals = levels.groupBy("bits", "parent").agg(F.sum("n_bytes").alias("total"), F.sum("n_docs").alias("n"))
    fits = (F.col("total") <= max_bytes) | (F.col("n") == 1)
    return levels.join(totals, ["bits", "parent"]).groupBy("prefix").agg(F.min(F.when(fits, F.col("bits"))).alias("bits"))


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """`doc_id`, `n_bytes` and `shard` of every document; no shard holds more than `max_bytes` of text.

    `shard` is the hash prefix in binary digits, "" if everything fits one shard. The first 48 bits
    of a hash depend on the id alone; rows that share an id are told apart by the others, so even an
    id that holds a third of all rows is split. A document over the limit has a shard of its own.
    Null texts have no bytes, and a null id is an id like any other. Other columns are ignored.
    """
    by_id = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id"), _HASH_BITS - _ID_BITS), _HASH_BITS - _ID_BITS)
    by_row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), _ID_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    pending = saved(docs.select("doc_id", size.alias("n_bytes"), by_id.bitwiseOR(by_row).alias("hash")), "hashes")
    done, depth = [], 0
    while True:
        directory = saved(_split(pending, depth, max_bytes), "directory")
        deep = min(depth + _STEP_BITS, _HASH_BITS)
        placed = pending.withColumn("prefix", _prefix(deep)).join(directory, "prefix")
        if deep == _HASH_BITS:  # equal in every bit: nothing is left to split on
            placed = placed.withColumn("bits", F.coalesce("bits", F.lit(deep)))
        digits = F.lpad(F.bin("hash"), _HASH_BITS, "0")
        done.append(placed.where("bits IS NOT NULL").select("doc_id", "n_bytes", F.substring(digits, F.lit(1), F.col("bits")).alias("shard")))
        if deep == _HASH_BITS or directory.where("bits IS NULL").isEmpty():
            return reduce(DataFrame.unionByName, done)
        pending, depth = placed.where("bits IS NULL").select("doc_id", "n_bytes", "hash"), deep
