"""An index of the record history's text, so that a search reads only the files that can hold a match.

The index lists which pieces of three characters each daily file has. A row that matches a term holds every
piece of it, so a file that lacks one has no match. The records are stored by file beside the index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens.functions.search import search_predicate, searchable_text
from drivelens.schema import SEARCH_FIELDS, SOURCE_FILE, TABLE_FIELDS, TABLE_SCHEMA
from drivelens.sources.tables import saved

PIECE_LENGTH = 3

_INDEX_SCHEMA = "piece string, source_file string, records bigint"


def _pieces(text: Column) -> Column:
    """Every three successive characters of a text, as an array; none if it is shorter or NULL."""
    last = F.char_length(text) - (PIECE_LENGTH - 1)
    starts = F.when(last > 0, F.sequence(F.lit(1), last))
    return F.coalesce(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE_LENGTH))), F.array().cast("array<string>"))


def _batch_pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The pieces in a batch of ``source_file`` and searched texts, with the number of records that hold them, by file."""
    n, pieces, rows = batch.num_rows, [], []
    for texts in batch.columns[1:]:
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        letters = np.frombuffer("".join(filter(None, texts.to_pylist())).encode("utf-32-le"), np.uint32).astype(np.int64)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))  # characters up to the end of the text
        starts = np.flatnonzero(left >= PIECE_LENGTH)
        pieces.append(letters[starts] << 42 | letters[starts + 1] << 21 | letters[starts + 2])
        rows.append(np.repeat(np.arange(n), lengths)[starts])
    found, places = np.unique(np.concatenate(pieces), return_inverse=True)
    held = np.sort(places * n + np.concatenate(rows))
    held = held[np.diff(held, prepend=-1) > 0]  # a record counts once for each piece
    piece, row = np.divmod(held, n)
    files = batch.column(0).dictionary_encode()
    groups, records = np.unique(piece * n + files.indices.to_numpy()[row], return_counts=True)
    letters = np.stack([found >> 42, found >> 21 & 0x1FFFFF, found & 0x1FFFFF], axis=1).astype(np.uint32)
    text = letters.tobytes().decode("utf-32-le")
    names = pa.array([text[i : i + PIECE_LENGTH] for i in range(0, len(text), PIECE_LENGTH)], pa.string())
    return pa.RecordBatch.from_pydict({
        "piece": names.take(pa.array(groups // n)), SOURCE_FILE: files.dictionary.take(pa.array(groups % n)), "records": records,
    })


def search_pieces(df: DataFrame) -> DataFrame:
    """One row for each piece and file that has it, with the number of ``records`` that hold the piece.

    Pieces come from single searched fields, in the form in which they are searched. They are counted for whole
    batches of records, so Spark meets the different pieces of each batch and not those of every record.
    """
    texts = df.select(SOURCE_FILE, *[searchable_text(field).alias(f"text_{field}") for field in SEARCH_FIELDS])
    counted = texts.mapInArrow(lambda batches: (_batch_pieces(batch) for batch in batches if batch.num_rows), _INDEX_SCHEMA)
    return counted.groupBy("piece", SOURCE_FILE).agg(F.sum("records").alias("records"))


def write_search_index(df: DataFrame, path: str) -> None:
    """Store records by file, and the index of their text, below ``path``.

    Both are written in order, so a large file is spread over tasks and a search for a piece skips most of the index.
    """
    stored = df.select(*TABLE_FIELDS).repartitionByRange(SOURCE_FILE, "event_time")
    stored.write.partitionBy(SOURCE_FILE).parquet(f"{path}/records")
    pieces = saved(search_pieces(df), "pieces")  # the sort reads its input twice: for samples, and for the rows
    pieces.repartitionByRange("piece", SOURCE_FILE).sortWithinPartitions("piece").write.parquet(f"{path}/pieces")


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    """The pieces of each file, as written by :func:`write_search_index`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/pieces")


def indexed_search(spark: SparkSession, path: str, term: str) -> DataFrame:
    """The stored records that match ``term`` in any searched field, read only from files that can hold a match.

    A term of fewer than three characters has no piece, so all files are searched. The names of the files to
    read pass through Spark's driver, which lists the files of every table it reads anyway.
    """
    records = spark.read.schema(TABLE_SCHEMA).parquet(f"{path}/records")
    wanted = spark.range(1).select(F.array_distinct(_pieces(F.lower(F.lit(term))))).first()[0]
    if wanted:
        holding = read_search_index(spark, path).where(F.col("piece").isin(wanted)).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("held"))
        files = [row[0] for row in holding.where(F.col("held") == len(wanted)).select(SOURCE_FILE).collect()]
        records = records.where(F.col(SOURCE_FILE).isin(files))
    return records.where(search_predicate(term))
