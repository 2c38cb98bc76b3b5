"""Answer many browse requests together.

One plan per request would scan and sort the record table thousands of times. Here each block of
requests shares its work, whatever its terms, pages and directions are:

1. every record gets its rank in table order, which settles all ties, and the records that match each
   distinct search term are counted. With that, every page is placed from the nearer end of its order;
2. each chunk of records gives, for every sort column in use, those that can be on a page: a match with
   too many others before it in its own chunk has as many before it in the table;
3. these candidates, with one bit per term that says whether they match, are sorted across the cluster.
   Each range of that order counts its matches per term. The counts tell in which ranges a page lies,
   and only there are its ranks picked;
4. the picked ranks are joined to the records.

No task holds more than its range or a chunk. Pages near an end leave few candidates; a page deep in the
table keeps those between it and the nearer end, at most every record once for each sort column.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelens.functions.search import searchable_text
from drivelens.operators.browse import check_requests, project_shown, sort_order
from drivelens.operators.numbering import default_partitions, with_global_row_number
from drivelens.schema import RECORD_SCHEMA, SEARCH_FIELDS, SHOWN_FIELDS
from drivelens.session import fresh_path
from drivelens.sources.tables import saved

REQUESTS_PER_BLOCK = 32_768
_TERMS_PER_BLOCK = 512
_CHUNK_ROWS = 131_072
_TEXTS = [f"text_{field}" for field in SEARCH_FIELDS]
_CANDIDATE_SCHEMA = "column int, number bigint, text string, rank bigint, bits binary"
_PAGE_SCHEMA = (
    "request int, request_id bigint, draw int, matches bigint, column int, term int, at_end boolean, backwards boolean, first bigint, last bigint"
)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Record batches joined to tables of about ``_CHUNK_ROWS`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _CHUNK_ROWS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _encoded(table: pa.Table, column: str) -> tuple[pa.Array, np.ndarray]:
    """The different values of a column, and for each row the place of its value among them, -1 for NULL."""
    array = table.column(column).combine_chunks()
    array = (array.chunk(0) if isinstance(array, pa.ChunkedArray) else array).dictionary_encode()
    return array.dictionary, array.indices.fill_null(-1).to_numpy()


def _bytes_used(texts: pa.Array) -> set[int]:
    """The different bytes in an array of texts; a term with any other byte is in none of them."""
    data = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")
    return set(np.flatnonzero(np.bincount(np.frombuffer(data[0].as_buffer(), np.uint8), minlength=256)).tolist())


def _matches(table: pa.Table, terms: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """For each lower-cased term that occurs in any searched field: its number, and the rows that have it."""
    fields = []
    for name in _TEXTS:
        values, places = _encoded(table, name)
        fields.append((values, places, _bytes_used(values)))
    for i, term in enumerate(terms):
        letters = set(term.encode())
        found = np.full(table.num_rows, term == "")
        for values, places, used in fields if term else []:
            if used.issuperset(letters):
                hits = pc.match_substring(values, term).to_numpy(zero_copy_only=False)
                if hits.any():
                    found |= np.append(hits, False)[places]
        rows = np.flatnonzero(found)
        if len(rows):
            yield i, rows


def _count_records(searched: DataFrame, terms: list[str]) -> dict[int, int]:
    """How many records match each term, for the terms that any record matches."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms), np.int64)
        for table in _chunks(batches):
            for term, rows in _matches(table, terms):
                totals[term] += len(rows)
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(terms), dtype=np.int32), "n": totals})

    counted = searched.select(*_TEXTS).mapInArrow(count, "term int, n bigint").where("n > 0")
    return {row.term: row.n for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _sort_value(table: pa.Table, column: str) -> tuple[pa.Array, pa.Array]:
    """The values of a sort column as numbers or as texts, so that all columns fit one table."""
    values = table.column(column)
    if isinstance(RECORD_SCHEMA[column].dataType, T.StringType):
        return pa.nulls(len(values), pa.int64()), values
    return values.cast(pa.int64()), pa.nulls(len(values), pa.string())


def _candidates(searched: DataFrame, terms: list[str], depths: dict[tuple[int, str, bool], int]) -> DataFrame:
    """The records that can be on a page, once for each sort column, with one bit per term that they match.

    ``depths`` says how many matches of a term, from one end of a sort column's order (True for the last
    ones), its pages reach.
    """
    shared = searched.sparkSession.sparkContext.broadcast((terms, depths))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, depths = shared.value
        by_term: dict[int, list[tuple[str, bool, int]]] = {}
        for (term, column, at_end), depth in depths.items():
            by_term.setdefault(term, []).append((column, at_end, depth))
        for table in _chunks(batches):
            ranks = table.column("rank").to_numpy()

            @cache
            def ordered(column: str, table=table, ranks=ranks) -> tuple[np.ndarray, np.ndarray]:
                """The rows in the order of a column, and each row's position in it."""
                values, places = _encoded(table, column)
                order = np.full(len(values) + 1, -1)
                order[pc.sort_indices(values).to_numpy()] = np.arange(len(values))
                rows = np.lexsort((ranks, order[places]))
                position = np.empty(len(rows), np.int64)
                position[rows] = np.arange(len(rows))
                return rows, position

            found = np.zeros((table.num_rows, len(terms)), bool)
            kept: dict[str, np.ndarray] = {}
            for term, rows in _matches(table, terms):
                found[rows, term] = True
                for column, at_end, depth in by_term.get(term, []):
                    by_position, position = ordered(column)
                    near = position[rows]
                    if len(near) > depth:
                        near = np.partition(near, -depth)[-depth:] if at_end else np.partition(near, depth - 1)[:depth]
                    kept.setdefault(column, np.zeros(table.num_rows, bool))[by_position[near]] = True
            bits = np.packbits(found, axis=1)
            for column, keep in kept.items():
                rows = np.flatnonzero(keep)
                number, text = _sort_value(table.select([column]).take(rows), column)
                packed = pa.array([b.tobytes() for b in bits[rows]], pa.binary())
                place = np.full(len(rows), SHOWN_FIELDS.index(column), np.int32)
                yield from pa.table({"column": place, "number": number, "text": text, "rank": ranks[rows], "bits": packed}).to_batches()

    return searched.mapInArrow(pick, _CANDIDATE_SCHEMA)


def _column_runs(batch: pa.RecordBatch, n_terms: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of each sort column in a sorted batch: column, ranks, and a match flag per row and term."""
    columns, ranks = batch.column("column").to_numpy(), batch.column("rank").to_numpy()
    packed = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint8).reshape(len(ranks), -1)
    edges = [0, *(np.flatnonzero(np.diff(columns)) + 1).tolist(), len(columns)]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        if high > low:
            yield int(columns[low]), ranks[low:high], np.unpackbits(packed[low:high], axis=1, count=n_terms).astype(bool)


def _tally(found: np.ndarray) -> np.ndarray:
    """The number of matches per term; a product with ones is much faster than a sum over a flag matrix."""
    return (np.ones(len(found), np.float32) @ found.astype(np.float32)).astype(np.int64)


def _count_matches(ordered: DataFrame, n_terms: int) -> DataFrame:
    """Matches per range, sort column and term: range, column, term, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for column, _, found in _column_runs(batch, n_terms):
                totals[column] = totals.get(column, 0) + _tally(found)
        for column, n in totals.items():
            yield pa.RecordBatch.from_pydict({
                "range": np.full(n_terms, TaskContext.get().partitionId(), np.int32),
                "column": np.full(n_terms, column, np.int32),
                "term": np.arange(n_terms, dtype=np.int32),
                "n": n.astype(np.int64),
            })

    return ordered.mapInArrow(count, "range int, column int, term int, n bigint")


def _pick_ranks(ordered: DataFrame, places: dict[int, list[Row]], n_terms: int) -> DataFrame:
    """The records on each page: request, position among the matches in ascending order, rank."""
    shared = ordered.sparkSession.sparkContext.broadcast(places)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: dict[int, list[Row]] = {}
        for place in shared.value.get(TaskContext.get().partitionId(), []):
            wanted.setdefault(place.column, []).append(place)
        seen: dict[int, np.ndarray] = {}
        for batch in batches if wanted else []:
            for column, ranks, found in _column_runs(batch, n_terms):
                before = seen.get(column, np.zeros(n_terms, np.int64))
                seen[column] = before + _tally(found)
                picked = []
                for place in wanted.get(column, []):
                    done = place.before + before[place.term]
                    n = seen[column][place.term] - before[place.term]
                    if place.first <= done + n and place.last > done:
                        low, high = max(place.first - 1 - done, 0), min(place.last - done, n)
                        rows = np.flatnonzero(found[:, place.term])[low:high]
                        picked.append((np.full(high - low, place.request, np.int32), np.arange(low, high) + done + 1, ranks[rows]))
                if picked:
                    request, position, rank = (np.concatenate(part) for part in zip(*picked, strict=True))
                    yield pa.RecordBatch.from_pydict({"request": request, "position": position, "rank": rank})

    return ordered.mapInArrow(pick, "request int, position bigint, rank bigint")


def _answer_block(searched: DataFrame, total: int, block: list[Row], partitions: int) -> DataFrame:
    """The answers to a bounded block of valid requests; `searched` has the shown columns, `rank` and the searched texts."""
    spark, terms = searched.sparkSession, sorted({r.needle for r in block})
    number = {term: i for i, term in enumerate(terms)}
    counted = _count_records(searched, terms)
    depths: dict[tuple[int, str, bool], int] = {}
    pages, empty = [], []
    for i, r in enumerate(block):
        term = number[r.needle]
        n = counted.get(term, 0)
        if r.length == 0 or n <= r.start:
            empty.append((r.request_id, r.draw, total, n, 0, *[None] * len(SHOWN_FIELDS)))
            continue
        first, last = r.start + 1, min(r.start + r.length, n)
        backwards = n - r.start < last  # nearer to the other end
        if backwards:
            first, last = n - last + 1, n - r.start
        end = (term, r.sort_column, r.descending != backwards)
        depths[end] = max(depths.get(end, 0), last)
        pages.append((i, r.request_id, r.draw, n, SHOWN_FIELDS.index(r.sort_column), term, end[2], backwards, first, last))

    keys = [F.col("column"), F.col("number").asc_nulls_first(), F.col("text").asc_nulls_first(), F.col("rank")]
    # Kept, as the sort reads its input twice: for samples, and for the rows.
    candidates = _candidates(searched, terms, depths).checkpoint()
    ordered = candidates.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    # Both passes must see the same ranges, so the sorted rows are kept.
    ordered = ordered.select("column", "rank", "bits").checkpoint()

    counts = _count_matches(ordered, len(terms)).where("n > 0").checkpoint()
    kept = counts.groupBy("column", "term").agg(F.sum("n").alias("kept"))
    requests = spark.createDataFrame(pages, _PAGE_SCHEMA).join(kept, ["column", "term"])
    wanted = requests.select(
        "request", "column", "term",
        F.when(F.col("at_end"), F.col("kept") - F.col("last") + 1).otherwise(F.col("first")).alias("first"),
        F.when(F.col("at_end"), F.col("kept") - F.col("first") + 1).otherwise(F.col("last")).alias("last"),
    )
    earlier = Window.partitionBy("column", "term").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    touched = ranges.join(wanted, ["column", "term"]).where("last > before AND first <= before + n")
    places: dict[int, list[Row]] = {}
    for place in touched.select("range", "request", "column", "term", "before", "first", "last").collect():
        places.setdefault(place.range, []).append(place)

    records = searched.select("rank", *SHOWN_FIELDS)
    # Written first, so that Spark knows their size: a few pages are taken to the records, which then stay in place.
    picked = saved(_pick_ranks(ordered, places, len(terms)).join(F.broadcast(requests), "request"), "picked-records").join(records, "rank")
    from_end = F.when(F.col("at_end"), F.col("kept") - F.col("position") + 1).otherwise(F.col("position"))
    row_num = F.when(F.col("backwards"), F.col("matches") - from_end + 1).otherwise(from_end)
    head = ["request_id", "draw", F.lit(total).cast("bigint").alias("records_total"), F.col("matches").alias("records_filtered")]
    return picked.select(*head, row_num.alias("row_num"), *SHOWN_FIELDS).unionByName(spark.createDataFrame(empty, _answer_schema()))


def _blocks(requests: Iterator[Row], requests_per_block: int) -> Iterator[list[Row]]:
    """Requests in blocks of bounded size and number of terms; they come ordered by term."""
    block, terms = [], set()
    for request in requests:
        if len(block) == requests_per_block or (len(terms) == _TERMS_PER_BLOCK and request.needle not in terms):
            yield block
            block, terms = [], set()
        block.append(request)
        terms.add(request.needle)
    if block:
        yield block


def browse_batch(
    df: DataFrame, requests: DataFrame, requests_per_block: int = REQUESTS_PER_BLOCK, partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Answer a batch of browse requests.

    Returns `(answers, rejected)`. `answers` holds, for every valid request, the rows that
    :func:`drivelens.operators.browse.browse` gives for it, led by `request_id` and `draw`;
    `rejected` lists invalid requests with their reason. Request text is only ever compared as data.

    Requests are answered in blocks of at most `requests_per_block`, one after the other, and each
    block's answers are appended to a table in the shared folder; so neither the driver nor what is
    broadcast grows with the batch. What is broadcast has one row for each range that a page touches.
    `partitions` is the number of ranges, by default the session's number of shuffle partitions.
    """
    spark, partitions = df.sparkSession, partitions or default_partitions(df)
    checked = check_requests(requests)
    rejected = checked.where("reason IS NOT NULL").select("request_id", "draw", "reason")
    needle = F.coalesce(F.lower("search_value"), F.lit("")).alias("needle")
    valid = checked.where("reason IS NULL").select("request_id", "draw", needle, "sort_column", "descending", "start", "length")
    texts = [searchable_text(field).alias(text) for field, text in zip(SEARCH_FIELDS, _TEXTS, strict=True)]
    ranked = with_global_row_number(project_shown(df), sort_order(SHOWN_FIELDS[0]), "rank", partitions)
    searched = ranked.select("*", *texts)
    total, path = df.count(), fresh_path(spark, "browse-answers")
    schema = _answer_schema()
    spark.createDataFrame([], schema).write.parquet(path)
    for block in _blocks(valid.orderBy("needle", "request_id").toLocalIterator(), requests_per_block):
        _answer_block(searched, total, block, partitions).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path), rejected


def _answer_schema() -> T.StructType:
    head = T.StructType.fromDDL("request_id bigint, draw int, records_total bigint, records_filtered bigint, row_num bigint")
    return T.StructType([*head, *[RECORD_SCHEMA[c] for c in SHOWN_FIELDS]])
