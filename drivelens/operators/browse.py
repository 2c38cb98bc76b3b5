"""The record browser: search, counts, sort, page and row numbering.

A browse request names a search term, a sort column and direction, and a
page (``start`` rows skipped, ``length`` rows shown). Requests never become
SQL text: the term is a literal value, and the sort column must name one of
the shown columns.

Order: ascending sorts by the chosen column, then by every other shown
column in table order, each with NULLs first and text by code point;
descending is the exact reverse. Rows equal in all shown columns are
interchangeable, so every position is well defined.

Pages are computed without moving the table into one task:

* a page ending within ``top_k_rows`` is a distributed top-k (each
  partition keeps its best ``start + length`` rows);
* any other page numbers all matches with
  :func:`drivelens.operators.numbering.with_global_row_number`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelens.functions.search import search_predicate
from drivelens.functions.time import utc_text
from drivelens.operators.numbering import with_global_row_number
from drivelens.schema import RECORD_SCHEMA, SHOWN_FIELDS

TOP_K_ROWS = 1_000


def resolve_sort_column(name: str | None) -> str | None:
    """The shown column ``name`` refers to, ignoring case; None if there is none."""
    if name is None:
        return None
    lowered = name.lower()
    return lowered if lowered in SHOWN_FIELDS else None


def resolve_direction(direction: str | None) -> bool | None:
    """True for ``desc``, False for ``asc`` or empty (ignoring case), None otherwise."""
    if direction is None:
        return None
    lowered = direction.lower()
    if lowered in ("asc", ""):
        return False
    if lowered == "desc":
        return True
    return None


def sort_order(column: str, descending: bool = False) -> list[Column]:
    """The grid's total order on ``column``: tie-broken by the other shown
    columns in table order; descending is the exact reverse of ascending."""
    if column not in SHOWN_FIELDS:
        raise ValueError(f"cannot sort by {column!r}; choose one of {SHOWN_FIELDS}")
    keys = [column] + [c for c in SHOWN_FIELDS if c != column]
    if descending:
        return [F.col(k).desc_nulls_last() for k in keys]
    return [F.col(k).asc_nulls_first() for k in keys]


def search(df: DataFrame, term: str | None, wildcards: bool = False) -> DataFrame:
    """Rows where any searched field contains ``term``, ignoring case."""
    if term is None or term == "":
        return df
    return df.where(search_predicate(term, wildcards))


def counts(df: DataFrame, term: str | None, wildcards: bool = False) -> DataFrame:
    """One row: all records and matching records, counted in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("records_total"),
        F.count_if(search_predicate(term, wildcards)).alias("records_filtered"),
    )


def project_shown(df: DataFrame) -> DataFrame:
    """The grid's 18 columns: every record field but ``direction``."""
    return df.select(*SHOWN_FIELDS)


def with_row_number(
    df: DataFrame, column: str, descending: bool = False, name: str = "row_num", partitions: int | None = None
) -> DataFrame:
    """Shown columns of every row, numbered 1..n in the grid order.

    ``partitions`` is the number of ranges to sort in, by default the
    session's number of shuffle partitions.
    """
    numbered = with_global_row_number(project_shown(df), sort_order(column, descending), name, partitions)
    return numbered.select(name, *SHOWN_FIELDS)


def _empty_page(df: DataFrame) -> DataFrame:
    return project_shown(df).limit(0).select(F.lit(None).cast("bigint").alias("row_num"), *SHOWN_FIELDS)


def _top_rows(shown: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered; a distributed top-k."""
    top = shown.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("row_num"), *SHOWN_FIELDS)


def page(
    df: DataFrame,
    column: str,
    descending: bool = False,
    start: int = 0,
    length: int = 10,
    top_k_rows: int = TOP_K_ROWS,
) -> DataFrame:
    """Rows ``start + 1`` to ``start + length`` of ``df`` in the grid order,
    with their ``row_num``. Fewer rows past the end; none for ``length`` 0.
    Negative bounds are an error."""
    if start < 0 or length < 0:
        raise ValueError(f"start and length must not be negative (got {start}, {length})")
    order = sort_order(column, descending)
    if length == 0:
        return _empty_page(df)
    shown = project_shown(df)
    end = start + length
    if end <= top_k_rows:
        return _top_rows(shown, order, end).where(F.col("row_num") > start)
    numbered = with_row_number(df, column, descending)
    return numbered.where(F.col("row_num").between(start + 1, end))


def browse(
    df: DataFrame,
    term: str | None,
    column: str,
    descending: bool = False,
    start: int = 0,
    length: int = 10,
    wildcards: bool = False,
    top_k_rows: int = TOP_K_ROWS,
) -> DataFrame:
    """Answer one browse request.

    One row per record on the page: ``records_total`` (all rows),
    ``records_filtered`` (matching rows), ``row_num`` and the shown
    columns. When no row falls on the page, a single row carries the counts
    with ``row_num`` 0 and NULL shown columns. Both counts come from one
    aggregation evaluated once as a scalar subquery.
    """
    if start < 0 or length < 0:
        raise ValueError(f"start and length must not be negative (got {start}, {length})")
    tally = counts(df, term, wildcards).select(F.struct("records_total", "records_filtered")).scalar()
    rows = page(search(df, term, wildcards), column, descending, start, length, top_k_rows)
    on_page = rows.select(
        tally["records_total"].alias("records_total"),
        tally["records_filtered"].alias("records_filtered"),
        "row_num",
        *SHOWN_FIELDS,
    )
    null_fields = [F.lit(None).cast(RECORD_SCHEMA[c].dataType).alias(c) for c in SHOWN_FIELDS]
    marker = (
        df.sparkSession.range(1)
        .select(
            tally["records_total"].alias("records_total"),
            tally["records_filtered"].alias("records_filtered"),
            F.lit(0).cast("bigint").alias("row_num"),
            *null_fields,
        )
        .where((F.lit(length) == 0) | (F.col("records_filtered") <= F.lit(start)))
    )
    return on_page.unionByName(marker)


def top_speed_records(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` fastest records (non-NULL speed), ties broken by the
    descending grid order on speed."""
    fast = df.where(F.col("speed").isNotNull())
    return _top_rows(project_shown(fast), sort_order("speed", descending=True), k)


REQUEST_REASONS = ["bad_column", "bad_direction", "bad_start", "bad_length"]


def check_requests(requests: DataFrame) -> DataFrame:
    """The browse requests with what their check found; ``reason`` is the first failing check or NULL.

    ``sort_column`` is the shown column the request names (ignoring case),
    ``descending`` its direction; either is NULL when it is not valid.
    """
    lowered = F.lower(F.col("order_column"))
    sort_column = F.when(lowered.isin(*SHOWN_FIELDS), lowered)
    direction = F.lower(F.col("order_dir"))
    descending = F.when(direction.isin("asc", ""), F.lit(False)).when(direction == "desc", F.lit(True))
    reason = (
        F.when(sort_column.isNull(), F.lit("bad_column"))
        .when(descending.isNull(), F.lit("bad_direction"))
        .when(F.col("start") < 0, F.lit("bad_start"))
        .when(F.col("length") < 0, F.lit("bad_length"))
    )
    return requests.select(
        "*",
        reason.alias("reason"),
        sort_column.alias("sort_column"),
        descending.cast("boolean").alias("descending"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Only the id and the result of :func:`check_requests` of each browse request."""
    return check_requests(requests).select("request_id", "reason", "sort_column", "descending")


def page_json(browsed: DataFrame, draw: int) -> DataFrame:
    """Serialise one browse answer as the record grid's JSON object.

    The object has ``draw``, ``recordsTotal``, ``recordsFiltered`` and
    ``data``: the page's records in ``row_num`` order, each with the shown
    columns by name, NULLs written as null and times as
    ``yyyy-MM-dd HH:mm:ss``. The page is bounded by its length, so it is
    gathered in one aggregate row.
    """
    fields = [
        (utc_text(c, fraction=False) if c == "event_time" else F.col(c)).alias(c) for c in SHOWN_FIELDS
    ]
    entry = F.when(F.col("row_num") > 0, F.struct(F.col("row_num").alias("n"), F.struct(*fields).alias("rec")))
    body = browsed.agg(
        F.max("records_total").alias("recordsTotal"),
        F.max("records_filtered").alias("recordsFiltered"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    doc = F.struct(
        F.lit(draw).alias("draw"),
        F.col("recordsTotal"),
        F.col("recordsFiltered"),
        F.transform("_entries", lambda e: e["rec"]).alias("data"),
    )
    return body.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))
