"""Record-browser jobs: search, counts, ordering, paging and request batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens.functions.search import searchable_text
from drivelens.operators import behavior, browse, speed
from drivelens.operators.browse_batch import browse_batch
from drivelens.operators.search_index import read_search_index, write_search_index
from drivelens.schema import SEARCH_FIELDS, SHOWN_FIELDS, TABLE_FIELDS
from drivelens.session import fresh_path
from drivelens.sources.tables import read_records, read_table


def _text(col: str) -> str:
    if col == "event_time":
        return "CAST(event_time AT TIME ZONE 'UTC' AS VARCHAR)"
    return f"CAST({col} AS VARCHAR)"


def _matches_sql(term: str, wildcards: bool = False) -> str:
    """DuckDB predicate of the grid search for a fixed term."""
    quoted = term.replace("'", "''")
    if wildcards:
        tests = [f"lower({_text(c)}) LIKE '%' || lower('{quoted}') || '%'" for c in SEARCH_FIELDS]
    else:
        tests = [f"contains(lower({_text(c)}), lower('{quoted}'))" for c in SEARCH_FIELDS]
    return "(" + " OR ".join(f"COALESCE({t}, false)" for t in tests) + ")"


def _order_sql(column: str, descending: bool) -> str:
    keys = [column] + [c for c in SHOWN_FIELDS if c != column]
    suffix = "DESC NULLS LAST" if descending else "ASC NULLS FIRST"
    return ", ".join(f"{k} {suffix}" for k in keys)


_SHOWN = ", ".join(SHOWN_FIELDS)
_ALL = ", ".join(TABLE_FIELDS)


def _browse_sql(term: str, column: str, descending: bool, start: int, length: int) -> str:
    nulls = ", ".join(f"NULL AS {c}" for c in SHOWN_FIELDS)
    return f"""
WITH m AS (SELECT * FROM telemetry WHERE {_matches_sql(term)}),
c AS (SELECT (SELECT COUNT(*) FROM telemetry) AS records_total, (SELECT COUNT(*) FROM m) AS records_filtered),
p AS (SELECT ROW_NUMBER() OVER (ORDER BY {_order_sql(column, descending)}) AS row_num, {_SHOWN} FROM m)
SELECT c.records_total, c.records_filtered, p.row_num, {", ".join("p." + x for x in SHOWN_FIELDS)}
FROM p CROSS JOIN c WHERE p.row_num BETWEEN {start + 1} AND {start + length}
UNION ALL
SELECT records_total, records_filtered, 0 AS row_num, {nulls}
FROM c WHERE records_filtered <= {start} OR {length} = 0"""


# Parameters of the fixed-parameter jobs.
BROWSE_TERM, BROWSE_COLUMN, BROWSE_DESC, BROWSE_START, BROWSE_LENGTH = "north", "speed", True, 20, 10
COUNT_TERM = "ab0"
SEARCH_TERM = "ESTAÇÃO"
WILDCARD_TERM = "depot_7"
SUMMARY_TERM = "harbour"
SERIES_TERM = "kv33"
CASE_FOLD_TERM = "NORTH GATE"
TYPED_TERM = "12"

BROWSE_RECORDS_SQL = _browse_sql(BROWSE_TERM, BROWSE_COLUMN, BROWSE_DESC, BROWSE_START, BROWSE_LENGTH)

COUNT_TOTAL_SQL = "SELECT COUNT(*) AS records_total FROM telemetry"

COUNT_FILTERED_SQL = f"""
SELECT COUNT(*) AS records_total, COUNT(*) FILTER (WHERE {_matches_sql(COUNT_TERM)}) AS records_filtered
FROM telemetry"""

GLOBAL_ROW_NUMBER_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY {_order_sql("event_time", False)}) AS row_num, {_SHOWN} FROM telemetry"""

SORT_RECORDS_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY {_order_sql("latitude", True)}) AS row_num, {_SHOWN} FROM telemetry"""

PAGE_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY {_order_sql("speed", False)}) AS row_num, {_SHOWN} FROM telemetry) p
WHERE row_num BETWEEN 1 AND 25"""

RECORD_PROJECTION_SQL = f"SELECT {_SHOWN} FROM telemetry"

SEARCH_INDEX_SQL = f"""
WITH r AS (SELECT ROW_NUMBER() OVER () AS k, * FROM telemetry),
t AS (SELECT k, source_file, unnest([{", ".join(f"lower({_text(c)})" for c in SEARCH_FIELDS)}]) AS t FROM r),
i AS (SELECT k, source_file, t, unnest(range(1, length(t) - 1)) AS i FROM t)
SELECT substring(t, i, 3) AS piece, source_file, COUNT(DISTINCT k) AS records FROM i GROUP BY 1, 2"""

SEARCH_TEXT_SQL = f"SELECT {_ALL} FROM telemetry WHERE {_matches_sql(SEARCH_TERM)}"

SEARCH_WILDCARD_SQL = f"SELECT {_ALL} FROM telemetry WHERE {_matches_sql(WILDCARD_TERM, wildcards=True)}"

TOP_SPEED_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY {_order_sql("speed", True)}) AS row_num, {_SHOWN}
  FROM telemetry WHERE speed IS NOT NULL) p
WHERE row_num <= 100"""

SEARCH_DRIVER_SUMMARY_SQL = f"""
SELECT driver_id,
       ROUND(AVG(speed), 1) AS avg_speed,
       COUNT(rapid_speedup) AS rapid_speedup_count,
       COUNT(rapid_slowdown) AS rapid_slowdown_count,
       COUNT(neutral_slide) AS neutral_slide_count,
       CAST(SUM(neutral_slide_s) AS BIGINT) AS neutral_slide_total_s,
       COUNT(overspeed) AS overspeed_count,
       CAST(SUM(overspeed_s) AS BIGINT) AS overspeed_total_s,
       COUNT(fatigue) AS fatigue_count,
       COUNT(throttle_stop) AS throttle_stop_count,
       COUNT(oil_leak) AS oil_leak_count
FROM telemetry WHERE {_matches_sql(SUMMARY_TERM)} GROUP BY driver_id"""

SEARCH_SPEED_SERIES_SQL = f"""
WITH d AS (
  SELECT driver_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, ROUND(AVG(speed), 1) AS avg_speed
  FROM telemetry WHERE {_matches_sql(SERIES_TERM)} GROUP BY 1, 2)
SELECT driver_id,
       COALESCE(LIST(strftime(day, '%Y-%m-%d') ORDER BY day) FILTER (WHERE day IS NOT NULL),
                CAST([] AS VARCHAR[])) AS dates,
       COALESCE(LIST(avg_speed ORDER BY day) FILTER (WHERE day IS NOT NULL),
                CAST([] AS DOUBLE[])) AS avg_speeds
FROM d GROUP BY driver_id"""

SEARCH_CASE_FOLD_SQL = f"SELECT {_ALL} FROM telemetry WHERE {_matches_sql(CASE_FOLD_TERM)}"

SEARCH_TYPED_FIELDS_SQL = f"""
SELECT driver_id, speed, event_time,
       COALESCE(contains(CAST(speed AS VARCHAR), '{TYPED_TERM}'), false) AS speed_matches,
       COALESCE(contains({_text("event_time")}, '{TYPED_TERM}'), false) AS time_matches
FROM telemetry
WHERE COALESCE(contains(CAST(speed AS VARCHAR), '{TYPED_TERM}'), false)
   OR COALESCE(contains({_text("event_time")}, '{TYPED_TERM}'), false)"""

_SHOWN_LOWER = ", ".join(f"'{c}'" for c in SHOWN_FIELDS)

VALIDATE_BROWSE_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN lower(order_column) NOT IN ({_SHOWN_LOWER}) THEN 'bad_column'
            WHEN lower(order_dir) NOT IN ('asc', 'desc', '') THEN 'bad_direction'
            WHEN start < 0 THEN 'bad_start'
            WHEN length < 0 THEN 'bad_length' END AS reason,
       CASE WHEN lower(order_column) IN ({_SHOWN_LOWER}) THEN lower(order_column) END AS sort_column,
       CASE WHEN lower(order_dir) IN ('asc', '') THEN false WHEN lower(order_dir) = 'desc' THEN true END AS descending
FROM browse_requests"""


def browse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One browse request: 'north', by speed descending, rows 21-30, with counts."""
    return browse.browse(
        read_records(spark, data_dir), BROWSE_TERM, BROWSE_COLUMN, BROWSE_DESC, BROWSE_START, BROWSE_LENGTH
    )


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records."""
    return browse.counts(read_records(spark, data_dir), None).select("records_total")


def count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records and records matching 'ab0', in one pass."""
    return browse.counts(read_records(spark, data_dir), COUNT_TERM)


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record numbered by event time, ascending."""
    return browse.with_row_number(read_records(spark, data_dir), "event_time", descending=False)


def sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its position by latitude, descending."""
    return browse.with_row_number(read_records(spark, data_dir), "latitude", descending=True)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 slowest records: the first page by speed, ascending."""
    return browse.page(read_records(spark, data_dir), "speed", descending=False, start=0, length=25)


def record_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records projected to the grid's columns."""
    return browse.project_shown(read_records(spark, data_dir))


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records containing 'ESTAÇÃO' in any searched field, ignoring case."""
    return browse.search(read_records(spark, data_dir), SEARCH_TERM)


def search_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records matching 'depot_7' where '_' is any one character."""
    return browse.search(read_records(spark, data_dir), WILDCARD_TERM, wildcards=True)


def top_speed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 fastest records."""
    return browse.top_speed_records(read_records(spark, data_dir), 100)


def search_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver summary over records matching 'harbour'."""
    return behavior.driver_summary(browse.search(read_records(spark, data_dir), SUMMARY_TERM))


def search_speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily speed series over records matching 'kv33'."""
    return speed.speed_series(browse.search(read_records(spark, data_dir), SERIES_TERM))


def validate_browse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each browse request with the reason it is rejected, if any."""
    return browse.validate_requests(read_table(spark, data_dir, "browse_requests"))


def _answer_requests(spark: SparkSession, data_dir: str, requests: str) -> DataFrame:
    """Answers to a table of requests; invalid ones are written with their reasons to the shared folder."""
    answers, rejected = browse_batch(read_records(spark, data_dir), read_table(spark, data_dir, requests))
    rejected.write.parquet(fresh_path(spark, "rejected-requests"))
    return answers


def browse_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every valid request of a small batch, as one page load of many grids sends."""
    return _answer_requests(spark, data_dir, "browse_requests")


def browse_request_batch_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every valid request of a batch of thousands, as collected over a day."""
    return _answer_requests(spark, data_dir, "browse_requests_large")


def page_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON response to the 'north' browse request, with draw 1."""
    return browse.page_json(browse_records(spark, data_dir), draw=1)


def search_case_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records matching 'NORTH GATE' whatever the case of either side."""
    return browse.search(read_records(spark, data_dir), CASE_FOLD_TERM)


def search_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose speed or time, read as text, contains '12', with which one matched."""
    speed_hit = F.coalesce(F.contains(searchable_text("speed"), F.lit(TYPED_TERM)), F.lit(False))
    time_hit = F.coalesce(F.contains(searchable_text("event_time"), F.lit(TYPED_TERM)), F.lit(False))
    return (
        read_records(spark, data_dir)
        .select("driver_id", "speed", "event_time", speed_hit.alias("speed_matches"), time_hit.alias("time_matches"))
        .where(F.col("speed_matches") | F.col("time_matches"))
    )


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the record history with an index of its text, and return the index."""
    path = fresh_path(spark, "search-index")
    write_search_index(read_records(spark, data_dir), path)
    return read_search_index(spark, path)
