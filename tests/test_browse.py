import json

import pytest

from drivelens.operators import browse as ops
from drivelens.operators import browse_batch as batch
from drivelens.operators.browse_batch import browse_batch
from drivelens.plans import browse as jobs
from drivelens.sources.tables import read_records
from tests.compare import assert_same, rows_of_spark

CASES = [
    (jobs.browse_records, jobs.BROWSE_RECORDS_SQL),
    (jobs.count_total, jobs.COUNT_TOTAL_SQL),
    (jobs.count_filtered, jobs.COUNT_FILTERED_SQL),
    (jobs.global_row_number, jobs.GLOBAL_ROW_NUMBER_SQL),
    (jobs.sort_records, jobs.SORT_RECORDS_SQL),
    (jobs.page_records, jobs.PAGE_RECORDS_SQL),
    (jobs.record_projection, jobs.RECORD_PROJECTION_SQL),
    (jobs.search_text, jobs.SEARCH_TEXT_SQL),
    (jobs.search_wildcard, jobs.SEARCH_WILDCARD_SQL),
    (jobs.top_speed_records, jobs.TOP_SPEED_RECORDS_SQL),
    (jobs.search_driver_summary, jobs.SEARCH_DRIVER_SUMMARY_SQL),
    (jobs.search_speed_series, jobs.SEARCH_SPEED_SERIES_SQL),
    (jobs.validate_browse_requests, jobs.VALIDATE_BROWSE_REQUESTS_SQL),
    (jobs.search_case_fold, jobs.SEARCH_CASE_FOLD_SQL),
    (jobs.search_typed_fields, jobs.SEARCH_TYPED_FIELDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)


def test_odd_rows(spark, odd_dir):
    odd = odd_dir
    for job, sql in CASES:
        assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize(
    "start,length",
    [(0, 7), (3, 0), (40, 15), (4980, 30), (5000, 5), (10**9, 10), (2500, 2600)],
)
def test_page_strategies_agree_with_full_numbering(spark, small_dir, start, length):
    df = read_records(spark, small_dir)
    full = {r.row_num: r for r in ops.with_row_number(df, "speed", True).collect()}
    for top_k in (ops.TOP_K_ROWS, 10, 0):
        got = rows_of_spark(ops.page(df, "speed", True, start, length, top_k_rows=top_k))
        want = [tuple(full[i]) for i in range(start + 1, min(start + length, len(full)) + 1)]
        assert sorted(got, key=lambda r: r[0]) == [rows_of_spark_row(r) for r in want]


def rows_of_spark_row(r):
    from tests.compare import norm

    return tuple(norm(x) for x in r)


def test_negative_bounds_are_errors(spark, small_dir):
    df = read_records(spark, small_dir)
    with pytest.raises(ValueError):
        ops.page(df, "speed", False, -1, 10)
    with pytest.raises(ValueError):
        ops.browse(df, "x", "speed", False, 0, -1)


def test_unknown_sort_column_is_rejected(spark, small_dir):
    with pytest.raises(ValueError):
        ops.sort_order("direction")
    with pytest.raises(ValueError):
        ops.sort_order("speed; DROP TABLE x")


def test_batch_answers_equal_single_requests(spark, small_dir):
    df = read_records(spark, small_dir)
    requests = spark.read.parquet(f"{small_dir}/browse_requests.parquet")
    answers, rejected = browse_batch(df, requests)
    valid = [r for r in ops.validate_requests(requests).collect() if r.reason is None]
    reqs = {r.request_id: r for r in requests.collect()}
    assert rejected.count() + len(valid) == requests.count()
    got = answers.collect()
    for v in valid:
        q = reqs[v.request_id]
        single = rows_of_spark(ops.browse(df, q.search_value, v.sort_column, v.descending, q.start, q.length))
        mine = [rows_of_spark_row(r)[2:] for r in got if r.request_id == v.request_id]
        assert sorted(mine, key=repr) == sorted(single, key=repr)
        assert all(r.draw == q.draw for r in got if r.request_id == v.request_id)


def test_batch_answers_do_not_depend_on_blocks_or_ranges(spark, small_dir, odd_dir):
    df = read_records(spark, odd_dir)
    requests = spark.read.parquet(f"{small_dir}/browse_requests.parquet")
    whole, _ = browse_batch(df, requests)
    split, _ = browse_batch(df, requests, requests_per_block=20, partitions=3)
    assert sorted(rows_of_spark(split), key=repr) == sorted(rows_of_spark(whole), key=repr)


def test_batch_over_an_empty_table_gives_empty_pages(spark, small_dir):
    requests = spark.read.parquet(f"{small_dir}/browse_requests.parquet")
    answers, rejected = browse_batch(read_records(spark, small_dir).limit(0), requests)
    rows = answers.collect()
    assert len(rows) + rejected.count() == requests.count()
    assert {(r.records_total, r.records_filtered, r.row_num) for r in rows} == {(0, 0, 0)}


def test_batch_sorts_only_records_near_a_page(spark, medium_dir, monkeypatch):
    kept, pick = [], batch._candidates
    monkeypatch.setattr(batch, "_candidates", lambda *args: kept.append(pick(*args)) or kept[-1])
    df = read_records(spark, medium_dir)
    requests = spark.createDataFrame(
        [(1, 1, 0, 10, None, "speed", "asc"), (2, 1, 5, 10, None, "speed", "desc"), (3, 1, df.count() - 3, 10, None, "plate", "asc")],
        "request_id long, draw int, start int, length int, search_value string, order_column string, order_dir string",
    )
    answers, _ = browse_batch(df, requests)
    assert {r.request_id: r["count"] for r in answers.groupBy("request_id").count().collect()} == {1: 10, 2: 10, 3: 3}
    assert kept[0].count() * 10 < df.count()


def test_batch_takes_few_pages_to_the_records(spark, medium_dir, monkeypatch):
    answered, answer = [], batch._answer_block
    monkeypatch.setattr(batch, "_answer_block", lambda *args: answered.append(answer(*args)) or answered[-1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # less than the records, more than the pages
    try:
        browse_batch(read_records(spark, medium_dir), spark.read.parquet(f"{medium_dir}/browse_requests.parquet"))
        plan = answered[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan


def test_page_json_matches_browse(spark, small_dir):
    doc = json.loads(jobs.page_json(spark, small_dir).collect()[0].json)
    rows = sorted(jobs.browse_records(spark, small_dir).collect(), key=lambda r: r.row_num)
    assert doc["draw"] == 1
    assert doc["recordsTotal"] == rows[0].records_total
    assert doc["recordsFiltered"] == rows[0].records_filtered
    page = [r for r in rows if r.row_num > 0]
    assert len(doc["data"]) == len(page)
    for item, r in zip(doc["data"], page):
        assert set(item) == set(r.asDict()) - {"records_total", "records_filtered", "row_num"}
        assert item["speed"] == r.speed and item["oil_leak"] == r.oil_leak
        assert item["event_time"] == (r.event_time.strftime("%Y-%m-%d %H:%M:%S") if r.event_time else None)


def test_empty_page_row(spark, small_dir):
    df = read_records(spark, small_dir)
    rows = ops.browse(df, "zz-no-match", "speed", False, 0, 10).collect()
    assert len(rows) == 1 and rows[0].row_num == 0 and rows[0].records_filtered == 0
    assert rows[0].records_total == df.count() and rows[0].driver_id is None
