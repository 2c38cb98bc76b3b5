import collections
import json
import math

import pytest

from drivelens.plans import speed as jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.daily_avg_speed, jobs.DAILY_AVG_SPEED_SQL),
    (jobs.daily_speed_ordered, jobs.DAILY_SPEED_ORDERED_SQL),
    (jobs.speed_series, jobs.SPEED_SERIES_SQL),
    (jobs.hourly_avg_speed, jobs.HOURLY_AVG_SPEED_SQL),
    (jobs.driver_speed_change, jobs.DRIVER_SPEED_CHANGE_SQL),
    (jobs.fleet_daily_totals, jobs.FLEET_DAILY_TOTALS_SQL),
    (jobs.driver_activity_span, jobs.DRIVER_ACTIVITY_SPAN_SQL),
    (jobs.speed_distribution, jobs.SPEED_DISTRIBUTION_SQL),
    (jobs.speed_outlier_records, jobs.SPEED_OUTLIER_RECORDS_SQL),
    (jobs.speed_rounding, jobs.SPEED_ROUNDING_SQL),
    (jobs.event_day, jobs.EVENT_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)


def test_odd_rows(spark, odd_dir):
    odd = odd_dir
    for job, sql in CASES:
        assert_same(job(spark, odd), odd, sql)


def test_series_json_round_trip(spark, small_dir):
    series = {r.driver_id: (list(r.dates), list(r.avg_speeds)) for r in jobs.speed_series(spark, small_dir).collect()}
    docs = {r.driver_id: json.loads(r.json) for r in jobs.series_json(spark, small_dir).collect()}
    assert series.keys() == docs.keys()
    for k, (dates, speeds) in series.items():
        assert docs[k]["dates"] == dates
        assert docs[k]["avg_speeds"] == speeds
        assert len(dates) == len(speeds)


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    got = {r.driver_id: r for r in jobs.approx_driver_speed_quantiles(spark, medium_dir).collect()}
    speeds = collections.defaultdict(list)
    for d, s in duck(medium_dir).execute("SELECT driver_id, speed FROM telemetry WHERE speed IS NOT NULL").fetchall():
        speeds[d].append(s)
    assert got.keys() == speeds.keys()
    for d, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[d].n == n
        for q, v in ((0.5, got[d].p50), (0.95, got[d].p95)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_within_error(spark, medium_dir):
    got = {r.day: r for r in jobs.approx_daily_distinct_drivers(spark, medium_dir).collect()}
    exact = duck(medium_dir).execute(
        "SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE), COUNT(*), COUNT(DISTINCT driver_id), COUNT(DISTINCT plate)"
        " FROM telemetry WHERE event_time IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, records, drivers, plates in exact:
        r = got[day]
        assert r.records == records
        assert abs(r.drivers - drivers) <= 0.05 * drivers
        assert abs(r.plates - plates) <= 0.05 * plates


def test_utc_text_matches_cast_in_utc(spark):
    from pyspark.sql import functions as F

    from drivelens.functions.time import utc_text

    # Made-up instants, including fractions, midnight and a NULL.
    df = spark.createDataFrame(
        [("2025-03-10 22:44:14",), ("2025-03-10 22:44:14.5",), ("2025-03-11 00:00:00.000120",),
         ("1999-12-31 23:59:59.999999",), (None,)],
        "t string",
    ).select(F.concat(F.col("t"), F.lit("Z")).cast("timestamp").alias("ts"))
    df = df.select("ts", F.col("ts").cast("string").alias("t"))
    for r in df.select(utc_text("ts").alias("u"), "t").collect():
        assert r.u == r.t
    expected = {r.t for r in df.collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {r.u for r in df.select(utc_text("ts").alias("u")).collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_outlier_search_never_sorts_records(spark, medium_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for a fleet with too many drivers to broadcast
    try:
        plan = jobs.speed_outlier_records(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
