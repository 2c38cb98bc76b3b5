"""Trips, scenarios, the overspeed forecast, and reports that follow landed files."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from drivelens.functions.time import utc_day
from drivelens.operators.forecast import overspeed_forecast
from drivelens.operators.trips import driver_trips
from drivelens.plans import behavior, refresh
from drivelens.schema import TABLE_FIELDS, TABLE_SCHEMA
from drivelens.sources.tables import read_records
from tests.compare import assert_same, rows_of_spark

CASES = [
    (behavior.danger_scenarios, behavior.DANGER_SCENARIOS_SQL),
    (behavior.driver_place_adjusted_risk, behavior.DRIVER_PLACE_ADJUSTED_RISK_SQL),
    (refresh.refresh_reports, refresh.REFRESH_REPORTS_SQL),
    (refresh.refresh_driver_summary, refresh.REFRESH_DRIVER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, odd_dir, job, sql):
    for folder in (medium_dir, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def test_trips_match_reference_sql(spark, medium_dir, odd_dir):
    sql = f"SELECT * REPLACE (ROUND(distance_km, 6) AS distance_km) FROM ({behavior.DRIVER_TRIPS_SQL})"
    for folder in (medium_dir, odd_dir):
        assert_same(behavior.driver_trips(spark, folder).withColumn("distance_km", F.round("distance_km", 6)), folder, sql)


def test_trips_parse_each_coordinate_once(spark, small_dir):
    plan = behavior.driver_trips(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2


def records(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in TABLE_FIELDS) for row in rows], TABLE_SCHEMA)


def test_trip_goes_on_across_hours_and_ends_after_a_long_gap(spark):
    start = datetime(2025, 3, 1, 9, 50)
    # Made-up reports along the equator: one degree is about 111 km.
    minutes = [0, 29, 59, 90, 120, 120]
    rows = [{"driver_id": "d", "event_time": start + timedelta(minutes=m), "latitude": "0.0001", "longitude": f"{1 + i}.0"} for i, m in enumerate(minutes)]
    rows[1]["longitude"] = "0"  # no fix
    found = sorted(rows_of_spark(driver_trips(records(spark, rows))))
    assert [(r[1] - start, r[2] - start, r[3]) for r in found] == [(timedelta(0), timedelta(minutes=59), 3), (timedelta(minutes=90), timedelta(minutes=120), 3)]
    assert [round(r[5]) for r in found] == [222, 222]


def test_forecast_tells_drivers_apart_and_never_sees_the_target_day(spark, medium_dir):
    table = read_records(spark, medium_dir)
    found = {r.driver_id: r for r in overspeed_forecast(table).collect()}
    target = table.agg(F.max(utc_day("event_time"))).first()[0]
    on_target = utc_day("event_time").eqNullSafe(F.lit(target))
    changed = table.withColumn("overspeed", F.when(on_target, F.lit("1")).otherwise(F.col("overspeed")))
    again = {r.driver_id: r.probability for r in overspeed_forecast(changed).collect()}
    assert {name: round(p, 9) for name, p in again.items()} == {name: round(r.probability, 9) for name, r in found.items()}
    expected = table.where(~on_target & F.col("event_time").isNotNull() & F.col("driver_id").isNotNull()).select("driver_id").distinct().count()
    assert len(found) == expected and len({r.probability for r in found.values()}) > 10
    # Of two drivers with different outcomes, the one who overspeeds has the higher chance more often than not.
    seen, unseen = ([r.probability for r in found.values() if r.overspeed_seen is outcome] for outcome in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in seen for b in unseen) > 0.55 * len(seen) * len(unseen)


def test_forecast_without_earlier_days(spark):
    assert overspeed_forecast(records(spark, [{"driver_id": "d", "event_time": datetime(2025, 3, 1), "overspeed": "1"}])).count() == 0
    assert overspeed_forecast(records(spark, [])).count() == 0
