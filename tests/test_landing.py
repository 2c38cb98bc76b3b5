"""Landed lines and files that the sample tables do not hold, against hand-written values."""

from __future__ import annotations

import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from drivelens.functions.time import day_end, file_date, utc_day, utc_text
from drivelens.schema import RECORD_FIELDS
from drivelens.session import fresh_path
from drivelens.sources import landing
from drivelens.sources.tables import register_records
from drivelens.streaming import jobs
from drivelens.streaming.sources import stream_lines, stream_records

# Made-up vehicle reports: quoted fields, short and long rows, and values that do not parse.
LINES = [
    'd1,AB001,22.31,114.18,125,90,"Gate ""A"", North",2017-01-01 08:00:10,,,,,,1,,,,,',
    "d2,CD002,9.50,99.10,40,180,Depot_1,2017-01-01 09:00:00",
    "d2,CD002,9.51,99.11,fast,181,DepotX1,2017-01-02 09:00:00,,,,,,,,,,,",
    "d2,CD002,9.52,99.12,45,182,100% Fuel,not-a-time,,,,,,,,,,,,extra",
    'd3,EF003,30.00,120.00,,0,,2017-01-02 10:00:00,"",,,,,,,,,,',
]


def table(spark, lines, name="f/2017-01-01.csv"):
    rows = [(name, i, line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_lines_parse_to_the_written_values(spark):
    rows = landing.parse_lines(table(spark, LINES)).orderBy("line_no").collect()
    assert [r.site_name for r in rows] == ['Gate "A", North', "Depot_1", "DepotX1", "100% Fuel", None]
    assert [r.speed for r in rows] == [125, 40, None, 45, None]
    assert [r.event_time is None for r in rows] == [False, False, False, True, False]
    assert rows[0].overspeed == "1" and rows[1].oil_leak is None and rows[4].rapid_speedup is None
    found = {(r.line_no, r.problem) for r in landing.line_problems(table(spark, [*LINES, ""])).collect()}
    assert found == {(2, "field_count"), (3, "bad_speed"), (4, "field_count"), (4, "bad_time"), (6, "empty")}


def test_line_of_a_million_fields(spark):
    # A made-up damaged line.
    lines = table(spark, [LINES[0] + "," * 1_000_000, LINES[1]])
    assert [(r.line_no, r.driver_id, r.speed) for r in landing.parse_lines(lines).orderBy("line_no").collect()] == [(1, "d1", 125), (2, "d2", 40)]
    assert {(r.line_no, r.problem) for r in landing.line_problems(lines).collect()} == {(1, "field_count"), (2, "field_count")}


def test_first_days_before_1970_stay_in_the_daily_stream(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/a.csv", "w") as file:
        file.write("d1,P,,,50,,,1969-12-30 08:00:00,,,,,,,,,,,\nd1,P,,,70,,,2025-03-01 08:00:00,,,,,,,,,,,\n")
    out = f"{scratch_dir}/out"
    jobs.write_changelog(jobs.live_daily_avg_speed(stream_records(spark, f"{scratch_dir}/in")), out, f"{scratch_dir}/chk", jobs.DAILY_KEYS)
    found = jobs.current_view(spark, out, jobs.DAILY_KEYS, jobs.DAILY_VALUES).collect()
    assert sorted((str(r.day), r.avg_speed) for r in found) == [("1969-12-30", 50.0), ("2025-03-01", 70.0)]


def landed(spark, day, lines):
    return table(spark, lines).withColumn("arrived_at", F.lit(f"2017-01-{day:02d} 00:00:00").cast("timestamp"))


def land(folder, name, text, age_days=0):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    seen = datetime.now(UTC).timestamp() - 86_400 * age_days
    os.utime(path, (seen, seen))


def test_a_carriage_return_inside_a_line_is_data(spark, scratch_dir):
    land(scratch_dir, "a/1.csv", "one\rtwo\r\nthree\n\nfour\n")
    rows = landing.read_landing_folder(spark, scratch_dir).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in rows] == [("a/1.csv", 1, "one\rtwo"), ("a/1.csv", 2, "three"), ("a/1.csv", 4, "four")]


def test_a_stream_takes_files_of_any_age(spark, scratch_dir):
    out, checkpoint = fresh_path(spark, "ages"), fresh_path(spark, "ages-checkpoint")
    land(scratch_dir, "new.csv", LINES[0] + "\n")
    jobs.append_records(stream_records(spark, scratch_dir), out, checkpoint)
    land(scratch_dir, "old.csv", LINES[1] + "\n", age_days=400)
    jobs.append_records(stream_records(spark, scratch_dir), out, checkpoint)
    assert sorted(r.source_file for r in spark.read.parquet(out).collect()) == ["new.csv", "old.csv"]


def test_latest_speed_keeps_the_ends_of_the_range(spark, scratch_dir):
    speeds = {"a": 2**31 - 1, "b": -(2**31), "c": 0}
    land(scratch_dir, "s.csv", "".join(f"{d},,,,{s},,,1969-12-31 23:59:59.999999\n" for d, s in speeds.items()))
    out = fresh_path(spark, "latest")
    jobs.write_changelog(jobs.live_latest_speed(stream_records(spark, scratch_dir)), out, fresh_path(spark, "latest-checkpoint"), jobs.LATEST_KEYS)
    found = jobs.current_view(spark, out, jobs.LATEST_KEYS, jobs.LATEST_VALUES)
    assert {r.driver_id: r.speed for r in found.collect()} == speeds
    assert {r.t for r in found.select(utc_text("event_time").alias("t")).collect()} == {"1969-12-31 23:59:59.999999"}


def test_the_current_view_starts_from_the_last_snapshot(spark, scratch_dir):
    out, checkpoint = fresh_path(spark, "log"), fresh_path(spark, "log-checkpoint")
    for i, speed in enumerate([10, 20, 30, 40, 50]):
        land(scratch_dir, f"{i}.csv", f"a,,,,{speed},,,2017-01-01 00:00:0{i}\nd{i},,,,{speed},,,2017-01-01 00:00:00\n")
        updates = jobs.live_latest_speed(stream_records(spark, scratch_dir))
        jobs.write_changelog(updates, out, checkpoint, jobs.LATEST_KEYS, snapshot_every=2)

    def speeds():
        return {r.driver_id: r.speed for r in jobs.current_view(spark, out, jobs.LATEST_KEYS, jobs.LATEST_VALUES).collect()}

    expected = {"a": 50, "d0": 10, "d1": 20, "d2": 30, "d3": 40, "d4": 50}
    assert speeds() == expected
    # A row made up for the test, in a batch that the last snapshot covers.
    stray = spark.createDataFrame([("stray", None, 1)], "driver_id string, event_time timestamp, speed int")
    stray.write.mode("append").parquet(f"{out}/kind=change/batch_id=1")
    assert speeds() == expected


def test_a_file_of_blank_lines_is_reported(spark, scratch_dir):
    land(scratch_dir, "blank.csv", "\n\n")
    land(scratch_dir, "x.csv", LINES[3] + "\n")
    out = fresh_path(spark, "late")
    jobs.late_rows_report(spark, stream_lines(spark, scratch_dir), out, fresh_path(spark, "late-checkpoint"))
    assert {tuple(r) for r in jobs.read_late_rows_report(spark, out).collect()} == {("blank.csv", 0, 0), ("x.csv", 0, 1)}


@pytest.mark.parametrize("text,day", [("2300-01-01 23:59:59.999999", "2300-01-01"), ("1969-12-31 23:59:59.999999", "1969-12-31"), ("2017-01-02 00:00:00", "2017-01-02")])
def test_days_are_exact(spark, text, day):
    row = spark.range(1).select(F.lit(text).cast("timestamp").alias("t")).select(utc_day("t").alias("day"), utc_text("t").alias("text"), utc_day(day_end("t")).alias("next")).first()
    assert str(row.day) == day and row.text == text and (row.next - row.day).days == 1


def test_a_file_name_may_have_no_date(spark):
    names = spark.createDataFrame([("a/2017-01-02.csv",), ("notes.csv",), ("2017-13-99.csv",)], "name string")
    assert [str(r.d) for r in names.select(file_date("name").alias("d")).collect()] == ["2017-01-02", "None", "None"]


def test_a_cached_view_is_kept_and_released(spark):
    rows = landing.records_from_lines(table(spark, LINES)).select(*RECORD_FIELDS)
    view = register_records(rows, "cached_records", cache=True)
    assert view.count() == 5 and spark.catalog.isCached("cached_records")
    spark.catalog.uncacheTable("cached_records")
    assert not spark.catalog.isCached("cached_records") and spark.table("cached_records").count() == 5


STATEFUL = [
    (jobs.live_latest_speed, jobs.LATEST_KEYS),
    (jobs.live_driver_summary, jobs.SUMMARY_KEYS),
    (jobs.live_daily_avg_speed, jobs.DAILY_KEYS),
]


@pytest.mark.parametrize("live,keys", STATEFUL, ids=[c[0].__name__ for c in STATEFUL])
def test_state_is_kept_in_few_partitions(spark, scratch_dir, live, keys):
    land(scratch_dir, "x.csv", LINES[1] + "\n")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = jobs.write_changelog(live(stream_records(spark, scratch_dir)), fresh_path(spark, "few"), fresh_path(spark, "few-checkpoint"), keys)
        assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == jobs.STATE_PARTITIONS
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
