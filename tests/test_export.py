import glob
import json
import os

from drivelens.operators import behavior, speed
from drivelens.plans import behavior as behavior_jobs
from drivelens.plans import export
from drivelens.schema import SUMMARY_LABELS
from drivelens.sources.tables import read_records
from tests.compare import assert_same, rows_of_spark


def same_rows(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_summary_export_reads_back_unchanged(spark, medium_dir):
    assert_same(export.summary_export(spark, medium_dir), medium_dir, behavior_jobs.DRIVER_SUMMARY_SQL)


def test_report_has_label_header_and_empty_nulls(spark, small_dir, scratch_dir, odd_dir):
    odd = odd_dir
    summary = behavior.driver_summary(read_records(spark, odd))
    path = os.path.join(scratch_dir, "report")
    export.write_report_csv(summary, path)
    back = export.read_report_csv(spark, path)
    same_rows(back, behavior.with_labels(summary))
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    header = open(parts[0], encoding="utf-8").readline().rstrip("\n")
    assert header == ",".join(label for label, _ in SUMMARY_LABELS)
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert ",," in text or text.rstrip().endswith(",")


def test_report_keeps_awkward_driver_ids(spark, scratch_dir):
    # Made-up driver ids with commas, quotes, spaces and line breaks for the round trip.
    rows = [('a,b', 1), ('two\nlines', 5), ('a\rb', 6), ('a\r\nb', 7), ('say "hi"', 2), ('pad ', None), ('', 3), (None, 4)]
    df = spark.createDataFrame(rows, "driver_id string, speed int").selectExpr(
        "driver_id", "speed", *[f"CAST(NULL AS STRING) AS {c}" for c in
                                ["rapid_speedup", "rapid_slowdown", "neutral_slide", "overspeed", "fatigue",
                                 "throttle_stop", "oil_leak"]],
        "CAST(NULL AS INT) AS neutral_slide_s", "CAST(NULL AS INT) AS overspeed_s")
    summary = behavior.driver_summary(df)
    path = os.path.join(scratch_dir, "report")
    export.write_report_csv(summary, path)
    same_rows(export.read_report_csv(spark, path), behavior.with_labels(summary))


def test_records_by_day_round_trip(spark, odd_dir):
    odd = odd_dir
    back = export.records_by_day_export(spark, odd)
    original = read_records(spark, odd)
    same_rows(back.drop("day"), original)
    assert back.where("day IS NULL").count() == original.where("event_time IS NULL").count()


def test_speed_monitor_report_round_trip(spark, small_dir, scratch_dir):
    series = speed.speed_series(read_records(spark, small_dir))
    path = os.path.join(scratch_dir, "series")
    export.write_series_json(series, path)
    same_rows(export.read_series_json(spark, path), series)
    line = open(sorted(glob.glob(os.path.join(path, "part-*")))[0], encoding="utf-8").readline()
    assert set(json.loads(line)) == {"driver_id", "dates", "avg_speeds"}


def test_exports_match_reference_sql(spark, medium_dir):
    from drivelens.plans import speed as speed_jobs

    assert_same(export.records_by_day_export(spark, medium_dir), medium_dir, export.RECORDS_BY_DAY_EXPORT_SQL)
    assert_same(export.speed_monitor_report(spark, medium_dir), medium_dir, speed_jobs.SPEED_SERIES_SQL)
    assert_same(export.driver_summary_report(spark, medium_dir), medium_dir, behavior_jobs.SUMMARY_LABELS_SQL)
