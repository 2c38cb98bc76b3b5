"""Plan checks: the physical plans keep the shape the library is designed for."""

import contextlib
import io

import pytest

from drivelens.plans import audit, behavior, browse, speed


def plan_of(df, run: bool = False) -> str:
    if run:
        df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_summary_aggregates_before_the_shuffle(spark, small_dir):
    plan = plan_of(behavior.driver_summary(spark, small_dir))
    assert "partial_avg" in plan and "partial_count" in plan


def test_summary_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(behavior.driver_summary(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "direction" not in scan and "site_name" not in scan and "source_file" not in scan


def test_shallow_page_is_a_distributed_top_k_with_one_count(spark, small_dir):
    plan = plan_of(browse.browse_records(spark, small_dir), run=True)
    assert "TakeOrderedAndProject" in plan
    assert "ReusedSubquery" in plan


def test_global_numbering_uses_range_partitions(spark, small_dir):
    plan = plan_of(browse.global_row_number(spark, small_dir))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0] or "Window" not in plan.split("BroadcastExchange")[0]
    numbered = browse.global_row_number(spark, small_dir)
    assert numbered.rdd.getNumPartitions() > 1


def test_filter_on_raw_columns_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_of(speed.hourly_avg_speed(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_time)]" in plan


def test_filters_on_parsed_fields_split_each_line_once(spark, small_dir):
    from pyspark.sql import functions as F

    from drivelens.sources.landing import malformed_lines, records_from_lines

    lines = spark.read.parquet(f"{small_dir}/landing_lines.parquet").select("file_name", "line_no", "line")
    filtered = records_from_lines(lines).where(F.col("event_time").isNotNull() & F.col("speed").isNotNull())
    assert plan_of(filtered).count("from_csv") == 1
    assert plan_of(malformed_lines(lines)).count("from_csv") == 1


def test_exact_dedup_never_sorts_the_records(spark, small_dir):
    assert "SortAggregate" not in plan_of(audit.dedup_exact_records(spark, small_dir))
