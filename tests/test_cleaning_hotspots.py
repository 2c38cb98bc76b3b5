import pytest

from drivelens.operators.cleaning import clean_records
from drivelens.operators.hotspots import danger_hotspots, placed_records
from drivelens.plans import audit, behavior
from drivelens.schema import BEHAVIOR_FLAGS
from drivelens.sources.tables import read_records
from tests.compare import assert_same, rows_of_spark

CASES = [(audit.clean_records, audit.CLEAN_RECORDS_SQL), (behavior.danger_hotspots, behavior.DANGER_HOTSPOTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, odd_dir, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_cleaning_twice_changes_only_copies(spark, odd_dir):
    once = clean_records(spark.read.parquet(f"{odd_dir}/telemetry.parquet"))
    twice = clean_records(once.drop("copies"))
    assert sorted(rows_of_spark(twice.drop("copies")), key=repr) == sorted(rows_of_spark(once.drop("copies")), key=repr)
    assert {r.copies for r in twice.collect()} == {1}


def test_cells_round_down_exactly(spark):
    places = [("0.00" + "9" * 27, "5", "1"), ("-0.01" + "0" * 28 + "1", "5", "1"), ("0.29", "-0.01", "1"), ("0.290000", "-0.0100001", "1"), ("50", "8", None), ("0.0", "8", "1"), ("1e1", "8", "1"), ("91", "8", "1")]
    rows = [("d", lat, lon, *[flag] * len(BEHAVIOR_FLAGS)) for lat, lon, flag in places]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("driver_id", "latitude", "longitude", *BEHAVIOR_FLAGS)))
    assert sorted(rows_of_spark(danger_hotspots(df))) == [(-2, 500, 1, 1, 1, 1.25), (0, 500, 1, 1, 1, 1.25), (29, -2, 1, 1, 1, 1.25), (29, -1, 1, 1, 1, 1.25)]


def test_each_coordinate_is_parsed_once(spark, small_dir):
    plan = placed_records(read_records(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2
