"""Danger zones, double use, convoys, speed levels and the search index."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drivelens.functions.search import search_predicate
from drivelens.operators import search_index
from drivelens.operators.encounters import _near_positions, double_use, in_blocks, vehicles_together
from drivelens.operators.hotspots import danger_zones
from drivelens.operators.search_index import indexed_search, write_search_index
from drivelens.operators.speed_levels import cheapest_stretches, speed_level_changes
from drivelens.plans import behavior, browse, encounters
from drivelens.schema import TABLE_FIELDS, TABLE_SCHEMA
from drivelens.sources.tables import read_records
from tests.compare import assert_same, rows_of_spark

CASES = [
    (behavior.danger_zones, behavior.DANGER_ZONES_SQL),
    (encounters.double_use, encounters.DOUBLE_USE_SQL),
    (encounters.vehicles_together, encounters.VEHICLES_TOGETHER_SQL),
    (browse.search_index, browse.SEARCH_INDEX_SQL),
]
START = datetime(2025, 3, 1, 9, 50)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, odd_dir, job, sql):
    for folder in (medium_dir, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def records(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in TABLE_FIELDS) for row in rows], TABLE_SCHEMA)


def test_zones_join_along_edges_only(spark):
    # Made-up cells: an L of three, one that touches it by a corner, and one across the 180th meridian.
    cells = [("1.005", "1.005"), ("1.005", "1.015"), ("1.015", "1.015"), ("1.025", "1.025"), ("-0.005", "179.995"), ("-0.005", "-179.995")]
    rows = [{"driver_id": f"d{i % 2}", "latitude": lat, "longitude": lon, "fatigue": "1"} for i, (lat, lon) in enumerate(cells)]
    found = danger_zones(records(spark, [*rows, {"latitude": "50", "longitude": "50"}]))
    assert sorted(r[:6] for r in rows_of_spark(found)) == [(-1, -18000, 1, 1, 1, 1), (-1, 17999, 1, 1, 1, 1), (100, 100, 3, 3, 3, 2), (102, 102, 1, 1, 1, 1)]
    assert danger_zones(records(spark, [])).count() == 0


def test_clashes_across_hours_appear_once(spark):
    def reports(driver, plate, minutes):
        return [{"driver_id": driver, "plate": plate, "event_time": START + timedelta(minutes=m)} for m in minutes]

    # Made-up reports: one driver in two vehicles for over two hours, and a third vehicle from the very last instant on.
    rows = reports("d", "A", range(0, 151, 30)) + reports(" D ", "b", range(20, 171, 30)) + reports("d", "c", [170, 180]) + reports("d", "A", [190])
    found = sorted(rows_of_spark(double_use(records(spark, rows + rows))))
    at = [START + timedelta(minutes=m) for m in (20, 150, 170)]
    assert found == [("driver", "D", "A", "B", at[0], at[1]), ("driver", "D", "B", "C", at[2], at[2])]


def test_vehicles_meet_across_the_date_line_and_near_a_pole(spark):
    def at(plate, seconds, lat, lon, speed=30):
        return {"plate": plate, "event_time": START + timedelta(seconds=seconds), "latitude": lat, "longitude": lon, "speed": speed}

    # Made-up positions; 0.004 degrees are about 445 metres.
    rows = [
        at("b", 0, "0.001", "179.998"), at("a", 60, "0.001", "-179.998"), at("a", 119, "0.001", "-179.998"), at("b", 119, "0.001", "179.998"),
        at("p", 0, "89.999", "10"), at("q", 1, "89.999", "-170"),
        at("x", 0, "10", "10"), at("y", 61, "10", "10"), at("z", 0, "10", "10", speed=0), at("w", 0, "10.0046", "10"),
    ]
    found = sorted(rows_of_spark(vehicles_together(records(spark, rows + rows))))
    assert found == [("a", "b", 2, START, START + timedelta(seconds=119)), ("p", "q", 1, START, START)]


def test_positions_are_compared_in_few_blocks(spark):
    # Made-up positions on a line that crosses blocks of space and time.
    line = spark.range(20_000).selectExpr("CAST(id AS STRING) AS plate", "id * 1000000 AS t", "30 + id / 50000D AS lat", "104 + id / 50000D AS lon")
    blocks = in_blocks(line).groupBy("plate").agg(F.collect_set("block").alias("blocks"), F.count(F.lit(1)).alias("n")).collect()
    assert sum(row.n for row in blocks) < 1.3 * len(blocks)
    of = {int(row.plate): set(row.blocks) for row in blocks}
    assert all(of[i] & of[i + 60] for i in range(len(of) - 60))


def test_near_positions_do_not_depend_on_batches():
    rng = np.random.default_rng(1)
    t = np.sort(rng.integers(0, 400, 500)) * 1_000_000
    lat, lon = 0.05 * rng.random((2, 500)) - 0.025
    positions = pa.RecordBatch.from_pydict({
        "block": (t >= 300_000_000).astype(np.int64), "plate": [f"p{i % 50}" for i in range(500)], "t": t, "lat": lat, "lon": lon,
    })

    def found(rows: int) -> set:
        near = _near_positions(positions.slice(i, rows) for i in range(0, 500, rows))
        return {tuple(row.values()) for batch in near for row in batch.to_pylist()}

    assert len(found(500)) > 100
    assert found(7) == found(500)


def all_divisions(n: int):
    for cuts in range(n):
        for inner in combinations(range(1, n), cuts):
            yield [*inner, n]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 100, 200, 141, 300, 10**10]), min_size=1, max_size=8))
def test_division_is_the_cheapest_of_all(tenths):
    def rank(ends):
        parts = [tenths[a:b] for a, b in zip([0, *ends], ends)]
        cost = sum(sum(v * v for v in part) - Fraction(sum(part) ** 2, len(part)) + 100 * 100 for part in parts)
        return cost, len(ends), [-len(part) for part in parts]

    assert cheapest_stretches(tenths) == min(all_divisions(len(tenths)), key=rank)


def test_speed_levels_ignore_single_days(spark):
    speeds = [50, 52, 48, 58, 50, 80, 82, None, 78, 80]
    rows = [{"driver_id": driver, "speed": s, "event_time": START + timedelta(days=i)} for driver in ("d", None) for i, s in enumerate(speeds)]
    found = rows_of_spark(speed_level_changes(records(spark, [*rows, {"driver_id": "none", "speed": 1}])))
    days = [(START + timedelta(days=i)).date() for i in (0, 4, 5, 9)]
    for driver in ("d", None):
        assert sorted(r[1:] for r in found if r[0] == driver) == [(days[0], days[1], 5, 51.6, None), (days[2], days[3], 4, 80.0, 28.4)]
    assert len(found) == 4


def test_search_reads_only_files_that_can_match(spark, medium_dir, scratch_dir):
    table = read_records(spark, medium_dir)
    rare = {"site_name": "Zq\U0001F69A Depot", "source_file": "feed00/2025-03-01.csv", "event_time": START}
    table = table.unionByName(records(spark, [rare]))
    write_search_index(table, f"{scratch_dir}/index")
    for term in ("NORTH", "zQ\U0001F69A", "12", "", "nowhere at all", "03-02"):
        found = indexed_search(spark, f"{scratch_dir}/index", term)
        assert sorted(map(repr, rows_of_spark(found))) == sorted(map(repr, rows_of_spark(table.where(search_predicate(term)).select(*TABLE_FIELDS)))), term
    read = indexed_search(spark, f"{scratch_dir}/index", "zQ\U0001F69A")
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(source_file" in plan or "PartitionFilters: [isnotnull(source_file" in plan, plan
    assert read.select(F.input_file_name()).distinct().count() == 1


def test_pieces_are_counted_before_spark_meets_them(spark, medium_dir):
    pieces = search_index.search_pieces(read_records(spark, medium_dir))
    assert "Generate" not in pieces._jdf.queryExecution().executedPlan().toString()


def test_a_record_counts_once_for_each_piece(spark):
    rows = [("ababab", "ab", "f1"), ("xaba", "ABA", "f1"), ("ab\u00c9\U0001f69a", None, "f2")]
    fields = ", ".join(f"CAST(NULL AS {t}) AS {c}" for c, t in [("latitude", "string"), ("longitude", "string"), ("speed", "int"), ("site_name", "string"), ("event_time", "timestamp")])
    df = spark.createDataFrame(rows, "driver_id string, plate string, source_file string").selectExpr("*", *fields.split(", "))
    found = {tuple(r) for r in search_index.search_pieces(df).collect()}
    assert found == {("aba", "f1", 2), ("bab", "f1", 1), ("xab", "f1", 1), ("ab\u00e9", "f2", 1), ("b\u00e9\U0001f69a", "f2", 1)}
