"""Vehicles and drivers that meet in time: two vehicles in convoy, and one driver or vehicle used twice at once.

Both compare rows inside slots of time (and space) rather than for a whole driver or place: a row goes to every
slot in which it can have a partner, so tasks stay small however much one driver or depot reports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelens.functions.time import utc_hour
from drivelens.operators.cleaning import clean_name
from drivelens.operators.hotspots import coordinates
from drivelens.operators.trips import EARTH_RADIUS_KM, begins_anew, distance_km


def _begun(begins: Column, window) -> Column:
    """The latest time at which something began, up to each row of a window."""
    return F.max(begins).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def vehicle_uses(df: DataFrame) -> DataFrame:
    """Each driver's uses of each vehicle, as ``driver_id``, ``plate``, ``first_time`` and ``last_time``.

    A use ends when driver and vehicle report nothing together for more than half an hour. Ids are compared
    without outer spaces and case; records without a driver, plate or time are left out. Reports are joined
    inside each hour first, so no window holds more than one hour of a pair's reports.
    """
    reports = df.select(clean_name("driver_id").alias("driver_id"), clean_name("plate").alias("plate"), F.col("event_time").alias("t"))
    reports = reports.where("driver_id IS NOT NULL AND plate IS NOT NULL AND t IS NOT NULL").withColumn("hour", utc_hour("t"))
    in_hour = Window.partitionBy("driver_id", "plate", "hour").orderBy("t")
    marked = reports.withColumn("begins", F.when(begins_anew(F.lag("t").over(in_hour), F.col("t")), F.col("t")))
    stretches = marked.withColumn("begun", _begun(F.col("begins"), in_hour)).groupBy("driver_id", "plate", "begun").agg(F.max("t").alias("last_time"))
    in_order = Window.partitionBy("driver_id", "plate").orderBy("begun")
    joined = stretches.withColumn("begins", F.when(begins_anew(F.lag("last_time").over(in_order), F.col("begun")), F.col("begun")))
    uses = joined.withColumn("first_time", _begun(F.col("begins"), in_order))
    return uses.groupBy("driver_id", "plate", "first_time").agg(F.max("last_time").alias("last_time"))


def double_use(df: DataFrame) -> DataFrame:
    """Pairs of uses at one time that share the driver but not the vehicle, or the vehicle but not the driver.

    ``kind`` says which of the two they share, and ``shared`` names it; the clash lasts from the first to the
    last instant that both uses have. Uses are compared inside each hour they cover, and a clash is taken from
    the hour in which it starts, so it appears once.
    """
    sides = [F.struct(F.lit(kind).alias("kind"), F.col(shared).alias("shared"), F.col(other).alias("other"))
             for kind, shared, other in (("driver", "driver_id", "plate"), ("plate", "plate", "driver_id"))]
    hours = F.explode(F.sequence(utc_hour("first_time"), utc_hour("last_time"), F.expr("INTERVAL 1 HOUR"))).alias("hour")
    uses = vehicle_uses(df).select(F.inline(F.array(*sides)), "first_time", "last_time").select("*", hours)
    first, second = (
        uses.select("kind", "shared", "hour", F.col("other").alias(f"{side}_other"), F.col("first_time").alias(f"{side}_start"), F.col("last_time").alias(f"{side}_end"))
        for side in ("first", "second")
    )
    start, end = F.greatest("first_start", "second_start"), F.least("first_end", "second_end")
    pairs = first.join(second, ["kind", "shared", "hour"]).where(
        (F.col("first_other") < F.col("second_other")) & (start <= end) & (utc_hour(start) == F.col("hour"))
    )
    return pairs.select("kind", "shared", "first_other", "second_other", start.alias("clash_start"), end.alias("clash_end"))


_MEETING_KM = 0.5
_MEETING_SECONDS = 60
_REACH_KM = _MEETING_KM * 1.001  # covers the rounding of the coordinates in space

# Blocks are much wider than a meeting, so that few positions are near the end of one.
_BLOCK_KM = 16
_BLOCK_SECONDS = 1200
_BLOCKS_PER_AXIS = 2 * EARTH_RADIUS_KM // _BLOCK_KM + 2

_CHUNK_ROWS = 65_536
_PAIRS_AT_ONCE = 2_000_000
_AXIS_BITS = 15  # for the number of a cube along one axis
_NEAR_SCHEMA = "plate string, other string, t bigint, lat double, lon double, other_lat double, other_lon double"


def in_blocks(positions: DataFrame) -> DataFrame:
    """Positions (with ``t`` in microseconds) led by the ``block`` of time and space they lie in.

    A position also goes to the next block along an axis if that begins within a meeting's reach, so any two
    positions that meet share a block. Space is measured around the Earth's centre, where it has no seam at the
    180th meridian and no narrow cells near the poles.
    """
    north, east = F.radians("lat"), F.radians("lon")
    axes = [(F.col("t") / 1_000_000, _MEETING_SECONDS, _BLOCK_SECONDS)]
    for part in (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)):
        axes.append((EARTH_RADIUS_KM * (part + 1), _REACH_KM, _BLOCK_KM))
    placed = positions.select(F.lit(0).cast("bigint").alias("block"), "*")
    for low, reach, width in axes:
        step = F.explode(F.sequence(F.floor(low / width), F.floor((low + reach) / width))).alias("step")
        placed = placed.select("*", step).select((F.col("block") * _BLOCKS_PER_AXIS + F.col("step")).alias("block"), *positions.columns)
    return placed


def _near_rows(block: np.ndarray, t: np.ndarray, space: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in the same or neighbouring cubes and minutes of a block; rows come ordered by block and time.

    Every row looks up 18 runs of three cubes: those around it, in its own minute and in the next.
    """
    minute = t // (_MEETING_SECONDS * 1_000_000)
    passed = np.where(np.diff(block) == 0, np.minimum(np.diff(minute), 2), 2)  # 1 only for the next minute of a block
    key = np.concatenate([[0], np.cumsum(passed)])
    for axis in space:
        key = (key << _AXIS_BITS) + np.floor((axis + EARTH_RADIUS_KM) / _REACH_KM).astype(np.int64) + 1
    order = np.argsort(key)
    key = key[order]
    around = [((m << _AXIS_BITS) + x << _AXIS_BITS) + y << _AXIS_BITS for m in (0, 1) for x in (-1, 0, 1) for y in (-1, 0, 1)]
    wanted = np.add.outer(np.array(around), key).ravel()
    low, high = np.searchsorted(key, wanted - 1), np.searchsorted(key, wanted + 1, "right")
    some = np.flatnonzero(high > low)
    low, counts, rows = low[some], (high - low)[some], order[some % len(key)]
    ends, begin = np.cumsum(counts), 0
    while begin < len(some):
        stop = max(begin + 1, np.searchsorted(ends, ends[begin] + _PAIRS_AT_ONCE))
        n = counts[begin:stop]
        places = np.arange(n.sum()) + np.repeat(low[begin:stop] - np.cumsum(n) + n, n)
        yield np.repeat(rows[begin:stop], n), order[places]
        begin = stop


def _near_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions of different vehicles near each other, the earlier one first, from positions ordered by block and time.

    Only the last minute of a block is held for the rows that follow.
    """
    held = []
    for batch in (whole.slice(i, _CHUNK_ROWS) for whole in batches for i in range(0, whole.num_rows, _CHUNK_ROWS)):
        known = sum(part.num_rows for part in held)
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        block, t, lat, lon = (table.column(name).to_numpy() for name in ("block", "t", "lat", "lon"))
        plates = table.column("plate").chunk(0)
        plate = plates.dictionary_encode().indices.to_numpy()
        north, east = np.radians(lat), np.radians(lon)
        space = [EARTH_RADIUS_KM * part for part in (np.cos(north) * np.cos(east), np.cos(north) * np.sin(east), np.sin(north))]
        for first, second in _near_rows(block, t, space):
            gap = t[second] - t[first]
            near = (gap >= 0) & (gap <= _MEETING_SECONDS * 1_000_000) & (second >= known) & (plate[first] != plate[second])
            first, second = first[near], second[near]
            near = sum((axis[first] - axis[second]) ** 2 for axis in space) <= _REACH_KM**2
            first, second = first[near], second[near]
            yield pa.RecordBatch.from_pydict({
                "plate": plates.take(pa.array(first)), "other": plates.take(pa.array(second)), "t": t[first],
                "lat": lat[first], "lon": lon[first], "other_lat": lat[second], "other_lon": lon[second],
            })
        held = table.filter(pa.array((block == block[-1]) & (t >= t[-1] - _MEETING_SECONDS * 1_000_000))).to_batches()


def vehicles_together(df: DataFrame) -> DataFrame:
    """Pairs of moving vehicles that come within 500 metres and 60 seconds of each other, and for how long.

    ``minutes`` counts the clock minutes that hold the earlier position of a meeting. Positions are shuffled
    once, by wide blocks of time and space, and each block is gone through in the order of time, comparing only
    positions in neighbouring cubes of 500 metres. Meetings are shuffled once more, by pair.
    """
    moving = df.where("plate IS NOT NULL AND event_time IS NOT NULL AND speed > 0")
    positions = moving.select("plate", F.unix_micros("event_time").alias("t"), coordinates("double")).dropna()
    ordered = in_blocks(positions).repartition("block").distinct().sortWithinPartitions("block", "t")
    place, other = F.struct("lat", "lon"), F.struct(F.col("other_lat").alias("lat"), F.col("other_lon").alias("lon"))
    met = ordered.mapInArrow(_near_positions, _NEAR_SCHEMA).where(distance_km(place, other) <= _MEETING_KM)
    pairs = met.select(F.least("plate", "other").alias("plate_a"), F.greatest("plate", "other").alias("plate_b"), "t")
    return pairs.repartition("plate_a", "plate_b").groupBy("plate_a", "plate_b").agg(
        F.count_distinct(F.floor(F.col("t") / 60_000_000)).alias("minutes"),
        F.timestamp_micros(F.min("t")).alias("first_met"),
        F.timestamp_micros(F.max("t")).alias("last_met"),
    )
