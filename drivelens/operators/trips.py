"""Trips rebuilt from position reports, and the behaviours that occur together on them.

A driver's reports belong to one trip as long as no two successive ones are more than half an hour
apart. Reports are first joined to stretches inside each (driver, UTC hour), so a driver with a large
share of all records is spread over many groups; the stretches, a few per driver and hour, are then
joined across hours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelens.functions.time import utc_hour
from drivelens.operators.hotspots import coordinates
from drivelens.schema import BEHAVIOR_FLAGS

GAP_MINUTES = 30
EARTH_RADIUS_KM = 6371


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two places, each a struct with ``lat`` and ``lon`` in degrees."""
    lat_a, lat_b = (F.radians(p["lat"].cast("double")) for p in (a, b))
    d_lat = F.radians((b["lat"] - a["lat"]).cast("double")) / 2
    d_lon = F.radians((b["lon"] - a["lon"]).cast("double")) / 2
    half = F.sin(d_lat) * F.sin(d_lat) + F.cos(lat_a) * F.cos(lat_b) * F.sin(d_lon) * F.sin(d_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def begins_anew(earlier: Column, later: Column) -> Column:
    """True where a new trip begins: no earlier report, or one too long ago."""
    return earlier.isNull() | (F.unix_micros(later) - F.unix_micros(earlier) > GAP_MINUTES * 60_000_000)


def _stretches(df: DataFrame) -> DataFrame:
    """Reports joined inside each driver's hour: times, counts, behaviours, distance, first and last fix."""
    flags = [F.coalesce(F.col(flag) == "1", F.lit(False)) for flag in BEHAVIOR_FLAGS]
    reports = df.where("driver_id IS NOT NULL AND event_time IS NOT NULL").select(
        "driver_id",
        F.col("event_time").alias("t"),
        utc_hour("event_time").alias("hour"),
        reduce(Column.__add__, [flag.cast("int") for flag in flags]).alias("behaviors"),
        reduce(Column.__add__, [flag.cast("int") * (1 << i) for i, flag in enumerate(flags)]).alias("shown"),
        coordinates("double"),
    )
    in_order = Window.partitionBy("driver_id", "hour").orderBy("t", "lat", "lon")
    begins = F.lag("t").over(in_order).isNotNull() & begins_anew(F.lag("t").over(in_order), F.col("t"))
    placed = reports.withColumn("fix", F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("t", "lat", "lon")))
    marked = placed.withColumn("begins", F.when(begins, F.col("t"))).select(
        "*",
        F.max("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("stretch"),
        F.last("fix", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    # The fix before may belong to the stretch before.
    same = F.col("stretch").isNull() | (F.col("before.t") >= F.col("stretch"))
    driven = marked.withColumn("km", F.when(same, distance_km(F.col("before"), F.col("fix"))))
    return driven.groupBy("driver_id", "hour", "stretch").agg(
        F.min("t").alias("first_time"), F.max("t").alias("last_time"), F.count(F.lit(1)).alias("records"),
        F.sum("behaviors").alias("behavior_count"), F.bit_or("shown").alias("shown"),
        F.sum("km").alias("km"), F.min("fix").alias("first_fix"), F.max("fix").alias("last_fix"),
    )


def trips(df: DataFrame) -> DataFrame:
    """One row per trip: driver, first and last time, records, behaviours, distance and ``shown``.

    ``behavior_count`` adds up the flags equal to ``'1'``; ``shown`` has a bit for each behaviour of
    :data:`BEHAVIOR_FLAGS` that occurs. ``distance_km`` adds up the great-circle distances between
    successive GPS fixes, in the order of time, latitude and longitude; it is 0 with fewer than two.
    Records without a driver or a time are left out.
    """
    by_time = Window.partitionBy("driver_id").orderBy("first_time")
    begins = F.when(begins_anew(F.lag("last_time").over(by_time), F.col("first_time")), F.col("first_time"))
    marked = _stretches(df).withColumn("begins", begins)
    placed = marked.withColumn("trip_start", F.max("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy("driver_id", "trip_start").orderBy("first_time").rowsBetween(Window.unboundedPreceding, -1)
    between = distance_km(F.last("last_fix", ignorenulls=True).over(earlier), F.col("first_fix"))
    return placed.withColumn("between", between).groupBy("driver_id", "trip_start").agg(
        F.max("last_time").alias("trip_end"), F.sum("records").alias("records"), F.sum("behavior_count").alias("behavior_count"),
        (F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum("between"), F.lit(0.0))).alias("distance_km"),
        F.bit_or("shown").alias("shown"),
    )


def driver_trips(df: DataFrame) -> DataFrame:
    """Each driver's trips, with distance driven and dangerous behaviours."""
    return trips(df).drop("shown")


def danger_scenarios(df: DataFrame) -> DataFrame:
    """Combinations of two or more behaviours that trips show together, and how much more often than by chance.

    ``lift`` is the share of trips that show the whole combination, divided by the product of the shares of
    its single behaviours. Trips are counted by the set of behaviours they show before those sets, at most
    128, are taken apart.
    """
    sets = trips(df).groupBy("shown", "driver_id").agg(F.count(F.lit(1)).alias("trips"))
    total = sets.agg(F.sum("trips")).scalar()
    parts = F.filter(F.sequence(F.lit(1), F.lit((1 << len(BEHAVIOR_FLAGS)) - 1)), lambda part: part.bitwiseAND(F.col("shown")) == part)
    counted = sets.select("driver_id", "trips", F.explode(parts).alias("part")).groupBy("part").agg(
        F.sum("trips").alias("trips"), F.count_distinct("driver_id").alias("drivers")
    )
    single = counted.agg(F.struct(*[F.max(F.when(F.col("part") == 1 << i, F.col("trips"))).alias(flag) for i, flag in enumerate(BEHAVIOR_FLAGS)])).scalar()
    held = {flag: F.col("part").bitwiseAND(1 << i) != 0 for i, flag in enumerate(BEHAVIOR_FLAGS)}
    by_chance = reduce(Column.__mul__, [F.when(shown, single[flag] / total).otherwise(1.0) for flag, shown in held.items()])
    names = F.concat_ws(",", *[F.when(shown, flag) for flag, shown in held.items()])
    several = counted.where(F.bit_count("part") > 1)
    return several.select(names.alias("behaviors"), "trips", "drivers", (F.col("trips") / total / by_chance).alias("lift"))
