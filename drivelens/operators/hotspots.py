"""Places where dangerous driving is frequent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens.operators.components import connected_components
from drivelens.schema import BEHAVIOR_FLAGS
from drivelens.sources.tables import saved

_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Decimals beyond the twentieth only matter by not being zero, so a single 1 can stand for them.
_LONG_TAIL = r"^([^.]*\.[0-9]{20})0*[1-9][0-9]*$"
_LONG_TAIL_FROM = 22  # characters: the point, twenty decimals and one more


def coordinate(column: str, limit: int) -> Column:
    """A coordinate as an exact decimal; NULL if it is zero, beyond ``limit``, or no plain number.

    The number is checked inside a one-element array, so that its text is parsed only once.
    """
    text = F.col(column)
    text = F.when(F.length(text) < _LONG_TAIL_FROM, text).otherwise(F.regexp_replace(text, _LONG_TAIL, "$11"))
    value = F.when(F.col(column).rlike(_PLAIN_NUMBER), text).try_cast("decimal(30,24)")
    return F.get(F.filter(F.array(value), lambda v: (v != 0) & v.between(-limit, limit)), 0)


def coordinates(kind: str = "decimal(30,24)") -> Column:
    """Both coordinates of a record, to be selected as the columns ``lat`` and ``lon``.

    They come out of a generator (one row per record), so the optimizer cannot copy the parsing into every
    filter and expression that uses them.
    """
    lat, lon = coordinate("latitude", 90), coordinate("longitude", 180)
    return F.inline(F.array(F.struct(lat.cast(kind).alias("lat"), lon.cast(kind).alias("lon"))))


def _tally() -> list[Column]:
    return [F.count(F.lit(1)).alias("records"), F.count_if("danger").alias("dangerous_records")]


def placed_records(df: DataFrame) -> DataFrame:
    """The records with a GPS fix: driver_id, the map cell, and whether any behaviour flag is set."""
    danger = reduce(Column.__or__, [F.coalesce(F.col(c) == "1", F.lit(False)) for c in BEHAVIOR_FLAGS]).alias("danger")
    cells = [F.floor(F.col(name) * 100).cast("int").alias(f"cell_{name}") for name in ("lat", "lon")]
    return df.select("driver_id", danger, coordinates()).where("lat IS NOT NULL AND lon IS NOT NULL").select("driver_id", *cells, "danger")


def place_adjusted_risk(df: DataFrame) -> DataFrame:
    """Each driver's dangerous records against what all drivers show in the same map cells.

    A record is expected to be dangerous as often as the records of its cell are. ``risk_ratio`` is above
    1 for a driver who is more dangerous than others in the same places, and NULL if none of the cells
    has any danger. Records are counted per driver and cell first, so the join meets no single records.
    """
    own = placed_records(df).groupBy("driver_id", "cell_lat", "cell_lon").agg(*_tally())
    cells = own.groupBy("cell_lat", "cell_lon").agg((F.sum("dangerous_records") / F.sum("records")).alias("share"))
    totals = own.join(cells, ["cell_lat", "cell_lon"]).groupBy("driver_id").agg(
        F.sum("records").alias("records"), F.sum("dangerous_records").alias("dangerous_records"), F.sum(F.col("records") * F.col("share")).alias("expected_records")
    )
    return totals.withColumn("risk_ratio", F.try_divide(F.col("dangerous_records").cast("double"), F.col("expected_records")))


def _hot(cells: DataFrame, fleet: Column) -> DataFrame:
    """The cells whose dangerous share is above that of all records, compared as whole numbers."""

    def exact(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    return cells.where(exact(F.col("dangerous_records")) * exact(fleet["records"]) > exact(F.col("records")) * exact(fleet["dangerous_records"]))


def _risk_ratio(fleet: Column) -> Column:
    ratio = (F.col("dangerous_records") / F.col("records")) / (fleet["dangerous_records"] / fleet["records"])
    return ratio.alias("risk_ratio")


def danger_hotspots(df: DataFrame) -> DataFrame:
    """Map cells of 0.01 by 0.01 degrees with a larger share of dangerous records than the fleet.

    A record is dangerous if it carries any behaviour flag; records without a GPS fix do not count.
    ``risk_ratio`` is the cell's dangerous share divided by that of all records. Shares are compared
    as whole numbers, so a cell exactly at the fleet's share is never listed.
    """
    fixes = placed_records(df)
    fleet = fixes.agg(*_tally()).select(F.struct("records", "dangerous_records")).scalar()
    cells = fixes.groupBy("cell_lat", "cell_lon").agg(*_tally(), F.count_distinct("driver_id").alias("drivers"))
    return _hot(cells, fleet).select("*", _risk_ratio(fleet))


# Numbers cells by latitude, then longitude, so that the smallest number of a zone is its first cell.
_CELLS_AROUND = 100_000


def danger_zones(df: DataFrame) -> DataFrame:
    """Danger hotspots that share an edge, joined into zones of any shape.

    A zone is named by its southernmost cell, and the westernmost of those. ``drivers`` counts each driver
    once in the whole zone. Zones do not go on across the 180th meridian. Records are counted per driver
    and cell in one pass over the table; links and zones are then found among cells alone.
    """
    tally = [F.sum(c).alias(c) for c in ("records", "dangerous_records")]
    cell = (F.col("cell_lat") * F.lit(_CELLS_AROUND).cast("long") + F.col("cell_lon")).alias("cell")
    own = saved(placed_records(df).groupBy("driver_id", cell).agg(*_tally()), "cell-drivers")
    fleet = own.agg(*tally).select(F.struct("records", "dangerous_records")).scalar()
    hot = saved(_hot(own.groupBy("cell").agg(*tally), fleet).select("cell"), "hot-cells")
    beside = hot.select(F.col("cell").alias("a"), F.explode(F.array(F.col("cell") + 1, F.col("cell") + _CELLS_AROUND)).alias("b"))
    roots = connected_components(beside.join(hot.withColumnRenamed("cell", "b"), "b", "left_semi"))
    placed = hot.join(roots.withColumnRenamed("node", "cell"), "cell", "left").select("cell", F.coalesce("root", "cell").alias("zone"))
    zones = own.join(placed, "cell").groupBy("zone").agg(
        F.count_distinct("cell").alias("cells"), *tally, F.count_distinct("driver_id").alias("drivers")
    )
    lat = F.round(F.col("zone") / _CELLS_AROUND).cast("int")
    lon = (F.col("zone") - lat * F.lit(_CELLS_AROUND).cast("long")).cast("int")
    return zones.select(
        lat.alias("zone_lat"), lon.alias("zone_lon"), "cells", "records", "dangerous_records", "drivers", _risk_ratio(fleet)
    )
