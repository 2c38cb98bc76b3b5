"""Exact 1-based row numbers over a whole table in a given order.

``row_number() OVER (ORDER BY ...)`` without a partition runs in one task.
Here the table is range-partitioned on the order instead, every range is
sorted and numbered locally, and each range is shifted by the number of
rows in the ranges before it. The offsets table has one row per range, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def default_partitions(df: DataFrame) -> int:
    """Ranges to use: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_row_number(
    df: DataFrame, order: list[Column], name: str = "row_num", partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``name``: each row's 1-based position in ``order``.

    Numbers run 1..n with no gaps or repeats. Rows tied on the whole order
    are numbered in an arbitrary but consistent order.

    The ranged, tagged rows are checkpointed (a reliable checkpoint in the
    shared ``spark.checkpoint.dir``) before they are counted: range
    boundaries are sampled from the input, whose order after a shuffle is
    not fixed, so the counts and the numbers must come from one
    materialised copy. This also cuts the lineage, so losing an executor
    later does not re-run the range shuffle. The explicit partition count
    is kept by adaptive execution, and the offsets table it bounds (one
    row per range) is what gets broadcast. The offsets are kept too, so
    that a result which is read again does not count its rows again.
    """
    n = partitions or default_partitions(df)
    cols = df.columns
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        *cols,
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")).checkpoint()
    local = F.col("_pos") - F.shiftleft(F.col("_range").cast("bigint"), _POSITION_BITS)
    return tagged.join(F.broadcast(offsets), "_range").select(
        *cols, (F.col("_before") + local + 1).cast("bigint").alias(name)
    )
