"""Lasting changes of a driver's usual speed.

Each driver's daily averages are divided into stretches of days with one level each, at the least cost:
the squared differences from the levels, plus a fixed price for every stretch. One odd day costs less than
a stretch of its own, so only changes that last are found.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelens.operators.speed import daily_avg_speed

STRETCH_COST = 100

_TENTHS = 10


def cheapest_stretches(tenths: list[int], stretch_cost: int = STRETCH_COST) -> list[int]:
    """Where each stretch ends (exclusive) in the cheapest division of a series in tenths of km/h.

    Of equally cheap divisions, the one with the fewest stretches counts, then the one with the longer
    first stretch that differs. The series is divided from its end on: each start keeps the best division
    of what follows. Floating-point costs single out the candidates, and exact fractions decide.
    """
    n, price = len(tenths), stretch_cost * _TENTHS**2
    middle = sorted(tenths)[n // 2]
    sums, squares = [0], [0]
    for value in tenths:
        sums.append(sums[-1] + value - middle)
        squares.append(squares[-1] + (value - middle) ** 2)
    near_sums, near_squares = np.array(sums, dtype=float), np.array(squares, dtype=float)
    slack = 2.0**-44 * (near_squares[-1] + n * price)
    near = np.zeros(n + 1)
    best: list[tuple[Fraction, int, int]] = [(Fraction(0), 0, 0)] * (n + 1)  # cost, stretches, minus the first one's end
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        spread = near_squares[ends] - near_squares[start] - (near_sums[ends] - near_sums[start]) ** 2 / (ends - start)
        costs = spread + near[ends]
        least = costs.min()
        best[start] = min(
            (squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start) + price + best[end][0], best[end][1] + 1, -end)
            for end in ends[costs <= least + slack].tolist()
        )
        near[start] = float(best[start][0])
        # An end that costs more than a new stretch from here on can't become the best one for earlier starts.
        ends = np.append(ends[costs <= near[start] + slack], start)
    found = [-best[0][2]] if n else []
    while found and found[-1] < n:
        found.append(-best[found[-1]][2])
    return found


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day", ignore_index=True)
    tenths = [round(value * _TENTHS) for value in series["avg_speed"]]
    ends = cheapest_stretches(tenths)
    starts = [0, *ends[:-1]]
    return pd.DataFrame({
        "driver_id": series["driver_id"].iloc[starts].array,
        "start_day": series["day"].iloc[starts].array,
        "end_day": series["day"].iloc[[end - 1 for end in ends]].array,
        "days": [end - start for start, end in zip(starts, ends)],
        "level": [sum(tenths[start:end]) / (end - start) / _TENTHS for start, end in zip(starts, ends)],
    })


def speed_level_changes(df: DataFrame) -> DataFrame:
    """Each driver's stretches of days at one speed level, and the ``change`` from the stretch before.

    Days without an average are left out and not filled in. Records are averaged per driver and day before
    they meet, so a group holds one row for each day of a driver, however many records the driver has.
    """
    daily = daily_avg_speed(df).where("day IS NOT NULL AND avg_speed IS NOT NULL")
    schema = "driver_id string, start_day date, end_day date, days bigint, level double"
    levels = daily.groupBy("driver_id").applyInPandas(_levels, schema)
    before = F.lag("level").over(Window.partitionBy("driver_id").orderBy("start_day"))
    return levels.withColumn("change", F.col("level") - before)
