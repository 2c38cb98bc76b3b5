"""Jobs that compare vehicles and drivers at the same time, over the record history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelens.operators import encounters
from drivelens.plans.behavior import FIX_SQL
from drivelens.sources.tables import read_records

DOUBLE_USE_SQL = """
WITH r AS (
  SELECT DISTINCT upper(trim(driver_id, ' ')) AS d, upper(trim(plate, ' ')) AS p, event_time AS t FROM telemetry
  WHERE trim(driver_id, ' ') <> '' AND trim(plate, ' ') <> '' AND event_time IS NOT NULL),
gaps AS (SELECT *, COALESCE(t - LAG(t) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM r WINDOW w AS (PARTITION BY d, p ORDER BY t)),
numbered AS (SELECT *, COUNT(*) FILTER (WHERE begins) OVER (PARTITION BY d, p ORDER BY t) AS k FROM gaps),
uses AS (SELECT d, p, MIN(t) AS s, MAX(t) AS e FROM numbered GROUP BY d, p, k),
sides AS (SELECT 'driver' AS kind, d AS shared, p AS other, s, e FROM uses UNION ALL SELECT 'plate', p, d, s, e FROM uses)
SELECT a.kind, a.shared, a.other AS first_other, b.other AS second_other, greatest(a.s, b.s) AS clash_start, least(a.e, b.e) AS clash_end
FROM sides a JOIN sides b ON a.kind = b.kind AND a.shared = b.shared AND a.other < b.other AND a.s <= b.e AND b.s <= a.e"""

VEHICLES_TOGETHER_SQL = f"""
WITH v AS (
  SELECT DISTINCT plate, event_time AS t, epoch_us(event_time) AS us, radians(CAST(latitude AS DOUBLE)) AS a, radians(CAST(longitude AS DOUBLE)) AS o
  FROM telemetry WHERE plate IS NOT NULL AND event_time IS NOT NULL AND speed > 0 AND {FIX_SQL.format("latitude", 90)} AND {FIX_SQL.format("longitude", 180)}),
near AS (SELECT *, us // 60000000 + i AS slot FROM v, range(0, 2) AS steps(i)),
met AS (
  SELECT x.plate AS p, y.plate AS q, x.t, x.us FROM near x JOIN v y ON x.slot = y.us // 60000000
  WHERE x.plate <> y.plate AND y.us - x.us BETWEEN 0 AND 60000000
    AND 2 * 6371 * asin(sqrt(least(1, sin((x.a - y.a) / 2) ** 2 + cos(x.a) * cos(y.a) * sin((x.o - y.o) / 2) ** 2))) <= 0.5)
SELECT least(p, q) AS plate_a, greatest(p, q) AS plate_b, COUNT(DISTINCT us // 60000000) AS minutes, MIN(t) AS first_met, MAX(t) AS last_met
FROM met GROUP BY 1, 2"""


def double_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers reported in two vehicles at once, and vehicles with two drivers at once."""
    return encounters.double_use(read_records(spark, data_dir))


def vehicles_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vehicles that drive together, and for how many minutes."""
    return encounters.vehicles_together(read_records(spark, data_dir))
