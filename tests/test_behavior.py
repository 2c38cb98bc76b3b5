import pytest

from drivelens.plans import behavior as jobs
from tests.compare import assert_same

CASES = [
    (jobs.driver_summary, jobs.DRIVER_SUMMARY_SQL),
    (jobs.driver_avg_speed, jobs.DRIVER_AVG_SPEED_SQL),
    (jobs.driver_behavior_counts, jobs.DRIVER_BEHAVIOR_COUNTS_SQL),
    (jobs.driver_duration_totals, jobs.DRIVER_DURATION_TOTALS_SQL),
    (jobs.summary_labels, jobs.SUMMARY_LABELS_SQL),
    (jobs.driver_summary_strict, jobs.DRIVER_SUMMARY_STRICT_SQL),
    (jobs.driver_day_summary, jobs.DRIVER_DAY_SUMMARY_SQL),
    (jobs.plate_summary, jobs.PLATE_SUMMARY_SQL),
    (jobs.site_summary, jobs.SITE_SUMMARY_SQL),
    (jobs.top_overspeed_drivers, jobs.TOP_OVERSPEED_DRIVERS_SQL),
    (jobs.driver_day_risk_trend, jobs.DRIVER_DAY_RISK_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)


def test_odd_rows(spark, odd_dir):
    odd = odd_dir
    for job, sql in CASES:
        assert_same(job(spark, odd), odd, sql)
