import collections
import datetime as dt

from drivelens.operators.episodes import neutral_slide_episodes, overspeed_episodes
from drivelens.sources.tables import read_records
from tests.compare import rows_of_spark

COLS = ["driver_id", "event_time", "overspeed", "overspeed_end", "speed", "overspeed_s"]


def brute_force_episodes(rows):
    """Episodes by walking each driver's flagged records in time order."""
    by_driver = collections.defaultdict(list)
    for d, t, start, end, speed, secs in rows:
        if d is None or t is None or not (start == "1" or end == "1"):
            continue
        by_driver[d].append((t, end == "1", start == "1", speed, secs))
    out = []
    for d, marks in by_driver.items():
        marks.sort(key=lambda m: (m[0], m[1]))
        ends = collections.defaultdict(list)
        for t, is_end, is_start, speed, secs in marks:
            if is_end:
                ends[t].append(secs)
        pending = []
        grouped = collections.defaultdict(list)
        for t, is_end, is_start, speed, secs in marks:
            if is_start:
                pending.append((t, speed))
            if is_end:
                grouped[t].extend(pending)
                pending = []
        if pending:
            grouped[None].extend(pending)
        for end_t in set(grouped) | set(ends):
            starts = grouped.get(end_t, [])
            first = min((s[0] for s in starts), default=None)
            speeds = [s[1] for s in starts if s[1] is not None]
            reported = [s for s in ends.get(end_t, []) if s is not None]
            span = int((end_t - first).total_seconds()) if first and end_t else None
            out.append((d, first, end_t, len(starts), max(speeds) if speeds else None,
                        max(reported) if reported else None, span))
    return out


def check(spark, df):
    got = rows_of_spark(overspeed_episodes(df))
    want = brute_force_episodes([tuple(r) for r in df.select(*COLS).collect()])
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_episodes_on_made_up_rows(spark):
    t0 = dt.datetime(2025, 3, 1, 23, 58)
    def m(k):
        return t0 + dt.timedelta(minutes=k)

    # Made-up records: an episode crossing midnight, a start and end on one
    # row, an end with no start, an open episode, ties and unplaceable rows.
    rows = [
        ("a", m(0), "1", None, 80, None), ("a", m(1), "1", None, 95, None), ("a", m(3), None, "1", 60, 180),
        ("a", m(5), "1", "1", 90, 5), ("a", m(9), None, "1", 40, 30), ("a", m(70), "1", None, 99, None),
        ("b", m(0), "1", None, None, None), ("b", m(0), None, "1", 10, 7), ("b", m(0), "0", "0", 10, 7),
        (None, m(2), "1", "1", 50, 1), ("c", None, "1", "1", 50, 1), ("c", m(200), "1", None, 70, None),
    ]
    check(spark, spark.createDataFrame(rows, "driver_id string, event_time timestamp, overspeed string, "
                                             "overspeed_end string, speed int, overspeed_s int"))


def test_episodes_on_records(spark, small_dir, odd_dir):
    check(spark, read_records(spark, small_dir))
    check(spark, read_records(spark, odd_dir))


def test_neutral_slide_episodes_on_records(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        df = read_records(spark, folder)
        cols = ["driver_id", "event_time", "neutral_slide", "neutral_slide_end", "speed", "neutral_slide_s"]
        got = rows_of_spark(neutral_slide_episodes(df))
        want = brute_force_episodes([tuple(r) for r in df.select(*cols).collect()])
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_episode_jobs_match_reference_sql(spark, medium_dir, odd_dir):
    from drivelens.plans import behavior as jobs
    from tests.compare import assert_same

    for folder in (medium_dir, odd_dir):
        assert_same(jobs.behavior_episodes(spark, folder), folder, jobs.BEHAVIOR_EPISODES_SQL)
        assert_same(jobs.neutral_slide_episodes(spark, folder), folder, jobs.NEUTRAL_SLIDE_EPISODES_SQL)
