"""Event-log operators on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodestar.functions.timeparse import parse_calendar_date, parse_event_time
from lodestar.operators import events as ev
from lodestar.operators.summary import metrics_summary
from lodestar.plans.events import backfill_events, read_backfilled_events, split_and_store_events

RAW = "event_id string, user_id string, event_type string, timestamp string, session_id string, received_at timestamp"
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def raw(spark, rows):
    full = [(r + (None,) * (5 - len(r)) + (T0,)) if len(r) < 6 else r for r in rows]
    return spark.createDataFrame(full, RAW)


def test_event_time_accepts_only_the_exact_shape(spark):
    # Timestamps, valid and deliberately malformed, made up for the test.
    cases = {
        "2025-01-01T01:00:00Z": dt.datetime(2025, 1, 1, 1, 0),
        "2025-01-01T01:00:00+0530": dt.datetime(2024, 12, 31, 19, 30),
        "2025-03-09T16:09:37+09": dt.datetime(2025, 3, 9, 7, 9, 37),
        "2025-02-26T06:51:24-0330": dt.datetime(2025, 2, 26, 10, 21, 24),
        "2025-01-01T01:00:00-05:00": None,
        "2025-01-01T01:00:00.123Z": None,
        " 2025-01-01T01:00:00Z": None,
        "2025-01-01T01:00:00": None,
        "2025-13-40T25:61:00Z": None,
        "2025-02-29T10:00:00Z": None,
        "20250-01-01T01:00:00Z": None,
        "yesterday": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_event_time("s").alias("ts"))
    got = {r.s: r.ts for r in df.collect()}
    assert got == cases


def test_metrics_come_sorted_with_users_counted_once(spark):
    df = raw(spark, [
        ("a", "u8", "search", "2024-12-31T23:59:59Z"),
        ("b", "u8", "search", "2025-01-01T00:59:59+01"),  # the same UTC day
        ("c", "", "search", "2024-12-31T01:00:00Z"),      # an empty id is a user too
        ("d", "u8", "add_to_cart", "2024-12-31T02:00:00Z"),
    ])
    for exact in (True, False):
        rows = ev.sort_metrics(ev.daily_metrics(df, exact=exact)).collect()
        assert [(str(r.event_date), r.event_type, r.event_count, r.unique_users) for r in rows] == [
            ("2024-12-31", "add_to_cart", 1, 1),
            ("2024-12-31", "search", 3, 2),
        ]


def test_a_line_break_behind_a_date_makes_it_invalid(spark):
    df = spark.createDataFrame([("2025-01-01",), ("2025-01-01\n",)], "s string")
    assert [r.d is None for r in df.select(parse_calendar_date("s").alias("d")).collect()] == [False, True]


def test_logs_of_only_valid_or_only_invalid_rows(spark, scratch):
    for name, time, counts in (("good", "2025-02-03T04:05:06Z", (1, 0)), ("bad", "never", (0, 1))):
        df = raw(spark, [("a", "u1", "click", time)])
        clean, failing = split_and_store_events(spark, df, f"{scratch}/{name}/clean", f"{scratch}/{name}/failing")
        assert (clean.count(), failing.count()) == counts
        backfill_events(spark, df, f"{scratch}/{name}/dates")
        assert read_backfilled_events(spark, f"{scratch}/{name}/dates").count() == counts[0]


def test_metrics_keep_bad_times_null_types_and_repeats(spark):
    df = raw(spark, [
        ("e1", "u1", "click", "2025-01-01T23:30:00-0100"),  # UTC date is the next day
        ("e1", "u1", "click", "2025-01-01T23:30:00-0100"),  # repeated delivery counts again
        ("e2", None, "click", "2025-01-02T10:00:00Z"),      # anonymous: counted, not a user
        ("e3", "u2", None, "junk"),
        ("e4", "u2", "", "2025-01-02T10:00:00Z"),
        ("e5", "u3", "Click ", "2025-01-02T10:00:00Z"),
    ])
    got = {(str(r.event_date), r.event_type): (r.event_count, r.unique_users)
           for r in ev.daily_metrics(df, exact=True).collect()}
    assert got == {
        ("2025-01-02", "click"): (3, 1),
        ("None", None): (1, 1),
        ("2025-01-02", ""): (1, 1),
        ("2025-01-02", "Click "): (1, 1),
    }
    assert sum(c for c, _ in got.values()) == df.count()


def test_summary_adds_counts_and_skips_bad_dates(spark):
    metrics = spark.createDataFrame([
        ("2024-10-09", "search", 11, 7),
        ("2024-10-08", "search", 1, 1),
        ("someday", None, 20, None),
        (None, "", 3, 2),
    ], "event_date string, event_type string, event_count bigint, unique_users bigint")
    r = metrics_summary(metrics).first()
    assert (r.total_events, r.event_types, r.daily_unique_users_sum) == (35, {"search": 12, "unknown": 23}, 10)
    assert (r.date_range.start, r.date_range.end) == ("2024-10-08", "2024-10-09")


def test_summary_of_nothing(spark):
    empty = spark.createDataFrame([], "event_date date, event_type string, event_count bigint, unique_users bigint")
    r = metrics_summary(empty).first()
    assert (r.total_events, r.event_types, r.date_range, r.daily_unique_users_sum) == (0, {}, None, 0)


def test_sessions_split_strictly_after_thirty_minutes(spark):
    base = dt.datetime(2025, 1, 1, 0, 0, 0)
    times = [0, 1800, 3601, 3601, 5401, 86400]  # exact gap continues, 1801 s splits, repeat counts
    df = raw(spark, [(f"e{i}", "u1", "click", (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ"))
                     for i, s in enumerate(times)] + [("x", None, "click", "2025-01-01T00:00:00Z")])
    got = sorted((r.session_start, r.session_end, r.event_count) for r in ev.inactivity_sessions(df).collect())
    assert got == [
        (base, base + dt.timedelta(seconds=1800), 2),
        (base + dt.timedelta(seconds=3601), base + dt.timedelta(seconds=5401), 3),
        (base + dt.timedelta(seconds=86400), base + dt.timedelta(seconds=86400), 1),
    ]


def test_sessions_match_a_plain_row_by_row_split(spark):
    import random

    rnd = random.Random(7)
    rows, base = [], dt.datetime(2025, 1, 1)
    for i in range(400):
        user = rnd.choice(["a", "b", "c"])
        t = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400))
        rows.append((f"e{i}", user, "click", t.strftime("%Y-%m-%dT%H:%M:%SZ")))
    got = sorted(tuple(r) for r in ev.inactivity_sessions(raw(spark, rows)).collect())
    want = []
    for user in "abc":
        ts = sorted(dt.datetime.strptime(r[3], "%Y-%m-%dT%H:%M:%SZ") for r in rows if r[1] == user)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((user, start, prev, n))
    assert got == sorted(want)


def test_rolling_window_fills_gaps(spark):
    df = raw(spark, [
        ("e1", "a", "click", "2025-01-01T10:00:00Z"),
        ("e2", "b", "click", "2025-01-02T10:00:00Z"),
        ("e3", "a", "click", "2025-01-12T10:00:00Z"),
    ])
    got = {str(r.event_date): (r.users_1d, r.users_7d) for r in ev.rolling_active_users(df).collect()}
    assert len(got) == 12
    assert got["2025-01-01"] == (1, 1)
    assert got["2025-01-02"] == (1, 2)
    assert got["2025-01-08"] == (0, 1)
    assert got["2025-01-09"] == (0, 0)
    assert got["2025-01-12"] == (1, 1)


def test_funnel_needs_exact_type_names(spark):
    df = raw(spark, [
        ("1", "a", "page_view", "2025-01-01T10:00:00Z"),
        ("2", "a", "purchase", "2025-01-01T09:00:00Z"),
        ("3", "b", "PURCHASE", "2025-01-01T10:00:00Z"),
        ("4", "b", "add_to_cart", "2025-01-01T10:00:00Z"),
    ])
    r = ev.conversion_funnel(df).first()
    assert (r.viewers, r.carters, r.buyers, r.viewed_and_bought) == (1, 1, 1, 1)


def test_retention_offsets_by_monday_weeks(spark):
    df = raw(spark, [
        ("1", "a", "x", "2025-01-05T10:00:00Z"),  # Sunday: week of Monday 2024-12-30
        ("2", "a", "x", "2025-01-06T10:00:00Z"),  # Monday: next week
        ("3", "b", "x", "2025-01-07T10:00:00Z"),
        ("4", "b", "x", "2025-01-21T10:00:00Z"),
    ])
    got = {(str(r.cohort_week), r.week_offset): (r.users, r.cohort_size) for r in ev.weekly_retention(df).collect()}
    assert got == {
        ("2024-12-30", 0): (1, 1),
        ("2024-12-30", 1): (1, 1),
        ("2025-01-06", 0): (1, 1),
        ("2025-01-06", 2): (1, 1),
    }


def test_first_delivery_keeps_earliest_copy(spark):
    later = T0 + dt.timedelta(hours=5)
    df = spark.createDataFrame([
        ("e1", "u1", "click", "2025-01-01T10:00:00Z", "s", later),
        ("e1", "u1", "click", "2025-01-01T10:00:00Z", "s", T0),
        ("e2", None, None, None, None, T0),
    ], RAW)
    got = {r.event_id: r.received_at for r in ev.first_deliveries(df).collect()}
    assert got == {"e1": T0, "e2": T0}


def test_quarantine_reports_first_broken_rule(spark):
    df = raw(spark, [
        ("1", None, None, "junk"),
        ("2", "", "click", "2025-01-01T10:00:00Z"),
        ("3", "u", "   ", "2025-01-01T10:00:00Z"),
        ("4", "u", "click", "2025-01-01T10:00:00Z"),
    ])
    got = {r.event_id: r.reason for r in ev.quarantined_events(df).collect()}
    assert got == {"1": "bad_timestamp", "2": "missing_user", "3": "missing_type"}
    assert [r.event_id for r in ev.clean_events(df).collect()] == ["4"]


def test_late_means_more_than_an_hour(spark):
    event = dt.datetime(2025, 1, 1, 10, 0, 0)
    df = spark.createDataFrame([
        ("a", "u", "x", "2025-01-01T10:00:00Z", None, event + dt.timedelta(seconds=3600)),
        ("b", "u", "x", "2025-01-01T10:00:00Z", None, event + dt.timedelta(seconds=3600, microseconds=1)),
        ("c", "u", "x", "2025-01-01T10:00:00Z", None, event + dt.timedelta(seconds=7322, microseconds=900000)),
    ], RAW)
    got = {r.event_id: r.delay_seconds for r in ev.late_events(df).collect()}
    assert got == {"b": 3600, "c": 7322}


def test_quantiles_pick_real_counts(spark):
    rows = [(f"e{u}-{i}", f"u{u}", "x", "junk") for u in range(1, 101) for i in range(u)]
    r = ev.events_per_user_quantiles(raw(spark, rows)).first()
    assert r.users == 100 and r.max_events == 100
    assert abs(r.p50 - 50) <= 1 and abs(r.p90 - 90) <= 1 and abs(r.p99 - 99) <= 1


def test_top_users_ties_by_id(spark):
    rows = [("1", "b", "x", "2025-01-01T10:00:00Z"), ("2", "a", "x", "2025-01-01T10:00:00Z"),
            ("3", "c", "x", "2025-01-01T10:00:00Z"), ("4", "c", "x", "2025-01-01T11:00:00Z")]
    got = [(r.rank, r.user_id, r.events) for r in ev.top_users_per_day(raw(spark, rows), k=2).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def test_metrics_do_not_depend_on_partitioning(spark):
    rows = [(f"e{i}", f"u{i % 7}", f"t{i % 3}", f"2025-01-0{1 + i % 5}T10:00:00Z") for i in range(300)]
    df = raw(spark, rows)
    a = sorted(tuple(r) for r in ev.daily_metrics(df.repartition(1), exact=True).collect())
    b = sorted(tuple(r) for r in ev.daily_metrics(df.repartition(13, F.rand(3)), exact=True).collect())
    assert a == b


def test_published_summary_counts_every_event(spark):
    import os

    from lodestar.plans.events import published_metrics_summary
    from tests.conftest import data_dir

    tables = os.path.join(data_dir(), "odd")
    r = published_metrics_summary(spark, tables).first()
    raw_rows = spark.read.parquet(os.path.join(tables, "raw_events.parquet"))
    assert r.total_events == raw_rows.count()
    assert sum(r.event_types.values()) == r.total_events


def test_results_do_not_follow_the_session_zone(spark):
    rows = [("1", "u", "x", "2025-01-01T23:30:00-0100"), ("2", "v", "x", "2025-01-01T00:30:00+0100"),
            ("3", "u", "y", "2025-03-09T02:30:00Z")]
    df = raw(spark, rows)

    def run():
        return (sorted(tuple(r) for r in ev.daily_metrics(df).collect()),
                sorted(tuple(r) for r in ev.hourly_event_counts(df).collect()),
                sorted(tuple(r) for r in ev.weekly_retention(df).collect()))

    before = spark.conf.get("spark.sql.session.timeZone")
    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc[0] == elsewhere[0] and utc[2] == elsewhere[2]
    assert [r[1:] for r in utc[1]] == [r[1:] for r in elsewhere[1]]
