"""Streaming jobs over a landing folder: restarts, late rows and re-sent events."""

from __future__ import annotations

import datetime as dt

from lodestar.operators import events as ev
from lodestar.streaming import events as se

RAW = "event_id string, user_id string, event_type string, timestamp string, session_id string, received_at timestamp"
ORDERS = "order_id bigint, customer_id bigint, order_date string, status string, updated_at timestamp"
DRAIN = {"availableNow": True}
R0 = dt.datetime(2025, 1, 1, 12)


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}")


def drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def canon(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


BATCH1 = [
    ("e1", "u1", "click", "2025-01-01T10:00:00Z", "s1", R0),
    ("e2", "u1", "click", "2025-01-01T10:50:00Z", "s1", R0),
    ("e3", None, "view", "junk", None, R0),
    ("e4", "u2", "", "2025-01-01T11:00:00Z", None, R0),
]
BATCH2 = [
    ("e1", "u1", "click", "2025-01-01T10:00:00Z", "s1", R0 + dt.timedelta(hours=3)),  # re-sent copy
    ("e5", "u1", "click", "2025-01-01T10:25:00Z", "s1", R0 + dt.timedelta(hours=3)),  # late: joins two sessions
    ("e6", "u3", "click", "2025-01-02T09:00:00+0530", None, R0 + dt.timedelta(hours=3)),
]


def run_twice(spark, tmp_path, start):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, BATCH1, RAW, landing, "b1")
    drain(start(se.read_event_stream(spark, landing), work))
    land(spark, BATCH2, RAW, landing, "b2")
    drain(start(se.read_event_stream(spark, landing), work))
    drain(start(se.read_event_stream(spark, landing), work))  # restart with nothing new
    return work


def batch_of_all(spark):
    return spark.createDataFrame(BATCH1 + BATCH2, RAW)


def test_stream_daily_metrics_equal_batch(spark, tmp_path):
    work = run_twice(spark, tmp_path, lambda s, w: se.start_daily_metrics(s, f"{w}/t", f"{w}/c", DRAIN))
    got = canon(se.read_daily_metrics(spark, f"{work}/t").collect())
    assert got == canon(ev.daily_metrics(batch_of_all(spark), exact=True).collect())


def test_state_is_kept_on_disk_and_the_session_stays_as_it_was(spark, tmp_path):
    before = spark.conf.get(se.STATE_PROVIDER_KEY, None)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, BATCH1, RAW, landing, "b1")
    query = se.start_approx_daily_users(se.read_event_stream(spark, landing), f"{work}/t", f"{work}/c", DRAIN)
    assert spark.conf.get(se.STATE_PROVIDER_KEY, None) == before
    drain(query)
    operators = query.recentProgress[0]["stateOperators"]
    assert operators and all(any(name.startswith("rocksdb") for name in o["customMetrics"]) for o in operators)


def test_stream_sessions_merge_late_events(spark, tmp_path):
    work = run_twice(spark, tmp_path, lambda s, w: se.start_sessions(s, f"{w}/slots", f"{w}/c", DRAIN, compact_every=1))
    got = canon(se.read_sessions(spark, f"{work}/slots").collect())
    assert got == canon(ev.inactivity_sessions(batch_of_all(spark)).collect())
    assert [r for r in got if r[0] == "u1"][0][3] == 4  # e1, e2, its copy and the late e5


def test_stream_dedup_passes_each_id_once(spark, tmp_path):
    start = lambda s, w: se.start_dedup(s, f"{w}/out", f"{w}/c", DRAIN)
    work = run_twice(spark, tmp_path, start)
    got = canon(se.read_deduplicated(spark, f"{work}/out").collect())
    assert [r[0] for r in got] == ["e1", "e2", "e3", "e4", "e5", "e6"]
    assert got[0][-1] == R0

    # As if the job had stopped after writing its last batch and before taking it down.
    last = max((p for p in (tmp_path / "work/c/commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    drain(start(se.read_event_stream(spark, str(tmp_path / "landing")), work))
    assert canon(se.read_deduplicated(spark, f"{work}/out").collect()) == got


def test_stream_dedup_keeps_the_earliest_copy_of_a_batch(spark, tmp_path):
    later = R0 + dt.timedelta(minutes=1)
    rows = [("e1", "late", "click", "t", None, later), ("e1", "early", "click", "t", "s", R0), ("e1", "early", "click", "t", None, R0),
            (None, "u", None, None, None, later), (None, "u", None, None, None, R0)]
    land(spark, rows, RAW, str(tmp_path / "landing"), "b1")
    drain(se.start_dedup(se.read_event_stream(spark, str(tmp_path / "landing")), str(tmp_path / "out"), str(tmp_path / "c"), DRAIN))
    got = canon(se.read_deduplicated(spark, str(tmp_path / "out")).collect())
    assert got == [("e1", "early", "click", "t", None, R0), (None, "u", None, None, None, R0)]


def test_stream_ingest_is_exactly_once(spark, tmp_path):
    work = run_twice(spark, tmp_path, lambda s, w: se.start_event_ingest(s, f"{w}/clean", f"{w}/bad", f"{w}/c", DRAIN))
    clean = spark.read.parquet(f"{work}/clean").collect()
    bad = spark.read.parquet(f"{work}/bad").collect()
    assert sorted(r.event_id for r in clean) == ["e1", "e1", "e2", "e5", "e6"]
    assert sorted((r.event_id, r.reason) for r in bad) == [("e3", "bad_timestamp"), ("e4", "missing_type")]


def test_stream_watermark_drops_late_hours(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    rows1 = [("a", "u", "x", "2025-01-01T10:10:00Z", None, R0), ("b", "u", "x", "2025-01-01T14:10:00Z", None, R0)]
    rows2 = [("c", "u", "x", "2025-01-01T10:20:00Z", None, R0), ("d", "u", "x", "2025-01-01T18:00:00Z", None, R0)]
    for name, rows in (("b1", rows1), ("b2", rows2)):
        land(spark, rows, RAW, landing, name)
        drain(se.start_hourly_counts(se.read_event_stream(spark, landing), f"{work}/out", f"{work}/c", DRAIN))
    got = {(r.hour_start, r.events) for r in spark.read.parquet(f"{work}/out").collect()}
    assert (dt.datetime(2025, 1, 1, 10), 1) in got  # the 10:20 row came after the watermark passed
