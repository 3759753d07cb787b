"""Readers and writers: JSON Lines events, the metrics store, seeds and versioned tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from lodestar.operators.events import daily_metrics
from lodestar.plans.events import run_event_job
from lodestar.sources.events_jsonl import read_raw_events
from lodestar.sources.metrics_store import load_metrics, metrics_json_lines
from lodestar.sources.seeds import load_seed_csv, store_seed
from lodestar.sources.events_jsonl import salvage_events
from lodestar.sources.versioned import VersionedTable

# A made-up log: a repeated delivery, an offset that moves the UTC date, an anonymous user and a time that is none.
SAMPLE = [
    {"event_id": "k-7", "user_id": "u90", "event_type": "search", "timestamp": "2024-11-03T00:20:00+0130"},
    {"event_id": "k-7", "user_id": "u90", "event_type": "search", "timestamp": "2024-11-03T00:20:00+0130"},
    {"event_id": "k-8", "user_id": None, "event_type": "search", "timestamp": "2024-11-02T05:00:00Z"},
    {"event_id": "k-9", "user_id": "u91", "event_type": "chat_open", "timestamp": "2024-11-04T08:15:30Z"},
    {"event_id": "k-10", "user_id": "u92", "event_type": None, "timestamp": "soon"},
]


def write_jsonl(path, rows):
    path.write_text("\n".join(json.dumps(r) for r in rows) + "\n", encoding="utf-8")


def test_event_job_writes_one_sorted_file_and_publishes(spark, tmp_path):
    log = tmp_path / "events.jsonl"
    write_jsonl(log, SAMPLE)
    out, root = tmp_path / "out", tmp_path / "bucket"
    for _ in range(2):  # a rerun replaces the output
        published = run_event_job(spark, str(log), str(out), str(root), "metrics/daily", input_format="json")
    assert published.endswith("metrics/daily/metrics_by_day.jsonl")
    parts = [p for p in (out / "metrics_by_day").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    lines = [json.loads(x) for x in (root / "metrics" / "daily" / "metrics_by_day.jsonl").read_text().splitlines()]
    assert [(d.get("event_date"), d.get("event_type"), d["event_count"]) for d in lines] == [
        (None, None, 1),
        ("2024-11-02", "search", 3),
        ("2024-11-04", "chat_open", 1),
    ]


def test_reading_json_events_needs_no_inference(spark, tmp_path):
    log = tmp_path / "e.jsonl"
    write_jsonl(log, SAMPLE[:1])
    df = read_raw_events(spark, str(log), "json")
    assert df.schema.simpleString().startswith("struct<event_id:string,user_id:string")
    assert df.first().session_id is None


def test_metrics_store_roundtrip_with_blank_lines(spark, tmp_path):
    events = spark.createDataFrame([(e["event_id"], e["user_id"], e["event_type"], e["timestamp"], None, dt.datetime(2026, 1, 1))
                                    for e in SAMPLE], "event_id string, user_id string, event_type string, timestamp string, session_id string, received_at timestamp")
    lines = [r.line for r in metrics_json_lines(daily_metrics(events)).collect()]
    assert all(list(json.loads(x)) == ["event_count", "event_date", "event_type", "unique_users"] for x in lines)
    folder = tmp_path / "store"
    folder.mkdir()
    (folder / "part-0.json").write_text("\n\n".join(lines) + "\n   \n\n" + '{"event_date": "2026-02-01"}\n')
    got = load_metrics(spark, str(folder)).collect()
    assert len(got) == len(lines) + 1
    assert ("2026-02-01", None, 0, 0) in [tuple(r) for r in got]


def test_metrics_store_missing_and_malformed(spark, tmp_path):
    assert load_metrics(spark, str(tmp_path / "nowhere")).count() == 0
    bad = tmp_path / "bad"
    bad.mkdir()
    # A deliberately corrupted store, made up for the test.
    (bad / "part-0.json").write_text('{"event_date": "2026-01-01", "event_count": 1}\nthis is not json\n')
    with pytest.raises((Py4JJavaError, PySparkException)):
        load_metrics(spark, str(bad)).collect()


def test_seed_csv_loads_and_replaces(spark, tmp_path):
    csv = tmp_path / "order_status.csv"
    csv.write_text("status,description\nNEW,Placed\nSHIPPED,Sent\nCANCELLED,Stopped\n")
    seed = load_seed_csv(spark, str(csv))
    stored = store_seed(seed, str(tmp_path / "table"))
    stored = store_seed(seed, str(tmp_path / "table"))
    assert sorted(r.status for r in stored.collect()) == ["CANCELLED", "NEW", "SHIPPED"]


def test_seed_tells_empty_from_missing(spark, tmp_path):
    (tmp_path / "seed.csv").write_text('status,description\n"",Empty\n,Missing\nNEW,""\n')
    assert [tuple(r) for r in load_seed_csv(spark, str(tmp_path / "seed.csv")).collect()] == [("", "Empty"), (None, "Missing"), ("NEW", "")]


def test_broken_log_lines_are_set_aside(spark, tmp_path):
    # Made up for the test: whole lines, blank ones, and lines that break off or run into each other.
    whole = ['{"event_id": "a", "received_at": "2025-01-02T03:04:05.000006Z", "user_id": null}', '{"event_id": "b", "received_at": "soon", "more": [1]}  ', "{}"]
    broken = ['{"event_id": "c\\"\\u00e9", "user_id": "u', '{"event_id": "d', "junk", '{"event_id": "e"} {"event_id": "f"}', '["event_id"]', '{"event_id": "g", "x": "\\', '{"event_id": "g", "x": "\\']
    (tmp_path / "log.jsonl").write_text("\n \n".join(whole + broken))
    events, rest = salvage_events(spark, str(tmp_path / "log.jsonl"), str(tmp_path / "out"))
    assert sorted((r.event_id or "", r.received_at is not None) for r in events.collect()) == [("", False), ("a", True), ("b", False)]
    shown = ['c"é', None, None, "e", None, "g", "g"]
    assert sorted(map(str, map(tuple, rest.collect()))) == sorted(map(str, zip(shown, broken)))


def test_versioned_table_ignores_unfinished_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    table.write(spark.createDataFrame([(1,)], "x int"), run_id="a")
    assert table.write(spark.createDataFrame([(2,)], "x int"), run_id="a") is None
    (tmp_path / "t" / "v=00000002").mkdir()  # a run that stopped before committing
    assert [r.x for r in table.read().collect()] == [1]
    assert table.write(spark.createDataFrame([(3,)], "x int")) == 3
    assert [r.x for r in table.read().collect()] == [3]


def test_json_lines_for_any_frame(spark):
    from lodestar.sources.metrics_store import json_lines

    df = spark.createDataFrame([("é", None, 2)], "b string, a string, c int")
    assert json_lines(df).first().line == '{"a":null,"b":"é","c":2}'


def test_runs_count_only_with_their_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.write(spark.range(1), run_id=["a", "b"])
    # A stop while the second version was written: its runs are noted, its rows are not committed.
    table.write(spark.range(2), run_id="c")
    os.remove(f"{scratch}/t/v=00000002/_SUCCESS")
    assert table.runs() == ["a", "b"] and table.read().count() == 1
    table.write(spark.range(3), run_id="c")
    assert table.runs() == ["a", "b", "c"] and table.read().count() == 3


def test_stored_lines_must_be_objects(spark, tmp_path):
    file = tmp_path / "metrics.jsonl"
    file.write_text('\n{"event_date": "2024-11-02", "event_count": 3}\n  \n')
    assert [(r.event_date, r.event_count, r.unique_users) for r in load_metrics(spark, str(file)).collect()] == [("2024-11-02", 3, 0)]
    for line in ("[]", '[{"event_count": 1}]', "7", "{", '{"event_count": 1} garbage', '{"event_count": 1}{"event_count": 2}',
                 '{"event_count": 1}, {"event_count": 2}', '{"event_count": 1}], [{}', '{"event_count": "many"}'):
        file.write_text(line + "\n")
        with pytest.raises((PySparkException, Py4JJavaError)):
            load_metrics(spark, str(file)).collect()
