"""Laws of the approximate reports and of reruns, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lodestar.operators import journeys
from lodestar.operators.events import timed_events
from lodestar.plans import events, warehouse
from lodestar.sources.tables import load_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_users_within_15_percent(spark, folder):
    tables = os.path.join(data_dir(), folder)
    approx = events.approx_unique_users_daily(spark, tables)
    exact = events.daily_active_users(spark, tables)
    rows = approx.join(exact, "event_date").collect()
    assert rows and all(abs(r.approx_users - r.active_users) <= 0.15 * r.active_users for r in rows)
    assert all(r.events == r["events"] for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_job_estimates_within_15_percent(spark, folder):
    tables = os.path.join(data_dir(), folder)
    keys = [F.col("event_date").eqNullSafe(F.col("d")), F.col("event_type").eqNullSafe(F.col("t"))]
    job = events.daily_event_metrics_job(spark, tables)
    exact = events.daily_event_metrics_exact(spark, tables).select(
        F.col("event_date").alias("d"), F.col("event_type").alias("t"), F.col("event_count").alias("n"),
        F.col("unique_users").alias("u"))
    rows = job.join(exact, keys[0] & keys[1]).collect()
    assert len(rows) == exact.count() == job.count()
    assert all(r.event_count == r.n and abs(r.unique_users - r.u) <= 0.15 * r.u for r in rows)
    ordered = [(r.event_date, r.event_type) for r in job.collect()]
    def key(p):
        return (p[0] is not None, p[0] or "", p[1] is not None, p[1] or "")
    assert ordered == sorted(ordered, key=key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_buyers_estimate_within_15_percent(spark, folder):
    tables = os.path.join(data_dir(), folder)
    approx = warehouse.approx_distinct_buyers_daily(spark, tables)
    orders = warehouse.stg_orders(spark, tables).where("order_date IS NOT NULL")
    exact = orders.groupBy("order_date").agg(F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, "order_date").collect()
    assert len(rows) == exact.count()
    assert all(r.order_rows == r.n and abs(r.approx_buyers - r.exact) <= 0.15 * r.exact for r in rows)


def _rank_ok(values, q, got, tolerance):
    n = len(values)
    ranks = [i for i, v in enumerate(sorted(values), 1) if v == got]
    return any(abs(rank - q * n) <= tolerance * n + 1 for rank in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_rank_error(spark, folder):
    tables = os.path.join(data_dir(), folder)
    r = events.approx_events_per_user_quantiles(spark, tables).first()
    counts = [x.c for x in spark.read.parquet(os.path.join(tables, "raw_events.parquet"))
              .where("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect()]
    assert r.users == len(counts) and r.max_events == max(counts)
    assert r.p50 <= r.p90 <= r.p99 <= r.max_events
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert _rank_ok(counts, q, v, 0.01)
    a = warehouse.approx_order_amount_quantiles(spark, tables).first()
    amounts = [x.order_amount for x in warehouse.build_fact(spark, tables).where("order_amount IS NOT NULL").collect()]
    assert a.n_amounts == len(amounts)
    for q, v in ((0.5, a.p50), (0.9, a.p90), (0.99, a.p99)):
        assert _rank_ok(amounts, q, v, 0.01)


def test_backfill_rerun_leaves_the_same_rows(spark, tmp_path):
    tables = os.path.join(data_dir(), "odd")
    target = str(tmp_path / "events")
    once = sorted(map(tuple, events.events_partitioned_backfill(spark, tables, target).collect()), key=str)
    twice = sorted(map(tuple, events.events_partitioned_backfill(spark, tables, target).collect()), key=str)
    assert once == twice


def test_backfilled_table_prunes_dates(spark, tmp_path):
    tables = os.path.join(data_dir(), "odd")
    target = str(tmp_path / "events")
    events.events_partitioned_backfill(spark, tables, target)
    days = events.read_backfilled_events(spark, target, "2025-02-01", "2025-02-07")
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters")[1][:200]
    got = {r.event_date.isoformat() for r in days.select("event_date").distinct().collect()}
    assert got and all("2025-02-01" <= d <= "2025-02-07" for d in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unconverted_users_within_5_percent(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    kinds = ("page_view", "add_to_cart", "purchase")
    timed = timed_events(load_table(spark, tables, "raw_events"), ["user_id", "event_type"])
    held = {(r.event_date - dt.timedelta(days=r.event_date.weekday()), r.event_type, r.user_id)
            for r in timed.where(F.col("event_type").isin(*kinds) & F.col("user_id").isNotNull()).collect()}
    found = {r.week: r[1:] for r in events.unconverted_users(spark, tables).collect()}
    assert set(found) == {week for week, _, _ in held}
    for week, got in found.items():
        reach = {kind: {u for w, k, u in held if k == kind and 0 <= (week - w).days < 28} for kind in kinds}
        viewed, carted, bought = (reach[kind] for kind in kinds)
        exact = [len(x) for x in (viewed, carted, bought, viewed - bought, carted - bought)]
        assert all(abs(a - b) <= 0.05 * len(viewed | carted | bought) for a, b in zip(got, exact, strict=True)), week


def test_user_sets_can_be_added_day_by_day(spark, scratch):
    rows = [(f"u{i % 40}", kind, f"2025-01-{day:02d}T10:00:00Z") for day in (6, 7, 14) for i, kind in enumerate(["page_view"] * 60 + ["purchase"] * day)]
    raw = spark.createDataFrame(rows, "user_id string, event_type string, timestamp string")
    early = events.add_user_sets(raw.where("timestamp < '2025-01-07'"), scratch).count()
    sets = events.add_user_sets(raw.where("timestamp >= '2025-01-07'"), scratch)
    assert sets.count() == early + 4
    once = journeys.unconverted_users(journeys.daily_user_sets(raw)).orderBy("week").collect()
    twice = journeys.unconverted_users(events.add_user_sets(raw, scratch)).orderBy("week").collect()
    assert once == twice and [r.viewed_not_bought for r in once] == [33, 26] and once[0].carted_not_bought == 0
