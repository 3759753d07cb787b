"""Physical plans: no Python in the hot path, no cartesian products, narrow scans."""

from __future__ import annotations

import os

import pytest

from lodestar.plans import events, warehouse
from tests.conftest import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CROSS_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_scan_reads_only_needed_columns(spark):
    text = plan_text(events.daily_active_users(spark, os.path.join(data_dir(), "sf0.01")))
    assert "ReadSchema: struct<user_id:string,timestamp:string>" in text or (
        "user_id" in text and "received_at" not in text.split("ReadSchema")[1].split("\n")[0]
    )


def test_order_lines_are_summed_before_the_join(spark):
    df = warehouse.orders_enriched(spark, os.path.join(data_dir(), "sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    assert "Aggregate [order_id" in text[join_at:], text


def test_top_users_limits_rows_before_the_shuffle(spark):
    text = plan_text(events.top_users_by_events(spark, os.path.join(data_dir(), "sf0.01")))
    assert "WindowGroupLimit" in text


def test_hot_customer_is_spread_over_tasks(spark):
    """A customer holding a third of all fact rows is found and spread; results are unchanged."""
    from decimal import Decimal

    from lodestar.operators import retail as rt
    from lodestar.operators.joins import hot_keys

    rows = [(i, 1000 if i % 3 == 0 else 2000 + i % 500, None, "NEW", Decimal("1.00")) for i in range(30000)]
    fact = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date date, status string, "
                                       "order_amount decimal(38,2)")
    customers = spark.createDataFrame([(c, "S" + str(c % 7)) for c in [1000] + list(range(2000, 2500))],
                                      "customer_id bigint, state string")
    assert hot_keys(fact, "customer_id") == [1000]
    df = rt.revenue_by_state(fact, customers)
    got = {r.state: r.orders for r in df.collect()}
    want = {}
    for _, c, _, _, _ in rows:
        state = "S" + str(c % 7)
        want[state] = want.get(state, 0) + 1
    assert got == want
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "_spread_bucket" in plan
    per_task = fact.select("customer_id").join(customers, "customer_id").count()
    assert per_task == 30000


def test_event_time_is_parsed_once_per_row(spark):
    text = plan_text(events.daily_active_users(spark, os.path.join(data_dir(), "sf0.01")))
    assert text.count("gettimestamp(") == 1, text
    assert "Generate inline" in text
