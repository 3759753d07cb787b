"""Scheduled runs: stops, repeats, and agreement with the tables built in one go."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pytest
from lodestar.plans import schedule
from lodestar.plans.warehouse import fct_orders_set_aside
from lodestar.sources.tables import SCHEMAS, load_table


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return folder, [load_table(spark, folder, name) for name in ("customer_extracts", "raw_customers", "order_feed", "raw_order_items")]


def test_history_and_fact_are_brought_up_to_date_together(spark, scratch, monkeypatch):
    both_started = threading.Barrier(2, timeout=60)

    def waits(step):
        def run(*args, **kwargs):
            both_started.wait()
            return step(*args, **kwargs)
        return run

    for name in ("update_history", "incremental_fact_run"):
        monkeypatch.setattr(schedule, name, waits(getattr(schedule, name)))
    names = ("customer_extracts", "raw_customers", "raw_orders", "raw_order_items")
    extracts, customers, orders, items = (spark.createDataFrame([], SCHEMAS[name]) for name in names)
    schedule.warehouse_run(extracts, customers, orders, items, scratch, dt.datetime(2025, 1, 6, 3))
    assert schedule.run_reports(spark, scratch).first().fact_rows == 0
