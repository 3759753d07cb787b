"""Warehouse models, incremental merges, history and data tests on small inputs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodestar.operators import history as hist
from lodestar.operators import quality as qa
from lodestar.operators import retail as rt
from lodestar.plans.colocated import fct_orders_colocated, fct_orders_tested_write
from lodestar.plans.warehouse import (
    customers_passthrough,
    customers_with_email,
    dim_customers,
    dim_products,
    fct_orders_full,
    stg_customers,
    warehouse_tests,
)

ORDERS = "order_id bigint, customer_id bigint, order_date string, status string, updated_at timestamp"
ITEMS = "order_id bigint, product_id bigint, quantity bigint, price decimal(18,2)"
CUSTOMERS = "customer_id bigint, first_name string, last_name string, email string, city string, state string, signup_date string"
EXTRACTS = CUSTOMERS + ", extracted_at timestamp"
T = dt.datetime(2025, 1, 1)


def canon(df):
    """Rows of ``df`` in a fixed order that tolerates NULLs."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def fact(spark, orders, items):
    return rt.fct_orders(rt.stg_orders(spark.createDataFrame(orders, ORDERS)), spark.createDataFrame(items, ITEMS))


def test_order_amount_cases(spark):
    orders = [
        (1, 10, "2024-03-01", "NEW", T),
        (2, 10, "2024-03-01", "NEW", T), (2, 10, "2024-03-01", "NEW", T),  # raw order present twice
        (3, 10, "2024-03-01", "NEW", T),
        (4, 10, "2024-03-01", "NEW", T),
        (5, 10, "2024-03-01", "NEW", T),                                       # no lines
    ]
    items = [
        (1, 1, 2, Decimal("10.00")), (1, 2, 1, Decimal("5.50")),
        (2, 1, 2, Decimal("10.00")), (2, 2, 1, Decimal("5.50")),
        (3, 1, 1, None),
        (4, 1, -1, Decimal("3.00")),
        (99, 1, 1, Decimal("1.00")),                                           # orphan line
    ]
    enriched = rt.orders_enriched(rt.stg_orders(spark.createDataFrame(orders, ORDERS)), spark.createDataFrame(items, ITEMS))
    got = {r.order_id: (r.order_amount, r.order_amount_cents) for r in enriched.collect()}
    assert got == {
        1: (Decimal("25.50"), Decimal("2550.00")),
        2: (Decimal("51.00"), Decimal("5100.00")),
        3: (None, None),
        4: (Decimal("-3.00"), Decimal("-300.00")),
    }
    assert [r.order_id for r in qa.negative_amounts(fact(spark, orders, items)).collect()] == [4]


def test_order_dates_parse_strictly(spark):
    texts = ["2025-03-04", "2025-03-04 10:11:12", "2025-3-4", "03/04/2025", "20250304", "2025-02-30", "", None,
             "2031-01-01", "2025-03-04T10:11:12"]
    df = spark.createDataFrame([(i, 1, t, "NEW", T) for i, t in enumerate(texts)], ORDERS)
    got = [r.order_date for r in rt.stg_orders(df).orderBy("order_id").collect()]
    assert got == [dt.date(2025, 3, 4), dt.date(2025, 3, 4), None, None, None, None, None, None,
                   dt.date(2031, 1, 1), None]


def _extract(spark, rows):
    return spark.createDataFrame(rows, EXTRACTS)


def test_history_cases(spark):
    # Customers, names and addresses below are made up for the test.
    t1, t2 = dt.datetime(2025, 1, 6, 2), dt.datetime(2025, 1, 13, 2)
    run1 = [
        (1, "Ann", "L", "a@x.com", "Oslo", "NO", "2020-01-01", t1),
        (2, "Bob", "L", "B@x.com", "Rome", "IT", "2020-01-01", t1),
        (3, "Cid", "L", "c@x.com", "Lima", "PE", "2020-01-01", t1),
        (4, "Dee", "L", "d@x.com", "Kyiv", "UA", "2020-01-01", t1),
        (5, "Eve", "L", "e@x.com", "Bern", "CH", "2020-01-01", t1),
    ]
    run2 = [
        (1, "Ann", "L", "a@x.com", "Bergen", "NO", "2020-01-01", t2),   # city changes
        (2, "Bob", "L", "b@x.com", "Rome", "IT", "2020-01-01", t2),     # email changes case
        (3, "Cy", "L", "c@x.com", "Lima", "PE", "2020-01-01", t2),      # first name only
        (4, "Dee", "L", None, "Kyiv", "UA", "2020-01-01", t2),          # email becomes NULL
        (6, "Fay", "L", "f@x.com", "Nice", "FR", "2020-01-01", t2),     # new customer
        (6, "Fay", "L", "f@x.com", "Nice", "FR", "2020-01-01", t2),     # exact repeat
        (7, "Gus", "L", "g@x.com", "Pisa", "IT", "2020-01-01", t2),     # conflicting rows: skipped
        (7, "Gus", "L", "g@y.com", "Pisa", "IT", "2020-01-01", t2),
    ]
    history = hist.build_history(_extract(spark, run1 + run2))
    rows = {(r.customer_id, r.valid_from): r for r in history.collect()}
    assert rows[(1, t1)].valid_to == t2 and rows[(1, t2)].city == "Bergen" and rows[(1, t2)].valid_to is None
    assert rows[(2, t1)].valid_to == t2 and rows[(2, t2)].email == "b@x.com"
    assert rows[(3, t1)].valid_to is None and rows[(3, t1)].first_name == "Cid" and (3, t2) not in rows
    assert rows[(4, t1)].valid_to == t2 and rows[(4, t2)].email is None
    assert rows[(5, t1)].valid_to is None
    assert rows[(6, t2)].valid_to is None
    assert not any(k[0] == 7 for k in rows)
    assert history.select("scd_id").distinct().count() == history.count()
    assert [(r.customer_id, r.extracted_at) for r in hist.skipped_keys(_extract(spark, run1 + run2)).collect()] == [(7, t2)]


def test_history_batch_equals_run_by_run_merge(spark):
    import random

    rnd = random.Random(11)
    runs = [dt.datetime(2025, 1, 6, 2) + dt.timedelta(days=7 * i) for i in range(6)]
    rows = []
    for t in runs:
        for key in rnd.sample(range(20), 12):
            rows.append((key, "N" + str(rnd.randint(0, 1)), "L", rnd.choice(["a@x", "A@x", None]),
                         rnd.choice(["X", "Y"]), rnd.choice(["S", None]), "2020-01-01", t))
            if rnd.random() < 0.1:
                rows.append(rows[-1])
    extracts = _extract(spark, rows)
    batch = canon(hist.build_history(extracts))
    state = None
    for t in runs:
        run_rows = extracts.where(F.col("extracted_at") == F.lit(t)).drop("extracted_at")
        state = hist.merge_run(state, run_rows, t)
        state = spark.createDataFrame(state.collect(), state.schema)
        again = hist.merge_run(state, run_rows, t)
        assert canon(again) == canon(state)
    assert canon(state) == batch
    opens = hist.current_versions(state).groupBy("customer_id").count().where("count > 1").count()
    assert opens == 0


def test_attributes_at_order_time(spark):
    t1, t2 = dt.datetime(2025, 1, 6, 2), dt.datetime(2025, 1, 13, 2)
    history = hist.build_history(_extract(spark, [
        (1, "A", "L", "a", "Oslo", "NO", "x", t1), (1, "A", "L", "a", "Bergen", "NO", "x", t2)]))
    orders = spark.createDataFrame([(10, 1, dt.datetime(2025, 1, 1)), (11, 1, t1), (12, 1, dt.datetime(2025, 2, 1)),
                                    (13, 2, t2)], "order_id bigint, customer_id bigint, updated_at timestamp")
    got = {r.order_id: (r.city, r.found) for r in hist.attributes_at(orders, history).collect()}
    assert got == {10: (None, False), 11: ("Oslo", True), 12: ("Bergen", True), 13: (None, False)}


def test_freshness_thresholds(spark):
    as_of = dt.datetime(2025, 5, 10)
    expected = {24: "pass", 25: "warn", 48: "warn", 49: "error"}
    for hours, status in expected.items():
        df = spark.createDataFrame([(as_of - dt.timedelta(hours=hours),)], "updated_at timestamp")
        r = qa.source_freshness(df, "updated_at", "2025-05-10 00:00:00", "raw_orders").first()
        assert (r.status, r.age_seconds) == (status, hours * 3600)
    empty = spark.createDataFrame([], "updated_at timestamp")
    r = qa.source_freshness(empty, "updated_at", "2025-05-10 00:00:00", "raw_orders").first()
    assert (r.max_loaded_at, r.age_seconds, r.status) == (None, None, "error")


def test_checks_ignore_nulls_and_report_repeats(spark):
    dim = spark.createDataFrame([(1,), (1,), (None,), (2,)], "customer_id bigint")
    fct = spark.createDataFrame([(10, 1, Decimal("1.00")), (11, 3, Decimal("-1.00")), (12, None, None)],
                                "order_id bigint, customer_id bigint, order_amount decimal(38,2)")
    report = {r.test_name: r.failures for r in qa.test_report(qa.warehouse_test_suite(dim, fct, dim)).collect()}
    assert report == {
        "not_null_dim_customers_customer_id": 1,
        "not_null_fct_orders_order_id": 0,
        "unique_dim_customers_customer_id": 1,
        "unique_fct_orders_order_id": 0,
        "relationships_fct_orders_customer_id": 1,
        "no_negative_order_amount": 1,
    }


def test_latest_version_tie_breaks(spark):
    later = T + dt.timedelta(days=1)
    df = spark.createDataFrame([
        (1, 5, "2025-01-01", "NEW", T), (1, 5, "2025-01-01", "SHIPPED", later), (1, 6, "2025-01-01", "CANCELLED", later),
        (2, 5, "2025-01-01", "NEW", None), (2, 5, "2025-01-01", None, T),
    ], ORDERS)
    got = {r.order_id: (r.status, r.customer_id) for r in rt.latest_order_versions(df).collect()}
    assert got == {1: ("SHIPPED", 5), 2: (None, 5)}


def test_freshness_as_of_does_not_follow_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1,)], "x int").select(F.timestamp_seconds(F.lit(1746835200 - 3600)).alias("updated_at"))
        r = qa.source_freshness(df, "updated_at", "2025-05-10 00:00:00", "raw_orders").first()
        assert r.age_seconds == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_models_can_be_read_by_name(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (stg_customers, customers_with_email, customers_passthrough, dim_customers, dim_products):
        rows = job(spark, tables)
        assert spark.table(job.__name__).count() == rows.count() > 0


def test_bucketed_tables_build_the_fact_without_a_shuffle(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = fct_orders_colocated(spark, tables)
    # As for large tables, which Spark does not broadcast.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert canon(found) == canon(fct_orders_full(spark, tables))
    assert spark.table("bucketed_orders").count() == spark.read.parquet(f"{tables}/raw_orders.parquet").count()


def test_checks_during_the_write_agree_with_the_suite(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    suite = {r.test_name: (r.failures, r.status) for r in warehouse_tests(spark, tables).collect()}
    found = {r.test_name: (r.failures, r.status) for r in fct_orders_tested_write(spark, tables).collect()}
    assert len(found) == 2 and found.items() <= suite.items() and max(found.values())[0] > 0
