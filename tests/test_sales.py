"""Sales reports and audits of the order fact, worked out by hand on small tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from itertools import combinations

from lodestar.operators import baskets as bk
from lodestar.operators import events as ev
from lodestar.operators import retail as rt
from lodestar.plans.warehouse import fct_orders_set_aside, sales_dashboard

ORDERS = "order_id bigint, customer_id bigint, order_date string, status string, updated_at timestamp"
ITEMS = "order_id bigint, product_id bigint, quantity bigint, price decimal(18,2)"
FACT = "order_id bigint, customer_id bigint, order_date date, status string, order_amount decimal(38,2)"
T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dashboard_counts_every_order_and_line_once(spark):
    orders = spark.createDataFrame([
        (1, 7, "2025-01-05", "NEW", T1), (1, 7, "2025-01-05", "SHIPPED", T2),
        (2, 7, "2025-01-09", "SHIPPED", T1), (3, None, "junk", None, None), (4, 8, "2025-01-01", "NEW", T1),
    ], ORDERS)
    items = spark.createDataFrame([
        (1, 50, 2, Decimal("3.00")), (1, 50, 2, Decimal("3.00")), (1, 51, 1, None),
        (2, 51, None, Decimal("9.00")), (3, 99, 1, Decimal("4.00")), (5, 50, 1, Decimal("1.00")),
    ], ITEMS)
    customers = spark.createDataFrame([(7, "NY"), (7, "CA"), (7, None)], "customer_id bigint, state string")
    products = spark.createDataFrame([(50, "home"), (50, "home"), (51, "home"), (51, None)], "product_id bigint, category string")
    january = dt.date(2025, 1, 1)
    assert rows(rt.sales_dashboard(orders, items, customers, products)) == sorted([
        (january, "NY", "home", "SHIPPED", 2, 1, 5, Decimal("12.00")),
        (None, None, None, None, 1, 0, 1, Decimal("4.00")),
    ], key=repr)


def test_statuses_with_and_without_orders(spark):
    orders = spark.createDataFrame([(1, 1, None, "NEW", T1), (1, 1, None, "new", T2), (2, 1, None, None, T1), (3, 1, None, "", T1)], ORDERS)
    lookup = spark.createDataFrame([("NEW", 'placed, "unpaid"'), ("new", "odd")], "status string, description string")
    assert rows(rt.orders_by_status(orders, lookup)) == sorted(
        [("NEW", 'placed, "unpaid"', 0), ("new", "odd", 1), (None, None, 1), ("", None, 1)], key=repr)


def test_pairs_in_small_and_very_large_baskets(spark):
    contents = {1: range(2 * bk.TILE + 5), 2: [1, 2], 3: [2], 4: [2, 1, 3]}
    items = spark.createDataFrame([(o, p, q, None) for o, ps in contents.items() for p in ps for q in (1, 2)]
                                  + [(3, 1, -1, None), (3, 3, None, None), (5, None, 1, None)], ITEMS)
    want = {}
    for products in contents.values():
        for pair in combinations(sorted(products), 2):
            want[pair] = want.get(pair, 0) + 1
    bought = bk.baskets(items)
    assert {(r.a, r.b): r.together for r in bk.pair_counts(bought).collect()} == want
    first = bk.bought_together(bought).where("product_id = 1").orderBy("rank").collect()
    assert [(r.other_id, r.together) for r in first] == [(2, 3), (3, 2), (0, 1), (4, 1), (5, 1)]
    assert first[0].confidence == 1 and first[0].lift == 1
    assert bk.bought_together(bk.baskets(items.where("quantity < 0"))).count() == 0


def test_orders_set_aside_by_each_delivery(spark, scratch):
    first, second, third = (dt.datetime(2025, 1, day) for day in (13, 20, 27))
    spark.createDataFrame([
        (1, 1, "2025-01-10", "NEW", T1, first), (1, 1, "2025-01-10", "SHIPPED", T2, first),
        (2, 1, "2025-01-11", "NEW", T1, second), (2, 1, "2025-01-12", "NEW", T1, second), (2, 1, "2025-01-12", "NEW", T1, second),
        (3, 1, "2025-01-10", "NEW", T1, third),
    ], ORDERS + ", delivered_at timestamp").write.parquet(f"{scratch}/order_feed.parquet")
    spark.createDataFrame([(n, 1, 1, Decimal(1)) for n in (1, 2, 3)], ITEMS).write.parquet(f"{scratch}/raw_order_items.parquet")
    assert rows(fct_orders_set_aside(spark, scratch)) == sorted(
        [(second, 1, 2), (second, 2, 2), (third, 1, 2), (third, 2, 2)], key=repr)


def test_metrics_before_and_after_late_arrivals(spark):
    at = lambda day, hour: dt.datetime(2025, 1, day, hour)
    raw = spark.createDataFrame([
        ("a", "u1", "click", "2025-01-01T10:00:00Z", None, at(1, 11)), ("b", "u1", "click", "2025-01-01T10:00:00Z", None, at(2, 0)),
        ("c", "u2", "click", "2025-01-01T23:00:00Z", None, at(3, 0)), ("d", None, None, "2025-01-01T23:00:00-02", None, at(3, 0)),
        ("e", "u1", "click", "junk", None, at(1, 0)),
    ], "event_id string, user_id string, event_type string, timestamp string, session_id string, received_at timestamp")
    assert rows(ev.metrics_restatements(raw)) == [(dt.date(2025, 1, 1), "click", 1, 1, 3, 2), (dt.date(2025, 1, 2), None, 0, 0, 1, 0)]


def test_the_dashboard_table_is_replaced_in_place(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = lambda df: {os.path.dirname(os.path.dirname(name)) for name in df.inputFiles()}
    first, second = sales_dashboard(spark, tables), sales_dashboard(spark, tables)
    assert folder(first) == folder(second) and set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert spark.table("sales_dashboard").count() == first.count()
