"""Event, order and product reports, worked out by hand on small tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lodestar.operators import events as ev
from lodestar.operators import retail as rt
from lodestar.operators.ordering import number_rows

ORDERS = "order_id bigint, customer_id bigint, order_date string, status string, updated_at timestamp"
ITEMS = "order_id bigint, product_id bigint, quantity bigint, price decimal(18,2)"
FACT = "order_id bigint, customer_id bigint, order_date date, status string, order_amount decimal(38,2)"
EVENTS = "event_id string, user_id string, event_type string, timestamp string, session_id string, received_at timestamp"
JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def fact(spark):
    """Order 1 changed its status, order 2 its customer; order 3 has no date, order 4 no status."""
    return spark.createDataFrame([
        (1, 7, dt.date(2025, 1, 5), "NEW", Decimal("10.00")), (1, 7, dt.date(2025, 1, 5), "SHIPPED", Decimal("10.00")),
        (2, 7, FEB, "SHIPPED", Decimal("5.50")), (2, 8, FEB, "SHIPPED", None),
        (3, 7, None, "NEW", Decimal("4.00")), (4, None, FEB, None, Decimal("1.00")),
    ], FACT)


def test_revenue_by_day_month_and_customer(spark):
    day = dt.date(2025, 1, 5)
    ten, part, one = Decimal("10.00"), Decimal("5.50"), Decimal("1.00")
    assert rows(rt.daily_revenue(fact(spark))) == sorted(
        [(day, "NEW", 1, ten), (day, "SHIPPED", 1, ten), (FEB, "SHIPPED", 1, part), (FEB, None, 1, one)], key=repr)
    assert rows(rt.monthly_revenue_rollup(fact(spark))) == sorted([
        (2, JAN, "NEW", 1, ten), (2, JAN, "SHIPPED", 1, ten), (2, FEB, "SHIPPED", 2, part), (2, FEB, None, 1, one),
        (1, JAN, None, 2, Decimal("20.00")), (1, FEB, None, 3, Decimal("6.50")), (0, None, None, 5, Decimal("26.50")),
    ], key=repr)
    assert rows(rt.customer_order_summary(fact(spark))) == [(7, 3, Decimal("29.50"), day, FEB), (8, 1, None, FEB, FEB)]


def test_products_count_once_however_often_listed(spark):
    items = spark.createDataFrame([
        (1, 50, 2, Decimal("3.00")), (1, 50, 2, Decimal("3.00")), (2, 51, 1, None), (2, 52, None, Decimal("1.00")), (3, 99, 1, Decimal("4.00")),
    ], ITEMS)
    listed = [(50, "mug", "home"), (50, "mug", "home"), (51, "hat", "wear"), (52, "cap", "wear"), (53, "cup", "home")]
    products = spark.createDataFrame(listed, "product_id bigint, product_name string, category string")
    assert rows(rt.revenue_by_category(items, products)) == [("home", 2, 4, Decimal("12.00")), ("wear", 2, 1, Decimal("0.00"))]
    best = rows(rt.top_products_by_revenue(items, products, k=1))
    assert best == [("home", 1, 50, "mug", Decimal("12.00")), ("wear", 1, 51, "hat", Decimal("0.00"))]


def test_orders_and_lines_without_each_other(spark):
    orders = spark.createDataFrame([(1, 7, None, "NEW", None), (2, 7, None, "new", None), (2, 7, None, None, None)], ORDERS)
    lines = [(1, 50, 1, Decimal("1.00")), (9, 50, 1, Decimal("1.00")), (9, 50, 1, Decimal("1.00")), (None, 51, 1, None)]
    items = spark.createDataFrame(lines, ITEMS)
    assert rows(rt.orders_without_lines(orders, items)) == [(2, 2)]
    assert rows(rt.orphan_order_items(orders, items)) == sorted(lines[1:], key=repr)
    statuses = spark.createDataFrame([("NEW", "just placed"), ("LOST", "never found")], "status string, description string")
    assert rows(rt.order_status_lookup(orders, statuses)) == sorted(
        [(1, "NEW", "just placed", True), (2, "new", None, False), (2, None, None, False)], key=repr)


def test_client_sessions_and_types(spark):
    log = spark.createDataFrame([
        ("a", "u1", "click", "2025-01-01T10:00:00Z", "s1", None), ("b", "u1", "Click", "2025-01-01T10:05:30+0100", "s1", None),
        ("c", None, None, "junk", "s1", None), ("d", "u2", "", "junk", "s2", None), ("e", "u3", "click", "2025-01-01T10:00:00Z", None, None),
    ], EVENTS)
    found = ev.session_summary(log).select("session_id", "user_count", "event_count", F.unix_seconds("first_ts") % 86400, "duration_seconds")
    assert rows(found) == [("s1", 1, 3, 9 * 3600 + 330, 3270), ("s2", 1, 1, None, None)]
    assert rows(ev.event_type_totals(log)) == [("Click", 1), ("click", 2), ("unknown", 2)]


def test_positions_have_no_gaps_without_exchange_reuse(spark):
    shuffled = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = number_rows(shuffled, "key")
        ends = numbered.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
        first = numbered.where("position <= 3").orderBy("position").select("key").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(ends) == (1, 1_000_000, 1_000_000)
    assert first == shuffled.select("key").orderBy("key").limit(3).collect()
