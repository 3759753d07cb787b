"""Warehouse models: staging, dimensions, the order fact and revenue reports.

The order fact pairs every staged order row with every line of its order and
sums ``quantity * price`` per (order_id, customer_id, order_date, status).
Lines are summed per order *before* the join: the sum over pairs equals the
number of matching order rows times the line total, so the widest table
shrinks to one row per order map-side and the join moves one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.money import AMOUNT_TYPE, line_amount, usd_to_cents
from lodestar.functions.sketches import DEFAULT_LG_K, approx_distinct
from lodestar.functions.timeparse import month_start, parse_calendar_date
from lodestar.operators.joins import spread_join

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "state", "signup_date"]
FACT_KEYS = ["order_id", "customer_id", "order_date", "status"]
FACT_COLUMNS = FACT_KEYS + ["order_amount"]


# ---------------------------------------------------------------- staging


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Names upper-cased, email lower-cased, signup date parsed; no trimming or dedup."""
    return raw_customers.select(
        "customer_id",
        F.upper("first_name").alias("first_name"),
        F.upper("last_name").alias("last_name"),
        F.lower("email").alias("email"),
        "city",
        "state",
        parse_calendar_date("signup_date").alias("signup_date"),
    )


def customers_with_email(raw_customers: DataFrame) -> DataFrame:
    """Raw customers whose email is not NULL (empty text passes)."""
    return raw_customers.where(F.col("email").isNotNull()).select(*CUSTOMER_COLUMNS)


def customers_passthrough(raw_customers: DataFrame) -> DataFrame:
    """Raw customers, all columns unchanged."""
    return raw_customers.select(*CUSTOMER_COLUMNS)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with ``order_date`` parsed; versions and repeats kept."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        parse_calendar_date("order_date").alias("order_date"),
        "status",
        "updated_at",
    )


def stg_order_items(raw_items: DataFrame) -> DataFrame:
    """Order lines, all columns unchanged."""
    return raw_items.select("order_id", "product_id", "quantity", "price")


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Products, all columns unchanged."""
    return raw_products.select("product_id", "product_name", "category")


def dim_customers(staged_customers: DataFrame) -> DataFrame:
    """The customer dimension's columns over the cleansed customers."""
    return staged_customers.select(*CUSTOMER_COLUMNS)


def dim_products(staged_products: DataFrame) -> DataFrame:
    """The product dimension's columns over the staged products."""
    return staged_products.select("product_id", "product_name", "category")


# ---------------------------------------------------------------- order fact


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order id: the decimal sum of ``quantity * price`` (NULL when every line has a NULL factor)."""
    return items.groupBy("order_id").agg(F.sum(line_amount("quantity", "price")).alias("line_total"))


def orders_enriched(staged_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order amounts in dollars and cents, one row per distinct (order_id, customer_id, order_date, status).

    Orders without lines and lines without orders drop out; repeated order
    rows multiply the amount, and NULL-factor lines add nothing.
    """
    totals = order_line_totals(items)
    joined = staged_orders.select(*FACT_KEYS).join(totals, "order_id")
    amount = F.sum("line_total").cast(AMOUNT_TYPE)
    return joined.groupBy(*FACT_KEYS).agg(
        amount.alias("order_amount"), usd_to_cents(amount).alias("order_amount_cents")
    )


def fct_orders(staged_orders: DataFrame, items: DataFrame) -> DataFrame:
    """The order fact: ``orders_enriched`` without the cents column."""
    totals = order_line_totals(items)
    joined = staged_orders.select(*FACT_KEYS).join(totals, "order_id")
    return joined.groupBy(*FACT_KEYS).agg(F.sum("line_total").cast(AMOUNT_TYPE).alias("order_amount"))


def orders_without_lines(raw_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no line points at, with the number of raw rows of each."""
    # Only the distinct line keys matter; reducing them first keeps an order with
    # very many lines from filling one task on the build side of the anti-join.
    line_orders = items.select("order_id").distinct()
    return (
        raw_orders.join(line_orders, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )


def orphan_order_items(raw_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines whose order id matches no order; repeats kept."""
    known = raw_orders.select(F.col("order_id").alias("_order")).distinct()
    return spread_join(items, known, "order_id", "_order", "left_anti").select("order_id", "product_id", "quantity", "price")


def latest_order_versions(raw_orders: DataFrame) -> DataFrame:
    """The newest version of every order.

    Greatest ``updated_at`` wins (NULL oldest); ties go to the greatest
    status, then order_date, then customer_id, NULL lowest. A max over a struct
    is a plain aggregate, so the many versions of a busy order combine map-side.
    """
    newest = F.max(F.struct("updated_at", "status", "order_date", "customer_id")).alias("v")
    return raw_orders.groupBy("order_id").agg(newest).select(
        "order_id",
        F.col("v.customer_id").alias("customer_id"),
        F.col("v.order_date").alias("order_date"),
        F.col("v.status").alias("status"),
        F.col("v.updated_at").alias("updated_at"),
    )


def order_status_lookup(raw_orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each order row with its status description; ``known`` is false when none matches."""
    lookup = statuses.select(F.col("status").alias("lookup_status"), "description")
    joined = raw_orders.join(lookup, raw_orders["status"] == lookup["lookup_status"], "left")
    return joined.select(
        "order_id", "status", "description", F.col("lookup_status").isNotNull().alias("known")
    )


# ---------------------------------------------------------------- reports


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Distinct orders and revenue per dated (order_date, status) of the fact."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("order_date", "status")
        .agg(
            F.count_distinct("order_id").cast("long").alias("orders"),
            F.sum("order_amount").cast(AMOUNT_TYPE).alias("revenue"),
        )
    )


def product_line_totals(items: DataFrame) -> DataFrame:
    """Per product id: lines, units and revenue, combined map-side before any join.

    Popular products are far more frequent than others; summing first means the
    join with the product table moves one row per product, not per line.
    """
    both = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(both, line_amount("quantity", "price"))).alias("revenue"),
    )


def revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per stored category text (NULL its own group)."""
    totals = product_line_totals(items)
    joined = totals.join(products.distinct(), "product_id")
    return joined.groupBy("category").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
    )


def top_products_by_revenue(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Per category the ``k`` products with the highest revenue, ties by product id."""
    totals = product_line_totals(items)
    per_product = (
        totals.join(products.distinct(), "product_id")
        .groupBy("category", "product_id")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
            F.max("product_name").alias("product_name"),
        )
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_id", "product_name", "revenue")
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per non-NULL customer: distinct orders, total amount, first and last order day."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").cast("long").alias("orders"),
            F.sum("order_amount").cast(AMOUNT_TYPE).alias("total_amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_states(raw_customers: DataFrame) -> DataFrame:
    """One state per customer: the greatest non-NULL state text among its rows."""
    return raw_customers.groupBy("customer_id").agg(F.max("state").alias("state"))


def revenue_by_state(fact: DataFrame, raw_customers: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """Distinct orders and revenue per customer state (NULL when unknown).

    The guest account can hold a large share of all orders, and the state side
    comes straight out of an aggregation on customer_id, so the join spreads
    hot customers itself (``spread_join``); ``hot_customers`` may name them,
    for example from a cheap pass over the raw orders.
    """
    states = customer_states(raw_customers).withColumnRenamed("customer_id", "_customer")
    joined = spread_join(fact, states, "customer_id", "_customer", "left", keys=hot_customers)
    return joined.groupBy("state").agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.sum("order_amount").cast(AMOUNT_TYPE).alias("revenue"),
    )


def monthly_revenue_rollup(fact: DataFrame) -> DataFrame:
    """Revenue by (month, status), per month and overall; ``level`` 2, 1 and 0."""
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))
    rolled = dated.rollup("month", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount").cast(AMOUNT_TYPE).alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "month", "status", "orders", "revenue")


def amount_quantiles(fact: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-NULL order amounts (rank error ``1 / accuracy``)."""
    amounts = fact.where(F.col("order_amount").isNotNull())
    out = amounts.agg(
        F.count(F.lit(1)).alias("n_amounts"),
        F.percentile_approx("order_amount", list(quantiles), accuracy).alias("q"),
    )
    names = ["p" + str(round(x * 100)) for x in quantiles]
    return out.select(
        "n_amounts", *[F.col("q")[i].cast(AMOUNT_TYPE).alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_buyers_daily(raw_orders: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Exact order rows and estimated distinct buyers per parsed order day."""
    dated = raw_orders.withColumn("order_date", parse_calendar_date("order_date")).where(
        F.col("order_date").isNotNull()
    )
    return dated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_rows"),
        approx_distinct("customer_id", lg_k).alias("approx_buyers"),
    )


def orders_by_status(raw_orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Orders whose newest version stands in each status, and the statuses without orders.

    Statuses compare exactly; ``description`` is NULL for one the lookup lacks.
    """
    listed = statuses.select("status", "description", F.lit(0).alias("n"))
    found = latest_order_versions(raw_orders).select("status", F.lit(None).cast("string").alias("description"), F.lit(1).alias("n"))
    return listed.unionByName(found).groupBy("status").agg(F.max("description").alias("description"), F.sum("n").alias("orders"))


def sales_dashboard(
    raw_orders: DataFrame, items: DataFrame, raw_customers: DataFrame, raw_products: DataFrame, hot_customers: list | None = None
) -> DataFrame:
    """Orders, customers, units and revenue per month, customer state, product category and order status.

    Every order counts in its newest version and every line once, however often
    its customer or product is repeated. Lines are summed per order and product,
    then per order and category, before they meet the orders; an order is one
    row per category from there on, so counting rows counts orders.
    """
    categories = raw_products.groupBy(F.col("product_id").alias("_product")).agg(F.max("category").alias("category"))
    lines = items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_amount("quantity", "price")).alias("revenue")
    )
    lines = spread_join(lines, categories, "product_id", "_product", "left")
    lines = lines.groupBy("order_id", "category").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    orders = latest_order_versions(raw_orders).select(
        "order_id", "customer_id", month_start(parse_calendar_date("order_date")).alias("month"), "status"
    )
    states = customer_states(raw_customers).withColumnRenamed("customer_id", "_customer")
    orders = spread_join(orders, states, "customer_id", "_customer", "left", keys=hot_customers)
    return orders.join(lines, "order_id").groupBy("month", "state", "category", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
    )
