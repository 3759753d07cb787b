"""Retail warehouse jobs: staging models, dimensions, the order fact, reports and data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import history as hist
from lodestar.operators import incremental as inc
from lodestar.operators.baskets import baskets, bought_together
from lodestar.operators.joins import hot_keys
from lodestar.operators import quality as qa
from lodestar.operators import retail as rt
from lodestar.session import checkpoint_root, new_work_dir, path_exists
from lodestar.sources.buckets import BucketedTable
from lodestar.sources.tables import load_table
from lodestar.sources.versioned import VersionedTable

FRESHNESS_AS_OF = "2025-05-10 00:00:00"
SINCE_MARK = "2025-03-01"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact built in full from raw orders and lines."""
    return rt.fct_orders(rt.stg_orders(_t(spark, tables_dir, "raw_orders")), _t(spark, tables_dir, "raw_order_items"))


def _hot_customers(spark: SparkSession, tables_dir: str) -> list:
    """Customers holding a large share of the raw orders (such as the guest account), from a one-column scan."""
    return hot_keys(_t(spark, tables_dir, "raw_orders"), "customer_id")


def _dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.dim_customers(rt.stg_customers(_t(spark, tables_dir, "raw_customers")))


def _as_table(df: DataFrame, name: str) -> DataFrame:
    """Rebuild the table ``name`` in the shared warehouse folder and make it known by that name.

    Each run puts a new version in place of the last; a stopped one changes nothing.
    """
    spark = df.sparkSession
    table = VersionedTable(spark, f"{checkpoint_root(spark)}/lodestar/warehouse/{name}")
    return _as_view(table.read(table.write(df)), name)


def _as_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


# ------------------------------------------------------------ staging and dimensions


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed customers (names upper-cased, email lower-cased, signup date parsed)."""
    return _as_table(rt.stg_customers(_t(spark, tables_dir, "raw_customers")), "stg_customers")


def customers_with_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers whose email is not NULL."""
    found = _as_table(rt.customers_with_email(_t(spark, tables_dir, "raw_customers")), "customers_with_email")
    return _as_view(found, "customers_with_email_view")


def customers_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers exactly as loaded, as two identical views."""
    same = rt.customers_passthrough(_t(spark, tables_dir, "raw_customers"))
    return _as_view(_as_view(same, "customers_passthrough_copy"), "customers_passthrough")


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows with the order date parsed; versions and repeats kept."""
    return rt.stg_orders(_t(spark, tables_dir, "raw_orders"))


def stg_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines as loaded."""
    return rt.stg_order_items(_t(spark, tables_dir, "raw_order_items"))


def stg_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products as loaded."""
    return rt.stg_products(_t(spark, tables_dir, "raw_products"))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension: the cleansed customers, as a view."""
    return _as_view(_dim_customers(spark, tables_dir), "dim_customers")


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension: the staged products, as a view."""
    return _as_view(rt.dim_products(rt.stg_products(_t(spark, tables_dir, "raw_products"))), "dim_products")


def order_status_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the status lookup and store it as a table replaced on every load."""
    out = f"{new_work_dir(spark, 'order_status_seed')}/order_status"
    _t(spark, tables_dir, "order_status").select("status", "description").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ order fact


def orders_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amounts in dollars and cents per (order, customer, date, status)."""
    return rt.orders_enriched(rt.stg_orders(_t(spark, tables_dir, "raw_orders")), _t(spark, tables_dir, "raw_order_items"))


def fct_orders_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the fact table in full (overwrite) and return it as stored."""
    out = f"{new_work_dir(spark, 'fct_orders_full')}/fct_orders"
    build_fact(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest order date of the full fact, or 1900-01-01."""
    return inc.high_water_mark(build_fact(spark, tables_dir))


def orders_since_mark(spark: SparkSession, tables_dir: str, mark: str = SINCE_MARK) -> DataFrame:
    """Fact rows dated on or after the given mark: an incremental run's delta."""
    return inc.rows_since(build_fact(spark, tables_dir), mark)


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders no line points at, with their number of raw rows."""
    return rt.orders_without_lines(_t(spark, tables_dir, "raw_orders"), _t(spark, tables_dir, "raw_order_items"))


def orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that point at no order."""
    return rt.orphan_order_items(_t(spark, tables_dir, "raw_orders"), _t(spark, tables_dir, "raw_order_items"))


def latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every order."""
    return rt.latest_order_versions(_t(spark, tables_dir, "raw_orders"))


def order_status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order row with its status description and whether the status is known."""
    return rt.order_status_lookup(_t(spark, tables_dir, "raw_orders"), _t(spark, tables_dir, "order_status"))


# ------------------------------------------------------------ incremental fact


def incremental_fact_run(
    spark: SparkSession,
    staged_orders: DataFrame,
    items: DataFrame,
    table: BucketedTable,
    run_id: str | None = None,
    full_refresh: bool = False,
) -> DataFrame | None:
    """One run of the incremental order fact; returns the delta keys set aside (None on a full build).

    The first run (or ``full_refresh``) writes the fact in full. Later runs
    merge the source fact rows dated on or after the target's mark, and write
    only the buckets of orders that changed. A stopped run leaves the target as
    it was, and a repeated ``run_id`` is skipped unless it asks for a refresh. Keys set aside because they
    repeat within the delta are stored per run under ``_set_aside``.
    """
    if full_refresh or not table.exists():
        table.write(rt.fct_orders(staged_orders, items), run_id=run_id)
        return None
    aside_dir = f"{table.root}/_set_aside/run={run_id or 'latest'}"
    if run_id is not None and table.run_done(run_id):
        return spark.read.parquet(aside_dir) if path_exists(spark, aside_dir) else None
    delta = inc.fact_since_mark(table.read(), staged_orders, items)
    inc.merge_delta(table, delta, run_id, lambda repeated: repeated.write.mode("overwrite").parquet(aside_dir))
    return spark.read.parquet(aside_dir)


# ------------------------------------------------------------ customer history


def update_history(spark: SparkSession, extracts: DataFrame, table: BucketedTable, skipped_dir: str | None = None) -> list[str]:
    """Bring a stored type 2 history up to date with every extract run in ``extracts``.

    An empty table is built in one pass over all runs. Otherwise only the
    customers of runs not yet applied get their versions derived anew, from all
    their rows, and only buckets of customers whose versions changed are
    written; so a run may arrive late. If ``extracts`` lacks runs applied
    before, the new ones are merged at the end of the history, one by one, and
    a late run is an error. The run time is the run id, so no run counts twice.
    Keys skipped for conflicting rows are written per run under ``skipped_dir``.
    Returns the run times applied to an existing table.
    """
    runs = [r[0] for r in extracts.select(hist.RUN_COL).distinct().orderBy(hist.RUN_COL).collect()]
    run_ids = {t: t.strftime("%Y%m%dT%H%M%S%f") for t in runs}
    if skipped_dir:
        hist.skipped_keys(extracts).write.mode("overwrite").parquet(skipped_dir)
    if not table.exists():
        table.write(hist.build_history(extracts), run_id=list(run_ids.values()))
        return []
    applied = table.runs()
    pending = [t for t in runs if run_ids[t] not in applied]
    if not pending:
        return []
    if lacking := set(applied) - set(run_ids.values()):
        if run_ids[pending[0]] < max(applied):
            raise ValueError(f"a late extract needs all runs of its customers; missing: {sorted(lacking)}")
        for t in pending:
            run_rows = extracts.where(F.col(hist.RUN_COL) == F.lit(t)).drop(hist.RUN_COL)
            own = table.read().join(run_rows.select(hist.KEY), hist.KEY, "left_semi")
            table.upsert(hist.merge_run(own, run_rows, F.lit(t).cast("timestamp")), run_id=run_ids[t])
    else:
        named = extracts.where(F.col(hist.RUN_COL).isin(pending)).select(hist.KEY).distinct()
        table.upsert(hist.build_history(extracts.join(named, hist.KEY, "left_semi")), run_id=[run_ids[t] for t in pending])
    return [run_ids[t] for t in pending]


def customer_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored type 2 history: all runs but the latest in one pass, then the latest merged, then re-merged.

    The re-merge is a no-op by run id; the stored table after the latest run
    equals a one-pass build over every run.
    """
    root = new_work_dir(spark, "customer_snapshot")
    extracts = _t(spark, tables_dir, "customer_extracts")
    table = BucketedTable(spark, f"{root}/history", hist.KEY)
    latest = extracts.agg(F.max(hist.RUN_COL)).scalar()
    update_history(spark, extracts.where(F.col(hist.RUN_COL) < latest), table)
    update_history(spark, extracts, table, skipped_dir=f"{root}/skipped_keys")
    update_history(spark, extracts, table)
    return table.read()


def customer_snapshot_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open history version of every customer."""
    return hist.current_versions(hist.build_history(_t(spark, tables_dir, "customer_extracts")))


def customer_attributes_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the customer's city and state valid when the order was written."""
    history = hist.build_history(_t(spark, tables_dir, "customer_extracts"))
    orders = (
        _t(spark, tables_dir, "raw_orders")
        .where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
        .select("order_id", "customer_id", "updated_at")
    )
    return hist.attributes_at(orders, history, hot=_hot_customers(spark, tables_dir))


# ------------------------------------------------------------ reports


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per order day and status."""
    return rt.daily_revenue(build_fact(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per product category."""
    return rt.revenue_by_category(_t(spark, tables_dir, "raw_order_items"), _t(spark, tables_dir, "raw_products"))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-revenue products of each category."""
    return rt.top_products_by_revenue(_t(spark, tables_dir, "raw_order_items"), _t(spark, tables_dir, "raw_products"))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, total spent, first and last order day."""
    return rt.customer_order_summary(build_fact(spark, tables_dir))


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per customer region."""
    return rt.revenue_by_state(
        build_fact(spark, tables_dir), _t(spark, tables_dir, "raw_customers"), _hot_customers(spark, tables_dir)
    )


def monthly_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month and status with monthly subtotals and a grand total."""
    return rt.monthly_revenue_rollup(build_fact(spark, tables_dir))


def approx_order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts."""
    return rt.amount_quantiles(build_fact(spark, tables_dir))


def approx_distinct_buyers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows and estimated distinct buyers per order day."""
    return rt.approx_distinct_buyers_daily(_t(spark, tables_dir, "raw_orders"))


# ------------------------------------------------------------ data tests


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL-key counts of the customer dimension and the order fact."""
    tables = {"dim_customers": _dim_customers(spark, tables_dir), "fct_orders": build_fact(spark, tables_dir)}
    return qa.not_null_report(tables, {"dim_customers": "customer_id", "fct_orders": "order_id"})


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys of the customer dimension and the order fact."""
    tables = {"dim_customers": _dim_customers(spark, tables_dir), "fct_orders": build_fact(spark, tables_dir)}
    return qa.unique_report(tables, {"dim_customers": "customer_id", "fct_orders": "order_id"})


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose customer is missing from the customer table."""
    return qa.missing_parents(
        build_fact(spark, tables_dir), _t(spark, tables_dir, "raw_customers"), "customer_id",
        hot=_hot_customers(spark, tables_dir),
    )


def check_non_negative_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a negative amount."""
    return qa.negative_amounts(build_fact(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest raw order at the as-of time, with pass / warn / error."""
    return qa.source_freshness(_t(spark, tables_dir, "raw_orders"), "updated_at", as_of, "raw_orders")


def run_warehouse_tests(
    dim: DataFrame, fact: DataFrame, customers: DataFrame, failures_dir: str | None = None,
    hot_customers: list | None = None,
) -> DataFrame:
    """Run the declared tests; store each test's failing rows under ``failures_dir`` when given."""
    failing = qa.warehouse_test_suite(dim, fact, customers, hot_customers)
    if failures_dir:
        spark = fact.sparkSession
        for name, rows in failing.items():
            rows.write.mode("overwrite").parquet(f"{failures_dir}/{name}")
        failing = {name: spark.read.parquet(f"{failures_dir}/{name}") for name in failing}
    return qa.test_report(failing)


def warehouse_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared data tests with failure counts; failing rows are stored per test."""
    work = new_work_dir(spark, "warehouse_tests")
    failures_dir = f"{work}/failures"
    build_fact(spark, tables_dir).write.parquet(f"{work}/fct_orders")
    return run_warehouse_tests(
        _dim_customers(spark, tables_dir),
        spark.read.parquet(f"{work}/fct_orders"),
        _t(spark, tables_dir, "raw_customers"),
        failures_dir,
        _hot_customers(spark, tables_dir),
    )


# ------------------------------------------------------------ full warehouse run


def build_warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str, as_of: str = FRESHNESS_AS_OF) -> dict:
    """Stage, build dimensions and the fact from scratch, load the seed, then test.

    Tables (``stg_customers``, ``stg_customers_v2``, ``order_status``,
    ``fct_orders``) are rebuilt under ``warehouse_dir``; the other staging
    models and both dimensions are temporary views. Returns the test report,
    the freshness row and the stored fact.
    """
    raw_customers = _t(spark, tables_dir, "raw_customers")
    raw_orders = _t(spark, tables_dir, "raw_orders")
    raw_items = _t(spark, tables_dir, "raw_order_items")
    raw_products = _t(spark, tables_dir, "raw_products")

    def table(name: str, df: DataFrame) -> DataFrame:
        path = f"{warehouse_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        return stored

    staged_customers = table("stg_customers", rt.stg_customers(raw_customers))
    table("stg_customers_v2", rt.customers_with_email(raw_customers))
    rt.customers_with_email(raw_customers).createOrReplaceTempView("stg_customers_v3")
    rt.customers_passthrough(raw_customers).createOrReplaceTempView("customers_passthrough")
    rt.customers_passthrough(raw_customers).createOrReplaceTempView("customers_passthrough_copy")
    staged_orders = rt.stg_orders(raw_orders)
    staged_orders.createOrReplaceTempView("stg_orders")
    rt.stg_order_items(raw_items).createOrReplaceTempView("stg_order_items")
    staged_products = rt.stg_products(raw_products)
    staged_products.createOrReplaceTempView("stg_products")
    dim = rt.dim_customers(staged_customers)
    dim.createOrReplaceTempView("dim_customers")
    rt.dim_products(staged_products).createOrReplaceTempView("dim_products")
    table("order_status", _t(spark, tables_dir, "order_status").select("status", "description"))
    fact = table("fct_orders", rt.fct_orders(staged_orders, raw_items))
    hot = hot_keys(raw_orders, "customer_id")
    report = run_warehouse_tests(dim, fact, raw_customers, f"{warehouse_dir}/test_failures", hot)
    report.write.mode("overwrite").parquet(f"{warehouse_dir}/test_report")
    freshness = qa.source_freshness(raw_orders, "updated_at", as_of, "raw_orders")
    freshness.write.mode("overwrite").parquet(f"{warehouse_dir}/source_freshness")
    return {
        "fct_orders": fact,
        "tests": spark.read.parquet(f"{warehouse_dir}/test_report"),
        "freshness": spark.read.parquet(f"{warehouse_dir}/source_freshness"),
    }


def warehouse_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full warehouse run; returns the stored order fact."""
    return build_warehouse(spark, tables_dir, new_work_dir(spark, "warehouse"))["fct_orders"]


def customer_snapshot_skipped_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers left out of an extract run because the run holds differing rows for them."""
    return hist.skipped_keys(_t(spark, tables_dir, "customer_extracts"))


def sales_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset behind the sales dashboard, rebuilt as a table on every run."""
    tables = (_t(spark, tables_dir, name) for name in ("raw_orders", "raw_order_items", "raw_customers", "raw_products"))
    return _as_table(rt.sales_dashboard(*tables, _hot_customers(spark, tables_dir)), "sales_dashboard")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    bought = baskets(_t(spark, tables_dir, "raw_order_items"))
    path = f"{new_work_dir(spark, 'products_bought_together')}/baskets"
    bought.write.parquet(path)
    return bought_together(spark.read.schema(bought.schema).parquet(path))


def fct_orders_set_aside(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys that each incremental run of the order fact sets aside: one run per delivery of the order feed."""
    feed, items = _t(spark, tables_dir, "order_feed"), _t(spark, tables_dir, "raw_order_items")
    table = BucketedTable(spark, f"{new_work_dir(spark, 'fct_orders_set_aside')}/fct_orders", "order_id")
    found = spark.createDataFrame([], "run_at timestamp, order_id bigint, delta_rows bigint")
    for (run_at,) in feed.select("delivered_at").distinct().orderBy("delivered_at").collect():
        orders = rt.stg_orders(feed.where(F.col("delivered_at") <= F.lit(run_at)))
        aside = incremental_fact_run(spark, orders, items, table, run_id=run_at.strftime("%Y%m%dT%H%M%S%f"))
        if aside is not None:
            found = found.unionByName(aside.select(F.lit(run_at).alias("run_at"), "order_id", F.col("rows").alias("delta_rows")))
    return found
