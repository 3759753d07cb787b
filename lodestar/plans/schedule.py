"""The scheduled warehouse run: extend the customer history, merge the order fact, test it, report."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import history as hist
from lodestar.operators import quality as qa
from lodestar.operators import retail as rt
from lodestar.operators.joins import hot_keys
from lodestar.plans.warehouse import incremental_fact_run, update_history
from lodestar.session import new_work_dir, path_exists
from lodestar.sources.buckets import BucketedTable
from lodestar.sources.tables import load_table

REPORT_SCHEMA = (
    "run_at timestamp, history_rows bigint, fact_rows bigint, inserted bigint, replaced bigint, set_aside bigint, "
    "repeated_orders bigint, unknown_customers bigint, negative_amounts bigint"
)
FACT_TESTS = ("repeated_orders", "unknown_customers", "negative_amounts")


def warehouse_run(
    extracts: DataFrame, customers: DataFrame, orders: DataFrame, items: DataFrame,
    warehouse_dir: str, run_at: dt.datetime, hot_customers: list | None = None,
) -> None:
    """One run over what the sources hold at ``run_at``; does nothing if its report is there already.

    Keeps the tables ``customer_history`` and ``fct_orders`` below
    ``warehouse_dir``, where later sessions open them as ``BucketedTable``.
    Each step takes down its run id with its rows, and the report is written
    last, so a run that was stopped goes on where it stopped. The failing rows
    of each test lie below ``test_failures``, in the folder that the report names.
    """
    spark = orders.sparkSession
    run_id = run_at.strftime("%Y%m%dT%H%M%S%f")
    report = f"{warehouse_dir}/run_reports/{run_id}"
    if path_exists(spark, f"{report}/_SUCCESS"):
        return
    history = BucketedTable(spark, f"{warehouse_dir}/customer_history", hist.KEY)
    fact = BucketedTable(spark, f"{warehouse_dir}/fct_orders", "order_id")
    # The two tables do not depend on each other, and neither keeps all cores busy.
    with ThreadPoolExecutor(2) as pool:
        extended = pool.submit(update_history, spark, extracts, history)
        merged = pool.submit(incremental_fact_run, spark, rt.stg_orders(orders), items, fact, run_id=run_id)
    extended.result()
    aside = merged.result()

    rows = fact.read()
    failures = f"{warehouse_dir}/test_failures/{run_id}-{uuid.uuid4().hex}"
    failing = (
        qa.repeated_values(rows, "order_id").select("order_id"),
        qa.missing_parents(rows, customers, "customer_id", hot=hot_customers),
        qa.negative_amounts(rows),
    )
    with ThreadPoolExecutor(len(FACT_TESTS)) as pool:
        list(pool.map(lambda name, found: found.write.parquet(f"{failures}/{name}"), FACT_TESTS, failing))
    count = lambda df: df.agg(F.count(F.lit(1))).first()[0]
    done = fact.runs()[run_id]
    # The first run writes every order for the first time.
    inserted = done["inserted"] if done else rows.select("order_id").distinct().count()
    counts = (
        count(history.read()) if history.exists() else 0, count(rows), inserted, done.get("replaced", 0),
        count(aside) if aside is not None else 0, *(count(spark.read.parquet(f"{failures}/{name}")) for name in FACT_TESTS),
    )
    row = spark.createDataFrame([(run_at, *counts)], REPORT_SCHEMA)
    row.withColumn("failures", F.lit(failures)).coalesce(1).write.mode("overwrite").parquet(report)


def run_reports(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per run whose report was written."""
    return spark.read.schema(REPORT_SCHEMA).option("recursiveFileLookup", True).parquet(f"{warehouse_dir}/run_reports")


def catch_up(extracts: DataFrame, customers: DataFrame, feed: DataFrame, items: DataFrame, warehouse_dir: str) -> DataFrame:
    """Make every run that is due, one per delivery of ``feed``, and return the reports of all runs.

    A run sees the extracts and order rows that had come in by its delivery.
    """
    spark = feed.sparkSession
    hot = hot_keys(feed, "customer_id")
    for (run_at,) in feed.select("delivered_at").distinct().orderBy("delivered_at").collect():
        known = extracts.where(F.col(hist.RUN_COL) <= F.lit(run_at))
        warehouse_run(known, customers, feed.where(F.col("delivered_at") <= F.lit(run_at)), items, warehouse_dir, run_at, hot)
    return run_reports(spark, warehouse_dir)


def warehouse_scheduled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scheduled runs in turn, in a new warehouse: what each did to the history and the fact, and what its tests found."""
    tables = (load_table(spark, tables_dir, name) for name in ("customer_extracts", "raw_customers", "order_feed", "raw_order_items"))
    return catch_up(*tables, new_work_dir(spark, "scheduled_warehouse"))
