"""The order fact from bucketed catalogue tables, checked while it is written.

Orders and their lines are stored once in buckets of ``order_id``. Whoever joins
or sums them by order reads bucket by bucket, so building the fact moves no row
between tasks. Its simple tests are counted in the pass that writes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import retail as rt
from lodestar.session import new_work_dir
from lodestar.sources.tables import load_table

ORDERS, ITEMS = "bucketed_orders", "bucketed_order_items"
DEFAULT_BUCKETS = 16


def store_bucketed(df: DataFrame, name: str, key: str, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Make ``df`` the catalogue table ``name``, bucketed and sorted by ``key``, with its files in the new folder ``path``.

    A table of that name is replaced; its files stay where they are.
    """
    spark = df.sparkSession
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("overwrite").saveAsTable(name)
    return spark.table(name)


def stage_orders(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store staged orders and order lines as the tables ``ORDERS`` and ``ITEMS``, in equal buckets."""
    orders = rt.stg_orders(load_table(spark, tables_dir, "raw_orders"))
    items = rt.stg_order_items(load_table(spark, tables_dir, "raw_order_items"))
    return (
        store_bucketed(orders, ORDERS, "order_id", f"{warehouse_dir}/{ORDERS}"),
        store_bucketed(items, ITEMS, "order_id", f"{warehouse_dir}/{ITEMS}"),
    )


def fct_orders_colocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact built from bucketed tables, without a shuffle."""
    return rt.fct_orders(*stage_orders(spark, tables_dir, new_work_dir(spark, "colocated")))


def write_checked(df: DataFrame, path: str, failing: dict[str, Column]) -> dict[str, int]:
    """Write ``df`` to ``path`` and count the rows for which each condition of ``failing`` holds, in the same pass."""
    counts = Observation()
    df.observe(counts, *(F.count_if(condition).alias(name) for name, condition in failing.items())).write.parquet(path)
    return counts.get


def fct_orders_tested_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order fact and report its NULL keys and negative amounts, counted on the way."""
    work = new_work_dir(spark, "tested_write")
    fact = rt.fct_orders(rt.stg_orders(load_table(spark, tables_dir, "raw_orders")), load_table(spark, tables_dir, "raw_order_items"))
    counts = write_checked(fact, f"{work}/fct_orders", {
        "not_null_fct_orders_order_id": F.col("order_id").isNull(),
        "no_negative_order_amount": F.coalesce(F.col("order_amount") < 0, F.lit(False)),
    })
    rows = [(name, count, "fail" if count else "pass") for name, count in counts.items()]
    return spark.createDataFrame(rows, "test_name string, failures bigint, status string")
