"""Declared data tests of the warehouse and source freshness.

Tests report offending rows or failure counts and never change data. Each test
is one aggregate or anti-join over its table; a suite unions the per-test rows,
and Spark reuses the shared fact subplan's exchanges across the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.timeparse import utc_instant
from lodestar.operators.joins import spread_join

WARN_AFTER_SECONDS = 24 * 3600
ERROR_AFTER_SECONDS = 48 * 3600


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of rows whose ``column`` is NULL."""
    return df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("failures"))


def not_null_report(tables: dict[str, DataFrame], column_by_model: dict[str, str]) -> DataFrame:
    """One row per (model, column): NULL count and whether the test passed."""
    parts = [
        null_count(tables[model], column).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures"
        )
        for model, column in column_by_model.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def unique_report(tables: dict[str, DataFrame], column_by_model: dict[str, str]) -> DataFrame:
    """Per model, each repeated non-NULL key with its number of rows."""
    parts = [
        repeated_values(tables[model], column).select(
            F.lit(model).alias("model"), F.col(column).cast("long").alias("key_value"), "occurrences"
        )
        for model, column in column_by_model.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_parents(
    child: DataFrame, parent: DataFrame, fk: str, pk: str | None = None, hot: list | None = None
) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no ``pk`` of ``parent``.

    The parent side is reduced to distinct keys first, so the anti-join's build
    side holds one row per key; hot keys of the child side are spread over
    several tasks (``spread_join``; ``hot`` may name them).
    """
    pk = pk or fk
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return spread_join(child.where(F.col(fk).isNotNull()), keys, fk, "_pk", "left_anti", keys=hot)


def negative_amounts(fact: DataFrame, column: str = "order_amount") -> DataFrame:
    """Rows with an amount below zero; zero and NULL pass."""
    return fact.where(F.col(column) < 0)


def source_freshness(
    source: DataFrame,
    loaded_at: str,
    as_of,
    source_table: str,
    warn_after_seconds: int = WARN_AFTER_SECONDS,
    error_after_seconds: int = ERROR_AFTER_SECONDS,
) -> DataFrame:
    """Age of the newest ``loaded_at`` at ``as_of`` and a pass / warn / error status.

    Thresholds must be exceeded strictly; an empty source is an error.
    """
    as_of_col = as_of if hasattr(as_of, "_jc") else utc_instant(str(as_of))
    newest = source.agg(F.max(loaded_at).alias("max_loaded_at"))
    age_micros = F.unix_micros(as_of_col) - F.unix_micros("max_loaded_at")
    status = (
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(age_micros > F.lit(error_after_seconds * 1_000_000), "error")
        .when(age_micros > F.lit(warn_after_seconds * 1_000_000), "warn")
        .otherwise("pass")
    )
    return newest.select(
        F.lit(source_table).alias("source_table"),
        "max_loaded_at",
        F.floor(age_micros / F.lit(1_000_000)).cast("long").alias("age_seconds"),
        status.alias("status"),
    )


def failure_count(test_name: str, failing_rows: DataFrame) -> DataFrame:
    """One row: the test name and its number of failing rows."""
    return failing_rows.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(test_name).alias("test_name"), "failures"
    )


def warehouse_test_suite(
    dim_customers: DataFrame, fact: DataFrame, parent_customers: DataFrame, hot_customers: list | None = None
) -> dict[str, DataFrame]:
    """The declared tests as ``name -> failing rows``; ``hot_customers`` feeds the relationship test's join."""
    return {
        "not_null_dim_customers_customer_id": dim_customers.where(F.col("customer_id").isNull()),
        "not_null_fct_orders_order_id": fact.where(F.col("order_id").isNull()),
        "unique_dim_customers_customer_id": repeated_values(dim_customers, "customer_id"),
        "unique_fct_orders_order_id": repeated_values(fact, "order_id"),
        "relationships_fct_orders_customer_id": missing_parents(
            fact, parent_customers, "customer_id", hot=hot_customers
        ),
        "no_negative_order_amount": negative_amounts(fact),
    }


def test_report(failing: dict[str, DataFrame]) -> DataFrame:
    """One row per test: failures and pass / fail."""
    parts = [failure_count(name, rows) for name, rows in failing.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
