"""Declared schemas of the raw tables and a Parquet loader that applies them.

Reading with a declared schema skips inference and pins column types, so a
source that drifts fails at read time instead of silently changing results.
Only the declared columns are read, which keeps the scan's ReadSchema narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "raw_events": (
        "event_id string, user_id string, event_type string, timestamp string, "
        "session_id string, received_at timestamp"
    ),
    "doc_files": "path string, content string, modified_at timestamp",
    "folder_files": "path string, content binary",
    "search_queries": "query_id bigint, query string, k int",
    "raw_customers": (
        "customer_id bigint, first_name string, last_name string, email string, "
        "city string, state string, signup_date string"
    ),
    "customer_extracts": (
        "customer_id bigint, first_name string, last_name string, email string, "
        "city string, state string, signup_date string, extracted_at timestamp"
    ),
    "raw_orders": (
        "order_id bigint, customer_id bigint, order_date string, status string, "
        "updated_at timestamp"
    ),
    "order_feed": (
        "order_id bigint, customer_id bigint, order_date string, status string, "
        "updated_at timestamp, delivered_at timestamp"
    ),
    "raw_order_items": "order_id bigint, product_id bigint, quantity bigint, price decimal(18,2)",
    "raw_products": "product_id bigint, product_name string, category string",
    "order_status": "status string, description string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (one Parquet dataset per table)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
