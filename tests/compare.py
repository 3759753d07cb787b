"""Compare a Spark result with a DuckDB SQL statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "lodestar" / "plans" / "sql"

TABLES = [
    "raw_events",
    "doc_files",
    "folder_files",
    "search_queries",
    "raw_customers",
    "customer_extracts",
    "raw_orders",
    "order_feed",
    "raw_order_items",
    "raw_products",
    "order_status",
]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 9) -> int:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    got = Counter(tuple(_norm(v, digits) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
    return sum(want.values())


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
