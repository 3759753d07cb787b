"""Readers and writers at the edges of the jobs."""

from lodestar.sources.tables import SCHEMAS, load_table, table_path

__all__ = ["SCHEMAS", "load_table", "table_path"]
