"""Small lookup tables shipped as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_STATUS_SCHEMA = "status string, description string"


def load_seed_csv(spark: SparkSession, path: str, schema: str = ORDER_STATUS_SCHEMA) -> DataFrame:
    """Read a header-row CSV seed with a declared schema; malformed rows fail the load.

    A quoted field may hold commas, line breaks and doubled quotes. An empty
    field is NULL, and an empty quoted one (``""``) is the empty string.
    """
    reader = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
    return reader.option("escape", '"').option("multiLine", True).option("nullValue", "\0").csv(path)


def store_seed(seed: DataFrame, table_dir: str) -> DataFrame:
    """Write the seed as a table, replaced on every load, and return it as stored."""
    seed.write.mode("overwrite").parquet(table_dir)
    return seed.sparkSession.read.parquet(table_dir)
