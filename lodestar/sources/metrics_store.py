"""Daily metrics as JSON Lines: write one sorted file, publish it, load it back.

Loading tolerates blank lines and a missing folder (no metrics yet) but fails on
a malformed line, so a corrupt store is never mistaken for an empty one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.json_text import sole_object
from lodestar.session import copy_file, list_dir

STORED_METRICS_SCHEMA = "event_date string, event_type string, event_count bigint, unique_users bigint"
METRICS_FOLDER = "metrics_by_day"
PUBLISHED_NAME = "metrics_by_day.jsonl"


def write_metrics_jsonl(metrics: DataFrame, output_dir: str) -> str:
    """Write sorted metrics as a single JSON Lines file below ``output_dir/metrics_by_day``.

    The folder is replaced on every run, so a rerun after a failure never
    appends. Returns the path of the written part file and fails when Spark
    wrote none. Metrics are one row per (day, type), so one file is small.
    """
    spark = metrics.sparkSession
    folder = f"{output_dir.rstrip('/')}/{METRICS_FOLDER}"
    one = metrics.repartition(1).sortWithinPartitions(F.asc_nulls_first("event_date"), F.asc_nulls_first("event_type"))
    one.write.mode("overwrite").json(folder)
    parts = [n for n in list_dir(spark, folder) if n.startswith("part-")]
    if not parts:
        raise FileNotFoundError(f"no metrics file was written to {folder}")
    return f"{folder}/{parts[0]}"


def publish_file(spark: SparkSession, part_file: str, root: str, prefix: str) -> str:
    """Copy the metrics file to ``root/prefix/metrics_by_day.jsonl`` on any Hadoop URI."""
    key = "/".join(p.strip("/") for p in (prefix, PUBLISHED_NAME) if p and p.strip("/"))
    return copy_file(spark, part_file, f"{root.rstrip('/')}/{key}")


def load_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read stored metrics JSON Lines with a declared schema.

    Blank lines are skipped, a missing path gives no rows, a missing count
    reads as 0 and a line that is not a JSON object of the declared types
    fails the read.
    """
    try:
        lines = spark.read.text(path).where(F.col("value").rlike(r"\S"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], STORED_METRICS_SCHEMA)
        raise
    row = F.coalesce(sole_object("value", STORED_METRICS_SCHEMA, mode="FAILFAST"), F.raise_error(F.lit("a stored metrics line is not a JSON object")))
    df = lines.select(row.alias("row")).select("row.*")
    return df.select(
        "event_date",
        "event_type",
        F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
        F.coalesce(F.col("unique_users"), F.lit(0)).cast("long").alias("unique_users"),
    )


def json_line(columns: list[str]):
    """One JSON object per row: keys in sorted order, NULLs written as null, non-ASCII kept."""
    return F.to_json(F.struct(*[F.col(c) for c in sorted(columns)]), {"ignoreNullFields": "false"})


def json_lines(df: DataFrame) -> DataFrame:
    """Any DataFrame as a single ``line`` column of JSON objects with sorted keys and explicit nulls."""
    return df.select(json_line(df.columns).alias("line"))


def metrics_json_lines(metrics: DataFrame) -> DataFrame:
    """Each metric row as one JSON object with sorted keys and explicit nulls, beside its key."""
    keys = ["event_count", "event_date", "event_type", "unique_users"]
    return metrics.select("event_date", "event_type", json_line(keys).alias("line"))


def write_json_lines(lines: DataFrame, output_dir: str) -> str:
    """Write the ``line`` column as JSON Lines text files, replacing the folder."""
    lines.select("line").write.mode("overwrite").text(output_dir)
    return output_dir
