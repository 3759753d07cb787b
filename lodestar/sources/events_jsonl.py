"""Raw event logs stored as JSON Lines or Parquet, always read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.json_text import shown_text, sole_object
from lodestar.sources.tables import SCHEMAS

# Client events as sent: every field is text; session_id and received_at may be absent.
RAW_EVENTS_SCHEMA = SCHEMAS["raw_events"]


def read_raw_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an event log without schema inference (``fmt`` is ``json`` or ``parquet``)."""
    reader = spark.read.schema(RAW_EVENTS_SCHEMA)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def salvage_events(spark: SparkSession, log_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load a JSON Lines log that may hold broken lines; returns ``(events, broken)`` as stored below ``out_dir``.

    A line is readable when it is one whole JSON object; blank lines are
    skipped. ``broken`` has every other line as it stands, with the
    ``event_id`` that it still shows. The log is read once, and no line stops
    the load: a ``received_at`` that is no time becomes NULL.
    """
    names = [field.split()[0] for field in RAW_EVENTS_SCHEMA.split(", ")]
    lines = spark.read.text(log_path).where(F.col("value").rlike(r"\S"))
    parsed = lines.select("value", sole_object("value", ", ".join(f"{name} string" for name in names)).alias("event"))
    broken = F.col("event").isNull()
    rows = parsed.select(
        broken.alias("broken"),
        F.when(broken, shown_text("value", "event_id")).otherwise(F.col("event.event_id")).alias("event_id"),
        *(F.col(f"event.{name}").alias(name) for name in names if name not in ("event_id", "received_at")),
        F.expr("try_cast(event.received_at as timestamp)").alias("received_at"),
        F.when(broken, F.col("value")).alias("line"),
    )
    rows.write.partitionBy("broken").parquet(f"{out_dir}/lines")
    stored = spark.read.schema(f"{RAW_EVENTS_SCHEMA}, line string, broken boolean").parquet(f"{out_dir}/lines")
    return stored.where("not broken").select(*names), stored.where("broken").select("event_id", "line")
