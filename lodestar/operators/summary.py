"""One-row summary of daily metrics, as served to dashboards.

The summary reads the (small) metrics table, never the event log, and folds it
in two aggregation steps: first per reported type, then to one row. The map of
types holds one entry per distinct type label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.labels import type_or_unknown

SUMMARY_SCHEMA = (
    "total_events bigint, event_types map<string,bigint>, "
    "date_range struct<start:string,end:string>, daily_unique_users_sum bigint"
)


def metrics_summary(metrics: DataFrame) -> DataFrame:
    """Total events, events per type, first and last date, and the sum of per-row users.

    ``metrics`` has ``event_date`` (date or ISO text), ``event_type``,
    ``event_count`` and ``unique_users``. Missing counts read as 0, NULL and
    empty types are reported as ``unknown``, and dates that do not parse are
    left out of the range while their counts still add up. The user sum adds
    the per-row values, so a user seen under two types counts twice.
    """
    day = F.try_to_date(F.col("event_date").cast("string"), "yyyy-MM-dd")
    per_type = (
        metrics.select(
            type_or_unknown("event_type").alias("type_key"),
            F.coalesce(F.col("event_count").cast("long"), F.lit(0)).alias("n"),
            F.coalesce(F.col("unique_users").cast("long"), F.lit(0)).alias("u"),
            day.alias("day"),
        )
        .groupBy("type_key")
        .agg(
            F.sum("n").alias("n"),
            F.sum("u").alias("u"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    folded = per_type.agg(
        F.sum("n").alias("total_events"),
        F.map_from_entries(F.collect_list(F.struct("type_key", "n"))).alias("event_types"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("u").alias("users"),
    )
    date_range = F.when(
        F.col("first_day").isNotNull(),
        F.struct(
            F.date_format("first_day", "yyyy-MM-dd").alias("start"),
            F.date_format("last_day", "yyyy-MM-dd").alias("end"),
        ),
    )
    return folded.select(
        F.coalesce(F.col("total_events"), F.lit(0)).cast("long").alias("total_events"),
        F.col("event_types").cast("map<string,bigint>").alias("event_types"),
        date_range.alias("date_range"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("daily_unique_users_sum"),
    )
