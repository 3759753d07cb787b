"""Daily metrics as scheduled runs publish them, and sudden drops in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.timeparse import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date
from lodestar.operators.events import timed_events

RUN_HOUR = 2


def _run_after(arrival: str):
    """The first run later than ``arrival``: runs start daily at ``RUN_HOUR`` UTC and see what came before."""
    hours = RUN_HOUR * SECONDS_PER_HOUR
    days = F.floor((F.unix_seconds(arrival) - hours) / SECONDS_PER_DAY) + 1
    return F.timestamp_seconds(days * SECONDS_PER_DAY + hours)


def scheduled_metrics(raw: DataFrame, after=None) -> DataFrame:
    """What every daily run publishes: metrics of the dates for which events arrived since the run before.

    Returns ``run_at``, ``event_date``, ``event_type``, ``event_count`` and
    ``unique_users`` (exact), counted over all events of the date that the run
    saw. ``after`` is the last run made already: only later runs are returned,
    and only the dates that they touch are aggregated. Events without a valid
    time take no part. Counts are built from what each run adds, so an event is
    read once, however many runs see it.
    """
    events = timed_events(raw, ["event_type", "user_id", "received_at"]).withColumn("run_at", _run_after("received_at"))
    if after is not None:
        touched = events.where(F.col("run_at") > after).select("event_date").distinct()
        events = events.join(touched, "event_date", "left_semi")
    group = ["event_date", "event_type"]
    seen = events.groupBy(*group, "user_id", "run_at").agg(F.count(F.lit(1)).alias("events"))
    users = seen.where("user_id is not null").groupBy(*group, "user_id").agg(F.min("run_at").alias("run_at"))
    added = seen.select(*group, "run_at", "events", F.lit(0).alias("users")).unionByName(
        users.select(*group, "run_at", F.lit(0).alias("events"), F.lit(1).alias("users"))
    ).groupBy(*group, "run_at").agg(F.sum("events").alias("events"), F.sum("users").alias("users"))
    # A run counts a date's types together, also those for which nothing new came. A date has few runs: events come days late at most.
    runs = added.withColumn("runs", F.collect_set("run_at").over(Window.partitionBy("event_date")))
    later = runs.withColumn("seen_by", F.explode(F.filter("runs", lambda run: run >= F.col("run_at"))))
    found = later.groupBy(F.col("seen_by").alias("run_at"), *group).agg(F.sum("events").alias("event_count"), F.sum("users").alias("unique_users"))
    return found if after is None else found.where(F.col("run_at") > after)


def event_count_drops(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per type and date, the event count beside the mean of the ``days`` dates before, and whether it fell below half of it.

    Each type has a count for every calendar date from its first one to the
    last of the whole log, 0 where it has no event. A type's first ``days``
    dates have no rows of their own.
    """
    counts = timed_events(raw, ["event_type"]).groupBy("event_type", "event_date").agg(F.count(F.lit(1)).alias("n"))
    last = counts.agg(F.max("event_date")).scalar()
    spans = counts.groupBy("event_type").agg(F.min("event_date").alias("first"))
    dates = spans.select("event_type", F.explode(F.sequence(F.col("first"), last)).alias("event_date"), F.lit(0).alias("n"))
    daily = counts.unionByName(dates).groupBy("event_type", "event_date").agg(F.sum("n").alias("event_count"))
    order = Window.partitionBy("event_type").orderBy("event_date")
    before = order.rowsBetween(-days, -1)
    daily = daily.withColumns({"usual_count": F.avg("event_count").over(before), "nth": F.row_number().over(order)})
    return daily.where(F.col("nth") > days).select(
        "event_date", "event_type", "event_count", "usual_count", (2 * F.col("event_count") < F.col("usual_count")).alias("dropped")
    )
