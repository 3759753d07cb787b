"""Event-log jobs: each reads the raw log from a table folder and returns its result.

Jobs that publish or persist output write below a fresh folder inside the
session's shared checkpoint folder unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.timeparse import utc_instant
from lodestar.operators import events as ev
from lodestar.operators import journeys, schedules
from lodestar.operators.summary import metrics_summary as summarise
from lodestar.session import new_work_dir
from lodestar.sources.buckets import BucketedTable
from lodestar.sources.events_jsonl import read_raw_events
from lodestar.sources.metrics_store import (
    load_metrics,
    metrics_json_lines,
    publish_file,
    write_json_lines,
    write_metrics_jsonl,
)
from lodestar.sources.tables import load_table, table_path

METRICS_TABLE_SCHEMA = "event_date date, event_type string, event_count bigint, unique_users bigint"
PARSED_SCHEMA = (
    "event_id string, user_id string, event_type string, session_id string, "
    "event_ts timestamp, event_date date, received_at timestamp"
)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "raw_events")


# ------------------------------------------------------------ the event job


def transform_events(raw: DataFrame, exact: bool = False) -> DataFrame:
    """Daily metrics per (UTC date, type), sorted by date then type with NULLs first."""
    return ev.sort_metrics(ev.daily_metrics(raw, exact=exact))


def run_event_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    publish_root: str,
    prefix: str,
    input_format: str = "parquet",
) -> str:
    """Read the raw log, write sorted metrics as one JSON Lines file and publish it.

    The metrics folder is replaced on every run, and the published object is
    overwritten, so a rerun after a stop never appends. Returns the published
    path (``publish_root/prefix/metrics_by_day.jsonl``).
    """
    raw = read_raw_events(spark, input_path, input_format)
    part_file = write_metrics_jsonl(transform_events(raw), output_dir)
    return publish_file(spark, part_file, publish_root, prefix)


def daily_event_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the event job on ``raw_events`` and return the published metrics."""
    work = new_work_dir(spark, "daily_event_metrics_job")
    published = run_event_job(
        spark, table_path(tables_dir, "raw_events"), f"{work}/output", f"{work}/published", "metrics"
    )
    return ev.sort_metrics(spark.read.schema(METRICS_TABLE_SCHEMA).option("mode", "FAILFAST").json(published))


# ------------------------------------------------------------ reports


def events_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw event with its parsed instant and UTC date; unparseable times stay NULL, no row dropped."""
    return ev.parse_events(_raw(spark, tables_dir))


def daily_event_metrics_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and exact distinct users per (UTC date, type), NULL dates and types as groups."""
    return ev.daily_metrics(_raw(spark, tables_dir), exact=True)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and events per UTC day over all types, rows with a valid time only."""
    return ev.daily_active_users(_raw(spark, tables_dir))


def rolling_7day_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per day and over the trailing seven days, for every calendar day in range."""
    return ev.rolling_active_users(_raw(spark, tables_dir), days=7)


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per UTC hour and exact type."""
    return ev.hourly_event_counts(_raw(spark, tables_dir))


def top_users_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most active users of each UTC day, ties by user id."""
    return ev.top_users_per_day(_raw(spark, tables_dir), k=5)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client session id: users, events, first and last valid time, length in seconds."""
    return ev.session_summary(_raw(spark, tables_dir))


def inactivity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, sessions split at gaps longer than thirty minutes."""
    return ev.inactivity_sessions(_raw(spark, tables_dir), gap_seconds=1800)


def conversion_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: viewers, cart users, buyers, and users who both viewed and bought."""
    return ev.conversion_funnel(_raw(spark, tables_dir))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each first-activity week still active in each later Monday-based week."""
    return ev.weekly_retention(_raw(spark, tables_dir))


def approx_unique_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and estimated distinct users per UTC day (HLL sketch)."""
    return ev.approx_daily_users(_raw(spark, tables_dir))


def approx_events_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of events per user, with exact user count and max."""
    return ev.events_per_user_quantiles(_raw(spark, tables_dir))


def event_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per type over the whole log, NULL and empty types reported as unknown."""
    return ev.event_type_totals(_raw(spark, tables_dir))


def events_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: its earliest delivery."""
    return ev.first_deliveries(_raw(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events received more than an hour after they happened, with the delay in seconds."""
    return ev.late_events(_raw(spark, tables_dir), threshold_seconds=3600)


def metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the exact daily metrics."""
    return summarise(ev.daily_metrics(_raw(spark, tables_dir), exact=True))


# ------------------------------------------------------------ stored metrics


def export_metrics_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exact metrics as JSON lines (sorted keys, explicit nulls), written as text files."""
    metrics = ev.daily_metrics(_raw(spark, tables_dir), exact=True)
    stored = new_work_dir(spark, "metrics_jsonl_export")
    metrics.write.parquet(f"{stored}/metrics")
    lines = metrics_json_lines(spark.read.schema(metrics.schema).parquet(f"{stored}/metrics"))
    out = output_dir or f"{stored}/lines"
    write_json_lines(lines, out)
    return lines


def metrics_jsonl_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily metrics as JSON lines, written to a fresh folder and returned with their keys."""
    return export_metrics_lines(spark, tables_dir)


def stored_metrics_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write exact metrics as JSON Lines and load them back as the summary service does."""
    folder = folder or new_work_dir(spark, "stored_metrics")
    metrics = ev.daily_metrics(_raw(spark, tables_dir), exact=True)
    write_json_lines(metrics_json_lines(metrics), folder)
    return load_metrics(spark, folder)


# ------------------------------------------------------------ validation and backfill


def split_and_store_events(
    spark: SparkSession, raw: DataFrame, clean_dir: str, quarantine_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid events (partitioned by date) and failing rows with their reason; return both as read back."""
    flagged = ev.with_validation(raw)
    clean = flagged.where("reason IS NULL").select(*ev.PARSED_COLUMNS)
    failing = flagged.where("reason IS NOT NULL").select("event_id", "received_at", "reason")
    clean.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(clean_dir)
    failing.write.mode("overwrite").parquet(quarantine_dir)
    # Declared schemas: a folder without any row has none to infer.
    return spark.read.schema(clean.schema).parquet(clean_dir), spark.read.schema(failing.schema).parquet(quarantine_dir)


def event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the log; valid rows go to a clean table, failing rows to the quarantine returned here."""
    work = new_work_dir(spark, "event_quarantine")
    _, quarantine = split_and_store_events(
        spark, _raw(spark, tables_dir), f"{work}/clean", f"{work}/quarantine"
    )
    return quarantine


def backfill_events(spark: SparkSession, raw: DataFrame, table_dir: str) -> None:
    """Write parsed valid-time events partitioned by UTC date, replacing only the dates present.

    Dynamic partition overwrite stages the output and swaps whole date folders
    at commit, so a rerun or an overlapping backfill never duplicates a date.
    """
    rows = ev.timed_events(raw, ["event_id", "user_id", "event_type", "session_id", "received_at"]).select(
        *ev.PARSED_COLUMNS
    )
    (
        rows.hint("rebalance", "event_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(table_dir)
    )


def read_backfilled_events(spark: SparkSession, table_dir: str, first_day: str | None = None,
                           last_day: str | None = None) -> DataFrame:
    """Read the date-partitioned events table; a day range prunes whole date folders at planning time."""
    events = spark.read.schema(PARSED_SCHEMA).parquet(table_dir)
    if first_day is not None:
        events = events.where(F.col("event_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        events = events.where(F.col("event_date") <= F.lit(last_day).cast("date"))
    return events.select(*ev.PARSED_COLUMNS)


def events_partitioned_backfill(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Backfill the date-partitioned events table from ``raw_events`` and return its content."""
    table_dir = table_dir or f"{new_work_dir(spark, 'events_partitioned_backfill')}/events"
    backfill_events(spark, _raw(spark, tables_dir), table_dir)
    return read_backfilled_events(spark, table_dir)


def published_metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard path end to end: run the event job, load the published file, summarise it.

    The summary reads what the job published (users estimated per day and
    type), tolerating blank lines, exactly as a service reading the store does.
    """
    work = new_work_dir(spark, "published_metrics_summary")
    published = run_event_job(
        spark, table_path(tables_dir, "raw_events"), f"{work}/output", f"{work}/published", "metrics"
    )
    return summarise(load_metrics(spark, published))


def metrics_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late arrivals change the daily metrics after the run at midnight."""
    return ev.metrics_restatements(_raw(spark, tables_dir))


# ------------------------------------------------------------ schedules and journeys


def publish_runs(spark: SparkSession, raw: DataFrame, table: BucketedTable) -> DataFrame:
    """Make all daily runs that ``table`` lacks and return what each published; see ``scheduled_metrics``.

    The table, bucketed by ``event_date``, gets the newest metrics of the
    re-aggregated dates; other dates stay untouched. The runs are taken down
    with their rows, so a repeated run publishes nothing.
    """
    done = max(table.runs(), default=None)
    runs = schedules.scheduled_metrics(raw, None if done is None else utc_instant(done))
    path = f"{new_work_dir(spark, 'scheduled_metrics')}/runs"
    runs.write.parquet(path)
    runs = spark.read.schema(runs.schema).parquet(path)
    run_time = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("run_at").cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss")
    run_ids = [r[0] for r in runs.select(run_time).distinct().orderBy(run_time).collect()]
    if run_ids:
        newest = Window.partitionBy("event_date")
        latest = runs.withColumn("newest", F.max("run_at").over(newest)).where("run_at = newest").drop("run_at", "newest")
        if table.exists():
            table.upsert(latest, run_ids)
        else:
            table.write(latest, run_ids)
    return runs


def event_job_scheduled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All daily runs of the event job, each with the metrics of the dates it re-aggregated."""
    table = BucketedTable(spark, f"{new_work_dir(spark, 'event_job_scheduled_runs')}/metrics", "event_date")
    return publish_runs(spark, _raw(spark, tables_dir), table)


def event_count_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an event type came less than half as often as in the week before."""
    return schedules.event_count_drops(_raw(spark, tables_dir))


def purchase_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user did on the way to each purchase."""
    return journeys.purchase_journeys(_raw(spark, tables_dir))


def add_user_sets(raw: DataFrame, table_dir: str) -> DataFrame:
    """Summarise the users of newly arrived events, add them to the stored summaries and return all of these.

    Late events add a further row for their date. Earlier rows are never
    rewritten, and events that are summarised twice change no answer.
    """
    sets = journeys.daily_user_sets(raw)
    sets.write.mode("append").parquet(table_dir)
    return raw.sparkSession.read.schema(sets.schema).parquet(table_dir)


def unconverted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, users of the last four weeks who viewed or filled a cart but never bought, from stored summaries alone."""
    sets = add_user_sets(_raw(spark, tables_dir), f"{new_work_dir(spark, 'unconverted_users')}/user_sets")
    return journeys.unconverted_users(sets)
