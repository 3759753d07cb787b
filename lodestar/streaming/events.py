"""Streaming event jobs over a landing folder of raw event files.

Every job takes the raw-event stream (``read_event_stream``) and folders for
its outputs and checkpoint, starts its streaming queries and returns them.
Progress and operator state live in the checkpoint, and every sink is either
Spark's exactly-once file sink or an idempotent ``foreachBatch`` sink, so a
job stopped at any point resumes from its checkpoint without losing a row or
counting one twice. State that grows with the log (users, event ids, orders) is
kept in RocksDB, on disk, not on the executors' heaps. ``trigger`` is passed through, e.g. ``{"availableNow":
True}`` to drain what has landed, or ``{"processingTime": "1 minute"}``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.functions.sketches import DEFAULT_LG_K, approx_distinct
from lodestar.operators import events as ev
from lodestar.streaming.sinks import SmallTableUpsert, UpdateLog
from lodestar.sources.tables import SCHEMAS

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_event_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Raw events as a stream of files landing anywhere below ``landing_dir`` (declared schema, no inference)."""
    reader = spark.readStream.schema(SCHEMAS["raw_events"]).format(fmt).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_dir)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB: they copy the session's settings as they start."""
    before = spark.conf.get(STATE_PROVIDER_KEY, None)
    spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER_KEY)
        else:
            spark.conf.set(STATE_PROVIDER_KEY, before)


def _start(spark: SparkSession, writer, trigger: dict | None, checkpoint: str, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    with _state_on_disk(spark):
        return writer.start()


# ------------------------------------------------------------ clean ingest


def start_event_ingest(stream: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Valid rows to a clean table partitioned by UTC date, failing rows with their reason to a quarantine.

    Both outputs use the file sink, whose commit log makes each batch's files
    visible exactly once, also across restarts.
    """
    flagged = ev.with_validation(stream)
    clean = flagged.where("reason IS NULL").select(*ev.PARSED_COLUMNS)
    bad = flagged.where("reason IS NOT NULL").select("event_id", "received_at", "reason")
    q1 = _start(stream.sparkSession, clean.writeStream.format("parquet").partitionBy("event_date").outputMode("append").option("path", clean_dir),
                trigger, f"{checkpoint_dir}/clean", "event_ingest_clean")
    q2 = _start(stream.sparkSession, bad.writeStream.format("parquet").outputMode("append").option("path", quarantine_dir),
                trigger, f"{checkpoint_dir}/quarantine", "event_ingest_quarantine")
    return [q1, q2]


# ------------------------------------------------------------ daily metrics


def start_daily_metrics(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Exact daily metrics per (UTC date, type), kept current in two small keyed tables.

    Event counts are a streaming aggregation. Distinct users come from a
    streaming de-duplication of (date, type, user) followed by a count, so the
    state holds each user once per group and no row is dropped for lateness.
    Each batch's updated groups are merged into the tables by key.
    """
    events = ev.with_event_time(stream)
    spark = stream.sparkSession
    counts_table = SmallTableUpsert(spark, f"{table_dir}/event_counts", ["event_date", "event_type"])
    users_table = SmallTableUpsert(spark, f"{table_dir}/user_counts", ["event_date", "event_type"])
    counts = events.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("event_count"))
    users = (
        events.where(F.col("user_id").isNotNull())
        .dropDuplicates(["event_date", "event_type", "user_id"])
        .groupBy("event_date", "event_type")
        .agg(F.count(F.lit(1)).alias("unique_users"))
    )
    q1 = _start(stream.sparkSession, counts.writeStream.outputMode("update").foreachBatch(counts_table.merge),
                trigger, f"{checkpoint_dir}/counts", "daily_metrics_counts")
    q2 = _start(stream.sparkSession, users.writeStream.outputMode("update").foreachBatch(users_table.merge),
                trigger, f"{checkpoint_dir}/users", "daily_metrics_users")
    return [q1, q2]


def read_daily_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current daily metrics: event counts joined with distinct user counts."""
    keys = ["event_date", "event_type"]
    counts = SmallTableUpsert(spark, f"{table_dir}/event_counts", keys).read()
    users_t = SmallTableUpsert(spark, f"{table_dir}/user_counts", keys)
    if not users_t.table.exists():
        return counts.withColumn("unique_users", F.lit(0).cast("long"))
    users = users_t.read()
    cond = counts["event_date"].eqNullSafe(users["event_date"]) & counts["event_type"].eqNullSafe(users["event_type"])
    return counts.join(users, cond, "left").select(
        counts["event_date"], counts["event_type"], "event_count",
        F.coalesce(users["unique_users"], F.lit(0)).cast("long").alias("unique_users"),
    )


# ------------------------------------------------------------ approximate users


def start_approx_daily_users(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                             trigger: dict | None = None, lg_k: int = DEFAULT_LG_K) -> StreamingQuery:
    """Per UTC day: exact events and a HyperLogLog estimate of users, sketches kept in the state store."""
    events = ev.timed_events(stream, ["user_id"])
    daily = events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        approx_distinct("user_id", lg_k).alias("approx_users"),
    )
    sink = SmallTableUpsert(stream.sparkSession, table_dir, ["event_date"])
    return _start(stream.sparkSession, daily.writeStream.outputMode("update").foreachBatch(sink.merge), trigger, checkpoint_dir, "approx_daily_users")


def read_table(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """Read a small keyed table kept by a streaming job."""
    return SmallTableUpsert(spark, table_dir, keys).read()


# ------------------------------------------------------------ hourly counts with a watermark


def start_hourly_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                        lateness: str = "2 hours") -> StreamingQuery:
    """Hourly counts per type; an hour closes ``lateness`` after the newest event time seen.

    Rows later than the watermark are dropped, which bounds the state to the
    open hours. Closed hours are appended once through the file sink.
    """
    events = ev.timed_events(stream, ["user_id", "event_type"])
    hourly = (
        events.withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), approx_distinct("user_id").alias("approx_users"))
        .select(F.col("w.start").alias("hour_start"), "event_type", "events", "approx_users")
    )
    return _start(stream.sparkSession, hourly.writeStream.format("parquet").outputMode("append").option("path", out_dir),
                  trigger, checkpoint_dir, "hourly_counts")


# ------------------------------------------------------------ de-duplication


def start_dedup(stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each event id once, with its first delivery; seen ids are kept in checkpointed state forever.

    The state holds, per id, its earliest row and the times of the first and
    the latest batch that brought it. These are equal only in the batch in
    which the id is new. A batch that is run again keeps its time and replaces
    its own output folder. Copies that arrive at the same time are told apart
    by their other columns, NULL first.
    """
    rest = [c for c in ev.RAW_EVENT_COLUMNS if c not in ("event_id", "received_at")]
    firsts = (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id")
        .agg(F.min(F.struct("received_at", *rest)).alias("first"), F.min("batch_time").alias("new_in"), F.max("batch_time").alias("seen_in"))
        .where("new_in = seen_in")
        .select("event_id", *[F.col(f"first.{c}").alias(c) for c in [*rest, "received_at"]])
    )
    log = UpdateLog(stream.sparkSession, out_dir)
    return _start(stream.sparkSession, firsts.writeStream.outputMode("update").foreachBatch(log.write), trigger, checkpoint_dir, "dedup_events")


def read_deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The events that ``start_dedup`` has passed so far."""
    return UpdateLog(spark, out_dir).read_all(SCHEMAS["raw_events"]).select(*ev.RAW_EVENT_COLUMNS)


# ------------------------------------------------------------ inactivity sessions


SLOT_SCHEMA = "user_id string, slot bigint, slot_start timestamp, slot_end timestamp, slot_events bigint"


def start_sessions(stream: DataFrame, log_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                   gap_seconds: int = 1800, compact_every: int = 10) -> StreamingQuery:
    """Keep per-user activity slots of ``gap_seconds`` in state; log each batch's updated slots.

    A slot never splits a session, and sessions are rebuilt from the current
    slots, so an event arriving late is merged into the right session instead
    of being dropped. Every ``compact_every`` batches the slot log is folded
    into a base snapshot.
    """
    slots = ev.session_slots(stream, gap_seconds)
    log = UpdateLog(stream.sparkSession, log_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact(["user_id", "slot"], SLOT_SCHEMA, batch_id)

    return _start(stream.sparkSession, slots.writeStream.outputMode("update").foreachBatch(merge), trigger, checkpoint_dir, "session_slots")


def read_sessions(spark: SparkSession, log_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions from the current slots (latest update of each user and slot)."""
    slots = UpdateLog(spark, log_dir).latest(["user_id", "slot"], SLOT_SCHEMA)
    return ev.sessions_from_slots(slots, gap_seconds)
