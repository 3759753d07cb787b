"""Operators over the raw event log.

Every operator takes a DataFrame and returns a DataFrame; no rows are collected.
Aggregations are written so that Spark can combine map-side before the shuffle,
which keeps a single very active user (or day, or type) from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.labels import is_blank, type_or_unknown
from lodestar.functions.sketches import DEFAULT_LG_K, approx_distinct
from lodestar.functions.timeparse import (
    SECONDS_PER_DAY,
    parse_event_time,
    seconds_between,
    utc_date,
    utc_hour_start,
    week_monday,
)
from lodestar.session import ensure_checkpoint_dir

PARSED_COLUMNS = [
    "event_id",
    "user_id",
    "event_type",
    "session_id",
    "event_ts",
    "event_date",
    "received_at",
]


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add ``event_ts`` (parsed instant, NULL when the text is invalid) and its UTC ``event_date``."""
    ts = parse_event_time("timestamp")
    return raw.withColumn("event_ts", ts).withColumn("event_date", utc_date("event_ts"))


def parse_events(raw: DataFrame) -> DataFrame:
    """One row per raw row with parsed time and UTC date; the raw ``timestamp`` text is dropped."""
    return with_event_time(raw).select(*PARSED_COLUMNS)


def _parse_once(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` plus the parsed ``event_ts``, computed once per row.

    A filter on a projected expression is pushed below the projection and
    would evaluate the parse twice (once to filter, once to output). Emitting
    the row through a one-element ``inline`` generator keeps later filters on
    ``event_ts`` above the parse. Only ``columns`` are carried, so the scan
    still reads just those columns.
    """
    carried = [F.col(c) for c in columns] + [parse_event_time("timestamp").alias("event_ts")]
    return raw.select(F.inline(F.array(F.struct(*carried))))


def timed_events(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Only the rows whose event time parses, with ``event_ts`` and ``event_date``.

    ``columns`` names the raw columns to keep (all but ``timestamp`` when
    omitted); naming only what a report needs keeps the scan narrow.
    """
    if columns is None:
        columns = [c for c in raw.columns if c != "timestamp"]
    return (
        _parse_once(raw, columns)
        .where(F.col("event_ts").isNotNull())
        .withColumn("event_date", utc_date("event_ts"))
    )


def daily_metrics(raw: DataFrame, exact: bool = True, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Events and distinct users per (UTC event_date, event_type).

    Unparseable times form the NULL-date group, NULL types their own group,
    and types compare exactly. ``exact=False`` estimates users with a
    HyperLogLog sketch (``lg_k`` sets its size), which moves a fixed-size
    buffer per group instead of user ids.
    """
    events = with_event_time(raw)
    users = (F.count_distinct("user_id") if exact else approx_distinct("user_id", lg_k)).cast("long")
    return events.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), users.alias("unique_users")
    )


def metrics_restatements(raw: DataFrame) -> DataFrame:
    """Daily metrics as the run at the end of each UTC day saw them, and as the whole log has them.

    A run sees the events received before its day ended. Events are counted per
    user first, so one pass gives both distinct counts without expanding rows.
    """
    events = timed_events(raw, ["event_type", "user_id", "received_at"])
    midnight = (F.unix_date("event_date").cast("long") + 1) * SECONDS_PER_DAY * 1_000_000
    seen = F.count_if(F.unix_micros("received_at") < midnight)
    users = events.groupBy("event_date", "event_type", "user_id").agg(F.count(F.lit(1)).alias("n"), seen.alias("seen"))
    return users.groupBy("event_date", "event_type").agg(
        F.sum("seen").alias("published_events"),
        F.count(F.when(F.col("seen") > 0, F.col("user_id"))).alias("published_users"),
        F.sum("n").alias("final_events"),
        F.count("user_id").alias("final_users"),
    )


def sort_metrics(metrics: DataFrame) -> DataFrame:
    """Metrics ordered by date then type, NULLs first."""
    return metrics.orderBy(F.col("event_date").asc_nulls_first(), F.col("event_type").asc_nulls_first())


def daily_active_users(raw: DataFrame) -> DataFrame:
    """Distinct users and events per UTC day over all event types."""
    return (
        timed_events(raw, ["user_id"])
        .groupBy("event_date")
        .agg(
            F.count_distinct("user_id").cast("long").alias("active_users"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_daily_users(raw: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Exact events and estimated distinct users per UTC day (HyperLogLog sketch)."""
    return (
        timed_events(raw, ["user_id"])
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            approx_distinct("user_id", lg_k).alias("approx_users"),
        )
    )


def rolling_active_users(raw: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users per day and over the trailing ``days``-day window, gaps filled.

    Each distinct (user, day) pair is spread to the ``days`` windows that hold
    it, so the work is ``days`` times the distinct pairs and never depends on
    how active one user is. One aggregation yields both counts: pairs are
    distinct, so the same-day count needs no distinct. The calendar spine is
    built from that small per-day result, so the log is scanned once.
    """
    active = timed_events(raw.where(F.col("user_id").isNotNull()), ["user_id"]).select("user_id", "event_date").distinct()
    spread = active.select(
        "user_id", "event_date", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset")
    ).withColumn("window_end", F.date_add("event_date", F.col("offset")))
    per_day = spread.groupBy("window_end").agg(
        F.count_distinct("user_id").cast("long").alias("users_7d"),
        F.count(F.when(F.col("offset") == 0, 1)).cast("long").alias("users_1d"),
    )
    # One row per day: checkpointing it lets the calendar and the result share
    # a single pass over the log.
    ensure_checkpoint_dir(raw.sparkSession)
    per_day = per_day.checkpoint(eager=True)
    bounds = per_day.where(F.col("users_1d") > 0).agg(
        F.min("window_end").alias("lo"), F.max("window_end").alias("hi")
    )
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    return calendar.join(per_day, calendar["event_date"] == per_day["window_end"], "left").select(
        calendar["event_date"],
        F.coalesce(F.col("users_1d"), F.lit(0)).cast("long").alias("users_1d"),
        F.coalesce(F.col("users_7d"), F.lit(0)).cast("long").alias("users_7d"),
    )


def hourly_event_counts(raw: DataFrame) -> DataFrame:
    """Events and distinct users per UTC hour and exact event type."""
    return (
        timed_events(raw, ["user_id", "event_type"])
        .withColumn("hour_start", utc_hour_start("event_ts"))
        .groupBy("hour_start", "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").cast("long").alias("users"),
        )
    )


def top_users_per_day(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users with most events per UTC day; ties by user id.

    The rank filter is a literal, so Spark inserts a partial per-partition
    top-k before the shuffle and only ``k`` rows per day and partition move.
    """
    counts = (
        timed_events(raw.where(F.col("user_id").isNotNull()), ["user_id"])
        .groupBy("event_date", "user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("events").desc(), F.col("user_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_date", F.col("rank").cast("int"), "user_id", "events")
    )


def session_summary(raw: DataFrame) -> DataFrame:
    """Users, events, first and last parsed time and length per client session id."""
    events = with_event_time(raw).where(F.col("session_id").isNotNull())
    return (
        events.groupBy("session_id")
        .agg(
            F.count_distinct("user_id").cast("long").alias("user_count"),
            F.count(F.lit(1)).alias("event_count"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .withColumn("duration_seconds", seconds_between("first_ts", "last_ts"))
        .select("session_id", "user_count", "event_count", "first_ts", "last_ts", "duration_seconds")
    )


def session_slots(raw: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per user and slot of ``gap_seconds``: first and last event time and the event count."""
    events = timed_events(raw.where(F.col("user_id").isNotNull()), ["user_id"])
    return (
        events.withColumn("slot", F.floor(F.unix_seconds("event_ts") / F.lit(gap_seconds)).cast("long"))
        .groupBy("user_id", "slot")
        .agg(
            F.min("event_ts").alias("slot_start"),
            F.max("event_ts").alias("slot_end"),
            F.count(F.lit(1)).alias("slot_events"),
        )
    )


def sessions_from_slots(slots: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Chain slots into sessions: a new session starts where the gap to the previous slot exceeds the limit."""
    gap_micros = gap_seconds * 1_000_000
    w = Window.partitionBy("user_id").orderBy("slot")
    prev_end = F.lag("slot_end").over(w)
    gap = F.unix_micros("slot_start") - F.unix_micros(prev_end)
    starts = slots.withColumn(
        "new_session", F.when(prev_end.isNull() | (gap > F.lit(gap_micros)), 1).otherwise(0)
    ).withColumn(
        "session_no",
        F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return starts.groupBy("user_id", "session_no").agg(
        F.min("slot_start").alias("session_start"),
        F.max("slot_end").alias("session_end"),
        F.sum("slot_events").cast("long").alias("event_count"),
    ).drop("session_no")


def inactivity_sessions(raw: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each user's events into sessions at gaps longer than ``gap_seconds``.

    Events are first aggregated into slots of ``gap_seconds`` per user. Any two
    events in one slot are less than a gap apart, so a slot never splits and
    the aggregation combines map-side. Sessions are then found over the slots,
    whose number per user is bounded by the time span, not by the user's
    activity: a user sending a third of all events costs no more than any other.
    """
    return sessions_from_slots(session_slots(raw, gap_seconds), gap_seconds)


FUNNEL_STEPS = {"viewers": "page_view", "carters": "add_to_cart", "buyers": "purchase"}


def conversion_funnel(raw: DataFrame) -> DataFrame:
    """Per UTC day: users who viewed, added to cart, bought, and both viewed and bought."""
    steps = raw.where(F.col("user_id").isNotNull() & F.col("event_type").isin(*FUNNEL_STEPS.values()))
    events = timed_events(steps, ["user_id", "event_type"])
    flags = [
        F.max(F.when(F.col("event_type") == F.lit(t), 1).otherwise(0)).alias(name)
        for name, t in FUNNEL_STEPS.items()
    ]
    per_user = events.groupBy("event_date", "user_id").agg(*flags)
    return per_user.groupBy("event_date").agg(
        F.sum("viewers").cast("long").alias("viewers"),
        F.sum("carters").cast("long").alias("carters"),
        F.sum("buyers").cast("long").alias("buyers"),
        F.sum(F.col("viewers") * F.col("buyers")).cast("long").alias("viewed_and_bought"),
    )


def weekly_retention(raw: DataFrame) -> DataFrame:
    """Weekly cohorts by first active week, with the users active in each later week.

    Per user the set of active weeks is bounded by the calendar span, so the
    per-user collection stays small however many events the user sends.
    """
    weeks = (
        timed_events(raw.where(F.col("user_id").isNotNull()), ["user_id"])
        .select("user_id", week_monday("event_date").alias("week"))
        .groupBy("user_id")
        .agg(F.collect_set("week").alias("weeks"))
        .withColumn("cohort_week", F.array_min("weeks"))
    )
    activity = weeks.select("cohort_week", F.explode("weeks").alias("week")).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("week_offset"),
    )
    counts = activity.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    w = Window.partitionBy("cohort_week")
    return counts.withColumn(
        "cohort_size", F.max(F.when(F.col("week_offset") == 0, F.col("users"))).over(w)
    ).select("cohort_week", "week_offset", "users", "cohort_size")


def events_per_user_quantiles(
    raw: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the per-user event count (Greenwald-Khanna sketch).

    ``accuracy`` bounds the rank error at ``1 / accuracy`` of the user count.
    """
    per_user = (
        raw.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    )
    q = F.percentile_approx("c", list(quantiles), accuracy)
    out = per_user.agg(
        F.count(F.lit(1)).alias("users"), q.alias("q"), F.max("c").alias("max_events")
    )
    names = ["p" + str(round(x * 100)) for x in quantiles]
    return out.select(
        "users",
        *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)],
        F.col("max_events").cast("long").alias("max_events"),
    )


def event_type_totals(raw: DataFrame) -> DataFrame:
    """Events per type over the whole log; NULL and empty types become ``unknown``."""
    return raw.groupBy(type_or_unknown("event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("event_count")
    )


RAW_EVENT_COLUMNS = ["event_id", "user_id", "event_type", "timestamp", "session_id", "received_at"]


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One row per event id: the delivery with the earliest ``received_at``.

    A min over a struct led by ``received_at`` is an ordinary aggregate, so
    re-sent events combine map-side and no id's copies are sorted together.
    """
    rest = [c for c in RAW_EVENT_COLUMNS if c not in ("event_id", "received_at")]
    first = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in rest])).alias("first")
    return raw.groupBy("event_id").agg(first).select(
        "event_id", *[F.col(f"first.{c}").alias(c) for c in rest], F.col("first.received_at").alias("received_at")
    )


QUARANTINE_RULES = ("bad_timestamp", "missing_user", "missing_type")


def with_validation(raw: DataFrame) -> DataFrame:
    """Add event time, UTC date and ``reason``: the first rule the row breaks, NULL when valid."""
    columns = [c for c in raw.columns if c != "timestamp"]
    events = _parse_once(raw, columns).withColumn("event_date", utc_date("event_ts"))
    reason = (
        F.when(F.col("event_ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("user_id").isNull() | (F.col("user_id") == F.lit("")), F.lit("missing_user"))
        .when(is_blank("event_type"), F.lit("missing_type"))
    )
    return events.withColumn("reason", reason)


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Rows that break a validation rule, with the first rule broken."""
    return (
        with_validation(raw)
        .where(F.col("reason").isNotNull())
        .select("event_id", "received_at", "reason")
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Rows that pass validation, parsed."""
    return with_validation(raw).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def late_events(raw: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Rows that reached the collector more than ``threshold_seconds`` after their event time."""
    events = timed_events(raw, ["event_id", "received_at"])
    lag_micros = F.unix_micros("received_at") - F.unix_micros("event_ts")
    return events.where(lag_micros > F.lit(threshold_seconds * 1_000_000)).select(
        "event_id",
        "event_ts",
        "received_at",
        seconds_between("event_ts", "received_at").alias("delay_seconds"),
    )
