"""What users do over days and weeks: the way to each purchase, and who never buys.

A very active account must not land in one task. Journeys are therefore cut at
day ends: a window per user and day finds the next purchase of the day, and a
small table of each day's first purchase tells where the rest of the day leads.
Questions about sets of users are answered from stored sketches of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.sketches import user_set, users_in, users_of_all
from lodestar.functions.timeparse import week_monday
from lodestar.operators.events import timed_events

VIEW, SEARCH, CART, PURCHASE = "page_view", "search", "add_to_cart", "purchase"


def purchase_journeys(raw: DataFrame) -> DataFrame:
    """One row per purchase: when its journey began, and the views, searches, carts and sessions on the way.

    A purchase is a user's distinct time with an event of type ``purchase``. Its
    journey holds the user's events after the purchase before, up to its own
    time. Events are counted by their distinct ids, so re-sent ones count once.
    Events without user or valid time, and those after a user's last purchase,
    belong to no journey.
    """
    events = timed_events(raw.where("user_id is not null"), ["user_id", "event_type", "event_id", "session_id"])
    bought = F.when(F.col("event_type") == PURCHASE, F.col("event_ts"))
    day = ["user_id", "event_date"]
    # Backwards in time, so that the frame grows row by row; events of one time share it.
    backwards = Window.partitionBy(*day).orderBy(F.desc("event_ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("same_day", F.min(bought).over(backwards))
    first = events.groupBy(*day).agg(F.min(bought).alias("first"))
    later = Window.partitionBy("user_id").orderBy(F.desc("event_date")).rowsBetween(Window.unboundedPreceding, -1)
    first = first.select(*day, F.min("first").over(later).alias("later_day"))
    led = events.join(first, day).withColumn("purchased_at", F.coalesce("same_day", "later_day")).where("purchased_at is not null")
    ids = lambda kind: F.count_distinct(F.when(F.col("event_type") == kind, F.col("event_id")))
    return led.groupBy("user_id", "purchased_at").agg(
        F.min("event_ts").alias("started_at"), ids(VIEW).alias("views"), ids(SEARCH).alias("searches"), ids(CART).alias("carts"),
        F.count_distinct("session_id").alias("sessions"),
    )


def daily_user_sets(raw: DataFrame) -> DataFrame:
    """A sketch of the users of each UTC date who viewed, filled a cart or bought: ``event_date``, ``event_type``, ``users``."""
    kinds = raw.where(F.col("event_type").isin(VIEW, CART, PURCHASE) & F.col("user_id").isNotNull())
    return timed_events(kinds, ["event_type", "user_id"]).groupBy("event_date", "event_type").agg(user_set("user_id").alias("users"))


def unconverted_users(sets: DataFrame, weeks: int = 4) -> DataFrame:
    """Per week, estimated users of the last ``weeks`` weeks who viewed or filled a cart and did not buy.

    ``sets`` has rows as ``daily_user_sets`` gives them, several per date and
    type if events came late. Each week with such a row gets one; ``week`` is
    its Monday. The sketches keep 16,384 users each, so estimates are off by
    about 1% of the users of the period, and exact for fewer users.
    """
    weekly = sets.groupBy(week_monday("event_date").alias("own"), "event_type").agg(users_of_all("users").alias("users"))
    known = weekly.select(F.col("own").alias("week")).distinct()
    reach = weekly.select(F.explode(F.expr(f"sequence(0, {weeks - 1})")).alias("ahead"), "*")
    reach = reach.select(F.expr("date_add(own, 7 * ahead)").alias("week"), "event_type", "users").join(known, "week", "left_semi")
    of = lambda kind: users_of_all(F.when(F.col("event_type") == kind, F.col("users")))
    sets = reach.groupBy("week").agg(of(VIEW).alias("viewed"), of(CART).alias("carted"), of(PURCHASE).alias("bought"))
    return sets.select(
        "week", users_in("viewed").alias("viewers"), users_in("carted").alias("carters"), users_in("bought").alias("buyers"),
        users_in(F.theta_difference("viewed", "bought")).alias("viewed_not_bought"),
        users_in(F.theta_difference("carted", "bought")).alias("carted_not_bought"),
    )
