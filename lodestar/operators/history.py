"""Type 2 customer history from a series of extract runs.

A run is all extract rows sharing one ``extracted_at``. Exact repeats within a
run count once, and a key with two differing rows in one run is skipped for
that run. A key gets a new version whenever a tracked column (email, city,
state; exact, NULL equal only to NULL) differs from its open version; the old
version is closed at the run time. Untracked changes and absent keys change
nothing.

Because an unchanged row always equals its open version on the tracked
columns, "differs from the open version" is the same as "differs from the
key's previous accepted row". The whole history therefore follows from one
window per key over its accepted rows - at most one per run - so a batch
rebuild needs no loop over runs. ``merge_run`` applies a single run to a
stored history for incremental loads; both give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.timeparse import utc_instant
from lodestar.operators.joins import spread_join

KEY = "customer_id"
TRACKED = ("email", "city", "state")
SOURCE_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "state", "signup_date"]
HISTORY_COLUMNS = SOURCE_COLUMNS + ["scd_id", "updated_at", "valid_from", "valid_to"]
RUN_COL = "extracted_at"


def _scd_id(key: str, ts_col: str):
    """Version id: SHA-256 of the key and the version's start in epoch microseconds."""
    return F.sha2(F.concat_ws("|", F.col(key).cast("string"), F.unix_micros(F.col(ts_col)).cast("string")), 256)


def _accepted_rows(extracts: DataFrame, key: str = KEY, run_col: str = RUN_COL) -> tuple[DataFrame, DataFrame]:
    """(one row per key and run, keys skipped for conflicting rows with their run).

    Deduplication and conflict counting are aggregates, so a key repeated many
    times in a run combines map-side.
    """
    cols = [c for c in SOURCE_COLUMNS if c != key]
    distinct_rows = extracts.select(key, run_col, *cols).distinct()
    grouped = distinct_rows.groupBy(key, run_col).agg(
        F.count(F.lit(1)).alias("variants"), F.min(F.struct(*cols)).alias("_row")
    )
    accepted = grouped.where(F.col("variants") == 1).select(
        key, run_col, *[F.col(f"_row.{c}").alias(c) for c in cols]
    )
    skipped = grouped.where(F.col("variants") > 1).select(key, run_col, "variants")
    return accepted, skipped


def _differs(a: str, b) -> F.Column:
    return ~F.col(a).eqNullSafe(b)


def build_history(extracts: DataFrame, key: str = KEY, tracked=TRACKED, run_col: str = RUN_COL) -> DataFrame:
    """The full type 2 history after applying every run in ``extracts`` in time order."""
    accepted, _ = _accepted_rows(extracts, key, run_col)
    w = Window.partitionBy(key).orderBy(run_col)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | _differs(c, F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    versions = accepted.withColumn("_new", first | changed).where(F.col("_new"))
    vw = Window.partitionBy(key).orderBy(run_col)
    return versions.select(
        *SOURCE_COLUMNS,
        _scd_id(key, run_col).alias("scd_id"),
        F.col(run_col).alias("updated_at"),
        F.col(run_col).alias("valid_from"),
        F.lead(run_col).over(vw).alias("valid_to"),
    )


def skipped_keys(extracts: DataFrame, key: str = KEY, run_col: str = RUN_COL) -> DataFrame:
    """Keys skipped in a run because the run holds differing rows for them."""
    return _accepted_rows(extracts, key, run_col)[1]


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col("valid_to").isNull()).select(*SOURCE_COLUMNS, "valid_from")


def merge_run(
    history: DataFrame | None,
    run_rows: DataFrame,
    run_time,
    key: str = KEY,
    tracked=TRACKED,
) -> DataFrame:
    """Apply one extract run (rows of one run time) to a stored history; returns the next history.

    New keys get an open row; a key whose open row differs on a tracked column
    has it closed at ``run_time`` and a new one opened. Keys with conflicting
    rows in the run are skipped.
    """
    if hasattr(run_time, "_jc"):
        t = run_time
    elif isinstance(run_time, str):
        t = utc_instant(run_time)
    else:
        t = F.lit(run_time).cast("timestamp")
    source, _ = _accepted_rows(run_rows.withColumn(RUN_COL, t), key, RUN_COL)
    source = source.drop(RUN_COL)

    def new_rows(df: DataFrame) -> DataFrame:
        return df.select(
            *SOURCE_COLUMNS,
            _scd_id(key, "_t").alias("scd_id"),
            F.col("_t").alias("updated_at"),
            F.col("_t").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        )

    if history is None:
        return new_rows(source.withColumn("_t", t))
    open_rows = history.where(F.col("valid_to").isNull())
    closed_rows = history.where(F.col("valid_to").isNotNull())
    o = open_rows.alias("o")
    s = source.alias("s")
    joined = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
    matched = F.col(f"o.{key}").isNotNull() & F.col(f"s.{key}").isNotNull()
    change = matched & differs
    is_new = F.col(f"o.{key}").isNull()
    still_open = joined.where(F.col(f"o.{key}").isNotNull()).select(
        *[F.col(f"o.{c}").alias(c) for c in HISTORY_COLUMNS[:-1]],
        F.when(change, t).otherwise(F.col("o.valid_to")).alias("valid_to"),
    )
    opened = joined.where(is_new | change).select(*[F.col(f"s.{c}").alias(c) for c in SOURCE_COLUMNS]).withColumn("_t", t)
    return closed_rows.select(*HISTORY_COLUMNS).unionByName(still_open).unionByName(new_rows(opened))


def attributes_at(
    facts: DataFrame,
    history: DataFrame,
    ts_col: str = "updated_at",
    key: str = KEY,
    attrs=("city", "state"),
    hot: list | None = None,
) -> DataFrame:
    """Attach the history version of ``key`` that was valid at ``ts_col`` to each fact row.

    Versions of one key never overlap and each key has at most one version per
    run, so the equi-join on the key meets a bounded number of versions per row.
    ``found`` is false when no version holds the time, for example before the
    key's first extract. The history arrives partitioned by key, so hot keys of
    ``facts`` (a guest account) are spread by ``spread_join`` rather than left
    to adaptive execution.
    """
    versions = history.select(
        F.col(key).alias("_hkey"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), *attrs
    )
    during = (F.col("_from") <= F.col(ts_col)) & (F.col("_to").isNull() | (F.col("_to") > F.col(ts_col)))
    joined = spread_join(facts, versions, key, "_hkey", "left", extra=during, keys=hot)
    return joined.select(*facts.columns, *attrs, F.col("_hkey").isNotNull().alias("found"))
