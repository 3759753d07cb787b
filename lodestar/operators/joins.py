"""Joins that stay balanced when a few keys hold a large share of the rows.

Adaptive execution splits a skewed join partition only when both join inputs
are plain shuffles. When one side comes straight out of an aggregation or a
window on the join key (customer states, distinct parent keys, the term
vocabulary, a history partitioned by customer), Spark reuses that side's
partitioning and cannot split. ``spread_join`` handles those joins itself:

1. Hot keys are counted on the large side: any key that holds at least
   ``1 / (2 * buckets)`` of its rows (at most ``2 * buckets`` keys, so the list
   sent to the driver is bounded).
2. Rows of the large side with a hot key get a random bucket in
   ``[0, buckets)``; all other rows get bucket 0. Rows without a key match
   nothing, so where the join keeps them they get random buckets too.
3. Rows of the small side with a hot key are copied to every bucket; others
   stay in bucket 0. The join then matches on the key and the bucket.

Every large-side row meets exactly the small-side rows it would meet in a
plain join, so results are unchanged; a hot key's rows are spread over
``buckets`` tasks, and only the few hot keys of the small side are copied.
The bucket is random, so exact copies of one row spread too; since a row's
result does not depend on its bucket, a retried task stays correct (Spark
re-runs a stage whose shuffle input is not deterministic as a whole).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
_BUCKET = "_spread_bucket"


def hot_keys(big: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> list:
    """Keys that hold at least ``1 / (2 * buckets)`` of the rows of ``big`` that have a key.

    The counts combine before the shuffle, and at most ``2 * buckets`` keys can
    reach that share, so the list is bounded.
    """
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    hot = counts.where(F.col("n") * F.lit(2 * buckets) >= total)
    return [r[0] for r in hot.orderBy(F.desc("n")).limit(2 * buckets).collect()]


def spread_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    extra: Column | None = None,
    buckets: int = DEFAULT_BUCKETS,
    keys: list | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``big_key == small_key`` (and ``extra``), spreading hot keys.

    ``how`` is ``inner``, ``left`` or ``left_anti``. ``keys`` may name the hot
    keys directly; otherwise they are counted on ``big``.
    """
    hot = hot_keys(big, big_key, buckets) if keys is None else list(keys)
    cond = big[big_key] == small[small_key]
    if extra is not None:
        cond = cond & extra
    if not hot and how == "inner":
        return big.join(small, cond, how)
    among = lambda key: F.col(key).isin(hot) if hot else F.lit(False)
    is_hot_small = among(small_key)
    is_hot_big = among(big_key) if how == "inner" else among(big_key) | F.col(big_key).isNull()
    b = big.withColumn(_BUCKET, F.when(is_hot_big, (F.rand(11) * buckets).cast("int")).otherwise(F.lit(0)))
    s = small.withColumn(
        _BUCKET,
        F.explode(F.when(is_hot_small, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    )
    cond = b[big_key] == s[small_key]
    if extra is not None:
        cond = cond & extra
    joined = b.join(s, cond & (b[_BUCKET] == s[_BUCKET]), how)
    if how == "left_anti":
        return joined.drop(_BUCKET)
    return joined.drop(b[_BUCKET]).drop(s[_BUCKET])
