"""Scores of only those documents that can be among a request's best.

The postings of each term are grouped into tiers of similar weight. A tier's
size and its smallest and largest weight tell, without a look at its postings,

* what a request's k-th best document scores at least: if k documents hold a
  term with weight ``w`` or more, k documents score ``w`` times the term's weight
  in the request, or more;
* which tiers matter. Let ``peak`` be the largest weight of a term in any document,
  and ``ceiling`` the score of a document that held every term at its peak. A
  document scoring ``s`` holds at least one term with ``s / ceiling`` of its peak.

So candidates come from the upper tiers only, and each is then scored in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.search import query_doc_scores

TIERS_PER_HALVING = 8
#: Scores this close to the k-th best may rank as its equals, since ranks go by rounded scores.
TOLERANCE = 1e-8


def tier_of(weight: str | Column) -> Column:
    """The number of a weight's tier; 0 holds the largest, and each eighth tier starts at half the weight."""
    return F.floor(-F.log2(weight) * TIERS_PER_HALVING).cast("int")


def weight_tiers(postings: DataFrame) -> DataFrame:
    """Postings per term and tier with their extreme weights: ``(term, tier, postings, lowest, highest)``."""
    return postings.groupBy("term", tier_of("weight").alias("tier")).agg(
        F.count(F.lit(1)).alias("postings"), F.min("weight").alias("lowest"), F.max("weight").alias("highest")
    )


def needed_tiers(vectors: DataFrame, requests: DataFrame, tiers: DataFrame, reached: DataFrame | None = None) -> DataFrame:
    """All tiers of each request's terms, ``needed`` where a document among its ``k`` best may be found by them.

    ``vectors(query_id, term, weight)`` are the weights of the ``requests(query_id, k)``.
    ``reached(query_id, kth_score)`` may name scores that ``k`` documents are known to reach.
    ``first`` marks the uppermost tiers of a term that hold ``k`` documents together.
    """
    from_top = Window.partitionBy("term").orderBy("tier")
    ranked = tiers.withColumn("reach", F.sum("postings").over(from_top)).withColumn("peak", F.max("highest").over(from_top))
    asked = vectors.join(requests.select("query_id", "k"), "query_id")
    asked = asked.join(reached, "query_id", "left") if reached else asked.withColumn("kth_score", F.lit(0.0))
    request = Window.partitionBy("query_id")
    by_one_term = F.max(F.when(F.col("reach") >= F.col("k"), F.col("weight") * F.col("lowest"))).over(request)
    kth_best = F.greatest(by_one_term, "kth_score", F.lit(0.0))
    ceiling = F.sum(F.when(F.col("reach") == F.col("postings"), F.col("weight") * F.col("peak"))).over(request)
    return (
        asked.join(ranked, "term")
        .withColumn("kth_best", kth_best).withColumn("ceiling", ceiling)
        .withColumn("needed", F.col("highest") * F.col("ceiling") >= (F.col("kth_best") - TOLERANCE) * F.col("peak"))
        .withColumn("first", F.col("reach") - F.col("postings") < F.col("k"))
        .select("query_id", "term", "weight", "k", "tier", "postings", "lowest", "needed", "first")
    )


def reached_scores(tiers_asked: DataFrame, postings: DataFrame) -> DataFrame:
    """The k-th best score among the documents in the ``first`` tiers: ``(query_id, kth_score)``."""
    firsts = top_scores(tiers_asked.withColumn("needed", F.col("first")), postings, best=True)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    ks = tiers_asked.groupBy("query_id").agg(F.max("k").alias("k"))
    return firsts.withColumn("place", place).join(ks, "query_id").where("place = k").select("query_id", F.col("score").alias("kth_score"))


def top_scores(needed: DataFrame, postings: DataFrame, best: bool = False) -> DataFrame:
    """Full scores ``(query_id, doc_id, score)`` of every document found in a ``needed`` tier of a request.

    If ``best``, only those that can be among the request's ``k`` best. The needed tiers of a term are its
    uppermost ones, so the smallest weight in them tells which documents they hold.
    """
    least = F.coalesce(F.min(F.when(F.col("needed"), F.col("lowest"))), F.lit(float("inf")))
    vectors = needed.groupBy("query_id", "term").agg(F.any_value("weight").alias("weight"), F.any_value("k").alias("k"), least.alias("least"))
    return query_doc_scores(vectors, postings, best)
