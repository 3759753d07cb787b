"""Searches that score only a request's possible best documents find the same hits as full ones."""

from __future__ import annotations

import os
import random
from lodestar.operators import top_scores as ts

QUERIES = "query_id bigint, query string, k int"


def test_only_upper_tiers_are_needed(spark):
    postings = spark.createDataFrame(
        [("a", "sail", 1.0), ("b", "sail", 0.9), ("c", "sail", 0.4), ("d", "sail", 0.1), ("c", "oar", 0.5), ("e", "oar", 0.05)],
        "doc_id string, term string, weight double")
    vectors = spark.createDataFrame([(1, "sail", 1.0), (2, "sail", 0.8), (2, "oar", 0.6), (3, "oar", 1.0)], "query_id bigint, term string, weight double")
    requests = spark.createDataFrame([(1, 2), (2, 1), (3, 5)], "query_id bigint, k int")
    asked = ts.needed_tiers(vectors, requests, ts.weight_tiers(postings))
    got = {(r.query_id, r.term, r.tier) for r in asked.where("needed").collect()}
    tier = {1.0: 0, 0.9: 1, 0.4: 10, 0.5: 8, 0.05: 34}
    # Request 2: document a scores 0.8, the ceiling is 0.8 * 1 + 0.6 * 0.5 = 1.1, so 0.73 of a term's peak is needed.
    assert got == {(1, "sail", tier[1.0]), (1, "sail", tier[0.9]), (2, "sail", tier[1.0]), (2, "sail", tier[0.9]), (2, "oar", tier[0.5]),
                   (3, "oar", tier[0.5]), (3, "oar", tier[0.05])}  # fewer than five documents: all are needed
    scores = {(r.query_id, r.doc_id): round(r.score, 9) for r in ts.top_scores(asked, postings).collect()}
    assert scores == {(1, "a"): 1.0, (1, "b"): 0.9, (2, "a"): 0.8, (2, "b"): 0.72, (2, "c"): 0.62, (3, "c"): 0.5, (3, "e"): 0.05}


def test_at_most_k_scores_per_request_are_passed_on(spark):
    postings = spark.createDataFrame([(f"d{i:02d}", "sail", 0.9) for i in range(30)], "doc_id string, term string, weight double")
    vectors = spark.createDataFrame([(1, "sail", 1.0)], "query_id bigint, term string, weight double")
    asked = ts.needed_tiers(vectors, spark.createDataFrame([(1, 2)], "query_id bigint, k int"), ts.weight_tiers(postings))
    assert sorted(r.doc_id for r in ts.top_scores(asked, postings, best=True).collect()) == ["d00", "d01"]
