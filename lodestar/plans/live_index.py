"""A search index that follows its corpus: only documents that changed are read again.

``doc_terms`` holds the terms of every document, bucketed by document. The
vocabulary ``terms``, bucketed by term, is brought up to date from the buckets
in which two versions of ``doc_terms`` differ, and takes down the version that
it has reached. If a refresh stops between the two, the next one goes on from
there, and no change counts twice. Weights depend on the number of documents
and are formed when they are asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import ENGLISH_STOP_WORDS
from lodestar.operators import search as se
from lodestar.sources.buckets import BucketedTable

_COUNTS = ("df", "occurrences")


class LiveIndex:
    """The index below ``index_dir``."""

    def __init__(self, spark: SparkSession, index_dir: str, stop_words: list[str] = ENGLISH_STOP_WORDS):
        self.doc_terms = BucketedTable(spark, f"{index_dir}/doc_terms", "doc_id")
        self.terms = BucketedTable(spark, f"{index_dir}/terms", "term")
        self.stop_words = stop_words

    def refresh(self, corpus: DataFrame, scanned_at: dt.datetime) -> None:
        """Take over ``corpus(doc_id, text, modified_at)``; a scan with the time of an earlier one changes nothing.

        A document is read again when its ``modified_at`` differs from the one
        that the index knows. Documents that the corpus lacks leave the index.
        """
        scan = scanned_at.isoformat()
        if not self.doc_terms.run_done(scan):
            if self.doc_terms.exists():
                known = self.doc_terms.read().select("doc_id", F.col("modified_at").alias("known")).distinct()
                listed = corpus.select("doc_id", "modified_at").join(known, "doc_id", "full")
                changed = listed.where("not modified_at <=> known").select("doc_id", "modified_at")
                self.doc_terms.upsert(self._rows(changed, corpus), scan)
            else:
                self.doc_terms.write(self._rows(corpus.select("doc_id", "modified_at"), corpus), scan)
        self._update_terms()

    def _rows(self, changed: DataFrame, corpus: DataFrame) -> DataFrame:
        """The terms of the ``changed`` documents; one without terms has a single row, a deleted one also no time."""
        texts = corpus.join(changed, "doc_id", "left_semi")
        return changed.join(se.doc_terms(texts, self.stop_words), "doc_id", "left")

    def _update_terms(self) -> None:
        new = self.doc_terms.committed_versions()[-1]
        old = next(reversed(self.terms.runs()), None)
        if new == old:
            return
        count = lambda rows, sign: rows.where("term is not null").groupBy("term").agg(
            (F.count(F.lit(1)) * sign).alias("df"), (F.sum("tf") * sign).alias("occurrences"))
        if old is None:
            self.terms.write(count(self.doc_terms.read(), 1), new)
            return
        before, after = self.doc_terms.folders(old), self.doc_terms.folders(new)
        touched = {bucket for bucket in after if before.get(bucket) != after[bucket]}
        delta = count(self.doc_terms.read(touched), 1).unionByName(count(self.doc_terms.read(touched, old), -1))
        delta = delta.groupBy("term").agg(*(F.sum(c).alias(c) for c in _COUNTS)).where("df <> 0 or occurrences <> 0")
        held = self.terms.read().join(delta, "term", "left_semi")
        self.terms.upsert(held.unionByName(delta).groupBy("term").agg(*(F.sum(c).alias(c) for c in _COUNTS)), new)

    def vocabulary(self) -> DataFrame:
        """Every term of the corpus with ``df``, ``occurrences`` and ``idf``, for searches."""
        n_docs = self.doc_terms.read().where("modified_at is not null").select(F.count_distinct("doc_id")).scalar()
        idf = F.log((1 + n_docs) / (1 + F.col("df"))) + 1
        return self.terms.read().where("df > 0").select("term", *_COUNTS, idf.alias("idf"))
