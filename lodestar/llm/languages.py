"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, or of a
document, by rank. The distance of a document to a language sums how far each
of its n-grams is out of place in the language's profile; the nearest language
wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.words import slices

PROFILE = 400
#: Documents of each language that its profile is learnt from, about; more add nothing to such short profiles.
SAMPLE_DOCS = 10_000
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct 1- to 3-grams of each text, lower-cased, and how often they occur.

    Runs of anything but letters count as one blank. An n-gram is a number
    that holds 21 bits for each character.
    """
    for text in texts:
        points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
        letter = _letters()[points]
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        marks = np.r_[1, np.where(letter, points + 2, 1)[kept], 1].astype(np.uint64)
        pairs = (marks[:-1] << np.uint64(21)) | marks[1:]
        triples = (pairs[:-1] << np.uint64(21)) | marks[2:]
        yield np.unique(np.concatenate([marks[marks > 1], pairs, triples]), return_counts=True) if letter.any() else (marks[:0], marks[:0])


def top_ranked(grams: np.ndarray, counts: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by their number."""
    return grams[np.argsort(-counts.astype(np.int64), kind="stable")[:most]]


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            frame = part.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                grams, counts = zip(*ngram_counts(texts.tolist()), strict=True)
                grams, place = np.unique(np.concatenate(grams), return_inverse=True)
                sums = np.bincount(place, np.concatenate(counts), len(grams)).astype(np.int64)
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(grams.view(np.int64)), "n": pa.array(sums)})


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled(doc_id, text, lang)``; rows without ``lang`` are left out.

    All documents of a language are read up to ``SAMPLE_DOCS``, and about so many
    of a more frequent one, picked by a hash of ``doc_id``, so that rare languages
    are learnt however large the table is.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("docs"))
    frequent = {r.lang: r.docs for r in sizes.where(F.col("docs") > SAMPLE_DOCS).collect()}
    share = F.lit(1.0)
    for lang, size in frequent.items():
        share = F.when(F.col("lang") == lang, SAMPLE_DOCS / size).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    picked = known.where(place < share * (1 << 40)).select("text", "lang")
    counts = picked.mapInArrow(_learn, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").select("lang", "gram").toPandas()
    return {lang: grams.to_numpy(np.int64).view(np.uint64) for lang, grams in top.groupby("lang")["gram"]}


class Identifier:
    """Compares documents with language profiles."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.zeros(1, np.uint64), *profiles.values()]))
        self.ranks = np.full((len(self.names), len(self.grams)), -1, np.int64)
        for row, name in zip(self.ranks, self.names, strict=True):
            row[np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def __call__(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The nearest language, and by how much of the second distance it is nearer."""
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        own = top_ranked(grams, counts)
        spot = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        there = np.where(self.grams[spot] == own, self.ranks[:, spot], -1)
        apart = np.where(there >= 0, np.abs(there - np.arange(len(own))), PROFILE).sum(axis=1)
        best = int(apart.argmin())
        others = np.delete(apart, best)
        return self.names[best], float(1 - apart[best] / max(others.min(), 1)) if len(others) else 1.0


def language_of(text: str | Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    A null text, or one without letters, is ``und`` with score 0; of equally
    near languages the first by name is taken.
    """
    known = Identifier(profiles)

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known(*x) for x in ngram_counts(texts.tolist())], columns=["lang_pred", "score"])

    return F.pandas_udf(run, "lang_pred string, score double")(text)
