"""Text quality by a support vector machine over naive Bayes features.

A text's features are indicators: which byte n-grams it has, and which n-grams
of word shapes (case, last character, whether a word repeats the one before).
Each indicator is scaled by the log ratio of its frequencies in good and bad
texts; a linear hinge-loss model is fitted to them by dual coordinate descent.

Tasks count the features. Only those that tell good from bad texts most clearly
enter the model, so that a text of any length is one small bitmap for the fit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import stored
from lodestar.llm.words import slices, text_buffers, word_hashes, word_spans

HASHED = 1 << 17
SHAPES = 24
FEATURES = HASHED + (SHAPES + 1) ** 3 + 1
#: Labelled texts that the model is fitted on, at most about.
SAMPLE_DOCS = 8_000
#: Features in the model. With the sample, they bound what is sent for the fit to 8 MB and what it holds to 140 MB.
CHOSEN = 1 << 13
_MULTIPLIER = np.uint32(2654435761)


def indicators(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text (null: empty) the sorted numbers of its features; the last feature is in every text."""
    data, offsets = text_buffers(column)
    starts, ends, owner = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends, lower=False)
    upper = (data >= 65) & (data <= 90)
    last = data[ends - 1] if len(ends) else data[:0]
    mark = ~((last >= 128) | ((last | 32) >= 97) & ((last | 32) <= 122))
    tail = np.where(mark, np.where(np.isin(last, np.frombuffer(b".,;:?", np.uint8)), 1, 2), 0)
    second = upper[np.minimum(starts + 1, ends - 1)] & (ends - starts > 1) if len(starts) else upper[:0]
    same = np.r_[False, hashes[1:] == hashes[:-1]] if len(hashes) else upper[:0]
    shape = 1 + (upper[starts] + 2 * second + 4 * tail + 12 * same) if len(starts) else np.zeros(0, np.int64)
    first = np.searchsorted(owner, np.arange(len(column) + 1))
    wide = data.astype(np.uint32)
    for i in range(len(column)):
        b = wide[offsets[i] : offsets[i + 1]]
        pairs = (b[:-1] << np.uint32(8)) | b[1:]
        grams = np.concatenate([b + np.uint32(1 << 25), pairs + np.uint32(1 << 26), (pairs[:-1] << np.uint32(8)) | b[2:]])
        s = shape[first[i] : first[i + 1]]
        there = np.zeros(FEATURES, bool)
        there[(grams * _MULTIPLIER) >> np.uint32(15)] = True
        there[HASHED + s] = True
        there[HASHED + s[:-1] * (SHAPES + 1) + s[1:]] = True
        there[HASHED + (s[:-2] * (SHAPES + 1) + s[1:-1]) * (SHAPES + 1) + s[2:]] = True
        there[-1] = True
        yield np.flatnonzero(there)


@dataclass
class QualityModel:
    """Weight of each feature, and how a margin becomes a probability."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        scaled = self.ratios[features]
        return float(self.weights[features] @ scaled / math.sqrt(scaled @ scaled + 1e-12))

    def score(self, features: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.margin(features) + self.shift))))


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's smoothed share among the good texts (second row of ``counts``) to that among the bad."""
    shares = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    ratios[-1] = 1.0
    return ratios


def clearest(ratios: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Numbers of the ``CHOSEN`` features with the largest ratios, weighed by how many texts have them; the last always counts."""
    worth = np.abs(ratios) * np.sqrt(counts.sum(axis=0))
    worth[-1] = np.inf
    return np.sort(np.argsort(-worth, kind="stable")[:CHOSEN])


def fitted(bitmaps: np.ndarray, good: np.ndarray, aside: np.ndarray, ratios: np.ndarray, chosen: np.ndarray, rounds: int = 12, cost: float = 1.0) -> QualityModel:
    """Fit the hinge-loss model by dual coordinate descent, then its probabilities on the texts left ``aside``.

    A text's bitmap tells which of the ``chosen`` features it has.
    """
    random = np.random.default_rng(0)
    texts = [np.flatnonzero(np.unpackbits(b, count=len(chosen)).view(bool)).astype(np.uint16) for b in bitmaps]
    ratio, weights = ratios[chosen], np.zeros(len(chosen))
    norms = np.array([math.sqrt(ratio[own] @ ratio[own] + 1e-12) for own in texts])
    duals, signs = np.zeros(len(good)), np.where(good, 1.0, -1.0)
    for _ in range(rounds):
        for i in random.permutation(np.flatnonzero(~aside)):
            scaled = ratio[texts[i]] / norms[i]
            gradient = signs[i] * (weights[texts[i]] @ scaled) - 1
            new = min(max(duals[i] - gradient, 0.0), cost)
            if new != duals[i]:
                weights[texts[i]] += (new - duals[i]) * signs[i] * scaled
                duals[i] = new
    model = QualityModel(np.zeros(FEATURES), np.zeros(FEATURES))
    model.ratios[chosen], model.weights[chosen] = ratio, weights
    check = np.flatnonzero(aside) if len(set(good[aside].tolist())) == 2 else np.arange(len(good))
    margins = np.array([model.margin(chosen[texts[i]]) for i in check])
    # Newton steps for a logistic curve, with counts smoothed so that separable classes keep it finite.
    n1, n0 = good[check].sum(), (~good[check]).sum()
    wanted = np.where(good[check], (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    curve, rows = np.array([1.0, 0.0]), np.stack([margins, np.ones(len(check))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ rows, -30, 30)))
        hessian = (rows * (p * (1 - p))) @ rows.T + 1e-3 * np.eye(2)
        curve = curve - np.linalg.solve(hessian, rows @ (p - wanted) + 1e-3 * (curve - [1.0, 0.0]))
    model.slope, model.shift = max(float(curve[0]), 1e-3), float(curve[1])
    return model


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many good and how many bad texts have each feature."""
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            for label, own in zip(part.column("good").to_pylist(), indicators(part.column("text")), strict=True):
                counts[int(label), own] += 1
    label, feature = np.nonzero(counts)
    yield pa.record_batch({"good": pa.array(label == 1), "feature": pa.array(feature), "texts": pa.array(counts[label, feature])})


def _among(features: np.ndarray) -> np.ndarray:
    there = np.zeros(FEATURES, bool)
    there[features] = True
    return there


def _bitmaps(chosen: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = [np.packbits(_among(x)[chosen]).tobytes() for x in indicators(part.column("text"))]
                yield pa.record_batch({c: part.column(c) for c in ("doc_id", "good", "aside")} | {"bitmap": pa.array(own, pa.binary())})

    return run


def learn_quality(labelled: DataFrame) -> QualityModel:
    """Fit the model on ``labelled(doc_id, text, good)``, of which about ``SAMPLE_DOCS`` rows are used.

    The rows are picked by a hash of ``doc_id``, and a fifth of them is left
    aside for the probabilities; rows without a label are left out. With labels
    of one kind only, every text gets that label's share.
    """
    known = labelled.where("good is not null").select("doc_id", "text", "good")
    share = SAMPLE_DOCS / max(known.count(), 1)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * (1 << 40))
    sample = stored(picked.withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(5)) == 0), "quality_sample")

    found = sample.where("not aside").mapInArrow(_feature_counts, "good boolean, feature bigint, texts bigint")
    found = found.groupBy("good", "feature").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros((2, FEATURES))
    counts[found["good"].to_numpy().astype(int), found["feature"].to_numpy()] = found["texts"].to_numpy()
    ratios = log_count_ratios(counts)
    chosen = clearest(ratios, counts)

    rows = sample.mapInArrow(_bitmaps(chosen), "doc_id bigint, good boolean, aside boolean, bitmap binary").orderBy("doc_id", "bitmap").toArrow()
    good = rows["good"].to_numpy().astype(bool)
    if len(set(good.tolist())) < 2:
        return QualityModel(np.ones(FEATURES), np.zeros(FEATURES), 1.0, 30.0 if good.any() else 0.0)
    bitmaps = np.stack([np.frombuffer(b.as_py(), np.uint8) for b in rows["bitmap"]])
    return fitted(bitmaps, good, rows["aside"].to_numpy().astype(bool), ratios, chosen)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that a text is good; a null text counts as empty."""

    def run(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        return pd.Series([model.score(x) for part in slices(batch, "text") for x in indicators(part.column("text"))], dtype="float64")

    return F.pandas_udf(run, "double")(text)
