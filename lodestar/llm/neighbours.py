"""Nearest neighbours by cosine: a block matrix join with int8 products and exact rescoring.

Vectors are rounded to int8 once and packed into blocks. Each block of queries
meets each block of candidates once, in that short form. The product gives every
cosine up to a known quantisation error, so only pairs that can still be among
the nearest fetch their full vectors, by row number, and are recomputed in double
precision. Heaps merge what is left. The answer is exact, ties included.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import stored

BLOCK = 4096
QUERY_BLOCK = 512
_BLOCKS = "size int, block int, ids binary, numbers binary, whole binary, scales binary, lost binary"
_PAIRS = "query_row bigint, query_id bigint, row bigint, vec_id bigint"


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 form of unit vectors, the scale of each, and the length of what rounding took from it."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def _packed(frame: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array(frame["vector"].tolist(), np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of very large and very small components finite
    whole, scale, lost = quantised(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    return pd.DataFrame({
        "size": frame["size"].iloc[:1], "block": frame["block"].iloc[:1],
        "ids": [frame["vec_id"].to_numpy(np.int64).tobytes()], "numbers": [frame["row"].to_numpy(np.int64).tobytes()],
        "whole": [whole.tobytes()], "scales": [scale.tobytes()], "lost": [lost.tobytes()],
    })


class Tile:
    """A block of vectors in int8 form."""

    def __init__(self, ids: bytes, numbers: bytes, whole: bytes, scales: bytes, lost: bytes) -> None:
        self.ids, self.numbers = np.frombuffer(ids, np.int64), np.frombuffer(numbers, np.int64)
        whole = np.frombuffer(whole, np.int8).reshape(len(self.ids), -1)
        # Floats of single precision hold sums of fewer than 1,000 int8 products without rounding.
        self.whole = whole.astype(np.float32 if whole.shape[1] < 1000 else np.float64)
        self.scales, self.lost = np.frombuffer(scales), np.frombuffer(lost)

    def cosines(self, other: Tile) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest cosine that each pair can have; pairs of one id have none."""
        near = (self.whole @ other.whole.T) * (self.scales[:, None] * other.scales)
        error = self.lost[:, None] + (1 + self.lost[:, None]) * other.lost + 1e-6
        near[self.ids[:, None] == other.ids] = -np.inf
        return near - error, near + error


class Hopefuls:
    """For each query of a tile, the candidates that can be among its ``k`` nearest so far."""

    def __init__(self, queries: Tile, k: int) -> None:
        self.queries, self.k = queries, k
        self.least = np.full((len(queries.ids), k), -np.inf)
        self.pairs = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]

    def meet(self, tile: Tile) -> None:
        low, high = self.queries.cosines(tile)
        self.least = np.partition(np.hstack([self.least, low]), -self.k, axis=1)[:, -self.k :]
        query, other = np.nonzero((high >= self.least.min(axis=1)[:, None]) & (high > -np.inf))
        new = (query, tile.numbers[other], tile.ids[other], high[query, other])
        pairs = [np.concatenate(x) for x in zip(self.pairs, new, strict=True)]
        hopeful = pairs[3] >= self.least.min(axis=1)[pairs[0]]
        self.pairs = [x[hopeful] for x in pairs]

    def frame(self) -> pd.DataFrame:
        query, row, vec_id, _ = self.pairs
        return pd.DataFrame({"query_row": self.queries.numbers[query], "query_id": self.queries.ids[query], "row": row, "vec_id": vec_id})


def _hopeful_pairs(k: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, hopefuls = None, None
        for frame in frames:
            for row in frame.itertuples():
                if at != (row.size, row.q_block):
                    if hopefuls:
                        yield hopefuls.frame()
                    at = (row.size, row.q_block)
                    hopefuls = Hopefuls(Tile(row.q_ids, row.q_numbers, row.q_whole, row.q_scales, row.q_lost), k)
                hopefuls.meet(Tile(row.ids, row.numbers, row.whole, row.scales, row.lost))
        if hopefuls:
            yield hopefuls.frame()

    return run


def _cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    """Cosine of each pair of vectors, in double precision."""
    if not len(left):
        return pa.array([], pa.float64())
    begins = left.offsets.to_numpy()[:-1] - left.offsets[0].as_py()
    a, b = (x.flatten().to_numpy(zero_copy_only=False).astype(np.float64) for x in (left, right))
    total = lambda x: np.add.reduceat(x, begins)
    return pa.array(total(a * b) / (np.sqrt(total(a * a)) * np.sqrt(total(b * b))))


def _nearest(k: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rank the pairs of each query, which come one query after the other."""

        def ranked(done: dict[int, list]) -> pd.DataFrame:
            rows = [(q, rank, -i, score) for q, heap in done.items() for rank, (score, i) in enumerate(sorted(heap, reverse=True), 1)]
            return pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])

        heaps: dict[int, list] = {}
        for frame in frames:
            for query, vec_id, score in frame.itertuples(index=False):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
            last = {q: heaps.pop(q) for q in [*heaps][-1:]}
            yield ranked(heaps)
            heaps = last
        yield ranked(heaps)

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Both need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query
    with fewer candidates gets them all. A query's own id is no candidate.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do rows without ``vec_id``; vectors of different length are never
    compared. Rows that repeat both id and vector count once; an id with several
    vectors is a candidate with each, and as a query gets the nearest to any of them.
    """
    held, asked = _usable(vectors, BLOCK, k), _usable(queries, QUERY_BLOCK)
    tiles, asking = _tiles(held), _tiles(asked)
    there = tiles.groupBy("size").agg(F.max("block").alias("last"))
    asking = asking.join(there, "size").select(
        "size", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("block"), F.col("block").alias("q_block"),
        *(F.col(c).alias(f"q_{c}") for c in ("ids", "numbers", "whole", "scales", "lost")),
    )
    met = asking.join(tiles, ["size", "block"]).repartition("size", "q_block", "block").sortWithinPartitions("size", "q_block", "block")
    pairs = stored(met.mapInPandas(_hopeful_pairs(k), _PAIRS), "neighbours")
    full = pairs.join(held.select("row", "vector"), "row").join(asked.select(F.col("row").alias("query_row"), F.col("vector").alias("asked")), "query_row")
    scored = full.select("query_id", "vec_id", F.arrow_udf(_cosines, "double")("vector", "asked").alias("score"))
    ordered = scored.repartition("query_id").sortWithinPartitions("query_id")
    return ordered.mapInPandas(_nearest(k), "query_id bigint, rank int, vec_id bigint, score double")


def _usable(vectors: DataFrame, most: int, k: int | None = None) -> DataFrame:
    """Rows that take part, each with a number and its block of about ``most`` vectors.

    With ``k``, a vector that many rows share keeps its ``k + 1`` smallest ids:
    they are equally near to everything, so no other can be among the ``k`` nearest.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    if k is not None:
        copies = Window.partitionBy("vector").orderBy("vec_id")
        rows = rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    rows = rows.dropDuplicates(["vec_id", "vector"])
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector", F.size("vector").alias("size")), "neighbours")
    number = -(-rows.count() // most) or 1
    return rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(number)).cast("int"))


def _tiles(rows: DataFrame) -> DataFrame:
    """The blocks of ``rows`` in int8 form, one row each."""
    return stored(rows.groupBy("size", "block").applyInPandas(_packed, _BLOCKS), "neighbours")
