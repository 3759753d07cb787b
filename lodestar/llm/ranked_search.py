"""Ranked lexical search of a whole corpus for many queries at once.

Queries of one set share terms, and often whole groups of terms. Work on what
they share is done once:

1. The queries are dealt into blocks of bounded size. One pass over the texts
   counts the block's terms in every document, and no others.
2. Sets of terms that several queries hold are mined: the pair that most
   queries share becomes a node of its own, then pairs of nodes, until no two
   queries have a pair in common. The nodes form a graph without cycles.
3. For a stretch of documents, each term gives an array of partial scores. Each
   node adds up two arrays, once for all queries above it; a query's scores are
   the sum of its few remaining nodes.
4. Every task keeps the best documents of each query, and a window ranks what
   the tasks found.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z
in lower case. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import stored
from lodestar.llm.words import slices, text_buffers, word_hashes, word_spans

#: Distinct terms of all queries in one block, counted per query, on average.
BLOCK_TERMS = 1 << 16
#: Numbers that the arrays of one stretch of documents may hold.
CELLS = 1 << 21

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")
_LETTERS[ord("A") : ord("Z") + 1] += 32


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term in ``texts``, and the number of its text."""
    data, offsets = text_buffers(texts)
    data = _LETTERS[data]
    starts, ends, owner = word_spans(data, offsets)
    return word_hashes(data, starts, ends, lower=False).view(np.int64), owner


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            terms, owner = text_terms(part.column("text"))
            yield pa.record_batch({"item_id": part.column("item_id").take(pa.array(owner)), "term": pa.array(terms)})


def shared_sets(queries: list[list[int]], first: int) -> tuple[list[list[tuple[int, int]]], list[list[int]]]:
    """Mine the sets of numbers that several of ``queries`` share.

    Returns rounds of pairs and what is left of each query. The pairs are
    numbered from ``first`` on; a pair joins two numbers of the queries or of
    earlier rounds.
    """
    rounds = []
    while True:
        held = Counter(x for query in queries for x in query)
        queries = [sorted(query, key=lambda x: (-held[x], x)) for query in queries]
        common = Counter(pair for query in queries for pair in zip(query, query[1:]))
        picked = []
        for query in queries:
            at = {}
            for i in sorted(range(len(query) - 1), key=lambda i: -common[query[i], query[i + 1]]):
                if common[query[i], query[i + 1]] > 1 and i - 1 not in at and i + 1 not in at:
                    at[i] = (query[i], query[i + 1])
            picked.append(at)
        uses = Counter(pair for at in picked for pair in at.values())
        made = {pair: first + k for k, pair in enumerate(pair for pair, n in uses.items() if n > 1)}
        if not made:
            return rounds, queries
        for k, at in enumerate(picked):
            at = {i: made[pair] for i, pair in at.items() if pair in made}
            queries[k] = [at.get(i, x) for i, x in enumerate(queries[k]) if i - 1 not in at]
        rounds.append(list(made))
        first += len(made)


@dataclass
class QueryBlock:
    """A bounded set of queries with their terms, and how to score them together."""

    items: list[int | None]
    terms: np.ndarray
    rounds: list[list[tuple[int, int]]]
    sums: list[list[int]]

    @classmethod
    def of(cls, rows: list[tuple[int | None, int]]) -> QueryBlock:
        """A block from the distinct pairs of query and term."""
        terms = np.unique(np.array([term for _, term in rows], np.int64))
        number = {term: k for k, term in enumerate(terms.tolist())}
        queries: dict[int | None, list[int]] = {}
        for item, term in rows:
            queries.setdefault(item, []).append(number[term])
        return cls(list(queries), terms, *shared_sets(list(queries.values()), len(terms)))

    @property
    def size(self) -> int:
        """Number of terms and shared sets."""
        return len(self.terms) + sum(map(len, self.rounds))

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """One row of scores per query from one row of ``impacts`` per term."""
        partial = np.empty((self.size, impacts.shape[1]), np.int64)
        partial[: len(impacts)] = impacts
        at = len(impacts)
        for pairs in self.rounds:
            left, right = np.array(pairs).T
            np.add(partial[left], partial[right], out=partial[at : at + len(pairs)])
            at += len(pairs)
        return np.stack([partial[nodes].sum(axis=0) for nodes in self.sums])


def _counts(terms: np.ndarray):
    """Per document, how many terms it has and how often each of ``terms`` occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, owner = text_terms(part.column("text"))
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                wanted = terms[at] == found
                places, times = np.unique(owner[wanted] * len(terms) + at[wanted], return_counts=True)
                ends = np.searchsorted(places, np.arange(part.num_rows + 1) * len(terms)).astype(np.int32)
                listed = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "length": pa.array(np.bincount(owner, minlength=part.num_rows)),
                    "terms": listed(places % len(terms)),
                    "times": listed(times),
                })

    return run


class Best:
    """The ``k`` best documents of each query in a stream of scores."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.ones(queries, np.int64)
        self.held = [np.zeros((3, 0), np.int64)]
        self.room = max(4 * queries * k, 1 << 16)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in ``scores``, one row per query and one column per document."""
        query, doc = np.nonzero(scores >= self.least[:, None])
        self.held.append(np.stack([query, scores[query, doc], docs[doc]]))
        if sum(x.shape[1] for x in self.held) > self.room:
            self.ranked()

    def ranked(self) -> np.ndarray:
        """Query, score and document of the best so far."""
        found = np.concatenate(self.held, axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, rank == self.k - 1]
        self.least[last[0]] = last[1]
        self.held = [found[:, rank < self.k]]
        return self.held[0]


def _scored(block: QueryBlock, weights: np.ndarray, docs: int, length: int, k: int):
    """The best documents of each query in one task."""
    step = max(CELLS // block.size, 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(block.items), k)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                terms, times = part.column("terms"), part.column("times").flatten().to_numpy().astype(np.int64)
                column = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                row = terms.flatten().to_numpy()
                norm = 50 + 50 * part.column("length").to_numpy() * docs // length
                impacts = np.zeros((len(block.terms), part.num_rows), np.int64)
                impacts[row, column] = weights[row] * (1_000_000_000 * times // (1000 * times + 20 * norm[column]))
                best.add(block.scores(impacts), part.column("doc_id").to_numpy())
        query, score, doc = best.ranked()
        yield pa.record_batch({"item_id": pa.array([block.items[q] for q in query], pa.int64()), "doc_id": pa.array(doc), "score": pa.array(score)})

    return run


def _best_of_block(texts: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    schema = "doc_id bigint, length bigint, terms array<int>, times array<int>"
    counted = stored(texts.mapInArrow(_counts(block.terms), schema).where("length > 0"), "ranked_search")
    docs, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(block.terms))]
    found = counted.where("doc_id is not null and size(terms) > 0")
    return found.mapInArrow(_scored(block, np.array(weights, np.int64), docs, length, k), "item_id bigint, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents of ``docs(doc_id, text)`` that match each of ``items(item_id, text)`` best.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, highest score
    first, ties by smaller ``doc_id``. Each distinct term of an item adds its
    weight times its saturated frequency in the document; weights fall with the
    number of documents that hold the term, and frequencies count less in long
    documents. All arithmetic is in whole numbers. Documents without a score
    above 0 are left out, so an item without terms has no rows. Rows that repeat
    an ``item_id`` are one item; rows that repeat a ``doc_id`` are ranked each
    for itself. A document without ``doc_id`` counts in the statistics but is not
    ranked. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    queries = items.select(F.col("item_id").cast("long"), "text").mapInArrow(_query_terms, "item_id bigint, term bigint")
    queries = stored(queries.distinct(), "ranked_search")
    blocks = -(-queries.count() // block_terms)
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1))))
    found = []
    for number in range(blocks):
        rows = [tuple(row) for row in dealt.where(F.col("block") == number).select("item_id", "term").collect()]
        if rows:
            found.append(_best_of_block(texts, QueryBlock.of(rows), k))
    empty = queries.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    best = reduce(DataFrame.unionByName, found, empty)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
