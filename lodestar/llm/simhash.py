"""Near-duplicate documents by SimHash fingerprints, searched with pigeonring filtering.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes. Two fingerprints link if they differ in at most ``DISTANCE`` bits. The
search lays the bits on a ring of ``SEGMENTS`` equal segments. If two
fingerprints link, there is a segment from which every chain of consecutive
segments keeps to its share of the distance: one segment may differ in none of
its 16 bits, two in one, three in two, and all four in three.

The chain of two segments is an equality join: each fingerprint is filed under
its own 32 bits from each starting segment, and under those with one more bit
of the second segment set. Longer chains are tested inside these groups, before
the full distance. Groups only report links that connect something new, so n
copies give at most n - 1 links. A crowded group is divided by laying the 32
bits that are still free on a ring of their own. Nothing is capped: all links
between different fingerprints are found, directly or through others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodestar.llm.components import connected_components
from lodestar.llm.storage import stored
from lodestar.llm.words import slices, text_buffers, word_spans

DISTANCE = 3
SEGMENTS = 4
SEED = 42
#: Fingerprints in one group from which on the group is divided further.
CROWDED = 4096

#: Bits of each chain from the first segment on, and how many of them may differ.
_CHAINS = [(np.uint64((1 << 64) - (1 << (64 - 64 * n // SEGMENTS))), n * DISTANCE // SEGMENTS) for n in range(1, SEGMENTS + 1)]


def simhashes(texts: pa.Array, size: int) -> np.ndarray:
    """The fingerprint of every text, from its ``size``-word shingles, repeats included."""
    data, offsets = text_buffers(pc.ascii_lower(texts))
    starts, ends, owner = word_spans(data, offsets)
    out = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return out
    # The words again, with one space behind each, so that a shingle is one slice.
    lengths = ends - starts
    places = np.cumsum(lengths + 1) - lengths - 1
    order = np.arange(lengths.sum())
    before = np.cumsum(lengths) - lengths
    joined = np.full(places[-1] + lengths[-1], ord(" "), np.uint8)
    joined[order + np.repeat(places - before, lengths)] = data[order + np.repeat(starts - before, lengths)]
    joined = joined.tobytes()

    words = np.bincount(owner, minlength=len(texts))
    shingles = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    ahead = np.cumsum(shingles) - shingles
    first = np.arange(shingles.sum()) + np.repeat(np.cumsum(words) - words - ahead, shingles)
    last = first + np.repeat(np.minimum(words, size) - 1, shingles)
    spans = zip(places[first].tolist(), (places[last] + lengths[last]).tolist(), strict=True)
    hashes = np.fromiter(map(xxh64_intdigest, (joined[a:b] for a, b in spans), repeat(SEED)), np.uint64, len(first))

    filled = np.flatnonzero(shingles)
    votes = np.empty((len(filled), 64), bool)
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), ahead[filled])
        votes[:, bit] = 2 * ones > shingles[filled].astype(np.uint64)
    out[filled] = np.packbits(votes, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = simhashes(part.column("text"), size)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "fingerprint": pa.array(found.view(np.int64))})

    return run


def _on_ring(rows: DataFrame, bits: int) -> DataFrame:
    """File ``rows(node, value, key, free)`` by the chains of two segments of the ``bits`` free bits.

    A row comes once for each starting segment and, besides its own key, once
    for each bit of the second segment that it lacks: of two rows that differ
    in one bit there, one reaches the other's own key.
    """
    segment, half = bits // SEGMENTS, bits // 2
    low = (1 << bits) - 1 if bits < 64 else -1
    turned = f"(shiftleft(free, {segment} * start) | shiftrightunsigned(free, {bits} - {segment} * start)) & {low}L"
    extra = ", ".join(f"{1 << bit}L" for bit in range(half, half + segment))
    rows = rows.withColumn("start", F.explode(F.expr(f"sequence(0, {SEGMENTS - 1})"))).withColumn("free", F.expr(turned))
    # The first ring's turn is kept in the value, so that its chains begin at the top bits.
    value = "free" if bits == 64 else "value"
    rows = rows.select("node", F.col(value).alias("value"), "key", "free", "start", F.explode(F.expr(f"array(0L, {extra})")).alias("more"))
    return rows.where("free & more = 0").select(
        "node", "value",
        F.expr(f"shiftleft(key * {SEGMENTS} + start, {half}) | shiftrightunsigned(free | more, {half})").alias("key"),
        F.expr(f"free & {(1 << half) - 1}L").alias("free"),
    )


def _chained(value: np.uint64, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` keep to the budget of every chain, the whole ring last."""
    left = np.arange(len(others))
    for mask, budget in _CHAINS:
        left = left[np.bitwise_count((others[left] ^ value) & mask) <= budget]
    return left


def _group_links(values: np.ndarray, nodes: np.ndarray, out: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Links that connect the members of one group, each reached once."""
    while len(nodes) > 1:
        reached = [(values[0], nodes[0])]
        values, nodes = values[1:], nodes[1:]
        while reached and len(nodes):
            value, node = reached.pop()
            near = _chained(value, values)
            if len(near):
                out.append((np.full(len(near), node), nodes[near]))
                reached.extend(zip(values[near], nodes[near], strict=True))
                values, nodes = np.delete(values, near), np.delete(nodes, near)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside the groups of rows with one key, which come one after the other."""

    def links(key: np.ndarray, value: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        out = []
        bounds = np.r_[0, np.flatnonzero(np.diff(key)) + 1, len(key)]
        for at in np.flatnonzero(np.diff(bounds) > 1):
            group = slice(bounds[at], bounds[at + 1])
            _group_links(value[group], node[group], out)
        a, b = (np.concatenate([x[k] for x in out]) if out else np.zeros(0, np.int64) for k in (0, 1))
        return pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    rest = None
    for batch in batches:
        key, value, node = (batch.column(name).to_numpy() for name in ("key", "value", "node"))
        rows = [key, value.view(np.uint64), node]
        if rest is not None:
            rows = [np.concatenate(x) for x in zip(rest, rows, strict=True)]
        if len(rows[0]):
            cut = np.searchsorted(rows[0], rows[0][-1])
            yield links(*(x[:cut] for x in rows))
            rest = [x[cut:] for x in rows]
    if rest is not None:
        yield links(*rest)


def fingerprint_links(classes: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``classes(fingerprint)`` as all pairs within ``DISTANCE`` bits would."""
    within = lambda rows: rows.repartition("key").sortWithinPartitions("key").select("key", "value", "node").mapInArrow(_links, "a bigint, b bigint")
    start = classes.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("value"), F.lit(0).cast("bigint").alias("key"), F.col("fingerprint").alias("free"))
    rows = _on_ring(start, 64)
    sizes = rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowded)
    large = stored(sizes.select("key"), "simhash")
    if large.isEmpty():
        return within(rows)
    dense = _on_ring(rows.join(large, "key", "left_semi"), 32)
    return within(rows.join(large, "key", "left_anti")).unionByName(within(dense))


def similar_fingerprints(docs: DataFrame, shingle_words: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``DISTANCE`` bits, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A-Z count
    as a-z. A text with fewer words than a shingle is one shingle; a null, empty
    or blank text has fingerprint zero and links like any other. Returns one row
    per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Rows that repeat a
    ``doc_id`` each keep their own fingerprint. A row without ``doc_id`` links
    with nothing, and its ``component_id`` is null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInArrow(_fingerprints(shingle_words), "doc_id bigint, fingerprint bigint"), "simhash")
    named = signed.where("doc_id is not null")
    classes = stored(named.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash")
    components = connected_components(fingerprint_links(classes.select("fingerprint"), crowded))
    placed = classes.join(components, classes["fingerprint"] == components["node"], "left")
    placed = stored(placed.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "simhash")
    lowest = stored(placed.groupBy("component").agg(F.min("first").alias("component_id")), "simhash")
    groups = stored(placed.join(lowest, "component").select("fingerprint", "component_id"), "simhash")
    alone = signed.where("doc_id is null").withColumn("component_id", F.lit(None).cast("bigint"))
    found = named.join(groups, "fingerprint").select(alone.columns).unionByName(alone)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
