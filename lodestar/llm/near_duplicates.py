"""Near-duplicate documents by MinHash bands, odd sketches and exact set similarity.

Documents are compared as sets of word shingles. The steps:

1. One pass over the texts gives each document the digest of its set, its
   MinHash band keys and an *odd sketch*: every MinHash sample flips one bit of
   a 256-bit map, so equal samples cancel in the XOR of two maps and its
   population count estimates high similarities closely. Documents with equal
   sets are one class from here on, so exact copies cost nothing.
2. Classes that share a band key are candidates. Each is checked against the
   smallest of its band only, so a band of n classes gives n - 1 pairs.
   The sketches drop hopeless pairs; the full sets confirm the rest.
3. Bands whose classes are not yet all connected are searched once more, in
   blocks of bounded size that carry the full sets. Each class outside the
   band's largest component looks for a link to every other component.
4. Connected components of the confirmed links are the groups.

Every reported link is exact. Of a million pairs right at a threshold of 80%,
about 26 share no band and 5 more are dropped by their sketches; closer pairs are
safer still.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.storage import numbered, stored
from lodestar.llm.words import mixed, shingle_sets, slices
from lodestar.operators.joins import spread_join

BANDS, ROWS = 20, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256
#: Classes that one search task holds on either side.
BLOCK = 2048
#: How far an estimate may lie below the threshold: more than four standard deviations.
MARGIN = 0.25

_FACTORS = np.random.default_rng(20).integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SIGNATURE = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>, bands array<bigint>"


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` hash functions."""
    low = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(low, np.multiply.outer(short[at : at + 4096], _FACTORS).min(axis=0), out=low)
    return low


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One row of ``SKETCH_BITS`` / 64 words per row of MinHash samples: bits hit an odd number of times."""
    spots = mixed(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flat = spots.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.reshape(len(samples), SKETCH_BITS).astype(np.uint8), axis=1).view(np.int64)


def most_differing_bits(threshold: float) -> int:
    """The XOR population count at which the estimated similarity is ``threshold`` less the margin."""
    differing = 1 - max(threshold - MARGIN, 0)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * differing / SKETCH_BITS))))


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                samples = np.stack([min_hashes(s) for s in sets])
                rolled = np.zeros((len(sets), BANDS), np.uint64)
                for k in range(ROWS):
                    rolled = mixed(rolled + samples.reshape(-1, BANDS, ROWS)[:, :, k] + np.arange(1, BANDS + 1, dtype=np.uint64))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "sketch": pa.array(list(odd_sketches(samples)), pa.list_(pa.int64())),
                    "bands": pa.array(list(rolled.view(np.int64)), pa.list_(pa.int64())),
                })

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                yield pa.record_batch({"node": part.column("doc_id"), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return run


def shared_shingles(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many shingles two stored sets have in common."""
    read = lambda x: np.frombuffer(x, np.uint64)
    return pd.Series([np.intersect1d(read(x), read(y), assume_unique=True).size for x, y in zip(a, b, strict=True)], dtype="int64")


def _block_links(percent: int, bits: int):
    """Links between components inside one block; at most one per query and component."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in block["shingles"]]
        sizes = np.array([len(s) for s in sets])
        sketches = np.array(block["sketch"].tolist(), np.int64)
        nodes, asks = block["node"].to_numpy(), block["asks"].to_numpy()
        roots = block["component"].to_numpy().copy()
        held = np.flatnonzero(~asks)
        found = []
        for x in np.flatnonzero(asks):
            apart = np.bitwise_count(sketches[held] ^ sketches[x]).sum(axis=1)
            small, large = np.minimum(sizes[held], sizes[x]), np.maximum(sizes[held], sizes[x])
            near = (apart <= bits) & (100 * small >= percent * large)
            rest = held[near][np.argsort(apart[near], kind="stable")]
            step = 16
            while len(rest := rest[roots[rest] != roots[x]]):
                now, rest, step = rest[:step], rest[step:], step * 4
                values = np.concatenate([sets[y] for y in now])
                spots = np.minimum(np.searchsorted(sets[x], values), sizes[x] - 1)
                common = np.add.reduceat((sets[x][spots] == values).astype(np.int64), np.cumsum(sizes[now]) - sizes[now])
                for y in now[100 * common >= percent * (sizes[now] + sizes[x] - common)]:
                    if roots[y] != roots[x]:
                        found.append((nodes[x], nodes[y]))
                        roots[roots == roots[y]] = roots[x]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` per cent alike, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    compared with A-Z in lower case. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and
    ``kept`` (true for that document). A null, empty or blank text has no
    shingles and is a group of its own; so is a row without ``doc_id``, whose
    ``component_id`` is null and which is kept. Rows that repeat a ``doc_id``
    share its group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInArrow(_signatures(shingle_words), _SIGNATURE), "near_duplicates")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "sketch", "bands")).alias("first"))
    classes = stored(classes.select("digest", F.col("first.doc_id").alias("node"), "first.n_shingles", "first.sketch", "first.bands"), "near_duplicates")
    links = _links(texts, classes, shingle_words, percent)
    groups = classes.select("digest", "node").join(connected_components(links), "node", "left")
    groups = stored(groups.select("digest", F.coalesce("component", "node").alias("component_id")), "near_duplicates")
    with_group = filled.join(groups, "digest").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return with_group.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first row of each group left, all columns and other rows as they were.

    Rows that repeat an id or have none are compared like any others.
    """
    rows = numbered(docs, "near_duplicates")
    dropped = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, percent).where("not kept")
    return rows.join(dropped.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def _links(texts: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links that connect the classes as all pairs above the threshold would."""
    bits = most_differing_bits(percent / 100)
    members = classes.select("node", F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    heads = stored(heads.withColumnRenamed("band", "key"), "near_duplicates")
    # A band with 1/128 of all classes is spread; no more than 128 of each kind of band can be that large.
    least = classes.count() // 128 + 1
    large = [r[0] for r in heads.where(F.col("n") >= least).orderBy(F.desc("n")).limit(128 * BANDS).select("key").collect()]
    members = stored(spread_join(members, heads, "band", "key", keys=large).select("key", "node", "head", "n"), "near_duplicates")

    numbers = classes.select("node", "n_shingles", "sketch")
    first = numbers.toDF("a", "a_size", "a_sketch")
    second = numbers.toDF("b", "b_size", "b_sketch")
    pairs = members.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    apart = sum((F.bit_count(F.col("a_sketch")[k].bitwiseXOR(F.col("b_sketch")[k])) for k in range(1, SKETCH_BITS // 64)),
                F.bit_count(F.col("a_sketch")[0].bitwiseXOR(F.col("b_sketch")[0])))
    alike = (apart <= bits) & (100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
    pairs = stored(pairs.join(first, "a").join(second, "b").where(alike).select("a", "b", "a_size", "b_size"), "near_duplicates")

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "node bigint, shingles binary")
    sets = stored(sets.dropDuplicates(["node"]), "near_duplicates")
    common = F.pandas_udf(shared_shingles, "bigint")("a_set", "b_set")
    links = (
        pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
        .withColumn("common", common)
        .where(100 * F.col("common") >= percent * (F.col("a_size") + F.col("b_size") - F.col("common")))
        .select("a", "b")
    )
    links = stored(links, "near_duplicates")
    return links.unionByName(_remaining_links(members, classes, sets, links, percent, bits))


def _remaining_links(members: DataFrame, classes: DataFrame, sets: DataFrame, links: DataFrame, percent: int, bits: int) -> DataFrame:
    """Links inside bands of three or more classes that the links to their heads left in several components."""
    placed = members.where("n > 2").join(connected_components(links), "node", "left")
    placed = stored(placed.select("key", "node", F.coalesce("component", "node").alias("component")), "near_duplicates")
    shares = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    open_bands = shares.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts")
    ).where("parts > 1")
    tiles = open_bands.select(
        "key", F.col("main.component").alias("main"),
        F.ceil(F.col("n") / BLOCK).cast("int").alias("held_tiles"),
        F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("ask_tiles"),
    )
    rows = placed.join(stored(tiles, "near_duplicates"), "key")
    rows = rows.join(classes.select("node", "sketch"), "node").join(sets, "node")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    carried = ("node", "component", "sketch", "shingles")
    held = rows.select("key", own("held_tiles").alias("i"), every("ask_tiles").alias("j"), F.lit(False).alias("asks"), *carried)
    asking = rows.where("component <> main").select("key", every("held_tiles").alias("i"), own("ask_tiles").alias("j"), F.lit(True).alias("asks"), *carried)
    return held.unionByName(asking).groupBy("key", "i", "j").applyInPandas(_block_links(percent, bits), "a bigint, b bigint")
