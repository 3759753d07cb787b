"""Mix the sources of a corpus to target weights, in fixed-length blocks of words.

The words of a source, document after document, are cut into blocks of
``BLOCK_WORDS``. Each output shard draws how many blocks it takes of each
source from a multinomial over what is left of the sources' quotas, so that the
whole mix meets them. The slots of a source are numbered through all shards;
pass p over a source visits its blocks in a pseudorandom order of its own, and
a join by block index brings slots and text together.

Counts are drawn for groups of shards first, then for the shards of each group in
a task of its own, so only a row per source and group passes through the Spark
driver. The slots made from those rows are many more than Spark expects, so their
joins ask for a merge join; they would be broadcast otherwise.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import numbered, stored
from lodestar.llm.words import mixed, slices, text_buffers, word_spans

BLOCK_WORDS = 256
SHARD_BLOCKS = 1 << 14
GROUP_SHARDS = 1 << 8
#: Documents numbered together within a source.
RUN_DOCS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take of each source: ``share`` of all words by weight, none over ``most`` times its size.

    What a capped source can't take is shared among the others by weight, again
    and again until no target is above its cap.
    """
    caps = [float(most * size) for size in sizes]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > caps[i]}
        for i in full or free:
            targets[i] = caps[i] if full else weights[i] * unit
        if not full:
            break
        free -= full
        left = share * sum(sizes) - sum(targets)
    return targets


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The places of ``index`` in a pseudorandom order of 0..n-1 that ``key`` picks (a Feistel network)."""
    half = np.uint64(max(1, -(-(max(n, 2) - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for turn in range(4):
            left, right = right, left ^ (mixed(right + np.uint64((key * 4 + turn) << 24)) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def multinomial_shares(quotas: np.ndarray, size: int, seed: int) -> Iterator[np.ndarray]:
    """Deal ``quotas`` out in shares of ``size``: each draws its counts from a multinomial over what is left."""
    random = np.random.default_rng(seed)
    left = np.array(quotas, np.int64)
    while left.sum():
        wanted = min(size, int(left.sum()))
        counts = np.zeros(len(left), np.int64)
        while counts.sum() < wanted:
            rest = left - counts
            counts = np.minimum(counts + random.multinomial(wanted - counts.sum(), rest / rest.sum()), left)
        yield counts
        left -= counts


def _slots(blocks: list[int], seed: int):
    """The slots of each group of shards: shard by shard, and source by source within it."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group, quotas, first in frame.itertuples(index=False):
                first = np.array(first, np.int64)
                for shard, counts in enumerate(multinomial_shares(quotas, SHARD_BLOCKS, seed + group)):
                    for number in np.flatnonzero(counts):
                        slots = np.arange(first[number], first[number] + counts[number])
                        turns = slots // blocks[number]
                        for turn in np.unique(turns):
                            own = slots[turns == turn]
                            key = zlib.crc32(f"{seed} {number} {turn}".encode())
                            block = permuted(own % blocks[number], blocks[number], key)
                            yield pd.DataFrame({"number": number, "block": block, "turn": turn, "shard": group * GROUP_SHARDS + shard, "slot": own})
                    first += counts

    return run


class Mix:
    """The drawn mix of ``docs``: what it takes of each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are not
    read. Sources are taken by code point, null last, and get ``weights`` in
    turn, again from the start when there are more sources. A null text has no
    words. The same rows, parameters and seed give the same mix. ``row`` may
    give each row's number; they are numbered as they come otherwise.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 0, row: Column | None = None):
        spark = docs.sparkSession
        words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        sizes = docs.select(F.col("doc_id").cast("long"), "source", words.alias("size"), (F.monotonically_increasing_id() if row is None else row).alias("row"))
        self.sizes = stored(sizes, "mixing")
        totals = self.sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        totals.sort(key=lambda r: (r.source is None, r.source or ""))
        amounts = [r["size"] for r in totals]
        targets = source_targets(amounts, [weights[i % len(weights)] for i in range(len(totals))], share, most)
        blocks = [-(-n // BLOCK_WORDS) for n in amounts]
        quotas = [min(most * b, round(t * b / n)) if n else 0 for n, b, t in zip(amounts, blocks, targets, strict=True)]
        rows = [(r.source, i, r["size"], targets[i]) for i, r in enumerate(totals)]
        self.sources = spark.createDataFrame(rows, "source string, number int, source_size bigint, target double")
        groups, first = [], np.zeros(len(quotas), np.int64)
        for group, counts in enumerate(multinomial_shares(np.array(quotas, np.int64), SHARD_BLOCKS * GROUP_SHARDS, seed)):
            groups.append((group, counts.tolist(), first.tolist()))
            first += counts
        drawn = spark.createDataFrame(groups, "group bigint, quotas array<bigint>, first array<bigint>")
        self.slots = drawn.repartition(max(1, min(len(groups), 1 << 14))).mapInPandas(_slots(blocks, seed), "number int, block bigint, turn bigint, shard bigint, slot bigint")
        self._runs = sum(r["rows"] for r in totals) // RUN_DOCS + 1

    def fragments(self) -> DataFrame:
        """Where documents and blocks overlap: ``row``, ``number``, ``block``, and the words ``low`` to ``high`` of the document."""
        own = self.sizes.join(self.sources, self.sizes["source"].eqNullSafe(self.sources["source"])).where("size > 0")
        own = own.select("row", "doc_id", "number", "size", F.pmod(F.xxhash64(F.coalesce("doc_id", "row")), F.lit(self._runs)).alias("run"))
        runs = own.groupBy("number", "run").agg(F.sum("size").alias("words"))
        before = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        runs = runs.select("number", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
        inside = Window.partitionBy("number", "run").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
        own = own.withColumn("at", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(runs, ["number", "run"])
        own = own.withColumn("at", F.col("at") + F.col("base"))
        last = F.floor((F.col("at") + F.col("size") - 1) / BLOCK_WORDS)
        own = own.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / BLOCK_WORDS), last)))
        low = F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("at"))
        high = F.least("size", (F.col("block") + 1) * BLOCK_WORDS - F.col("at"))
        return own.select("row", "doc_id", "number", "block", low.alias("low"), high.alias("high"))

    def taken(self) -> DataFrame:
        """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes of it."""
        times = self.slots.groupBy("number", "block").agg(F.count("*").alias("times"))
        words = self.fragments().join(times.hint("merge"), ["number", "block"]).groupBy("row").agg(F.sum((F.col("high") - F.col("low")) * F.col("times")).alias("taken"))
        own = self.sizes.join(self.sources, self.sizes["source"].eqNullSafe(self.sources["source"]))
        return own.join(words, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its passages, a row each: words ``low`` to ``high`` with the white space between them."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_buffers(part.column("text"))
            starts, _, owner = word_spans(data, offsets)
            first = np.searchsorted(owner, np.arange(part.num_rows + 1))
            bounds = np.r_[starts, len(data)]
            texts, origin, shards = [], [], []
            for i, passages in enumerate(part.column("passages").to_pylist()):
                for span in passages:
                    low, high = first[i] + span["low"], first[i] + span["high"]
                    begin = bounds[low] if span["low"] else offsets[i]
                    end = bounds[high] if high < first[i + 1] else offsets[i + 1]
                    texts.append(data[begin:end].tobytes().decode())
                    origin.append(i)
                    shards.append(span["shard"])
            rest = part.column("rest").take(pa.array(origin, pa.int64()))
            yield pa.record_batch({"text": pa.array(texts, pa.string()), "rest": rest, "shard": pa.array(shards, pa.int64())})


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 0, shards: bool = False
) -> DataFrame:
    """The text of the mix, in the columns of ``docs``.

    A row is a passage that one pass over its source takes of a document in one
    piece: the whole document where all its blocks are drawn. A document can so
    appear up to ``most`` times or in parts. ``n_chars``, if there, is counted
    anew. Rows that repeat a ``doc_id`` or have none are documents like any
    others. With ``shards``, a column ``mix_shard`` tells the output shard that
    drew the passage's first block; each shard has the sources in about the
    proportions of the whole mix, so it can be written and trained on alone.
    """
    docs_in = numbered(docs, "mixing")
    mix = Mix(docs_in.select("row", "doc.doc_id", "doc.text", "doc.source"), weights, share, most, seed, row=F.col("row"))
    drawn = mix.fragments().join(mix.slots.select("number", "block", "turn", "shard").hint("merge"), ["number", "block"])
    order = Window.partitionBy("row", "turn").orderBy("low")
    drawn = drawn.withColumn("new", (F.col("low") != F.coalesce(F.lag("high").over(order), F.lit(-1))).cast("int"))
    drawn = drawn.withColumn("piece", F.sum("new").over(order))
    spans = drawn.groupBy("row", "turn", "piece").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min_by("shard", "low").alias("shard"))
    # A text travels once, however many passages are taken of it.
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("low", "high", "shard"))).alias("passages"))
    rest = F.struct(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "text"]).alias("rest")
    rows = docs_in.select("row", "doc.text", rest).join(spans, "row").select("text", "rest", "passages")
    rows = rows.mapInArrow(_cut, rows.select("text", "rest", F.lit(0).cast("bigint").alias("shard")).schema)
    fields = {c: F.col("text") if c == "text" else F.col("rest")[c] for c in docs.columns}
    if "n_chars" in fields:
        fields["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    if shards:
        fields["mix_shard"] = F.col("shard")
    return rows.select([column.alias(name) for name, column in fields.items()])
