"""Pack tokenised documents into fixed-length sequences with a grouping genetic algorithm.

A document longer than a sequence is cut into full sequences; only what is left
of it, and shorter documents, need packing. Those pieces are dealt to *islands*
of a bounded number of pieces. Pieces of equal length are interchangeable, so
an island evolves packings of its multiset of lengths: a bin is a tuple of
lengths. Crossover injects whole well-filled bins of another packing, removes
the bins that would use a piece twice, and puts displaced pieces where they fit
best. Between epochs each island's best packing migrates to the next island,
where its bins serve as a parent. An island stops when it reaches the least
number of sequences its tokens need.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm.storage import stored
from lodestar.llm.words import slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER_FILE = "byte_bpe_50k.json"
#: White space that the fast encoder's pattern can't split: it keeps a way back for every character.
_LONG_SPACE = re.compile(r"\s{100000}")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

ISLAND_PIECES = 8192
POPULATION = 6
GENERATIONS = 8
EPOCHS = 2

Bins = list[tuple[int, ...]]
_PIECES = "doc_id bigint, serial bigint, piece int, start bigint, length int, ids binary"
_STATE = "island bigint, lengths array<int>, bins array<array<int>>, needed int"


@functools.cache
def byte_bpe(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer whose ranks lie in ``folder``."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@functools.cache
def patient_byte_bpe(folder: str) -> Tokenizer:
    """The same tokenizer in a slower form that takes any text."""
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The tokens of a whole text."""
    if len(text) >= 100_000 and _LONG_SPACE.search(text):
        return np.array(patient_byte_bpe(folder).encode(text, add_special_tokens=False).ids, np.uint32)
    return byte_bpe(folder).encode_to_numpy(text, allowed_special="all")


def _tokenised(folder: str, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(token_ids(text or "", folder), end).astype("<u4")
                    first = len(ids) % capacity or capacity
                    cuts = [0, *range(first, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, serial, piece, a, b - a, ids[a:b].tobytes()))
                        serial += 1
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
                names = ("doc_id", "serial", "piece", "start", "length", "ids")
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def best_fit(bins: Bins, pieces: list[int], capacity: int) -> Bins:
    """Put ``pieces``, longest first, each into the bin with the least room that takes it."""
    rooms: dict[int, list[list[int]]] = {}
    open_rooms = 0
    full = []
    for b in bins:
        room = capacity - sum(b)
        if room:
            rooms.setdefault(room, []).append(list(b))
            open_rooms |= 1 << room
        else:
            full.append(b)
    for piece in sorted(pieces, reverse=True):
        fitting = open_rooms >> piece
        if fitting:
            room = piece + (fitting & -fitting).bit_length() - 1
            own = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, own = capacity, []
        own.append(piece)
        if room == piece:
            full.append(tuple(own))
        else:
            rooms.setdefault(room - piece, []).append(own)
            open_rooms |= 1 << (room - piece)
    return full + [tuple(b) for same in rooms.values() for b in same]


def injected(parent: Bins, donor: Bins, supply: np.ndarray, capacity: int, share: float, random: np.random.Generator) -> Bins:
    """A child of ``parent`` that holds a random ``share`` of the fullest bins of ``donor``.

    Every piece of ``supply`` (their number by length) ends up in one bin.
    """
    left = supply.tolist()

    def fits(b: tuple[int, ...]) -> bool:
        for k, piece in enumerate(b):
            left[piece] -= 1
            if left[piece] < 0:
                for back in b[: k + 1]:
                    left[back] += 1
                return False
        return True

    order = sorted(random.permutation(len(donor)).tolist(), key=lambda i: -sum(donor[i]))
    child = [donor[i] for i in order[: int(share * len(order))] if fits(donor[i])]
    child += [b for b in parent if fits(b)]
    return best_fit(child, [piece for piece, n in enumerate(left) for _ in range(n)], capacity)


def evolved(lengths: list[int], elites: list[Bins], capacity: int, seed: int) -> Bins:
    """The best packing found of pieces of these ``lengths``, starting from ``elites`` as well."""
    needed = -(-sum(lengths) // capacity)
    supply = np.bincount(lengths, minlength=capacity + 1)
    random = np.random.default_rng(seed)
    # The fuller its bins, the better a packing of as many bins can still become.
    worth = lambda bins: (len(bins), -sum(sum(b) ** 2 for b in bins))
    people = [best_fit([], lengths, capacity)]
    if len(people[0]) == needed:
        return people[0]
    people += [injected(people[0], elite, supply, capacity, 1.0, random) for elite in elites]
    while len(people) < POPULATION:
        some = random.permutation(lengths)[: len(lengths) // 2].tolist()
        people.append(injected([], best_fit([], some, capacity), supply, capacity, 0.5, random))
    for _ in range(GENERATIONS):
        people.sort(key=worth)
        if len(people[0]) == needed:
            break
        a, b = random.choice(POPULATION // 2, 2, replace=False)
        people[-1] = injected(people[a], people[b], supply, capacity, random.uniform(0.2, 0.6), random)
        # Mutation: a packing gives up its emptiest bins.
        c = int(random.integers(POPULATION // 2))
        people[-2] = injected([], people[c], supply, capacity, random.uniform(0.7, 0.95), random)
    return min(people, key=worth)


def _evolve(capacity: int, epoch: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bins = []
            for row in frame.itertuples():
                elites = [[tuple(map(int, b)) for b in x] for x in (row.bins, row.guests) if x is not None and len(x)]
                lengths = np.asarray(row.lengths).tolist()
                bins.append([list(b) for b in evolved(lengths, elites, capacity, epoch * 1_000_003 + row.island)])
            needed = [-(-int(np.sum(x)) // capacity) for x in frame["lengths"]]
            yield pd.DataFrame({"island": frame["island"], "lengths": frame["lengths"], "bins": bins, "needed": needed})

    return run


def packed_bins(lengths: DataFrame, capacity: int, islands: int) -> DataFrame:
    """Pack every island of ``lengths(island, length)``: columns ``island`` and ``bins``."""
    state = lengths.groupBy("island").agg(F.sort_array(F.collect_list("length")).alias("lengths"))
    nothing = F.lit(None).cast("array<array<int>>")
    # An island has few bytes but much work: each gets a task, or thousands share them evenly.
    state = state.withColumns({"bins": nothing, "guests": nothing}).repartition(min(islands, 4096), "island")
    state = stored(state.mapInPandas(_evolve(capacity, 0), _STATE), "packing")
    for epoch in range(1, EPOCHS):
        short = state.where(F.size("bins") > F.col("needed"))
        if short.isEmpty():
            break
        guests = state.select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("bins").alias("guests"))
        again = short.join(guests, "island", "left").select("island", "lengths", "bins", "guests")
        done = state.where(F.size("bins") <= F.col("needed"))
        state = stored(done.unionByName(again.mapInPandas(_evolve(capacity, epoch), _STATE)), "packing")
    return state.select("island", "bins")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack them into sequences of at most ``capacity`` tokens.

    Each document gets the token ``end`` behind its last; a null text is empty
    and so a single token. Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` (tokens of the document before it), ``length``, ``sequence_id``,
    ``offset`` (its place in the sequence) and ``ids`` (little-endian unsigned
    32-bit). The pieces of a sequence follow each other without gaps. Rows that
    repeat a ``doc_id`` are packed like any others. ``tokenizer_dir`` defaults
    to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(texts.mapInArrow(_tokenised(folder, capacity, end), _PIECES), "packing")
    short = pieces.where(F.col("length") < capacity)
    islands = math.ceil(short.count() / ISLAND_PIECES) or 1
    # A multiple of the islands' number would leave some empty; the hash spreads copies of a document too.
    short = short.withColumn("island", F.pmod(F.xxhash64("serial"), F.lit(islands)))
    bins = packed_bins(short.select("island", "length"), capacity, islands)

    slots = bins.select("island", F.posexplode("bins").alias("bin", "held"))
    slots = slots.select("island", "bin", "held", F.posexplode("held").alias("k", "length"))
    before = F.aggregate(F.slice("held", F.lit(1), F.col("k")), F.lit(0), lambda total, x: total + x)
    turn = lambda *order: F.row_number().over(Window.partitionBy("island", "length").orderBy(*order))
    slots = slots.select("island", "length", (-1 - F.col("island") * (2 * ISLAND_PIECES * capacity) - F.col("bin")).alias("sequence_id"), before.alias("offset"), turn("bin", "k").alias("turn"))
    places = short.select("island", "length", "serial", turn("serial").alias("turn"))
    # The stored bins are small but hold a slot for every piece: no case for a broadcast.
    places = places.join(slots.hint("merge"), ["island", "length", "turn"])
    columns = ("doc_id", "piece", "start", "length", "sequence_id", "offset", "ids")
    packed = short.join(places.select("serial", "sequence_id", "offset"), "serial").select(*columns)
    full = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": F.col("serial"), "offset": F.lit(0)})
    return full.select(*columns).unionByName(packed)
