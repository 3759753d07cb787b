"""The prefix trie of all conversations, built by cutting them at half depth.

Conversations that begin with the same turns share the nodes of those turns.
The trie tells how many tokens a cache of common prefixes saves, and where
conversations branch. It is built as in a van Emde Boas layout:

1. *Cut.* A trie of height 2g is cut into an upper trie of height g and the
   forest below it, and so on down to single turns. All cuts of all heights
   are made at once, because they need nothing from each other.
2. *Name.* A prefix is named by the XOR of its turns' hashes (128 bits, each
   turn hashed with its depth). The name of a cut prefix is the XOR of the upper
   halves above it, so no conversation is read from its start to its end.
3. *Build.* Rows with one name are one node.
4. *Graft.* Each forest is summed up below its cut prefix, and the sum is added
   to the prefixes of the upper half that lead there.

The number of shuffles does not depend on the depth, no conversation or node
is gathered in one task, and rows grow with the logarithm of the longest
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.storage import stored


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation from 1, and digest each.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, then role and text, nulls first; repeated rows stay.
    Returns ``conv_id``, ``place``, ``first`` and ``second`` (two hashes of role
    and text, null read as empty) and ``size``, the code points of the text.
    Rows without ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = ("conv_id", "turn", "role", "text")
    rows = rows.repartitionByRange(*order[:3]).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("at"),
        F.xxhash64("role", "text").alias("first"), F.xxhash64(F.lit("turn"), "text", "role").alias("second"), F.char_length("text").alias("size"),
    )
    # The high bits of the row number tell the task, in which a conversation may begin or go on.
    rows = stored(rows.withColumn("task", F.shiftright("at", 33)), "prefix_trie")
    spans = rows.groupBy("conv_id", "task").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("conv_id", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("begin") + 1).alias("shift"))
    return rows.join(stored(spans, "prefix_trie"), ["conv_id", "task"]).select("conv_id", (F.col("at") + F.col("shift")).alias("place"), "first", "second", "size")


def _xor(*columns: str) -> list:
    return [F.bit_xor(c).alias(c) for c in columns]


def _named_prefixes(steps: DataFrame, heights: list[int]) -> DataFrame:
    """Every conversation's prefixes: ``conv_id``, ``depth``, name ``x, y``, the parent's name and the cut prefixes above.

    ``cuts`` lists, for each height at which the depth lies in the lower half,
    the name of the prefix that ends just above the cut.
    """
    levels = steps.withColumn("height", F.explode(F.array(*map(F.lit, heights))))
    lower = F.col("depth").bitwiseAND(F.col("height")) != 0
    begin = F.col("depth") - F.col("depth") % F.col("height")
    halves = levels.where(~lower).groupBy("conv_id", "height", (begin + F.col("height")).alias("cut")).agg(*_xor("x", "y"))
    below = levels.where(lower).select("conv_id", "height", begin.alias("cut"), "depth")
    cuts = below.join(stored(halves, "prefix_trie"), ["conv_id", "height", "cut"])
    cuts = cuts.groupBy("conv_id", "depth").agg(F.sort_array(F.collect_list(F.struct("height", "x", "y")), asc=False).alias("halves"))
    whole = lambda upto, field: F.aggregate(F.slice("halves", 1, upto), F.lit(0).cast("bigint"), lambda a, half: a.bitwiseXOR(half[field]))
    named = F.transform("halves", lambda half, i: F.struct(half["height"].alias("height"), whole(i + 1, "x").alias("x"), whole(i + 1, "y").alias("y")))
    rows = steps.join(cuts, ["conv_id", "depth"], "left").withColumn("cuts", named).drop("halves")
    parent = F.element_at("cuts", -1)
    return rows.select(
        "conv_id", "depth", "size", "cuts", parent["x"].alias("up_x"), parent["y"].alias("up_y"),
        F.col("x").bitwiseXOR(F.coalesce(parent["x"], F.lit(0))).alias("x"), F.col("y").bitwiseXOR(F.coalesce(parent["y"], F.lit(0))).alias("y"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each name; the rows of one name come one after the other."""
    name, digest = None, None
    for batch in batches:
        x, y, ids = (batch.column(c).to_numpy() for c in ("x", "y", "conv_id"))
        bounds = np.r_[0, np.flatnonzero((np.diff(x) != 0) | (np.diff(y) != 0)) + 1, len(x)] if len(x) else [0]
        done = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            text = ",".join(map(str, ids[a:b].tolist())).encode()
            if (x[a], y[a]) == name:
                digest.update(b"," + text)
                continue
            if name:
                done.append((*name, digest.hexdigest()))
            name, digest = (x[a], y[a]), hashlib.sha256(text)
        yield _digest_rows(done)
    if name:
        yield _digest_rows([(*name, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, text = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.record_batch({"x": pa.array(x, pa.int64()), "y": pa.array(y, pa.int64()), "ends_sha256": pa.array(text, pa.string())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns``, as ``numbered_turns`` returns them.

    ``conversations(conv_id)`` may name further conversations, which have no
    turns. A node's members are the conversations that begin with its prefix;
    the root is the empty prefix, of which all are members. Returns:

    * ``conv_id``, the smallest member, and ``depth``, the number of turns;
    * ``parent_conv_id``, the parent's ``conv_id`` (null for the root);
    * ``n_convs`` members, ``n_children`` children, and ``n_leaves`` nodes
      without children in the subtree, the node itself included;
    * ``saved_tokens``: what sharing saves in the subtree, each node's text
      counted once for every member but one, in code points;
    * ``ends_sha256``: SHA-256 of the ids of the members that end here,
      ascending and joined by commas.

    Without conversations there are no rows.
    """
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.unionByName(conversations.select(F.col("conv_id").cast("long")))).where("conv_id is not null").distinct()
    zero = F.lit(0).cast("bigint")
    steps = turns.select("conv_id", F.col("place").alias("depth"), F.xxhash64("place", "first").alias("x"), F.xxhash64("place", "second").alias("y"), "size")
    steps = stored(steps.unionByName(ids.select("conv_id", zero.alias("depth"), zero.alias("x"), zero.alias("y"), F.lit(0).alias("size"))), "prefix_trie")
    longest = steps.agg(F.max("depth")).first()[0] or 0
    heights = [1 << k for k in range(max(longest.bit_length(), 1))]

    paths = stored(_named_prefixes(steps, heights), "prefix_trie")
    name = ["x", "y"]
    alike = ("depth", "size", "up_x", "up_y", "cuts")
    nodes = paths.groupBy(*name).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.any_value(c).alias(c) for c in alike))
    nodes = stored(nodes, "prefix_trie")
    children = nodes.where("depth > 0").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, name, "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = stored(nodes.withColumn("leaf", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("size")), "prefix_trie")

    # The sum of each forest, below its cut prefix.
    cut = nodes.select("leaf", "saved", F.explode("cuts").alias("cut")).groupBy(F.col("cut.x").alias("x"), F.col("cut.y").alias("y"), F.col("cut.height").alias("height"))
    forests = stored(cut.agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")), "prefix_trie")
    # One conversation through the cut prefix shows the prefixes of the upper half that lead there.
    forests = forests.join(nodes.select("x", "y", "conv_id", "depth"), name).select("conv_id", "height", (F.col("depth") + 1).alias("cut"), "leaf", "saved")
    upper = paths.withColumn("height", F.explode(F.array(*map(F.lit, heights)))).where(F.col("depth").bitwiseAND(F.col("height")) == 0)
    upper = upper.select("conv_id", "height", (F.col("depth") - F.col("depth") % F.col("height") + F.col("height")).alias("cut"), *name)
    grafted = upper.join(stored(forests, "prefix_trie"), ["conv_id", "height", "cut"])
    totals = nodes.select(*name, "leaf", "saved").unionByName(grafted.select(*name, "leaf", "saved"))
    totals = totals.groupBy(*name).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "x", "y")).alias("last")).select("last.x", "last.y", "conv_id")
    ends = last.repartition(*name).sortWithinPartitions(*name, "conv_id").mapInArrow(_digests, "x bigint, y bigint, ends_sha256 string")
    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("cuts", "leaf", "saved").join(totals, name).join(ends, name, "left").join(parents, ["up_x", "up_y"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
