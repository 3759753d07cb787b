"""Exact copies among documents: a 128-bit hash finds them, their bytes confirm them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import numbered, stored

#: Copies that are compared with one copy of their group's text.
TILE = 500


def exact_copy_groups(docs: DataFrame, keep: str = "smallest", hash_of: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group the documents whose texts are identical.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a null
    text counts as empty. Returns one row per input row: ``doc_id``,
    ``keep_id`` (the ``smallest`` or ``largest`` ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256``. Rows without ``doc_id`` count
    in their group and stay only if no row of it has one. Rows that repeat a
    ``doc_id`` with the same text are one document: they are kept together.

    Counts and ids are combined before any shuffle. Only texts whose hash
    repeats are moved; each is compared with the text of the row that stays,
    of which a large group gets one copy per ``TILE`` rows. Texts that share a
    hash by accident form groups of their own.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    return _copy_groups(docs.select(F.col("doc_id").cast("long"), "text"), pick, hash_of)


def _copy_groups(docs: DataFrame, pick: Callable[[str], Column], hash_of: Callable[[Column], Column]) -> DataFrame:
    """As ``exact_copy_groups``, for a ``doc_id`` of any type that can be ordered."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", hash_of(F.col("text")))
    prints = stored(texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")), "exact_copies")
    groups = stored(prints.groupBy("hash").agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "exact_copies")
    strays = _hash_collisions(texts, groups.where("group_size > 1"))
    strays = stored(strays.groupBy("hash", "text").agg(pick("doc_id").alias("own_id"), F.count("*").alias("own_size"), F.collect_set("doc_id").alias("ids")), "exact_copies")
    lost = strays.groupBy("hash").agg(F.sum("own_size").alias("lost"))
    moved = strays.select(F.explode("ids").alias("doc_id"), "hash", "own_id", "own_size")
    found = prints.join(groups, "hash").join(lost, "hash", "left").join(moved, ["hash", "doc_id"], "left")
    keep_id = F.coalesce("own_id", "keep_id")
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("own_size", F.col("group_size") - F.coalesce("lost", F.lit(0))).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _hash_collisions(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows whose text differs from that of the row that stays, though the hashes agree."""
    tiles = F.ceil(F.col("group_size") / TILE).cast("int")
    members = stored(texts.join(repeated.select("hash", "keep_id", tiles.alias("tiles")), "hash"), "exact_copies")
    heads = members.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).dropDuplicates(["hash"])
    heads = heads.select("hash", F.col("text").alias("head"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    members = members.withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"))
    return members.join(heads, ["hash", "tile"]).where("text <> head").select("doc_id", "hash", "text")


def without_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of identical texts left, all columns as they were.

    It is the row with the ``smallest`` or ``largest`` ``doc_id``. Rows that
    repeat an id or have none are rows like any others; one without an id stays
    only if no row of its group has one.
    """
    rows = numbered(docs, "exact_copies")
    doc_id = F.col("doc.doc_id")
    given = doc_id.isNull() if keep == "smallest" else doc_id.isNotNull()
    # Ordered by id, then by row: no two rows are equal.
    key = F.struct(given.alias("given"), doc_id.alias("id"), "row").alias("doc_id")
    groups = _copy_groups(rows.select(key, "doc.text"), {"smallest": F.min, "largest": F.max}[keep], F.md5)
    dropped = groups.where("not kept").select("doc_id.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
