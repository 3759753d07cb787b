"""Connected components of a link table, computed by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links(a, b)``: columns ``node`` and ``component``, its smallest node.

    Each round points every node to the smallest node beside it, follows those
    pointers twice, and replaces the links by links between the nodes pointed
    to. A component loses at least half its nodes a round, so few rounds are
    needed, and a node with very many links is one partial minimum per task.
    Loops and repeated links are ignored; a node that has only loops gets no row.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "components")
    heads = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        near = stored(near.select("node", F.least("node", "low").alias("to")), "components")
        for _ in range(2):
            near = near.alias("x").join(near.alias("y"), F.col("x.to") == F.col("y.node")).select("x.node", "y.to")
        near = stored(near, "components")
        ends = near.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        links = (
            links.join(near.withColumnRenamed("node", "a"), "a").join(ends, "b")
            .where("to <> b_to").select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct()
        )
        links = stored(links, "components")
        if heads is None:
            heads = near
        else:
            step = near.select(F.col("node").alias("to"), F.col("to").alias("next"))
            heads = stored(heads.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "components")
    if heads is None:
        heads = links.select(F.col("a").alias("node"), F.col("b").alias("to"))
    return heads.withColumnRenamed("to", "component")
