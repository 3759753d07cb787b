"""Products that are bought together, by counting pairs within orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of one order that one task pairs with the order's others.
TILE = 256


def baskets(items: DataFrame) -> DataFrame:
    """The distinct products of each order; returns and lines without quantity or product don't count."""
    return items.where("quantity > 0 and product_id is not null").select("order_id", "product_id").distinct()


def pair_counts(bought: DataFrame) -> DataFrame:
    """In how many baskets each two products (``a`` < ``b``) lie ``together``.

    A basket is dealt into tiles of about ``TILE`` products, each of which meets
    the whole basket, so an order with very many products is shared by many
    tasks. Equal pairs are counted where they arise, before the shuffle.
    """
    sizes = bought.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    dealt = bought.join(sizes.where("tiles > 1"), "order_id", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    one = dealt.select("order_id", F.col("product_id").alias("a"), F.pmod(F.xxhash64("product_id"), "tiles").cast("int").alias("tile"))
    other = dealt.select("order_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    return one.join(other, ["order_id", "tile"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def bought_together(bought: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` others most often in the same basket, ties by id.

    ``confidence`` is the share of the product's baskets that hold the other
    one, ``lift`` how many times that exceeds the other's share of all baskets.
    """
    pairs = pair_counts(bought)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id"), "together"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id"), "together"),
    )))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("together"), "other_id"))
    top = both.withColumn("rank", rank).where(F.col("rank") <= k)
    held = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("own"))
    total = bought.agg(F.count_distinct("order_id")).scalar()
    confidence = F.col("together") / F.col("own")
    return top.join(held, "product_id").join(held.toDF("other_id", "others"), "other_id").select(
        "product_id", "rank", "other_id", "together", confidence.alias("confidence"),
        (confidence / (F.col("others") / total)).alias("lift"),
    )
