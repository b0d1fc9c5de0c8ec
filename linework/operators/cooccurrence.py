"""Counting how often two items occur together, without a task that holds all items of a large group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items of one group that a task pairs with each other at once.
BLOCK_ITEMS = 500


def pair_counts(memberships: DataFrame, group: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Per pair of different items that share a group: ``item_a``, ``item_b`` (the smaller first) and the number of groups with both.

    Repeated memberships count once. A group with many items is cut into blocks
    by a hash of the item, and every pair of blocks meets in a task of its own,
    so no task pairs more than about ``block_items`` with as many others. Counts are added up before they are shuffled.
    """
    once = memberships.select(F.col(group).alias("group"), F.col(item).alias("item")).distinct()
    sizes = once.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_items)
    placed = once.join(sizes, "group").withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("item"), blocks)})
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))

    def side(name: str, own: str, other: str) -> DataFrame:
        return placed.select("group", F.col("item").alias(name), F.col("own").alias(own), every.alias(other))

    pairs = side("item_a", "x", "y").join(side("item_b", "y", "x"), ["group", "x", "y"]).where("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))


def lift(both: Column, a: Column, b: Column, total: Column) -> Column:
    """How much more often two items share a group than by chance; 1 means independent."""
    return both.cast("double") * total / (a.cast("double") * b)
