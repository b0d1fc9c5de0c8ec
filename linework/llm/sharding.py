"""Shards of near equal size in which copies of a text stay together.

Longest processing time scheduling: groups of equal texts are taken from the
largest to the smallest, and each goes to the shard that holds the least so
far, found through a heap. Groups of about the same size are interchangeable,
so only a histogram of group sizes, with a bounded number of classes, reaches
the driver. It decides how many groups of each class every shard gets; the
groups then find their shard by their number within the class.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.sources.tables import read_table

SHARDS = 24
#: Classes are this many times finer than a shard; at most the root of 2 * SHARDS * FINENESS classes can occur.
FINENESS = 100_000
#: Blocks over which the rows of one class or shard are numbered.
BLOCKS = 1024
ROW_BYTES = 8


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, blocks: int = BLOCKS) -> DataFrame:
    """Number the rows of each ``keys`` group from 0 without gaps, one block of a group per task.

    A row's block comes from a hash of ``order``. Counts per block give each
    block its first number; rows are numbered inside their block.
    """
    block = F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int")
    rows = df.withColumn("_block", block)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(*keys, "_block").orderBy(*order)
    return rows.withColumn("_inside", F.row_number().over(inside) - 1).join(first, [*keys, "_block"]).withColumn(
        out, F.col("_first") + F.col("_inside")).drop("_block", "_first", "_inside")


def deal(loads: list[float], size: float, count: int) -> list[int]:
    """How many of ``count`` groups of one size each shard gets when each goes to the least loaded; adds to ``loads``.

    What lies safely below the final level is filled in at once, the rest group
    by group through a heap.
    """
    quota = [0] * len(loads)
    low, high = min(loads), max(loads) + size * (count + 1)
    for _ in range(100):
        level = (low + high) / 2
        if sum(max(0, int((level - load) // size)) for load in loads) <= count:
            low = level
        else:
            high = level
    for i, load in enumerate(loads):
        quota[i] = max(0, int((low - load) // size))
    heap = [(load + q * size, i) for i, (load, q) in enumerate(zip(loads, quota))]
    heapq.heapify(heap)
    for _ in range(count - sum(quota)):
        load, i = heap[0]
        quota[i] += 1
        heapq.heapreplace(heap, (load + size, i))
    for i, q in enumerate(quota):
        loads[i] += q * size
    return quota


def assign_shards(rows: DataFrame, group: Sequence[str], size: str, shards: int = SHARDS, shard_col: str = "shard") -> DataFrame:
    """Add the shard of each row; rows that agree in ``group`` share one.

    Shard sizes differ by at most the smallest groups, unless a group alone
    exceeds a shard's share: it then has its shard to itself. ``size`` must be
    positive and ``group`` columns not null. An empty table stays empty.
    """
    spark = rows.sparkSession
    groups = rows.groupBy(*group).agg(F.sum(size).alias("_bytes"))
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    width = max(1, total // (shards * FINENESS))
    classed = groups.withColumn("_class", F.ceil(F.col("_bytes") / width).cast("long"))
    histogram = classed.groupBy("_class").agg(F.count(F.lit(1)).alias("n"), F.avg("_bytes").alias("mean")).collect()
    loads, spans = [0.0] * shards, []
    for row in sorted(histogram, key=lambda r: -r["_class"]):
        first = 0
        for shard, quota in enumerate(deal(loads, row["mean"], row["n"])):
            if quota:
                spans.append((row["_class"], first, first + quota, shard))
                first += quota
    # At most one span per class and shard: a table of bounded size.
    plan = F.broadcast(spark.createDataFrame(spans, f"_class long, _from long, _to long, {shard_col} int"))
    numbered = number_rows(classed, ["_class"], group, "_number")
    placed = numbered.join(plan, (numbered["_class"] == plan["_class"]) & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to")))
    return rows.join(placed.select(*group, shard_col), list(group))


def text_bytes(text: str = "text") -> Column:
    """Bytes of a text in UTF-8 with its row's overhead; a null text has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in the shard for every document; equal texts share a shard, null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", text_bytes().alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit("b"), text).alias("text_b"))
    placed = number_rows(assign_shards(rows, ["text_a", "text_b"], "size"), ["shard"], ["doc_id", "text_a"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
