"""Run numbering over a total order, without funnelling all rows into one task.

Rows are ordered by (a, b). A run is a maximal stretch of consecutive rows with
equal ``b``, and a run continues across a change of ``a``. Rows are range
partitioned once into ordered blocks. Runs are numbered inside each block, and
a table with one row per block says how many runs lie before it and whether its
first run continues the last one of the block before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.session import cut_lineage


def prefix_sum(df: DataFrame, order: str, value: str, out: str, keys: Sequence[str] = (),
               descending: bool = False, blocks: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before each row, in ``order``, within its ``keys`` group.

    ``order`` must be unique within a group. Rows are range-partitioned on
    (keys, order) into ordered blocks, so a group holding many rows spans
    several blocks. Each block is summed per group; a window over those block
    totals (at most one row per block for a group) gives every block its
    offset, and a window inside each block and group adds the running sum. The
    blocked table is checkpointed so its block numbers stay fixed if a task is
    re-run.
    """
    o = F.col(order).desc() if descending else F.col(order).asc()
    cols = [*[F.col(k) for k in keys], o]
    # Without a fixed count, adaptive execution merges neighbouring ranges of
    # a small input into fewer blocks; merged ranges stay in order.
    ranged = df.repartitionByRange(blocks, *cols) if blocks else df.repartitionByRange(*cols)
    blocked = cut_lineage(ranged.withColumn("_block", F.spark_partition_id()))
    totals = blocked.groupBy(*keys, "_block").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    if not keys:
        # One row per block: a table whose size is the block count.
        offsets = F.broadcast(offsets)
    inside = Window.partitionBy("_block", *keys).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
    running = blocked.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        running.join(offsets, [*keys, "_block"])
        .withColumn(out, F.col("_offset") + F.col("_inside"))
        .drop("_block", "_offset", "_inside")
    )


def adjacent_runs(triples: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Add ``run_id`` (1, 2, ...) and ``starts_run`` (true for the first row of a run); see the module notes for the plan."""
    # The other columns let the bounds split a pair (a, b) that holds many rows.
    rest = [c for c in triples.columns if c not in (a, b)]
    blocked = cut_lineage(triples.repartitionByRange(a, b, *rest).withColumn("_block", F.spark_partition_id()))
    order = Window.partitionBy("_block").orderBy(a, b, *rest)
    head = F.row_number().over(order) == 1
    starts = ~F.lag(b).over(order).eqNullSafe(F.col(b)) & ~head
    numbered = blocked.withColumn("_starts", starts.cast("long")).withColumn("_head", head).withColumn(
        "_inside", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct(a, b)
    starts_inside = numbered.groupBy("_block").agg(
        F.min(place)[b].alias("_first"), F.max(place)[b].alias("_last"), F.sum("_starts").alias("_more"))
    # One row per block from here on: a table whose size is the block count.
    blocks = Window.orderBy("_block")
    joined = F.lag("_last").over(blocks).eqNullSafe(F.col("_first")) & (F.row_number().over(blocks) > 1)
    begun = starts_inside.withColumn("_new", 1 - joined.cast("long"))
    before = F.coalesce(F.sum(F.col("_new") + F.col("_more")).over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = begun.select("_block", (before + F.col("_new")).alias("_base"), "_new")
    return numbered.join(F.broadcast(offsets), "_block").select(
        *triples.columns, (F.col("_base") + F.col("_inside")).cast("long").alias("run_id"),
        ((F.col("_starts") == 1) | (F.col("_head") & (F.col("_new") == 1))).alias("starts_run"))
