"""Per-group ranking and top-N.

These are written so that a group holding a large share of all rows is never
sorted or collected by one task:

* ``top_n_per_group`` filters ``row_number() <= n``, which Spark plans as a
  ``WindowGroupLimit`` that keeps only the best ``n`` rows of each group in
  every map task before the shuffle.
* ``argmax_per_group`` is a mergeable aggregate (max of a struct) with a
  partial step before the shuffle.
* ``competition_rank`` ranks against pre-aggregated distinct values, so the
  window sorts one row per distinct value rather than one per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.runs import prefix_sum


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n without gaps.

    Ties do not add rows beyond ``n``; ``order`` should end with columns that
    make the order total where the choice among ties matters.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The global top ``n`` rows, ranked 1..n.

    ``orderBy().limit()`` plans as a take-ordered step that keeps ``n`` rows
    per task, so only ``n`` rows per task ever reach the final merge; the rank
    is then numbered over those ``n`` rows only.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def argmax_per_group(df: DataFrame, keys: Sequence[str], by: Sequence[Column], fields: Sequence[str]) -> DataFrame:
    """One whole row per group: the one that is largest in ``by`` (compared left to right)."""
    best = F.max(F.struct(*[b.alias(f"_by{i}") for i, b in enumerate(by)], *[F.col(f) for f in fields]))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{f}").alias(f) for f in fields])


def competition_rank(df: DataFrame, keys: Sequence[str], value: str, rank_col: str = "rank",
                     descending: bool = True) -> DataFrame:
    """Add ``1 + number of rows in the group with a strictly better value``.

    Equal values share a rank and gaps follow. Rows are first counted per
    distinct (group, value); the number of rows with better values is a prefix
    sum over those counts in value order, computed in two levels over
    range-partitioned blocks, so even a group with very many distinct values
    is not sorted by one task. The ranks are joined back to the rows.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    better = prefix_sum(counts, value, "_c", "_better", keys=keys, descending=descending)
    ranks = better.select(*keys, value, (F.col("_better") + 1).cast("int").alias(rank_col))
    return df.join(ranks, on=[*keys, value], how="inner")


def tie_spreader(seed: int = 17) -> Column:
    """A last sort key that spreads equal keys over several range partitions.

    Range partitioning sends every copy of one key to one task, so a value that
    holds a large share of the rows would be sorted by a single task. Where the
    order among equal keys is open, adding this seeded random key lets the
    sampled range bounds split such a value across tasks. Spark reruns the
    whole map stage if a task that computed these keys is lost, so no row is
    lost or repeated.
    """
    # One byte is enough to split a value over many tasks and adds little to what the sort moves.
    return (F.rand(seed) * 256 - 128).cast("tinyint")
