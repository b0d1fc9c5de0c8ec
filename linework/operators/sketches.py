"""Mergeable sketches for distinct counts and quantiles.

Both aggregates run partially in every map task and merge small sketches
after the shuffle, so a group holding a large share of all rows costs one
sketch per task, not a set of all its values.

Distinct counts use Spark's HyperLogLog sketch (``hll_sketch_agg``). Its
relative standard error is about 1.04 / sqrt(2^lg_k); lg_k 14 gives 0.8 %
and lg_k 17 gives 0.3 %. At small cardinalities the sketch keeps its hash
coupons in a list, so counts below a few hundred come out exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from linework.functions import as_col

# Largest lg_k the sketch accepts.
MAX_LG_K = 21


def lg_k_for(relative_error: float, sigmas: float = 5.0) -> int:
    """Smallest sketch size whose error stays within ``relative_error`` at ``sigmas`` standard errors."""
    lg_k = max(4, math.ceil(2 * math.log2(1.04 * sigmas / relative_error)))
    if lg_k > MAX_LG_K:
        raise ValueError(f"no sketch keeps a relative error of {relative_error} at {sigmas} standard errors")
    return lg_k


def approx_distinct(c: Column | str, relative_error: float = 0.05) -> Column:
    """Estimated number of distinct non-null values, within ``relative_error``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(as_col(c), lg_k_for(relative_error))).cast("bigint")


def approx_quantiles(c: Column | str, probabilities: list[float], rank_error: float = 0.001) -> Column:
    """Values whose rank is within ``rank_error * n`` of ``p * n`` for each probability."""
    accuracy = max(100, math.ceil(1.0 / rank_error))
    return F.percentile_approx(as_col(c), probabilities, accuracy)
