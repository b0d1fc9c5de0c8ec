"""Parent-pointer hierarchies (employee to manager) as iterative joins.

``chain_ends`` uses pointer doubling: every round each unfinished node jumps
to the node its current target points to, so chains of length L finish in
about log2(L) rounds. ``descendant_counts`` grows (descendant, ancestor)
pairs by the same doubling; their number is the sum of all chain lengths,
which is the size of the relation being counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import cut_lineage


def chain_ends(nodes: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Follow parent links from every node to the end of its chain.

    ``nodes`` has one row per node. A chain ends at a node whose parent is
    null (status ``root``) or names no node (status ``dangling``); ``top`` is
    that node and ``depth`` the number of links followed. A chain that comes
    back to a node already on it (self-parents included) has status ``cycle``
    with null depth and top. Returns (node, status, depth, top).
    """
    known = nodes.select(F.col(node).alias("_k"), F.lit(True).alias("_known"))
    base = nodes.select(F.col(node).alias("_n"), F.col(parent).alias("_p")).join(
        known, F.col("_p") == F.col("_k"), "left"
    )
    end_status = F.when(F.col("_p").isNull(), "root").when(F.col("_known").isNull(), "dangling")
    # jump: node reached so far; hops: links followed; end: status once `jump` ends the chain.
    state = base.select(
        "_n",
        F.when(end_status.isNull(), F.col("_p")).otherwise(F.col("_n")).alias("_jump"),
        F.when(end_status.isNull(), 1).otherwise(0).alias("_hops"),
        end_status.alias("_own_end"),
    )
    own = state.select(F.col("_n").alias("_j"), F.col("_own_end").alias("_end"))
    state = cut_lineage(
        state.join(own, F.col("_jump") == F.col("_j"), "left").select("_n", "_jump", "_hops", "_own_end", "_end")
    )
    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    # A pending node whose chain ends has ancestors whose chains are 1, 2, ...
    # links shorter, so the lengths still pending are contiguous: a round that
    # finishes no node leaves only chains that run into a cycle.
    pending_before = None
    for _ in range(rounds):
        pending = state.filter(F.col("_end").isNull())
        pending_now = pending.count()
        if pending_now == 0 or pending_now == pending_before:
            break
        pending_before = pending_now
        # Only unfinished chains jump; finished ones (most of them after a few
        # rounds, all pointing at a few tops) stay out of the join.
        hop = state.select(
            F.col("_n").alias("_j"), F.col("_jump").alias("_j2"), F.col("_hops").alias("_h2"), F.col("_end").alias("_e2")
        )
        advanced = pending.drop("_end").join(hop, F.col("_jump") == F.col("_j"), "left").select(
            "_n",
            F.col("_j2").alias("_jump"),
            (F.col("_hops") + F.col("_h2")).alias("_hops"),
            "_own_end",
            F.col("_e2").alias("_end"),
        )
        state = cut_lineage(state.filter(F.col("_end").isNotNull()).unionByName(advanced))
    # After enough doublings to exceed every acyclic chain, an unfinished node
    # can only be on or leading into a cycle.
    done = F.col("_end").isNotNull()
    return state.select(
        F.col("_n").alias(node),
        F.coalesce(F.col("_end"), F.lit("cycle")).alias("status"),
        F.when(done, F.col("_hops")).cast("int").alias("depth"),
        F.when(done, F.col("_jump")).alias("top"),
    )


def descendant_counts(nodes: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Number of distinct other nodes below each node (following parent links once or more).

    Ancestor sets are grown by doubling. With ``S_k(x)`` the ancestors of x
    within 2^k links and ``J_k(x)`` its 2^k-th ancestor,
    ``S_{k+1}(x) = S_k(x) | S_k(J_k(x))`` and ``J_{k+1}(x) = J_k(J_k(x))``, so
    a chain of length L needs about log2(L) rounds while the pairs produced
    are still the (descendant, ancestor) relation itself. An anti-join keeps
    pairs distinct, which makes chains that run into a cycle finite; a round
    that adds no pair means every ancestor set is complete. Only parents that
    are themselves nodes count as ancestors.
    """
    links = nodes.select(F.col(node).alias("_c"), F.col(parent).alias("_a")).filter(F.col("_a").isNotNull())
    members = nodes.select(F.col(node).alias("_a")).distinct()
    links = cut_lineage(links.join(members, "_a", "left_semi").distinct())
    pairs = cut_lineage(links.select(F.col("_c").alias("_d"), "_a"))
    jumps = cut_lineage(links.select(F.col("_c").alias("_x"), F.col("_a").alias("_j")))
    while True:
        reached = jumps.join(pairs.select(F.col("_d").alias("_j"), "_a"), "_j").select(F.col("_x").alias("_d"), "_a")
        new = cut_lineage(reached.distinct().join(pairs, ["_d", "_a"], "left_anti"))
        if new.isEmpty():
            break
        pairs = cut_lineage(pairs.unionByName(new))
        further = jumps.select(F.col("_x").alias("_j"), F.col("_j").alias("_jj"))
        jumps = cut_lineage(jumps.join(further, "_j").select("_x", F.col("_jj").alias("_j")))
    below = pairs.filter(F.col("_d") != F.col("_a")).groupBy(F.col("_a").alias(node)).agg(
        F.count(F.lit(1)).alias("descendants")
    )
    return below
