"""Traversal of hierarchies of any depth using pointer jumping.

Each iteration replaces a node's pointer with its target's pointer. The distance covered grows
geometrically, so the number of iterations is logarithmic in the depth. The state has only one
row per node: the transitive closure is never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.money import to_money
from emberline.operators.skew import skew_safe_join
from emberline.session import materialize

HOPS_PER_ITERATION = 4


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the root (``head``) of its chain of ``parent`` links.

    Every parent must also be a node, and the graph must be acyclic.
    """
    paths = materialize(
        edges.select(
            "node",
            F.coalesce("parent", "node").alias("head"),
            F.isnull("parent").alias("arrived"),
        ),
        "chain-links",
    )
    while True:
        next_hops = paths.withColumnRenamed("node", "via")
        for _ in range(HOPS_PER_ITERATION):
            paths = paths.select("node", F.col("head").alias("via")).join(
                next_hops, "via"
            )
        paths = materialize(paths.drop("via"), "chain-heads")
        if paths.filter("NOT arrived").isEmpty():
            return paths.drop("arrived")


def compute_hierarchy_totals(nodes: DataFrame) -> DataFrame:
    """Roll up the ``own`` amounts along ``parent`` links, which may contain cycles.

    A node's subtree is every node that reaches it, including itself. Returns ``node``, ``own``,
    the subtree's size (``members``) and total (``amount``), and the node's ``root``, which is
    null if its path leads into a cycle. Every parent must also be a node.
    """
    state = materialize(
        nodes.select(
            "node",
            "own",
            F.col("parent").alias("ahead"),
            F.col("node").alias("root"),
            F.col("node").alias("lowest"),
            F.lit(1).cast("long").alias("members"),
            F.col("own").alias("amount"),
        ),
        "family-links",
    )
    while True:
        state = materialize(_run_pointer_jumping_step(state), "family-totals")
        if _has_converged(state):
            return _resolve_cycles(state)


def _run_pointer_jumping_step(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration.

    At stride n, ``ahead`` is a node's n-th ancestor, ``root`` and ``lowest`` are the last and the
    smallest of the n nodes before that ancestor, and the sums cover all descendants fewer than
    n edges away. Propagating the sums to ``ahead`` doubles the depth they cover.
    """
    ancestors = state.select(
        F.col("node").alias("ahead"),
        F.col("ahead").alias("beyond"),
        F.col("root").alias("root_ahead"),
        F.col("lowest").alias("lowest_ahead"),
    )
    state = state.drop("lowest_ahead", "reached")
    active_nodes = state.filter("ahead IS NOT NULL")
    # The join key is skewed: pointers converge on a few nodes near the top of a large hierarchy.
    advanced_nodes = skew_safe_join(active_nodes, ancestors, ["ahead"]).withColumns(
        {"ahead": F.col("beyond"), "root": F.col("root_ahead")}
    )
    propagated_totals = active_nodes.select(
        F.col("ahead").alias("node"), "members", "amount", F.lit(True).alias("reached")
    )
    return (
        state.filter("ahead IS NULL")
        .unionByName(advanced_nodes, allowMissingColumns=True)
        .unionByName(propagated_totals, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("own", "ahead", "root", "lowest_ahead")
            ],
            F.max(F.least("lowest", "lowest_ahead")).alias("lowest"),
            F.bool_or(F.col("lowest_ahead") < F.col("lowest")).alias("found_lower"),
            (F.count("reached") > 0).alias("reached"),
            F.sum("members").alias("members"),
            F.sum("amount").alias("amount"),
        )
    )


def _has_converged(state: DataFrame) -> bool:
    """Check whether every path has reached a root or a cycle labelled with its smallest node.

    The set of pointer targets shrinks with every iteration until only cycles remain.
    """
    previous_target_count, target_count, relabelled_count = state.agg(
        F.count_if("reached"),
        F.count_distinct("ahead"),
        F.count_if(F.col("reached") & F.col("found_lower")),
    ).first()
    return target_count == 0 or (
        target_count == previous_target_count and relabelled_count == 0
    )


def _resolve_cycles(state: DataFrame) -> DataFrame:
    """Recompute totals for nodes on a cycle, counting each node that reaches the cycle once."""
    reaches_cycle = F.isnotnull("ahead")
    on_cycle = reaches_cycle & F.col("reached")
    cycle_totals = (
        state.filter(reaches_cycle)
        .groupBy("lowest_ahead")
        .agg(F.count("*").alias("members"), F.sum("own").alias("amount"))
    )
    cycle_nodes = (
        state.filter(on_cycle)
        .drop("members", "amount")
        .join(cycle_totals, "lowest_ahead")
    )
    return cycle_nodes.unionByName(state.filter(~on_cycle)).select(
        "node",
        F.when(~reaches_cycle, F.col("root")).alias("root"),
        "members",
        "own",
        to_money("amount").alias("amount"),
    )
