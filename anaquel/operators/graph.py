"""Graph traversals of arbitrary depth in a logarithmic number of iterations.

Each iteration uses only aggregations and lookup joins, so a node with a third of all edges is not a
bottleneck, and the row count never exceeds the number of edges. Each iteration is materialized as a
table, which truncates lineage and gives the planner accurate size statistics for the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.operators.joins import lookup, update_from
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin_measured, pin_table

_HOPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow (node, target) edges, one per node, to a root with no outgoing edge.

    Returns node, end and n_steps. The last two are null if the path enters a cycle. Each iteration
    extends a path with the paths already known from its current target (pointer jumping), so path
    lengths grow geometrically. If an iteration resolves no paths, the rest never terminate.
    """
    paths, n_unresolved = pin_measured(
        edges.selectExpr("node", "target", "1L AS n_steps", "false AS done"),
        "count(*)",
        using=pin_table,
    )
    resolved, prev_n_unresolved = [], None
    while n_unresolved not in (0, prev_n_unresolved):
        known_paths = union_by_name([paths, *resolved]).selectExpr(
            "node AS target", "struct(target, n_steps, done) AS onward"
        )
        resolved.append(paths.filter("done"))
        paths = paths.filter("NOT done")
        for _ in range(_HOPS_PER_PASS):
            paths = lookup(paths, known_paths, "target").selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "try_add(n_steps, IF(onward IS NULL, 0, onward.n_steps)) AS n_steps",
                "coalesce(onward.done, true) AS done",
            )
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = pin_measured(paths, "count_if(NOT done)", using=pin_table)
    return union_by_name([paths, *resolved]).selectExpr(
        "node", "IF(done, target, NULL) AS end", "IF(done, n_steps, NULL) AS n_steps"
    )


def compute_subtree_totals(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """For each (node, parent) row, sum ``weight_cols`` over the node and all its descendants.

    A node is counted at most once per subtree. Each parent must be an existing node or null. After
    iteration k, a node holds the total of all nodes fewer than 2**k levels below it and propagates
    it to the ancestor 2**k levels above. Nodes in a cycle would receive values indefinitely; they
    are detected that way and assigned the total of all nodes that lead into their cycle.
    """
    initial_state = pin_table(
        nodes.selectExpr("node", "parent AS jump", "node AS lowest", *weight_cols)
    )
    state = initial_state
    converged = []
    prev_n_receiving = None
    while True:
        state, n_sending, n_receiving, n_min_updates = pin_measured(
            _pointer_doubling_step(state, weight_cols),
            "count(jump)",
            "count_if(fed)",
            "count_if(fed AND lowered)",
            using=pin_table,
        )
        if n_sending == 0 or (n_receiving == prev_n_receiving and n_min_updates == 0):
            break
        prev_n_receiving = n_receiving
        converged.append(state.filter("jump IS NULL AND NOT fed"))
        state = state.filter("jump IS NOT NULL OR fed")

    nodes_by_cycle = (
        state.filter("jump IS NOT NULL")
        .select("node", "loop")
        .join(initial_state, "node")
    )
    cycle_totals = nodes_by_cycle.groupBy("loop").agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    state = state.withColumn("loop", F.expr("IF(fed AND jump IS NOT NULL, loop, NULL)"))
    return union_by_name([update_from(state, cycle_totals, "loop"), *converged]).select(
        "node", *weight_cols
    )


def _pointer_doubling_step(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Double each pointer's distance, propagating the minimum node id to label cycles."""
    incoming_totals = (
        state.filter("jump IS NOT NULL")
        .groupBy(F.col("jump").alias("node"))
        .agg(
            F.expr(
                f"struct({', '.join(f'try_sum({w}) AS {w}' for w in weight_cols)}) AS received"
            )
        )
    )
    ancestors = state.selectExpr("node AS jump", "struct(jump, lowest) AS ahead")
    return (
        lookup(state, ancestors, "jump")
        .join(incoming_totals, "node", "left")
        .selectExpr(
            "node",
            "ahead.jump AS jump",
            "least(lowest, ahead.lowest) AS lowest",
            "ahead.lowest AS loop",
            "ahead.lowest < lowest AS lowered",
            "received IS NOT NULL AS fed",
            *(f"try_add({w}, coalesce(received.{w}, 0)) AS {w}" for w in weight_cols),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected (a, b) edges with the minimum node in its component.

    Returns (node, component) for all nodes except each component's minimum. Uses the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which rewires edges towards smaller node ids until every component is a star.
    """
    edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges, n_rewired = pin_measured(edges, "count(*)", using=pin_table)
    while n_rewired:
        min_neighbor_of_low = (
            edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
        )
        edges = lookup(edges, min_neighbor_of_low, "low").selectExpr(
            "high", "coalesce(lower, low) AS low", "lower IS NOT NULL AS moved"
        )
        min_neighbor_of_high = edges.groupBy("high").agg(F.min("low").alias("lowest"))
        edges = lookup(edges, min_neighbor_of_high, "high").selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        edges = edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        edges, n_rewired = pin_measured(edges, "count_if(moved)", using=pin_table)
    return edges.selectExpr("high AS node", "low AS component")
