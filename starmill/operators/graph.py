"""Hierarchy traversal and connected components for graphs of any depth.

Each iteration doubles the distance covered, so a path of length n takes about log2(n) iterations.
Every iteration is staged, which keeps plans small and limits the cost of executor loss to the
current iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from starmill.operators.joins import lookup
from starmill.runtime.staging import stage


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Find the root of each `node` by following `parent` until it is null or does not exist.

    Returns `node`, its `root`, its `depth` below the root, and `dangling`, true if the root
    references a missing parent. The last three are null if the path leads into a cycle.
    """
    parent_lookup_df = nodes_df.selectExpr("node", "true AS has_parent")
    state_df = stage(
        lookup(nodes_df, parent_lookup_df, {"parent": "node"}, "left").selectExpr(
            "node",
            "if(has_parent, parent, node) AS ancestor",
            "if(has_parent, 1L, 0L) AS steps",
            "if(has_parent, NULL, parent IS NOT NULL) AS dangling",
        )
    )
    prev_unresolved_count = None
    while (unresolved_count := state_df.filter("dangling IS NULL").count()) not in (
        0,
        prev_unresolved_count,
    ):
        prev_unresolved_count = unresolved_count
        ancestors_df = state_df.selectExpr(
            "node", "struct(ancestor, steps, dangling) AS above"
        )
        updated_df = lookup(
            state_df.filter("dangling IS NULL"), ancestors_df, {"ancestor": "node"}
        ).selectExpr(
            "node", "above.ancestor", "steps + above.steps AS steps", "above.dangling"
        )
        state_df = stage(state_df.filter("dangling IS NOT NULL").union(updated_df))
    return state_df.selectExpr(
        "node",
        "if(dangling IS NULL, NULL, ancestor) AS root",
        "if(dangling IS NULL, NULL, int(steps)) AS depth",
        "dangling",
    )


def roll_up(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add `total_<measure>`: the sum over each `node` and its descendants, counting each once.

    Pointer jumping avoids building the transitive closure. After k iterations a node holds the sum
    of all nodes fewer than 2**k levels below it and propagates that to its ancestor 2**k levels up.
    """
    column_types = dict(nodes_df.dtypes)
    state_df = stage(
        nodes_df.selectExpr(
            "node",
            *measures,
            "parent AS jump",
            "node AS lowest",
            *(f"{name} AS total_{name}" for name in measures),
        )
    )
    prev_receiver_count = None
    while True:
        ancestors_df = state_df.selectExpr("node", "struct(jump, lowest) AS above")
        descendant_totals_df = (
            state_df.filter("jump IS NOT NULL")
            .groupBy(col("jump").alias("node"))
            .agg(
                struct(
                    *(F.sum(f"total_{name}").alias(name) for name in measures)
                ).alias("below")
            )
        )
        # Exclude finished nodes from the lookup, as their null `jump` keys would skew the join.
        joined_df = (
            lookup(
                state_df.filter("jump IS NOT NULL"),
                ancestors_df,
                {"jump": "node"},
                "left",
            )
            .unionByName(state_df.filter("jump IS NULL"), allowMissingColumns=True)
            .join(descendant_totals_df, "node", "left")
        )
        state_df = stage(
            joined_df.selectExpr(
                "node",
                *measures,
                "above.jump",
                "least(lowest, above.lowest) AS lowest",
                *(
                    f"CAST(total_{name} + coalesce(below.{name}, 0) AS {column_types[name]}) total_{name}"
                    for name in measures
                ),
                "below IS NOT NULL AS receives",
                "below IS NOT NULL AND above.lowest < lowest AS relabelled",
            )
        )
        counts = state_df.selectExpr(
            "count(jump) AS climbing",
            "count_if(receives) receivers",
            "count_if(relabelled) moved",
        ).first()
        if not counts.climbing:
            return state_df.select(
                "node", *measures, *(f"total_{name}" for name in measures)
            )
        if counts.receivers == prev_receiver_count and not counts.moved:
            return _resolve_cycle_totals(state_df, measures)
        prev_receiver_count = counts.receivers


def _resolve_cycle_totals(state_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Set the total of each node on a cycle to the sum over all nodes that reach that cycle.

    Once the set of nodes receiving totals converges, it holds exactly the nodes on cycles. Every
    remaining `jump` points to one of them, and `lowest` identifies each cycle by its smallest node.
    """
    column_types = dict(state_df.dtypes)
    cycle_nodes_df = state_df.filter("receives").selectExpr("node", "lowest AS cycle")
    totals_struct = struct(
        *(F.sum(name).cast(column_types[name]).alias(name) for name in measures)
    )
    cycle_totals_df = (
        lookup(state_df, cycle_nodes_df, {"jump": "node"})
        .groupBy("cycle")
        .agg(totals_struct.alias("whole"))
    )
    return lookup(state_df, cycle_totals_df, {"lowest": "cycle"}, "left").selectExpr(
        "node",
        *measures,
        *(
            f"if(receives, whole.{name}, total_{name}) AS total_{name}"
            for name in measures
        ),
    )


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each connected `node` to its `component`, identified by the component's smallest node.

    The input is a two-column edge list. Each component's smallest node is omitted from the result.
    The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), and never exceeds the initial edge count.
    """
    pairs_df = input_edges_df.toDF("a", "b").filter("a != b")
    edges_df = stage(
        pairs_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df), {"low": "high"}, "left")
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df), "high")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter("is_high AND degree > 1").isEmpty()
