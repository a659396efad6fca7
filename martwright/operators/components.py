"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the connected node with the lowest random priority in its edge batches, then
rewrites the edges between the merged nodes. The graph shrinks by a constant factor per iteration regardless of its
shape, so even a chain converges in a logarithmic number of iterations. High-degree nodes do not cause skew: edges
are partitioned by both endpoints, and each node's representative is chosen by a partially aggregated minimum.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from martwright.operators.lookups import lookup
from martwright.scratch import materialize, materialize_with_metrics


def star_edges(
    memberships: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Return an edge from each group member to the group's minimum node, instead of one edge per pair."""
    hubs = memberships.groupBy(*group_cols).agg(
        F.min(node_col).alias("right"), F.max(node_col).alias("_highest")
    )
    joined = lookup(memberships, hubs.filter("right != _highest"), group_cols)
    return joined.select(col(node_col).alias("left"), "right").filter("left != right")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``left``, ``right``) edges with its ``component``, identified by a member node.

    The choice of representative depends on the partitioning. Nodes that only have self-loops are omitted.
    """
    mappings = []
    for seed in count():
        edges, metrics = materialize_with_metrics(
            _normalize_edges(edges), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        mappings.append(materialize(_choose_leaders(edges, seed)))
        edges = replace_with_component(
            replace_with_component(edges, "left", mappings[-1]), "right", mappings[-1]
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = replace_with_component(mapping, "component", components)
    return components


def replace_with_component(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component ID. Unmatched nodes keep their own ID."""
    labelled = lookup(df, components.toDF("_node", "_component"), {column: "_node"})
    return labelled.withColumn(column, coalesce("_component", column)).drop(
        "_component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("left != right").selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    return ordered.distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node reachable from it within a single Arrow batch of edges.

    This contracts at least as much as choosing the best direct neighbour, and converges in one step when few edges
    remain.
    """

    def find_batch_leaders(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            endpoints = pa.concat_arrays(
                [batch["left"], batch["right"]]
            ).dictionary_encode()
            priorities = np.empty(len(endpoints.dictionary), np.int64)
            priorities[endpoints.indices] = np.concatenate(
                [batch["left_priority"], batch["right_priority"]]
            )
            priority_order = np.argsort(priorities)
            left, right = np.argsort(priority_order)[endpoints.indices].reshape(2, -1)
            leader = np.arange(len(priorities))
            while (leader[left] != leader[right]).any():
                roots = np.sort([leader[left], leader[right]], axis=0)
                np.minimum.at(leader, roots[1], roots[0])
                while (leader[leader] != leader).any():
                    leader = leader[leader]
            nodes = endpoints.dictionary.take(priority_order)
            yield pa.record_batch({"node": nodes, "component": nodes.take(leader)})

    node_type = edges.schema["left"].dataType.simpleString()
    prioritised = edges.withColumns(
        {f"{side}_priority": xxhash64(lit(seed), side) for side in ("left", "right")}
    )
    candidates = prioritised.mapInArrow(
        find_batch_leaders, f"node {node_type}, component {node_type}"
    )
    priority = struct(xxhash64(lit(seed), "component"), "component")
    return candidates.groupBy("node").agg(
        min_by("component", priority).alias("component")
    )
