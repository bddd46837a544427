"""Graph traversal operators whose iteration count is logarithmic in the path length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.joins import lookup
from chartmill.scratch import materialize

# No table has 2**48 rows, so a path still unresolved after this many doublings must have a cycle.
_MAX_DOUBLINGS = 48


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges(node, target, ...)` to `last`, the terminal node of its path.

    Any additional columns are edge weights, which are summed along the path. The graph must be
    acyclic, with at most one outgoing edge per node. `edges` is scanned twice, so it should be
    materialised.

    Uses pointer jumping: each iteration advances every unresolved node to its target's target,
    doubling the distance covered. Resolved nodes are written once and never updated.
    """
    weight_cols = [name for name in edges.columns if name not in ("node", "target")]
    unresolved = edges.selectExpr(
        "node", "target AS last", *weight_cols, "false AS done"
    )
    resolved: list[DataFrame] = []
    for _ in range(_MAX_DOUBLINGS):
        paths = reduce(DataFrame.union, resolved, unresolved)
        next_hops = paths.select(
            F.expr("node AS last"), F.struct(*paths.columns[1:]).alias("next")
        )
        extended_paths = lookup(unresolved, next_hops, ["last"]).selectExpr(
            "node",
            "coalesce(next.last, last) AS last",
            *(f"{name} + coalesce(next.{name}, 0) AS {name}" for name in weight_cols),
            "coalesce(next.done, true) AS done",
        )
        extended_paths = materialize(extended_paths, "paths")
        resolved.append(extended_paths.filter("done"))
        unresolved = extended_paths.filter("NOT done")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved).drop("done")
    raise ValueError("The links form a cycle.")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the undirected `edges(a, b)` to `component`, its smallest reachable node.

    Component roots are omitted from the result. Each iteration links every node to its smallest
    neighbour and contracts the resulting trees to their roots. This at least halves the graph
    every two iterations, and high-degree nodes require only a `min` aggregation.
    """
    remaining_edges = _deduplicate_edges(edges)
    root_mappings: list[DataFrame] = []
    while True:
        min_neighbors = remaining_edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("target")
        )
        roots = find_terminal_nodes(materialize(min_neighbors, "links")).toDF(
            "node", "target"
        )
        root_mappings.append(roots)
        remaining_edges = _deduplicate_edges(
            _contract_edges(_contract_edges(remaining_edges, "a", roots), "b", roots)
        )
        if remaining_edges.isEmpty():
            break
    if len(root_mappings) > 1:
        roots = find_terminal_nodes(reduce(DataFrame.union, root_mappings))
    return roots.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that `a < b`, and remove duplicates."""
    oriented = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(oriented.distinct(), "edges")


def _contract_edges(edges: DataFrame, endpoint_col: str, roots: DataFrame) -> DataFrame:
    joined = lookup(edges, roots.toDF(endpoint_col, "_root"), [endpoint_col])
    return joined.withColumn(endpoint_col, F.coalesce("_root", endpoint_col)).drop(
        "_root"
    )
