"""Iterative graph algorithms: root resolution and connected components.

Both need a number of iterations that grows with the logarithm of the longest path. Each iteration
is staged in the checkpoint directory to truncate lineage, so plans stay small and losing an
executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stayspark.operators.hot_keys import salted_lookup
from stayspark.operators.joins import lookup, semi_join_batch, union_all
from stayspark.shared_folder import stage

JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve the root of each ``node`` by following ``parent`` references.

    ``edges`` must have one row per node and no nulls. Returns one row per node that reaches a root:
    ``end`` is the root (a value with no outgoing edge), ``last_node`` is the node just before it,
    and ``steps`` is the path length. Nodes in a cycle, or leading into one, are excluded.

    Only nodes referenced as parents are resolved iteratively. One final join resolves all nodes.
    """
    paths = edges.selectExpr(
        "node", "parent AS end", "node AS last_node", "1L AS steps", "false AS ended"
    )
    parent_paths = semi_join_batch(paths, edges.selectExpr("parent AS node"), ["node"])
    next_paths = _as_next_paths(_resolve_paths(stage(parent_paths)))
    return (
        _extend_paths(salted_lookup(paths, next_paths, ["end"], "node"))
        .filter("ended")
        .drop("ended")
    )


def _resolve_paths(unresolved_paths: DataFrame) -> DataFrame:
    """Resolve paths by pointer jumping, which multiplies their length in each iteration.

    The shortest unresolved path that can reach a root always resolves in the next iteration. If an
    iteration resolves nothing, all remaining paths therefore lead into cycles.
    """
    resolved_paths = []
    while True:
        next_paths = _as_next_paths(union_all([unresolved_paths, *resolved_paths]))
        paths = unresolved_paths
        for _ in range(JUMPS_PER_PASS):
            paths = _extend_paths(lookup(paths, next_paths, ["end"]))
        paths = stage(paths)
        (should_continue,) = paths.selectExpr("any(ended) AND NOT every(ended)").first()
        if not should_continue:
            return union_all([paths, *resolved_paths])
        unresolved_paths = paths.filter("NOT ended")
        resolved_paths.append(paths.filter("ended"))


def _as_next_paths(paths: DataFrame) -> DataFrame:
    return paths.selectExpr(
        "node AS end", "struct(end, last_node, steps, ended) AS onward"
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with its ``onward`` path, or mark it as ``ended`` if there is none."""
    return paths.selectExpr(
        "node",
        "coalesce(onward.end, end) AS end",
        "coalesce(onward.last_node, last_node) AS last_node",
        "steps + coalesce(onward.steps, 0) AS steps",
        "coalesce(onward.ended, true) AS ended",
    )


def components_by_shared_token(tokens: DataFrame) -> DataFrame:
    """Find connected components of ``node`` values linked by a shared ``token``.

    Returns ``node`` and ``group`` (the component's minimum node) for components of two or more
    nodes. Nodes sharing a token are linked to their minimum rather than pairwise, so even a
    frequent token produces only one edge per node.
    """
    min_nodes = (
        tokens.groupBy("token")
        .agg(F.min("node").alias("low"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = salted_lookup(tokens, min_nodes, ["token"], "node", "inner")
    return connected_components(edges.selectExpr("node AS high", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of ``edges``, each oriented from ``high`` to ``low``.

    Returns ``node`` and ``group`` (the component's minimum node) for components of two or more
    nodes. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until each component is a star.
    """
    edges = stage(edges.select("high", "low").filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS group"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = salted_lookup(edges, min_neighbours, ["low"], "high")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = lookup(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    return (
        edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr("count(*) > 1 AND any(neighbour < node)").alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
