"""Join-based connected components for graphs of any diameter."""

from pyspark.sql import DataFrame

from heatledger.functions.columns import alias_expressions
from heatledger.scale.scratch import materialize


def find_connected_components(
    links_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each linked ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    Edges are directed from the larger node to the smaller. Each iteration reconnects
    a node and all its parents to the smallest node within two hops, which halves
    path lengths. The algorithm converges when each node points to exactly one root.
    """
    edges_df = links_df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges_df = materialize(edges_df.filter("node != root"))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_compress_paths(edges_df))
    return edges_df


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    # Materialize first so that AQE can split the skewed join when a parent has very many children.
    parents_df = materialize(
        edges_df.groupBy("node").agg(*alias_expressions(parent="min(root)"))
    )
    grandparents_df = parents_df.select(
        *alias_expressions(parent="node", grandparent="parent")
    )
    two_hop_df = parents_df.join(grandparents_df, "parent", "left").selectExpr(
        "node", "coalesce(grandparent, parent) AS best"
    )
    relinked_df = edges_df.join(two_hop_df, "node").selectExpr(
        "explode(array(node, root)) AS node", "best AS root"
    )
    return relinked_df.filter("node != root").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node has at most one parent and every parent is a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    node_status_df = endpoints_df.groupBy("member").agg(
        *alias_expressions(unfinished="bool_or(points) AND count(*) > 1")
    )
    return node_status_df.filter("unfinished").isEmpty()
