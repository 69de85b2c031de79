"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame

from duebook.functions.sql import aliased_columns
from duebook.operators.joins import hot_among, salted_join, with_group_minimum
from duebook.runtime import checkpointed


def link_to_min_node(
    rows: DataFrame, key: str, node: str, endpoint_condition: str = "true"
) -> DataFrame:
    """Return rows whose ``node`` exceeds the minimum for their ``key``, added as ``lowest``.

    This connects the same nodes as all pairs within each key would, with at most one edge per row.
    With ``endpoint_condition`` it may connect fewer: at least one endpoint must satisfy the
    condition, and only edges to the minimum node are considered. ``rows`` is read twice.
    """
    aggregations = aliased_columns(
        lowest=f"min({node})",
        highest=f"max({node})",
        voucher=f"min({node}) FILTER (WHERE {endpoint_condition})",
        members="count(*)",
    )
    by_key = rows.groupBy(*aliased_columns(sort_prefix=f"xxhash64({key})"), key)
    shared_keys_df = checkpointed(
        by_key.agg(*aggregations).filter("lowest != highest AND voucher IS NOT NULL")
    )
    hot_keys = hot_among(shared_keys_df, [key], "members")
    joined_df = salted_join(
        rows,
        shared_keys_df.select(key, "lowest", "voucher"),
        [key],
        [node],
        "inner",
        hot_keys,
    )
    return joined_df.filter(
        f"{node} != lowest AND ({endpoint_condition} OR lowest = voucher)"
    ).drop("voucher")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the minimum node in its component.

    ``edges`` holds undirected edges in two columns. Root nodes have no row of their own.
    """
    directed_edges_df = checkpointed(
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
        .distinct()
    )
    while not _is_star_forest(directed_edges_df):
        directed_edges_df = checkpointed(_small_star(_large_star(directed_edges_df)))
    return directed_edges_df


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    bidirectional_df = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_group_minimum(bidirectional_df, "centre", "neighbour", "lowest")
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(centre, lowest) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        with_group_minimum(edges, "node", "root", "lowest")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
        .groupBy("node")
        .agg(*aliased_columns(unsettled="bool_or(points) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )
