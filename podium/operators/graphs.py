"""Connected components and PageRank, implemented with joins and aggregations."""

from pyspark.sql import DataFrame

from podium.operators.execution import reliable_checkpoint, stage_to_parquet
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate

_CHECKPOINT_INTERVAL = 7


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the lowest id in its component.

    Root nodes themselves are omitted. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
    the edge count and collapse a path of any length in a logarithmic number of iterations.
    """
    endpoints = ", ".join(edges_df.columns)
    edges_df = edges_df.selectExpr(
        f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
    )
    edges_df = reliable_checkpoint(edges_df.filter("high != low").distinct())
    while not _is_star_forest(edges_df):
        large_star_df = lookup_join(
            edges_df, _get_min_neighbours(edges_df, "low"), ["low"], "left"
        )
        edges_df = large_star_df.selectExpr("high", "coalesce(lowest, low) AS low")
        small_star_df = lookup_join(
            edges_df, _get_min_neighbours(edges_df, "high"), ["high"]
        )
        edges_df = small_star_df.selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        )
        edges_df = reliable_checkpoint(edges_df.distinct())
    return edges_df.toDF("node", "root")


def pagerank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the `rank` of each `node` from edges with `source`, `target` and `weight` columns.

    Dangling nodes distribute their rank evenly across all nodes. Initial ranks are uniform.
    """
    nodes_df = reliable_checkpoint(nodes_df)
    num_nodes = nodes_df.count()
    transitions_df = stage_to_parquet(
        _build_transitions(nodes_df, edges_df, num_nodes, damping), "transitions"
    )
    # Initialize the ranks from the outgoing transitions of the virtual (null) node.
    ranks_df = transitions_df.filter("source IS NULL").selectExpr(
        "target AS source", f"part / {num_nodes} AS rank"
    )
    for iteration in range(1, iterations + 1):
        updated_df = aggregate(
            lookup_join(transitions_df, ranks_df, ["source"]),
            ["target"],
            "sum(rank * part) AS rank",
        )
        ranks_df = updated_df.toDF("source", "rank")
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks_df = reliable_checkpoint(ranks_df)
    return ranks_df.toDF("node", "rank").filter("node IS NOT NULL")


def _build_transitions(
    nodes_df: DataFrame, edges_df: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Compute the fraction (`part`) of rank each `source` sends to each `target` per iteration.

    Teleport and dangling-node mass is shared by all nodes. Summing it would take an extra job
    per iteration, so a virtual node (null) carries it: whenever rank is sent to a node, the
    fraction that will teleport from that node is also sent to the virtual node.
    """
    out_weights_df = aggregate(edges_df, ["source"], "sum(weight) AS outgoing")
    normalized_df = lookup_join(edges_df, out_weights_df, ["source"]).selectExpr(
        "source", "target", f"{damping}D * weight / outgoing AS part"
    )
    direct_df = normalized_df.union(nodes_df.selectExpr("NULL", "node", "1D"))
    teleport_df = lookup_join(
        direct_df, out_weights_df.toDF("target", "outgoing"), ["target"], "left"
    )
    teleport_expr = (
        f"sum(part * nvl2(outgoing, 1 - {damping}D, 1)) / {num_nodes} AS part"
    )
    return direct_df.union(
        aggregate(teleport_df, ["source"], teleport_expr).selectExpr(
            "source", "NULL", "part"
        )
    )


def _get_min_neighbours(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return aggregate(edges_df, ["high"], "min(low)").toDF(node_alias, "lowest")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = aggregate(
        endpoints_df, ["node"], "any(is_high) AND count(*) > 1 AS unsettled"
    )
    return nodes_df.filter("unsettled").isEmpty()
