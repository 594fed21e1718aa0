"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration shrinks the graph by a constant factor on average, regardless of topology, and
removes fully contracted components. A chain of n nodes takes about log n iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from planlake.operators.skew import SALT, aggregate_salted_groups, with_salt
from planlake.session import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``.

    A component is labelled with one of its nodes, chosen arbitrarily but deterministically.
    Nodes that have only self-loops are omitted.
    """
    edges = _symmetrize_edges(edge_list)
    leader_mappings = []
    for iteration in count():
        non_loop_edges = edges.filter(col("node") != col("neighbour")).distinct()
        edges, (n_edges,) = materialize_with_metrics(non_loop_edges, F.count("*"))
        if n_edges == 0:
            break
        leaders = materialize(_choose_leaders(edges, iteration))
        leader_mappings.append(leaders.select("node", "leader").distinct())
        edges = _contract_edges(edges, leaders)

    # Propagate labels back through the contractions. Each side of each join has its own shuffle,
    # so adaptive execution can split the skewed partition of a leader with many nodes.
    components = edges.toDF("node", "component")
    for mapping in reversed(leader_mappings):
        joined = mapping.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _symmetrize_edges(edge_list: DataFrame) -> DataFrame:
    src, dst = map(col, edge_list.columns)
    forward = struct(src.alias("node"), dst.alias("neighbour"))
    reverse = struct(dst.alias("node"), src.alias("neighbour"))
    return edge_list.select(inline(array(forward, reverse)))


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose each node's ``leader`` by minimum hash over the node and its neighbours.

    Returns one row per node and salt. The first iteration uses a constant hash, so the smallest
    node is chosen. This immediately resolves components whose smallest node is adjacent to all
    the others.
    """

    def build_sort_key(node_col: str) -> Column:
        node_hash = xxhash64(lit(iteration), node_col) if iteration else lit(0)
        return struct(node_hash.alias("draw"), col(node_col).alias("holder"))

    leader = F.min(least(build_sort_key("node"), build_sort_key("neighbour")))["holder"]
    return aggregate_salted_groups(
        with_salt(edges, ["neighbour"]), ["node"], leader=leader
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders.

    The edges are symmetric, so the salts in ``leaders`` are valid for either endpoint.
    """
    for endpoint, other_endpoint in (("node", "neighbour"), ("neighbour", "node")):
        lookup = leaders.withColumnsRenamed(
            {"node": endpoint, "leader": f"{endpoint}_leader"}
        )
        edges = (
            with_salt(edges, [other_endpoint]).join(lookup, [endpoint, SALT]).drop(SALT)
        )
    return edges.select("node_leader", "neighbour_leader").toDF("node", "neighbour")
