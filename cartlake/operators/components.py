"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from cartlake.operators.joins import lookup_join
from cartlake.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with ``component``, its component's representative node.

    Each iteration merges every node into its lowest-ranked neighbour under a new pseudo-random ordering. This shrinks
    any graph by a constant fraction, so even a long chain takes a logarithmic number of iterations, each on less data
    than the last. Nodes with no edge to another node are omitted.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    for iteration in count():
        if edges.isEmpty():
            break
        leaders = materialize(_select_leaders(edges, iteration))
        contractions.append(leaders)
        relabelled_edges = edges
        for endpoint in ("a", "b"):
            relabelled_edges = lookup_join(
                relabelled_edges,
                leaders.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                like=edges,
            )
        edges = materialize(
            _normalize_edges(relabelled_edges.selectExpr("new_a AS a", "new_b AS b"))
        )
    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions.pop().toDF("node", "component")
    for leaders in reversed(contractions):
        joined_df = lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))
