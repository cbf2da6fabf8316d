"""Connected components of an undirected graph, by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tagatlas.operators.joins import join_aggregate
from tagatlas.storage.scratch import materialize, release_materialized

# Pointer jumps per contraction round. Each replaces a node's representative with that representative's parent.
POINTER_JUMPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with its ``component`` (smallest node) and component ``size``.

    Each contraction round merges nodes with their neighbours and is expected to remove a constant fraction
    of them, so even a long chain takes a logarithmic number of rounds, on a shrinking edge set.
    """
    contractions = []
    edges = materialize(edges.select("a", "b"))
    while not contractions or not edges.isEmpty():
        contractions.append(_choose_representatives(edges, seed=len(contractions)))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, contractions[-1]))
        release_materialized(previous_edges)

    labels = contractions[-1]
    for representatives in reversed(contractions[:-1]):
        labels = _resolve_representatives(representatives, labels)
    labels = materialize(labels)
    release_materialized(edges, *contractions)
    component_stats = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_aggregate(labels, component_stats, "leader").select(
        "node", "component", "size"
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Materialize a representative (``leader``) for each ``node`` by following neighbours with the lowest seeded hash."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_endpoint = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(
        col("b")
    )
    parents = materialize(
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("lower_end")
        )
        .groupBy("node")
        .agg(min_by("lower_end", hash_node("lower_end")).alias("leader"))
    )
    representatives = parents
    for _ in range(POINTER_JUMPS):
        representatives = _resolve_representatives(representatives, parents)
    representatives = materialize(representatives)
    release_materialized(parents)
    return representatives


def _resolve_representatives(
    representatives: DataFrame, parents: DataFrame
) -> DataFrame:
    """Replace each representative with its parent in ``parents``, if it has one."""
    joined = representatives.join(parents.toDF("leader", "next"), "leader", "left")
    return joined.select("node", coalesce("next", "leader").alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Map edge endpoints to their representatives, then drop self-loops and deduplicate."""
    return (
        edges.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )
