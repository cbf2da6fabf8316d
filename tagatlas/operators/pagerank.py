"""Weighted PageRank of an undirected graph.

The iteration matrix of such a graph has real eigenvalues bounded by the damping factor, so Chebyshev
semi-iteration (Golub and Varga, 1961) applies. It needs under a third of the iterations of plain power
iteration, and no global aggregation between them.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, expr, lit

from tagatlas.session import get_shuffle_partitions
from tagatlas.storage.scratch import materialize, release_materialized

DAMPING = 0.85
TOLERANCE = 1e-8
STEPS_PER_CHECK = 6
MAX_CHECKS = 50
# Nodes with a higher degree have their edges sharded across tasks to limit skew.
LINKS_PER_SHARD = 100_000
_TRANSITION_KEY = ["source", "shard"]


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each ``node``'s degree (``links``) and ``score`` from edges ``a``, ``b``, ``weight``, each listed once.

    Scores sum to 1. Iteration stops when no score's relative change in one step exceeds ``tolerance``.
    """
    edges = materialize(edges)
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, target)", "weight"
    )
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(count("*").alias("links"), F.sum("weight").alias("strength"))
        .withColumn("shards", ceil(col("links") / LINKS_PER_SHARD).cast("int"))
    )
    # The transitions never change, so partition and sort them by the join key once and cache the result.
    materialized_transitions = materialize(_build_transitions(directed_edges, nodes))
    transitions = materialized_transitions.repartition(
        get_shuffle_partitions(edges.sparkSession), *_TRANSITION_KEY
    ).sortWithinPartitions(*_TRANSITION_KEY)
    try:
        scores = _iterate_until_converged(
            nodes, transitions.persist(), damping, tolerance
        )
    finally:
        transitions.unpersist()
        release_materialized(edges, materialized_transitions)
    return nodes.join(scores, "node").select("node", "links", "score")


def _iterate_until_converged(
    nodes: DataFrame, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Update the scores until they converge, then normalize them to sum to 1.

    Scores are scaled to a mean of 1 while iterating. Weighted degree (``strength``) gives a close initial estimate.
    """
    n_nodes, mean_strength = nodes.agg(count("*"), avg("strength")).first()
    initial_score = (1 - damping) + damping * col("strength") / lit(mean_strength)
    state = materialize(
        nodes.select(
            "node",
            "shards",
            initial_score.alias("score"),
            initial_score.alias("before"),
        )
    )
    weights = _chebyshev_weights(damping)
    # Populate the cache first: the planner only sees its partitioning once it is materialized.
    transitions.count()
    for _ in range(MAX_CHECKS):
        previous_state = state
        for weight in islice(weights, STEPS_PER_CHECK):
            state = _update_scores(state, transitions, damping, weight)
        state = materialize(state)
        release_materialized(previous_state)
        if state.filter(
            F.abs(col("score") - col("before")) > tolerance * col("score")
        ).isEmpty():
            return state.select("node", (col("score") / n_nodes).alias("score"))
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_CHECKS * STEPS_PER_CHECK} steps."
    )


def _build_transitions(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each ``source`` to each ``target``.

    Every node also gets a zero-weight self-loop, which carries its previous scores through an iteration.
    """
    edge_transitions = directed_edges.join(nodes, "node").selectExpr(
        "node AS source",
        "pmod(hash(target), shards) AS shard",
        "target",
        "weight / strength AS share",
    )
    return edge_transitions.unionByName(
        nodes.selectExpr(
            "node AS source", "0 AS shard", "node AS target", "0d AS share"
        )
    )


def _update_scores(
    state: DataFrame, transitions: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Run one iteration. ``state`` is referenced only once, so the query plan grows linearly across iterations."""
    inflow = f"{1 - damping!r}d + {damping!r}d * sum(score * share)"
    return (
        state.selectExpr(
            "node AS source",
            "shards",
            "score",
            "before",
            "explode(sequence(0, shards - 1)) AS shard",
        )
        .join(transitions, _TRANSITION_KEY)
        .groupBy(col("target").alias("node"))
        .agg(
            expr("max(if(source = target, shards, 0)) AS shards"),
            expr(
                f"{weight!r}d * ({inflow}) + {1 - weight!r}d * sum(if(source = target, before, 0)) AS score"
            ),
            expr("sum(if(source = target, score, 0)) AS before"),
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev weights, rounded to two decimals so they soon repeat and Spark can reuse its generated code."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield round(weight, 2)
