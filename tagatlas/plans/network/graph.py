"""Similarity, centrality and connected components of the tag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tagatlas.operators.components import connected_components
from tagatlas.operators.cooccurrence import (
    has_several_owners,
    owner_network,
    owner_range,
    tag_baskets,
    tag_pairs,
    tag_vocabulary,
    with_names,
)
from tagatlas.operators.pagerank import pagerank
from tagatlas.operators.ranking import DEFAULT_K, ranking_order, top_k_per_group
from tagatlas.sources.tables import load_table

MIN_COOCCURRENCES = 2
# An edge within a tag family requires a Jaccard similarity of at least 1 / STRONG_EDGE_RATIO.
STRONG_EDGE_RATIO = 10
PAIR_COLUMNS = ("a", "b", "support_a", "support_b")


def rank_similar_tags(
    photos: DataFrame, k: int = DEFAULT_K, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return each tag's top K neighbours by Jaccard similarity, among pairs that meet ``min_cooccurrences``."""
    baskets = tag_baskets(photos)
    vocabulary = tag_vocabulary(baskets, F.sum("records") >= min_cooccurrences)
    pairs = (
        tag_pairs(baskets, vocabulary)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("records").alias("together"))
        .filter(col("together") >= min_cooccurrences)
    )
    similarities = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (id, partner)",
        "together",
        "together / (support_a + support_b - together) AS jaccard",
    )
    ranked = top_k_per_group(
        similarities, ["id"], k, ranking_order("jaccard", "partner")
    )
    with_tag_names = with_names(ranked, vocabulary, tag="id", related_tag="partner")
    return with_tag_names.select("tag", "rnk", "related_tag", "together", "jaccard")


def compute_tag_pagerank(photos: DataFrame) -> DataFrame:
    """Compute PageRank over tag pairs that multiple owners used on the same photo, weighted by owner count."""
    vocabulary, edges = owner_network(photos, shared_only=True)
    scores = pagerank(edges.filter(col("weight") > 1))
    return with_names(scores, vocabulary, tag="node").select("tag", "links", "score")


def find_tag_families(photos: DataFrame, ratio: int = STRONG_EDGE_RATIO) -> DataFrame:
    """Label tags with their connected component: its smallest tag as ``family``, and its ``family_size``.

    An edge requires multiple owners and a Jaccard similarity of at least ``1 / ratio``. Pairs whose
    supports differ by more than a factor of ``ratio`` cannot qualify, so they are dropped before any shuffle.
    """
    baskets = tag_baskets(photos, measures=owner_range())
    vocabulary = tag_vocabulary(baskets, has_several_owners())
    edges = (
        tag_pairs(baskets, vocabulary)
        .filter(col("support_b") <= ratio * col("support_a"))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum("records").alias("together"), has_several_owners().alias("is_shared")
        )
        .filter("is_shared")
        .filter(ratio * col("together") >= expr("support_a + support_b - together"))
    )
    with_tag_names = with_names(
        connected_components(edges), vocabulary, tag="node", family="component"
    )
    return with_tag_names.select("tag", "family", col("size").alias("family_size"))


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most similar tags for every tag, based on co-occurrence on the same photos."""
    return rank_similar_tags(load_table(spark, data_dir, "photos"))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tag's centrality in the tag co-occurrence graph."""
    return compute_tag_pagerank(load_table(spark, data_dir, "photos"))


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into families connected, directly or transitively, by strong co-occurrence."""
    return find_tag_families(load_table(spark, data_dir, "photos"))
