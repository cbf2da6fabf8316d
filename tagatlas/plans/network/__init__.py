"""Tag co-occurrence analysis."""

from tagatlas.plans.network.graph import related_tags, tag_centrality, tag_families
from tagatlas.plans.network.itemsets import frequent_tag_sets

__all__ = [
    "frequent_tag_sets",
    "related_tags",
    "tag_centrality",
    "tag_families",
]
