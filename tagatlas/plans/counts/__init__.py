"""Merge, sort and update stored tag counts and their source photo catalogue."""

from tagatlas.plans.counts.tallies import (
    country_ids,
    country_similarity,
    merge_counts,
    sort_counts,
    top_k_per_group,
)
from tagatlas.plans.counts.updates import (
    add_dump_to_counts,
    recount_after_edits,
    upsert_photos,
)

__all__ = [
    "add_dump_to_counts",
    "country_ids",
    "country_similarity",
    "merge_counts",
    "recount_after_edits",
    "sort_counts",
    "top_k_per_group",
    "upsert_photos",
]
