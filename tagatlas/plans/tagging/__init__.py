"""Tag cleaning and tag distribution queries."""

from tagatlas.plans.tagging.cleaning import (
    decode_tags,
    explode_tags,
    machine_tag_counts,
    normalize_tags,
    tag_spellings,
    tagged_photos,
)
from tagatlas.plans.tagging.spread import (
    count_tags,
    suspect_geotags,
    tag_count_cube,
    tag_locality,
)

__all__ = [
    "count_tags",
    "decode_tags",
    "explode_tags",
    "machine_tag_counts",
    "normalize_tags",
    "suspect_geotags",
    "tag_count_cube",
    "tag_locality",
    "tag_spellings",
    "tagged_photos",
]
