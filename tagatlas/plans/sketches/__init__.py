"""Approximate queries using sketches whose size does not grow with the data."""

from tagatlas.plans.sketches.count_min import approx_tag_lookup
from tagatlas.plans.sketches.countries import (
    approx_country_distincts,
    approx_country_extents,
)
from tagatlas.plans.sketches.frequent import approx_top_tags, heavy_hitter_words

__all__ = [
    "approx_country_distincts",
    "approx_country_extents",
    "approx_tag_lookup",
    "approx_top_tags",
    "heavy_hitter_words",
]
