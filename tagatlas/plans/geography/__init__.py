"""Geospatial queries on photos: country assignment, bounding boxes and map layers."""

from tagatlas.plans.geography.assignment import (
    assign_country,
    box_fix_impact,
    box_join,
    contested_boxes,
    nearest_box_fallback,
)
from tagatlas.plans.geography.countries import country_flows, country_summary
from tagatlas.plans.geography.maps import density_tiles, grid_top_tags, photo_hotspots
from tagatlas.plans.geography.refit import refit_box_centres
from tagatlas.plans.geography.timeline import locate_by_timeline
from tagatlas.plans.geography.views import nearby_photos

__all__ = [
    "assign_country",
    "box_fix_impact",
    "box_join",
    "contested_boxes",
    "country_flows",
    "country_summary",
    "density_tiles",
    "grid_top_tags",
    "locate_by_timeline",
    "nearby_photos",
    "nearest_box_fallback",
    "photo_hotspots",
    "refit_box_centres",
]
