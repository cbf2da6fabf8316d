"""Models trained on tags and coordinates."""

from tagatlas.plans.models.geotagging import estimate_location, predict_country
from tagatlas.plans.models.places import place_clusters
from tagatlas.plans.models.suggestions import suggest_tags

__all__ = [
    "estimate_location",
    "place_clusters",
    "predict_country",
    "suggest_tags",
]
