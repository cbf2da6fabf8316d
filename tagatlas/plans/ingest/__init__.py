"""Load raw input into typed tables, and audit it."""

from tagatlas.plans.ingest.audits import load_regions, photo_line_audit
from tagatlas.plans.ingest.loaders import (
    read_lines,
    read_photos,
    read_tag_counts,
    valid_coordinates,
)

__all__ = [
    "load_regions",
    "photo_line_audit",
    "read_lines",
    "read_photos",
    "read_tag_counts",
    "valid_coordinates",
]
