"""Structured Streaming jobs that incrementally update stored tables, and queries that replay tables through them."""

from tagatlas.streaming.boards import stream_tag_windows, stream_top_tags
from tagatlas.streaming.counters import (
    stream_tag_counts,
    stream_unique_tag_counts,
    stream_word_count,
)
from tagatlas.streaming.sessions import stream_upload_sessions

__all__ = [
    "stream_tag_counts",
    "stream_tag_windows",
    "stream_top_tags",
    "stream_unique_tag_counts",
    "stream_upload_sessions",
    "stream_word_count",
]
