"""The five text-in, text-out CLI jobs, and standalone exports in their output formats."""

from tagatlas.plans.jobs.exports import (
    write_tag_counts,
    write_top_k_lists,
    write_top_k_rows,
    write_word_counts,
)
from tagatlas.plans.jobs.tag_jobs import (
    tag_count_by_country,
    top_k_from_counts,
    top_tags_by_country,
    top_tags_exact,
)
from tagatlas.plans.jobs.word_job import word_count

__all__ = [
    "tag_count_by_country",
    "top_k_from_counts",
    "top_tags_by_country",
    "top_tags_exact",
    "word_count",
    "write_tag_counts",
    "write_top_k_lists",
    "write_top_k_rows",
    "write_word_counts",
]
