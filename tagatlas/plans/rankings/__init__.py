"""Tag rankings per country."""

from tagatlas.plans.rankings.captions import caption_top_words
from tagatlas.plans.rankings.leaders import (
    distinctive_tags,
    global_top_tags,
    local_and_visitor_tags,
    ranked_lists,
    top_tag_examples,
    top_tags_by_owners,
)
from tagatlas.plans.rankings.pruning import pruning_loss, top_k_pruned
from tagatlas.plans.rankings.trends import (
    rising_tags,
    top_tag_changes,
    top_tags_by_month,
)

__all__ = [
    "caption_top_words",
    "distinctive_tags",
    "global_top_tags",
    "local_and_visitor_tags",
    "pruning_loss",
    "ranked_lists",
    "rising_tags",
    "top_k_pruned",
    "top_tag_changes",
    "top_tag_examples",
    "top_tags_by_month",
    "top_tags_by_owners",
]
