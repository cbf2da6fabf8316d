"""Parse a URL-encoded tag field into normalized tags.

The steps, in order: decode the field, split it on commas, drop blank tokens, trim and lowercase
the rest, and decode each again because some uploaders double-encode. The second decode is the last
step, so ``%2541`` yields an uppercase ``A`` and ``a%252Cb`` yields the single tag ``a,b``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    lit,
    sort_array,
    split,
    transform,
)

from tagatlas.functions.text import is_blank, to_lowercase, trim_text, decode_url


def folded(piece: Column) -> Column:
    """Trim and lowercase one token of the tag field."""
    return to_lowercase(trim_text(piece))


def decoded_again(piece: Column) -> Column:
    """Apply the second URL decode, leaving tokens with an invalid escape unchanged (``100%`` is a valid tag)."""
    return coalesce(decode_url(piece), piece)


def tag_spellings(field: Column) -> Column:
    """Return the field's non-blank tokens before normalization, or null if it cannot be decoded."""
    return F.filter(split(decode_url(field), ","), lambda piece: ~is_blank(piece))


def parse_tags(field: Column) -> Column:
    """Return the field's normalized tags in order, including duplicates, or null if it cannot be decoded."""
    return transform(transform(tag_spellings(field), folded), decoded_again)


def parse_distinct_tags(field: Column) -> Column:
    """Return the field's distinct normalized tags, sorted so that equal sets compare as equal arrays."""
    return sort_array(array_distinct(parse_tags(field)))


def tag_array_size(field: Column) -> Column:
    """Return the number of tags in the field, including duplicates, or 0 if it cannot be decoded."""
    return coalesce(array_size(tag_spellings(field)), lit(0))
