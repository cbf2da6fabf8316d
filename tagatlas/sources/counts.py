"""Parsing of tag count lines in the format ``country:tag<TAB>count``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline_outer,
    instr,
    left,
    length,
    struct,
    substr,
    substring_index,
    when,
)

from tagatlas.functions.fields import as_bigint
from tagatlas.functions.text import is_blank, trim_text


def _with_parsed_entry(lines: DataFrame) -> DataFrame:
    """Add ``entry``: a single-element array of (country, tag, cnt), or null if the line is malformed."""
    text = col("_text")
    key = col("_key")
    cnt = col("_cnt")
    colon_pos = instr(key, ":")
    entry = struct(
        substring_index(key, ":", 1).alias("country"),
        substr(key, colon_pos + 1).alias("tag"),
        cnt.alias("cnt"),
    )
    return (
        lines.withColumn("_text", trim_text(col("line")))
        .withColumn("_tail", substring_index(text, "\t", -1))
        .withColumn("_key", left(text, length(text) - length("_tail") - 1))
        .withColumn("_cnt", as_bigint(trim_text(col("_tail"))))
        .select(
            *lines.columns,
            when((colon_pos > 0) & cnt.isNotNull(), array(entry)).alias("entry")
        )
    )


def read_tag_counts(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``country``, ``tag`` and ``cnt``, dropping malformed lines.

    The trimmed line is split on its last tab and first colon, so a tag may contain both. Country and
    tag are kept verbatim, even if empty, and the count may be zero or negative.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return (
        _with_parsed_entry(lines)
        .select(*passthrough_cols, inline_outer("entry"))
        .filter(col("cnt").isNotNull())
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that :func:`read_tag_counts` drops."""
    return (
        _with_parsed_entry(lines.filter(~is_blank(col("line"))))
        .filter(col("entry").isNull())
        .drop("entry")
    )
