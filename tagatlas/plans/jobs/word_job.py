"""Count the words and blank lines of a corpus."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagatlas.operators.words import (
    BLANK_LINE_TOKEN,
    get_blank_line_count,
    count_words_and_blanks,
)
from tagatlas.sinks.text import WORD_COUNT_PARTS, write_word_counts
from tagatlas.sources.lines import read_lines
from tagatlas.sources.tables import table_path
from tagatlas.storage.files import require_absent
from tagatlas.storage.scratch import materialize, resolve_output_folder

logger = logging.getLogger(__name__)


class WordCountResult(NamedTuple):
    """Result of a word count job: the rows written and the number of blank lines."""

    counts: DataFrame
    empty_lines: int


def run_word_count(
    spark: SparkSession,
    input_paths: Sequence[str],
    output: str,
    parts: int = WORD_COUNT_PARTS,
) -> WordCountResult:
    """Read the inputs once and write their word counts as sorted text files into a new folder."""
    require_absent(spark, output)
    token_counts = materialize(count_words_and_blanks(read_lines(spark, input_paths)))
    result = WordCountResult(
        token_counts.filter(col("word") != BLANK_LINE_TOKEN),
        get_blank_line_count(token_counts),
    )
    write_word_counts(result.counts, output, parts)
    logger.info("Blank lines: %d", result.empty_lines)
    return result


def word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parts: int = WORD_COUNT_PARTS,
) -> DataFrame:
    """Count the words in the corpus, log the number of blank lines and write the counts as text."""
    corpus_path = table_path(data_dir, "corpus_lines")
    return run_word_count(
        spark, [corpus_path], resolve_output_folder(spark, output, "word_count"), parts
    ).counts
