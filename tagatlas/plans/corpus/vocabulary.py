"""Corpus vocabulary queries: frequency ranks, keywords, an inverted index and bigrams."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    when,
    xxhash64,
)

from tagatlas.functions.text import first_word, last_word, split_words
from tagatlas.operators.joins import join_aggregate
from tagatlas.operators.ordering import (
    IS_CUT,
    SLICE,
    running_totals,
    slice_by_id,
    slice_by_range,
    with_previous,
)
from tagatlas.operators.ranking import ranking_order, top_k_by_tfidf
from tagatlas.operators.words import count_words, tokenize
from tagatlas.session import get_shuffle_partitions
from tagatlas.sinks.tables import write_table
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize, resolve_output_folder

# Without a shuffle, one task holds both the partial and final aggregates, so give each task fewer lines.
INDEX_TASKS_PER_PARTITION = 4
# Enough hash buckets that rare words alone do not make a bucket look skewed.
HASHES_PER_TASK = 8


def rank_words_by_frequency(counts: DataFrame) -> DataFrame:
    """Rank all words by count, with the running count and the fraction of the corpus that it covers."""
    order = ranking_order(name="word")
    sliced = slice_by_range(counts, order)
    ranked = running_totals(
        sliced, [], order, {"rnk": lit(1), "running_cnt": col("cnt")}
    )
    coverage = col("running_cnt") / sliced.agg(F.sum("cnt")).scalar()
    return ranked.select(
        "rnk", "word", "cnt", "running_cnt", coverage.alias("coverage")
    )


def _build_postings(lines: DataFrame, n_tasks: int) -> DataFrame:
    """Materialize ``cnt``, ``n_lines``, ``first_line`` and ``last_line`` per word and file.

    Words are counted in the same task that numbers their lines. Only the partial counts of files that span
    multiple slices are shuffled and merged.
    """
    sliced = slice_by_id(lines, "line_id", n_tasks)
    numbered = running_totals(
        sliced, ["file_name"], ["line_id"], {"line_no": lit(1)}, n_tasks
    )
    file_slice_cols = [SLICE, "file_name", IS_CUT]
    # Sort each line's words so that duplicates within the line are adjacent.
    tokens = numbered.select(
        *file_slice_cols, "line_no", sort_array(split_words(col("line"))).alias("words")
    )
    is_duplicate = col("word").eqNullSafe(get("words", col("at") - 1))
    counts = materialize(
        tokens.select("*", posexplode_outer("words").alias("at", "word"))
        .filter(col("word").isNotNull())
        .groupBy("word", *file_slice_cols)
        .agg(
            count("*").alias("cnt"),
            count_if(~is_duplicate).alias("n_lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .drop(SLICE)
    )
    merged_counts = materialize(
        counts.filter(IS_CUT)
        .groupBy("word", "file_name")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
    )
    return counts.filter(~col(IS_CUT)).drop(IS_CUT).unionByName(merged_counts)


def _find_skewed_words(postings: DataFrame, n_tasks: int) -> DataFrame:
    """Return ``word`` and ``n_files`` for words with more postings than the per-task average.

    There are fewer than ``n_tasks`` such words. Postings are first counted by hash bucket, so that only the
    words in oversized buckets are shuffled.
    """
    hashed = postings.select(
        "word", pmod(xxhash64("word"), HASHES_PER_TASK * n_tasks).alias("hash")
    )
    bucket_sizes = materialize(hashed.groupBy("hash").count())
    skew_threshold = bucket_sizes.agg(F.sum("count") / n_tasks).scalar()
    candidates = join_aggregate(
        hashed, bucket_sizes.filter(col("count") > skew_threshold), "hash", "left_semi"
    )
    return (
        candidates.groupBy("word")
        .agg(count("*").alias("n_files"))
        .filter(col("n_files") > skew_threshold)
    )


def build_inverted_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index with one row per word and file, sorted by both.

    Each row has the word's occurrence count, line count, first and last line, and document frequency ``n_files``.
    The sort co-locates a word's rows, so ``n_files`` is computed with a window over the same partitioning. For
    skewed words it is precomputed instead, which lets the sort split them across partitions.
    """
    n_tasks = INDEX_TASKS_PER_PARTITION * get_shuffle_partitions(lines.sparkSession)
    postings = _build_postings(lines, n_tasks)
    partition_cols = ["word", "_split_by"]
    word_window = Window.partitionBy(*partition_cols).orderBy("file_name")
    n_files = count("*").over(
        word_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        join_aggregate(postings, _find_skewed_words(postings, n_tasks), "word", "left")
        .withColumn("_split_by", when(col("n_files").isNotNull(), col("file_name")))
        .repartitionByRange(*partition_cols)
        .withColumn("n_files", coalesce("n_files", n_files))
        .sortWithinPartitions(*partition_cols, "file_name")
        .drop("_split_by")
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Count bigrams, including those that span a line break but not those that span blank lines or files.

    Bigrams within a line need no row ordering. For those that span a line break, only each line's first and
    last word are shuffled, not its full text.
    """
    line = col("line")
    n_pairs = greatest(size("words") - 1, lit(0))
    adjacent_words = arrays_zip(
        F.slice("words", 1, n_pairs), F.slice("words", 2, n_pairs)
    )
    within_line_pairs = lines.select(split_words(line).alias("words")).select(
        inline(adjacent_words).alias("word", "next_word")
    )

    boundary_words = slice_by_id(lines, "line_id").withColumns(
        {"next_word": first_word(line), "last_word": last_word(line)}
    )
    cross_line_pairs = with_previous(
        boundary_words.drop("line"), ["file_name"], ["line_id"], "last_word", "word"
    )

    pairs = within_line_pairs.unionByName(
        cross_line_pairs.select("word", "next_word").dropna()
    )
    counts = materialize(
        pairs.groupBy("word", "next_word").agg(count("*").alias("cnt"))
    )
    return join_aggregate(
        counts, counts.groupBy("word").agg(F.sum("cnt").alias("total")), "word"
    ).select("word", "next_word", "cnt", (col("cnt") / col("total")).alias("share"))


def word_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole vocabulary by frequency, with cumulative corpus coverage."""
    return rank_words_by_frequency(
        count_words(tokenize(load_table(spark, data_dir, "corpus_lines")))
    )


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten keywords of each corpus file by TF-IDF."""
    counts = count_words(
        tokenize(load_table(spark, data_dir, "corpus_lines")), "file_name"
    )
    return top_k_by_tfidf(counts, group="file_name", item="word", spread="n_files")


def word_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index of the corpus, sorted by word so that lookups can skip most files."""
    index = build_inverted_index(load_table(spark, data_dir, "corpus_lines"))
    return write_table(index, resolve_output_folder(spark, output, "word_index"))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corpus bigrams, with the conditional probability of the second word given the first."""
    return count_bigrams(load_table(spark, data_dir, "corpus_lines"))
