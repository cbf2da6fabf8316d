"""Word frequency rankings for photo titles and descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tagatlas.functions.text import decode_url
from tagatlas.operators.ranking import DEFAULT_K, ranking_order, top_k_per_group
from tagatlas.operators.words import tokenize
from tagatlas.plans.inputs import load_located_photos


def rank_caption_words(located_photos: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each country's K most frequent caption words.

    Title and description are URL-decoded separately, so a failure in one does not affect the other.
    """
    captions = located_photos.selectExpr(
        "country", "stack(2, true, title, false, description) AS (in_title, line)"
    )
    counts = (
        tokenize(captions.withColumn("line", decode_url(col("line"))))
        .groupBy("country", "word")
        .agg(count("*").alias("cnt"), count_if("in_title").alias("title_cnt"))
    )
    ranked = top_k_per_group(counts, ["country"], k, ranking_order(name="word"))
    return ranked.select("country", "rnk", "word", "cnt", "title_cnt")


def caption_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in titles and descriptions, and rank each country's ten most frequent."""
    return rank_caption_words(load_located_photos(spark, data_dir))
