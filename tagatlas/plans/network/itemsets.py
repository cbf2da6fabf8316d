"""Frequent itemset mining over photo tags."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    get,
    posexplode,
    size,
    sort_array,
    struct,
)

from tagatlas.operators.cooccurrence import members, tag_baskets, tag_vocabulary
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize

MAX_SET_SIZE = 4
MIN_SUPPORT = 5
# A frequent itemset must appear in at least 1 / RELATIVE_SUPPORT_DIVISOR of the tagged rows.
RELATIVE_SUPPORT_DIVISOR = 1000


def mine_frequent_itemsets(
    photos: DataFrame,
    max_size: int = MAX_SET_SIZE,
    min_support: int = MIN_SUPPORT,
    one_in: int = RELATIVE_SUPPORT_DIVISOR,
) -> DataFrame:
    """Return all frequent itemsets of 2 to ``max_size`` tags as ``tag_1`` onwards, ``set_size`` and ``support``.

    Itemsets are extended one tag at a time, rarest first, and infrequent ones are pruned at each level,
    so a long tag list is never expanded into all its combinations. MLlib's FP-growth has no limit on
    itemset size and would enumerate every subset of a long tag list shared by a few photos.
    """
    baskets = tag_baskets(photos)
    num_tagged_rows = baskets.agg(F.sum("records")).first()[0] or 0
    support_threshold = max(min_support, math.ceil(num_tagged_rows / one_in))
    pruned_baskets = materialize(
        members(baskets)
        .join(tag_vocabulary(baskets, F.sum("records") >= support_threshold), "tag")
        .groupBy("basket", "records")
        .agg(sort_array(collect_list(struct("support", "tag")))["tag"].alias("rest"))
        .filter(size("rest") > 1)
        .drop("basket")
    )

    prefixes = _extend_itemsets(
        pruned_baskets.withColumn("tags", array().cast("array<string>"))
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(prefixes)
        supports = candidates.groupBy("tags").agg(F.sum("records").alias("support"))
        frequent = materialize(supports.filter(col("support") >= support_threshold))
        levels.append(frequent)
        prefixes = candidates.join(frequent, "tags", "left_semi")

    itemsets = reduce(DataFrame.unionByName, levels).withColumn(
        "tags", sort_array("tags")
    )
    tag_cols = (get("tags", i).alias(f"tag_{i + 1}") for i in range(max_size))
    return itemsets.select(*tag_cols, size("tags").alias("set_size"), "support")


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit one row per tag in ``rest``, appending it to ``tags`` and keeping only the later tags in ``rest``."""
    return itemsets.select("*", posexplode("rest").alias("at", "tag")).select(
        "records",
        array_append("tags", col("tag")).alias("tags"),
        F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
    )


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of two to four tags that often appear together on a photo."""
    return mine_frequent_itemsets(load_table(spark, data_dir, "photos"))
