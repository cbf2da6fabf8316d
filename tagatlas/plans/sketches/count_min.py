"""A count-min sketch (Cormode and Muthukrishnan, 2005) of tag counts, stored as a small table.

The sketch has ``DEPTH`` hash functions with ``WIDTH`` counters each. A (country, tag) pair increments
one counter per hash function, and its estimate is the minimum of those counters. The sketch never
underestimates. The probability of overestimating by more than 0.01% of all occurrences is at most
(10,000 / WIDTH) ** DEPTH, about 0.05%.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from tagatlas.plans.inputs import load_located_tags
from tagatlas.sinks.tables import write_table
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import resolve_output_folder

DEPTH = 4
WIDTH = 65_536


def _counter_index(hash_idx: int) -> Column:
    return hash_idx * WIDTH + pmod(
        xxhash64(lit(hash_idx), "country", "tag"), lit(WIDTH)
    )


def build_count_min_sketch(counts: DataFrame) -> DataFrame:
    """Build a sketch (``counter``, ``cnt``) from rows of ``country``, ``tag`` and a non-negative ``cnt``."""
    counters = explode(array(*(_counter_index(hash_idx) for hash_idx in range(DEPTH))))
    return merge_sketches(counts.select(counters.alias("counter"), "cnt"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the unioned rows of several sketches into one sketch of their combined input."""
    return sketches.groupBy("counter").agg(F.sum("cnt").alias("cnt"))


def estimate_counts(lookup_keys: DataFrame, sketch: DataFrame) -> DataFrame:
    """Add ``est_cnt`` to rows of ``country`` and ``tag``, using only the sketch."""
    with_counters = lookup_keys
    for hash_idx in range(DEPTH):
        # Safe to broadcast: a sketch has at most DEPTH * WIDTH rows.
        counters = broadcast(sketch.toDF("counter", f"cnt_{hash_idx}"))
        with_counters = with_counters.withColumn(
            "counter", _counter_index(hash_idx)
        ).join(counters, "counter", "left")
    min_count = least(
        *(coalesce(f"cnt_{hash_idx}", lit(0)) for hash_idx in range(DEPTH))
    )
    return with_counters.select(*lookup_keys.columns, min_count.alias("est_cnt"))


def approx_tag_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a count-min sketch of the catalogue's tags and query it for each (country, tag) in ``tag_tallies``."""
    occurrences = load_located_tags(spark, data_dir).withColumn("cnt", lit(1))
    sketch = write_table(
        build_count_min_sketch(occurrences),
        resolve_output_folder(spark, output, "approx_tag_lookup"),
    )
    lookup_keys = (
        load_table(spark, data_dir, "tag_tallies")
        .filter(col("tag") != "")
        .select("country", "tag")
    )
    return estimate_counts(lookup_keys.distinct(), sketch)
