"""Group near-duplicate documents using HyperMinHash and locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are deduplicated into one *set*, regardless of the number of copies.
2. Sets that share a band of compressed registers share an LSH *bucket*. Overlapping buckets are grouped
   into *cells*, so that a set is shuffled to a task once or twice instead of once per band.
3. A task compares the sets in a *tile*, a bounded partition of a cell. For sets that share a band and are
   not yet connected, it estimates the similarity from the registers and, unless the estimate is far below
   the threshold, verifies it on the full sets. It returns a spanning forest rather than all matching pairs.
4. A cell too large for one tile is split into blocks, each with a copy of the cell's most central set.
   Sets connected to that centre need no further comparison with each other, and sets with too many unique
   shingles are pruned. Only the remaining sets are then tiled against the rest of the cell. Bucket sizes are
   therefore never capped, and large groups of near duplicates, or of pages that only share a template,
   take linear time.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tagatlas.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from tagatlas.llm.batches import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    select_keyed_rows,
    select_keyed_texts,
    list_lengths,
    to_list_array,
    map_groups,
    map_slices,
    materialize_with_cleanup,
)
from tagatlas.llm.exchange import unpack_records
from tagatlas.llm.hyperminhash import (
    NUM_REGISTERS,
    ShingleSets,
    band_keys,
    estimate_jaccard,
)
from tagatlas.llm.words import to_binary_array
from tagatlas.operators.components import connected_components
from tagatlas.operators.joins import broadcast_if_small, join_aggregate
from tagatlas.storage.scratch import release_materialized

# Upper bound on the probability that a pair exactly at the threshold shares no band.
FALSE_NEGATIVE_RATE = 1e-8
# Skip exact verification if the estimate is this far below the threshold (over six standard errors).
ESTIMATE_MARGIN = 0.16
# Fixed cost per set, added to its shingle count when sizing blocks.
SET_OVERHEAD = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and the approximate number of shingles per block (half a tile)."""

    threshold: float = 0.8
    shingle_words: int = 5
    block_shingles: int = 500_000

    @property
    def band_registers(self) -> int:
        """The largest number of registers per band that satisfies ``FALSE_NEGATIVE_RATE``."""
        valid_widths = [
            width
            for width in range(1, 17)
            if (1 - self.threshold**width) ** (NUM_REGISTERS // width)
            <= FALSE_NEGATIVE_RATE
        ]
        return max(valid_widths, default=1)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least the
    threshold. ``component_id`` is the smallest id in the connected component, and ``kept`` is true for
    the document with that id.

    Null texts and texts without words are never linked. Each row is compared by its own text, even if
    its id is duplicated. A row with a null id can link other rows, but is kept only if all ids in its
    group are null. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all columns and without duplicate rows."""
    kept_keys = _compute_groups(docs, similarity).filter("kept").select(ROW_KEY)
    return (
        select_keyed_rows(docs)
        .join(kept_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _compute_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    if not 0 < similarity.threshold <= 1 or similarity.shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    texts = select_keyed_texts(docs)
    sketches = materialize_with_cleanup(_compute_sketches(texts, similarity))
    members = _assign_cells(
        sketches.filter("n_shingles > 0")
        .select("set_id", "n_shingles", "bands")
        .distinct()
    )
    sets = _build_shingle_sets(texts, sketches, members, similarity)
    members_with_stats = _with_cell_stats(members, similarity)
    first_pass = materialize_with_cleanup(
        _link_tiles(_build_centre_tiles(members_with_stats), sets, similarity)
    )
    candidates = materialize_with_cleanup(
        _prune_cell_members(members_with_stats, sets, similarity).join(
            first_pass, ["cell", "set_id"]
        )
    )
    forest = first_pass.unionByName(
        _link_tiles(_build_residual_tiles(candidates, similarity), sets, similarity)
    )
    components = connected_components(
        forest.filter("set_id != root")
        .selectExpr("set_id AS a", "root AS b")
        .distinct()
    )
    release_materialized(members, sets, first_pass, candidates)

    rows = sketches.drop("bands").join(
        components.selectExpr("node AS set_id", "component"), "set_id", "left"
    )
    rows = materialize_with_cleanup(
        rows.select(
            "doc_id",
            *ROW_KEY,
            "n_shingles",
            coalesce("component", "set_id").alias("component"),
        )
    )
    release_materialized(sketches)
    min_doc_ids = rows.groupBy("component").agg(F.min("doc_id").alias("leader"))
    component_id = when(col("n_shingles") > 0, col("leader")).otherwise(col("doc_id"))
    grouped = join_aggregate(rows, min_doc_ids, "component").withColumn(
        "component_id", component_id
    )
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        keys = band_keys(sets.registers(), similarity.band_registers)
        row_offsets = np.arange(len(batch) + 1)
        set_id = to_binary_array(sets.digests().ravel(), 2 * row_offsets)
        bands = to_list_array(keys.view(np.int64).ravel(), keys.shape[1] * row_offsets)
        return [
            batch["doc_id"],
            *batch.select(ROW_KEY).columns,
            set_id,
            sets.sizes,
            bands,
        ]

    schema = f"doc_id bigint, {ROW_KEY_SCHEMA}, set_id binary, n_shingles bigint, bands array<bigint>"
    return map_slices(texts, sketch_batch, schema)


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Materialize the sets in each ``cell`` with their ``weight`` and ``centrality``.

    Buckets are never split across cells. A bucket's cell key is the largest bucket containing any of its sets.
    """
    set_buckets = sets.selectExpr(
        "set_id", f"n_shingles + {SET_OVERHEAD} AS weight", "explode(bands) AS bucket"
    )
    shared_buckets = materialize_with_cleanup(
        set_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    candidate_sets = materialize_with_cleanup(
        set_buckets.join(shared_buckets, "bucket")
        .groupBy("set_id", "weight")
        .agg(
            F.sum("size").alias("centrality"),
            F.max(struct("size", "bucket")).alias("fullest"),
            collect_list("bucket").alias("buckets"),
        )
    )
    by_bucket = candidate_sets.withColumn("bucket", explode("buckets"))
    cells = materialize_with_cleanup(
        by_bucket.groupBy("bucket").agg(F.max("fullest")["bucket"].alias("cell"))
    )
    members = materialize_with_cleanup(
        by_bucket.join(cells, "bucket")
        .select("cell", "set_id", "weight", "centrality")
        .distinct()
    )
    release_materialized(shared_buckets, candidate_sets, cells)
    return members


def _build_shingle_sets(
    texts: DataFrame,
    sketches: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Materialize the ``shingles`` and ``registers`` of every set in a cell, recomputed from one of its documents."""
    first_rows = sketches.groupBy("set_id").agg(F.min(struct(*ROW_KEY)).alias("source"))
    source_keys = materialize_with_cleanup(
        first_rows.join(members, "set_id", "left_semi").select("set_id", "source.*")
    )

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        row_offsets = np.arange(len(batch) + 1)
        registers = sets.registers()
        keys = band_keys(registers, similarity.band_registers)
        packed = [
            to_binary_array(values.ravel(), values.shape[1] * row_offsets)
            for values in (registers, keys)
        ]
        return [
            batch["set_id"],
            to_list_array(sets.hashes.view(np.int64), sets.offsets),
            *packed,
        ]

    source_texts = (
        texts.join(broadcast_if_small(source_keys), ROW_KEY)
        .select("set_id", "text")
        .distinct()
    )
    sets = materialize_with_cleanup(
        map_slices(
            source_texts,
            shingle_batch,
            "set_id binary, shingles array<bigint>, registers binary, bands binary",
        )
    )
    release_materialized(source_keys)
    return sets


def _with_cell_stats(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add the cell's block count, ``centre`` set and ``smallest`` set size to each member."""
    cell_stats = members.groupBy("cell").agg(
        ceil(F.sum("weight") / similarity.block_shingles).alias("n_blocks"),
        F.max(struct("centrality", "set_id"))["set_id"].alias("centre"),
        (F.min("weight") - SET_OVERHEAD).alias("smallest"),
    )
    return join_aggregate(members, cell_stats, "cell")


def _build_centre_tiles(members: DataFrame) -> DataFrame:
    """Build the first-pass tiles by hash-partitioning each cell into blocks and replicating its centre to each."""
    blocks_expr = "if(set_id = centre, sequence(0L, n_blocks - 1), array(pmod(xxhash64(set_id), n_blocks)))"
    return members.selectExpr(
        "cell",
        f"explode({blocks_expr}) AS tile",
        "set_id",
        "set_id AS root",
        "centrality",
    )


def _prune_cell_members(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-block cells, excluding centres and sets that cannot match another member.

    A shingle unique to one member cannot be in any intersection. A set is pruned if its remaining
    shingles are too few to reach the threshold even against its smallest possible match.
    """
    candidates = members.filter("n_blocks > 1 AND set_id != centre").withColumn(
        "draw", xxhash64("set_id")
    )
    unique_counts = (
        candidates.join(sets, "set_id")
        .select("cell", "draw", explode("shingles").alias("shingle"))
        .groupBy("cell", "shingle")
        .agg(count("*").alias("holders"), F.min("draw").alias("draw"))
        .filter("holders = 1")
        .groupBy("cell", "draw")
        .agg(count("*").alias("n_own"))
    )
    size = col("weight") - SET_OVERHEAD
    threshold = similarity.threshold
    min_overlap = floor(
        (size + greatest("smallest", threshold * size)) * threshold / (1 + threshold)
    )
    return candidates.join(unique_counts, ["cell", "draw"], "left").filter(
        size - coalesce("n_own", lit(0)) >= min_overlap
    )


def _build_residual_tiles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the second-pass tiles by pairing each block of sets not connected to the centre with every other block.

    Blocks are reassigned, with those of unconnected sets numbered first. Sets keep their first-pass ``root``.
    """
    candidates = candidates.withColumn("outside", col("root") != col("centre"))
    block_counts = [
        ceil(
            F.sum(when(condition, col("weight")).otherwise(0))
            / similarity.block_shingles
        ).alias(name)
        for condition, name in (
            (col("outside"), "n_outside"),
            (~col("outside"), "n_inside"),
        )
    ]
    return (
        join_aggregate(
            candidates,
            candidates.groupBy("cell").agg(*block_counts).filter("n_outside > 0"),
            "cell",
        )
        .withColumn(
            "own",
            expr(
                "if(outside, pmod(draw, n_outside), n_outside + pmod(draw, n_inside))"
            ),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0L, n_outside + if(outside, n_inside, 0) - 1))"),
        )
        .withColumn(
            "tile", expr("greatest(own, other) * n_outside + least(own, other)")
        )
        .select("cell", "tile", "set_id", "root", "centrality")
    )


def _link_tiles(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set the ``root`` of the most central set in its connected component within each tile."""

    def link_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by([("centrality", "descending"), ("set_id", "descending")])
        encoded_roots = pc.dictionary_encode(tile["root"].combine_chunks())
        labels = _merge_component_labels(
            tile, encoded_roots.indices.to_numpy().copy(), similarity.threshold
        )
        return [tile["cell"], tile["set_id"], encoded_roots.dictionary.take(labels)]

    return map_groups(
        tiles.join(sets, "set_id"),
        ["cell", "tile"],
        link_tile,
        "cell bigint, set_id binary, root binary",
    )


def _merge_component_labels(
    tile: pa.Table, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Relabel linked sets with their minimum label, comparing each set only to later sets with a different label."""
    sizes = list_lengths(tile["shingles"])
    registers = unpack_records(tile["registers"], np.dtype(np.uint16)).reshape(
        len(sizes), -1
    )
    bands = unpack_records(tile["bands"], np.dtype(np.uint64)).reshape(len(sizes), -1)
    encoded = pc.dictionary_encode(tile["shingles"].combine_chunks().flatten())
    shingles = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    ratio = Fraction(threshold).limit_denominator(10**6)

    for i in range(len(sizes) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if len(candidates):
            estimates = estimate_jaccard(
                registers[i], sizes[i], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= threshold - ESTIMATE_MARGIN]
        if len(candidates):
            current_shingles = shingles[offsets[i] : offsets[i + 1]]
            in_current_set[current_shingles] = True
            overlap = segment_sums(
                in_current_set[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ],
                lengths_to_offsets(sizes[candidates]),
            )
            in_current_set[current_shingles] = False
            matches = candidates[
                ratio.denominator * overlap
                >= ratio.numerator * (sizes[i] + sizes[candidates] - overlap)
            ]
            labels_to_merge = labels[np.append(matches, i)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
