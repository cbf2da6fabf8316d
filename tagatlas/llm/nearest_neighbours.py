"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. Adjacent leaves are
packed into *shards* of bounded size, and an oversized leaf is salted across dedicated shards. Each query
traverses the tree in best-bin-first order and is routed to the shards of the leaves it visits. The number
of leaf visits is calibrated by increasing it until a sample of the queries reaches the target recall.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from tagatlas.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from tagatlas.llm.batches import (
    arrow_schema,
    list_lengths,
    to_list_array,
    materialize_with_cleanup,
)
from tagatlas.llm.kmeans_tree import KMeansTree
from tagatlas.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

# Size of the tree's training sample, in total values (rows times dimensions).
SAMPLE_VALUES = 4_000_000
BRANCHING, LEAF_SIZE = 16, 128
# The shard size is reduced, down to the minimum, when that increases parallelism.
MIN_SHARD_ROWS, SHARD_ROWS = 256, 8_192
RECALL, CALIBRATION_QUERIES = 0.96, 300
VISIT_GROWTH_FACTOR = 1.1
# Maximum number of distances, or leaf visits, that a task holds in memory at once.
MAX_SCORES_PER_STEP = 2_000_000

CANDIDATE_SCHEMA = (
    "query_id bigint, query_hash bigint, vec_id bigint, leaf int, score double"
)
RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, its indexed ``rows`` (``shard``, ``leaf``, ``vec_id``, ``vector``) and each leaf's shard range."""

    tree: KMeansTree
    rows: DataFrame
    first_shard: np.ndarray
    n_shards: np.ndarray


def build_index(
    vectors: DataFrame,
    branching: int = BRANCHING,
    leaf_size: int = LEAF_SIZE,
    sample_values: int = SAMPLE_VALUES,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid row of ``vec_id`` and ``embedding``; sampling is only used to fit the tree.

    A row is skipped if its id is null, or if its vector is null or zero, contains a null or non-finite
    component, or does not have the most common length. Duplicate rows are all indexed, and other columns
    are ignored. If there are no valid rows, the index is empty and searches return no results.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = (
        valid_vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dimensions, n_rows = length_counts.first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
    sample = _to_matrix(
        _sample_by_hash(
            valid_vectors, n_rows, max(1, sample_values // dimensions)
        ).toArrow()["vector"],
        dimensions,
    )
    tree = KMeansTree.fit(
        sample if len(sample) else np.zeros((1, dimensions)), branching, leaf_size, seed
    )

    @arrow_udf("int")
    def assign_leaf(vector: pa.Array) -> pa.Array:
        return pa.array(tree.assign(_to_matrix(vector, dimensions)))

    rows = materialize_with_cleanup(
        valid_vectors.withColumns(
            {
                "leaf": assign_leaf("vector"),
                "salt": xxhash64(monotonically_increasing_id()),
            }
        )
    )
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, size in rows.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    rows_per_task = max(
        MIN_SHARD_ROWS, n_rows // get_shuffle_partitions(vectors.sparkSession)
    )
    first_shard, n_shards = _plan_shards(leaf_sizes, min(shard_rows, rows_per_task))
    shard_plan = pa.table(
        {
            "leaf": np.arange(len(leaf_sizes), dtype=np.int32),
            "first_shard": first_shard,
            "n_shards": n_shards,
        }
    )
    sharded = rows.join(
        broadcast(vectors.sparkSession.createDataFrame(shard_plan)), "leaf"
    )
    sharded = sharded.selectExpr(
        "first_shard + pmod(salt, n_shards) AS shard", "leaf", "vec_id", "vector"
    )
    return VectorIndex(tree, sharded, first_shard, n_shards)


def search(
    index: VectorIndex, queries: DataFrame, k: int, visits: int | None = None
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``rank`` starts at 1. ``score`` is the exact distance in double precision, and ties are broken by the
    smaller id. Rows with the query's own ``vec_id`` are excluded. Invalid queries, as defined in
    :func:`build_index`, return no results, and duplicate queries are deduplicated. Each query visits
    ``visits`` leaves, which defaults to the number chosen by :func:`calibrate_leaf_visits`.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    visits = visits or calibrate_leaf_visits(index, queries, k)[0]
    return _search_shards(index, _prepare_queries(index, queries), k, visits).select(
        RESULT_COLUMNS
    )


def calibrate_leaf_visits(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = RECALL,
    n_queries: int = CALIBRATION_QUERIES,
) -> tuple[int, float]:
    """Return the number of leaf visits at which a query sample reaches the target recall, and the recall achieved.

    The ground truth for the sample comes from an exhaustive search of all leaves.
    """
    valid_queries = _prepare_queries(index, queries)
    sample_queries = materialize_with_cleanup(
        _sample_by_hash(valid_queries, valid_queries.count(), n_queries)
    )
    ground_truth = _search_shards(
        index, sample_queries, k, index.tree.n_leaves
    ).groupBy("query_id", "query_hash")
    ground_truth = ground_truth.agg(
        collect_list("leaf").alias("leaves")
    ).withColumnRenamed("query_id", "vec_id")
    visit_ranks = []
    for query in sample_queries.join(ground_truth, ["vec_id", "query_hash"]).collect():
        rank_by_leaf = np.argsort(
            np.fromiter(index.tree.best_bins(np.array(query.vector)), np.int64)
        )
        visit_ranks.extend(rank_by_leaf[query.leaves])
    visit_ranks = np.array(visit_ranks or [0])
    visits = k + 1
    while (achieved_recall := float(np.mean(visit_ranks < visits))) < min(recall, 1.0):
        visits = int(visits * VISIT_GROWTH_FACTOR) + 1
    logger.info(
        "Visiting %d of %d leaves finds %.3f of the true neighbours",
        visits,
        index.tree.n_leaves,
        achieved_recall,
    )
    return visits, achieved_recall


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("vector") == index.tree.centres.shape[1]
    )
    return valid_queries.distinct().withColumn("query_hash", xxhash64("vector"))


def _sample_by_hash(rows: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Return the rows with the lowest id hashes, pre-filtering to keep the final sort small."""
    unit_hash = pmod(xxhash64("vec_id"), lit(1 << 53)) / (1 << 53)
    return (
        rows.filter(unit_hash * n_rows < 2 * sample_size + 20)
        .orderBy(unit_hash, "vector")
        .limit(sample_size)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)


def _plan_shards(
    leaf_sizes: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    n_shards = np.maximum(1, -(-leaf_sizes // shard_rows))
    first_shard = np.empty(len(leaf_sizes), np.int64)
    next_shard = 0
    remaining_capacity = -1
    for leaf, size in enumerate(leaf_sizes):
        if size > remaining_capacity:
            next_shard = next_shard + n_shards[leaf]
            remaining_capacity = shard_rows
        first_shard[leaf], remaining_capacity = (
            next_shard - n_shards[leaf],
            remaining_capacity - size,
        )
    return first_shard, n_shards


def _search_shards(
    index: VectorIndex, queries: DataFrame, k: int, visits: int
) -> DataFrame:
    """Find the top ``k`` rows per query. Each task buffers one shard at a time and streams that shard's queries."""
    output_schema = arrow_schema(CANDIDATE_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard_id = None
        shard_batches = []
        shard = None
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            is_query = batch["leaf"].is_null().to_numpy(zero_copy_only=False)
            for start, stop in pairwise(run_offsets(shard_ids, is_query)):
                if shard_ids[start] != current_shard_id:
                    current_shard_id = shard_ids[start]
                    shard_batches = []
                    shard = None
                if not is_query[start]:
                    shard_batches.append(batch[start:stop])
                elif shard_batches:
                    shard = shard or _Shard(pa.concat_batches(shard_batches))
                    chunk_size = max(1, MAX_SCORES_PER_STEP // len(shard.ids))
                    for chunk_start in range(start, stop, chunk_size):
                        yield pa.record_batch(
                            shard.answer(
                                batch[
                                    chunk_start : min(chunk_start + chunk_size, stop)
                                ],
                                k,
                            ),
                            schema=output_schema,
                        )

    rows_and_queries = index.rows.unionByName(
        _route_queries(index, queries, visits), allowMissingColumns=True
    )
    partitioned = rows_and_queries.repartition("shard").sortWithinPartitions(
        "shard", asc_nulls_last("leaf")
    )
    candidates = partitioned.mapInArrow(search_partition, CANDIDATE_SCHEMA)
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        "score", "vec_id"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _route_queries(index: VectorIndex, queries: DataFrame, visits: int) -> DataFrame:
    """Return one row per query and target ``shard``, with the ``leaves`` to visit in that shard."""
    tree = index.tree
    first_shard = index.first_shard
    n_shards = index.n_shards
    schema = "vec_id bigint, vector array<double>, query_hash bigint, shard bigint, leaves array<int>"
    output_schema = arrow_schema(schema)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, query in enumerate(
                _to_matrix(batch["vector"], tree.centres.shape[1])
            ):
                leaves = np.sort(
                    np.fromiter(islice(tree.best_bins(query), visits), np.int32)
                )
                shards = concat_ranges(first_shard[leaves], n_shards[leaves])
                offsets = run_offsets(shards)
                query_columns = batch.take(np.full(len(offsets) - 1, row_idx)).columns
                leaves_per_shard = to_list_array(
                    np.repeat(leaves, n_shards[leaves]), offsets
                )
                yield pa.record_batch(
                    [*query_columns, shards[offsets[:-1]], leaves_per_shard],
                    schema=output_schema,
                )

    # Queries are small but compute-heavy, so set the partition count to stop Spark from coalescing them.
    repartitioned = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "vec_id", "query_hash"
    )
    return repartitioned.select("vec_id", "vector", "query_hash").mapInArrow(
        route_partition, schema
    )


class _Shard:
    """The rows of one shard, sorted by leaf."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.vectors = _to_matrix(rows["vector"], len(rows["vector"][0]))
        self.squares = np.square(self.vectors).sum(axis=1)

    def answer(self, queries: pa.RecordBatch, k: int) -> list[np.ndarray]:
        """Return the ``CANDIDATE_SCHEMA`` columns for each query's ``k`` nearest rows in the leaves it visits."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"], self.vectors.shape[1])
        visited_leaves = queries["leaves"].flatten().to_numpy()
        query_indices = parent_indices(list_lengths(queries["leaves"]))
        order = stable_argsort(visited_leaves)
        # Squared distances minus the query's squared norm, via matrix products. Only used to preselect candidates.
        approx_scores = np.full((len(query_ids), len(self.ids)), np.inf)
        for start, stop in pairwise(run_offsets(visited_leaves[order])):
            leaf = visited_leaves[order[start]]
            leaf_queries = query_indices[order[start:stop]]
            rows = slice(*np.searchsorted(self.leaves, [leaf, leaf + 1]))
            approx_scores[leaf_queries, rows] = (
                self.squares[rows]
                - 2 * query_vectors[leaf_queries] @ self.vectors[rows].T
            )
        approx_scores[query_ids[:, None] == self.ids] = np.inf

        kth, results = min(k, len(self.ids)) - 1, []
        tolerance = 1e-9 * (self.squares.max() + np.square(query_vectors).sum(axis=1))
        for query_idx, cutoff in enumerate(
            np.partition(approx_scores, kth)[:, kth] + tolerance
        ):
            rows = np.flatnonzero(approx_scores[query_idx] < cutoff)
            scores = np.sqrt(
                np.square(self.vectors[rows] - query_vectors[query_idx]).sum(axis=1)
            )
            top_k = np.lexsort((self.ids[rows], scores))[:k]
            results.append((np.full(len(top_k), query_idx), rows[top_k], scores[top_k]))
        query_idx, row_idx, score = map(np.concatenate, zip(*results, strict=True))
        return [
            query_ids[query_idx],
            queries["query_hash"].to_numpy()[query_idx],
            self.ids[row_idx],
            self.leaves[row_idx],
            score,
        ]
