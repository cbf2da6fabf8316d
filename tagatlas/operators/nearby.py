"""Exact k-nearest-neighbour search over other owners' photos, scaling with result size rather than photo density.

The map is partitioned into grid cells, and oversized cells are split recursively until each *leaf* holds a
bounded number of photos. Each query first searches its home leaf, which resolves most queries. The rest traverse
the tree breadth-first, one join per level, pruning cells that cannot contain one of their nearest neighbours.
Distances are computed in the task that holds the leaf, so only the nearest candidate pairs are shuffled.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tagatlas.functions.geo import length
from tagatlas.functions.lists import lowest, packed, unpacked
from tagatlas.operators.ranking import top_k_per_group
from tagatlas.operators.sizing import repartition_by_row_count
from tagatlas.storage.scratch import materialize, release_materialized

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LEAF_PHOTOS = 1024
# Queries on a hot leaf are salted into chunks (the ``lane`` column) of about this size to spread them across tasks.
SEARCHES_PER_CHUNK = 512
# Maximum number of chunks a task processes per output Arrow batch.
_CHUNKS_PER_BATCH = 128
# Four splits per axis give sixteen child cells, so a child's id is its parent's id plus one hexadecimal digit.
_SPLITS_PER_AXIS = 4
# Padding added to the search bound so that floating-point error cannot exclude a cell.
_EPSILON = 1e-9
_POINT_COLUMNS = ["longitude", "latitude"]
# A site is one owner at one point. Its photos have the same neighbours, so they share a single query.
_SITE_COLUMNS = [*_POINT_COLUMNS, "user_nsid"]
_BOX_COLUMNS = ["west", "east", "south", "north"]


def find_nearest_from_other_owners(
    photos: DataFrame, k: int, radius: float, max_leaf_photos: int = MAX_LEAF_PHOTOS
) -> DataFrame:
    """Find each photo's ``k`` nearest photos by other owners within ``radius`` degrees, breaking ties by lowest id.

    ``photos`` has one row per ``photo_id``, with a ``user_nsid`` and valid coordinates. The result has
    ``photo_id``, ``rnk``, ``nearby_id`` and ``distance``; photos without neighbours are omitted. Cells with
    at most ``max_leaf_photos`` photos are not split further, which affects performance but never the result.
    """
    if k < 1 or not radius > 0:
        raise ValueError("The number of neighbours and the radius must be positive.")
    cell_width = 2 * (radius + _EPSILON)
    photos = materialize(photos.select("photo_id", *_SITE_COLUMNS))
    root_cell = _root_cell_id(
        *(floor(col(axis) / cell_width) for axis in _POINT_COLUMNS)
    )
    levels, leaves = _build_cell_tree(
        _select_candidates(photos, k).withColumn("cell", root_cell),
        max(max_leaf_photos, 2 * k),
    )
    sites = (
        photos.select(_SITE_COLUMNS)
        .distinct()
        .join(leaves.filter("leads").select(*_POINT_COLUMNS, "cell"), _POINT_COLUMNS)
    )
    home_results = _search_leaves(
        sites.withColumn("bound", lit(float(radius))), leaves, k
    )
    unresolved = home_results.filter("NOT enclosed")
    other_leaf_results = _search_leaves(
        _find_candidate_leaves(unresolved, levels, cell_width, k), leaves, k
    ).filter("size(nearest) > 0")
    release_materialized(leaves, *levels)
    k_nearest = F.slice(sort_array(flatten(collect_list("nearest"))), 1, k)
    merged = (
        unresolved.union(other_leaf_results)
        .groupBy(_SITE_COLUMNS)
        .agg(k_nearest.alias("nearest"))
    )
    site_neighbours = (
        home_results.filter("enclosed").select(merged.columns).union(merged)
    )
    return (
        photos.join(site_neighbours, _SITE_COLUMNS)
        .select("photo_id", posexplode("nearest"))
        .selectExpr("photo_id", "pos + 1L AS rnk", "col.nearby_id", "col.distance")
    )


def _select_candidates(photos: DataFrame, k: int) -> DataFrame:
    """Keep at most ``2 * k`` photos per point, enough to retain the lowest ``k`` ids after excluding any one owner.

    The ``leads`` column flags exactly one photo per point.
    """
    id_order = [asc("photo_id")]
    top_per_site = top_k_per_group(photos, _SITE_COLUMNS, k, id_order).drop("rnk")
    return (
        top_k_per_group(top_per_site, _POINT_COLUMNS, 2 * k, id_order)
        .withColumn("leads", col("rnk") == 1)
        .drop("rnk")
    )


def _build_cell_tree(
    candidates: DataFrame, max_leaf_photos: int
) -> tuple[list[DataFrame], DataFrame]:
    """Materialize each level's cells, flagged ``crowded`` if oversized, and the candidates with their leaf ``cell``."""
    levels, leaves, intermediates = [], [], []
    while True:
        candidates = materialize(candidates)
        levels.append(
            materialize(
                _summarise_cells(candidates).withColumn(
                    "crowded", col("n") > max_leaf_photos
                )
            )
        )
        oversized_cells = materialize(
            levels[-1].filter("crowded").select("cell", *_BOX_COLUMNS)
        )
        leaves.append(candidates.join(oversized_cells, "cell", "left_anti"))
        intermediates += [candidates, oversized_cells]
        if oversized_cells.isEmpty():
            break
        candidates = (
            candidates.join(oversized_cells, "cell")
            .withColumn("cell", _part())
            .drop(*_BOX_COLUMNS)
        )
    leaf_assignments = materialize(reduce(DataFrame.unionByName, leaves))
    release_materialized(*intermediates)
    return levels, leaf_assignments


def _summarise_cells(candidates: DataFrame) -> DataFrame:
    """Compute each cell's bounding box, photo count ``n``, and top owner ``main_owner`` with ``n_main`` photos."""
    owner_stats = candidates.groupBy("cell", "user_nsid").agg(
        count("*").alias("n"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
    )
    return owner_stats.groupBy("cell").agg(
        F.sum("n").alias("n"),
        F.max("n").alias("n_main"),
        max_by("user_nsid", "n").alias("main_owner"),
        *(
            agg_func(side).alias(side)
            for agg_func, side in zip((F.min, F.max) * 2, _BOX_COLUMNS, strict=True)
        ),
    )


def _root_cell_id(x: Column, y: Column) -> Column:
    """Build a root cell id. The trailing colon prevents collisions with the ids of another cell's children."""
    return concat(concat_ws(",", x, y), lit(":"))


def _part() -> Column:
    """Build the id of a photo's child cell. The grid spans the cell's bounding box, so a split always makes progress."""
    side_length = greatest(col("east") - col("west"), col("north") - col("south"))
    x, y = (
        least(
            floor((col(axis) - col(start)) / side_length * _SPLITS_PER_AXIS),
            lit(_SPLITS_PER_AXIS - 1),
        )
        for axis, start in (("longitude", "west"), ("latitude", "south"))
    )
    return concat("cell", F.hex(x * _SPLITS_PER_AXIS + y))


def _search_leaves(queries: DataFrame, leaves: DataFrame, k: int) -> DataFrame:
    """Materialize each site's ``nearest`` photos within its distance ``bound`` in the leaf ``cell``.

    If ``k`` are found, the bound tightens to the k-th distance. A query is ``enclosed`` if no other leaf can
    be within its bound.
    """
    queries = materialize(queries.select(*_SITE_COLUMNS, "bound", "cell"))
    chunk_counts = materialize(
        queries.groupBy("cell").agg(
            ceil(count("*") / SEARCHES_PER_CHUNK).alias("lanes")
        )
    )
    salted_queries = queries.join(chunk_counts, "cell").select(
        "cell",
        pmod(xxhash64(*_SITE_COLUMNS), "lanes").alias("lane"),
        struct(*_SITE_COLUMNS, "bound").alias("site"),
    )
    replicated_photos = leaves.join(chunk_counts, "cell").select(
        "cell",
        expr("explode(sequence(0, lanes - 1)) AS lane"),
        struct("photo_id", *_SITE_COLUMNS).alias("photo"),
    )
    combined = salted_queries.unionByName(replicated_photos, allowMissingColumns=True)
    chunks = (
        repartition_by_row_count(
            combined, queries.count() + leaves.count(), "cell", "lane"
        )
        .groupBy("cell", "lane")
        .agg(collect_list("site").alias("sites"), collect_list("photo").alias("photos"))
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNKS_PER_BATCH):
                yield _compute_chunk_neighbours(
                    batch[start : start + _CHUNKS_PER_BATCH], k
                )

    schema = (
        f"{queries.schema.toDDL()}, enclosed boolean,"
        f" nearest array<struct<distance: double, nearby_id: {dict(leaves.dtypes)['photo_id']}>>"
    )
    results = materialize(chunks.mapInArrow(search_batches, schema))
    release_materialized(queries, chunk_counts)
    return results


def _compute_chunk_neighbours(chunks: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Compare each chunk's ``sites`` with its ``photos`` and return one row of nearest neighbours per site."""
    (sites, site_slices), (photos, photo_slices) = unpacked(chunks["sites"]), unpacked(
        chunks["photos"]
    )
    x, y, bound = (
        sites.field(name).to_numpy().astype(float)
        for name in (*_POINT_COLUMNS, "bound")
    )
    photo_x, photo_y, photo_ids = (
        photos.field(name).to_numpy() for name in (*_POINT_COLUMNS, "photo_id")
    )
    owner_ids = pa.concat_arrays([sites.field("user_nsid"), photos.field("user_nsid")])
    site_owner, photo_owner = np.split(
        owner_ids.dictionary_encode("encode").indices.to_numpy(), [len(sites)]
    )
    margin = np.empty(len(sites))
    site_chunk_idx = np.empty(len(sites), int)
    matches = []
    for chunk_idx, (site_slice, photo_slice) in enumerate(
        zip(site_slices, photo_slices, strict=True)
    ):
        sorted_idx = photo_slice.start + np.argsort(photo_ids[photo_slice])
        leaf_x = photo_x[sorted_idx]
        leaf_y = photo_y[sorted_idx]
        distances = np.sqrt(
            np.square(y[site_slice, None] - leaf_y)
            + np.square(x[site_slice, None] - leaf_x)
        )
        distances[site_owner[site_slice, None] == photo_owner[sorted_idx]] = np.inf
        site_idx, photo_idx, distance = lowest(distances, bound[site_slice], k)
        matches.append(
            (site_slice.start + site_idx, photo_ids[sorted_idx[photo_idx]], distance)
        )
        margin[site_slice] = np.min(
            [
                x[site_slice] - leaf_x.min(),
                leaf_x.max() - x[site_slice],
                y[site_slice] - leaf_y.min(),
                leaf_y.max() - y[site_slice],
            ],
            axis=0,
        )
        site_chunk_idx[site_slice] = chunk_idx
    site_idx, nearby_id, distance = map(np.concatenate, zip(*matches, strict=True))
    counts = np.bincount(site_idx, minlength=len(sites))
    bound[counts == k] = distance[counts.cumsum()[counts == k] - 1]
    # No other leaf has a photo inside this leaf's bounding box. sqrt(square()) rounds the margin the same way as a distance.
    enclosed = np.sqrt(np.square(margin)) > bound
    nearest = packed(site_idx, len(sites), distance=distance, nearby_id=nearby_id)
    columns = [
        *map(sites.field, _SITE_COLUMNS),
        bound,
        chunks["cell"].take(site_chunk_idx),
        enclosed,
        nearest,
    ]
    return pa.record_batch(
        columns, names=[*_SITE_COLUMNS, "bound", "cell", "enclosed", "nearest"]
    )


def _find_candidate_leaves(
    queries: DataFrame, levels: list[DataFrame], cell_width: float, k: int
) -> DataFrame:
    """Pair each query with every leaf ``cell``, other than its home leaf, that may contain a nearest neighbour."""
    queries = _find_root_cells(queries.withColumnRenamed("cell", "home"), cell_width)
    candidate_leaves = []
    for depth, cells in enumerate(levels):
        parent = expr("left(cell, length(cell) - 1)") if depth else col("cell")
        candidate_cells = materialize(
            _prune(_expand_child_cells(queries, cells.withColumn("parent", parent)), k)
        )
        candidate_leaves.append(candidate_cells.filter("NOT crowded AND cell != home"))
        queries = candidate_cells.filter("crowded")
    return reduce(DataFrame.union, candidate_leaves)


def _find_root_cells(queries: DataFrame, cell_width: float) -> DataFrame:
    """Pair each query with the root cells within its bound, at most a 2x2 block."""
    padded_bound = col("bound") + _EPSILON

    def explode_cell_range(axis: str) -> Column:
        return explode(
            sequence(
                *(
                    floor((col(axis) + offset) / cell_width)
                    for offset in (-padded_bound, padded_bound)
                )
            )
        )

    exploded = queries.withColumn("x", explode_cell_range("longitude")).withColumn(
        "y", explode_cell_range("latitude")
    )
    return exploded.select(
        *_SITE_COLUMNS, "bound", "home", _root_cell_id(col("x"), col("y")).alias("cell")
    )


def _expand_child_cells(queries: DataFrame, parts: DataFrame) -> DataFrame:
    """Replace each query's cell with its child cells from ``parts`` that are within the query's bound.

    Each child holds at least ``sure`` photos by other owners, at distances between ``near`` and ``far``.
    """
    min_distance = length(
        expr("greatest(0D, west - longitude, longitude - east)"),
        expr("greatest(0D, south - latitude, latitude - north)"),
    )
    max_distance = length(
        expr("greatest(longitude - west, east - longitude)"),
        expr("greatest(latitude - south, north - latitude)"),
    )
    min_count = expr(
        "if(user_nsid = main_owner, n - n_main, greatest(n_main, n - n_main))"
    )
    return (
        queries.select(*_SITE_COLUMNS, "bound", "home", col("cell").alias("parent"))
        .join(parts, "parent")
        .select(
            *_SITE_COLUMNS,
            "bound",
            "home",
            "cell",
            "crowded",
            min_distance.alias("near"),
            max_distance.alias("far"),
            min_count.alias("sure"),
        )
        .filter("sure > 0 AND near <= bound")
    )


def _prune(found: DataFrame, k: int) -> DataFrame:
    """Tighten each query's ``bound`` to a distance guaranteed to cover ``k`` photos, and drop cells beyond it."""
    site_window = Window.partitionBy(*_SITE_COLUMNS)
    cumulative_window = site_window.orderBy("far", "cell").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        found.withColumn("enough", F.sum("sure").over(cumulative_window) >= k)
        .withColumn(
            "bound",
            least("bound", F.min(when(col("enough"), col("far"))).over(site_window)),
        )
        .filter("near <= bound")
        .drop("near", "far", "sure", "enough")
    )
