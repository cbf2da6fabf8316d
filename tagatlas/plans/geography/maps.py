"""Map layers on square grids, independent of country boxes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
)

from tagatlas.functions.geo import is_valid_point, grid_cell_columns
from tagatlas.operators.components import connected_components
from tagatlas.operators.ranking import top_k_per_group, top_tags
from tagatlas.operators.sizing import repartition_by_row_count
from tagatlas.operators.tags import tag_occurrences
from tagatlas.sinks.tables import read_back, write_partitioned
from tagatlas.sources.tables import load_table
from tagatlas.storage.scratch import materialize, resolve_output_folder

CELL_COLUMNS = ["cell_x", "cell_y"]
TILE_COLUMNS = ["zoom", *CELL_COLUMNS]
MAX_ZOOM = 6
HOTSPOT_CELLS_PER_DEGREE = 16
HOTSPOT_MIN_OWNERS = 2
# Edges are undirected, so four of the eight neighbour offsets cover every adjacent pair.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def assign_grid_cells(photos: DataFrame, cells_per_degree: int = 1) -> DataFrame:
    """Filter to photos with valid coordinates and add ``cell_x`` and ``cell_y``."""
    return photos.filter(is_valid_point()).withColumns(
        grid_cell_columns(cells_per_degree)
    )


def _with_top_tag(df: DataFrame, tag_counts: DataFrame, keys: list[str]) -> DataFrame:
    top_tag_per_key = top_k_per_group(tag_counts, keys, 1).select(
        *keys, col("tag").alias("top_tag")
    )
    return df.join(top_tag_per_key, keys, "left")


def build_tiles(photos: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Compute each tile's record count, owner count and top tag; zoom z has ``2 ** z`` tiles per degree.

    Photos are counted once, at the finest zoom, and rolled up to coarser tiles. All counts for an owner
    or tag within a one-degree cell (at most ``4 ** max_zoom`` rows) share a partition, so the rows exploded
    for the other zoom levels are never shuffled. The partition count scales with the exploded row count.
    """

    def count_by_zoom_level(df: DataFrame, key: str) -> DataFrame:
        degree_cell_hash = expr(
            f"hash(shiftright(cell_x, {max_zoom}), shiftright(cell_y, {max_zoom}))"
        )
        base_counts = materialize(df.groupBy(*CELL_COLUMNS, key).count())
        return (
            repartition_by_row_count(
                base_counts.withColumn("square", degree_cell_hash),
                base_counts.count() * (max_zoom + 1),
                "square",
                key,
            )
            .withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
            .withColumns(
                {
                    axis: expr(f"shiftright({axis}, {max_zoom} - zoom)")
                    for axis in CELL_COLUMNS
                }
            )
            .groupBy("square", *TILE_COLUMNS, key)
            .agg(F.sum("count").alias("cnt"))
        )

    gridded_photos = assign_grid_cells(photos, 2**max_zoom)
    owner_counts = count_by_zoom_level(gridded_photos, "user_nsid")
    tiles = owner_counts.groupBy(*TILE_COLUMNS).agg(
        F.sum("cnt").alias("records"), count("user_nsid").alias("owners")
    )
    tag_counts = count_by_zoom_level(tag_occurrences(gridded_photos), "tag")
    return _with_top_tag(tiles, tag_counts, TILE_COLUMNS)


def find_hotspots(
    photos: DataFrame,
    cells_per_degree: int = HOTSPOT_CELLS_PER_DEGREE,
    min_owners: int = HOTSPOT_MIN_OWNERS,
) -> DataFrame:
    """Cluster adjacent cells with at least ``min_owners`` owners each, labelled by the tag with the most owners.

    A hotspot is identified by its cell with the smallest x, then y. Diagonal cells count as adjacent.
    """
    gridded_photos = assign_grid_cells(photos, cells_per_degree)
    owner_counts = materialize(
        gridded_photos.groupBy(*CELL_COLUMNS, "user_nsid").count()
    )
    dense_cells = materialize(
        owner_counts.groupBy(*CELL_COLUMNS)
        .count()
        .filter(col("count") >= min_owners)
        .select(*CELL_COLUMNS)
    )
    components = materialize(_label_connected_components(dense_cells))
    hotspots = (
        owner_counts.join(components, CELL_COLUMNS)
        .groupBy("hotspot", "cells")
        .agg(
            F.sum("count").alias("records"), count_distinct("user_nsid").alias("owners")
        )
    )
    tag_owner_counts = (
        tag_occurrences(gridded_photos.join(components, CELL_COLUMNS))
        .groupBy("hotspot", "tag")
        .agg(count_distinct("user_nsid").alias("cnt"))
    )
    return _with_top_tag(hotspots, tag_owner_counts, ["hotspot"]).select(
        "hotspot.*", "cells", "records", "owners", "top_tag"
    )


def _label_connected_components(cells: DataFrame) -> DataFrame:
    """Label each cell with its connected component's smallest cell (``hotspot``) and size (``cells``)."""

    def offset_cell(dx: int, dy: int) -> Column:
        return expr(f"struct(cell_x + {dx} AS cell_x, cell_y + {dy} AS cell_y)")

    nodes = cells.withColumn("node", offset_cell(0, 0))
    candidate_edges = nodes.select(
        col("node").alias("a"),
        explode(
            array(*(offset_cell(*offset) for offset in FORWARD_NEIGHBOUR_OFFSETS))
        ).alias("b"),
    )
    edges = candidate_edges.join(nodes.select(col("node").alias("b")), "b", "left_semi")
    return nodes.join(connected_components(edges), "node", "left").select(
        *CELL_COLUMNS,
        coalesce("component", "node").alias("hotspot"),
        coalesce("size", lit(1)).alias("cells"),
    )


def grid_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each one-degree cell, for use as map labels."""
    return top_tags(
        tag_occurrences(assign_grid_cells(load_table(spark, data_dir, "photos"))),
        CELL_COLUMNS,
    )


def density_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write photo heat map tiles, partitioned by zoom level."""
    tiles = build_tiles(load_table(spark, data_dir, "photos"))
    folder = resolve_output_folder(spark, output, "density_tiles")
    write_partitioned(tiles, folder, "zoom")
    return read_back(tiles, folder)


def photo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently photographed areas of any shape, and label each with its top tag."""
    return find_hotspots(load_table(spark, data_dir, "photos"))
