"""Spatial joins expressed as equi-joins, so that Spark can partition them.

Points have ``longitude`` and ``latitude`` columns; outlines have a ``geometry`` column as
described in :mod:`safralake.functions.geometry`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
    xxhash64,
)

from safralake.functions.columns import array_literal
from safralake.functions.geometry import bounding_box, polygon_contains, vertices
from safralake.operators.joins import join_lookup, bloom_prefilter
from safralake.operators.quality import row_fingerprint
from safralake.operators.reshape import evaluate_once
from safralake.storage import materialize, materialize_with_distinct_values

# The grid at level n has square cells of 2**n degrees: from about 400 m to the whole globe.
GRID_LEVELS = range(-8, 10)
GRID_CELL_COLUMNS = ["_level", "_column", "_row"]


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep the rows whose longitude and latitude are both non-null and finite."""
    return df.filter("abs(longitude) + abs(latitude) < double('inf')")


def _cell_index(coordinate: str) -> str:
    return f"floor({coordinate} / pow(2, _level))"


def assign_grid_cells(points: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Explode each point to one row per grid level, with its cell in ``GRID_CELL_COLUMNS``."""
    exploded_levels = explode(array_literal(levels).cast("array<int>"))
    return points.withColumn("_level", exploded_levels).withColumns(
        {
            "_column": expr(_cell_index("longitude")),
            "_row": expr(_cell_index("latitude")),
        }
    )


def explode_box_cells(boxes: DataFrame) -> DataFrame:
    """Explode each row to one row per grid cell that its ``box`` intersects at its ``_level``."""

    def explode_cell_range(lower: str, upper: str) -> Column:
        return expr(f"explode(sequence({_cell_index(lower)}, {_cell_index(upper)}))")

    with_grid_column = boxes.withColumn(
        "_column", explode_cell_range("box.west", "box.east")
    )
    return with_grid_column.withColumn(
        "_row", explode_cell_range("box.south", "box.north")
    )


def join_boxes(
    points: DataFrame,
    boxes: DataFrame,
    keys: Sequence[str] = (),
    levels: range = GRID_LEVELS,
) -> DataFrame:
    """Join each point to the rows with matching ``keys`` whose ``box`` contains it, edges included.

    ``box`` is a struct of ``west``, ``east``, ``south`` and ``north``. Each box is indexed at the
    finest grid level whose cells are at least as large as the box, and each point probes one cell
    per level in use. A large box is therefore replicated to at most four cells, and small boxes do
    not skew the join by sharing one coarse cell.
    """
    box_size = (
        f"greatest(box.east - box.west, box.north - box.south, pow(2, {levels[0]}))"
    )
    level = expr(f"int(least(ceil(log2({box_size})), {levels[-1]}))")
    boxes, used_levels = materialize_with_distinct_values(
        boxes.withColumn("_level", level), col("_level")
    )
    return (
        explode_box_cells(boxes)
        .join(assign_grid_cells(points, used_levels), [*keys, *GRID_CELL_COLUMNS])
        .filter("longitude BETWEEN box.west AND box.east")
        .filter("latitude BETWEEN box.south AND box.north")
        .drop("box", *GRID_CELL_COLUMNS)
    )


def match_points_to_polygons(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return one row per point and containing polygon, with the outline's non-geometry columns.

    Only keys and bounding boxes enter the grid join, and polygons whose box contains no point are
    filtered out at scan time. ``outlines`` is read twice, so materialize it if it is expensive.
    """
    attribute_cols = [name for name in outlines.columns if name != "geometry"]
    # Hashing three vertices is enough: collisions are safe, as every polygon with a key is tested.
    join_key = xxhash64(*attribute_cols, F.slice(get("polygon", 0), 1, 3))
    polygons = outlines.select(*attribute_cols, explode("geometry").alias("polygon"))
    polygons = polygons.withColumn("_key", join_key)
    bounds = bounding_box(get("polygon", 0))
    box = struct(*(coordinate.alias(edge) for edge, coordinate in bounds.items()))
    boxes = polygons.select("_key", box.alias("box")).distinct()
    candidates = materialize(join_boxes(filter_valid_coordinates(points), boxes))
    candidate_polygons = (
        bloom_prefilter(polygons, candidates, "_key")
        .groupBy("_key")
        .agg(collect_set(struct(*attribute_cols, "polygon")).alias("_distinct"))
        .select("_key", inline("_distinct"))
    )
    is_inside = polygon_contains("polygon", col("longitude"), col("latitude"))
    # Use a sort-merge join: the polygons are already partitioned by key and too large to broadcast.
    tested_pairs = evaluate_once(
        candidates.join(candidate_polygons.hint("merge"), "_key"), "_inside", is_inside
    )
    return tested_pairs.filter("_inside").select(*points.columns, *attribute_cols)


def join_within(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Left join each point to the non-geometry columns of the outlines that strictly contain it.

    A point in overlapping outlines yields one row per outline. A point on a boundary, in a hole,
    outside all outlines or without coordinates yields one row with nulls. Each distinct position
    is tested only once, by :func:`match_points_to_polygons`. Both inputs are read twice.
    """
    coordinate_cols = ["longitude", "latitude"]
    matches = match_points_to_polygons(
        points.select(*coordinate_cols).distinct(), outlines
    ).distinct()
    return join_lookup(points, matches, coordinate_cols, "left")


def find_shared_borders(outlines: DataFrame, key: str) -> DataFrame:
    """Find pairs ``a`` < ``b`` that share two or more distinct vertices, with a rough location.

    Such pairs still match when each outline's most frequent vertex is excluded from the self-join
    (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). A corner or placeholder coordinate
    shared by many outlines therefore generates no candidate pairs; it is only looked up for pairs
    that already matched on another vertex.
    """
    outline_vertices = materialize(
        outlines.select(
            col(key).alias("place"), explode(vertices("geometry")).alias("vertex")
        )
        .selectExpr("place", "get(vertex, 0) AS x", "get(vertex, 1) AS y")
        .distinct()
    )
    shared_vertices = (
        outline_vertices.groupBy("x", "y")
        .agg(count("*").alias("users"))
        .filter("users > 1")
    )
    frequency_key = struct("users", "x", "y")
    prefix_vertices = (
        join_lookup(outline_vertices, shared_vertices, ["x", "y"])
        .withColumn("busiest", F.max(frequency_key).over(Window.partitionBy("place")))
        .filter(frequency_key < col("busiest"))
    )
    left, right = (
        prefix_vertices.selectExpr(
            "x", "y", f"place AS {side}", f"busiest AS busiest_{side}"
        )
        for side in "ab"
    )
    # Of the two excluded vertices, only the less frequent one can also belong to the other outline.
    candidate_pairs = (
        left.join(right, ["x", "y"])
        .filter("a < b")
        .groupBy(
            "a",
            "b",
            expr("if(busiest_a < busiest_b, b, a) AS place"),
            expr("least(busiest_a, busiest_b).x AS x"),
            expr("least(busiest_a, busiest_b).y AS y"),
        )
        .agg(
            count("*").alias("meetings"),
            F.min("x").alias("longitude"),
            F.min("y").alias("latitude"),
        )
    )
    return (
        candidate_pairs.join(
            outline_vertices.withColumn("one_more", lit(True)),
            ["place", "x", "y"],
            "left",
        )
        .filter("meetings > 1 OR one_more")
        .select("a", "b", "longitude", "latitude")
    )


def border_graph(outlines: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return each outline's representatives, ``first`` and ``last``, and their adjacency edges.

    Outlines with identical geometry are all adjacent to each other and have the same neighbours,
    so their minimum and maximum ``key`` can represent the whole group. An outline without
    duplicates represents itself. Outlines with fewer than two distinct vertices have no
    neighbours and are omitted.
    """
    vertex_array = vertices("geometry")
    fingerprinted = outlines.filter(
        array_min(vertex_array) != array_max(vertex_array)
    ).withColumn("shape", struct(*row_fingerprint(["geometry"])))
    distinct_geometries = materialize(
        fingerprinted.groupBy("shape").agg(
            F.min(key).alias("first"),
            F.max(key).alias("last"),
            any_value("geometry").alias("geometry"),
        )
    )
    key_mapping = join_lookup(
        fingerprinted.select(key, "shape").distinct(), distinct_geometries, ["shape"]
    )
    representatives = distinct_geometries.selectExpr(
        f"explode(array_distinct(array(first, last))) AS {key}", "geometry"
    )
    return key_mapping.select(key, "first", "last"), materialize(
        find_shared_borders(representatives, key)
    )
