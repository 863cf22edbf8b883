"""Inverse-distance weighting (Shepard, 1968) over an exact nearest-neighbour search.

A tile is a row holding some targets of one layer and their candidate nearest stations. A single
shuffle builds one tile per grid cell. Dense tiles are then split into quadrants within their
partition, and each quadrant keeps only its own candidates. Target-station pairs are never shuffled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from safralake.functions.columns import sum_columns, any_of, array_literal
from safralake.functions.geometry import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    haversine_distance_km,
)
from safralake.operators.ordering import top_k_per_group
from safralake.operators.reshape import evaluate_once, union_tagged
from safralake.operators.spatial import (
    GRID_CELL_COLUMNS,
    explode_box_cells,
    assign_grid_cells,
    filter_valid_coordinates,
)
from safralake.storage import materialize

_COORDINATE_COLUMNS = ["longitude", "latitude"]
# Unit-sphere coordinates. Chord distance ranks points like great-circle distance but is cheaper.
_AXES = {
    "_x": "cos(radians(latitude)) * cos(radians(longitude))",
    "_y": "cos(radians(latitude)) * sin(radians(longitude))",
    "_z": "sin(radians(latitude))",
}
# About 6 mm, so that rounding never drops a station that ties with a selected one.
_CHORD_TOLERANCE = 1e-9
# Up to this many pairs, computing all distances in a tile is cheaper than splitting it.
_MAX_PAIRS_PER_TILE = 256
# Deep enough to shrink tiles from the search radius to less than a hundredth of it.
_MAX_QUADTREE_DEPTH = 8


@dataclass(frozen=True)
class Weighting:
    """Weight the ``neighbours`` nearest stations within ``radius_km`` by 1 / distance ** power."""

    neighbours: int = 5
    radius_km: float = 300.0
    power: float = 2.0


class Interpolator:
    """Materializes and indexes stations to estimate their variables at other locations.

    ``stations`` has one row per ``station`` and layer (such as a year), with its coordinates and
    a column for each variable.
    """

    def __init__(
        self,
        stations: DataFrame,
        layers: Sequence[str],
        variables: Sequence[str],
        weighting: Weighting = Weighting(),
    ) -> None:
        self._layers = list(layers)
        self._variables = list(variables)
        self._weighting = weighting
        # Keep one extra neighbour to support leave-one-out estimation.
        self._enough = weighting.neighbours + 1
        sensor_bits = (
            f"if(`{name}` IS NULL, 0, {1 << bit})" for bit, name in enumerate(variables)
        )
        with_sensor_mask = filter_valid_coordinates(stations).withColumn(
            "sensors", expr(" + ".join(sensor_bits))
        )
        # Among co-located stations with the same sensors, only the first few can be selected.
        group_keys = [*layers, *_COORDINATE_COLUMNS, "sensors"]
        eligible = top_k_per_group(
            with_sensor_mask.filter("sensors > 0"),
            group_keys,
            ["station"],
            self._enough,
        )
        self._stations = materialize(
            eligible.select("station", *layers, *_COORDINATE_COLUMNS, *variables)
        )

    def estimate(self, targets: DataFrame, leave_one_out: bool = False) -> DataFrame:
        """Estimate each variable at each target from the nearest stations that measured it.

        ``targets`` has one row per ``target`` and layer, with coordinates. Those with a station in
        range get ``estimated_<variable>``: a struct of ``value``, ``stations`` and ``nearest_km``.
        Ties go to the smallest station id, and a station at zero distance is used alone. With
        ``leave_one_out``, each target excludes the station with the same id.
        """

        def with_distance(station: Column) -> Column:
            coordinates = (
                col("latitude"),
                col("longitude"),
                station.latitude,
                station.longitude,
            )
            fields = (
                station[name].alias(name) for name in ("station", *self._variables)
            )
            return struct(haversine_distance_km(*coordinates).alias("km"), *fields)

        def is_usable(station: Column) -> Column:
            in_range = station.km <= self._weighting.radius_km
            return (
                in_range & (station.station != col("target"))
                if leave_one_out
                else in_range
            )

        ranked = sort_array(F.filter(transform("stations", with_distance), is_usable))
        return (
            evaluate_once(self._shortlists(targets), "ranked", ranked)
            .filter("size(ranked) > 0")
            .select("target", *self._layers, *map(self._weighted_mean, self._variables))
        )

    def candidates(self, targets: DataFrame) -> DataFrame:
        """Pair each target with the stations that may be among its nearest for some variable."""
        target_coordinates = (
            col(name).alias(f"target_{name}") for name in _COORDINATE_COLUMNS
        )
        shortlists = self._shortlists(targets)
        return shortlists.select(
            "target", *self._layers, *target_coordinates, inline("stations")
        )

    def _shortlists(self, targets: DataFrame) -> DataFrame:
        """Return each target with the candidate ``stations`` of its leaf tile."""
        tiles = self._tiles(targets)
        subtiles = inline(self._quartered())
        for _ in range(_MAX_QUADTREE_DEPTH):
            tiles = tiles.select(*self._layers, subtiles)
        return tiles.select(*self._layers, "stations", inline("targets"))

    def _tiles(self, targets: DataFrame) -> DataFrame:
        """Group ``targets`` by layer and grid cell, with the ``stations`` in range of each cell."""
        radius_degrees = self._weighting.radius_km / KM_PER_DEGREE + 1e-9
        level = math.ceil(math.log2(radius_degrees))
        keys = [*self._layers, *GRID_CELL_COLUMNS]
        valid_targets = filter_valid_coordinates(targets).select(
            "target", *self._layers, *_COORDINATE_COLUMNS
        )
        search_boxes = _with_search_box(self._stations, radius_degrees).withColumn(
            "_level", lit(level)
        )
        sides = {
            True: assign_grid_cells(valid_targets, [level]),
            False: explode_box_cells(search_boxes).drop("box"),
        }
        is_target = col("_is_target")
        point_fields = [
            *_COORDINATE_COLUMNS,
            *(expr(sql).alias(axis) for axis, sql in _AXES.items()),
        ]
        target = struct("target", *point_fields)
        station = struct("station", *point_fields, *self._variables)
        return (
            union_tagged(sides, "_is_target")
            .dropna(subset=keys)
            .repartition(*keys)
            .groupBy(*keys)
            .agg(
                collect_list(when(is_target, target)).alias("targets"),
                collect_list(when(~is_target, station)).alias("stations"),
            )
            .filter("size(targets) > 0 AND size(stations) > 0")
        )

    def _quartered(self) -> Column:
        """Return an array of the tile's quadrants if it is dense, otherwise of the tile itself."""
        n_pairs = size("targets").cast("long") * size("stations")
        quadrants = transform(
            _split_into_quadrants(col("targets")),
            lambda quadrant: struct(
                quadrant.alias("targets"), self._needed_by(quadrant).alias("stations")
            ),
        )
        should_split = (n_pairs > _MAX_PAIRS_PER_TILE) & (
            size("stations") > self._enough
        )
        return when(should_split, quadrants).otherwise(
            array(struct("targets", "stations"))
        )

    def _needed_by(self, targets: Column) -> Column:
        """Prune a tile's ``stations`` to those that may be among the nearest of any given target.

        If enough stations lie within d of the targets' centre, and every target within ``spread``
        of it, stations beyond d + 2 * spread can be dropped. Each variable has its own d, so a rare
        sensor does not widen the search for the common ones.
        """
        stations = col("stations")
        radius = lit(self._weighting.radius_km / EARTH_RADIUS_KM)

        def compute_distances(centre: Column) -> Column:
            spread = array_max(_chord_distances(targets, centre))
            return struct(
                spread.alias("spread"),
                _chord_distances(stations, centre).alias("chords"),
            )

        def prune_stations(distances: Column) -> Column:
            def compute_cutoff(name: str) -> Column:
                chords_with_value = F.filter(
                    distances.chords, lambda _, i: stations[i][name].isNotNull()
                )
                neighbour_bound = (
                    get(sort_array(chords_with_value), self._enough - 1)
                    + distances.spread
                )
                return (
                    least(neighbour_bound, radius) + distances.spread + _CHORD_TOLERANCE
                ).alias(name)

            def filter_by_cutoffs(cutoffs: Column) -> Column:
                return F.filter(
                    stations,
                    lambda station, i: any_of(
                        (distances.chords[i] <= cutoffs[name])
                        & station[name].isNotNull()
                        for name in self._variables
                    ),
                )

            return _bind_once(
                struct(*map(compute_cutoff, self._variables)), filter_by_cutoffs
            )

        return _bind_once(
            _bind_once(_bounding_box_centre(targets, list(_AXES)), compute_distances),
            prune_stations,
        )

    def _weighted_mean(self, variable: str) -> Column:
        """Estimate one variable as the weighted mean of a target's nearest ``ranked`` stations."""

        def compute_estimate(nearest: Column) -> Column:
            nearest_km = get(nearest, 0).km
            selected = when(nearest_km == 0, F.slice(nearest, 1, 1)).otherwise(nearest)

            def weight(station: Column) -> Column:
                idw_weight = F.pow(nearest_km / station.km, self._weighting.power)
                return when(nearest_km == 0, 1.0).otherwise(idw_weight)

            def sum_over_stations(term: Callable[[Column], Column]) -> Column:
                return aggregate(
                    selected, lit(0.0), lambda acc, station: acc + term(station)
                )

            value = try_divide(
                sum_over_stations(lambda station: weight(station) * station[variable]),
                sum_over_stations(weight),
            )
            return struct(
                value.alias("value"),
                size(selected).alias("stations"),
                nearest_km.alias("nearest_km"),
            )

        stations_with_value = F.filter(
            "ranked", lambda station: station[variable].isNotNull()
        )
        nearest = F.slice(stations_with_value, 1, self._weighting.neighbours)
        return _bind_once(nearest, compute_estimate).alias(f"estimated_{variable}")


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), body)[0]


def _bounding_box_centre(points: Column, axes: Sequence[str]) -> Column:
    """Return the centre of the points' bounding box."""
    bound_sums = {
        axis: array_min(points[axis]) + array_max(points[axis]) for axis in axes
    }
    return struct(
        *((bound_sum / 2).alias(axis) for axis, bound_sum in bound_sums.items())
    )


def _chord_distances(points: Column, centre: Column) -> Column:
    """Return each point's Euclidean distance from the centre, in Earth radii."""
    return transform(
        points,
        lambda point: sqrt(
            sum_columns((point[axis] - centre[axis]) ** 2 for axis in _AXES)
        ),
    )


def _split_into_quadrants(points: Column) -> Column:
    """Split the points into up to four arrays, one per non-empty quadrant of their bounding box."""

    def split_at(centre: Column) -> Column:
        def quadrant_index(point: Column) -> Column:
            east, north = (
                when(point[axis] > centre[axis], 1).otherwise(0)
                for axis in _COORDINATE_COLUMNS
            )
            return east + 2 * north

        indices = array_literal(range(4))
        return transform(
            indices,
            lambda i: F.filter(points, lambda point: quadrant_index(point) == i),
        )

    return F.filter(
        _bind_once(_bounding_box_centre(points, _COORDINATE_COLUMNS), split_at),
        lambda quadrant: size(quadrant) > 0,
    )


def _with_search_box(points: DataFrame, radius_degrees: float) -> DataFrame:
    """Add the bounding ``box`` of each point's search circle; two if it spans the antimeridian."""
    half_width = """
        if(abs(latitude) + half_height >= 90, NULL,
           degrees(asin(sin(radians(half_height)) / cos(radians(latitude)))))
    """
    centres = """
        CASE WHEN half_width IS NULL THEN array(0D)
             WHEN abs(longitude) + half_width < 180 THEN array(longitude)
             ELSE array(longitude, longitude - 360 * signum(longitude)) END
    """
    box = """
        struct(centre - nvl(half_width, 180) AS west, centre + nvl(half_width, 180) AS east,
               latitude - half_height AS south, latitude + half_height AS north)
    """
    return (
        points.withColumn("half_height", lit(min(radius_degrees, 180.0)))
        .withColumn("half_width", expr(half_width))
        .withColumn("centre", explode(expr(centres)))
        .transform(evaluate_once, "box", expr(box))
        .drop("half_height", "half_width", "centre")
    )
