"""Test spatial joins, interpolation and graph searches against brute-force implementations."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from safralake.operators.graph import connected_components, find_nearest_sources
from safralake.operators.interpolation import Interpolator, Weighting
from safralake.operators.spatial import join_within, find_shared_borders
from safralake.plans.territory.neighbours import soy_belts, station_border_hops
from tests.support import (
    assert_rows_equal,
    collect_plan_metrics,
    create_df,
    make_source,
    run_oracle_query,
    collect_sorted_tuples,
)

OUTLINES_SCHEMA = "name int, geometry array<array<array<array<double>>>>"


def make_ring(*vertices: tuple[float, float]) -> list[list[float]]:
    return [list(vertex) for vertex in (*vertices, vertices[0])]


def make_square(x: float, y: float, side: float) -> list[list[float]]:
    return make_ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def make_diamond(radius: float) -> list[list[float]]:
    return make_ring((-radius, 0), (0, radius), (radius, 0), (0, -radius))


def test_join_within_matches_only_points_strictly_inside_polygons(scattered):
    polygons = [
        (1, [[make_diamond(4), make_diamond(2)[::-1]], [make_diamond(1)]]),
        (2, [[make_square(0, 0, 3)]]),
        (3, [[make_square(4.999, 4.999, 0.002)]]),
        (4, [[make_square(-170, -80, 166)]]),
        (5, None),
        (6, []),
        (7, [[]]),
        (8, [[[]]]),
    ]
    predicates = {
        1: lambda x, y: 2 < abs(x) + abs(y) < 4 or abs(x) + abs(y) < 1,
        2: lambda x, y: 0 < x < 3 and 0 < y < 3,
        3: lambda x, y: x == y == 5,
        4: lambda x, y: x < -4,
    }
    grid = [(x / 2, y / 2) for x, y in product(range(-10, 11), repeat=2)] + [
        (1.5, 1.5)
    ] * 50
    points_df = create_df(
        scattered, "longitude double, latitude double", [*grid, (None, 1.0)]
    )
    expected = [{"longitude": None, "latitude": 1.0, "name": None}] + [
        {"longitude": x, "latitude": y, "name": name}
        for x, y in grid
        for name in [name for name, contains in predicates.items() if contains(x, y)]
        or [None]
    ]
    assert_rows_equal(
        join_within(points_df, create_df(scattered, OUTLINES_SCHEMA, polygons)),
        expected,
    )


def test_shared_borders_require_two_common_vertices_with_skewed_vertex(scattered):
    rng = random.Random(3)
    vertices = {
        name: {(rng.randrange(6), rng.randrange(6)) for _ in range(rng.randrange(1, 6))}
        | ({(-1, -1)} if name % 2 else set())
        for name in range(60)
    }
    polygons = [(name, [[make_ring(*points)]]) for name, points in vertices.items()]
    borders_df = find_shared_borders(
        create_df(scattered, OUTLINES_SCHEMA, polygons * 2 + [(99, None)]), "name"
    )
    assert collect_sorted_tuples(borders_df, "a", "b") == [
        (a, b)
        for a, b in combinations(vertices, 2)
        if len(vertices[a] & vertices[b]) >= 2
    ]


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def brute_force_idw(targets, stations, config, leave_one_out):
    for (target, year, *coords), (column_index, variable) in product(
        targets, enumerate("uv", 4)
    ):
        in_range = sorted(
            (km, row[0], row[column_index])
            for row in stations
            if row[1] == year and row[column_index] is not None and row[2] is not None
            if not (leave_one_out and row[0] == target)
            if (km := haversine_km(coords, row[2:4])) <= config.radius_km
        )
        if in_range:
            nearest = in_range[: config.neighbours if in_range[0][0] else 1]
            weights = [km**-config.power if km else 1 for km, *_ in nearest]
            yield {
                "target": target,
                "ano": year,
                "variable": variable,
                "value": sum(w * value for w, (*_, value) in zip(weights, nearest))
                / sum(weights),
                "stations": len(nearest),
                "nearest_km": nearest[0][0],
            }


@pytest.mark.parametrize(
    "weighting, leave_one_out", [(Weighting(), False), (Weighting(3, 120, 1), True)]
)
def test_interpolation_matches_brute_force_at_any_density(
    scattered, weighting, leave_one_out
):
    rng = random.Random(4)

    def sample_points(count, x, y, spread):
        return [
            (
                (rng.uniform(x - spread, x + spread) + 180) % 360 - 180,
                rng.uniform(y - spread, y),
            )
            for _ in range(count)
        ]

    def sample_locations():
        sparse = sample_points(60, -50, -40, 9)
        dense = sample_points(150, -50, -45, 0.05)
        antimeridian = sample_points(15, 180, 10, 2)
        pole = [(rng.uniform(-180, 180), 89.4) for _ in "abcd"]
        return sparse + dense + antimeridian + pole + [(-51.0, -44.0)] * 40

    def sample_reading():
        return rng.uniform(0, 100) if rng.random() < 0.7 else None

    stations = [
        (n, n % 2, *coords, sample_reading(), sample_reading())
        for n, coords in enumerate(sample_locations())
    ]
    targets = [(n, n % 2, *coords) for n, coords in enumerate(sample_locations())]
    stations.append((999, 0, None, None, 1.0, 1.0))
    location_schema = "ano int, longitude double, latitude double"
    interpolator = Interpolator(
        create_df(
            scattered, f"station int, {location_schema}, u double, v double", stations
        ),
        ["ano"],
        ["u", "v"],
        weighting,
    )
    actual_df = (
        interpolator.estimate(
            create_df(scattered, f"target int, {location_schema}", targets),
            leave_one_out,
        )
        .withColumnsRenamed({"estimated_u": "u", "estimated_v": "v"})
        .unpivot(["target", "ano"], None, "variable", "estimate")
        .select("target", "ano", "variable", "estimate.*")
        .filter("stations > 0")
    )
    assert_rows_equal(
        actual_df, list(brute_force_idw(targets, stations, weighting, leave_one_out))
    )


def test_sparse_variable_does_not_widen_search_for_dense_variable(spark):
    rng = random.Random(2)
    locations = [(rng.uniform(-52, -50), rng.uniform(-22, -20)) for _ in range(6000)]
    stations = [
        (n, 0, *coords, 1.0, 1.0 if n < 4 else None)
        for n, coords in enumerate(locations)
    ]
    location_schema = "ano int, longitude double, latitude double"
    stations_df = create_df(
        spark, f"station int, {location_schema}, rain double, humidity double", stations
    )
    targets_df = create_df(
        spark, f"target int, {location_schema}", [row[:4] for row in stations[:50]]
    )
    candidates_df = Interpolator(stations_df, ["ano"], ["rain", "humidity"]).candidates(
        targets_df
    )
    assert candidates_df.count() / 50 < 150


def test_estimate_shuffles_each_target_once_and_no_candidate_pairs(scattered):
    rng = random.Random(3)

    def sample_locations(count):
        return [
            (n, 0, rng.uniform(-52, -50), rng.uniform(-22, -20)) for n in range(count)
        ]

    stations = [
        (*row, rng.random(), rng.choice([None, 1.0, 2.0]))
        for row in sample_locations(100)
    ]
    targets = sample_locations(1500)
    location_schema = "ano int, longitude double, latitude double"
    stations_df = create_df(
        scattered, f"station int, {location_schema}, u double, v double", stations
    )
    interpolator = Interpolator(stations_df, ["ano"], ["u", "v"])
    estimates_df = interpolator.estimate(
        create_df(scattered, f"target int, {location_schema}", targets)
    )
    exchanges = collect_plan_metrics(estimates_df, "ShuffleExchangeExec")
    shuffled_records = sum(metrics["shuffleRecordsWritten"] for _, metrics in exchanges)
    assert len(targets) < shuffled_records <= len(targets) + 9 * len(stations)
    actual = [
        {"target": row.target, "ano": 0, "variable": name}
        | row[f"estimated_{name}"].asDict()
        for row in estimates_df.collect()
        for name in "uv"
    ]
    assert_rows_equal(
        actual, list(brute_force_idw(targets, stations, Weighting(), False))
    )


@pytest.fixture(scope="module")
def links() -> list[tuple[int, int]]:
    """Return the edges of a long sorted chain and a separate sparse random graph."""
    rng = random.Random(5)
    chain = [(n, n + 1) for n in range(1000, 2500)]
    return chain + [tuple(rng.sample(range(300), 2)) for _ in range(280)]


def breadth_first_search(edges, sources) -> dict[int, tuple[int, int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited, frontier = {}, {node: (0, node) for node in sources}
    while frontier:
        visited |= frontier
        candidates = [
            (hops + 1, source, neighbour)
            for node, (hops, source) in frontier.items()
            for neighbour in neighbours[node] - visited.keys()
        ]
        frontier = {
            node: (hops, source)
            for hops, source, node in sorted(candidates, reverse=True)
        }
    return visited


def test_connected_components_span_blocks_and_long_chains(scattered, links):
    nodes = sorted({*range(300), *(node for edge in links for node in edge)})
    components_df = connected_components(
        create_df(scattered, "node long", [(node,) for node in nodes]),
        create_df(scattered, "a long, b long", links),
        block_links=3,
    )
    members = defaultdict(set)
    for node, component in collect_sorted_tuples(components_df):
        members[component].add(node)
    assert sorted(node for group in members.values() for node in group) == nodes
    assert all(
        group == set(breadth_first_search(links, [min(group)]))
        for group in members.values()
    )


def test_nearest_sources_match_breadth_first_search(scattered, links):
    sources = {1: [1000, 7, 150, 9999], 2: [1200, 2200, 2202]}
    seeds = [(layer, node, node) for layer, nodes in sources.items() for node in nodes]
    nearest_df = find_nearest_sources(
        create_df(scattered, "layer int, node long, source long", seeds),
        create_df(scattered, "a long, b long", links),
        [col("a")],
    )
    assert collect_sorted_tuples(
        nearest_df, "layer", "node", "hops", "source"
    ) == sorted(
        (layer, node, *label)
        for layer, nodes in sources.items()
        for node, label in breadth_first_search(links, nodes).items()
    )


@pytest.fixture(scope="module")
def map_with_copies(tmp_path_factory) -> str:
    """Create a row of squares, two shared by many codes, plus three null or zero-area geometries."""
    x_offsets = [0, 1, 2, 3, 4, 5, 7] + [2] * 9 + [4] * 9
    geometries = [[[make_square(x, 0, 1)]] for x in x_offsets] + [
        None,
        [[make_ring((9, 9))]],
        [[make_ring((9, 9))]],
    ]
    boundaries = [
        {
            "cd_mun": str(1000100 - n),
            "nm_mun": "Name",
            "sigla_uf": "RS",
            "geometry": geometry,
        }
        for n, geometry in enumerate(geometries)
    ]
    for boundary in boundaries[7:12]:
        boundary["sigla_uf"] = "SC"
    station_years = [
        (2019, 0.5, "RS"),
        (2020, 2.5, "SC"),
        (2021, 2.5, "SC"),
        (2021, 3.5, "RS"),
    ]
    daily_rows = [
        {"codigo_wmo": str(x), "data": date(year, 1, 1), "uf": state, "regiao": "S"}
        | {"longitude": x, "latitude": 0.5}
        for year, x, state in station_years
    ]
    rng = random.Random(9)
    lines = ["Variável - Quantidade produzida"] + [
        ";".join([row["cd_mun"], "Name (RS)", *rng.choices("123", k=14)])
        for row in boundaries
    ]
    report_rows = [
        {"arquivo": "a", "linha": n, "texto": line} for n, line in enumerate(lines)
    ]
    source_dir = tmp_path_factory.mktemp("map")
    return make_source(
        source_dir,
        municipal_boundaries=boundaries,
        weather_daily=daily_rows,
        crop_report=report_rows,
    )


@pytest.mark.parametrize("job", [soy_belts, station_border_hops])
def test_identical_geometries_are_neighbours(spark, map_with_copies, job):
    assert_rows_equal(
        job(spark, map_with_copies), run_oracle_query(map_with_copies, job.__name__)
    )
