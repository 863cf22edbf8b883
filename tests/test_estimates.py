"""Test sketches, regressions, models and ratings against error bounds and holdout accuracy."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from safralake.domain import STUDY_STATES
from safralake.oracles import build_duckdb_query
from safralake.plans.emissions.history import soy_total_regression
from safralake.plans.insights import models
from safralake.plans.insights.favourability import climate_favourability
from safralake.plans.insights.opportunity import SCORE_COMPONENTS
from safralake.plans.insights.panel import read_panel
from safralake.plans.territory.boundaries import boundary_sample
from safralake.plans.weather.hourly import approx_weather_quantiles
from safralake.plans.weather.profiles import approx_distinct_coverage
from safralake.storage import materialize
from tests.support import (
    assert_rows_equal,
    create_df,
    make_source,
    run_oracle_query,
    read_input_rows,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
)


def test_approx_distinct_counts_are_within_five_percent(spark, medium):
    exact_counts = run_duckdb_sql(
        medium,
        """SELECT uf, year(data) AS ano, count(*) AS row_count,
                  count(DISTINCT codigo_wmo) AS stations,
                  count(DISTINCT (codigo_wmo, data)) AS station_days
           FROM weather_daily WHERE codigo_wmo || uf || data IS NOT NULL GROUP BY CUBE (1, 2)""",
    )
    estimates = collect_dicts(approx_distinct_coverage(spark, medium))
    estimates_by_key = {(row["uf"], row["ano"]): row for row in estimates}
    assert len(estimates_by_key) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates_by_key[row["uf"], row["ano"]]
        assert estimate["row_count"] == row["row_count"]
        assert estimate["stations"] == pytest.approx(row["stations"], rel=0.05)
        assert estimate["station_days"] == pytest.approx(row["station_days"], rel=0.05)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, small
):
    readings = defaultdict(list)
    for row in read_input_rows(small, "weather_hourly"):
        for measure in ("temperatura_c", "umidade_pct", "vento_ms"):
            if row["data"] and row[measure] is not None:
                readings[row["data"].year, measure].append(row[measure])
    estimates = collect_dicts(approx_weather_quantiles(spark, small))
    assert len(estimates) == 7 * len(readings)
    for row in estimates:
        values = np.array(readings[row["ano"], row["measure"]])
        p = row["percentile"] / 100
        assert row["n"] == len(values) and row["estimate"] in values
        assert (values < row["estimate"]).mean() <= p + 0.01
        assert (values <= row["estimate"]).mean() >= p - 0.01


def test_boundary_sample_returns_ten_municipalities_from_study_states(
    spark, scattered, small
):
    sample = collect_dicts(boundary_sample(spark, small))
    boundaries = run_duckdb_sql(
        small, "SELECT * EXCLUDE (geometry) FROM municipal_boundaries"
    )
    assert len({row["cd_mun"] for row in sample}) == len(sample) == 10
    assert all(row in boundaries and row["sigla_uf"] in STUDY_STATES for row in sample)
    assert_rows_equal(boundary_sample(scattered, small), sample)


def two_sided_p_value(r: float, n: int) -> float:
    """Numerically integrate both tails of Pearson's r density for independent normal samples."""
    scale = math.exp(math.lgamma((n - 1) / 2) - math.lgamma(n / 2 - 1)) / math.sqrt(
        math.pi
    )
    grid = np.linspace(abs(r), 1, 200_001)
    return float(2 * scale * np.trapezoid((1 - grid**2) ** (n / 2 - 2), grid))


def test_regression_matches_numpy(spark, small):
    series = sorted(
        run_oracle_query(small, "crop_emission_series"), key=lambda row: row["ano"]
    )
    x = [row["soja"] for row in series]
    totals = sorted(
        run_oracle_query(small, "sector_year_totals"), key=lambda row: row["ano"]
    )
    actual = sorted(
        collect_dicts(soy_total_regression(spark, small)), key=lambda row: row["point"]
    )
    for target, sector in {"total": None, "agropecuaria": "Agropecuária"}.items():
        y = [row["emissao_t"] for row in totals if row["setor"] == sector]
        r = np.corrcoef(x, y)[0, 1]
        coeffs = np.polyfit(x, y, 1)
        x_grid = np.linspace(min(x), max(x))
        rows = [row for row in actual if row["target"] == target]
        assert [row["soja_t"] for row in rows] == pytest.approx(x_grid)
        assert [row["fitted_t"] for row in rows] == pytest.approx(
            np.polyval(coeffs, x_grid)
        )
        statistics = [
            rows[0][name] for name in ("n", "r", "p_value", "slope", "intercept")
        ]
        assert statistics == pytest.approx(
            [55, r, two_sided_p_value(r, 55), *coeffs], rel=1e-6, abs=0
        )


@pytest.fixture(scope="module")
def panel(spark, medium):
    return materialize(read_panel(spark, medium))


def rmse(rows: list[dict], column: str) -> float:
    return math.sqrt(
        np.mean([(row[column] - row["actual_kg_ha"]) ** 2 for row in rows])
    )


def test_yield_model_outperforms_mean_baseline_on_holdout_year(spark, medium, panel):
    rows = collect_dicts(models.soy_yield_model(spark, medium))
    assert (
        len(rows) == panel.filter("ano = 2024 AND rendimento_kg_ha > 0").count() >= 500
    )
    assert all(0 < row["predicted_kg_ha"] < math.inf for row in rows)
    assert rmse(rows, "predicted_kg_ha") <= 0.9 * rmse(rows, "baseline_kg_ha")


def test_holdout_outcomes_do_not_leak_into_predictions(panel):
    outcome_columns = ["rendimento_kg_ha", "producao_t", "emissao_t"]
    perturbed_df = panel.withColumns(
        {
            name: expr(f"{name} * if(ano = 2024, 1 + codigo_ibge % 7, 1)")
            for name in outcome_columns
        }
    )
    assert_rows_equal(
        *(models.predict_yield(df).drop("actual_kg_ha") for df in (panel, perturbed_df))
    )


def test_predictions_are_null_without_training_data(panel):
    predictions_df = models.predict_yield(panel.filter("ano = 2024"))
    assert set(
        collect_sorted_tuples(predictions_df, "baseline_kg_ha", "predicted_kg_ha")
    ) == {(None, None)}


def test_clusters_are_compact_with_exact_centroid_distances(spark, medium):
    feature_columns = [component.column for component in SCORE_COMPONENTS]
    rows = run_duckdb_sql(
        medium,
        f"""FROM ({build_duckdb_query('municipal_panel')})
            WHERE ano = 2024 AND producao_t > 0 AND {' + '.join(feature_columns)} IS NOT NULL
            ORDER BY codigo_ibge""",
    )
    points = np.array([[row[name] for name in feature_columns] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = collect_sorted_tuples(models.municipality_clusters(spark, medium))
    codes, labels, distances = map(np.array, zip(*clusters))
    assert list(codes) == [row["codigo_ibge"] for row in rows] and set(labels) == set(
        range(5)
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (distances**2).sum() <= 0.7 * (points**2).sum()


def test_clusters_are_independent_of_row_order_and_partitioning(spark, scattered):
    rng = random.Random(8)
    rows = [(code, rng.random(), rng.random(), 3.0) for code in range(120)]
    schema = "codigo_ibge int, a double, b double, flat double"
    input_dfs = [
        create_df(spark, schema, rows),
        create_df(scattered, schema, rows[::-1]).repartition(5),
    ]
    assert_rows_equal(
        *(models.cluster_profiles(df, ["a", "b", "flat"], 5, 42) for df in input_dfs)
    )
    single_row_df = models.cluster_profiles(
        create_df(spark, schema, rows[:1]), ["a", "b"], 5, 42
    )
    assert collect_sorted_tuples(single_row_df) == [(0, 0, 0.0)]


def test_unconverged_kmeans_is_refit_until_labels_match_nearest_centroid(spark):
    points = np.random.default_rng(1).random((300, 2))
    rows = [(code, *point) for code, point in enumerate(points.tolist())]
    early_stop_config = models.KMeansConfig(
        iterations=1, tolerance=1.0, nearest_share=0.99
    )
    profiles_df = create_df(spark, "codigo_ibge int, a double, b double", rows)
    _, labels, _ = zip(
        *collect_sorted_tuples(
            models.cluster_profiles(profiles_df, ["a", "b"], 5, 42, early_stop_config)
        )
    )
    points, labels = points / points.std(axis=0), np.array(labels)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.99


def test_mild_wet_climate_ranks_above_dry_climate_with_partial_year_data(
    spark, tmp_path
):
    def make_municipality(code: int, state: str, longitude: float) -> dict:
        attributes = {
            "codigo_ibge": str(code),
            "municipio": "Name",
            "uf": state,
            "ano": 2020,
        }
        return attributes | {"longitude": longitude, "latitude": -20.0}

    def make_daily_rows(longitude: float, rain_mm: float, num_days: int) -> list[dict]:
        station = {
            "codigo_wmo": str(longitude),
            "longitude": longitude,
            "latitude": -20.0,
        }
        weather = {"temperatura_media_c": 24.0, "umidade_media_pct": 70.0}
        start_date = date(2020, 1, 1)
        return [
            {
                **station,
                **weather,
                "data": start_date + timedelta(offset),
                "precipitacao_total_mm": rain_mm,
            }
            for offset in range(num_days)
        ]

    municipalities = [
        make_municipality(1000001, "PR", -50),
        make_municipality(1000002, "MT", -60),
    ]
    municipalities.append(make_municipality(1000003, "MT", -70))
    daily_rows = make_daily_rows(-50, 4.4, num_days=200) + make_daily_rows(
        -60, 1.5, num_days=366
    )
    source = make_source(
        tmp_path,
        land_cover=municipalities,
        municipal_register=municipalities,
        weather_daily=daily_rows,
    )
    ratings_df = materialize(climate_favourability(spark, source))
    assert collect_sorted_tuples(
        ratings_df.filter("level = 'municipality'"), "codigo_ibge", "classe", "position"
    ) == [
        (1000001, "alta", 1),
        (1000002, "baixa", 2),
        (1000003, None, None),
    ]
    top_region_df = ratings_df.filter("level = 'region' AND position = 1")
    assert collect_sorted_tuples(top_region_df, "regiao", "score") == [("Sul", 100)]
    assert set(collect_sorted_tuples(ratings_df, "rain_records_left_out")) == {(0,)}
    strict_ratings_df = climate_favourability(spark, source, min_rain_days=201).filter(
        "level = 'region'"
    )
    assert collect_sorted_tuples(
        strict_ratings_df, "regiao", "rated_years", "rain_records_left_out"
    ) == [
        ("Centro-Oeste", 1, 1),
        ("Sul", 0, 1),
    ]
