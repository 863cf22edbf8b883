"""Tests for the weather jobs, using stations on the equator in and around three adjacent square municipalities."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from safralake.plans.insights.slices import Slice
from safralake.plans.star.climate import find_inconsistent_rows
from tests.support import build_zip_bytes
from tests.worked.rows import assert_df_rows, make_square_municipality, make_station_day

A, B, C, D = 1000001, 1000002, 1000003, 1000004
KM_PER_DEGREE = 6371 * math.pi / 180
JAN1 = date(2020, 1, 1)
JAN2 = date(2020, 1, 2)
JAN9 = date(2020, 1, 9)
MAR1 = date(2020, 3, 1)
NEXT_YEAR = date(2021, 1, 1)


def hourly(
    day: date,
    hour: str,
    precipitation: str,
    temperature: float | None,
    arrival: int = 1,
) -> dict:
    reading = {"precipitacao_mm": precipitation, "temperatura_c": temperature}
    file_metadata = {"arquivo": "a.csv", "recebido_em": datetime(2021, 1, arrival)}
    return {"codigo_wmo": "W", "data": day, "hora_utc": hour} | reading | file_metadata


def make_archive(name: str, modified_day: int, **members: tuple[str, str]) -> dict:
    header = "UF:;PR\nCODIGO (WMO):;{}\nLATITUDE:;0\nLONGITUDE:;{}\n"
    header += "Data;Hora;Precipitação;Temperatura\n"
    csv_files = {
        f"{code}.csv": header.format(code, longitude) + body
        for code, (longitude, body) in members.items()
    }
    file_metadata = {
        "caminho": f"2020/{name}",
        "ano": 2020,
        "modificado_em": datetime(2021, 1, modified_day),
    }
    return file_metadata | {
        "conteudo": build_zip_bytes(csv_files) if csv_files else b"not an archive"
    }


TABLES = {
    "municipal_boundaries": [
        make_square_municipality(A, "Alto", "PR", 0),
        make_square_municipality(A, "Alto", "PR", 0),
        make_square_municipality(B, "Baixo", "PR", 1),
        make_square_municipality(C, "Campo", "MT", 2),
        make_square_municipality(D, "Dunas", "MT", 3) | {"geometry": None},
    ],
    "municipal_register": [
        {"codigo_ibge": str(code), "latitude": 0.0, "longitude": longitude}
        for code, longitude in {A: 0.5, B: 1.0, C: 2.5}.items()
    ],
    "weather_daily": [
        make_station_day("W", JAN1, 0.5, rain=5, warmth=20, humidity=70, choveu="sim"),
        make_station_day("W", JAN1, 0.5, rain=5, warmth=20, humidity=70, choveu="sim"),
        make_station_day("W", MAR1, 1.5, rain=0, warmth=26, choveu="Sim"),
        make_station_day("X", JAN2, 2.5, rain=110, warmth=float("nan"), choveu="sim"),
        make_station_day("X", JAN9, 2.5, warmth=-0.1),
        make_station_day("Y", NEXT_YEAR, 1.0, warmth=15, choveu="sim"),
        make_station_day(None, None, None, rain=5, uf=None),
    ],
    "weather_hourly": [
        hourly(JAN1, "0000 UTC", "9", 10),
        hourly(JAN1, "00:00", "-9999", 12, arrival=2),
        hourly(JAN1, "01:00", "0", 18),
        hourly(JAN2, "00:00", "1.5", 30),
        hourly(JAN2, "2400 UTC", "7", 50),
    ],
    "station_day_files": [
        {"caminho": "sul/a.csv", "conteudo": b"\n"},
        {"caminho": "sul/b.csv", "conteudo": b"x,y\r\n1,2\r\n\r\n"},
        {"caminho": "sul/c.csv", "conteudo": b"y,x"},
        {"caminho": "sul/d.csv", "conteudo": b"z,x,w"},
    ],
    "station_archives": [
        make_archive(
            "b.zip", 1, W=("0,5", "2020/01/01;00:00;9;10\n2020/01/01;01:00;-2;30\n")
        ),
        make_archive(
            "a.zip", 2, W=("0,5", "2020/01/01;00:00;1,5;\n2020/01/02;00:00;2;20\n" * 2)
        ),
        make_archive("c.zip", 1, X=("1,5", "2020/01/01;00:00;0;15\n" * 5000)),
        make_archive("d.zip", 1),
    ],
}


def test_boundary_checks_count_duplicates_and_missing_geometries(run):
    assert_df_rows(
        run("boundary_checks"),
        ("PR", 3, 2, 1, 0, 0, 15, 0, 2, -0.5, 0.5),
        ("MT", 2, 2, 0, 1, 0, 5, 2, 3, -0.5, 0.5),
    )


def test_station_location_uses_median_coordinates_and_boundary_points_are_unmatched(
    run,
):
    assert_df_rows(
        run("station_year_locations"),
        ("W", 2020, "PR", "S", 0, 0.5, 3, JAN1, MAR1, str(A), "Alto", "PR", "ok"),
        (
            "X",
            2020,
            "PR",
            "S",
            0,
            2.5,
            2,
            JAN2,
            JAN9,
            str(C),
            "Campo",
            "MT",
            "uf_divergente",
        ),
        (
            "Y",
            2021,
            "PR",
            "S",
            0,
            1,
            1,
            NEXT_YEAR,
            NEXT_YEAR,
            None,
            None,
            None,
            "uf_divergente",
        ),
    )


def test_unmatched_station_also_counts_as_state_mismatch(run):
    assert_df_rows(
        run("station_match_coverage"), (2020, 2, 0, 1, 2, 50), (2021, 1, 1, 1, 0, 0)
    )


def test_detects_relocated_station(run):
    assert_df_rows(run("station_consistency"), ("W", 2, 1, 2))
    assert_df_rows(run("station_coordinate_drift"), (1, "W", 2, 0, 1, 1))
    assert_df_rows(
        run("station_location_history"),
        ("W", "PR", "S", 0, 0.5, JAN1, JAN1, 2, None, str(A), "Alto"),
        ("W", "PR", "S", 0, 1.5, MAR1, MAR1, 1, None, str(B), "Baixo"),
    )


def test_border_hops_start_only_from_confirmed_stations(run):
    assert_df_rows(
        run("station_border_hops").selectExpr("int(codigo_ibge)", "ano", "hops"),
        *[(A, 2020, 0), (B, 2020, 1), (C, 2020, 2), (D, 2020, None)],
        where="ano = 2020 OR hops IS NOT NULL",
    )


def test_annual_sums_default_to_zero_and_flags_are_case_sensitive(run):
    columns = (
        "codigo_wmo precipitacao_anual_mm temperatura_media_anual_c dias_com_chuva"
    )
    expected_rows = [("W", 10, 22, 2), ("X", 110, -0.1, 1), ("Y", 0, 15, 1)]
    assert_df_rows(run("station_year_climate"), *expected_rows, columns=columns)
    assert_df_rows(
        run("located_station_climate"),
        (str(A), *expected_rows[0]),
        columns=f"codigo_ibge {columns}",
    )


def test_idw_uses_inverse_squared_distance_weights(run):
    assert_df_rows(
        run("idw_climate_estimates"),
        *[
            (A, 10, 1, 0),
            (B, 20, 2, KM_PER_DEGREE / 2),
            (C, 110, 1, 0),
            (D, None, 0, None),
        ],
        columns="codigo_ibge valor stations nearest_km",
        where="ano = 2020 AND variavel = 'precipitacao'",
    )


def test_idw_holdout_error_is_null_for_single_station(run):
    assert_df_rows(
        run("idw_holdout_error"),
        *[
            (2020, "precipitacao", 2, 2, 100, 100),
            (2020, "temperatura", 2, 2, 22.1, 22.1),
        ],
        *[(2020, "umidade", 1, 0, None, None), (2021, "temperatura", 1, 0, None, None)],
    )


@pytest.fixture(scope="module")
def climate(run):
    return run("climate_fact")


def test_station_counts_are_null_when_rain_gauge_in_range_has_no_data(climate):
    observed = "observado"
    interpolated = "interpolado"
    assert_df_rows(
        climate,
        (
            A,
            2020,
            10,
            observed,
            1,
            None,
            22,
            observed,
            70,
            observed,
            3,
            "alta",
            observed,
        ),
        (
            B,
            2020,
            20,
            interpolated,
            None,
            2,
            19.79,
            interpolated,
            70,
            interpolated,
            1,
            "baixa",
            interpolated,
        ),
        (
            A,
            2021,
            None,
            None,
            None,
            None,
            15,
            interpolated,
            None,
            None,
            0,
            "incompleta",
            "misto",
        ),
        (D, 2020, *[None] * 8, 0, "incompleta", "sem_dado"),
        where=f"ano = 2020 AND codigo_ibge != {C} OR ano = 2021 AND codigo_ibge = {A}",
    )


@pytest.mark.parametrize(
    "column, fault",
    [
        (
            "numero_estacoes_idw_precipitacao",
            "nvl(numero_estacoes_idw_precipitacao, 0)",
        ),
        ("numero_estacoes_observadas_precipitacao", "int(NULL)"),
        ("origem_umidade", "'observado'"),
    ],
)
def test_climate_fact_validation_detects_inconsistent_rows(climate, column, fault):
    assert not find_inconsistent_rows(climate.withColumn(column, expr(fault))).isEmpty()


def test_reliability_filters_by_state_and_year(run):
    assert_df_rows(
        run("climate_reliability", within=Slice(uf="PR", ano=2020)),
        *[("PR", 2020, 3, "alta", 1, 50), ("PR", 2020, 1, "baixa", 1, 50)],
    )


def test_monthly_climate_uses_annual_station_location_and_unweighted_state_means(run):
    monthly_df = run("monthly_territory_climate")
    assert monthly_df.count() == (4 + 2) * 72
    assert_df_rows(
        monthly_df,
        *[
            (str(A), 1, 10, "observado"),
            (str(B), 1, 20, "interpolado"),
            ("PR", 1, 15, None),
        ],
        *[(str(C), 1, 110, "interpolado"), ("MT", 1, 110, None)],
        *[
            (str(A), 3, 0, "observado"),
            (str(B), 3, 0, "interpolado"),
            ("PR", 3, 0, None),
        ],
        *[(str(C), 3, 0, "interpolado"), ("MT", 3, 0, None)],
        columns="place mes precipitacao_mm origem_precipitacao",
        where="precipitacao_mm IS NOT NULL",
    )


def test_rebuild_keeps_latest_hourly_record_and_drops_stuck_gauge_readings(
    run, spark, tmp_path
):
    assert_df_rows(
        run("raw_climate_rebuild", output=tmp_path),
        (A, 2020, 3.5, "observado", 1, None, 25, "observado", None, None),
        (B, 2020, 3.5, "interpolado", None, 1, 15, "observado", None, None),
        where=f"ano = 2020 AND codigo_ibge < {C}",
    )
    assert_df_rows(
        spark.read.parquet(f"{tmp_path}/errors"), ("2020/d.zip", None, 2020, "not_zip")
    )
    assert_df_rows(
        spark.read.parquet(f"{tmp_path}/suspect_gauges"), ("X.csv",), columns="arquivo"
    )
    assert spark.read.parquet(f"{tmp_path}/station_days").count() == 3


def test_availability_includes_months_without_rows(run):
    assert_df_rows(
        run("weather_availability"),
        ("W", JAN1, 31, 1, 1, 1, 1, 100 / 31, 30),
        ("W", date(2020, 2, 1), 29, 0, 0, 0, 0, 0, 29),
        ("W", MAR1, 31, 1, 1, 1, 0, 0, 31),
        ("X", JAN1, 31, 2, 1, 1, 0, 0, 31),
        ("Y", NEXT_YEAR, 31, 1, 0, 1, 0, 0, 31),
    )


def test_periods_average_hourly_readings_and_corrections_replace_entire_row(run):
    assert_df_rows(
        run("climate_by_period"),
        ("day", "W", JAN1, 2, 0, 0, 15, 18, 12, None),
        ("day", "W", JAN2, 1, 1, 1.5, 30, 30, 30, None),
        ("month", "W", JAN1, 3, 1, 1.5, 20, 30, 12, None),
        ("year", "W", JAN1, 3, 1, 1.5, 20, 30, 12, None),
    )


def test_crosstab_treats_null_precipitation_as_no_rain(run):
    assert_df_rows(
        run("rain_flag_crosstab"),
        *[("sim", True, 3), ("sim", False, 1), ("Sim", False, 1), ("sim", None, 4)],
        *[("Sim", None, 1), (None, True, 3), (None, False, 2), (None, None, 5)],
    )


def test_rain_summary_excludes_null_grouping_keys(run):
    assert_df_rows(
        run("rain_summary"),
        ("year", 2020, None, 5, 2, 3, 110, 30),
        ("year", 2021, None, 1, 1, 0, None, None),
        ("state", None, "PR", 6, 3, 3, 110, 30),
    )


def test_wettest_days_break_ties_with_nulls_last(run):
    assert_df_rows(
        run("wettest_days"),
        *[(1, "X", 110), (2, "W", 5), (3, "W", 5), (4, None, 5), (5, "W", 0)],
        columns="position codigo_wmo precipitacao_total_mm",
    )


def test_box_plots_and_histograms(run):
    precipitation_col = "precipitacao_total_mm"
    expected_box_plot = ("PR", precipitation_col, 4, 3.75, 5, 31.25, 0, 5, 0, 1)
    assert_df_rows(
        run("weather_box_plots"),
        expected_box_plot,
        where=f"measure = '{precipitation_col}'",
    )
    assert_df_rows(
        run("weather_histograms"),
        *[(-5, 1, 20), (15, 1, 20), (20, 2, 40), (25, 1, 20)],
        columns="bin_start row_count share_pct",
        where="measure = 'temperatura_media_c'",
    )


def test_profiles_count_nan_as_missing_and_null_as_flag_value(run):
    assert_df_rows(
        run("daily_null_profile"),
        *[("temperatura_media_c", 7, 2, 200 / 7, 27), ("regiao", 7, 0, 0, 33)],
        where="column_name IN ('temperatura_media_c', 'regiao')",
    )
    expected_counts = [("choveu", "sim", 4), ("choveu", "Sim", 1), ("choveu", None, 2)]
    assert_df_rows(
        run("daily_flag_counts"), *expected_counts, where="column_name = 'choveu'"
    )


def test_duplicate_keys_are_compared_without_normalization(run):
    assert_df_rows(
        run("duplicate_key_histogram"),
        *[("daily_row", 1, 5, 0), ("daily_row", 2, 1, 1), ("hourly_key", 1, 5, 0)],
        *[("daily_key", 1, 5, 0), ("daily_key", 2, 1, 1)],
    )


def test_file_audit_reports_reordered_header_as_schema_drift(run):
    assert_df_rows(
        run("daily_file_audit"),
        ("sul/a.csv", "sul", 1, 0, 0, "unreadable", None, None),
        ("sul/b.csv", "sul", 12, 1, 2, "ok", "", ""),
        ("sul/c.csv", "sul", 3, 0, 2, "drift", "", ""),
        ("sul/d.csv", "sul", 5, 0, 3, "drift", "y", "w,z"),
    )
