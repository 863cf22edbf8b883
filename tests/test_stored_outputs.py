"""Test the outputs written by batch jobs, including after reruns and interruptions."""

import shutil
from datetime import date, datetime
from operator import itemgetter

import pytest

from safralake.oracles import build_duckdb_query
from safralake.plans.crops.layers import crop_layers
from safralake.plans.emissions import inventory
from safralake.plans.emissions.inventory import emission_long_store
from safralake.plans.emissions.soy import soy_emission_slice, soy_slice_column_profile
from safralake.plans.insights.kpis import sliced_kpis
from safralake.plans.insights.panel import municipal_panel
from safralake.plans.insights.slices import Slice
from safralake.plans.segments.export import segment_export
from safralake.plans.soil.layers import soil_layers
from safralake.plans.star import build, facts
from safralake.plans.star.schema import FATO_CLIMA
from safralake.plans.weather.daily_files import (
    daily_corrections_upsert,
    daily_files_ingest,
)
from safralake.sources.sinks import read_segment, write_table
from tests.support import (
    append_input_rows,
    assert_rows_equal,
    collect_plan_metrics,
    run_oracle_query,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
)


def read(spark, base_dir, name):
    return spark.read.parquet(f"{base_dir}/{name}")


def make_report_rows(file_name: str, *lines: str) -> list[dict]:
    return [
        {"arquivo": file_name, "linha": n, "texto": line}
        for n, line in enumerate(lines)
    ]


def make_data_line(
    code: str, label: str, cane_2018: str, soy_2024: str, fields: int = 16
) -> str:
    return ";".join([code, label, cane_2018, *["-"] * 12, soy_2024, "9"][:fields])


def test_crop_layers_keep_first_values_and_report_rule_violations(spark, tmp_path):
    first_report = make_report_rows(
        "a.csv",
        make_data_line("1000001", "Before Any Block (MT)", "1", "1"),
        '"Variável - Área plantada (Hectares)"',
        make_data_line("1000001", '"Foz; ""Sul"" (MT)"', "5", "X"),
        make_data_line("1000001", '"Foz; ""Sul"" (MT)"', "6", "200", fields=17),
        make_data_line("1000002", "Short Line (MT)", "1", "1", fields=15),
        make_data_line("100003", "Short Code (MT)", "1", "1"),
        make_data_line("1000004", "No State", "1", "1"),
        make_data_line("1000005", "Unknown (ZZ)", "...", "-3"),
    )
    second_report = make_report_rows(
        "b.csv",
        '\ufeff"Variável - Área colhida (Hectares)"',
        make_data_line("1000001", '"Foz; ""Sul"" (MT)"', "12,5", " 150 "),
        '"Variável - Área plantada (Hectares)"',
        make_data_line("1000001", '"Foz; ""Sul"" (MT)"', "7", "999"),
    )
    append_input_rows(tmp_path, "crop_report", second_report + first_report)
    output = tmp_path / "output"
    processed_df = crop_layers(spark, str(tmp_path), output)
    assert collect_sorted_tuples(
        processed_df, "municipio", "ano", "area_plantada_ha", "aproveitamento_area_pct"
    ) == [
        ('Foz; "Sul"', 2018, 5, None),
        ('Foz; "Sul"', 2024, 200, 75),
        ("Unknown", 2024, -3, None),
    ]
    assert_rows_equal(read(spark, output, "curated"), processed_df.filter("ano = 2024"))
    failed_df = read(spark, output, "findings").filter("NOT passed")
    assert collect_sorted_tuples(failed_df, "rule") == [
        ("crop_set",),
        ("keys_filled",),
        ("non_negative",),
    ]


def test_soil_layers_differ_only_in_region_names(spark, tiny, tmp_path):
    curated_df = soil_layers(spark, tiny, tmp_path)
    processed_df = read(spark, tmp_path, "processed")
    assert_rows_equal(processed_df.drop("regiao"), curated_df.drop("regiao"))
    assert ("S",) in collect_sorted_tuples(processed_df, "regiao") and (
        "Sul",
    ) in collect_sorted_tuples(curated_df, "regiao")
    assert read(spark, tmp_path, "findings").count() == 6


def test_soy_slice_exports_full_and_clean_versions(spark, small, tmp_path):
    clean_df = soy_emission_slice(spark, small, tmp_path, file_format="csv")
    assert_rows_equal(clean_df, run_oracle_query(small, "soy_emission_slice"))
    full_df = spark.read.csv(f"{tmp_path}/full", header=True, escape='"')
    assert (
        full_df.count()
        == len(run_oracle_query(small, "full_soy_slice"))
        > clean_df.count()
    )


def test_soy_slice_is_written_without_constant_columns(spark, tiny, tmp_path):
    profile_df = soy_slice_column_profile(spark, tiny, tmp_path)
    constant_flags = dict(
        collect_sorted_tuples(profile_df, "column_name", "is_constant")
    )
    written_columns = read(spark, tmp_path, "slice").columns
    assert constant_flags["produto_ou_sistema"]
    assert all(
        (name in written_columns) != is_constant
        for name, is_constant in constant_flags.items()
    )


def test_segment_export_writes_source_rows_and_manifest(spark, tiny, tmp_path):
    segment_export(spark, tiny, tmp_path)
    assert_rows_equal(
        read_segment(spark, f"{tmp_path}/emissoes", "Agropecuária"),
        run_duckdb_sql(
            tiny, "FROM emission_inventory WHERE setor_de_emissao = 'Agropecuária'"
        ),
    )
    manifest = collect_dicts(read(spark, tmp_path, "manifest"))
    assert len(manifest) == 7 and all(
        row["source"] and row["criterion"] for row in manifest
    )


def make_day_file(path: str, modified_day: int, *lines: str) -> dict:
    text = "\ufeffprecipitacao_total_mm,extra,data,codigo_wmo\r\n" + "\r\n".join(lines)
    return {
        "caminho": path,
        "modificado_em": datetime(2025, 1, modified_day),
        "conteudo": text.encode(),
    }


DAY_FILES = [
    make_day_file(
        "sul/b.csv", 1, "1,x,2020-01-01,A", "2,x,2020-01-02,A", "3,x,2020-02-30,A"
    ),
    make_day_file(
        "sul/a.csv",
        2,
        "4,,2020-01-01,A",
        "",
        '"",,2020-01-01,"A"',
        "5,,2020-01-02,A",
        "6",
    ),
]


def test_daily_files_ingest_reports_invalid_rows(spark, tmp_path):
    append_input_rows(tmp_path, "station_day_files", DAY_FILES)
    assert daily_files_ingest(spark, str(tmp_path), tmp_path / "output").count() == 7
    violations = dict(
        collect_sorted_tuples(
            read(spark, tmp_path, "output/findings"), "rule", "violations"
        )
    )
    assert violations == {"valid_date": 2, "station_filled": 1, "coordinates_filled": 7}


@pytest.mark.parametrize("arrivals", [[0, 1], [1, 0, 1]])
def test_corrections_upsert_is_order_independent_and_idempotent(
    spark, tmp_path, arrivals
):
    days = [
        date(2020, 1, 1),
        date(2020, 1, 1),
        date(2020, 1, 3),
        date(2020, 1, 3),
        None,
    ]
    daily_rows = [
        {"codigo_wmo": "A", "data": day, "precipitacao_total_mm": 9.0} for day in days
    ]
    for run_index, file_index in enumerate(arrivals):
        source = tmp_path / f"run{run_index}"
        append_input_rows(source, "weather_daily", daily_rows)
        append_input_rows(source, "station_day_files", [DAY_FILES[file_index]])
        merged_df = daily_corrections_upsert(spark, str(source), tmp_path / "output")
    assert collect_sorted_tuples(
        merged_df, "data", "precipitacao_total_mm", "action", "caminho"
    ) == [
        (None, 9, "kept", None),
        (date(2020, 1, 1), None, "updated", "sul/a.csv"),
        (date(2020, 1, 2), 5, "inserted", "sul/a.csv"),
        (date(2020, 1, 3), 9, "kept", None),
        (date(2020, 1, 3), 9, "kept", None),
    ]


def test_corrections_upsert_tracks_source_changes_and_skips_applied_files(
    spark, tmp_path
):
    def run_upsert(source: str, *days: date) -> list[tuple]:
        append_input_rows(
            tmp_path / source,
            "weather_daily",
            [{"codigo_wmo": "A", "data": d} for d in days],
        )
        merged_df = daily_corrections_upsert(
            spark, str(tmp_path / source), tmp_path / "output"
        )
        return collect_sorted_tuples(merged_df, "data", "action")

    def list_files() -> set:
        return set(tmp_path.glob("output/weather_daily/ano=*/*/*.parquet"))

    old_day, day1, day2, day3 = date(2019, 1, 1), *(
        date(2020, 1, day) for day in (1, 2, 3)
    )
    for source in "growing", "shrunk":
        append_input_rows(tmp_path / source, "station_day_files", DAY_FILES[:1])
    assert run_upsert("growing", old_day) == [
        (old_day, "kept"),
        (day1, "inserted"),
        (day2, "inserted"),
    ]
    unchanged_files = {file for file in list_files() if "ano=2019" in str(file)}
    expected = [
        (old_day, "kept"),
        (day1, "updated"),
        (day2, "inserted"),
        (day3, "kept"),
    ]
    assert (
        run_upsert("growing", day1, day3) == expected and unchanged_files < list_files()
    )
    unchanged_files = list_files()
    assert run_upsert("growing") == expected and list_files() == unchanged_files
    assert run_upsert("shrunk", day3) == [
        (day1, "inserted"),
        (day2, "inserted"),
        (day3, "kept"),
    ]
    assert read(spark, tmp_path, "output/set_aside").count() == 1


def test_long_store_writes_one_file_per_small_partition(scattered, tmp_path):
    for _ in range(3):
        append_input_rows(
            tmp_path, "emission_inventory", [{"fonte": "ar6", "y2020": "1"}]
        )
    emission_long_store(scattered, str(tmp_path), tmp_path / "output")
    assert len(list(tmp_path.glob("output/emissions_long/*/*/*.parquet"))) == 55


def test_long_store_shuffles_rows_before_unpivoting(scattered, tmp_path, monkeypatch):
    exchanges = []

    def write_table_spy(df, *args, **kwargs):
        exchanges.extend(collect_plan_metrics(df, "ShuffleExchangeExec"))
        return write_table(df, *args, **kwargs)

    monkeypatch.setattr(inventory, "write_table", write_table_spy)
    append_input_rows(
        tmp_path, "emission_inventory", [{"fonte": "ar6", "y2020": "1"}] * 3
    )
    summary_df = emission_long_store(scattered, str(tmp_path))
    assert collect_sorted_tuples(
        summary_df.filter("status = 'number'"), "ano", "cells", "total_t"
    ) == [(2020, 3, 3)]
    assert sum(metrics["shuffleRecordsWritten"] for _, metrics in exchanges) == 3


def test_emission_fact_has_unique_positive_ids(scattered, small):
    rows = collect_dicts(facts.emission_fact(scattered, small))
    ids = [row.pop("id_emissao") for row in rows]
    assert len(set(ids)) == len(ids) and min(ids) > 0
    assert_rows_equal(rows, run_oracle_query(small, "soy_emissions_by_code"))


def test_interrupted_build_resumes_with_only_missing_tables(
    spark, small, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "build_cover_fact", interrupt)
        build.star_build(spark, small, tmp_path)
    [version_dir] = tmp_path.glob("edition-*")
    written_files = sorted(version_dir.glob("star/**/*.parquet"))
    missing_tables = [
        t.name
        for t in build.STAR_TABLES
        if not (version_dir / "star" / t.name).exists()
    ]
    assert missing_tables == ["fato_cobertura"]
    with pytest.raises(FileNotFoundError):
        build.read_star(spark, str(tmp_path))

    summary_df = build.star_build(spark, small, tmp_path, catalog_database="built")
    assert_rows_equal(summary_df, run_oracle_query(small, "star_build"))
    assert set(written_files) < set(version_dir.glob("star/**/*.parquet"))
    star = build.read_star(spark, str(tmp_path))
    for table in build.STAR_TABLES:
        stored_df = spark.read.parquet(
            f"{version_dir}/star/{table.name}", recursiveFileLookup=True
        )
        non_partition_fields = [
            field
            for field in table.schema
            if not (table.foreign_key and field.name == "ano")
        ]
        assert stored_df.drop("refusal").schema.fields == non_partition_fields
        assert star[table.name].schema == table.schema
    assert_rows_equal(spark.table("built.fato_cobertura"), star["fato_cobertura"])
    long_names_sql = f"FROM ({build_duckdb_query('municipality_dimension')}) WHERE length(municipio) > 100"
    assert_rows_equal(
        read(spark, version_dir, "quarantine/dim_municipio").select(
            "municipio", "reason"
        ),
        run_duckdb_sql(small, f"SELECT municipio, 'length' AS reason {long_names_sql}"),
    )
    assert ("foreign_key",) in collect_sorted_tuples(
        read(spark, version_dir, "quarantine/fato_clima"), "reason"
    )


@pytest.fixture(scope="module")
def built_star(spark, tiny, tmp_path_factory) -> str:
    star_dir = str(tmp_path_factory.mktemp("star"))
    build.star_build(spark, tiny, star_dir)
    return star_dir


def test_panel_from_star_matches_panel_from_raw_inputs(spark, tiny, built_star):
    sort_key = itemgetter("codigo_ibge", "ano")
    from_star = sorted(collect_dicts(municipal_panel(spark, built_star)), key=sort_key)
    from_raw = sorted(run_oracle_query(tiny, "municipal_panel"), key=sort_key)
    assert from_star == [pytest.approx(row, abs=0.02) for row in from_raw]


def test_sliced_kpis_accept_custom_scenarios(spark, tiny, built_star):
    municipality = run_oracle_query(tiny, "municipality_dimension")[0]
    scenarios = {
        "one": Slice(
            codigo_ibge=[municipality["codigo_ibge"]],
            uf=[municipality["uf"]],
            ano=[2019, 2020],
        ),
        "none": Slice(regiao=["Norte"], classe_solo=["alto"]),
    }
    kpis_df = sliced_kpis(spark, built_star, scenarios)
    assert collect_sorted_tuples(kpis_df, "scenario", "municipalities") == [
        ("none", 0),
        ("one", 1),
    ]


def test_fingerprint_changes_when_inputs_change(spark, tiny, tmp_path):
    shutil.copy(f"{tiny}/soil_carbon.parquet", tmp_path)
    table_names = ["soil_carbon", "land_cover"]
    append_input_rows(tmp_path, "land_cover", [])
    fingerprint = build.compute_input_fingerprint(spark, str(tmp_path), table_names)
    assert (
        build.compute_input_fingerprint(spark, str(tmp_path), table_names)
        == fingerprint
    )
    append_input_rows(tmp_path, "land_cover", [])
    assert (
        build.compute_input_fingerprint(spark, str(tmp_path), table_names)
        != fingerprint
    )
