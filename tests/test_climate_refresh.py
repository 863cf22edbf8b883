"""Test that an incremental climate fact refresh matches a full rebuild from corrected daily data."""

from datetime import date, datetime

import pytest

from safralake.plans.star.climate import CLIMATE_COLUMNS
from safralake.plans.star.refresh import (
    ClimateStore,
    climate_fact_refresh,
    compare_climate,
)
from safralake.plans.weather.daily_files import (
    PendingFiles,
    apply_corrections,
    with_correction_defaults,
)
from safralake.sources.inputs import read_csv_files
from safralake.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_rows_equal,
    collect_plan_metrics,
    make_source,
    run_oracle_query,
    read_input_rows,
    collect_sorted_tuples,
    write_files,
)


def build_corrected_days(source: str) -> list[dict]:
    modified_at = {
        row["caminho"]: row["modificado_em"]
        for row in read_input_rows(source, "station_day_files")
    }
    corrections = run_oracle_query(source, "daily_files_ingest")
    corrections.sort(
        key=lambda row: (modified_at[row["caminho"]], row["caminho"], row["row_no"])
    )
    latest_by_key = {(row["codigo_wmo"], row["data"]): row for row in corrections}
    latest_by_key = {key: row for key, row in latest_by_key.items() if None not in key}
    daily_rows = read_input_rows(source, "weather_daily")
    return [
        *latest_by_key.values(),
        *(d for d in daily_rows if (d["codigo_wmo"], d["data"]) not in latest_by_key),
    ]


def values(source: str) -> dict[tuple, tuple]:
    return {
        (row["codigo_ibge"], row["ano"], name): (row[column], row[f"origem_{name}"])
        for row in run_oracle_query(source, "climate_fact")
        for name, column in CLIMATE_COLUMNS.items()
    }


def change(old: tuple, new: tuple) -> str:
    if None in (old[0], new[0]):
        return "unchanged" if old == new else "added" if old[0] is None else "removed"
    return "revised" if old[1] != new[1] or abs(old[0] - new[0]) > 1e-6 else "unchanged"


def test_incremental_refresh_matches_full_rebuild(spark, small, tmp_path):
    tables = {name: read_input_rows(small, name) for name in INPUT_SCHEMAS}
    old = values(small)
    new = values(
        make_source(tmp_path, **tables | {"weather_daily": build_corrected_days(small)})
    )
    actual_df = climate_fact_refresh(spark, small)
    expected_rows = [
        (*key, *old[key], *new[key], change(old[key], new[key])) for key in old
    ]
    assert_rows_equal(
        actual_df, [dict(zip(actual_df.columns, row)) for row in expected_rows]
    )
    assert {"revised", "unchanged"} <= {row[-1] for row in expected_rows}


def test_interrupted_out_of_order_refresh_rewrites_only_affected_years(
    spark, tmp_path, monkeypatch
):
    square = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
    boundary = {
        "cd_mun": "1000001",
        "nm_mun": "Um",
        "sigla_uf": "RS",
        "geometry": square,
    }
    base_row = {
        "codigo_wmo": "A",
        "uf": "RS",
        "regiao": "S",
        "latitude": 0.5,
        "longitude": 0.5,
    }
    base_row |= {"precipitacao_total_mm": 1.0, "temperatura_media_c": 20.0}
    daily_rows = [base_row | {"data": date(year, 1, 1)} for year in (2019, 2020)]
    source = make_source(
        tmp_path / "raw", municipal_boundaries=[boundary], weather_daily=daily_rows
    )
    store = ClimateStore(spark, f"{tmp_path}/store", 2).create_if_absent(source)
    files_2019 = set(tmp_path.glob("store/*/*=2019/**/*.parquet"))

    def refresh_with_file(file_name: str, modified_day: int, line: str) -> list[int]:
        header = "codigo_wmo,uf,regiao,latitude,longitude,data,precipitacao_total_mm"
        content = f"{header},umidade_media_pct\nA,RS,S,0.5,0.5,{line}".encode()
        file = {
            "caminho": file_name,
            "conteudo": content,
            "modificado_em": datetime(2025, 1, modified_day),
        }
        write_files(tmp_path / "sent/station_day_files", [file])
        return store.refresh(
            read_csv_files(spark, f"{tmp_path}/sent", "station_day_files")
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PendingFiles, "mark_applied", raise_interrupted)
        refresh_with_file("newer.csv", 2, "2020-01-01,5,80")
    assert refresh_with_file("older.csv", 1, "2020-01-01,9,10") == [2020]
    assert refresh_with_file("before_the_study.csv", 3, "2001-01-01,9,10") == []

    columns = ["ano", "variavel", "old_value", "new_value", "change"]
    expected = [
        (2020, "precipitacao", 1, 5, "revised"),
        (2020, "temperatura", 20, None, "removed"),
        (2020, "umidade", None, 80, "added"),
    ]
    diff_df = compare_climate(store.uncorrected(), store.fact())
    assert (
        collect_sorted_tuples(diff_df.filter("change != 'unchanged'"), *columns)
        == expected
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/store/changes"), *columns)
        == expected
    )
    assert (
        len(files_2019) > 1
        and set(tmp_path.glob("store/*/*=2019/**/*.parquet")) == files_2019
    )


def test_upsert_does_not_shuffle_uncorrected_rows(scattered):
    key_exprs = [
        "string(id DIV 100) AS codigo_wmo",
        "DATE '2020-01-01' + int(id % 100) AS data",
    ]
    existing_df = with_correction_defaults(
        scattered.range(5000).selectExpr(*key_exprs, "1 AS rain")
    )
    corrections_df = with_correction_defaults(
        scattered.range(4999, 5001).selectExpr(*key_exprs, "2 AS rain")
    )
    merged_df = apply_corrections(existing_df, corrections_df.drop("action"))
    exchanges = collect_plan_metrics(merged_df, "ShuffleExchangeExec")
    assert sum(metrics["shuffleRecordsWritten"] for _, metrics in exchanges) < 50
    action_counts_df = merged_df.groupBy("action", "rain").count()
    assert collect_sorted_tuples(action_counts_df) == [
        ("inserted", 2, 1),
        ("kept", 1, 4999),
        ("updated", 2, 1),
    ]
