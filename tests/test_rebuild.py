"""Tests for rebuilding daily station records from synthetic archives."""

from datetime import datetime

from safralake.plans.weather.rebuild import station_days
from safralake.plans.weather.station_files import read_station_blocks
from safralake.storage import materialize
from tests.support import (
    collect_plan_metrics,
    create_df,
    collect_sorted_tuples,
    build_zip_bytes,
)


def make_archive(
    path: str, modified_day: int, latitude: int, hourly_rainfall: list[str]
) -> tuple:
    header = f"UF:;RS\nCODIGO (WMO):;A\nLATITUDE:;{latitude}\nData;Hora;Precipitação\n"
    lines = "".join(
        f"2020/01/01;{hour:02d}:00;{mm}\n" for hour, mm in enumerate(hourly_rainfall)
    )
    return (
        path,
        2020,
        datetime(2025, 1, modified_day),
        build_zip_bytes({"a.csv": header + lines}),
    )


def test_readings_are_shuffled_once_without_file_names(scattered):
    archives_df = create_df(
        scattered,
        "caminho string, ano int, modificado_em timestamp_ntz, conteudo binary",
        [make_archive("z", 1, 7, ["1", "2", "4"]), make_archive("a", 2, 8, ["8", ""])]
        + [make_archive("b", 2, 9, ["16"])],
    )
    suspect_files_df = create_df(
        scattered, "caminho string, arquivo string", [("other", "a.csv")]
    )
    daily_df = station_days(
        materialize(read_station_blocks(archives_df)), archives_df, suspect_files_df
    )
    exchanges = collect_plan_metrics(daily_df, "ShuffleExchangeExec")
    [readings_exchange] = [
        node_text for node_text, _ in exchanges if "data#" in node_text
    ]
    assert "caminho#" not in readings_exchange and "arquivo#" not in readings_exchange
    assert collect_sorted_tuples(
        daily_df, "codigo_wmo", "precipitacao_total_mm", "latitude"
    ) == [("A", 20, 7)]


def make_archive_from_lines(
    path: str | None, modified_day: int, station: str, lines: list[str]
) -> tuple:
    header = f"UF:;RS\nCODIGO (WMO):;{station}\nLATITUDE:;{modified_day}\nData;Hora;Precipitação\n"
    return (
        path,
        2020,
        datetime(2025, 1, modified_day),
        build_zip_bytes({"a.csv": header + "\n".join(lines)}),
    )


def run_station_days_rebuild(spark, rows: list[tuple]):
    schema = "caminho string, ano int, modificado_em timestamp_ntz, conteudo binary"
    archives_df = create_df(spark, schema, rows)
    suspect_files_df = create_df(
        spark, "caminho string, arquivo string", [("stuck", "a.csv")]
    )
    return station_days(
        materialize(read_station_blocks(archives_df)), archives_df, suspect_files_df
    )


def test_shuffles_only_files_and_readings_of_overlapping_days(scattered):
    week_lines = [
        f"2020/01/0{day};{hour:02d}:00;1" for day in range(1, 8) for hour in range(24)
    ]
    archives = [
        make_archive_from_lines(station, 1, station, week_lines) for station in "ABC"
    ]
    daily_df = run_station_days_rebuild(
        scattered,
        [*archives, make_archive_from_lines("fix", 2, "A", ["2020/01/02;05:00;7"])],
    )
    exchanges = collect_plan_metrics(daily_df, "ShuffleExchangeExec")
    for column, expected_count in ("block#", 2), ("hora#", 25):
        [metrics] = [metrics for node_text, metrics in exchanges if column in node_text]
        assert metrics["shuffleRecordsWritten"] == expected_count
    assert collect_sorted_tuples(daily_df, "precipitacao_total_mm") == [(24,)] * 20 + [
        (30,)
    ]


def test_handles_duplicate_hours_stuck_gauges_and_null_keys(scattered):
    duplicate_archive = make_archive_from_lines("twice", 1, "B", ["2020/01/01;00:00;3"])
    dirty_lines = [
        "2020/01/01;00:00;1",
        "2020/01/01;00:00;2",
        "2020/01/02;00:00;-1",
        "x;01:00;5",
    ]
    daily_df = run_station_days_rebuild(
        scattered,
        [
            make_archive_from_lines("odd", 1, "A", [*dirty_lines, "2020/01/02;;5"]),
            *[duplicate_archive, duplicate_archive],
            make_archive_from_lines(
                "earlier", 1, "C", ["2020/01/01;00:00;4", "2020/01/01;01:00;8"]
            ),
            make_archive_from_lines(
                "stuck", 2, "C", ["2020/01/01;01:00;0", "2020/01/02;00:00;0"]
            ),
            make_archive_from_lines("no_station", 1, "", dirty_lines),
            make_archive_from_lines(None, 1, "D", dirty_lines),
            make_archive_from_lines("empty", 1, "E", []),
        ],
    )
    actual_df = daily_df.selectExpr(
        "codigo_wmo", "day(data)", "precipitacao_total_mm", "latitude"
    )
    assert collect_sorted_tuples(actual_df) == [
        ("A", 1, 2, 1),
        ("A", 2, None, 1),
        ("B", 1, 3, 1),
        ("C", 1, 4, 2),
        ("C", 2, None, 2),
    ]
