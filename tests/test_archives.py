"""Test raw archive ingestion against a line-by-line reference parser in plain Python."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime

import pytest

from safralake.domain import STUDY_STATES
from safralake.plans.weather import rain, station_files
from safralake.sources.archives import read_csv_members
from safralake.sources.inputs import read_archives, read_input
from safralake.sources.task_files import is_pyarrow_accessible
from safralake.streaming.archives import stream_archive_audit
from tests.support import (
    append_input_rows,
    assert_rows_equal,
    create_df,
    run_oracle_query,
    reference_slugify,
    read_input_rows,
    collect_sorted_tuples,
    write_files,
    build_zip_bytes,
)

PREAMBLE = "UF:;SP\nnote\nREGIÃO:;CO\r\nUF:; MT \nCODIGO (WMO):;Z001\nESTAÇÃO:;A;B\nLATITUDE:;\n"
HEADER = "Data;Hora UTC;TEMPERATURA (°C);PRECIPITAÇÃO TOTAL (mm);PRECIPITAÇÃO RESERVA\n"
BODY = (
    "2019/01/01;0000 UTC;21,5;0;7\n2019-01-01; 01:00 ;-9999;,5;7\n \r\n"
    "2019/02/30;2400 UTC;x;-9990\n2019/01/01;0300 UTC;20;-9989\n2019/01/01\nUF:;RS"
)


def make_edge_case_archives() -> list[dict]:
    """Build synthetic archives, some of them deliberately corrupted."""
    zero_rain_line = "2019/01/01;0000 UTC;20;0\n"
    members = {
        "2019/": "",
        "notes.txt": PREAMBLE + HEADER,
        "broken.csv": PREAMBLE + HEADER + zero_rain_line * 99 + "MARK",
        "odd.CSV": PREAMBLE + HEADER + BODY,
        "only_header.csv": PREAMBLE + HEADER.strip(),
        "empty.csv": "",
        "header_on_line_20.csv": PREAMBLE + "\n" * 12 + HEADER + zero_rain_line,
        "header_on_line_21.csv": PREAMBLE + "\n" * 13 + HEADER + zero_rain_line,
        "no_rain_column.csv": PREAMBLE + "Data;Hora\n" + zero_rain_line,
        "no_preamble.csv": HEADER + zero_rain_line,
        "nearly_stuck.csv": "UF;PR\n"
        + HEADER
        + zero_rain_line * 4999
        + "2019/01/01;;;\n",
        "stuck.csv": "UF;PR\ncodigo wmo;Z002\n" + HEADER + zero_rain_line * 5000,
    }
    archive = build_zip_bytes(members, zipfile.ZIP_STORED).replace(b"MARK", b"MURK")
    contents = {
        "odd": archive,
        "cut.zip": archive[:500],
        "0.zip": b"",
        "bare.zip": build_zip_bytes({}),
    }
    return [
        {"caminho": f"2018/{name}", "ano": 2018, "conteudo": content}
        for name, content in contents.items()
    ]


@pytest.fixture(scope="module")
def source(small, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("archives")
    for name in ("station_archives", "weather_hourly", "weather_daily"):
        append_input_rows(source_dir, name, read_input_rows(small, name))
    append_input_rows(source_dir, "station_archives", make_edge_case_archives())
    return str(source_dir)


def parse_measurement(
    fields: list[str], header: list[str], keyword: str
) -> float | None:
    column_index = next(
        (i for i, name in enumerate(header) if keyword in name), len(fields)
    )
    text = fields[column_index].replace(",", ".") if column_index < len(fields) else ""
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
    return float(text) if is_number and float(text) > -9990 else None


def try_parse_datetime(text: str, *formats: str) -> datetime | None:
    for fmt in formats:
        try:
            if (parsed := datetime.strptime(text, fmt)).strftime(fmt) == text:
                return parsed
        except ValueError:
            continue
    return None


def parse_archive_member(lines: list[str]) -> tuple[dict, list[dict]] | None:
    for header_index, line in enumerate(lines[:20]):
        if line.lower().startswith("data;") and "precipitacao" in reference_slugify(
            line
        ):
            break
    else:
        return None
    pairs = [entry.split(";", 1) for entry in lines[:header_index] if ";" in entry]
    preamble = {reference_slugify(key): value.strip() for key, value in pairs}
    metadata = {
        name: preamble.get(name) for name in station_files.STATION_METADATA_COLUMNS
    }
    header = [reference_slugify(name) for name in line.split(";")]
    readings = []
    for line_index, text in enumerate(lines):
        if line_index > header_index and text:
            fields = [field.strip() for field in text.split(";")]
            day = try_parse_datetime(fields[0], "%Y/%m/%d", "%Y-%m-%d")
            hour = try_parse_datetime("".join(fields[1:2]), "%H00 UTC", "%H:00")
            readings.append(
                {
                    "linha": line_index,
                    "data": day and day.date(),
                    "hora": hour and hour.hour,
                }
                | {
                    name: parse_measurement(fields, header, kw)
                    for name, kw in station_files.SENSOR_KEYWORDS.items()
                }
            )
    return {"linha_cabecalho": header_index, **metadata}, readings


@pytest.fixture(scope="module")
def expected(source) -> dict[str, list[dict]]:
    tables = defaultdict(list)
    for file in read_input_rows(source, "station_archives"):
        archive_key = {"caminho": file["caminho"], "ano": file["ano"]}
        inventory_row = archive_key | {"size_bytes": len(file["conteudo"])}
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["conteudo"]))
        except zipfile.BadZipFile:
            tables["errors"].append(archive_key | {"arquivo": None, "erro": "not_zip"})
            null_counts = {"members": None, "csv_members": None}
            tables["files"].append(inventory_row | {"is_zip": False} | null_counts)
            continue
        csv_names = [
            name for name in archive.namelist() if name.lower().endswith(".csv")
        ]
        counts = {"members": len(archive.namelist()), "csv_members": len(csv_names)}
        tables["files"].append(inventory_row | {"is_zip": True} | counts)
        for name in csv_names:
            member_key = archive_key | {"arquivo": name}
            try:
                text = archive.read(name).decode("latin-1")
            except zipfile.BadZipFile:
                tables["errors"].append(member_key | {"erro": "unreadable"})
                continue
            if not (
                parsed := parse_archive_member(
                    [line.strip() for line in text.split("\n")]
                )
            ):
                tables["errors"].append(member_key | {"erro": "no_header"})
                continue
            metadata, readings = parsed
            tables["preambles"].append(member_key | metadata)
            if metadata["uf"] in STUDY_STATES:
                station = member_key | {
                    "uf": metadata["uf"],
                    "codigo_wmo": metadata["codigo_wmo"],
                }
                tables["readings"] += [station | row for row in readings]
                metadata.pop("linha_cabecalho")
                tables["audit"].append(
                    member_key | metadata | compute_rain_statistics(readings)
                )
    return tables


def compute_rain_statistics(readings: list[dict]) -> dict:
    valid_values = [
        row["precipitacao_mm"] for row in readings if row["precipitacao_mm"] is not None
    ]
    return {
        "registros": len(readings),
        "validos": len(valid_values),
        "ausentes": len(readings) - len(valid_values),
        "zeros": valid_values.count(0),
        "positivos": sum(value > 0 for value in valid_values),
        "precipitacao_max_mm": max(valid_values, default=None),
        "precipitacao_acumulada_mm": total(valid_values),
        "possui_chuva": any(value > 0 for value in valid_values),
    }


def total(values) -> float | None:
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def group_rows(rows: list[dict], key_fn) -> dict[object, dict[str, list]]:
    groups = defaultdict(lambda: defaultdict(list))
    for row in rows:
        for column, value in row.items():
            groups[key_fn(row)][column].append(value)
    return groups


def test_inventory_detects_archives_by_content(spark, source, expected):
    files_by_year = group_rows(expected["files"], lambda row: row["ano"])
    assert_rows_equal(
        station_files.archive_inventory(spark, source),
        [
            row | {"archives_in_year": sum(files_by_year[row["ano"]]["is_zip"])}
            for row in expected["files"]
        ],
    )


def test_preambles_match_reference(spark, source, expected):
    assert_rows_equal(
        station_files.station_preambles(spark, source), expected["preambles"]
    )


def test_writing_readings_and_errors_is_idempotent(spark, source, expected, tmp_path):
    station_files.raw_hourly_readings(spark, source, tmp_path)
    assert_rows_equal(
        station_files.raw_hourly_readings(spark, source, tmp_path), expected["readings"]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/errors"), expected["errors"])
    assert {row["erro"] for row in expected["errors"]} == {
        "not_zip",
        "unreadable",
        "no_header",
    }
    assert (tmp_path / "unpacked/kind=reading/ano=2018").is_dir()


def test_errors_are_reported_without_unpacking(spark, source, expected):
    assert_rows_equal(
        station_files.archive_ingest_errors(spark, source), expected["errors"]
    )


def test_single_archive_is_decompressed_across_partitions(spark):
    content = build_zip_bytes({f"{i}.csv": PREAMBLE + HEADER + BODY for i in range(40)})
    archives_df = create_df(
        spark, "caminho string, ano int, conteudo binary", [("a.zip", 2019, content)]
    )
    partition_ids = collect_sorted_tuples(
        read_csv_members(archives_df, 20).selectExpr("spark_partition_id()")
    )
    assert len(partition_ids) == 40 and len(set(partition_ids)) > 4


def test_byte_range_reads_from_directory_match_reference(
    spark, source, expected, tmp_path
):
    write_files(
        tmp_path / "station_archives", read_input_rows(source, "station_archives")
    )
    session = spark.newSession()
    source_dir = str(tmp_path)
    # Cap the file length so that any whole-file read fails.
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1")
    inventory_df = station_files.archive_inventory(session, source_dir).drop(
        "archives_in_year"
    )
    assert_rows_equal(inventory_df, expected["files"])
    blocks_df = station_files.read_station_blocks(read_archives(session, source_dir))
    assert_rows_equal(
        station_files.parse_hourly_readings(blocks_df), expected["readings"]
    )
    assert_rows_equal(station_files.select_ingest_errors(blocks_df), expected["errors"])


def test_reads_archive_larger_than_4_gb(spark, tmp_path):
    (tmp_path / "station_archives/2019").mkdir(parents=True)
    with (tmp_path / "station_archives/2019/a b+%.zip").open("wb") as file:
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("first.csv", (PREAMBLE + HEADER + BODY).encode("latin-1"))
            # Use a sparse file to simulate the intermediate members without consuming disk space.
            archive.start_dir = 5 << 30
            archive.writestr("last.csv", (PREAMBLE + HEADER + BODY).encode("latin-1"))
    [inventory_row] = station_files.archive_inventory(spark, str(tmp_path)).collect()
    assert inventory_row.size_bytes > 5 << 30 and inventory_row.csv_members == 2
    readings_df = station_files.raw_hourly_readings(spark, str(tmp_path))
    assert collect_sorted_tuples(readings_df.groupBy("arquivo").count()) == [
        ("first.csv", 6),
        ("last.csv", 6),
    ]


def test_storage_failure_is_not_treated_as_corrupt_archive(spark, tmp_path):
    assert not is_pyarrow_accessible(spark, f"{tmp_path}/gone")
    schema = "caminho string, ano int, location string"
    missing_archive_df = create_df(
        spark, schema, [("a.zip", 2019, f"file:{tmp_path}/gone/a.zip")]
    )
    with pytest.raises(Exception, match="StorageFailure"):
        read_csv_members(missing_archive_df, 20).collect()


def test_small_block_size_does_not_change_results(scattered, source, expected):
    archives_df = read_input(scattered, source, "station_archives")
    blocks_df = station_files.read_station_blocks(archives_df, block_bytes=2000)
    assert_rows_equal(
        station_files.parse_hourly_readings(blocks_df), expected["readings"]
    )
    assert_rows_equal(station_files.select_ingest_errors(blocks_df), expected["errors"])
    assert_rows_equal(
        rain.filter_valid_files(rain.audit_station_files(blocks_df)), expected["audit"]
    )


def test_audit_writes_output_tables(spark, source, expected, tmp_path):
    assert_rows_equal(rain.rain_audit(spark, source, tmp_path), expected["audit"])
    outputs = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    assert_rows_equal(outputs["errors"], expected["errors"])
    assert_rows_equal(outputs["suspect_gauges"], rain.stuck_rain_gauges(spark, source))
    summaries_df = outputs["by_year_and_state"].unionByName(
        outputs["by_year"], allowMissingColumns=True
    )
    assert_rows_equal(summaries_df, rain.rain_audit_rollup(spark, source))


def test_gauge_is_flagged_as_stuck_at_5000_zero_readings(spark, source):
    stuck_gauges_df = rain.stuck_rain_gauges(spark, source).filter("ano = 2018")
    assert collect_sorted_tuples(stuck_gauges_df, "arquivo", "validos") == [
        ("stuck.csv", 5000)
    ]


def test_audit_rollup_matches_reference(spark, source, expected):
    audit_rows = expected["audit"] + [row | {"uf": None} for row in expected["audit"]]
    expected_rollup = [
        {
            "ano": year,
            "uf": state,
            "arquivos": len(group["arquivo"]),
            "estacoes": len(set(group["codigo_wmo"]) - {None}),
            "registros_validos": sum(group["validos"]),
            "eventos_chuva": sum(group["positivos"]),
            "arquivos_com_chuva": sum(group["possui_chuva"]),
            "pct_arquivos_com_chuva": 100
            * sum(group["possui_chuva"])
            / len(group["arquivo"]),
            "maior_precipitacao_mm": max(
                set(group["precipitacao_max_mm"]) - {None}, default=None
            ),
        }
        for (year, state), group in group_rows(
            audit_rows, lambda row: (row["ano"], row["uf"])
        ).items()
    ]
    assert_rows_equal(rain.rain_audit_rollup(spark, source), expected_rollup)


def test_streaming_totals_match_batch_audit(spark, source, expected, tmp_path):
    by_station_year = group_rows(
        expected["audit"], lambda row: (row["codigo_wmo"], row["ano"])
    )
    sum_columns = ["registros", "validos", "positivos", "precipitacao_acumulada_mm"]
    expected_totals = [
        {"codigo_wmo": station, "ano": year, "arquivos": len(group["arquivo"])}
        | {name: total(group[name]) for name in sum_columns}
        | {"suspeita": sum(group["validos"]) >= 5000 and not sum(group["positivos"])}
        for (station, year), group in by_station_year.items()
        if station is not None
    ]
    assert_rows_equal(
        stream_archive_audit(spark, source, tmp_path, files_per_batch=1),
        expected_totals,
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/errors").drop("batch"), expected["errors"]
    )


def test_reconciliation_compares_daily_totals_across_layers(spark, source, expected):
    layers = {
        "raw": (expected["readings"], "precipitacao_mm"),
        "hourly": (run_oracle_query(source, "typed_hourly_rows"), "precipitacao_mm"),
        "daily": (read_input_rows(source, "weather_daily"), "precipitacao_total_mm"),
    }
    by_station_year = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for layer, (rows, column) in layers.items():
        for row in rows:
            if row["codigo_wmo"] is not None and row["data"]:
                by_station_year[row["codigo_wmo"], row["data"].year][row["data"]][
                    layer
                ].append(row[column])
    expected_report = []
    for (station, year), days in by_station_year.items():
        daily_totals = [
            [s for s in map(total, day.values()) if s is not None]
            for day in days.values()
        ]
        diffs = [max(day) - min(day) for day in daily_totals if len(day) > 1]
        row = {"codigo_wmo": station, "ano": year, "days_compared": len(diffs)}
        row["days_mismatched"] = sum(diff > 0.05 for diff in diffs)
        for layer in layers:
            values = [value for day in days.values() for value in day.get(layer, [])]
            row[f"{layer}_valid"] = total(int(value is not None) for value in values)
            row[f"{layer}_positive"] = total(int((value or 0) > 0) for value in values)
            row[f"{layer}_mm"] = total(values)
        expected_report.append(row)
    assert_rows_equal(rain.rain_layer_reconciliation(spark, source), expected_report)
