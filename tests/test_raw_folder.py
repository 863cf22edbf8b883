"""Test raw folder ingestion against hand-computed results, using synthetic and corrupt files."""

import json
import zipfile

import pyarrow.parquet as pq
import pytest

from safralake.plans.ingest.raw_folder import raw_folder_ingest
from tests.support import collect_sorted_tuples, write_files, build_zip_bytes

STATION_CSV = (
    "UF:;RS\nData;Hora;Precipitação\n2019/01/01;00:00;1,5\n2019/01/01;01:00;-9999\n"
)
TRIANGLE = {"type": "Polygon", "coordinates": [[[0, 1], [1, 2], [2, 4], [0, 1]]]}
FEATURES = [
    json.dumps({"properties": {"CD_MUN": "1", "NM_MUN": "Água"}, "geometry": TRIANGLE}),
    json.dumps({"properties": {"CD_MUN": "2", "NM_MUN": "Zona"}, "geometry": None}),
    '{"properties": {"CD_MUN": "3", "NM',
]
REPORT_CSV = '"Variável - Área plantada"\n1000001;Um (RS);5;7' + ";-" * 12
INVENTORY_CSV = "Município;1970;2024\n" + "Alto;1;x\n" * 3000 + '"São; Sul";2;3\n'
ARCHIVE_BYTES = build_zip_bytes(
    {"good.csv": STATION_CSV, "torn.csv": STATION_CSV + "MARK"}, zipfile.ZIP_STORED
)
RAW_FILES = {
    "crop_report/a.csv": REPORT_CSV.encode(),
    "crop_report/garbled.csv": REPORT_CSV.encode("latin-1"),
    "soil_carbon/soil.csv": "cd_mun,nm_mun,carbon_2020\n1, Três ,40.5\n2,,\n".encode(
        "latin-1"
    ),
    "soil_carbon/notes.txt": b"see,the\nother,file\n",
    "emission_inventory/ar6.csv": INVENTORY_CSV.encode("latin-1"),
    "emission_inventory/gases.csv": "﻿municipio,y1999\r\nSão,4\r\n".encode(),
    "emission_inventory/ar2.csv": b"",
    "municipal_boundaries/all.json": "\n".join(FEATURES).encode(),
    "station_archives/2019/a.zip": ARCHIVE_BYTES.replace(b"MARK", b"MURK"),
    "station_archives/2019/cut.zip": ARCHIVE_BYTES[:40],
    "readme.txt": b"hello",
}


def test_ingest_reports_every_file_and_rerun_overwrites_tables(small_splits, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "output"
    stale_file = {
        "caminho": "soil_carbon/old.csv",
        "conteudo": b"cd_mun;carbon_2019\n9;1\n",
    }
    write_files(tmp_path / "earlier", [stale_file])
    assert (
        raw_folder_ingest(small_splits, f"{tmp_path}/earlier", output_dir).count() == 1
    )
    write_files(
        raw_dir,
        ({"caminho": name, "conteudo": content} for name, content in RAW_FILES.items()),
    )
    assert collect_sorted_tuples(
        raw_folder_ingest(small_splits, str(raw_dir), output_dir)
    ) == [
        (None, "readme.txt", 0, 0, 0, None),
        ("archives", "2019/a.zip", 2, 1, 1.5, "good.csv"),
        ("archives", "2019/cut.zip", 0, 0, 0, None),
        ("boundaries", "all.json", 2, 4, 8, "Água"),
        ("crops", "a.csv", 14, 2, 12, "Um (RS)"),
        ("crops", "garbled.csv", 0, 0, 0, None),
        ("inventory", "ar2.csv", 0, 0, 0, None),
        ("inventory", "ar6.csv", 3001 * 55, 3002, 3005, "São; Sul"),
        ("inventory", "gases.csv", 55, 1, 4, "São"),
        ("soil", "notes.txt", 0, 0, 0, None),
        ("soil", "soil.csv", 12, 1, 40.5, "Três"),
    ]
    assert collect_sorted_tuples(
        small_splits.read.parquet(f"{output_dir}/errors"), "caminho", "arquivo", "erro"
    ) == [
        ("2019/a.zip", "torn.csv", "unreadable"),
        ("2019/cut.zip", None, "not_zip"),
        ("all.json", None, "not_json"),
        ("garbled.csv", None, "not_utf8"),
        ("notes.txt", None, "no_header"),
    ]
    files = [path for path in raw_dir.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(raw_dir)): path.read_bytes() for path in files
    } == RAW_FILES


def test_inventory_keeps_all_rows_and_supports_data_skipping_by_source(spark, tmp_path):
    for source in "ar5", "ar6":
        content = b"municipio,y1970\n" + b'"Um","1"\n"Dois, Sul",""\n' * 1000
        file = {"caminho": f"emission_inventory/{source}.csv", "conteudo": content}
        write_files(tmp_path / "raw", [file])
    report_df = raw_folder_ingest(spark, f"{tmp_path}/raw", tmp_path / "output")
    file_stats = collect_sorted_tuples(
        report_df, "rows_stored", "value_count", "greatest_name"
    )
    assert file_stats == [(110_000, 1000, "Um")] * 2
    source_ranges = []
    for path in tmp_path.glob("output/inventory/*.parquet"):
        parquet_file = pq.ParquetFile(path)
        source_chunk = parquet_file.metadata.row_group(0).column(
            parquet_file.schema.names.index("fonte")
        )
        source_ranges.append((source_chunk.statistics.min, source_chunk.statistics.max))
    assert sorted(source_ranges) == [("ar5", "ar5"), ("ar6", "ar6")]
    inventory_df = spark.read.parquet(f"{tmp_path}/output/inventory")
    assert (
        inventory_df.filter("fonte = 'ar6' AND municipio = 'Dois, Sul'").count()
        == 55_000
    )
    assert inventory_df.filter("gas IS NULL").count() == 220_000


def test_ingest_raises_when_folder_has_no_sources(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        raw_folder_ingest(spark, str(tmp_path))
