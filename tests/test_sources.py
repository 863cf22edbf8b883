"""Test that raw files load the same rows as their tables and that writers round-trip data."""

import csv
import json
import os
import threading
from datetime import UTC
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from safralake import storage
from safralake.operators.aggregates import get_latest_per_key
from safralake.sources.batch_log import BatchLog
from safralake.sources.files import profile_csv_files
from safralake.sources.inputs import read_input
from safralake.sources.sinks import (
    publish_table,
    read_segment,
    write_segments,
    write_table,
)
from safralake.sources.upsert import UpsertTable
from tests.support import (
    assert_rows_equal,
    collect_plan_metrics,
    create_df,
    read_input_rows,
    collect_sorted_tuples,
)


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def write_csv(
    path: Path, rows: list[dict], rename=str, reverse=False, **dialect
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = list(rows[0])[:: -1 if reverse else 1]
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, **dialect)
        writer.writerow(map(rename, columns))
        writer.writerows([row[name] for name in columns] for row in rows)


def test_report_line_numbers_are_preserved_across_input_splits(
    small_splits, small, tmp_path
):
    lines = sorted(read_input_rows(small, "crop_report"), key=lambda row: row["linha"])
    for name in {row["arquivo"] for row in lines}:
        text = "".join(row["texto"] + "\r\n" for row in lines if row["arquivo"] == name)
        write_file(tmp_path / "crop_report" / name, text.encode())
    without_bom = [row | {"texto": row["texto"].lstrip("\ufeff")} for row in lines]
    assert_rows_equal(
        read_input(small_splits, str(tmp_path), "crop_report"), without_bom
    )


def test_csv_files_are_unioned_by_column_name(small_splits, tiny, tmp_path):
    rows = read_input_rows(tiny, "weather_daily")[:300]
    write_csv(tmp_path / "weather_daily/sul/a [1].csv", rows[:150])
    write_csv(
        tmp_path / "weather_daily/oeste/b+c.csv",
        rows[150:],
        reverse=True,
        delimiter=";",
    )
    write_file(tmp_path / "weather_daily/sul/empty.csv", b"")
    assert_rows_equal(read_input(small_splits, str(tmp_path), "weather_daily"), rows)
    profile_df = profile_csv_files(small_splits, f"{tmp_path}/weather_daily/sul")
    assert collect_sorted_tuples(
        profile_df, "caminho", "data_rows", "column_count"
    ) == [("a [1].csv", 150, 33)]


def test_inventory_source_is_derived_from_file_name(spark, tiny, tmp_path):
    rows = read_input_rows(tiny, "emission_inventory")
    for source in {row["fonte"] for row in rows}:
        columns = [name for name in rows[0] if name != "fonte"]
        source_rows = [
            {name: row[name] for name in columns}
            for row in rows
            if row["fonte"] == source
        ]
        path = tmp_path / f"emission_inventory/{source}_v1.csv"
        write_csv(path, source_rows, rename=lambda name: name.removeprefix("y"))
    assert_rows_equal(read_input(spark, str(tmp_path), "emission_inventory"), rows)


def test_hourly_station_and_arrival_time_are_derived_from_file_metadata(
    small_splits, tmp_path
):
    path = tmp_path / "weather_hourly/2019_Z001_x.csv"
    write_file(path, b"data,hora_utc,precipitacao_mm\n2019-01-01,0300 UTC,0.2\n")
    os.utime(path, (86400, 86400))
    [row] = read_input(small_splits, str(tmp_path), "weather_hourly").collect()
    assert (row.codigo_wmo, row.arquivo, row.vento_ms) == ("Z001", path.name, None)
    assert row.recebido_em.isoformat() == "1970-01-02T00:00:00"


def test_soil_export_requires_single_file_and_reads_codes_as_strings(
    spark, tiny, tmp_path
):
    rows = read_input_rows(tiny, "soil_carbon")
    rows[0]["cd_mun"] = "0000001"
    write_csv(tmp_path / "soil_carbon/export.csv", rows, rename=str.upper)
    assert_rows_equal(read_input(spark, str(tmp_path), "soil_carbon"), rows)
    write_csv(tmp_path / "soil_carbon/again.csv", rows)
    with pytest.raises(ValueError, match="found 2"):
        read_input(spark, str(tmp_path), "soil_carbon")


@pytest.mark.parametrize(
    "name", ["station_archives", "station_day_files", "star_deliveries"]
)
def test_binary_file_inputs_include_empty_files(small_splits, small, tmp_path, name):
    rows = read_input_rows(small, name)
    for row in rows:
        path = tmp_path / name / row["caminho"]
        write_file(path, row["conteudo"])
        if "modificado_em" in row:
            os.utime(path, (0, row["modificado_em"].replace(tzinfo=UTC).timestamp()))
            row["modificado_em"] = row["modificado_em"] if row["conteudo"] else None
    assert_rows_equal(read_input(small_splits, str(tmp_path), name), rows)


def test_reads_geojson_polygons_and_multipolygons(spark, small, tmp_path):
    rows = read_input_rows(small, "municipal_boundaries")
    features = []
    for row in rows:
        polygons = row["geometry"]
        geometry = (
            None
            if polygons is None
            else {"type": "MultiPolygon", "coordinates": polygons}
        )
        if polygons and len(polygons) == 1:
            geometry = {"type": "Polygon", "coordinates": polygons[0]}
        properties = {
            name.upper(): value for name, value in row.items() if name != "geometry"
        }
        features.append(json.dumps({"properties": properties, "geometry": geometry}))
    write_file(
        tmp_path / "municipal_boundaries/all.geojsonl", "\n".join(features).encode()
    )
    assert_rows_equal(read_input(spark, str(tmp_path), "municipal_boundaries"), rows)


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="land_cover"):
        read_input(spark, str(tmp_path), "land_cover")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_table_round_trips_and_overwrites_previous_output(
    spark, tmp_path, file_format
):
    rows = [(2019, ' a,"b"\n', 0.1), (2020, "", None), (None, None, 1e-9)]
    df = create_df(spark, "ano int, text string, v double", rows)
    write_table(df.withColumn("ano", lit(1999)), str(tmp_path), ["ano"], file_format)
    assert_rows_equal(write_table(df, str(tmp_path), ["ano"], file_format), df)


def test_write_table_removes_old_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for year in 2019, 2020:
        written_df = write_table(
            create_df(session, "v int, ano int", [(1, year)]), str(tmp_path), ["ano"]
        )
    assert collect_sorted_tuples(written_df) == [(1, 2020)]


def test_writers_reject_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    df = spark.range(1)
    with pytest.raises(FileExistsError):
        write_table(df, str(tmp_path))
    with pytest.raises(FileExistsError):
        UpsertTable(spark, str(tmp_path), df.schema, {"part": "0"}).create_if_absent()
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_segments_are_readable_by_exact_value(spark, tmp_path):
    values = [
        "Mata Atlântica",
        "mata atlântica",
        "a/b=c%",
        "2019",
        "é" * 300,
        "none",
        "",
        None,
    ]
    df = create_df(spark, "n int, v string", enumerate(values))
    written_df = write_segments(df, str(tmp_path), col("v"))
    assert collect_sorted_tuples(written_df, "n", "segment") == [
        (n, v or None) for n, v in enumerate(values)
    ]
    assert collect_sorted_tuples(read_segment(spark, str(tmp_path), values[0])) == [
        (0, values[0])
    ]
    assert collect_sorted_tuples(read_segment(spark, str(tmp_path), None)) == [
        (6, ""),
        (7, None),
    ]


@pytest.fixture
def versions(spark, tmp_path) -> UpsertTable:
    schema = StructType.fromDDL("k int, version int")
    return UpsertTable(
        spark, str(tmp_path), schema, {"part": "k % 3"}
    ).create_if_absent()


def upsert(table: UpsertTable, *rows: tuple) -> None:
    updates_df = create_df(table.spark, "k int, version int", rows)
    table.merge(
        updates_df,
        lambda existing_df: get_latest_per_key(
            existing_df.union(updates_df), ["k"], ["version"]
        ),
    )


def test_merge_rewrites_only_affected_partitions(versions, tmp_path):
    upsert(versions, (0, 1), (1, 1), (4, 1))
    unaffected_files = sorted((tmp_path / "part=0").iterdir())
    upsert(versions, (1, 2), (2, 1))
    assert collect_sorted_tuples(versions.read()) == [(0, 1), (1, 2), (2, 1), (4, 1)]
    assert sorted((tmp_path / "part=0").iterdir()) == unaffected_files
    assert not list((tmp_path / "_merges").iterdir())


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_merge_interrupted_during_partition_swap_loses_no_data(
    versions, monkeypatch, renames
):
    allowed_renames = iter(range(renames))

    def rename_or_raise(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        storage.rename(*args)

    upsert(versions, (1, 1), (4, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("safralake.sources.upsert.rename", rename_or_raise)
        upsert(versions, (1, 2))
    assert collect_sorted_tuples(versions.read()) == [(1, 2), (4, 1)]
    upsert(versions, (1, 3))
    assert collect_sorted_tuples(versions.read()) == [(1, 3), (4, 1)]


def test_read_applies_partition_pruning(versions):
    upsert(versions, (0, 1), (1, 1), (2, 1), (4, 1))
    df = versions.read(
        versions.partitions_of(create_df(versions.spark, "k int", [(7,)]))
    )
    scans = collect_plan_metrics(df, "FileSourceScanExec")
    assert collect_sorted_tuples(df) == [(1, 1), (4, 1)]
    assert [
        metrics["numPartitions"]
        for node_text, metrics in scans
        if "version" in node_text
    ] == [1]


def test_merge_renames_partition_directories_concurrently(versions, monkeypatch):
    barrier = threading.Barrier(3, timeout=60)

    def rename_after_barrier(spark, path, new_path):
        if "part=" in path:
            barrier.wait()
        storage.rename(spark, path, new_path)

    monkeypatch.setattr("safralake.sources.upsert.rename", rename_after_barrier)
    for version in 1, 2:
        upsert(versions, *((key, version) for key in range(3)))
    assert collect_sorted_tuples(versions.read()) == [(0, 2), (1, 2), (2, 2)]


def test_batch_log_append_is_idempotent_across_compactions(spark, tmp_path):
    schema = StructType.fromDDL("k long, n long")
    sum_expr = F.sum("n").alias("n")
    log = BatchLog(
        spark, str(tmp_path), schema, lambda df: df.groupBy("k").agg(sum_expr), 3
    )
    assert log.read().collect() == []
    for batch_id in 0, 0, 1, 2, 3, 3, 4:
        # Simulate the staging directory left by an interrupted compaction.
        (tmp_path / "since=3/_drafts").mkdir(parents=True, exist_ok=True)
        log.append(
            create_df(spark, "k long, n long", [(batch_id % 2, 1), (7, 1), (7, 1)]),
            batch_id,
        )
    assert collect_sorted_tuples(log.read()) == [(0, 3), (1, 2), (7, 10)]
    assert sorted(path.name for path in tmp_path.glob("since=3/b*")) == [
        "batch=3",
        "batch=4",
    ]
    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError):
        log.read()


def test_publish_keeps_previous_table_when_validation_fails(spark, tmp_path):
    def fail_validation(_):
        raise InterruptedError

    path = f"{tmp_path}/table"
    publish_table(spark.range(1), path)
    with pytest.raises(InterruptedError):
        publish_table(spark.range(2), path, fail_validation)
    assert spark.read.parquet(path).count() == 1
    assert publish_table(spark.range(3), path).count() == 3


def test_upsert_table_rejects_mismatched_partition_spec(versions):
    mismatched_table = UpsertTable(
        versions.spark, versions.path, versions.schema, {"part": "k % 5"}
    )
    with pytest.raises(ValueError, match="another layout"):
        mismatched_table.create_if_absent()


@pytest.mark.parametrize("master, fallback", [("yarn", "/local"), ("local[2]", None)])
def test_get_shared_dir_requires_checkpoint_dir(monkeypatch, master, fallback):
    monkeypatch.setattr(storage, "_single_machine_folder", fallback)
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
