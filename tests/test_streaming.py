"""Test that streaming results do not depend on input order, batching or interruptions."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from safralake.sources.batch_log import BatchLog
from safralake.streaming.archives import stream_archive_audit
from safralake.streaming.readings import stream_current_readings, stream_gauge_watch
from safralake.streaming.spells import stream_rain_spells
from tests.support import (
    append_input_rows,
    assert_rows_equal,
    run_oracle_query,
    read_input_rows,
    collect_sorted_tuples,
    build_zip_bytes,
)


def hourly(
    day: date | None, hour: str, rain: str, station: str | None = "Z001"
) -> dict:
    file_metadata = {"arquivo": "a.csv", "recebido_em": datetime(2021, 1, 1)}
    return {
        "codigo_wmo": station,
        "data": day,
        "hora_utc": hour,
        "precipitacao_mm": rain,
    } | file_metadata


def crash_after_first_merge(monkeypatch, run_stream) -> None:
    """Fail a stream after it writes a micro-batch but before Spark commits it to the checkpoint."""
    original_append = BatchLog.append

    def append_then_fail(self, *args):
        original_append(self, *args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(BatchLog, "append", append_then_fail)
        run_stream()


@pytest.mark.parametrize(
    "job", [stream_current_readings, stream_gauge_watch, stream_rain_spells]
)
def test_out_of_order_batches_and_restart_do_not_change_results(
    spark, tiny, tmp_path, monkeypatch, job
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    rows = read_input_rows(tiny, "weather_hourly")
    rows += rows[:300]
    random.Random(7).shuffle(rows)
    append_input_rows(source, "weather_hourly", rows[::2])
    crash_after_first_merge(monkeypatch, lambda: job(spark, str(source), output))
    append_input_rows(source, "weather_hourly", rows[1::2])
    assert_rows_equal(
        job(spark, str(source), output), run_oracle_query(str(source), job.__name__)
    )


@pytest.mark.parametrize(
    "job", [stream_current_readings, stream_gauge_watch, stream_rain_spells]
)
def test_late_row_appends_one_row_without_state_store(spark, tmp_path, job):
    def ingest_and_list_files(rows: list[dict]) -> set:
        append_input_rows(tmp_path, "weather_hourly", rows)
        job(spark, str(tmp_path), tmp_path / "output")
        return set(tmp_path.glob("output/**/*.parquet"))

    days = [date(2019, 5, 1), date(2020, 5, 1)]
    before = ingest_and_list_files(
        [hourly(day, "03:00", "1", f"Z{n}") for day in days for n in range(20)]
    )
    after = ingest_and_list_files([hourly(days[0], "04:00", "1", "Z0")])
    assert (
        before < after
        and sum(pq.read_metadata(path).num_rows for path in after - before) == 1
    )
    assert not (tmp_path / "output/_progress/state").exists()


def test_invalid_rows_are_quarantined_and_ties_keep_max_value(spark, tmp_path):
    day = date(2020, 5, 1)
    valid_rows = [hourly(day, "0300 UTC", "-9999"), hourly(day, "03:00", "0.2")]
    invalid_rows = [
        hourly(day, "2400 UTC", "1"),
        hourly(None, "03:00", "2"),
        hourly(day, "03:00", "3", station=None),
    ]
    append_input_rows(tmp_path, "weather_hourly", valid_rows + invalid_rows)
    current_df = stream_current_readings(spark, str(tmp_path), tmp_path / "output")
    assert collect_sorted_tuples(current_df, "hora", "precipitacao_mm") == [(3, 0.2)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/output/set_aside")
    assert collect_sorted_tuples(quarantined_df, "precipitacao_mm") == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_late_row_merges_rain_spells_across_months_and_years(scattered, tmp_path):
    def ingest_and_collect_spells(rows: list[dict]) -> list[tuple]:
        append_input_rows(tmp_path, "weather_hourly", rows)
        spells_df = stream_rain_spells(scattered, str(tmp_path), tmp_path / "output")
        return collect_sorted_tuples(
            spells_df, "first_hour", "last_hour", "hours", "total_mm", "peak_mm"
        )

    start = datetime(2019, 12, 31, 23)
    end = datetime(2020, 2, 1, 0)
    january_rows = [
        hourly(date(2020, 1, 1 + n // 24), f"{n % 24:02d}:00", "1") for n in range(744)
    ]
    boundary_rows = [
        hourly(start.date(), "23:00", "1"),
        hourly(end.date(), "00:00", "1"),
    ]
    assert ingest_and_collect_spells(boundary_rows + january_rows[1:]) == [
        (start, start, 1, 1, 1),
        (datetime(2020, 1, 1, 1), end, 744, 744, 1),
    ]
    assert ingest_and_collect_spells(
        [january_rows[0], hourly(end.date(), "0000 UTC", "5")]
    ) == [(start, end, 746, 750, 5)]


def test_later_archive_clears_suspect_flag_without_double_counting(
    spark, tmp_path, monkeypatch
):
    def write_archive(name: str, lines: str) -> None:
        text = "UF:;RS\nCODIGO (WMO):;Z001\nData;Hora;Precipitação\n" + lines
        (archive_dir / name).write_bytes(build_zip_bytes({"z.csv": text}))

    def run_audit() -> list[tuple]:
        audit_df = stream_archive_audit(spark, str(tmp_path), tmp_path / "output")
        return collect_sorted_tuples(audit_df, "ano", "arquivos", "validos", "suspeita")

    archive_dir = tmp_path / "station_archives" / "2020"
    archive_dir.mkdir(parents=True)
    write_archive("dry.zip", "2020/01/01;00:00;0\n" * 5000)
    assert run_audit() == [(2020, 1, 5000, True)]
    write_archive("wet.zip", "2020/09/01;00:00;,2\n")
    crash_after_first_merge(monkeypatch, run_audit)
    assert run_audit() == [(2020, 2, 5001, False)]
