"""Audit and ingest per-station daily CSV files, and upsert them as corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    isnotnull,
    isnull,
    min_by,
    substring_index,
    when,
    year,
)

from safralake.catalog import job
from safralake.functions.columns import any_null, array_literal, coalesce_zero
from safralake.operators import quality
from safralake.operators.aggregates import get_latest_per_key
from safralake.operators.joins import compare_domains, split_by_bloom_filter
from safralake.operators.reshape import conform_to_schema, union_all
from safralake.session import run_together
from safralake.sources.csv_content import CsvFiles
from safralake.sources.inputs import (
    compute_input_fingerprint,
    read_csv_files,
    read_input,
)
from safralake.sources.schemas import INPUT_SCHEMAS
from safralake.sources.sinks import publish_table, write_table
from safralake.sources.upsert import UpsertTable
from safralake.storage import (
    list_child_names,
    materialize,
    make_unique_path,
    resolve_output_dir,
)

_DAILY_SCHEMA = INPUT_SCHEMAS["weather_daily"]
_FILE_COLUMNS = ["caminho", "modificado_em", "content_hash"]
STATION_DAY_KEY = ["codigo_wmo", "data"]
# Deduplication order: the last record in this order is kept for each station-day.
DELIVERY_ORDER = ["modificado_em", "caminho", "row_no"]


def parse_daily_files(csv_files: CsvFiles) -> DataFrame:
    """Parse each data line into a typed daily row, with the ``DELIVERY_ORDER`` columns first."""
    column_names = array_literal(_DAILY_SCHEMA.names)
    raw_rows = csv_files.rows(
        csv_files.open(csv_files.files, ","), ["modificado_em", "caminho"], column_names
    )
    cell_exprs = [
        f"nullif(cells[{index}], '') AS {name}"
        for index, name in enumerate(_DAILY_SCHEMA.names)
    ]
    return conform_to_schema(
        raw_rows.selectExpr(*DELIVERY_ORDER, *cell_exprs),
        _DAILY_SCHEMA,
        keep=DELIVERY_ORDER,
    )


@job
def daily_files_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Union the daily files of all regions into one typed table, matching columns by name.

    Unparseable values become null and their rows are kept. Writes ``daily``, partitioned by year,
    and ``findings``, which reports invalid dates and missing stations or coordinates.
    """
    output_dir = resolve_output_dir(spark, output, "daily_files_ingest")
    parsed_rows = parse_daily_files(read_csv_files(spark, source, "station_day_files"))
    rows_with_year = parsed_rows.drop("modificado_em").withColumn("ano", year("data"))
    daily = write_table(rows_with_year, f"{output_dir}/daily", ["ano"])
    expectations = {
        "valid_date": quality.filled("data"),
        "station_filled": quality.filled("codigo_wmo"),
        "coordinates_filled": quality.filled("latitude", "longitude"),
    }
    write_table(
        quality.check_expectations(daily, expectations), f"{output_dir}/findings"
    )
    return daily


@job
def daily_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each daily file's size and schema drift against the first readable header by path.

    Reordered columns also count as ``drift``, because a reader that maps columns by position
    would misalign them.
    """
    csv_files = read_csv_files(spark, source, "station_day_files")
    files = csv_files.open(csv_files.files, ",")
    headers = materialize(files.select("caminho", "size_bytes", "data_rows", "header"))
    expected_header = (
        headers.filter(isnotnull("header")).agg(min_by("header", "caminho")).scalar()
    )
    status = (
        when(isnull("header"), "unreadable")
        .when(col("header") == col("expected"), "ok")
        .otherwise("drift")
    )
    return headers.withColumn("expected", expected_header).select(
        "caminho",
        substring_index("caminho", "/", 1).alias("folder"),
        "size_bytes",
        "data_rows",
        coalesce_zero(array_size("header")).alias("column_count"),
        status.alias("status"),
        expr(
            "array_join(sort_array(array_except(expected, header)), ',') AS missing_columns"
        ),
        expr(
            "array_join(sort_array(array_except(header, expected)), ',') AS extra_columns"
        ),
    )


def with_correction_defaults(daily: DataFrame) -> DataFrame:
    """Add the defaults for uncorrected rows: null delivery metadata and ``action = 'kept'``."""
    return daily.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS modificado_em",
        "string(NULL) AS caminho",
        "bigint(NULL) AS row_no",
        "'kept' AS action",
    )


def apply_corrections(existing: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections, replacing all existing rows of a station-day with its latest correction.

    ``corrections`` must have one row per station-day. Corrected rows keep their delivery metadata
    for comparison with later corrections, so the upsert is idempotent and independent of file
    order. Most rows have no correction, and a Bloom filter keeps them out of the shuffle.
    """
    originals = existing.filter("action = 'kept'")
    possible_matches, unmatched = split_by_bloom_filter(
        originals, corrections, *STATION_DAY_KEY
    )
    previous_corrections = existing.filter("action != 'kept'")
    all_corrections = corrections.unionByName(previous_corrections.drop("action"))
    updated_keys = (
        possible_matches.join(corrections, STATION_DAY_KEY, "semi")
        .unionByName(previous_corrections.filter("action = 'updated'"))
        .selectExpr(*STATION_DAY_KEY, "'updated' AS action")
        .distinct()
    )
    latest_corrections = (
        get_latest_per_key(all_corrections, STATION_DAY_KEY, DELIVERY_ORDER)
        .join(updated_keys, STATION_DAY_KEY, "left")
        .fillna({"action": "inserted"})
    )
    return union_all(
        [
            possible_matches.join(corrections, STATION_DAY_KEY, "anti"),
            unmatched,
            latest_corrections,
        ]
    )


def open_daily_table(
    spark: SparkSession, output_dir: str, station_buckets: int
) -> UpsertTable:
    """Open or create the corrected daily table, partitioned by year and station hash bucket."""
    schema = with_correction_defaults(spark.createDataFrame([], _DAILY_SCHEMA)).schema
    bucket_sql = f"pmod(hash(codigo_wmo), {station_buckets})"
    partitions = {"ano": "nvl(year(data), 0)", "bucket": bucket_sql}
    return UpsertTable(
        spark, f"{output_dir}/weather_daily", schema, partitions
    ).create_if_absent()


def follow_source(table: UpsertTable, source: str) -> None:
    """Sync the uncorrected rows with the source, rewriting only the partitions that changed."""
    spark = table.spark
    checksums_dir = f"{table.path}/_checksums"
    partition_cols = list(table.partitions)
    fingerprint = compute_input_fingerprint(spark, source, ["weather_daily"])
    snapshots = [
        name for name in list_child_names(spark, checksums_dir) if name[0].isdigit()
    ]
    if snapshots and snapshots[-1].endswith(f"-{fingerprint}"):
        return
    daily = table.with_partitions(
        with_correction_defaults(read_input(spark, source, "weather_daily"))
    )
    checksum = F.sum(
        quality.row_fingerprint(_DAILY_SCHEMA.names)[0].cast("decimal(38,0)")
    )

    def rewrite_changed_partitions(checksums: DataFrame) -> None:
        changed_partitions = checksums
        if snapshots:
            changed_partitions = compare_domains(
                checksums, spark.read.parquet(f"{checksums_dir}/{snapshots[-1]}")
            )
            changed_partitions = write_table(
                changed_partitions, make_unique_path(spark, "partitions")
            )
        source_rows = daily.join(changed_partitions, partition_cols, "left_semi").drop(
            *partition_cols
        )
        corrections = (
            table.read(changed_partitions).filter("action != 'kept'").drop("action")
        )
        merged_rows = table.with_partitions(apply_corrections(source_rows, corrections))
        table.replace(
            changed_partitions, merged_rows.hint("rebalance", *partition_cols)
        )

    snapshot_path = f"{checksums_dir}/{len(snapshots):06d}-{fingerprint}"
    publish_table(
        daily.groupBy(*partition_cols).agg(checksum.alias("checksum")),
        snapshot_path,
        rewrite_changed_partitions,
    )


class PendingFiles:
    """Daily files not yet recorded in the ``<output_dir>/applied`` ledger.

    ``corrections`` holds the latest record for each station-day. Rows without a station or a valid
    date are quarantined in ``set_aside``.
    """

    def __init__(self, csv_files: CsvFiles, output_dir: str):
        spark = csv_files.files.sparkSession
        ledger_dir = f"{output_dir}/applied"
        files = csv_files.files
        # A run that fails before committing to the ledger is retried with the same run ID.
        run_id = sum(
            name.startswith("run=") for name in list_child_names(spark, ledger_dir)
        )
        if run_id:
            applied_files = spark.read.schema(
                files.select(*_FILE_COLUMNS).schema
            ).parquet(ledger_dir)
            files = files.join(applied_files, _FILE_COLUMNS, "left_anti")
        parsed_rows = materialize(parse_daily_files(csv_files._replace(files=files)))
        write_table(
            parsed_rows.filter(any_null(STATION_DAY_KEY)),
            f"{output_dir}/set_aside/run={run_id}",
        )
        valid_rows = parsed_rows.filter(~any_null(STATION_DAY_KEY))
        self.corrections = materialize(
            get_latest_per_key(valid_rows, STATION_DAY_KEY, DELIVERY_ORDER)
        )
        self._files = files.select(*_FILE_COLUMNS)
        self._entry = f"{ledger_dir}/run={run_id}"

    def merge_into(self, table: UpsertTable) -> None:
        """Idempotently upsert the corrections into a table from :func:`open_daily_table`."""
        table.merge(
            self.corrections,
            lambda existing: apply_corrections(existing, self.corrections),
        )

    def mark_applied(self) -> None:
        """Record the files in the ledger. Call only after all downstream writes have completed."""
        publish_table(self._files, self._entry)


@job
def daily_corrections_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    station_buckets: int = 8,
) -> DataFrame:
    """Upsert redelivered daily files into the daily table and return each row with its ``action``.

    Each run syncs ``weather_daily`` with the source's daily table while preserving all previous
    corrections. Files listed in ``applied`` are skipped, and only the changed year and station
    bucket partitions are rewritten. Rows without a station or a valid date are quarantined in
    ``set_aside``.
    """
    output_dir = resolve_output_dir(spark, output, "daily_corrections_upsert")
    table = open_daily_table(spark, output_dir, station_buckets)
    csv_files = read_csv_files(spark, source, "station_day_files")
    tasks = [
        partial(follow_source, table, source),
        partial(PendingFiles, csv_files, output_dir),
    ]
    _, pending_files = run_together(spark, tasks)
    pending_files.merge_into(table)
    pending_files.mark_applied()
    return table.read().select(
        *STATION_DAY_KEY,
        "uf",
        "precipitacao_total_mm",
        "temperatura_media_c",
        "umidade_media_pct",
        "choveu",
        "action",
        "caminho",
    )
