"""Readers for the raw inputs in a source directory.

Each input is either a Parquet table, ``<source>/<name>.parquet``, or a directory of the publisher's
original files, ``<source>/<name>/``. Both yield the same rows, so every batch job runs on either.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lower, regexp_extract, split, substring_index

from safralake.operators.reshape import nan_to_null
from safralake.sources.csv_content import CsvFiles, csv_table
from safralake.sources.csv_folder import csv_folder
from safralake.sources.files import (
    as_file_handles,
    as_file_rows,
    as_utc,
    profile_csv_files,
    list_files,
    read_csv_by_name,
    read_geojson_lines,
    read_text_lines,
    read_whole_files,
    decode_uri,
)
from safralake.sources.schemas import INPUT_SCHEMAS
from safralake.sources.task_files import is_pyarrow_accessible
from safralake.storage import exists, get_dir_size_bytes


def _locate_input(spark: SparkSession, source: str, name: str) -> str:
    for path in (f"{source}/{name}.parquet", f"{source}/{name}"):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"{source} holds neither {name}.parquet nor {name}/")


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a raw input with its declared schema. Missing doubles are null, never NaN."""
    path = _locate_input(spark, source, name)
    schema = INPUT_SCHEMAS[name]
    if not path.endswith(".parquet"):
        return _read_folder(spark, path, name).select(*schema.names)
    return nan_to_null(spark.read.schema(schema).parquet(path))


def read_csv_files(spark: SparkSession, source: str, name: str) -> CsvFiles:
    """Read an input of CSV files. Files in a directory are read in splits, so any size works."""
    path = _locate_input(spark, source, name)
    if path.endswith(".parquet"):
        return csv_table(read_input(spark, source, name))
    return csv_folder(spark, path)


def read_archives(spark: SparkSession, source: str) -> DataFrame:
    """Read the station archives in the format that :mod:`safralake.sources.archives` expects."""
    path = _locate_input(spark, source, "station_archives")
    if path.endswith(".parquet"):
        return read_input(spark, source, "station_archives")
    return read_archive_folder(spark, path)


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in per-year directories, or load their content if PyArrow has no access."""
    read_fn = list_files if is_pyarrow_accessible(spark, folder) else read_whole_files
    return _with_folder_year(read_fn(spark, folder))


def read_inventory_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read emission inventory CSV files.

    ``fonte`` defaults to the file name prefix, and year headers may omit the ``y`` prefix.
    """
    default_source = lower(
        regexp_extract(decode_uri("_metadata.file_name"), "^[A-Za-z0-9]*", 0)
    )
    schema = INPUT_SCHEMAS["emission_inventory"]
    return read_csv_by_name(
        spark, folder, schema, _strip_year_prefix, {"fonte": default_source}
    )


def _read_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = INPUT_SCHEMAS[name]
    file_name = decode_uri("_metadata.file_name")
    match name:
        case "crop_report":
            return read_text_lines(spark, folder)
        case "municipal_boundaries":
            return read_geojson_lines(spark, folder, schema)
        case "station_archives":
            return _with_folder_year(read_whole_files(spark, folder))
        case "station_day_files" | "star_deliveries":
            return read_whole_files(spark, folder)
        case "soil_carbon":
            if (file_count := profile_csv_files(spark, folder).count()) != 1:
                raise ValueError(
                    f"Expected one soil export in {folder}, found {file_count}"
                )
            return read_csv_by_name(spark, folder, schema)
        case "emission_inventory":
            return read_inventory_files(spark, folder)
        case "weather_hourly":
            # Hourly files are named <year>_<station>_*.csv.
            received_at = as_utc("_metadata.file_modification_time")
            metadata_defaults = {
                "codigo_wmo": get(split(file_name, "[_.]"), 1),
                "arquivo": file_name,
                "recebido_em": received_at,
            }
            return read_csv_by_name(spark, folder, schema, defaults=metadata_defaults)
        case _:
            return read_csv_by_name(spark, folder, schema)


def _strip_year_prefix(column: str) -> str:
    return column.removeprefix("y")


def _with_folder_year(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "ano", substring_index("caminho", "/", 1).try_cast("int")
    )


def compute_input_fingerprint(
    spark: SparkSession, source: str, names: Sequence[str]
) -> str:
    """Compute a hash that changes when a file of these inputs is added, removed or modified.

    The hash covers file paths, sizes and modification times; file content is not read.
    """
    paths = [_locate_input(spark, source, name) for name in names]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def get_input_size_bytes(spark: SparkSession, source: str, names: Sequence[str]) -> int:
    """Return the total size in bytes of the given inputs."""
    return sum(
        get_dir_size_bytes(spark, _locate_input(spark, source, name)) for name in names
    )


def read_input_stream(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files added to a raw input's Parquet table or, for archives, its directory."""
    path = _locate_input(spark, source, name)
    schema = INPUT_SCHEMAS[name]
    # Copied files keep their original modification time and must not be skipped as too old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        # Use a glob pattern so that the path can be either a single file or a directory.
        return nan_to_null(
            reader.schema(schema).parquet(f"{source}/{{{name}.parquet}}")
        )
    if name != "station_archives":
        raise ValueError(f"{name} can only be streamed from a Parquet table")
    binary_file_ddl = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    scan = reader.load(path, "binaryFile", binary_file_ddl, recursiveFileLookup=True)
    project_fn = as_file_handles if is_pyarrow_accessible(spark, path) else as_file_rows
    return _with_folder_year(project_fn(scan, path))
