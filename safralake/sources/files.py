"""Readers for directories of raw files in their publishers' original formats."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    transform_keys,
    try_element_at,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from safralake.functions.columns import ColumnOrName
from safralake.functions.text import (
    split_csv_line,
    decode_bytes,
    empty_to_null,
    has_text,
    slug,
    strip_bom,
)
from safralake.operators.reshape import conform_to_schema, evaluate_once, union_all
from safralake.sources.schemas import GEOMETRY_TYPE
from safralake.sources.sinks import write_table
from safralake.storage import (
    get_absolute_path,
    list_scan_files,
    materialize,
    make_unique_path,
)


def decode_uri(uri: ColumnOrName) -> Column:
    """Percent-decode a URI or URI component, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def relative_path(spark: SparkSession, folder: str, uri: ColumnOrName) -> Column:
    """Convert a file URI to a decoded path relative to ``folder``."""
    decoded_path = decode_uri(regexp_replace(uri, "^[^/:]+:(//[^/]*)?", ""))
    return substr(
        decoded_path, lit(len(get_absolute_path(spark, folder).rstrip("/")) + 2)
    )


def _scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with their file URI and size, split byte offset and an increasing ``serial``."""
    return spark.read.text(folder, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size AS size_bytes",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS texto",
    )


def _first_line() -> Column:
    """Return an aggregate over :func:`_scan_lines` that selects a file's first non-blank line."""
    first_line = F.min(when(has_text("texto"), struct("split", "serial", "texto")))
    return strip_bom(first_line["texto"])


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 files as ``arquivo``, ``linha`` (zero-based line number) and ``texto``.

    Large files are read in parallel. Each task numbers the lines of its own split, and the line
    counts of the preceding splits give the offset that converts these to file line numbers.
    """
    lines_df = materialize(_scan_lines(spark, folder).drop("size_bytes"))
    split_window = Window.partitionBy("uri").orderBy("split")
    offsets_df = (
        lines_df.groupBy("uri", "split")
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .select(
            "uri",
            "split",
            relative_path(spark, folder, "uri").alias("arquivo"),
            (F.sum("lines").over(split_window) - expr("lines + first_serial")).alias(
                "shift"
            ),
        )
    )
    joined_df = lines_df.join(offsets_df, ["uri", "split"])
    return joined_df.selectExpr("arquivo", "serial + shift AS linha", "texto")


def read_csv_by_name(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    alias: Callable[[str], str] = str,
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Read CSV files of any size into ``schema``, matching columns by slugified header name.

    Spark matches CSV columns by position and would silently swap reordered ones. To avoid this,
    each file's column positions are written to a small lookup table and joined to a single scan of
    all lines. The delimiter is a semicolon if the header has no commas. ``alias`` maps a column to
    an alternative header name, and ``defaults`` fills missing columns, e.g. from ``_metadata``.

    A file is decoded as Latin-1 if any of its splits is not valid UTF-8. ``caminho`` holds each
    row's source file, and ``erro`` is ``no_header`` if that file has none of the expected columns.
    """
    defaults = defaults or {}
    position_exprs = [
        f"""int(nvl(nullif(array_position(names, '{name}'), 0),
                    array_position(names, '{alias(name)}')))""" for name in schema.names
    ]
    layouts_df = (
        _scan_lines(spark, folder)
        .withColumn("encoding", expr("if(is_valid_utf8(texto), 'utf-8', 'latin-1')"))
        .filter("split = 0 OR encoding != 'utf-8'")
        .withColumn("texto", expr("if(split = 0, texto, NULL)"))
        .groupBy("uri")
        .agg(
            _first_line().cast("binary").alias("header"),
            F.min("encoding").alias("encoding"),
        )
        .withColumn("header", decode_bytes(col("header"), col("encoding")))
        .transform(evaluate_once, "names", transform(_split_fields("header"), slug))
        .selectExpr(
            "uri", "encoding", "header", f"array({', '.join(position_exprs)}) AS places"
        )
        .withColumn("caminho", relative_path(spark, folder, "uri"))
        .withColumn("erro", expr("if(array_max(places) > 0, NULL, 'no_header')"))
    )
    lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("uri"),
        col("value").cast("binary").alias("raw"),
        *(value.cast("string").alias(name) for name, value in defaults.items()),
    )

    def extract_field(index: int, name: str) -> Column:
        position = col("places")[index]
        field_value = when(position > 0, empty_to_null(get("fields", position - 1)))
        return field_value.otherwise(col(name) if name in defaults else None).alias(
            name
        )

    parsed_df = (
        lines_df.join(
            write_table(layouts_df, make_unique_path(spark, "csv_layouts")), "uri"
        )
        .transform(
            evaluate_once, "line", strip_bom(decode_bytes(col("raw"), col("encoding")))
        )
        .filter(has_text("line") & (col("line") != col("header")))
        .transform(evaluate_once, "fields", _split_fields("line"))
    )
    data_cols = (extract_field(*column) for column in enumerate(schema.names))
    metadata_cols = ["caminho", "erro"]
    return conform_to_schema(
        parsed_df.select(*metadata_cols, *data_cols), schema, keep=metadata_cols
    )


def _split_fields(line_col: str) -> Column:
    comma_fields = when(col("header").contains(","), split_csv_line(line_col, ","))
    return comma_fields.otherwise(split_csv_line(line_col, ";"))


def as_utc(timestamp_col: str) -> Column:
    """Convert a file timestamp to a UTC ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    since_epoch = f"make_dt_interval(0, 0, 0, unix_millis({timestamp_col}) * 0.001)"
    return expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch}")


def as_file_rows(scan: DataFrame, folder: str) -> DataFrame:
    """Project a ``binaryFile`` scan to ``caminho``, ``modificado_em`` (UTC) and ``conteudo``."""
    return scan.select(
        relative_path(scan.sparkSession, folder, "_metadata.file_path").alias(
            "caminho"
        ),
        as_utc("modificationTime").alias("modificado_em"),
        col("content").alias("conteudo"),
    )


def as_file_handles(scan: DataFrame, folder: str) -> DataFrame:
    """Project a ``binaryFile`` scan to ``caminho`` and full ``location``; no content is read."""
    path = relative_path(scan.sparkSession, folder, "_metadata.file_path")
    return scan.select(path.alias("caminho"), col("path").alias("location"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as ``caminho``, ``location``, ``size_bytes`` and ``modificado_em``.

    ``location`` is the full path. No content is read. Spark's scan skips empty files, so these are
    listed with a null modification time.
    """
    scan = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    path = relative_path(spark, folder, "_metadata.file_path")
    metadata_df = scan.groupBy(path.alias("caminho")).agg(
        F.max("length").alias("size_bytes"),
        F.max(as_utc("modificationTime")).alias("modificado_em"),
    )
    paths_df = list_scan_files(scan).select(
        relative_path(spark, folder, "uri").alias("caminho"),
        decode_uri("uri").alias("location"),
    )
    return paths_df.join(metadata_df, "caminho", "left").fillna({"size_bytes": 0})


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file under ``folder``, including the empty files that Spark's scan skips."""
    scan = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    files_df = as_file_rows(scan, folder)
    empty_files_df = (
        list_scan_files(scan)
        .select(relative_path(spark, folder, "uri").alias("caminho"))
        .join(files_df, "caminho", "left_anti")
        .withColumn("conteudo", lit(b""))
    )
    return union_all([files_df, empty_files_df])


def read_geojson_lines(
    spark: SparkSession, folder: str, schema: StructType, strict: bool = True
) -> DataFrame:
    """Read newline-delimited GeoJSON features, with each feature's source file in ``caminho``.

    Properties are matched to ``schema`` case-insensitively, and a ``Polygon`` becomes a single-part
    multipolygon. A malformed line fails the job if ``strict``; otherwise its ``erro`` is set to
    ``not_json``.
    """
    feature_ddl = (
        "properties map<string,string>, geometry struct<type:string,coordinates:string>"
    )
    features_df = spark.read.json(
        folder,
        schema=f"{feature_ddl}, malformed string",
        columnNameOfCorruptRecord="malformed",
        recursiveFileLookup=True,
        mode="FAILFAST" if strict else "PERMISSIVE",
    )
    multipolygon_json = expr(
        """CASE geometry.type WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']')
                              WHEN 'MultiPolygon' THEN geometry.coordinates END"""
    )
    properties = transform_keys("properties", lambda name, _: lower(name))
    property_schema = StructType(
        [field for field in schema if field.name != "geometry"]
    )
    flattened_df = features_df.select(
        *(
            try_element_at(properties, lit(name)).alias(name)
            for name in property_schema.names
        ),
        from_json(multipolygon_json, GEOMETRY_TYPE).alias("geometry"),
        relative_path(spark, folder, "_metadata.file_path").alias("caminho"),
        expr("nvl2(malformed, 'not_json', NULL) AS erro"),
    )
    metadata_cols = ["caminho", "erro"]
    return conform_to_schema(
        flattened_df, property_schema, keep=["geometry", *metadata_cols]
    ).select(*schema.names, *metadata_cols)


def profile_csv_files(
    spark: SparkSession, folder: str, separator: str = ","
) -> DataFrame:
    """Return the size, data row count and column count of each non-empty CSV file, of any size."""
    return (
        _scan_lines(spark, folder)
        .groupBy("uri", "size_bytes")
        .agg(count_if(has_text("texto")).alias("lines"), _first_line().alias("header"))
        .select(
            relative_path(spark, folder, "uri").alias("caminho"),
            "size_bytes",
            greatest(col("lines") - 1, lit(0)).alias("data_rows"),
            array_size(split_csv_line("header", separator)).alias("column_count"),
        )
    )
