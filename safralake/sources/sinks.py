"""Writers for full tables and segmented datasets."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lower, regexp_extract
from pyspark.sql.types import StructType

from safralake.functions.text import empty_to_null
from safralake.storage import list_child_names, exists, rename

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}
# With a non-default nullValue, unquoted empty fields read as null and quoted ones as empty strings.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "\0"},
}


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with its columns in ``schema`` order, regardless of how it is partitioned."""
    df = spark.read.load(path, file_format, schema, **_READ_OPTIONS[file_format])
    return df if df.columns == schema.names else df.select(*schema.names)


def _is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing, empty, or holds complete or partial Spark output."""
    return exists(spark, f"{path}/_SUCCESS") or all(
        name.startswith(("_", ".spark-staging", "part-")) or "=" in name
        for name in list_child_names(spark, path)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write Parquet or CSV, overwriting previous output, and return the table read back.

    Each task writes its own rows of every partition, so a skewed partition is not a bottleneck.
    ``options`` are passed to the DataFrame writer.
    """
    if not _is_replaceable(df.sparkSession, path):
        raise FileExistsError(f"{path} holds files that are not an earlier table")
    # Force static overwrite: dynamic mode would keep stale partitions absent from the new data.
    df.write.options(**(options or {}), partitionOverwriteMode="static").save(
        path,
        file_format,
        "overwrite",
        list(partition_by) or None,
        **_WRITE_OPTIONS[file_format],
    )
    return read_table(df.sparkSession, path, df.schema, file_format)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`publish_table` has completed for this path."""
    return exists(spark, path)


def make_staging_path(path: str) -> str:
    """Return a unique hidden path next to ``path``, for staging a table before renaming it."""
    parent, name = path.rsplit("/", 1)
    return f"{parent}/_drafts/{name.partition('=')[0]}-{uuid.uuid4().hex}"


def publish_table(
    df: DataFrame,
    path: str,
    check: Callable[[DataFrame], object] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a table to a staging directory, validate it with ``check``, then move it to ``path``.

    On file systems with atomic directory renames, readers never see a partial table. An existing
    table stays in place until validation passes, and is then moved under ``_drafts``.
    """
    spark = df.sparkSession
    staging_path = make_staging_path(path)
    if not _is_replaceable(spark, path):
        raise FileExistsError(f"{path} holds files that are not an earlier table")
    df.write.partitionBy(*partition_by).parquet(staging_path)
    if check:
        check(read_table(spark, staging_path, df.schema))
    if is_published(spark, path):
        rename(spark, path, f"{staging_path}-superseded")
    rename(spark, staging_path, path)
    return read_table(spark, path, df.schema)


def _segment_dir_name(segment: Column) -> Column:
    """Build a portable directory name: a readable prefix plus a hash to avoid collisions."""
    prefix = lower(regexp_extract(segment, "[A-Za-z0-9]{1,40}", 0))
    return coalesce(concat(prefix, lit("_"), F.hex(F.hash(segment))), lit("none"))


def write_segments(df: DataFrame, path: str, segment_expr: Column) -> DataFrame:
    """Write one partition per value of ``segment_expr`` and return the table read back.

    The exact value is stored in the ``segment`` column; null and empty values both go to the null
    segment.
    """
    segmented_df = df.withColumn("segment", empty_to_null(segment_expr.cast("string")))
    output_df = segmented_df.withColumn("part", _segment_dir_name(col("segment")))
    return write_table(output_df, path, ["part"]).drop("part")


def read_segment(spark: SparkSession, path: str, segment: str | None) -> DataFrame:
    """Read one segment written by :func:`write_segments`, scanning only its partition."""
    value = lit(segment).cast("string")
    predicate = (col("part") == _segment_dir_name(value)) & col("segment").eqNullSafe(
        value
    )
    return spark.read.parquet(path).filter(predicate).drop("part", "segment")
