"""Municipal boundaries of the study states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
)

from safralake.catalog import job
from safralake.domain import STUDY_STATES
from safralake.functions.columns import sum_or_zero
from safralake.functions.geometry import bounding_box, vertices
from safralake.operators.ordering import sample_n
from safralake.sources.inputs import read_input
from safralake.sources.sinks import write_table
from safralake.storage import resolve_output_dir


def read_study_boundaries(spark: SparkSession, source: str) -> DataFrame:
    """Read the municipal boundaries of the study states, without deduplicating."""
    boundaries = read_input(spark, source, "municipal_boundaries")
    return boundaries.filter(col("sigla_uf").isin(*STUDY_STATES))


@job
def boundary_checks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the study boundaries to ``outlines`` and profile codes, geometries and extent by state.

    A municipality with a null or empty geometry can never be matched to a station.
    """
    output_dir = resolve_output_dir(spark, output, "boundary_checks")
    boundaries = write_table(
        read_study_boundaries(spark, source), f"{output_dir}/outlines"
    )
    bbox = bounding_box(col("points"))
    vertex_count = array_size("points")
    return (
        boundaries.withColumn("points", vertices("geometry"))
        .groupBy(col("sigla_uf").alias("uf"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("cd_mun").alias("municipalities"),
            (count("*") - count_distinct("cd_mun")).alias("duplicate_codes"),
            count_if(isnull("geometry")).alias("null_geometries"),
            count_if(vertex_count == 0).alias("empty_geometries"),
            sum_or_zero(vertex_count).alias("vertices"),
            F.min(bbox["west"]).alias("min_longitude"),
            F.max(bbox["east"]).alias("max_longitude"),
            F.min(bbox["south"]).alias("min_latitude"),
            F.max(bbox["north"]).alias("max_latitude"),
        )
    )


@job
def boundary_sample(
    spark: SparkSession, source: str, n: int = 10, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of municipalities for manual inspection."""
    return sample_n(
        read_study_boundaries(spark, source).drop("geometry"), ["cd_mun"], n, seed
    )
