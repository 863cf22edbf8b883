"""Land cover of the study states and years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from safralake.domain import FIRST_YEAR, LAST_YEAR, STUDY_STATES
from safralake.sources.inputs import read_input


def read_study_cover(spark: SparkSession, source: str) -> DataFrame:
    """Read the land-cover rows of the study states and years, dropping exact duplicates."""
    in_study = col("ano").between(FIRST_YEAR, LAST_YEAR) & col("uf").isin(*STUDY_STATES)
    return read_input(spark, source, "land_cover").filter(in_study).distinct()
