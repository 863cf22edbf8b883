"""Land-use composition by state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from safralake.catalog import job
from safralake.functions.columns import sum_or_zero
from safralake.functions.parsing import parse_municipality_code
from safralake.operators.trends import first_difference, share_of_total
from safralake.plans.insights.slices import Slice
from safralake.plans.territory.cover import read_study_cover


@job
def land_use_composition(
    spark: SparkSession, source: str, within: Slice = Slice()
) -> DataFrame:
    """Compute the area, share and year-over-year change of each land-cover class per state.

    The ``within`` filter is applied first, so the change is null if it excludes the previous year.
    """
    return (
        read_study_cover(spark, source)
        .filter(isnotnull("classe"))
        .withColumn("codigo_ibge", parse_municipality_code("codigo_ibge"))
        .transform(within.of_rows, source)
        .groupBy("uf", "ano", "classe")
        .agg(sum_or_zero("area_ha").alias("area_ha"))
        .withColumns(
            {
                "share_pct": share_of_total("area_ha", ["uf", "ano"]),
                "change_ha": first_difference("area_ha", ["uf", "classe"], "ano"),
            }
        )
    )
