"""Totals, rankings and plausibility checks of crop production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, isnotnull, when

from safralake.catalog import job
from safralake.domain import FIRST_YEAR
from safralake.functions.columns import sum_or_zero
from safralake.functions.measures import (
    percent,
    percent_of_positive,
    compute_yield_deviation,
)
from safralake.operators.aggregates import aggregate_levels
from safralake.operators.ordering import top_k, top_k_per_group
from safralake.operators.quality import profile_measures
from safralake.operators.trends import baseline_value
from safralake.plans.crops.layers import CROP_MEASURES, read_crops


@job
def crop_value_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count missing, negative, zero and positive values per crop and measure.

    Also counts rows where the harvested area exceeds the planted area.
    """
    crops = read_crops(spark, source)
    profile_df = profile_measures(
        crops, ["cultura"], CROP_MEASURES, ["aproveitamento_area_pct"]
    )
    return profile_df.drop("infinite")


@job
def crop_anomaly_leaders(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Rank the top ``k`` gaps between reported and computed yield and top ``k`` unharvested areas.

    Yield gaps suggest reporting errors; unharvested areas suggest crop losses.
    """
    computed_yield, yield_gap = compute_yield_deviation(
        "quantidade_produzida_t", "area_colhida_ha", "rendimento_medio_kg_ha"
    )
    output_cols = [
        "codigo_ibge",
        "municipio",
        "uf",
        "ano",
        "cultura",
        "rendimento_calculado_kg_ha",
    ]
    anomalies = (
        read_crops(spark, source)
        .withColumns(
            {
                "rendimento_calculado_kg_ha": computed_yield,
                "yield_gap": yield_gap,
                "unharvested": expr(
                    "if(area_nao_colhida_ha > 0, area_nao_colhida_ha, NULL)"
                ),
            }
        )
        .unpivot(output_cols, ["yield_gap", "unharvested"], "list_name", "value")
        .filter(isnotnull("value"))
    )
    order_by = [desc("value"), "codigo_ibge", "ano", "cultura", "municipio", "uf"]
    top_anomalies = top_k_per_group(anomalies, ["list_name"], order_by, k)
    return top_anomalies.select("list_name", "position", *output_cols, "value")


@job
def crop_production_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up yearly production per crop by state, region and total, with shares of the total."""
    crop_year_cols = ["cultura", "ano"]
    rollup_df = aggregate_levels(
        read_crops(spark, source),
        {
            "total": crop_year_cols,
            "region": [*crop_year_cols, "regiao"],
            "state": [*crop_year_cols, "regiao", "uf"],
        },
        [
            sum_or_zero("quantidade_produzida_t").alias("producao_t"),
            count_distinct("codigo_ibge").alias("municipalities"),
        ],
    ).filter("level != 'region' OR regiao IS NOT NULL")
    total = baseline_value("producao_t", col("level") == "total", crop_year_cols)
    return rollup_df.select(
        "level",
        "regiao",
        "uf",
        *crop_year_cols,
        "producao_t",
        "municipalities",
        percent("producao_t", total).alias("share_pct"),
    )


@job
def crop_top_producers(
    spark: SparkSession, source: str, states: int = 10, municipalities: int = 20
) -> DataFrame:
    """Rank the top-producing states and municipalities for each crop over all report years."""
    location_cols = ["codigo_ibge", "municipio", "uf"]
    totals = aggregate_levels(
        read_crops(spark, source),
        {"state": ["cultura", "uf"], "municipality": ["cultura", *location_cols]},
        [sum_or_zero("quantidade_produzida_t").alias("producao_t")],
    )
    ranked = top_k_per_group(
        totals,
        ["cultura", "level"],
        [desc("producao_t"), *location_cols],
        max(states, municipalities),
    )
    rank_limit = when(col("level") == "state", states).otherwise(municipalities)
    return ranked.filter(col("position") <= rank_limit).select(
        "cultura", "level", "position", *location_cols, "producao_t"
    )


@job
def soy_harvest_leaders(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Rank the top ``k`` soy producers of the study years, with their share of area harvested.

    The harvested share uses only the years in which both planted and harvested area were reported.
    """
    location_cols = ["codigo_ibge", "municipio", "uf"]
    has_both_areas = isnotnull("area_nao_colhida_ha")
    totals = (
        read_crops(spark, source)
        .filter((col("cultura") == "soja") & (col("ano") >= FIRST_YEAR))
        .groupBy(*location_cols)
        .agg(
            sum_or_zero("quantidade_produzida_t").alias("producao_t"),
            F.sum(when(has_both_areas, col("area_plantada_ha"))).alias(
                "area_plantada_ha"
            ),
            F.sum(when(has_both_areas, col("area_colhida_ha"))).alias(
                "area_colhida_ha"
            ),
        )
    )
    return top_k(totals, [desc("producao_t"), *location_cols], k).withColumn(
        "aproveitamento_area_pct",
        percent_of_positive("area_colhida_ha", "area_plantada_ha"),
    )
