"""Soil-carbon sequestration potential of soy land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from safralake.catalog import job
from safralake.functions.parsing import parse_municipality_code
from safralake.operators.aggregates import get_latest_per_key
from safralake.operators.joins import join_lookup
from safralake.operators.ordering import top_k_per_group
from safralake.operators.quantiles import compute_exact_quantiles
from safralake.plans.star.facts import MUNICIPALITY_YEAR_KEY, read_crop_fact
from safralake.plans.territory.cover import read_study_cover
from safralake.storage import materialize

# The ratio of the molar masses of carbon dioxide and carbon.
CO2_PER_CARBON = 44 / 12


def _get_latest_carbon_stocks(crop_fact: DataFrame) -> DataFrame:
    """Return each producer's latest record, preferring years with a positive carbon stock."""
    harvests = crop_fact.filter("quantidade_produzida_t > 0").selectExpr(
        *MUNICIPALITY_YEAR_KEY,
        "area_plantada_ha",
        "if(carbono_solo_t_ha > 0, carbono_solo_t_ha, NULL) AS carbono_solo_t_ha",
        "carbono_solo_t_ha > 0 IS TRUE AS measured",
    )
    return get_latest_per_key(harvests, ["codigo_ibge"], ["measured", "ano"])


def _sum_areas_by_biome(cover: DataFrame) -> DataFrame:
    """Sum areas by biome, using decimals so that equal totals tie regardless of row order."""
    decimal_area = "try_cast(area_ha AS decimal(24,6))"
    return (
        cover.withColumn("codigo_ibge", parse_municipality_code("codigo_ibge"))
        .groupBy(*MUNICIPALITY_YEAR_KEY, "bioma")
        .agg(
            expr(f"sum({decimal_area}) FILTER (WHERE area_ha > 0) AS area_ha"),
            expr(f"sum({decimal_area}) FILTER (WHERE subclasse = 'Soja') AS soy_ha"),
        )
    )


def _get_dominant_biomes(areas: DataFrame) -> DataFrame:
    biome_totals = (
        areas.dropna(subset=["bioma", "area_ha"])
        .groupBy("codigo_ibge", "bioma")
        .agg(F.sum("area_ha").alias("area_ha"))
    )
    dominant_biomes = top_k_per_group(
        biome_totals, ["codigo_ibge"], [desc("area_ha"), "bioma"], 1
    )
    return dominant_biomes.select("codigo_ibge", "bioma")


@job
def soil_carbon_potential(
    spark: SparkSession, source: str, attainable: float = 0.9
) -> DataFrame:
    """Estimate the additional carbon that each soy municipality's soy land could store.

    The target stock is the ``attainable`` quantile among soy municipalities with the same dominant
    biome; those with an unknown biome form a separate group.
    The dominant biome is the one with the largest area, with ties broken by name.
    The gap to the target, in the latest year with both production and a positive stock, is
    multiplied by the planted area, falling back to the mapped soy area if none was reported. The
    result is an upper bound for comparing municipalities, not an annual rate.
    """
    areas = materialize(_sum_areas_by_biome(read_study_cover(spark, source)))
    mapped_soy_areas = areas.groupBy(*MUNICIPALITY_YEAR_KEY).agg(
        F.sum("soy_ha").cast("double").alias("soy_ha")
    )
    stocks = materialize(
        _get_latest_carbon_stocks(read_crop_fact(spark, source))
        .join(_get_dominant_biomes(areas), "codigo_ibge", "left")
        .join(mapped_soy_areas, MUNICIPALITY_YEAR_KEY, "left")
    )
    targets = compute_exact_quantiles(
        stocks, ["bioma"], "carbono_solo_t_ha", {"carbono_atingivel_t_ha": attainable}
    )
    gap_expr = "greatest(carbono_atingivel_t_ha, carbono_solo_t_ha) - carbono_solo_t_ha"
    return (
        join_lookup(stocks, targets, ["bioma"], "left")
        .selectExpr(
            *MUNICIPALITY_YEAR_KEY,
            "bioma",
            "if(area_plantada_ha > 0, area_plantada_ha, soy_ha) AS area_soja_ha",
            "carbono_solo_t_ha",
            "carbono_atingivel_t_ha",
            f"{gap_expr} AS potencial_t_ha",
        )
        .withColumn("potencial_carbono_t", col("potencial_t_ha") * col("area_soja_ha"))
        .withColumn("potencial_co2e_t", col("potencial_carbono_t") * CO2_PER_CARBON)
    )
