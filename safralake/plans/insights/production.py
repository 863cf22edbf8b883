"""Soy production rankings and aggregates by region and soil class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, isnotnull

from safralake.catalog import job
from safralake.functions.columns import sum_or_zero
from safralake.operators.ordering import cumulative_share, rank, rank_distinct_values
from safralake.operators.trends import share_of_total, step_change_pct
from safralake.plans.crops.layers import read_reported_cells
from safralake.plans.insights.slices import Slice, with_soil_class
from safralake.plans.soil.layers import read_soil
from safralake.plans.star.facts import (
    MUNICIPALITY_YEAR_KEY,
    build_crop_fact,
    read_crop_fact,
)
from safralake.plans.territory.dimension import read_dimension
from safralake.session import run_together
from safralake.storage import materialize


@job
def production_by_soil_class(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate soy area, production and yield by year and soil-carbon tercile."""
    return (
        with_soil_class(materialize(read_crop_fact(spark, source)))
        .groupBy("ano", "classe_solo")
        .agg(
            count("*").alias("municipalities"),
            sum_or_zero("area_plantada_ha").alias("area_plantada_ha"),
            sum_or_zero("quantidade_produzida_t").alias("producao_t"),
            avg("rendimento_medio_kg_ha").alias("rendimento_medio_kg_ha"),
            avg("carbono_solo_t_ha").alias("carbono_medio_t_ha"),
        )
    )


@job
def soy_municipal_ranks(
    spark: SparkSession, source: str, within: Slice = Slice()
) -> DataFrame:
    """Rank soy municipalities by production and yield per year, with year-over-year change.

    ``cumulative_share_pct`` measures concentration: the combined share of all producers at least
    this large. Ranks and shares are computed ``within`` the slice. The year-over-year change is
    computed before filtering, so it can use a previous year outside the slice.
    """
    producers = materialize(
        read_crop_fact(spark, source)
        .withColumnRenamed("quantidade_produzida_t", "producao_t")
        .filter(isnotnull("producao_t"))
        .select(*MUNICIPALITY_YEAR_KEY, "producao_t", "rendimento_medio_kg_ha")
        .withColumn("yoy_pct", step_change_pct("producao_t", ["codigo_ibge"], "ano"))
        .transform(within.of_rows, source)
    )
    production_metrics = {
        "production_rank": rank(),
        "cumulative_share_pct": cumulative_share(),
    }
    yield_metrics = {"yield_rank": rank()}
    production_ranks, yield_ranks = run_together(
        spark,
        [
            lambda: rank_distinct_values(
                producers, ["ano"], "producao_t", production_metrics
            ),
            lambda: rank_distinct_values(
                producers, ["ano"], "rendimento_medio_kg_ha", yield_metrics
            ),
        ],
    )
    return (
        producers.join(production_ranks, ["ano", "producao_t"])
        .join(yield_ranks, ["ano", "rendimento_medio_kg_ha"], "left")
        .select(
            *MUNICIPALITY_YEAR_KEY,
            "producao_t",
            "production_rank",
            "yield_rank",
            "cumulative_share_pct",
            "yoy_pct",
        )
    )


@job
def soy_region_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare yearly soy production, yield, share and growth between the Centre-West and South.

    Yield is area-weighted over the municipalities that report both production and harvested area.
    """
    valid_filter = (
        "FILTER (WHERE quantidade_produzida_t IS NOT NULL AND area_colhida_ha > 0)"
    )
    weighted_yield = f"sum(quantidade_produzida_t) {valid_filter} * 1000 / sum(area_colhida_ha) {valid_filter}"
    crop_cells = materialize(read_reported_cells(spark, source))
    return (
        build_crop_fact(crop_cells, read_soil(spark, source))
        .join(
            read_dimension(spark, source, crop_cells).select("codigo_ibge", "regiao"),
            "codigo_ibge",
        )
        .groupBy("regiao", "ano")
        .agg(
            count_if(col("quantidade_produzida_t") > 0).alias("producers"),
            sum_or_zero("quantidade_produzida_t").alias("producao_t"),
            expr(weighted_yield).alias("rendimento_kg_ha"),
        )
        .withColumns(
            {
                "share_pct": share_of_total("producao_t", ["ano"]),
                "yoy_pct": step_change_pct("producao_t", ["regiao"], "ano"),
            }
        )
    )
