"""Compare soy emissions with production and with state-level estimates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    format_string,
    lit,
    when,
)

from safralake.catalog import job
from safralake.domain import STUDY_YEARS
from safralake.functions.columns import explode_years
from safralake.operators.quantiles import compute_exact_quantiles
from safralake.operators.reshape import find_matching_columns
from safralake.plans.insights.panel import (
    CROP,
    EMISSION,
    read_municipal_emissions,
    read_panel,
)
from safralake.plans.insights.slices import Slice
from safralake.plans.star.facts import MUNICIPALITY_YEAR_KEY, build_state_emission_fact
from safralake.plans.territory.dimension import read_dimension
from safralake.sources.inputs import read_input
from safralake.storage import materialize

_AMOUNT_COLUMNS = ["producao_t", "emissao_t"]


def _read_emitting_producers(
    spark: SparkSession, source: str, within: Slice
) -> DataFrame:
    panel = read_panel(spark, source, [CROP, EMISSION], within)
    producers = panel.filter("producao_t > 0 AND emissao_t IS NOT NULL")
    return materialize(producers.select(*MUNICIPALITY_YEAR_KEY, *_AMOUNT_COLUMNS))


@job
def emission_intensity(
    spark: SparkSession, source: str, tolerance: float = 0.05, within: Slice = Slice()
) -> DataFrame:
    """Compute tonnes of CO2e per tonne of soy and the percentage of rows near the median.

    ``tolerance`` is relative to the median. If nearly all rows fall within it, the inventory uses
    a fixed emission factor and the ratio does not reflect a municipality's farming practices.
    """
    intensities = _read_emitting_producers(spark, source, within).withColumn(
        "intensity", col("emissao_t") / col("producao_t")
    )
    median = (
        compute_exact_quantiles(intensities, [], "intensity", {"median": 0.5})
        .first()
        .median
    )
    median_column = lit(median).cast("double")
    is_near_median = (
        F.abs(col("intensity") - median_column) <= F.abs(median_column) * tolerance
    )
    near_median_pct = intensities.agg(avg(is_near_median.cast("int")) * 100).scalar()
    return intensities.withColumns(
        {
            "typical_intensity": median_column,
            "near_typical": is_near_median,
            "near_typical_pct": near_median_pct,
        }
    )


@job
def production_emission_quadrants(
    spark: SparkSession, source: str, within: Slice = Slice()
) -> DataFrame:
    """Classify soy municipalities into quadrants by each year's median production and emissions.

    Large producers with high emissions are where reductions would have the most impact.
    """
    producers = _read_emitting_producers(spark, source, within)
    amounts = producers.unpivot("ano", _AMOUNT_COLUMNS, "measure", "value")
    medians = (
        compute_exact_quantiles(amounts, ["ano", "measure"], "value", {"median": 0.5})
        .groupBy("ano")
        .agg(
            *(
                expr(f"max(median) FILTER (WHERE measure = '{name}') AS median_{name}")
                for name in _AMOUNT_COLUMNS
            )
        )
    )

    def classify_by_median(name: str) -> Column:
        return when(col(name) > col(f"median_{name}"), "high").otherwise("low")

    quadrant = format_string(
        "%s_production_%s_emission", *map(classify_by_median, _AMOUNT_COLUMNS)
    )
    # The medians have one row per study year, so they are safe to broadcast.
    return producers.join(broadcast(medians), "ano").select(
        *producers.columns,
        *(f"median_{name}" for name in _AMOUNT_COLUMNS),
        quadrant.alias("quadrant"),
    )


@job
def state_emission_context(spark: SparkSession, source: str) -> DataFrame:
    """Join each state's total municipal soy emissions with its estimate and confidence bounds.

    Municipal emissions are aggregated first, so the join does not fan out the state rows.
    """
    states = build_state_emission_fact(read_input(spark, source, "state_emissions"))
    estimate_columns = find_matching_columns(states, "taxa_") + find_matching_columns(
        states, "emissao_"
    )
    dimension = read_dimension(spark, source)
    municipal_totals = (
        read_municipal_emissions(spark, source, dimension)
        .join(dimension.select("codigo_ibge", "uf"), "codigo_ibge")
        .groupBy("uf", "ano")
        .agg(
            count("*").alias("municipalities"),
            F.sum("emissao_t").alias("emissao_municipal_t"),
        )
    )
    return (
        states.select("*", explode_years(STUDY_YEARS))
        .join(municipal_totals, ["uf", "ano"], "left")
        .fillna({"municipalities": 0})
        .select(
            "uf",
            "ano",
            "estado",
            "municipalities",
            "emissao_municipal_t",
            *estimate_columns,
        )
    )
