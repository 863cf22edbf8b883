"""Compare each municipality's soy emissions with its emissions from all sectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from safralake.catalog import job
from safralake.domain import STUDY_YEARS
from safralake.functions.columns import sum_or_zero
from safralake.functions.measures import percent_of_positive
from safralake.operators.joins import join_lookup, resolve_codes
from safralake.plans.crops.layers import read_reported_cells
from safralake.plans.emissions.history import AGRICULTURE_SECTOR
from safralake.plans.emissions.inventory import (
    EMISSION,
    REMOVAL,
    read_standard_inventory,
    unpivot_yearly_tonnes,
)
from safralake.plans.emissions.soy import SOY
from safralake.plans.soil.layers import read_soil
from safralake.plans.star.facts import MUNICIPALITY_YEAR_KEY, build_crop_fact
from safralake.plans.territory.dimension import build_municipality_years, read_dimension
from safralake.storage import materialize

_FLOW = "emissao_remocao_bunker"
_CATEGORY = "categoria_emissora"
# Maps each output column to the SQL predicate that selects the inventory rows to sum.
_SUM_CONDITIONS = {
    "emissoes_t": f"{_FLOW} = '{EMISSION}'",
    "remocoes_t": f"{_FLOW} = '{REMOVAL}'",
    "agropecuaria_t": f"{_FLOW} = '{EMISSION}' AND setor_de_emissao = '{AGRICULTURE_SECTOR}'",
    "soja_t": f"{_FLOW} = '{EMISSION}' AND produto_ou_sistema = '{SOY}'",
}


def _top_category() -> Column:
    """Return an aggregate expression for the category with the highest emissions.

    Totals are rounded to the gram so that floating-point summation order cannot break ties.
    """
    tonnes = F.round("emissoes_t", 6)
    sort_key = when((tonnes > 0) & isnotnull(_CATEGORY), struct(-tonnes, _CATEGORY))
    return F.min(sort_key)[_CATEGORY]


def compute_municipal_balances(inventory: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute totals and the top emission category per IBGE code and study year.

    Unmatched names are grouped under a null code. Rows are pre-aggregated by name before the join
    to avoid skew from municipalities that report each site separately.
    """
    location_keys = ["municipio", "estado"]
    non_bunker_rows = inventory.filter(col(_FLOW).isin(EMISSION, REMOVAL))
    id_columns = [
        *location_keys,
        _CATEGORY,
        _FLOW,
        "setor_de_emissao",
        "produto_ou_sistema",
    ]
    conditional_sums = [
        sum_or_zero(when(expr(condition), col("tonnes"))).alias(name)
        for name, condition in _SUM_CONDITIONS.items()
    ]
    by_name = (
        unpivot_yearly_tonnes(non_bunker_rows, id_columns, STUDY_YEARS)
        .groupBy(*location_keys, _CATEGORY, "ano")
        .agg(*conditional_sums)
    )
    code_lookup = resolve_codes(
        non_bunker_rows.select(*location_keys).distinct(), *location_keys, dimension
    )
    totals = [F.sum(name).alias(name) for name in _SUM_CONDITIONS]
    return (
        join_lookup(by_name, code_lookup, location_keys)
        .groupBy(*MUNICIPALITY_YEAR_KEY, _CATEGORY)
        .agg(*totals)
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(*totals, _top_category().alias("leading_category"))
    )


@job
def municipal_emission_profile(spark: SparkSession, source: str) -> DataFrame:
    """Join each municipality's soy production with its emissions and removals from all sectors.

    Includes soy's share of emissions and the top emission category, with ties broken by ascending
    name. Municipalities missing from the latest inventory have null emissions. Unmatched inventory
    rows are summed into one extra row per year with a null code, so that the totals reconcile with
    the inventory.
    """
    crop_cells = materialize(read_reported_cells(spark, source))
    dimension = read_dimension(spark, source, crop_cells)
    balances = compute_municipal_balances(
        read_standard_inventory(spark, source), dimension
    )
    return (
        build_municipality_years(dimension, "uf")
        .join(
            build_crop_fact(crop_cells, read_soil(spark, source)),
            MUNICIPALITY_YEAR_KEY,
            "left",
        )
        .join(balances, MUNICIPALITY_YEAR_KEY, "full")
        .select(
            *MUNICIPALITY_YEAR_KEY,
            "uf",
            col("quantidade_produzida_t").alias("producao_t"),
            "emissoes_t",
            "remocoes_t",
            expr("emissoes_t + remocoes_t AS liquidas_t"),
            "agropecuaria_t",
            "soja_t",
            percent_of_positive("soja_t", "emissoes_t").alias("soy_share_pct"),
            "leading_category",
        )
    )
