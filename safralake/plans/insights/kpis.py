"""Headline report KPIs for scenarios defined by the report's five filters."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_distinct,
    desc,
    explode,
    isnotnull,
    when,
)

from safralake.catalog import job
from safralake.domain import LAST_YEAR
from safralake.functions.columns import sum_or_zero
from safralake.operators.reshape import create_placeholder_rows, union_all
from safralake.plans.insights.panel import read_panel_for
from safralake.plans.insights.slices import Slice

SCENARIO_YEAR_KEY = ["scenario", "ano"]
_DEFAULT_SCENARIOS = {
    "all": Slice(),
    f"sul_{LAST_YEAR}": Slice(regiao=["Sul"], ano=[LAST_YEAR]),
    f"centro_oeste_{LAST_YEAR}": Slice(regiao=["Centro-Oeste"], ano=[LAST_YEAR]),
    "pr_rs_high_carbon": Slice(uf=["PR", "RS"], classe_solo=["alto"]),
}


class ScenarioSelection(NamedTuple):
    """Scenario ``names`` and panel ``rows``, with each row repeated per matching ``scenario``."""

    names: list[str]
    rows: DataFrame


def read_scenarios(
    spark: SparkSession, source: str, scenarios: Mapping[str, Slice] | None = None
) -> ScenarioSelection:
    """Select the panel rows for all scenarios in one pass, from raw inputs or a built star schema.

    Defaults to the report's initial views plus ``leader``, the largest producer overall.
    """
    panel = read_panel_for(spark, source, (scenarios or _DEFAULT_SCENARIOS).values())
    if not scenarios:
        totals = panel.groupBy("codigo_ibge").agg(
            sum_or_zero("producao_t").alias("tonnes")
        )
        top_producer = totals.orderBy(desc("tonnes"), "codigo_ibge").take(1)
        scenarios = _DEFAULT_SCENARIOS | {
            "leader": Slice(codigo_ibge=[row[0] for row in top_producer])
        }
    matches = array(
        *(when(slice_.condition(), name) for name, slice_ in scenarios.items())
    )
    scenario_df = panel.withColumn("scenario", explode(matches)).filter(
        isnotnull("scenario")
    )
    return ScenarioSelection(list(scenarios), scenario_df)


@job
def sliced_kpis(
    spark: SparkSession, source: str, scenarios: Mapping[str, Slice] | None = None
) -> DataFrame:
    """Compute KPIs per scenario, filtering by state, region, year, municipality and soil class.

    Soil classes are assigned before filtering, so they are consistent across scenarios.
    """
    scenario_names, scenario_df = read_scenarios(spark, source, scenarios)
    avg_columns = [
        "rendimento_kg_ha",
        "carbono_solo_t_ha",
        "precipitacao_mm",
        "pct_cobertura_natural",
    ]
    return (
        union_all(
            [scenario_df, create_placeholder_rows(spark, "scenario", scenario_names)]
        )
        .groupBy("scenario")
        .agg(
            count_distinct("codigo_ibge").alias("municipalities"),
            *(F.sum(name).alias(name) for name in ("producao_t", "emissao_t")),
            *(avg(name).alias(name) for name in avg_columns),
        )
    )
