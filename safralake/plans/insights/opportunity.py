"""Opportunity index that scores municipalities by decarbonisation potential.

The index prioritises further analysis. It does not certify eligibility for carbon credits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from safralake.catalog import job
from safralake.operators.quantiles import compute_score_tercile_cuts, tercile_label
from safralake.operators.scoring import (
    ScoreComponent,
    blend_score_components,
    compute_component_ranges,
)
from safralake.plans.insights.panel import read_panel
from safralake.plans.insights.slices import Slice
from safralake.plans.star.facts import MUNICIPALITY_YEAR_KEY
from safralake.storage import materialize

# Use total emissions: per-tonne or per-hectare values would be redundant with yield.
SCORE_COMPONENTS = (
    ScoreComponent("rendimento_kg_ha"),
    ScoreComponent("precipitacao_mm"),
    ScoreComponent("emissao_t", inverted=True),
    ScoreComponent("carbono_solo_t_ha"),
    ScoreComponent("pct_cobertura_natural"),
)
OPPORTUNITY_CLASSES = ("baixa", "media", "alta")


def score_opportunities(
    producers: DataFrame, pillars: Sequence[ScoreComponent] = SCORE_COMPONENTS
) -> DataFrame:
    """Score and classify materialized panel rows relative to other rows from the same year."""
    # The ranges and cut points have one row per study year, so both are safe to broadcast.
    ranges = broadcast(compute_component_ranges(producers, ["ano"], pillars))
    score_columns = blend_score_components(pillars)
    scored_df = (
        producers.join(ranges, "ano")
        .withColumns(score_columns)
        .select(*MUNICIPALITY_YEAR_KEY, *score_columns)
    )
    cuts = broadcast(compute_score_tercile_cuts(scored_df, ["ano"], "score"))
    return scored_df.join(cuts, "ano", "left").select(
        *scored_df.columns, tercile_label("score", OPPORTUNITY_CLASSES).alias("classe")
    )


@job
def opportunity_index(
    spark: SparkSession,
    source: str,
    pillars: Sequence[ScoreComponent] = SCORE_COMPONENTS,
    within: Slice = Slice(),
) -> DataFrame:
    """Prioritise soy municipalities by yield, rain, low emissions, soil carbon and natural cover.

    The score ranges from 0 to 100 and is relative to the year's producers ``within`` the slice.
    ``classe`` is the row's tercile among that year's distinct scores.
    """
    producers = read_panel(spark, source, within=within).filter("producao_t > 0")
    inputs_df = producers.select(
        *MUNICIPALITY_YEAR_KEY, *(component.column for component in pillars)
    )
    return score_opportunities(materialize(inputs_df), pillars)
