"""The report's overview page, served from the persisted star schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, when

from safralake.catalog import job
from safralake.operators.scoring import (
    ScoreComponent,
    blend_score_components,
    compute_component_ranges,
)
from safralake.plans.insights.kpis import SCENARIO_YEAR_KEY, read_scenarios
from safralake.plans.insights.opportunity import SCORE_COMPONENTS
from safralake.plans.insights.slices import Slice
from safralake.plans.star.build import build_star, has_completed_build
from safralake.storage import materialize, resolve_output_dir

_DISPLAY_COLUMNS = "scenario codigo_ibge ano municipio uf latitude longitude producao_t emissao_t".split()


def build_overview_page(
    scenario_df: DataFrame, pillars: Sequence[ScoreComponent] = SCORE_COMPONENTS
) -> DataFrame:
    """Score panel rows relative to the producers in the same ``scenario`` and year."""
    df = materialize(
        scenario_df.select(
            *dict.fromkeys([*_DISPLAY_COLUMNS, *(p.column for p in pillars)])
        )
    )
    is_producer = col("producao_t") > 0
    score_columns = {
        name: when(is_producer, value)
        for name, value in blend_score_components(pillars).items()
    }
    # The ranges and mean scores have one row per scenario and year, so both are safe to broadcast.
    ranges = broadcast(
        compute_component_ranges(df.filter(is_producer), SCENARIO_YEAR_KEY, pillars)
    )
    scored_df = df.join(ranges, SCENARIO_YEAR_KEY, "left").withColumns(score_columns)
    mean_scores = broadcast(
        scored_df.groupBy(*SCENARIO_YEAR_KEY).agg(avg("score").alias("gauge"))
    )
    return scored_df.join(mean_scores, SCENARIO_YEAR_KEY).select(
        *_DISPLAY_COLUMNS, *score_columns, "gauge"
    )


@job
def star_overview_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    scenarios: Mapping[str, Slice] | None = None,
    pillars: Sequence[ScoreComponent] = SCORE_COMPONENTS,
) -> DataFrame:
    """Build the map points, table and opportunity gauge, recomputing scores for each scenario.

    ``source`` is a built star schema, or raw inputs from which one is first built in ``output``.
    Values are returned as stored and exclude quarantined rows. Only years selected by at least one
    scenario are read. Rows without production are kept for the map with a null score. ``gauge`` is
    the mean score for the row's scenario and year.
    """
    star_path = source
    if not has_completed_build(spark, source):
        star_path = resolve_output_dir(spark, output, "star_overview_report")
        build_star(spark, source, star_path)
    return build_overview_page(
        read_scenarios(spark, star_path, scenarios).rows, pillars
    )
