"""Report pages computed from a shared set of filters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from safralake.catalog import job
from safralake.operators.ordering import rank, rank_distinct_values
from safralake.operators.reshape import union_all
from safralake.plans.insights.kpis import SCENARIO_YEAR_KEY, read_scenarios
from safralake.plans.insights.panel import COVER_AREA_COLUMNS
from safralake.plans.insights.slices import Slice
from safralake.storage import materialize

_RAIN_ORIGINS = {
    "observado": "observado",
    "interpolado": "interpolado",
    "sem_dado": None,
}


def _build_ranking(selected: DataFrame) -> DataFrame:
    ranks = rank_distinct_values(
        selected, SCENARIO_YEAR_KEY, "producao_t", {"value": rank().cast("double")}
    )
    return selected.join(ranks, [*SCENARIO_YEAR_KEY, "producao_t"]).selectExpr(
        *SCENARIO_YEAR_KEY, "'ranking' AS page", "string(codigo_ibge) AS item", "value"
    )


def _aggregate_production_and_intensity(selected: DataFrame) -> DataFrame:
    valid_filter = "FILTER (WHERE producao_t > 0 AND emissao_t IS NOT NULL)"
    return (
        selected.withColumn("item", expr("explode(array('total', regiao, uf))"))
        .groupBy(*SCENARIO_YEAR_KEY, "item")
        .agg(
            F.sum("producao_t").alias("production"),
            expr(
                f"sum(emissao_t) {valid_filter} / sum(producao_t) {valid_filter} AS intensity"
            ),
        )
        .unpivot([*SCENARIO_YEAR_KEY, "item"], None, "page", "value")
    )


def _aggregate_land_use_and_reliability(selected: DataFrame) -> DataFrame:
    def build_metric(page: str, item: str, value: Column) -> Column:
        return struct(
            lit(page).alias("page"), lit(item).alias("item"), value.alias("value")
        )

    metrics = [
        build_metric("land_use", name, F.sum(name)) for name in COVER_AREA_COLUMNS
    ]
    for item, origin in _RAIN_ORIGINS.items():
        origin_count = count_if(col("origem_precipitacao").eqNullSafe(origin))
        metrics.append(
            build_metric("reliability", item, 100 * origin_count / count("*"))
        )
    metrics_df = selected.groupBy(*SCENARIO_YEAR_KEY).agg(
        array(*metrics).alias("figures")
    )
    return metrics_df.select(*SCENARIO_YEAR_KEY, inline("figures"))


@job
def sliced_report_pages(
    spark: SparkSession, source: str, scenarios: Mapping[str, Slice] | None = None
) -> DataFrame:
    """Build the ranking, production, intensity, land-use and reliability pages for each scenario.

    Returns one ``value`` per ``scenario``, ``ano``, ``page`` and ``item``. Every page is computed
    from exactly the panel rows that its scenario selects in that year.
    """
    selected = materialize(read_scenarios(spark, source, scenarios).rows)
    page_builders = (
        _build_ranking,
        _aggregate_production_and_intensity,
        _aggregate_land_use_and_reliability,
    )
    return union_all(build_page(selected) for build_page in page_builders)
