"""Reconciliation of soy data across layers, from the raw files to the stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get

from safralake.catalog import job
from safralake.domain import FIRST_YEAR, LAST_YEAR, STUDY_YEARS
from safralake.functions.columns import array_literal, explode_years, sum_or_zero
from safralake.functions.measures import percent
from safralake.operators.reshape import (
    create_placeholder_rows,
    union_all,
    union_tagged,
    unpivot_years,
)
from safralake.operators.trends import previous_value
from safralake.plans.crops.layers import build_crop_table
from safralake.plans.crops.reports import crop_report_cells
from safralake.plans.emissions.inventory import unpivot_yearly_tonnes
from safralake.plans.emissions.soy import SUBSET_YEAR_COLUMNS, extract_product_subset
from safralake.plans.insights.panel import STANDARD_METRIC_FILTER
from safralake.plans.star.build import store_facts
from safralake.plans.star.facts import (
    build_crop_fact,
    build_emission_fact,
    parse_emission_labels,
)
from safralake.plans.star.schema import FATO_EMISSAO_SOJA, FATO_SOJA
from safralake.sources.inputs import read_input
from safralake.storage import make_unique_path

LAYERS = ("raw", "clean", "model", "load")


def _union_layers(*layers: tuple[DataFrame, str]) -> DataFrame:
    """Union the layers' ``tonnes``, tagged by ``step``, adding a placeholder per step and year."""
    layer_dfs = [
        df.selectExpr("int(ano)", f"double({value_col}) AS tonnes")
        for df, value_col in layers
    ]
    steps = create_placeholder_rows(
        layer_dfs[0].sparkSession, "step", range(len(layers))
    )
    unioned_df = union_tagged(dict(enumerate(layer_dfs)), "step")
    return union_all([unioned_df, steps.select("step", explode_years(STUDY_YEARS))])


@job
def soy_layer_trace(spark: SparkSession, source: str) -> DataFrame:
    """Count and sum soy production and emissions in the raw, clean, modelled and loaded layers.

    ``values_lost`` and ``retained_pct`` compare each layer with the previous one. The two fact
    tables are built and written as in ``star_build``, then read back as the loaded layer.
    """
    output_dir = make_unique_path(spark, "soy_layer_trace")
    star_tables = store_facts(spark, source, output_dir, [FATO_SOJA, FATO_EMISSAO_SOJA])
    crop_cells = star_tables.stored_layer("crop_cells")
    clean_emissions = star_tables.stored_layer("soy_emissions")
    raw_emissions = extract_product_subset(
        read_input(spark, source, "emission_inventory")
    )

    def filter_standard_metric(df: DataFrame) -> DataFrame:
        return df.withColumns(parse_emission_labels()).filter(STANDARD_METRIC_FILTER)

    soy_filter = "cultura = 'soja'"
    production_col = "quantidade_produzida_t"
    production = _union_layers(
        (
            crop_report_cells(spark, source).filter(
                f"{soy_filter} AND variavel = '{production_col}'"
            ),
            "valor",
        ),
        (build_crop_table(crop_cells).filter(soy_filter), production_col),
        (build_crop_fact(crop_cells, star_tables.stored_layer("soil")), production_col),
        (star_tables.stored(FATO_SOJA), production_col),
    )
    emission_fact = build_emission_fact(
        clean_emissions, star_tables.stored_layer("municipalities")
    )
    emissions = _union_layers(
        (
            unpivot_yearly_tonnes(
                filter_standard_metric(raw_emissions), [], STUDY_YEARS
            ),
            "tonnes",
        ),
        (
            unpivot_years(
                filter_standard_metric(clean_emissions),
                [],
                SUBSET_YEAR_COLUMNS,
                "tonnes",
            ),
            "tonnes",
        ),
        (emission_fact.filter(STANDARD_METRIC_FILTER), "emissao_t"),
        (
            star_tables.stored(FATO_EMISSAO_SOJA).filter(STANDARD_METRIC_FILTER),
            "emissao_t",
        ),
    )
    group_cols = ["measure", "ano"]
    return (
        union_tagged({"producao_t": production, "emissao_t": emissions}, "measure")
        .filter(col("ano").between(FIRST_YEAR, LAST_YEAR))
        .groupBy(*group_cols, "step")
        .agg(count("tonnes").alias("n"), sum_or_zero("tonnes").alias("total_t"))
        .select(
            *group_cols,
            get(array_literal(LAYERS), "step").alias("layer"),
            col("n").alias("value_count"),
            "total_t",
            (previous_value("n", group_cols, "step") - col("n")).alias("values_lost"),
            percent("total_t", previous_value("total_t", group_cols, "step")).alias(
                "retained_pct"
            ),
        )
    )
