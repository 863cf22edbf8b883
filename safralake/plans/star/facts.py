"""Unrounded soy, land cover and emission facts, shared by analyses and the star schema build."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, size

from safralake.catalog import job
from safralake.domain import FIRST_YEAR, LAST_YEAR, STUDY_STATES
from safralake.functions.measures import (
    has_production,
    percent_of_positive,
    state_to_region,
    split_gas_label,
)
from safralake.functions.parsing import is_municipality_code, parse_br_number
from safralake.functions.text import regexp_extract_or_null, trim
from safralake.operators.joins import join_lookup, resolve_codes
from safralake.operators.ordering import with_surrogate_key
from safralake.operators.quality import require_foreign_key, require_unique
from safralake.operators.reshape import unpivot_years
from safralake.plans.crops.layers import compute_crop_measures, read_reported_cells
from safralake.plans.emissions.soy import SUBSET_YEAR_COLUMNS, SOY, read_soy_emissions
from safralake.plans.soil.layers import read_soil
from safralake.plans.star.schema import FATO_EMISSAO_ESTADO, FATO_EMISSAO_SOJA
from safralake.plans.territory.cover import read_study_cover
from safralake.plans.territory.dimension import read_dimension
from safralake.session import run_together
from safralake.sources.inputs import read_input
from safralake.sources.sinks import write_table
from safralake.storage import materialize, resolve_output_dir

MUNICIPALITY_YEAR_KEY = ["codigo_ibge", "ano"]
# SQL filter for the rows summed by each land cover measure. Soy is a subset of agriculture.
COVER_CLASSES = {
    "agricultura": "classe = 'Agricultura'",
    "soja_mapbiomas": "subclasse = 'Soja'",
    "cobertura_natural": "classe = 'Cobertura natural'",
    "pastagem": "classe = 'Pastagem'",
}


def build_crop_fact(crop_cells: DataFrame, soil: DataFrame) -> DataFrame:
    """Compute soy measures and mean soil carbon by municipality code and year, ignoring names."""
    soy_df = crop_cells.filter(
        (col("cultura") == "soja")
        & col("ano").between(FIRST_YEAR, LAST_YEAR)
        & col("uf").isin(*STUDY_STATES)
    )
    carbon_df = soil.groupBy(*MUNICIPALITY_YEAR_KEY).agg(
        avg("carbono_solo_t_ha").alias("carbono_solo_t_ha")
    )
    # Both sides are already partitioned by the join keys, so a broadcast would only add a step.
    return (
        compute_crop_measures(soy_df, MUNICIPALITY_YEAR_KEY)
        .join(carbon_df.hint("merge"), MUNICIPALITY_YEAR_KEY, "left")
        .withColumns(
            {
                "codigo_ibge": col("codigo_ibge").cast("int"),
                "tem_dado_producao": has_production("quantidade_produzida_t"),
            }
        )
    )


def read_crop_fact(spark: SparkSession, source: str) -> DataFrame:
    """Build the soy fact directly from the source directory."""
    return build_crop_fact(read_reported_cells(spark, source), read_soil(spark, source))


@job
def crop_fact(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write and return ``fato_soja``: soy production with soil carbon by municipality and year."""
    output_dir = resolve_output_dir(spark, output, "crop_fact")
    fact_df = materialize(read_crop_fact(spark, source))
    require_unique(fact_df, MUNICIPALITY_YEAR_KEY, "fato_soja")
    return write_table(fact_df, f"{output_dir}/fato_soja", ["ano"])


def build_cover_fact(cover: DataFrame) -> DataFrame:
    """Compute hectares and share of municipal area per cover class, and list the biomes present."""
    area_exprs = [
        expr(f"coalesce(sum(area_ha) FILTER (WHERE {predicate}), 0) AS area_{name}_ha")
        for name, predicate in COVER_CLASSES.items()
    ]
    totals_df = (
        cover.filter(is_municipality_code("codigo_ibge"))
        .groupBy(col("codigo_ibge").cast("int"), "ano")
        .agg(
            *area_exprs,
            F.max("area_ibge_ha").alias("whole_ha"),
            expr("sort_array(collect_set(bioma) FILTER (WHERE area_ha > 0)) AS biomes"),
        )
    )
    return totals_df.select(
        *MUNICIPALITY_YEAR_KEY,
        *(f"area_{name}_ha" for name in COVER_CLASSES),
        *(
            percent_of_positive(f"area_{name}_ha", "whole_ha").alias(f"pct_{name}")
            for name in COVER_CLASSES
        ),
        expr(
            "if(size(biomes) > 0, array_join(biomes, ', '), NULL) AS biomas_presentes"
        ),
        size("biomes").alias("quantidade_biomas"),
    )


def read_cover_fact(spark: SparkSession, source: str) -> DataFrame:
    """Build the land cover fact directly from the source directory."""
    return build_cover_fact(read_study_cover(spark, source))


@job
def cover_fact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return ``fato_cobertura``: farmland, soy, natural cover and pasture by year."""
    output_dir = resolve_output_dir(spark, output, "cover_fact")
    return write_table(
        read_cover_fact(spark, source), f"{output_dir}/fato_cobertura", ["ano"]
    )


@job
def emission_name_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each municipality name in the inventories to its IBGE code, where unambiguous.

    The inventories contain no municipality codes. Use this report to review unmatched names.
    """
    names_df = (
        read_input(spark, source, "emission_inventory")
        .groupBy("municipio", "estado")
        .agg(count("*").alias("row_count"))
    )
    resolved_df = resolve_codes(
        names_df, "municipio", "estado", read_dimension(spark, source)
    )
    return resolved_df.select(
        "municipio", "estado", "status", "codigo_ibge", "row_count"
    )


def parse_emission_labels() -> dict[str, Column]:
    """Return expressions that parse the compound soy emission labels into separate columns."""
    metric, unit = split_gas_label("gas")
    return {
        "metodologia": col("fonte_metodologia"),
        "metrica": metric,
        "unidade": unit,
        "tipo_emissao": regexp_extract_or_null("recorte", "^(Diretas|Indiretas)"),
    }


def build_emission_fact(
    soy_emissions_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Build one row per input row and year, joining codes before the six years are unpivoted."""
    join_keys = ["municipio", "estado"]
    codes_df = resolve_codes(
        soy_emissions_df.select(*join_keys).distinct(), *join_keys, dimension_df
    )
    joined_df = join_lookup(
        soy_emissions_df.withColumns(parse_emission_labels()),
        codes_df,
        join_keys,
        "left",
    )
    output_columns = [
        name for name in FATO_EMISSAO_SOJA.columns if name != "id_emissao"
    ]
    id_columns = [name for name in output_columns if name not in ("ano", "emissao_t")]
    unpivoted_df = unpivot_years(
        joined_df, id_columns, SUBSET_YEAR_COLUMNS, "emissao_t"
    )
    return with_surrogate_key(unpivoted_df.select(*output_columns), "id_emissao")


@job
def emission_fact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return ``fato_emissao_soja``: soy emissions by year, method, type and location.

    Rows with an unmatched or ambiguous municipality are kept with a null code. The same activity
    appears under every methodology and metric, so filter to one of each before summing.
    """
    output_dir = resolve_output_dir(spark, output, "emission_fact")
    dimension_df = read_dimension(spark, source)
    fact_df = build_emission_fact(read_soy_emissions(spark, source), dimension_df)
    # Surrogate keys are only stable once written, so validate the written table.
    written_df = write_table(fact_df, f"{output_dir}/fato_emissao_soja", ["ano"])
    run_together(
        spark,
        [
            lambda: require_unique(written_df, ["id_emissao"], "fato_emissao_soja"),
            lambda: require_foreign_key(
                written_df, dimension_df, ["codigo_ibge"], "fato_emissao_soja"
            ),
        ],
    )
    return written_df


def build_state_emission_fact(estimates_df: DataFrame) -> DataFrame:
    """Select each study state's soy estimate and parse its Brazilian-format numbers as decimals."""
    measure_fields = [
        field for field in FATO_EMISSAO_ESTADO.fields if not field.max_length
    ]
    return (
        estimates_df.filter((col("cultura") == SOY) & col("uf").isin(*STUDY_STATES))
        .select(
            "uf",
            trim("estado").alias("estado"),
            state_to_region("uf").alias("regiao"),
            "cultura",
            *(
                parse_br_number(field.name, field.sql_type).alias(field.name)
                for field in measure_fields
            ),
        )
        .distinct()
    )


@job
def state_emission_fact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return ``fato_emissao_estado``: state soy emissions with confidence bounds."""
    output_dir = resolve_output_dir(spark, output, "state_emission_fact")
    fact_df = build_state_emission_fact(read_input(spark, source, "state_emissions"))
    return write_table(fact_df, f"{output_dir}/fato_emissao_estado")
