"""The municipal panel: a wide table of all facts, with one row per municipality and year."""

from collections.abc import Collection, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from safralake.catalog import job
from safralake.operators.aggregates import aggregate_levels
from safralake.operators.joins import resolve_codes
from safralake.operators.reshape import full_join_all, unpivot_years
from safralake.operators.trends import correlate_columns
from safralake.plans.crops.layers import read_reported_cells
from safralake.plans.emissions.soy import SUBSET_YEAR_COLUMNS, read_soy_emissions
from safralake.plans.insights.slices import Slice, with_soil_class
from safralake.plans.soil.layers import read_soil
from safralake.plans.star import schema
from safralake.plans.star.build import (
    StarVersion,
    has_completed_build,
    get_latest_version,
)
from safralake.plans.star.climate import build_climate_fact, read_station_network
from safralake.plans.star.facts import (
    COVER_CLASSES,
    MUNICIPALITY_YEAR_KEY,
    build_crop_fact,
    parse_emission_labels,
    read_cover_fact,
)
from safralake.plans.territory.dimension import build_municipality_years, read_dimension
from safralake.session import run_once, run_together
from safralake.storage import materialize

CROP = "fato_soja"
CLIMATE = "fato_clima"
COVER = "fato_cobertura"
EMISSION = "fato_emissao_soja"
COVER_AREA_COLUMNS = [f"area_{name}_ha" for name in COVER_CLASSES]
# Mapping from source column to panel column for each fact table.
FACT_COLUMNS = {
    CROP: {
        "area_plantada_ha": "area_plantada_ha",
        "quantidade_produzida_t": "producao_t",
        "rendimento_medio_kg_ha": "rendimento_kg_ha",
        "carbono_solo_t_ha": "carbono_solo_t_ha",
        "tem_dado_producao": "tem_dado_producao",
    },
    CLIMATE: {
        "precipitacao_anual_mm": "precipitacao_mm",
        "temperatura_media_anual_c": "temperatura_c",
        "umidade_media_anual_pct": "umidade_pct",
        "origem_precipitacao": "origem_precipitacao",
    },
    COVER: {
        **{name: name for name in COVER_AREA_COLUMNS},
        "pct_cobertura_natural": "pct_cobertura_natural",
    },
    EMISSION: {"emissao_t": "emissao_t"},
}
_PLACE_COLUMNS = ("municipio", "uf", "regiao", "bioma", "latitude", "longitude")
# Filter to a single methodology and metric so that each emitting activity is counted once.
STANDARD_METRIC_FILTER = "metodologia = 'AR6' AND metrica = 'GWP'"


def _year_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in SUBSET_YEAR_COLUMNS]


def _read_emissions_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Sum standard-metric soy emissions by municipality name and state, before code resolution."""
    labelled_df = read_soy_emissions(spark, source).withColumns(parse_emission_labels())
    return (
        labelled_df.filter(STANDARD_METRIC_FILTER)
        .groupBy("municipio", "estado")
        .agg(*_year_sums())
    )


def read_municipal_emissions(
    spark: SparkSession, source: str, dimension: DataFrame
) -> DataFrame:
    """Return ``emissao_t`` per municipality and year, dropping names that resolve to no code."""
    by_name = _read_emissions_by_name(spark, source)
    resolved_df = resolve_codes(by_name, "municipio", "estado", dimension)
    by_code = (
        resolved_df.filter("status = 'matched'")
        .groupBy("codigo_ibge")
        .agg(*_year_sums())
    )
    return unpivot_years(by_code, ["codigo_ibge"], SUBSET_YEAR_COLUMNS, "emissao_t")


def _project_fact_to_panel(fact: str, rows: DataFrame) -> DataFrame:
    numeric_columns = [
        name for name in FACT_COLUMNS[fact] if dict(rows.dtypes)[name] != "string"
    ]
    return rows.withColumns(
        {name: col(name).cast("double") for name in numeric_columns}
    ).selectExpr(
        "codigo_ibge",
        "int(ano)",
        *(f"{old} AS {new}" for old, new in FACT_COLUMNS[fact].items()),
    )


def _build_panel_from_raw(
    spark: SparkSession, source: str, facts: Sequence[str]
) -> DataFrame:
    """Build the panel from raw inputs, unioning the facts to combine them in a single shuffle."""
    get_crop_cells = run_once(lambda: materialize(read_reported_cells(spark, source)))
    get_dimension = run_once(lambda: read_dimension(spark, source, get_crop_cells()))

    def build_climate() -> DataFrame:
        network = read_station_network(spark, source)
        return build_climate_fact(get_dimension(), network)

    builders = {
        CROP: lambda: build_crop_fact(get_crop_cells(), read_soil(spark, source)),
        CLIMATE: build_climate,
        COVER: partial(read_cover_fact, spark, source),
        EMISSION: lambda: read_municipal_emissions(spark, source, get_dimension()),
    }
    municipalities, *fact_dfs = run_together(
        spark, [get_dimension, *(builders[fact] for fact in facts)]
    )
    dfs = [
        build_municipality_years(municipalities, *_PLACE_COLUMNS),
        *map(_project_fact_to_panel, facts, fact_dfs),
    ]
    # Every municipality in the dimension has a state, so this drops only unmatched fact rows.
    return full_join_all(dfs, MUNICIPALITY_YEAR_KEY).filter("uf IS NOT NULL")


def _read_stored_fact(version: StarVersion, fact: str, predicate: Column) -> DataFrame:
    if fact == EMISSION:
        fact_df = version.stored(schema.RESUMO_EMISSAO_SOJA).filter(
            STANDARD_METRIC_FILTER
        )
    else:
        fact_df = version.stored(
            next(table for table in schema.FACTS if table.name == fact)
        )
    return _project_fact_to_panel(fact, fact_df.filter(predicate))


def _read_panel_from_star(
    version: StarVersion, facts: Sequence[str], bounding_slice: Slice
) -> DataFrame:
    """Read the panel from a built star schema, pruning years and buckets by ``bounding_slice``."""
    # The biome is in this layer but not the stored dimension. It is scanned only if biome is used.
    municipality_layer = version.stored_layer("municipalities")
    biomes = municipality_layer.groupBy("codigo_ibge").agg(
        F.max("bioma").alias("bioma")
    )
    municipalities = (
        version.stored(schema.DIM_MUNICIPIO)
        .filter(bounding_slice.condition("uf", "regiao", "codigo_ibge"))
        .withColumns(
            {name: col(name).cast("double") for name in ("latitude", "longitude")}
        )
        .join(biomes, "codigo_ibge", "left")
    )
    panel = build_municipality_years(municipalities, *_PLACE_COLUMNS).filter(
        bounding_slice.condition("ano")
    )
    # With the year as a second equi-join key, Spark would shuffle both sides despite bucketing.
    join_condition = expr("codigo_ibge = _code AND ano - _year = 0")
    for fact in facts:
        fact_df = _read_stored_fact(
            version, fact, bounding_slice.condition(*MUNICIPALITY_YEAR_KEY)
        )
        fact_df = fact_df.withColumnsRenamed({"codigo_ibge": "_code", "ano": "_year"})
        panel = panel.join(fact_df, join_condition, "left").drop("_code", "_year")
    return panel


def read_panel_for(
    spark: SparkSession,
    source: str,
    slices: Collection[Slice],
    facts: Sequence[str] = tuple(FACT_COLUMNS),
) -> DataFrame:
    """Read a superset of the slices' panel rows, adding ``classe_solo`` if any filters on it."""
    needs_soil_class = any(slice_.classe_solo is not None for slice_ in slices)
    if not has_completed_build(spark, source):
        panel = _build_panel_from_raw(spark, source, facts)
        return with_soil_class(materialize(panel)) if needs_soil_class else panel
    version = get_latest_version(spark, source)
    bounding_slice = Slice.around(slices)
    panel = _read_panel_from_star(version, facts, bounding_slice)
    if not needs_soil_class:
        return panel
    return with_soil_class(
        panel, peers=_read_stored_fact(version, CROP, bounding_slice.condition("ano"))
    )


def read_panel(
    spark: SparkSession,
    source: str,
    facts: Sequence[str] = tuple(FACT_COLUMNS),
    within: Slice = Slice(),
) -> DataFrame:
    """Read the panel rows ``within`` a slice, loading only the listed ``facts``.

    ``source`` is a directory of raw inputs or, to skip all cleaning, the output of ``star_build``.
    Each fact is aggregated to one row per municipality and year before the join, which avoids
    double counting and key skew.
    """
    panel = read_panel_for(spark, source, [within], facts)
    return panel.filter(within.condition()).drop("classe_solo")


@job
def municipal_panel(spark: SparkSession, source: str) -> DataFrame:
    """Return production, soil, climate, land cover and emissions per municipality and study year.

    Values missing from a fact table are null, never 0.
    """
    farmland_columns = [
        name for name in COVER_AREA_COLUMNS if name != "area_cobertura_natural_ha"
    ]
    detail_columns = [
        "latitude",
        "longitude",
        "tem_dado_producao",
        "origem_precipitacao",
        *farmland_columns,
    ]
    return read_panel(spark, source).drop(*detail_columns)


@job
def territory_rollup(
    spark: SparkSession, source: str, within: Slice = Slice()
) -> DataFrame:
    """Roll up yearly soy area, production, natural cover and emissions to each territory level."""
    sum_cols = [
        "area_plantada_ha",
        "producao_t",
        "area_cobertura_natural_ha",
        "emissao_t",
    ]
    level_columns = {
        "region": "regiao",
        "state": "uf",
        "municipality": "codigo_ibge",
        "biome": "bioma",
    }
    totals = aggregate_levels(
        read_panel(spark, source, [CROP, COVER, EMISSION], within),
        {
            "total": ["ano"],
            **{level: ["ano", column] for level, column in level_columns.items()},
        },
        [
            count("*").alias("municipalities"),
            count_if(col("producao_t") > 0).alias("producers"),
            *(F.sum(name).alias(name) for name in sum_cols),
        ],
    )
    level_keys_sql = ", ".join(f"string({column})" for column in level_columns.values())
    place_expr = f"if(level = 'total', level, coalesce({level_keys_sql})) AS place"
    return totals.selectExpr(
        "level", place_expr, "ano", "municipalities", "producers", *sum_cols
    )


@job
def panel_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of panel measures over each region's municipality-years."""
    measures = [
        "carbono_solo_t_ha",
        "emissao_t",
        "pct_cobertura_natural",
        "precipitacao_mm",
        "producao_t",
        "rendimento_kg_ha",
        "temperatura_c",
        "umidade_pct",
    ]
    pairs = list(combinations(measures, 2))
    correlations = correlate_columns(
        read_panel(spark, source), ["regiao"], pairs, min_span=1e-6
    )
    return correlations.withColumnsRenamed({"a": "variable_a", "b": "variable_b"})
