"""Municipality and year dimensions shared by all fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from safralake.catalog import job
from safralake.domain import STUDY_STATES, STUDY_YEARS
from safralake.functions.columns import explode_years
from safralake.functions.measures import hectares_to_km2, state_to_region
from safralake.functions.parsing import is_municipality_code
from safralake.operators.joins import compare_domains, merge_by_priority
from safralake.operators.quality import require_unique
from safralake.operators.reshape import create_placeholder_rows, union_tagged
from safralake.plans.crops.layers import read_reported_cells
from safralake.plans.soil.layers import read_soil
from safralake.sources.inputs import read_input
from safralake.sources.sinks import write_table
from safralake.storage import materialize, resolve_output_dir

_IDENTITY_COLUMNS = ["codigo_ibge", "municipio", "uf"]
_BOUNDARY_RENAMES = dict(zip(["cd_mun", "nm_mun", "sigla_uf"], _IDENTITY_COLUMNS))


def _filter_study_municipalities(places: DataFrame) -> DataFrame:
    return places.filter(
        col("uf").isin(*STUDY_STATES) & is_municipality_code("codigo_ibge")
    )


def build_dimension(
    boundaries: DataFrame,
    land_cover: DataFrame,
    crop_cells: DataFrame,
    register: DataFrame,
) -> DataFrame:
    """Build one row per municipality code found in the boundaries, land cover or crop reports.

    No source is complete, so all three are merged, and the name comes from the first source that
    has the code. The area comes from the land cover; the centroid and predominant biome come from
    the municipal register.
    """
    sources = [
        boundaries.withColumnsRenamed(_BOUNDARY_RENAMES).select(*_IDENTITY_COLUMNS),
        land_cover.groupBy(*_IDENTITY_COLUMNS).agg(
            F.max("area_ibge_ha").alias("area_ha")
        ),
        crop_cells.select(*_IDENTITY_COLUMNS).distinct(),
    ]
    area = hectares_to_km2(F.max("area_ha")).alias("area_km2")
    # The register has the lowest priority and no ``uf``, so register-only codes are dropped below.
    register_entries = register.selectExpr(
        "codigo_ibge", "struct(latitude, longitude, bioma) AS entry"
    )
    ranked_sources = [*map(_filter_study_municipalities, sources), register_entries]
    merged = merge_by_priority(
        ranked_sources,
        _IDENTITY_COLUMNS[0],
        _IDENTITY_COLUMNS[1:],
        area,
        F.max("entry").alias("entry"),
    )
    return merged.filter("uf IS NOT NULL").select(
        col("codigo_ibge").cast("int"),
        "municipio",
        "uf",
        state_to_region("uf").alias("regiao"),
        "area_km2",
        "entry.*",
    )


def read_dimension(
    spark: SparkSession, source: str, crop_cells: DataFrame | None = None
) -> DataFrame:
    """Build the municipality dimension from a source directory and materialize it for reuse.

    Pass ``crop_cells`` if the crop reports are already parsed, to avoid parsing them again.
    """
    return materialize(
        build_dimension(
            read_input(spark, source, "municipal_boundaries"),
            read_input(spark, source, "land_cover"),
            read_reported_cells(spark, source) if crop_cells is None else crop_cells,
            read_input(spark, source, "municipal_register"),
        )
    )


def year_dimension(spark: SparkSession) -> DataFrame:
    """Return one row per study year."""
    return create_placeholder_rows(spark, "ano", STUDY_YEARS)


def build_municipality_years(
    dimension: DataFrame, *columns: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Return one row per municipality and study year, with the given dimension columns."""
    return dimension.select("codigo_ibge", explode_years(years), *columns)


@job
def municipality_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return ``dim_municipio``: every municipality with area, centroid and biome."""
    output_dir = resolve_output_dir(spark, output, "municipality_dimension")
    dimension = read_dimension(spark, source)
    require_unique(dimension, ["codigo_ibge"], "dim_municipio")
    return write_table(dimension, f"{output_dir}/dim_municipio")


@job
def source_coverage_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Report dimension codes missing from each source, and source codes not in the dimension."""
    sources = {
        "boundaries": read_input(
            spark, source, "municipal_boundaries"
        ).withColumnsRenamed(_BOUNDARY_RENAMES),
        "cover": read_input(spark, source, "land_cover"),
        "crops": read_reported_cells(spark, source),
        "soil": read_soil(spark, source),
    }
    codes_by_source = {
        name: _filter_study_municipalities(df).selectExpr("int(codigo_ibge)")
        for name, df in sources.items()
    }
    observed = materialize(union_tagged(codes_by_source, "source").distinct())
    # The dimension is the union of all sources except the soil export.
    dimension = observed.filter("source != 'soil'")
    expected = dimension.withColumn("source", explode(lit(list(sources))))
    return compare_domains(observed, expected)
