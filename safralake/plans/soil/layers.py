"""Processed and curated soil carbon tables and their data quality checks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from safralake.catalog import job
from safralake.domain import FIRST_YEAR, LAST_YEAR, REGION_NAMES, STATE_REGIONS
from safralake.functions.columns import map_values
from safralake.functions.measures import availability_status
from safralake.functions.text import trim
from safralake.operators import quality
from safralake.operators.reshape import find_matching_columns, unpivot_years
from safralake.session import run_together
from safralake.sources.inputs import read_input
from safralake.sources.sinks import write_table
from safralake.storage import resolve_output_dir

# Maps the label columns of the raw export to their output column names.
_LABEL_RENAMES = {
    "cd_mun": "codigo_ibge",
    "nm_mun": "municipio",
    "sigla_uf": "uf",
    "sigla_rg": "regiao",
}
LOCATION_COLUMNS = list(_LABEL_RENAMES.values())


def unpivot_soil(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per input row and year, trimming labels and keeping null values."""
    year_columns = find_matching_columns(raw_df, prefix="carbon_")
    trimmed_df = raw_df.withColumns(
        {new: trim(old) for old, new in _LABEL_RENAMES.items()}
    )
    return unpivot_years(
        trimmed_df,
        [*LOCATION_COLUMNS, "area_km2", *keep],
        year_columns,
        "carbono_solo_t_ha",
    ).select(
        *LOCATION_COLUMNS,
        "ano",
        "area_km2",
        "carbono_solo_t_ha",
        availability_status("carbono_solo_t_ha").alias("status_dado"),
        *keep,
    )


def with_region_names(soil_df: DataFrame) -> DataFrame:
    """Replace region codes with region names, leaving unknown codes unchanged."""
    return soil_df.withColumn(
        "regiao", map_values("regiao", REGION_NAMES, keep_unmapped=True)
    )


def read_soil(spark: SparkSession, source: str) -> DataFrame:
    """Build the curated soil table from the raw export in the source directory."""
    return with_region_names(unpivot_soil(read_input(spark, source, "soil_carbon")))


def validate_soil(soil_df: DataFrame) -> DataFrame:
    """Return data quality results for the curated soil table, which should cover all of Brazil."""
    expectations = {
        "keys_filled": quality.filled("codigo_ibge", "uf", "regiao"),
        "non_negative": quality.non_negative("carbono_solo_t_ha"),
        "unique_key": quality.unique_key("codigo_ibge", "ano"),
        "year_bounds": quality.expect_exact_bounds("ano", FIRST_YEAR, LAST_YEAR),
        "state_count": quality.expect_distinct_count("uf", len(STATE_REGIONS)),
        "region_count": quality.expect_distinct_count("regiao", len(REGION_NAMES)),
    }
    return quality.check_expectations(soil_df, expectations)


@job
def soil_layers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Unpivot the wide soil export by municipality and year, and return the curated table.

    Writes ``processed`` (region codes), ``curated`` (region names) and ``findings``. Rows that
    fail a data quality check are counted in ``findings`` but not dropped.
    """
    output_dir = resolve_output_dir(spark, output, "soil_layers")
    processed_df = unpivot_soil(read_input(spark, source, "soil_carbon"))
    curated_df = with_region_names(processed_df)
    written_df, *_ = run_together(
        spark,
        [
            partial(
                write_table, curated_df, f"{output_dir}/curated", ["ano"], file_format
            ),
            partial(
                write_table,
                processed_df,
                f"{output_dir}/processed",
                ["ano"],
                file_format,
            ),
            lambda: write_table(
                validate_soil(curated_df), f"{output_dir}/findings", (), file_format
            ),
        ],
    )
    return written_df
