"""The processed and curated crop tables and their data quality expectations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_set, when

from safralake.catalog import job
from safralake.domain import FIRST_YEAR, LAST_YEAR, REPORT_YEARS
from safralake.functions.measures import area_indicators, state_to_region
from safralake.functions.text import split_name_state
from safralake.operators import quality
from safralake.operators.reshape import pivot_first
from safralake.plans.crops.reports import (
    BLOCK_MEASURES,
    CROPS,
    parse_data_lines,
    parse_line_cells,
)
from safralake.session import run_together
from safralake.sources.inputs import read_input
from safralake.sources.sinks import write_table
from safralake.storage import materialize, resolve_output_dir

REPORTED_MEASURES = tuple(BLOCK_MEASURES.values())
CROP_MEASURES = (
    *REPORTED_MEASURES[:2],
    "area_nao_colhida_ha",
    "aproveitamento_area_pct",
    *REPORTED_MEASURES[2:],
)


def reported_cells(report: DataFrame) -> DataFrame:
    """Return the report's numeric cells, with the place name split into ``municipio`` and ``uf``.

    Lines whose name has no state suffix are dropped.
    """
    municipality, state = split_name_state("municipio_original")
    lines = (
        parse_data_lines(report)
        .withColumns({"municipio": municipality, "uf": state})
        .filter("uf IS NOT NULL")
        .drop("municipio_original")
    )
    return parse_line_cells(lines).filter("valor IS NOT NULL").drop("cell")


def read_reported_cells(spark: SparkSession, source: str) -> DataFrame:
    """Read the crop reports in ``source`` and parse them with :func:`reported_cells`."""
    return reported_cells(read_input(spark, source, "crop_report"))


def compute_crop_measures(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the seven crop measures per key. On conflict, the first by file and line is kept."""
    line_order = ["arquivo", "linha"]
    pivoted_df = pivot_first(
        cells, keys, "variavel", REPORTED_MEASURES, "valor", line_order
    )
    derived_cols = area_indicators("area_plantada_ha", "area_colhida_ha")
    return pivoted_df.withColumns(derived_cols).select(*keys, *CROP_MEASURES)


def build_crop_table(cells: DataFrame) -> DataFrame:
    """Build one row per municipality (code and reported name), year and crop that has a value."""
    keys = ["codigo_ibge", "municipio", "uf", "ano", "cultura"]
    return compute_crop_measures(cells, keys).select(
        *keys[:3], state_to_region("uf").alias("regiao"), *keys[3:], *CROP_MEASURES
    )


def read_crops(spark: SparkSession, source: str) -> DataFrame:
    """Build the processed crop table directly from the reports in ``source``."""
    return build_crop_table(read_reported_cells(spark, source))


def _is_study_year() -> Column:
    return col("ano").between(FIRST_YEAR, LAST_YEAR)


def validate_crops(crops: DataFrame) -> DataFrame:
    """Check the processed crop table against its expectations and return the results."""
    expectations = {
        "keys_filled": quality.filled("codigo_ibge", "uf", "regiao"),
        "non_negative": quality.non_negative(*REPORTED_MEASURES),
        "unique_key": quality.unique_key("codigo_ibge", "ano", "cultura"),
        "year_bounds": quality.expect_exact_bounds(
            "ano", REPORT_YEARS[0], REPORT_YEARS[-1]
        ),
        "crop_set": quality.expect_exact_set(
            when(_is_study_year(), col("cultura")), CROPS
        ),
    }
    return quality.check_expectations(crops, expectations)


@job
def crop_layers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the crop tables by municipality, year and crop, and return the processed table.

    Writes ``processed`` (all report years), ``curated`` (the study years) and ``findings``. Rows
    that fail an expectation are counted in ``findings`` but not dropped. Both crop tables are read
    back and verified against the data that was written.
    """
    output_dir = resolve_output_dir(spark, output, "crop_layers")
    crops = materialize(read_crops(spark, source))
    verification_aggs = [F.min("ano"), F.max("ano"), array_sort(collect_set("cultura"))]

    def write_and_verify(layer: str, df: DataFrame) -> DataFrame:
        written_df = write_table(df, f"{output_dir}/{layer}", ["ano"], file_format)
        quality.verify_round_trip(
            df, written_df, f"The {layer} crop table", verification_aggs
        )
        return written_df

    processed_df, *_ = run_together(
        spark,
        [
            partial(write_and_verify, "processed", crops),
            partial(write_and_verify, "curated", crops.filter(_is_study_year())),
            lambda: write_table(
                validate_crops(crops), f"{output_dir}/findings", (), file_format
            ),
        ],
    )
    return processed_df
