"""Validation results, duplicate counts and descriptive statistics across the sources."""

from pyspark.sql import DataFrame, SparkSession

from safralake.catalog import job
from safralake.operators.quality import compute_duplicate_histogram
from safralake.operators.quantiles import describe
from safralake.operators.reshape import create_placeholder_rows, union_all, union_tagged
from safralake.plans.crops.layers import validate_crops, read_crops
from safralake.plans.soil.change import compute_carbon_changes
from safralake.plans.soil.layers import read_soil, validate_soil
from safralake.sources.inputs import read_input

# Maps each check to its input and expected unique key. A key of None compares entire rows.
DUPLICATE_CHECKS = {
    "daily_row": ("weather_daily", None),
    "daily_key": ("weather_daily", ["codigo_wmo", "data"]),
    "hourly_key": ("weather_hourly", ["codigo_wmo", "data", "hora_utc"]),
    "inventory_row": ("emission_inventory", None),
    "soil_key": ("soil_carbon", ["cd_mun"]),
}


@job
def layer_expectations(spark: SparkSession, source: str) -> DataFrame:
    """Report the violations of each data quality expectation on the crop and soil tables."""
    validation_results = {
        "crop": validate_crops(read_crops(spark, source)),
        "soil": validate_soil(read_soil(spark, source)),
    }
    return union_tagged(validation_results, "layer")


@job
def duplicate_key_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate rows and natural keys in the large sources, comparing raw values."""
    histograms = {
        check_name: compute_duplicate_histogram(
            read_input(spark, source, input_name), keys
        )
        for check_name, (input_name, keys) in DUPLICATE_CHECKS.items()
    }
    return union_tagged(histograms, "check_name")


@job
def measure_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary statistics for the main crop, soil and precipitation measures.

    Includes the count, mean, standard deviation and exact percentiles.
    """
    soil = read_soil(spark, source)
    tables = [
        (
            read_crops(spark, source),
            ["aproveitamento_area_pct", "rendimento_medio_kg_ha"],
        ),
        (soil, ["carbono_solo_t_ha"]),
        (compute_carbon_changes(soil), ["variacao_t_ha", "variacao_pct"]),
        (read_input(spark, source, "weather_daily"), ["precipitacao_total_mm"]),
    ]
    unpivoted_df = union_all(
        df.unpivot([], columns, "measure", "value") for df, columns in tables
    )
    measures = create_placeholder_rows(
        spark, "measure", (name for _, columns in tables for name in columns)
    )
    return measures.join(
        describe(unpivoted_df, ["measure"], "value"), "measure", "left"
    ).fillna({"n": 0})
