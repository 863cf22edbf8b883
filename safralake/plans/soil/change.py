"""Soil-carbon levels, changes over the study period and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    isnotnull,
    isnull,
    size,
    sort_array,
)

from safralake.catalog import job
from safralake.domain import FIRST_YEAR, LAST_YEAR
from safralake.functions.measures import classify_change
from safralake.operators.aggregates import aggregate_levels
from safralake.operators.ordering import top_k_per_group
from safralake.operators.quality import profile_measures
from safralake.operators.trends import compute_endpoint_change, share_of_total
from safralake.plans.soil.layers import LOCATION_COLUMNS, read_soil

_START = f"carbono_{FIRST_YEAR}"
_END = f"carbono_{LAST_YEAR}"


def compute_carbon_changes(soil: DataFrame) -> DataFrame:
    """Compute and classify the soil-carbon change from the first to the last study year.

    Locations with a null location column or no carbon values are excluded.
    """
    changes = compute_endpoint_change(
        soil.dropna(subset=LOCATION_COLUMNS),
        LOCATION_COLUMNS,
        "ano",
        "carbono_solo_t_ha",
        FIRST_YEAR,
        LAST_YEAR,
    )
    return changes.withColumnsRenamed(
        {
            "start": _START,
            "end": _END,
            "change": "variacao_t_ha",
            "change_pct": "variacao_pct",
        }
    ).withColumn("classe", classify_change("variacao_pct"))


@job
def soil_change_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each municipality's study-period soil-carbon change as gain, loss or stable.

    A change within 1% is stable. The percentage is undefined without a positive starting value.
    """
    return compute_carbon_changes(read_soil(spark, source))


@job
def soil_change_extremes(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Return the top and bottom ``k`` municipalities by relative soil-carbon change."""
    output_columns = [*LOCATION_COLUMNS, _START, _END, "variacao_t_ha", "variacao_pct"]
    candidates_df = (
        soil_change_classes(spark, source)
        .filter(isnotnull("variacao_pct"))
        .withColumns({"gains": -col("variacao_pct"), "losses": col("variacao_pct")})
        .unpivot(output_columns, ["gains", "losses"], "list_name", "standing")
    )
    top_k_df = top_k_per_group(
        candidates_df, ["list_name"], ["standing", *LOCATION_COLUMNS], k
    )
    return top_k_df.select("list_name", "position", *output_columns)


@job
def soil_change_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise municipality counts and mean soil-carbon change by region and by change class."""
    mean_aliases = {
        _START: f"{_START}_medio",
        _END: f"{_END}_medio",
        "variacao_t_ha": "variacao_media_t_ha",
        "variacao_pct": "variacao_media_pct",
    }
    summary_df = (
        soil_change_classes(spark, source)
        .unpivot(list(mean_aliases), ["regiao", "classe"], "grouped_by", "label")
        .groupBy("grouped_by", "label")
        .agg(
            count("*").alias("municipios"),
            *(avg(measure).alias(alias) for measure, alias in mean_aliases.items()),
        )
    )
    share = share_of_total("municipios", ["grouped_by"]).alias("share_pct")
    return summary_df.select(
        "grouped_by", "label", "municipios", share, *mean_aliases.values()
    )


@job
def soil_carbon_means(spark: SparkSession, source: str) -> DataFrame:
    """Average soil carbon by year, region, year and region, and state, without area weighting."""
    means = aggregate_levels(
        read_soil(spark, source),
        {
            "year": ["ano"],
            "region": ["regiao"],
            "year_region": ["ano", "regiao"],
            "state": ["regiao", "uf"],
        },
        [
            avg("carbono_solo_t_ha").alias("carbono_medio_t_ha"),
            count("carbono_solo_t_ha").alias("n"),
        ],
        drop_null_keys=True,
    )
    return means.select("level", "ano", "regiao", "uf", "carbono_medio_t_ha", "n")


@job
def soil_missing_years(spark: SparkSession, source: str) -> DataFrame:
    """List the municipalities with null values in the soil export, and the affected years."""
    missing_df = read_soil(spark, source).filter(isnull("carbono_solo_t_ha"))
    years = sort_array(collect_set("ano"))
    return missing_df.groupBy(*LOCATION_COLUMNS).agg(
        size(years).alias("missing_years"), concat_ws(",", years).alias("years")
    )


@job
def soil_value_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count missing, negative, zero, positive and infinite soil-carbon values per year."""
    checks = profile_measures(read_soil(spark, source), ["ano"], ["carbono_solo_t_ha"])
    return checks.drop("measure", "over_100")
