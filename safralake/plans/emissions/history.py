"""Compare soy emissions with other crops and all sectors over the inventory's full history.

An uncaptured value excludes only its own year rather than the whole row, since few rows are
complete over five decades.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct

from safralake.catalog import job
from safralake.domain import INVENTORY_YEARS, STUDY_YEARS
from safralake.functions.columns import map_values, coalesce_zero
from safralake.operators import trends
from safralake.operators.joins import align_series
from safralake.operators.ordering import top_k
from safralake.operators.reshape import create_placeholder_rows, pivot_series, union_all
from safralake.plans.emissions.inventory import (
    CROP_FARMING,
    read_standard_inventory,
    sector_year_totals,
    unpivot_yearly_tonnes,
)
from safralake.plans.emissions.soy import SOY

# Maps the inventory's nine crops to their column names in the pivoted time series.
CROP_COLUMNS = {
    "Algodão": "algodao",
    "Arroz": "arroz",
    "Cana-de-açúcar": "cana_de_acucar",
    "Feijão": "feijao",
    "Mandioca": "mandioca",
    "Milho": "milho",
    "Soja": "soja",
    "Trigo": "trigo",
    "Outras culturas": "outras_culturas",
}
AGRICULTURE_SECTOR = "Agropecuária"


def _unpivot_crop_tonnes(
    inventory: DataFrame, crops: list[str], years: range
) -> DataFrame:
    crop_rows = inventory.withColumnRenamed("produto_ou_sistema", "cultura").filter(
        (col("atividade_geral") == CROP_FARMING) & col("cultura").isin(crops)
    )
    return unpivot_yearly_tonnes(crop_rows, ["cultura"], years).withColumn(
        "tonnes", coalesce_zero("tonnes")
    )


@job
def crop_emission_shares(spark: SparkSession, source: str) -> DataFrame:
    """Rank crops by their emissions in the study years and compute each crop's share."""
    totals = (
        _unpivot_crop_tonnes(
            read_standard_inventory(spark, source), list(CROP_COLUMNS), STUDY_YEARS
        )
        .groupBy("cultura")
        .agg(F.sum("tonnes").alias("emissao_t"))
    )
    return top_k(totals, [desc("emissao_t"), "cultura"], len(CROP_COLUMNS)).select(
        "cultura",
        "emissao_t",
        trends.share_of_total("emissao_t").alias("share_pct"),
        "position",
    )


@job
def crop_emission_series(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the emission history to one row per year and one column per crop.

    A crop missing from the inventory is null in every year.
    """
    inventory = read_standard_inventory(spark, source)
    crop_tonnes = _unpivot_crop_tonnes(inventory, list(CROP_COLUMNS), INVENTORY_YEARS)
    year_spine = create_placeholder_rows(spark, "ano", INVENTORY_YEARS)
    return pivot_series(
        union_all([crop_tonnes, year_spine]), "ano", "cultura", CROP_COLUMNS, "tonnes"
    )


@job
def crop_emission_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of crop emissions, on levels and year-over-year differences.

    Nearly all crops share an upward trend, so their levels always correlate. Differencing shows
    which crops actually move together.
    """
    columns = list(CROP_COLUMNS.values())
    differences = [
        trends.denoised_difference(name, [], "ano").alias(name) for name in columns
    ]
    series_by_basis = (
        crop_emission_series(spark, source)
        .select(
            struct(*columns).alias("r_levels"), struct(*differences).alias("r_changes")
        )
        .unpivot([], None, "basis", "series")
        .select("basis", "series.*")
    )
    pairs = list(combinations_with_replacement(columns, 2))
    symmetric_pairs_sql = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    crop_names = {column: crop for crop, column in CROP_COLUMNS.items()}
    return (
        trends.correlate_columns(series_by_basis, ["basis"], pairs)
        .filter("n > 0")
        .selectExpr("basis", "r", symmetric_pairs_sql)
        .groupBy(
            *(
                map_values(side, crop_names).alias(f"cultura_{side}")
                for side in ("a", "b")
            )
        )
        .pivot("basis", ["r_levels", "r_changes"])
        .max("r")
    )


@job
def soy_total_regression(
    spark: SparkSession, source: str, points: int = 50
) -> DataFrame:
    """Regress yearly all-sector and agriculture totals on soy emissions and test significance.

    Each target's fitted line is sampled at ``points`` evenly spaced values for plotting. Soy is
    part of both totals, so some correlation exists by construction.
    """
    soy_tonnes = _unpivot_crop_tonnes(
        read_standard_inventory(spark, source), [SOY], INVENTORY_YEARS
    )
    soy = pivot_series(soy_tonnes, "ano", "cultura", {SOY: "soja"}, "tonnes")
    targets = {None: "total", AGRICULTURE_SECTOR: "agropecuaria"}
    totals = pivot_series(
        sector_year_totals(spark, source), "ano", "setor", targets, "emissao_t"
    )
    observations = align_series([soy, totals], "ano").unpivot(
        "soja", list(targets.values()), "target", "tonnes"
    )
    fits = trends.fit_linear_regression(
        observations, ["target"], "soja", "tonnes"
    ).filter("n >= 3")
    return trends.sample_fitted_line(fits, points).selectExpr(
        "target",
        "point",
        "n",
        "r",
        "p_value",
        "slope",
        "intercept",
        "x AS soja_t",
        "y AS fitted_t",
    )


@job
def municipal_emission_trends(spark: SparkSession, source: str) -> DataFrame:
    """Fit a long-term linear trend to each municipality's soy emissions.

    Years with no numeric value are excluded from the fit rather than treated as zero.
    """
    location_keys = ["municipio", "estado"]
    soy_rows = read_standard_inventory(spark, source).filter(
        (col("produto_ou_sistema") == SOY)
        & isnotnull("municipio")
        & isnotnull("estado")
    )
    yearly_totals = (
        unpivot_yearly_tonnes(soy_rows, location_keys, INVENTORY_YEARS)
        .groupBy(*location_keys, "ano")
        .agg(F.sum("tonnes").alias("tonnes"))
    )
    return trends.fit_linear_regression(
        yearly_totals, location_keys, "ano", "tonnes"
    ).selectExpr(
        *location_keys,
        "int(n) AS years",
        "mean_y AS mean_t",
        "slope AS slope_t_per_year",
        "r",
    )
