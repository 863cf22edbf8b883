"""Soy emissions in the study years.

Rows with any uncaptured study year are dropped entirely, so that every year sums the same
activities and missing data is not mistaken for a trend.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull

from safralake.catalog import job
from safralake.domain import (
    FIRST_YEAR,
    LAST_YEAR,
    NOT_CAPTURED,
    STUDY_STATES,
    STUDY_YEARS,
)
from safralake.functions.columns import any_of, sum_or_zero
from safralake.functions.measures import format_millions, format_percent
from safralake.functions.parsing import parse_number
from safralake.functions.text import format_place_label
from safralake.operators.aggregates import value_counts
from safralake.operators.ordering import top_k
from safralake.operators.quality import (
    profile_columns,
    drop_constant_columns,
    compute_duplicate_histogram,
)
from safralake.operators.reshape import split_by_marker, union_tagged, unpivot_years
from safralake.operators.trends import (
    gap_to_baseline_pct,
    share_of_total,
    step_change_pct,
)
from safralake.plans.emissions.inventory import (
    LATEST_INVENTORY_SOURCE,
    STANDARD_GAS,
    unpivot_yearly_tonnes,
)
from safralake.session import run_together
from safralake.sources.inputs import read_input
from safralake.sources.schemas import INVENTORY_ID_COLUMNS, get_year_columns
from safralake.sources.sinks import write_table
from safralake.storage import materialize, resolve_output_dir

SOY = "Soja"
# The IPCC assessment reports that define the inventories' global warming potentials (GWP).
METHODOLOGIES = ("AR2", "AR4", "AR5", "AR6")
SUBSET_LABEL_COLUMNS = ("fonte_metodologia", *INVENTORY_ID_COLUMNS)
SUBSET_YEAR_COLUMNS = get_year_columns(STUDY_YEARS)


def extract_product_subset(inventory: DataFrame, product: str = SOY) -> DataFrame:
    """Select one product's rows from all inventories, leaving the study year columns unparsed."""
    return inventory.filter(col("produto_ou_sistema") == product).selectExpr(
        "upper(fonte) AS fonte_metodologia", *INVENTORY_ID_COLUMNS, *SUBSET_YEAR_COLUMNS
    )


def clean_product_subset(raw_subset: DataFrame) -> DataFrame:
    """Drop rows with any uncaptured study year and parse the year columns as numbers."""
    captured, _ = split_by_marker(raw_subset, SUBSET_YEAR_COLUMNS, NOT_CAPTURED)
    return captured.withColumns(
        {name: parse_number(name) for name in SUBSET_YEAR_COLUMNS}
    )


def read_soy_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Read the inventories in a source directory and return the cleaned soy subset."""
    return clean_product_subset(
        extract_product_subset(read_input(spark, source, "emission_inventory"))
    )


def _read_standard_soy(spark: SparkSession, source: str) -> DataFrame:
    return read_soy_emissions(spark, source).filter(col("gas") == STANDARD_GAS)


def _period_total() -> Column:
    return expr(" + ".join(f"coalesce({name}, 0)" for name in SUBSET_YEAR_COLUMNS))


def _yearly_sums() -> list[Column]:
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in SUBSET_YEAR_COLUMNS]


def validate_product_subset(raw_subset: DataFrame) -> DataFrame:
    """Count duplicates, negative values per year and uncaptured rows per location as ``cases``."""
    _, uncaptured = split_by_marker(raw_subset, SUBSET_YEAR_COLUMNS, NOT_CAPTURED)
    group_keys = [
        "fonte_metodologia",
        "estado",
        "municipio",
        "bioma",
        "categoria_emissora",
    ]
    yearly_tonnes = unpivot_yearly_tonnes(raw_subset, [], STUDY_YEARS)
    findings = {
        "repeated_rows": compute_duplicate_histogram(raw_subset).agg(
            sum_or_zero("surplus_rows").alias("cases")
        ),
        "negative_cells": yearly_tonnes.groupBy("ano").agg(
            expr("count_if(tonnes < 0) AS cases")
        ),
        "uncaptured_rows": uncaptured.groupBy(*group_keys).agg(
            count("*").alias("cases")
        ),
    }
    return union_tagged(findings, "finding").select(
        "finding", "ano", *group_keys, "cases"
    )


@job
def soy_emission_slice(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Extract soy for the study years from the five inventories and return the cleaned subset.

    Writes ``full`` (raw values, including missing-value markers), ``clean`` (numeric and ready to
    aggregate) and ``findings`` (data quality results).
    """
    output_dir = resolve_output_dir(spark, output, "soy_emission_slice")
    write = partial(write_table, file_format=file_format)
    raw_subset = write(
        extract_product_subset(read_input(spark, source, "emission_inventory")),
        f"{output_dir}/full",
    )
    clean_subset, _ = run_together(
        spark,
        [
            lambda: write(clean_product_subset(raw_subset), f"{output_dir}/clean"),
            lambda: write(
                validate_product_subset(raw_subset), f"{output_dir}/findings"
            ),
        ],
    )
    return clean_subset


@job
def soy_slice_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicates, negative values and locations with uncaptured data in the soy subset."""
    return validate_product_subset(
        extract_product_subset(read_input(spark, source, "emission_inventory"))
    )


@job
def soy_slice_categories(spark: SparkSession, source: str) -> DataFrame:
    """Count the soy subset's gases, categories, emission types and states; flag unexpected values.

    Soy should only have direct or indirect emissions from crop residues on managed soils.
    """
    value = col("value")
    expectations = {
        "gas": value.isNotNull(),
        "categoria_emissora": value == "Solos manejados",
        "sub_categoria_emissora": value == "Resíduos agrícolas",
        "recorte": value.rlike("^(Diretas|Indiretas)"),
        "estado": value.isin(*STUDY_STATES),
    }
    is_expected = any_of(
        (col("column_name") == name) & condition
        for name, condition in expectations.items()
    )
    raw_subset = extract_product_subset(read_input(spark, source, "emission_inventory"))
    counts = value_counts(raw_subset, list(expectations), keep_nulls=True)
    return counts.withColumn("expected", is_expected.eqNullSafe(True))


@job
def soy_slice_column_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile the soy subset's label columns and write ``slice`` without the constant ones."""
    output_dir = resolve_output_dir(spark, output, "soy_slice_column_profile")
    emissions = read_soy_emissions(spark, source)
    profile = materialize(profile_columns(emissions, SUBSET_LABEL_COLUMNS))
    write_table(drop_constant_columns(emissions, profile), f"{output_dir}/slice")
    return profile


@job
def soy_emission_trend(spark: SparkSession, source: str) -> DataFrame:
    """Sum soy emissions per year, with the percent change from the previous and first years."""
    totals = _read_standard_soy(spark, source).agg(*_yearly_sums())
    baseline_change = gap_to_baseline_pct("emissao_t", col("ano") == FIRST_YEAR)
    return unpivot_years(totals, [], SUBSET_YEAR_COLUMNS, "emissao_t").withColumns(
        {
            "yoy_pct": step_change_pct("emissao_t", [], "ano"),
            f"since_{FIRST_YEAR}_pct": baseline_change,
        }
    )


@job
def soy_emission_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Compute yearly and total soy emissions and shares by state, biome and direct/indirect type."""
    period_columns = [
        col(name).alias(name.removeprefix("y")) for name in SUBSET_YEAR_COLUMNS
    ]
    return (
        _read_standard_soy(spark, source)
        .unpivot(
            SUBSET_YEAR_COLUMNS, ["estado", "bioma", "recorte"], "dimension", "label"
        )
        .filter(isnotnull("label"))
        .groupBy("dimension", "label")
        .agg(*_yearly_sums())
        .select("dimension", "label", *period_columns, _period_total().alias("total"))
        .unpivot(["dimension", "label"], None, "period", "emissao_t")
        .withColumn("share_pct", share_of_total("emissao_t", ["dimension", "period"]))
    )


@job
def soy_top_emitters(spark: SparkSession, source: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` municipalities by soy emissions, using the inventory's spelling."""
    location_keys = ["municipio", "estado"]
    totals = (
        _read_standard_soy(spark, source)
        .filter("municipio IS NOT NULL AND estado IS NOT NULL")
        .groupBy(*location_keys)
        .agg(F.sum(_period_total()).alias("emissao_t"))
    )
    return top_k(totals, [desc("emissao_t"), *location_keys], k).select(
        "position",
        *location_keys,
        format_place_label(*location_keys).alias("label"),
        "emissao_t",
    )


@job
def gwp_method_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare total soy emissions under each GWP methodology with the latest methodology."""
    totals = [
        expr(
            f"coalesce(sum(tonnes) FILTER (WHERE fonte_metodologia = '{name}'), 0) AS {name}"
        )
        for name in METHODOLOGIES
    ]
    is_latest = col("metodologia") == LATEST_INVENTORY_SOURCE.upper()
    return (
        read_soy_emissions(spark, source)
        .filter(col("gas").contains("GWP"))
        .withColumn("tonnes", _period_total())
        .agg(*totals)
        .unpivot([], None, "metodologia", "emissao_t")
        .withColumn(
            f"gap_to_{LATEST_INVENTORY_SOURCE}_pct",
            gap_to_baseline_pct("emissao_t", is_latest),
        )
    )


@job
def soy_emission_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the key soy emission metrics with chart labels in million tonnes or percent."""
    trend = soy_emission_trend(spark, source)
    methods = gwp_method_comparison(spark, source)
    last_year = trend.filter(col("ano") == LAST_YEAR)
    type_shares = soy_emission_breakdown(spark, source).filter(
        "dimension = 'recorte' AND period = 'total'"
    )

    def build_metric(
        df: DataFrame, item_column: str, value_column: str, label: Column
    ) -> DataFrame:
        values = df.selectExpr(
            f"string({item_column}) AS item", f"{value_column} AS value"
        )
        return values.withColumn("label", label)

    change_column = f"since_{FIRST_YEAR}_pct"
    metrics = {
        "year_total": build_metric(trend, "ano", "emissao_t", format_millions("value")),
        "period_change": build_metric(
            last_year, "ano", change_column, format_percent("value", signed=True)
        ),
        "split_share": build_metric(
            type_shares, "label", "share_pct", format_percent("value")
        ),
        "method_total": build_metric(
            methods, "metodologia", "emissao_t", format_millions("value", 1)
        ),
        "method_gap": build_metric(
            methods, "metodologia", methods.columns[-1], format_percent("value")
        ),
    }
    return union_tagged(metrics, "figure")
