"""Data profiles, a long-format table and sector balances for the five emission inventories.

An inventory repeats each activity under several gas labels, so every total is computed within a
single label to avoid double counting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    size,
    when,
)

from safralake.catalog import job
from safralake.domain import INVENTORY_YEARS, NOT_CAPTURED, STUDY_YEARS
from safralake.functions.columns import sum_columns, explode_years, sum_or_zero
from safralake.functions.measures import state_to_region
from safralake.functions.parsing import parse_number
from safralake.functions.text import has_text
from safralake.operators.aggregates import aggregate_levels, value_counts
from safralake.operators.joins import compare_domains
from safralake.operators.quality import require_no_violations
from safralake.operators.reshape import union_all, unpivot_years
from safralake.sources.inputs import read_input
from safralake.sources.schemas import INVENTORY_ID_COLUMNS, get_year_columns
from safralake.sources.sinks import write_table
from safralake.storage import materialize, make_unique_path, resolve_output_dir

# Inventory labels for the latest source, its global warming potential (GWP), crop farming and flows.
LATEST_INVENTORY_SOURCE = "ar6"
STANDARD_GAS = "CO2e (t) GWP-AR6"
CROP_FARMING = "Agricultura"
EMISSION, REMOVAL = "Emissão", "Remoção"
# Long tables are filtered by source and year, so statistics on ID columns would only slow writes.
LONG_TABLE_OPTIONS = {
    "parquet.size.statistics.enabled": False,
    **{
        f"parquet.column.statistics.enabled#{name}": False
        for name in INVENTORY_ID_COLUMNS
    },
}


def read_standard_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest inventory, filtered to its GWP gas label so each activity counts once."""
    inventory = read_input(spark, source, "emission_inventory")
    return inventory.filter(
        (col("fonte") == LATEST_INVENTORY_SOURCE) & (col("gas") == STANDARD_GAS)
    )


def unpivot_yearly_tonnes(
    df: DataFrame, keep: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Unpivot year columns into rows with the raw ``cell`` and ``tonnes`` (null if non-numeric)."""
    unpivoted = unpivot_years(df, keep, get_year_columns(years), "cell")
    return unpivoted.withColumn("tonnes", parse_number("cell"))


@job
def inventory_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, null municipalities, uncaptured values and 1970-1973 nulls per inventory."""
    year_values = expr(f"array({', '.join(get_year_columns(INVENTORY_YEARS))})")
    uncaptured_count = len(INVENTORY_YEARS) - size(
        array_remove(year_values, NOT_CAPTURED)
    )
    early_nulls = sum_columns(
        count_if(isnull(name)) for name in get_year_columns(INVENTORY_YEARS[:4])
    )
    return (
        read_input(spark, source, "emission_inventory")
        .groupBy("fonte")
        .agg(
            count("*").alias("linhas"),
            count_if(isnull("municipio")).alias("nulos_municipio"),
            F.sum(uncaptured_count).alias("total_dados_nao_captados"),
            early_nulls.alias("nulos_1970_1973"),
        )
    )


@job
def inventory_category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count occurrences of each sector, biome, state, activity and crop in the latest inventory."""
    crop = when(col("atividade_geral") == CROP_FARMING, col("produto_ou_sistema"))
    latest_inventory = (
        read_input(spark, source, "emission_inventory")
        .filter(col("fonte") == LATEST_INVENTORY_SOURCE)
        .withColumn("produto_ou_sistema", crop)
    )
    return value_counts(
        latest_inventory,
        [
            "setor_de_emissao",
            "bioma",
            "estado",
            "atividade_geral",
            "produto_ou_sistema",
        ],
    )


def unpivot_inventory(
    inventory: DataFrame,
    keep: Sequence[str] = (),
    years: Sequence[int] = INVENTORY_YEARS,
) -> DataFrame:
    """Unpivot to one row per inventory row and year, with ``emissao_t`` and a parse ``status``."""
    id_columns = ["fonte", *INVENTORY_ID_COLUMNS, *keep]
    status = (
        when(isnotnull("tonnes"), "number")
        .when(col("cell") == NOT_CAPTURED, "marker")
        .when(has_text("cell"), "invalid")
        .otherwise("blank")
    )
    return unpivot_yearly_tonnes(inventory, id_columns, years).select(
        *id_columns, "ano", col("tonnes").alias("emissao_t"), status.alias("status")
    )


@job
def emission_long_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the wide inventories as a long-format table and return a summary of the written data.

    ``emissions_long`` has one row per source row and year, and is partitioned by year and source
    to allow partition pruning. ``status`` explains why a value is missing. The job fails unless
    the row count of every source and year matches its inventory.
    """
    output_dir = resolve_output_dir(spark, output, "emission_long_store")
    inventory = read_input(spark, source, "emission_inventory")
    # Rebalance to get a few well-sized files per partition and split large partitions across
    # tasks. Do it before the unpivot, which repeats the ID columns for every year.
    wide_df = write_table(
        inventory.hint("rebalance", "fonte"), make_unique_path(spark, "inventory")
    )
    # Each write task sorts its rows by the partition columns. One year per task fits in memory.
    long_df = union_all(
        unpivot_inventory(wide_df, years=[year]) for year in INVENTORY_YEARS
    )
    partition_by = ["ano", "fonte"]
    stored = write_table(
        long_df,
        f"{output_dir}/emissions_long",
        partition_by,
        options=LONG_TABLE_OPTIONS,
    )
    summary = materialize(
        stored.groupBy("fonte", "gas", "ano", "status").agg(
            count("*").alias("cells"), F.sum("emissao_t").alias("total_t")
        )
    )
    actual = summary.groupBy("fonte", "ano").agg(F.sum("cells").alias("count"))
    expected = (
        inventory.groupBy("fonte").count().select("*", explode_years(INVENTORY_YEARS))
    )
    require_no_violations(
        compare_domains(actual, expected), "The long table differs from its source"
    )
    return summary


@job
def sector_year_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum the latest inventory by sector and year; a null ``setor`` marks the all-sector total.

    Emissions, removals and bunker fuel are all included, with their original signs.
    """
    inventory = read_standard_inventory(spark, source).withColumnRenamed(
        "setor_de_emissao", "setor"
    )
    sector_totals = (
        unpivot_yearly_tonnes(
            inventory.filter(isnotnull("setor")), ["setor"], INVENTORY_YEARS
        )
        .groupBy("setor", "ano")
        .agg(F.sum("tonnes").alias("tonnes"))
    )
    grouped = sector_totals.groupingSets([["setor", "ano"], ["ano"]], "setor", "ano")
    return grouped.agg(sum_or_zero("tonnes").alias("emissao_t"))


def _compute_net_emissions(
    inventory: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Sum emissions, removals and net emissions per group and year; skip bunker fuel (no location)."""
    flow = col("emissao_remocao_bunker")
    non_bunker_rows = inventory.filter(flow.isin(EMISSION, REMOVAL))
    return (
        unpivot_yearly_tonnes(non_bunker_rows, [*keys, "emissao_remocao_bunker"], years)
        .groupBy(*keys, "ano")
        .agg(
            sum_or_zero(when(flow == EMISSION, col("tonnes"))).alias("emissoes_t"),
            sum_or_zero(when(flow == REMOVAL, col("tonnes"))).alias("remocoes_t"),
        )
        .withColumn("liquidas_t", col("emissoes_t") + col("remocoes_t"))
    )


@job
def net_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Sum emissions, removals and net emissions by location, sector, category and study year.

    Bunker fuel has no location and is excluded; emissions with a null municipality are kept.
    """
    keys = ["estado", "municipio", "setor_de_emissao", "categoria_emissora"]
    return _compute_net_emissions(
        read_standard_inventory(spark, source), keys, STUDY_YEARS
    )


@job
def regional_gas_balance(spark: SparkSession, source: str) -> DataFrame:
    """Roll up yearly emissions and removals per gas label and sector to state, region and total.

    Covers every year since 1970 and never sums across inventories or gas labels. Unknown states
    get a null region, so both the state and region levels add up to the total.
    """
    label_columns = ["fonte", "gas", "setor_de_emissao"]
    inventory = read_input(spark, source, "emission_inventory").filter(
        "gas IS NOT NULL"
    )
    state_totals = _compute_net_emissions(
        inventory, ["estado", *label_columns], INVENTORY_YEARS
    )
    keys = [*label_columns, "ano"]
    amount_columns = ["emissoes_t", "remocoes_t"]
    return aggregate_levels(
        state_totals.withColumn("regiao", state_to_region("estado")),
        {"state": [*keys, "estado"], "region": [*keys, "regiao"], "total": keys},
        [F.sum(name).alias(name) for name in amount_columns],
    ).selectExpr(
        "level",
        "if(level = 'total', level, coalesce(estado, regiao)) AS place",
        *keys,
        *amount_columns,
        "emissoes_t + remocoes_t AS liquidas_t",
    )
