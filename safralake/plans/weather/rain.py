"""Data quality audits for rainfall, from the daily table back to the raw station files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    try_divide,
    year,
)

from safralake.catalog import job
from safralake.functions.measures import percent, round_float_error
from safralake.operators.aggregates import aggregate_levels, build_crosstab
from safralake.operators.ordering import top_k
from safralake.operators.reshape import union_tagged
from safralake.plans.weather.hourly import parse_hourly_rain
from safralake.plans.weather.station_files import (
    MEMBER_KEY,
    STATION_METADATA_COLUMNS,
    parse_block_lines,
    parse_hourly_readings,
    is_in_study_states,
    select_ingest_errors,
    read_station_blocks,
)
from safralake.session import run_together
from safralake.sources.inputs import read_archives, read_input
from safralake.sources.sinks import write_table
from safralake.storage import materialize, resolve_output_dir

# About seven months of hourly readings; no working gauge in these states stays dry for so long.
STUCK_GAUGE_MIN_READINGS = 5000
LAYER_TOLERANCE_MM = 0.05


def audit_station_files(blocks: DataFrame) -> DataFrame:
    """Compute rain statistics per station file in the study states, plus one row per ``erro``."""
    group_cols = [*MEMBER_KEY, "erro", *STATION_METADATA_COLUMNS]
    rain = col("precipitacao_mm")
    return (
        parse_block_lines(
            blocks.filter(isnotnull("erro") | is_in_study_states()), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            count_if("is_reading").alias("registros"),
            count(rain).alias("validos"),
            (count_if("is_reading") - count(rain)).alias("ausentes"),
            count_if(rain == 0).alias("zeros"),
            count_if(rain > 0).alias("positivos"),
            F.max(rain).alias("precipitacao_max_mm"),
            F.sum(rain).alias("precipitacao_acumulada_mm"),
        )
        .withColumn("possui_chuva", col("positivos") > 0)
    )


def filter_valid_files(audit_df: DataFrame) -> DataFrame:
    """Drop the error rows and the ``erro`` column from the audit results."""
    return audit_df.filter(isnull("erro")).drop("erro")


def _read_audit(spark: SparkSession, source: str) -> DataFrame:
    return audit_station_files(read_station_blocks(read_archives(spark, source)))


def summarise_audit(diagnostics: DataFrame) -> DataFrame:
    """Aggregate the audit by year and state, with yearly subtotals marked by a null ``uf``."""
    files_with_rain = count_if("possui_chuva")
    return diagnostics.groupingSets([["ano", "uf"], ["ano"]], "ano", "uf").agg(
        count("*").alias("arquivos"),
        count_distinct("codigo_wmo").alias("estacoes"),
        F.sum("validos").alias("registros_validos"),
        F.sum("positivos").alias("eventos_chuva"),
        files_with_rain.alias("arquivos_com_chuva"),
        percent(files_with_rain, count("*")).alias("pct_arquivos_com_chuva"),
        F.max("precipitacao_max_mm").alias("maior_precipitacao_mm"),
    )


def is_stuck(min_valid: int = STUCK_GAUGE_MIN_READINGS) -> Column:
    """Return whether a gauge has at least ``min_valid`` valid readings, none of them positive."""
    return (col("validos") >= min_valid) & (col("positivos") == 0)


def find_stuck_gauges(
    diagnostics: DataFrame, min_valid: int = STUCK_GAUGE_MIN_READINGS
) -> DataFrame:
    """Return the audited files whose gauge appears to be stuck at zero."""
    return diagnostics.filter(is_stuck(min_valid)).drop(
        "regiao", "latitude", "longitude", "registros", "ausentes", "possui_chuva"
    )


@job
def rain_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Count the valid, missing, zero and positive rain readings in every raw station file.

    The archives are read once. Writes ``diagnostics``, ``by_year_and_state``, ``by_year``,
    ``suspect_gauges`` and ``errors`` (the skipped files), and returns ``diagnostics``.
    """
    output_dir = resolve_output_dir(spark, output, "rain_audit")
    audit_df = materialize(_read_audit(spark, source))
    diagnostics = filter_valid_files(audit_df)
    summary = summarise_audit(diagnostics)
    tables = {
        "diagnostics": diagnostics,
        "by_year_and_state": summary.filter(isnotnull("uf")),
        "by_year": summary.filter(isnull("uf")).drop("uf"),
        "suspect_gauges": find_stuck_gauges(diagnostics),
        "errors": select_ingest_errors(audit_df),
    }
    write = partial(write_table, file_format=file_format)
    written_diagnostics, *_ = run_together(
        spark,
        [partial(write, df, f"{output_dir}/{name}") for name, df in tables.items()],
    )
    return written_diagnostics


@job
def rain_audit_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up the raw rain audit by year and state; a null ``uf`` marks the yearly subtotal."""
    return summarise_audit(filter_valid_files(_read_audit(spark, source)))


@job
def stuck_rain_gauges(
    spark: SparkSession, source: str, min_valid: int = STUCK_GAUGE_MIN_READINGS
) -> DataFrame:
    """Find raw station files with at least ``min_valid`` valid readings and no rain."""
    return find_stuck_gauges(filter_valid_files(_read_audit(spark, source)), min_valid)


def reconcile_layers(layers: dict[str, DataFrame]) -> DataFrame:
    """Compare daily ``precipitacao_mm`` totals across layers, summarised per station and year.

    The layers are unioned and aggregated together to avoid joining large tables.
    """
    unioned_df = union_tagged(
        {
            name: df.select("codigo_wmo", "data", "precipitacao_mm")
            for name, df in layers.items()
        },
        "layer",
    ).filter("codigo_wmo IS NOT NULL AND data IS NOT NULL")
    row_exprs = {
        "valid": "int(precipitacao_mm IS NOT NULL)",
        "positive": "int(precipitacao_mm > 0 IS TRUE)",
        "mm": "precipitacao_mm",
    }
    metrics = {
        f"{layer}_{metric}": expr(f"sum({row_expr}) FILTER (WHERE layer = '{layer}')")
        for layer in layers
        for metric, row_expr in row_exprs.items()
    }
    daily = unioned_df.groupBy("codigo_wmo", "data").agg(
        *(v.alias(name) for name, v in metrics.items())
    )
    layer_totals = array(*(f"{layer}_mm" for layer in layers))
    layers_with_data = expr(
        " + ".join(f"int({layer}_mm IS NOT NULL)" for layer in layers)
    )
    max_diff = round_float_error(array_max(layer_totals) - array_min(layer_totals))
    return daily.groupBy("codigo_wmo", year("data").alias("ano")).agg(
        *(F.sum(name).alias(name) for name in metrics),
        count_if(layers_with_data >= 2).alias("days_compared"),
        count_if((layers_with_data >= 2) & (max_diff > LAYER_TOLERANCE_MM)).alias(
            "days_mismatched"
        ),
    )


@job
def rain_layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile raw, hourly and daily rain per station and year, and count mismatched days.

    Rows are not deduplicated, because duplicates are among the faults this job checks for.
    """
    hourly = read_input(spark, source, "weather_hourly")
    daily = read_input(spark, source, "weather_daily")
    return reconcile_layers(
        {
            "raw": parse_hourly_readings(
                read_station_blocks(read_archives(spark, source))
            ),
            "hourly": hourly.withColumn("precipitacao_mm", parse_hourly_rain()),
            "daily": daily.withColumnRenamed(
                "precipitacao_total_mm", "precipitacao_mm"
            ),
        }
    )


@job
def rain_flag_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate the daily rain flag and measured rain, with totals; null rain counts as dry."""
    daily = read_input(spark, source, "weather_daily")
    flagged_df = daily.withColumn(
        "chuva_positiva", expr("precipitacao_total_mm > 0 IS TRUE")
    )
    return build_crosstab(flagged_df, "choveu", "chuva_positiva")


@job
def rain_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise daily rain and station counts by year and by declared state."""
    rain = col("precipitacao_total_mm")
    station_stats = (
        read_input(spark, source, "weather_daily")
        .groupBy("codigo_wmo", year("data").alias("ano"), "uf")
        .agg(
            count("*").alias("days"),
            count_if(rain > 0).alias("rainy"),
            count(rain).alias("measured"),
            F.sum(rain).alias("total"),
            F.max(rain).alias("peak"),
        )
    )
    metrics = {
        "registros": F.sum("days"),
        "estacoes": count_distinct("codigo_wmo"),
        "chuva_positiva": F.sum("rainy"),
        "precipitacao_max_mm": F.max("peak"),
        "precipitacao_media_mm": try_divide(F.sum("total"), F.sum("measured")),
    }
    return aggregate_levels(
        station_stats,
        {"year": ["ano"], "state": ["uf"]},
        [metric.alias(name) for name, metric in metrics.items()],
        drop_null_keys=True,
    ).select("level", "ano", "uf", *metrics)


@job
def wettest_days(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` station-days by rainfall, with their flags and completeness."""
    key_cols = ["codigo_wmo", "data", "uf"]
    context_cols = ["choveu", "chuva_forte", "completude_pct", "status_dados"]
    daily = (
        read_input(spark, source, "weather_daily")
        .filter(isnotnull("precipitacao_total_mm"))
        .select(*key_cols, "precipitacao_total_mm", *context_cols)
    )
    sort_order = [
        desc("precipitacao_total_mm"),
        *map(asc_nulls_last, key_cols + context_cols),
    ]
    return top_k(daily, sort_order, k)
