"""Sessionize consecutive rainy hours into rain spells.

Spells are stored as fragments split at month boundaries, so a late row only affects its own month
and no window partition holds more than a month of a station's hours. Fragments that are adjacent
across a month boundary are merged on read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from safralake.catalog import job
from safralake.operators.reshape import evaluate_once
from safralake.plans.weather.hourly import (
    has_station_hour,
    parse_hourly_rain,
    with_hour,
)
from safralake.sources.batch_log import BatchLog
from safralake.sources.inputs import read_input_stream
from safralake.storage import resolve_output_dir
from safralake.streaming.runner import run_stream

# `hour` is the fragment's start in hours since the Unix epoch; `mm` is the rainfall for each hour.
_SPELL_FRAGMENT_SCHEMA = "codigo_wmo string, hour int, mm array<double>"


def _year_month_sql(hour_sql: str) -> str:
    date_sql = f"date_from_unix_date(int(floor(({hour_sql}) / 24)))"
    return f"year({date_sql}) * 100 + month({date_sql})"


def _spell_group_id(keys: Sequence[str], duration_hours: Column) -> Column:
    """Return a gaps-and-islands group ID: the start hour minus the count of earlier rainy hours."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return col("hour") + duration_hours - F.sum(duration_hours).over(running_window)


def build_hourly_fragments(hourly_df: DataFrame) -> DataFrame:
    """Build a one-hour fragment for each hourly row that reports rain."""
    rainy_df = evaluate_once(hourly_df, "mm", parse_hourly_rain()).filter("mm > 0")
    valid_df = with_hour(rainy_df).filter(has_station_hour())
    return valid_df.selectExpr(
        "codigo_wmo", "unix_date(data) * 24 + hora AS hour", "array(mm) AS mm"
    )


def merge_pieces(pieces: DataFrame) -> DataFrame:
    """Merge contiguous fragments within a month, keeping the maximum value for duplicate hours."""
    exploded_df = pieces.selectExpr(
        "codigo_wmo", "hour", "posexplode(mm) AS (step, mm)"
    ).selectExpr("codigo_wmo", "hour + step AS hour", "mm")
    return (
        exploded_df.groupBy("codigo_wmo", "hour")
        .agg(F.max("mm").alias("mm"))
        .withColumn("month", expr(_year_month_sql("hour")))
        .withColumn("run", _spell_group_id(["codigo_wmo", "month"], lit(1)))
        .groupBy("codigo_wmo", "month", "run")
        .agg(
            F.min("hour").alias("hour"),
            expr("sort_array(collect_list((hour, mm))).mm AS mm"),
        )
    )


def merge_spell_fragments(pieces: DataFrame) -> DataFrame:
    """Merge fragments across month boundaries into complete spells.

    Only fragments at a month boundary are shuffled: at most two per station and month.
    """
    stats_df = pieces.selectExpr(
        "codigo_wmo",
        "hour",
        "bigint(size(mm)) AS hours",
        "aggregate(mm, 0D, (total, more) -> total + more) AS total_mm",
        "array_max(mm) AS peak_mm",
    )
    at_month_boundary = expr(
        f"{_year_month_sql('hour - 1')} != {_year_month_sql('hour + hours')}"
    )
    merged_df = (
        stats_df.filter(at_month_boundary)
        .withColumn("run", _spell_group_id(["codigo_wmo"], col("hours")))
        .groupBy("codigo_wmo", "run")
        .agg(
            F.min("hour").alias("hour"),
            F.sum("hours").alias("hours"),
            F.sum("total_mm").alias("total_mm"),
            F.max("peak_mm").alias("peak_mm"),
        )
        .drop("run")
    )
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return (
        stats_df.filter(~at_month_boundary)
        .union(merged_df)
        .selectExpr(
            "codigo_wmo",
            f"timestampadd(HOUR, hour, {epoch}) AS first_hour",
            f"timestampadd(HOUR, hour + hours - 1, {epoch}) AS last_hour",
            "hours",
            "total_mm",
            "peak_mm",
        )
    )


@job
def stream_rain_spells(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally group each station's consecutive rainy hours into spells and return them all.

    A late row may extend a spell or merge two. Ongoing spells are included.
    """
    output_dir = resolve_output_dir(spark, output, "stream_rain_spells")
    table = BatchLog(
        spark,
        f"{output_dir}/spell_pieces",
        StructType.fromDDL(_SPELL_FRAGMENT_SCHEMA),
        merge_pieces,
    )
    stream_df = read_input_stream(spark, source, "weather_hourly", files_per_batch)
    run_stream(build_hourly_fragments(stream_df), table.append, output_dir, every)
    return merge_spell_fragments(table.read())
