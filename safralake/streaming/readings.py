"""Streaming jobs for the latest hourly readings and monthly rain gauge monitoring metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, trunc
from pyspark.sql.types import StructType

from safralake.catalog import job
from safralake.plans.weather.hourly import (
    current_readings,
    has_station_hour,
    parse_hourly_rain,
    parse_readings,
    with_hour,
)
from safralake.session import run_together
from safralake.sources.batch_log import BatchLog
from safralake.sources.inputs import read_input_stream
from safralake.sources.sinks import write_table
from safralake.storage import resolve_output_dir
from safralake.streaming.runner import add_up_tallies, run_stream

LATE_AFTER_DAYS = 2
_GAUGE_STATS_SCHEMA = """codigo_wmo string, month date, registros long, validos long, zeros long,
    positivos long, precipitacao_max_mm double, atrasados long"""


@job
def stream_current_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the last record received per station and hour into ``readings`` and return the table.

    Each micro-batch stores its own latest records; deduplication across batches happens on read or
    compaction. Rows without a station, date or hour are quarantined in ``set_aside``.
    """
    output_dir = resolve_output_dir(spark, output, "stream_current_readings")
    stream_df = read_input_stream(spark, source, "weather_hourly", files_per_batch)
    table = BatchLog(
        spark,
        f"{output_dir}/readings",
        parse_readings(stream_df).schema,
        current_readings,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = with_hour(batch_df).filter(~has_station_hour()).drop("hora")
        write_invalid = partial(
            write_table, invalid_df, f"{output_dir}/set_aside/batch={batch_id}"
        )
        run_together(
            spark,
            [partial(table.append, parse_readings(batch_df), batch_id), write_invalid],
        )

    run_stream(stream_df, upsert_batch, output_dir, every)
    return table.read()


@job
def stream_gauge_watch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update and return ``gauges``, the rain and late-arrival counts per station and month.

    Duplicates and corrections are counted too, because these metrics monitor the feed itself.
    """
    output_dir = resolve_output_dir(spark, output, "stream_gauge_watch")
    keys = ["codigo_wmo", "month"]
    rain = col("rain")
    delay_days = datediff(col("recebido_em").cast("date"), "data")
    count_aggs = {
        "registros": count("*"),
        "validos": count(rain),
        "zeros": count_if(rain == 0),
        "positivos": count_if(rain > 0),
        "atrasados": count_if(delay_days >= LATE_AFTER_DAYS),
    }
    max_aggs = {"precipitacao_max_mm": F.max(rain)}
    merge_aggs = partial(
        add_up_tallies, keys=keys, sums=list(count_aggs), maxima=list(max_aggs)
    )
    table = BatchLog(
        spark,
        f"{output_dir}/gauges",
        StructType.fromDDL(_GAUGE_STATS_SCHEMA),
        merge_aggs,
    )

    def append_batch_stats(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [expr.alias(name) for name, expr in (count_aggs | max_aggs).items()]
        table.append(batch_df.groupBy(*keys).agg(*agg_exprs), batch_id)

    stream_df = (
        read_input_stream(spark, source, "weather_hourly", files_per_batch)
        .filter("codigo_wmo IS NOT NULL AND data IS NOT NULL")
        .withColumns({"month": trunc("data", "month"), "rain": parse_hourly_rain()})
    )
    run_stream(stream_df, append_batch_stats, output_dir, every)
    return table.read()
