"""Streaming rainfall audit, updated incrementally as raw archives arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from safralake.catalog import job
from safralake.plans.weather.rain import (
    audit_station_files,
    is_stuck,
    filter_valid_files,
)
from safralake.plans.weather.station_files import (
    select_ingest_errors,
    read_station_blocks,
)
from safralake.sources.batch_log import BatchLog
from safralake.sources.inputs import read_input_stream
from safralake.sources.sinks import write_table
from safralake.storage import resolve_output_dir
from safralake.streaming.runner import add_up_tallies, cached, run_stream

_KEY_COLUMNS = ["codigo_wmo", "ano"]
_SUM_COLUMNS = [
    "arquivos",
    "registros",
    "validos",
    "positivos",
    "precipitacao_acumulada_mm",
]
_TOTALS_SCHEMA = """codigo_wmo string, ano int, arquivos long, registros long, validos long,
    positivos long, precipitacao_acumulada_mm double"""


@job
def stream_archive_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update and return ``tally``, the running rainfall totals per station and year.

    Processed archives are never re-read. A gauge is flagged ``suspeita`` while it has thousands of
    readings and no rain, so a later archive can clear the flag. Invalid files are logged in
    ``errors``.
    """
    output_dir = resolve_output_dir(spark, output, "stream_archive_audit")
    aggregate_totals = partial(add_up_tallies, keys=_KEY_COLUMNS, sums=_SUM_COLUMNS)
    totals_table = BatchLog(
        spark,
        f"{output_dir}/tally",
        StructType.fromDDL(_TOTALS_SCHEMA),
        aggregate_totals,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(audit_station_files(read_station_blocks(batch_df))) as audited_df:
            write_table(
                select_ingest_errors(audited_df),
                f"{output_dir}/errors/batch={batch_id}",
            )
            valid_df = filter_valid_files(audited_df).filter(isnotnull("codigo_wmo"))
            totals_table.append(valid_df.withColumn("arquivos", lit(1)), batch_id)

    archive_stream = read_input_stream(
        spark, source, "station_archives", files_per_batch
    )
    run_stream(archive_stream, process_batch, output_dir, every)
    return totals_table.read().withColumn("suspeita", is_stuck())
