"""Parse the raw hourly station files in the yearly archives.

A station file has a preamble of ``key:;value`` metadata lines, then a header, then one line per
hour. Spelling and column order vary between files, so keys and columns are matched by slug.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    posexplode_outer,
    split,
    struct,
    transform,
    when,
)

from safralake.catalog import job
from safralake.domain import STUDY_STATES
from safralake.functions.parsing import parse_hour, parse_logger_date, parse_reading
from safralake.functions.text import has_text, slug, trim
from safralake.operators.joins import join_lookup
from safralake.operators.reshape import evaluate_once
from safralake.sources.archives import BLOCK_BYTES, list_archives, read_csv_members
from safralake.sources.inputs import read_archives
from safralake.sources.sinks import write_table
from safralake.storage import materialize, resolve_output_dir

MAX_HEADER_LINES = 20
# Slugs of the preamble keys, and the keyword that identifies each sensor's column in the header.
STATION_METADATA_COLUMNS = (
    "uf",
    "regiao",
    "codigo_wmo",
    "estacao",
    "latitude",
    "longitude",
)
SENSOR_KEYWORDS = {
    "precipitacao_mm": "precipitacao",
    "temperatura_c": "temperatura",
    "umidade_pct": "umidade",
}
MEMBER_KEY = ["caminho", "arquivo", "ano"]


def _parse_header_line(line: Column) -> Column:
    """Parse a line into a struct of its trimmed ``text`` and the ``slugs`` of its fields.

    Slugs are skipped for lines that start with a digit, which are never the header or a needed key.
    """
    slugs = when(~line.rlike("^[0-9]"), transform(split(line, ";"), slug))
    return struct(trim(line).alias("text"), slugs.alias("slugs"))


def _first_index(array_expr: str, condition: str) -> str:
    """Build SQL for the index of the first element ``it`` matching ``condition``, or -1 if none."""
    return f"int(array_position(transform({array_expr}, it -> {condition}), TRUE)) - 1"


def read_station_blocks(
    archives: DataFrame, with_text: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read station files as text blocks, each with its station metadata and column layout.

    ``linha_cabecalho`` is the header's line index and ``<sensor>_field`` is the sensor's field
    index, or -1 if the sensor is missing. An invalid file yields a single row with ``erro`` set.
    """
    rain_keyword = SENSOR_KEYWORDS["precipitacao_mm"]
    is_header = (
        f"it.text ILIKE 'data;%' AND array_join(it.slugs, ' ') LIKE '%{rain_keyword}%'"
    )
    # Reverse the preamble so that the first match is the last occurrence of a duplicate key.
    above_header = "slice(head, 1, greatest(linha_cabecalho, 0))"
    preamble = f"reverse(filter({above_header}, it -> size(it.slugs) > 1))"

    def extract_metadata(key: str) -> Column:
        index_expr = _first_index("preamble", f"it.slugs[0] = '{key}'")
        return trim(expr(f"split(get(preamble, {index_expr}).text, ';', 2)[1]")).alias(
            key
        )

    def find_sensor_index(sensor: str) -> Column:
        has_keyword = f"contains(it, '{SENSOR_KEYWORDS[sensor]}')"
        index_expr = _first_index("get(head, linha_cabecalho).slugs", has_keyword)
        return expr(index_expr).alias(f"{sensor}_field")

    return (
        read_csv_members(archives, MAX_HEADER_LINES, with_text, block_bytes)
        .transform(
            evaluate_once, "head", transform(split("head", "\n"), _parse_header_line)
        )
        .transform(
            evaluate_once, "linha_cabecalho", expr(_first_index("head", is_header))
        )
        .transform(evaluate_once, "preamble", expr(preamble))
        .select(
            *MEMBER_KEY,
            expr("coalesce(erro, if(linha_cabecalho < 0, 'no_header', NULL)) AS erro"),
            "linha_cabecalho",
            *map(extract_metadata, STATION_METADATA_COLUMNS),
            *map(find_sensor_index, SENSOR_KEYWORDS),
            "first_line",
            "block",
        )
    )


def is_in_study_states() -> Column:
    """Return whether a block belongs to a valid file from one of the study states."""
    return isnull("erro") & col("uf").isin(*STUDY_STATES)


def select_ingest_errors(blocks: DataFrame) -> DataFrame:
    """Return the distinct files and archive members that failed ingestion."""
    return blocks.filter(isnotnull("erro")).select(*MEMBER_KEY, "erro").distinct()


def parse_block_lines(blocks: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode blocks into one row per line, with ``linha``, ``is_reading`` and the typed values.

    Preamble, header and blank lines are not readings, so their values are null. A null block
    yields one such row, so every file still appears in counts.
    """
    lines = (
        blocks.select("*", posexplode_outer(split("block", "\n")).alias("step", "line"))
        .withColumn("linha", col("first_line") + col("step"))
        .withColumn(
            "is_reading", (col("linha") > col("linha_cabecalho")) & has_text("line")
        )
        .withColumn("fields", when(col("is_reading"), split("line", ";")))
        .withColumn("clock", trim(get("fields", 1)))
    )
    return lines.select(
        *passthrough_cols,
        "linha",
        "is_reading",
        parse_logger_date(get("fields", 0)).alias("data"),
        parse_hour("clock").alias("hora"),
        *(
            parse_reading(get("fields", f"{name}_field")).alias(name)
            for name in SENSOR_KEYWORDS
        ),
    )


def parse_readings_and_errors(blocks: DataFrame) -> DataFrame:
    """Parse typed readings for the study states, plus one ``erro`` row per invalid file."""
    station_cols = ["ano", "uf", "codigo_wmo"]
    filtered_blocks = blocks.filter(isnotnull("erro") | is_in_study_states())
    return (
        parse_block_lines(
            filtered_blocks, ["caminho", "arquivo", *station_cols, "erro"]
        )
        .filter("if(erro IS NULL, is_reading, nvl(linha, 0) = 0)")
        .select(
            "caminho",
            "arquivo",
            "linha",
            *station_cols,
            "data",
            "hora",
            *SENSOR_KEYWORDS,
            "erro",
        )
    )


def parse_hourly_readings(blocks: DataFrame) -> DataFrame:
    """Parse typed readings for the study states, dropping error rows."""
    return parse_readings_and_errors(blocks).filter("erro IS NULL").drop("erro")


@job
def archive_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List every file in the year directories, detecting ZIP archives by content, not by name.

    Use ``archives_in_year`` to find years with no archive or with more than one.
    """
    files = materialize(list_archives(read_archives(spark, source)))
    yearly_counts = files.groupBy("ano").agg(
        count_if("is_zip").alias("archives_in_year")
    )
    return join_lookup(files, yearly_counts, ["ano"])


@job
def station_preambles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the preamble metadata from every readable station file, across all states."""
    members = read_station_blocks(read_archives(spark, source), with_text=False)
    return members.filter(isnull("erro")).select(
        *MEMBER_KEY, "linha_cabecalho", *STATION_METADATA_COLUMNS
    )


@job
def archive_ingest_errors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return ``errors``: non-ZIP files, and members that are corrupt or lack a header."""
    output_dir = resolve_output_dir(spark, output, "archive_ingest_errors")
    members = read_station_blocks(read_archives(spark, source), with_text=False)
    return write_table(select_ingest_errors(members), f"{output_dir}/errors")


@job
def raw_hourly_readings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract typed hourly readings for the study states from the archives.

    A single pass writes ``unpacked``, whose ``kind=reading`` partition holds the readings by year.
    Invalid files are listed in ``errors`` and do not fail the job. A rerun overwrites both tables.
    """
    output_dir = resolve_output_dir(spark, output, "raw_hourly_readings")
    return store_hourly_readings(read_archives(spark, source), output_dir)[0]


def store_hourly_readings(
    archives: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``unpacked`` and ``errors`` in one pass, and return the readings and the errors."""
    parsed_df = parse_readings_and_errors(read_station_blocks(archives))
    tagged_df = parsed_df.withColumn("kind", expr("nvl2(erro, 'error', 'reading')"))
    written_df = write_table(tagged_df, f"{output_dir}/unpacked", ["kind", "ano"])
    errors = write_table(
        select_ingest_errors(written_df.filter("kind = 'error'")),
        f"{output_dir}/errors",
    )
    return written_df.filter("kind = 'reading'").drop("kind", "erro"), errors
