"""Parsing of the raw crop reports.

A report contains five consecutive blocks, one per measure. Each block starts with a header line,
and each data line has a municipality's code and name followed by sugarcane and soy values for
every year.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from safralake.catalog import job
from safralake.domain import REPORT_YEARS
from safralake.functions.columns import any_of, map_values
from safralake.functions.parsing import (
    is_municipality_code,
    parse_decimal_comma,
    parse_number,
)
from safralake.functions.text import (
    split_csv_line,
    empty_to_null,
    has_text,
    strip_bom,
    trim,
)
from safralake.operators.joins import join_lookup
from safralake.operators.ordering import forward_fill, top_k_per_group
from safralake.operators.reshape import evaluate_once
from safralake.sources.inputs import read_input

# Maps each block title in a report to its output column.
BLOCK_MEASURES = {
    "Área plantada": "area_plantada_ha",
    "Área colhida": "area_colhida_ha",
    "Quantidade produzida": "quantidade_produzida_t",
    "Rendimento médio": "rendimento_medio_kg_ha",
    "Valor da produção": "valor_producao_mil_reais",
}
BLOCK_HEADER_PREFIX = "Variável -"
CROPS = ("cana", "soja")
TITLE_LINES = 5
NULL_MARKERS = ("", "-")

_LABEL_FIELD_COUNT = 2
_CELLS_PER_LINE = len(REPORT_YEARS) * len(CROPS)


def _explode_cells(lines: DataFrame, output_col: str, value_expr: Column) -> DataFrame:
    """Explode ``fields`` to one row per ``cell``, with ``ano``, ``cultura`` and ``output_col``."""
    id_cols = [column for column in lines.columns if column != "fields"]
    cells = lines.withColumn(
        "slot", expr(f"explode(sequence(0, {_CELLS_PER_LINE - 1}))")
    ).select(
        *id_cols,
        expr(f"int({REPORT_YEARS[0]} + slot DIV {len(CROPS)}) AS ano"),
        get(lit(list(CROPS)), col("slot") % len(CROPS)).alias("cultura"),
        expr(f"get(fields, slot + {_LABEL_FIELD_COUNT}) AS cell"),
    )
    return evaluate_once(cells, output_col, value_expr)


def parse_data_lines(report: DataFrame) -> DataFrame:
    """Return the data lines, split into ``fields`` and tagged with their block's ``variavel``."""
    lines = report.withColumn("texto", strip_bom("texto"))
    fields = split_csv_line("texto", ";")
    block_title = regexp_extract(
        fields[0], f"{BLOCK_HEADER_PREFIX} ({'|'.join(BLOCK_MEASURES)})", 1
    )
    header_measure = when(
        col("texto").contains(BLOCK_HEADER_PREFIX),
        map_values(block_title, BLOCK_MEASURES),
    )
    tagged_lines = forward_fill(lines, ["arquivo"], "linha", header_measure, "variavel")
    return (
        evaluate_once(tagged_lines.filter(isnotnull("variavel")), "fields", fields)
        .filter(size("fields") >= _LABEL_FIELD_COUNT + _CELLS_PER_LINE)
        .select(
            "arquivo",
            "linha",
            trim(get("fields", 0)).alias("codigo_ibge"),
            trim(get("fields", 1)).alias("municipio_original"),
            "variavel",
            "fields",
        )
        .filter(is_municipality_code("codigo_ibge"))
    )


def parse_line_cells(lines: DataFrame) -> DataFrame:
    """Explode data lines by year and crop, with the raw ``cell`` and its parsed ``valor``."""
    return _explode_cells(lines, "valor", parse_number("cell"))


def parse_report_cells(report: DataFrame) -> DataFrame:
    """Return one row per data cell, with its trimmed ``valor_texto`` and parsed ``valor``."""
    cells = parse_line_cells(parse_data_lines(report))
    return cells.withColumn("cell", trim("cell")).withColumnRenamed(
        "cell", "valor_texto"
    )


@job
def crop_report_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return every crop report cell with its location, measure, raw text and parsed value.

    Provides lineage from any value in the crop tables back to its source file and line.
    """
    return parse_report_cells(read_input(spark, source, "crop_report"))


@job
def crop_report_markers(spark: SparkSession, source: str) -> DataFrame:
    """Outline each report by listing the lines that mention a measure and the file's line count."""
    report = read_input(spark, source, "crop_report")
    text = col("texto")
    marker_lines = report.filter(
        any_of(map(text.contains, [BLOCK_HEADER_PREFIX, *BLOCK_MEASURES]))
    )
    line_counts = report.groupBy("arquivo").agg(count("*").alias("file_lines"))
    return join_lookup(marker_lines, line_counts, ["arquivo"]).select(
        "arquivo",
        "linha",
        trim(strip_bom(text)).alias("texto"),
        text.contains(BLOCK_HEADER_PREFIX).alias("opens_block"),
        "file_lines",
    )


@job
def crop_report_flat_read(spark: SparkSession, source: str) -> DataFrame:
    """Read each report as one positional table with decimal commas, one row per crop and year.

    Blocks are ignored and nothing is validated, so notes and totals appear as rows. Useful for
    single-measure exports and for inspecting what the block parser drops.
    """
    text = strip_bom("texto")
    lines = (
        read_input(spark, source, "crop_report")
        .filter((col("linha") >= TITLE_LINES) & has_text(text))
        .select("arquivo", "linha", split_csv_line(text, ";").alias("fields"))
        .withColumns(
            {
                "codigo_ibge": empty_to_null(trim(get("fields", 0))),
                "municipio": empty_to_null(trim(get("fields", 1))),
            }
        )
    )
    return _explode_cells(lines, "valor", parse_decimal_comma("cell")).drop("cell")


@job
def crop_bad_tokens(
    spark: SparkSession, source: str, per_column: int = 20
) -> DataFrame:
    """List the first distinct tokens per crop and year that are not numbers or null markers."""
    invalid_tokens = (
        crop_report_cells(spark, source)
        .filter(isnull("valor") & ~col("valor_texto").isin(*NULL_MARKERS))
        .groupBy("cultura", "ano", col("valor_texto").alias("token"))
        .agg(
            F.min(struct("arquivo", "linha")).alias("first"),
            count("*").alias("occurrences"),
        )
    )
    first_tokens = top_k_per_group(
        invalid_tokens, ["cultura", "ano"], ["first"], per_column
    )
    return first_tokens.select("cultura", "ano", "token", "position", "occurrences")
