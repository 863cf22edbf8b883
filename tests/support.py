"""Test helpers for building small inputs and comparing results."""

import io
import math
import os
import re
import unicodedata
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from safralake.oracles import build_duckdb_query
from safralake.sources.schemas import INPUT_SCHEMAS


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """A DataFrame of the given rows; ``columns`` is a schema such as ``a int, b string``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def append_input_rows(
    source: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file. Missing columns default to null."""
    folder = source / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])
        )
    pq.write_table(rows, folder / f"part-{len(list(folder.iterdir())):03d}.parquet")


def make_source(folder: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Create a source folder with the given tables, leaving all other input tables empty."""
    for table_name in INPUT_SCHEMAS:
        append_input_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def write_files(folder: Path, files: Iterable[Mapping]) -> None:
    """Write one file per row from ``caminho``, ``conteudo`` and an optional ``modificado_em``."""
    for file in files:
        path = folder / file["caminho"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["conteudo"])
        if modified_at := file.get("modificado_em"):
            os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))


def collect_plan_metrics(
    df: DataFrame, node_type: str
) -> list[tuple[str, dict[str, int]]]:
    """Execute ``df`` and return the description and metrics of each ``node_type`` plan node."""
    df.collect()
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    while stack:
        node = stack.pop()
        class_name = node.getClass().getSimpleName()
        if class_name == node_type:
            metrics = {
                key: metric.value() for key, metric in as_java(node.metrics()).items()
            }
            matches.append((node.verboseStringWithOperatorId(), metrics))
        if class_name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack.extend(as_java(node.children()))
    return matches


def read_input_rows(source: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def reference_slugify(value: str) -> str:
    """Compute a reference slug using the standard library's Unicode normalization."""
    decomposed = unicodedata.normalize("NFKD", value)
    unaccented = "".join(char for char in decomposed if not unicodedata.combining(char))
    return re.sub("[^a-z0-9]+", "_", unaccented.lower()).strip("_")


def build_zip_bytes(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive of Latin-1 encoded text files."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def run_duckdb_sql(source: str, sql: str) -> list[dict]:
    """Run DuckDB SQL over the input tables of a source folder."""
    with duckdb.connect() as conn:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table().to_pylist()


def run_oracle_query(source: str, query_name: str) -> list[dict]:
    """Run the named DuckDB oracle query and return its rows."""
    return run_duckdb_sql(source, build_duckdb_query(query_name))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def _sort_key(row: Mapping) -> tuple:
    cells = [row[name] for name in sorted(row)]
    non_float_key = [
        "float" if isinstance(cell, float) else repr(cell) for cell in cells
    ]
    return non_float_key, [
        float(f"{cell:.7g}") for cell in cells if isinstance(cell, float)
    ]


def _cells_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        collect_dicts(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row.keys() == expected_row.keys(), f"{list(row)} != {list(expected_row)}"
        assert all(
            _cells_equal(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"
