"""DuckDB SQL reference implementations of the jobs, used to verify the Spark results.

Each query is a ``.sql`` file next to its job. It reads the raw inputs as views and declares its
dependencies on other queries in a ``-- uses: first, second`` line.
"""

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> Iterator[str]:
    for line in re.findall(
        r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
    ):
        for dependency in line.split(", "):
            yield from _resolve_dependencies(dependency)
    yield name


def build_duckdb_query(name: str) -> str:
    """Build a self-contained query, with all its dependencies inlined as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def build_duckdb_queries() -> dict[str, str]:
    """Build all queries, keyed by name, including the shared intermediate ones."""
    return {name: build_duckdb_query(name) for name in _load_sql_statements()}
