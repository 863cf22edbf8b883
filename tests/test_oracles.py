"""Compare each job that has an equivalent SQL query against its DuckDB oracle.

Jobs run on the sample data, and again on a perturbed copy with broadcast joins disabled.
"""

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from safralake.catalog import all_jobs
from safralake.oracles import build_duckdb_queries
from safralake.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_rows_equal,
    make_source,
    run_oracle_query,
    read_input_rows,
)

JOBS = all_jobs()
JOBS_WITH_ORACLE = sorted(JOBS.keys() & build_duckdb_queries().keys())

# Tables to perturb, mapped to (columns that are never nulled, key columns to skew).
PERTURBATION_COLUMNS = {
    "soil_carbon": (["cd_mun"], ["cd_mun"]),
    "emission_inventory": (["fonte"], ["municipio", "estado"]),
    "weather_daily": ([], ["codigo_wmo"]),
    "weather_hourly": (["arquivo", "recebido_em"], ["codigo_wmo"]),
    "land_cover": (["ano", "codigo_ibge", "municipio", "uf"], ["codigo_ibge"]),
}


def perturb_rows(
    rows: list[dict], required_cols: list[str], skew_cols: list[str]
) -> Iterator[dict]:
    """Inject missing values and duplicates, and skew about a third of the rows to one key."""
    rng = random.Random(6)
    for row in rows:
        row = {
            name: value
            for name, value in row.items()
            if name in required_cols or rng.random() > 0.04
        }
        if rng.random() < 1 / 3:
            row |= {name: rows[0][name] for name in skew_cols}
        yield from [row] * (2 if rng.random() < 0.05 else 1)


@pytest.fixture(scope="module")
def sources(small, tmp_path_factory) -> dict[str, tuple[str, str]]:
    """Map each dataset to its (Spark, DuckDB) input directories.

    Spark's perturbed copy has NaN where DuckDB's has null doubles, since both mean missing.
    """
    with_nulls = {name: read_input_rows(small, name) for name in INPUT_SCHEMAS}
    with_nan = dict(with_nulls)
    for name, (required_cols, skew_cols) in PERTURBATION_COLUMNS.items():
        with_nulls[name] = list(
            perturb_rows(with_nulls[name], required_cols, skew_cols)
        )
        double_cols = [
            f.name for f in INPUT_SCHEMAS[name] if f.dataType.typeName() == "double"
        ]
        with_nan[name] = [
            dict.fromkeys(double_cols, float("nan")) | row for row in with_nulls[name]
        ]
    input_dirs = [
        make_source(tmp_path_factory.mktemp("damaged"), **t)
        for t in (with_nan, with_nulls)
    ]
    return {"sample": (small, small), "damaged": tuple(input_dirs)}


@pytest.fixture(scope="module")
def results(
    request, spark, scattered, sources
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, as a single job would leave most cores idle."""
    sessions = {"sample": spark, "damaged": scattered}

    def run_job(name: str, dataset: str) -> list[dict]:
        return JOBS[name](sessions[dataset], sources[dataset][0]).toArrow().to_pylist()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "damaged"])
@pytest.mark.parametrize("name", JOBS_WITH_ORACLE)
def test_job_matches_its_sql(results, sources, name, data):
    expected = run_oracle_query(sources[data][1], name)
    assert expected, "the data should give this job something to report"
    assert_rows_equal(results.pop((name, data)).result(), expected)
