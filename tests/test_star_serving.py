"""Test reports served from a built star schema: results, scan pruning and shuffles."""

import re
import shutil

import pytest
from pyspark.sql.functions import lit

from safralake.operators.quality import DataQualityError
from safralake.plans.insights.overview import star_overview_report
from safralake.plans.insights.panel import read_panel
from safralake.plans.insights.slices import Slice
from safralake.plans.star.build import StarVersion, build_star, star_build
from safralake.plans.star.schema import DIM_MUNICIPIO, DIM_TEMPO
from tests.support import (
    assert_rows_equal,
    collect_plan_metrics,
    make_source,
    run_oracle_query,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def star(spark, small, tmp_path_factory) -> str:
    star_dir = str(tmp_path_factory.mktemp("served star"))
    build_star(spark, small, star_dir, buckets=4)
    return star_dir


@pytest.fixture(scope="module")
def overview(small) -> list[dict]:
    return run_oracle_query(small, "star_overview_report")


def test_year_filter_reads_one_partition_per_fact_without_shuffling_facts(
    scattered, star
):
    panel_df = read_panel(scattered, star, within=Slice(ano=2023, regiao="Sul"))
    scans = collect_plan_metrics(panel_df, "FileSourceScanExec")
    partitioned_scans = [
        (text, metrics) for text, metrics in scans if "numPartitions" in metrics
    ]
    assert [metrics["numPartitions"] for _, metrics in partitioned_scans] == [1] * 4
    assert all(
        re.search(r"PartitionFilters: .*2023", text) for text, _ in partitioned_scans
    )
    assert all(
        "max#" in text
        for text, _ in collect_plan_metrics(panel_df, "ShuffleExchangeExec")
    )
    assert collect_plan_metrics(panel_df.drop("bioma"), "ShuffleExchangeExec") == []
    all_rows = collect_dicts(read_panel(scattered, star))
    assert_rows_equal(
        panel_df,
        [row for row in all_rows if (row["ano"], row["regiao"]) == (2023, "Sul")],
    )


def test_municipality_filter_reads_one_bucket(scattered, star, overview):
    panel_df = read_panel(
        scattered, star, within=Slice(codigo_ibge=overview[0]["codigo_ibge"])
    )
    scans = collect_plan_metrics(panel_df.drop("bioma"), "FileSourceScanExec")
    assert ["SelectedBucketsCount: 1 out of 4" in text for text, _ in scans] == [
        True
    ] * 5


def test_single_year_scenarios_prune_other_partitions(spark, star, overview, tmp_path):
    shutil.copytree(star, tmp_path / "star")
    for file in tmp_path.glob("star/*/star/*/ano=*/*.parquet"):
        if file.parent.name != "ano=2024":
            file.write_bytes(b"corrupted on purpose, so that reading it fails")
    scenarios = {
        "sul_2024": Slice(regiao="Sul", ano=2024),
        "pr_rs_high_carbon": Slice(uf=["PR", "RS"], ano=2024, classe_solo="alto"),
        "nobody": Slice(ano=2024, codigo_ibge=[]),
    }
    expected = [
        row for row in overview if row["scenario"] in scenarios and row["ano"] == 2024
    ]
    assert_rows_equal(
        star_overview_report(spark, f"{tmp_path}/star", scenarios=scenarios), expected
    )


def test_single_producer_slice_scores_fifty(spark, star, overview):
    row = next(row for row in overview if row["score"] is not None)
    scenarios = {"alone": Slice(codigo_ibge=row["codigo_ibge"], ano=row["ano"])}
    actual_df = star_overview_report(spark, star, scenarios=scenarios)
    assert collect_sorted_tuples(actual_df, "producao_t", "score", "gauge") == [
        (row["producao_t"], 50, 50)
    ]


def test_enclosing_slice_keeps_only_columns_filtered_by_every_slice():
    slices = [Slice(uf="PR", ano=2019), Slice(regiao="Sul", ano=[2020, 2021])]
    assert Slice.around(slices) == Slice(ano=[2019, 2020, 2021])


def test_table_is_evaluated_once_for_valid_and_quarantined_rows(spark, tmp_path):
    evaluated_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(len(batch))
            yield batch

    municipalities_df = spark.range(10).mapInArrow(count_rows, "id long")
    municipalities_df = municipalities_df.selectExpr(
        "id AS codigo_ibge", "pow(10, id) AS area_km2"
    ).withColumns(
        dict.fromkeys(["municipio", "uf", "regiao"], lit("RS"))
        | dict.fromkeys(["latitude", "longitude"], lit(0.0))
    )
    version = StarVersion(spark, str(tmp_path), 2)
    version.table(DIM_MUNICIPIO, lambda: municipalities_df)
    assert evaluated_rows.value == 10 and version.stored(DIM_MUNICIPIO).count() == 7
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/dim_municipio")
    assert collect_sorted_tuples(quarantined_df, "area_km2", "reason") == [
        (1e7, "type"),
        (1e8, "type"),
        (1e9, "type"),
    ]
    with pytest.raises(DataQualityError):
        version.table(DIM_TEMPO, lambda: spark.range(2).selectExpr("2019 AS ano"))
    assert not (tmp_path / "star/dim_tempo").exists()


def test_empty_sources_populate_only_time_dimension(spark, tmp_path):
    summary_df = star_build(spark, make_source(tmp_path / "raw"), tmp_path / "star")
    assert collect_sorted_tuples(
        summary_df.filter("rows_built > 0"), "tabela", "rows_stored"
    ) == [("dim_tempo", 6)]
    assert star_overview_report(spark, f"{tmp_path}/star").collect() == []
