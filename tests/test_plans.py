"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from unittest.mock import Mock

import pytest

from safralake.catalog import all_jobs
from safralake.operators.joins import join_lookup, bloom_prefilter
from safralake.operators.spatial import join_within
from safralake.plans.crops import layers
from safralake.plans.weather.climate import (
    read_study_site_years,
    aggregate_station_climate,
)
from safralake.storage import materialize
from tests.support import collect_plan_metrics

JOBS = all_jobs()


@pytest.fixture
def plan(scattered, tiny, capsys, monkeypatch):
    # Explain the grid join before it is materialized, which would hide it from the final plan.
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(
        "safralake.operators.spatial.materialize", explain_and_materialize
    )

    def explain_job(name: str) -> str:
        JOBS[name](scattered, tiny).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_inventory_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("soy_emission_trend")
    assert (
        "EqualTo(produto_ou_sistema,Soja)" in plan_text and "EqualTo(gas," in plan_text
    )
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan_text)
    assert len(read_schema.split(",")) == 8


@pytest.mark.parametrize(
    "name", ["crop_report_cells", "station_year_locations", "idw_holdout_error"]
)
def test_ordering_and_spatial_jobs_use_equi_joins_and_no_python_udfs(plan, name):
    plan_text = plan(name)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan_text)
    # Only the fixed-size Bloom filter may be broadcast.
    broadcasts = re.findall(r"BroadcastExchange\nInput.*", plan_text)
    assert all(
        re.findall(r"(\w+)#", columns) == ["_word", "_bits"] for columns in broadcasts
    )


def test_skew_join_splits_hot_key_when_joining_rows_to_their_aggregate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id % 9 = 0, id, -1) AS k"
    )
    joined_df = join_lookup(df, df.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 20, Partial", plan("crop_anomaly_leaders"))
    assert "TakeOrderedAndProject" in plan("wettest_days")


@pytest.mark.parametrize(
    "name", ["station_year_climate", "net_emissions", "soil_change_classes"]
)
def test_simple_aggregations_shuffle_once(plan, name):
    assert len(re.findall(r"\(\d+\) Exchange", plan(name))) == 1


def test_grid_cell_shuffle_excludes_polygon_geometry(plan):
    plan_text = plan("station_year_locations")
    exchanges = re.findall(
        r"Exchange\nInput.*\nArguments: hashpartitioning.*", plan_text
    )
    grid_exchanges = [exchange for exchange in exchanges if "_level" in exchange]
    assert len(grid_exchanges) == 2 and not any(
        re.search(r"\bpolygon#", exchange) for exchange in grid_exchanges
    )


def test_territory_rollup_parses_crop_reports_once(plan, monkeypatch):
    parse_spy = Mock(wraps=layers.reported_cells)
    monkeypatch.setattr(layers, "reported_cells", parse_spy)
    plan("territory_rollup")
    assert parse_spy.call_count == 1


def test_spatial_join_shuffles_only_candidate_polygons(scattered):
    corners = ", ".join(
        f"array(id + {x}D, {y}D)" for x, y in ["00", "10", "11", "01", "00"]
    )
    squares_df = scattered.range(2000).selectExpr(
        "id", f"array(array(array({corners}))) AS geometry"
    )
    points_df = scattered.range(3).selectExpr(
        "id * 100 + 0.5D AS longitude", "0.5D AS latitude"
    )
    exchanges = collect_plan_metrics(
        join_within(points_df, squares_df), "ShuffleExchangeExec"
    )
    polygon_metrics = [
        metrics
        for node_text, metrics in exchanges
        if re.search(r"\b(polygon|buf)#", node_text)
    ]
    assert [metrics["shuffleRecordsWritten"] for metrics in polygon_metrics] == [3]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(scattered):
    filtered_df = bloom_prefilter(
        scattered.range(400_000), scattered.range(0, 400_000, 2), "id"
    )
    counts = dict(
        filtered_df.selectExpr("id % 2 AS odd").groupBy("odd").count().collect()
    )
    assert counts[0] == 200_000 and counts.get(1, 0) < 500


def test_median_station_coordinates_need_one_shuffle(scattered, tiny):
    stations_df = aggregate_station_climate(read_study_site_years(scattered, tiny))
    assert len(collect_plan_metrics(stations_df, "ShuffleExchangeExec")) == 1


@pytest.mark.parametrize(
    "name, budget", [("climate_fact", 39), ("opportunity_index", 54)]
)
def test_long_pipelines_stay_within_spark_job_budget(spark, small, name, budget):
    sc = spark.sparkContext
    sc.setJobGroup(name, name)
    try:
        JOBS[name](spark, small).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 20 < len(sc.statusTracker().getJobIdsForGroup(name)) <= budget
