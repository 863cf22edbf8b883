"""Unit tests for the reshape, join, ordering, statistics and data quality operators."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, expr
from pyspark.sql.types import StructType

from safralake.operators import (
    aggregates,
    joins,
    ordering,
    quality,
    quantiles,
    reshape,
    trends,
)
from safralake.operators.scoring import (
    ScoreComponent,
    ToleranceRange,
    blend_score_components,
    compute_component_ranges,
)
from tests.support import create_df, collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed_values() -> dict[str | None, list[float]]:
    """Return groups of very different sizes; one value makes up half of the largest group."""
    rng = random.Random(2)
    return {
        "large": [0.0] * 600 + [rng.gauss(0, 50) for _ in range(600)],
        "small": [1.0, 2.0, 3.0, 10.0],
        None: [7.0],
    }


@pytest.fixture(params=["spark", "scattered"])
def skewed(request, skewed_values):
    rows = [
        (key, value)
        for key, values in skewed_values.items()
        for value in [*values, None]
    ]
    return create_df(request.getfixturevalue(request.param), "k string, v double", rows)


def test_unpivot_keeps_nulls_and_pivot_inverts_it(spark):
    schema = "k int, soja_2019 double, soja_2020 double"
    wide_df = create_df(spark, schema, [(1, 5, None), (2, None, None)])
    pattern = "(?P<cultura>.+)_(?P<ano>[0-9]{4})"
    long_df = reshape.unpivot_compound(
        wide_df, ["k"], wide_df.columns[1:], pattern, "v"
    )
    assert collect_sorted_tuples(long_df.filter("k = 1")) == [
        (1, "soja", 2019, 5),
        (1, "soja", 2020, None),
    ]
    pivoted_df = reshape.pivot_mean(long_df, ["k"], "ano", {2019: "a", 2020: "b"}, "v")
    assert collect_sorted_tuples(pivoted_df) == [(1, 5, None)]


def test_pivot_first_takes_first_non_null_value(spark):
    rows = [(1, "a", 1, None), (1, "a", 3, 1.0), (1, "a", 2, 9.0), (2, "b", 1, None)]
    df = create_df(spark, "k int, label string, n int, v double", rows)
    wide_df = reshape.pivot_first(df, ["k"], "label", ["a", "b"], "v", ["n"])
    assert collect_sorted_tuples(wide_df) == [(1, 9, None)]


def test_column_matching_ignores_case_and_accents(spark):
    df = create_df(spark, "` Precipitação Total` int, `Area-Km2` int", [])
    assert reshape.find_matching_columns(df, token="PRECIPITACAO") == [
        " Precipitação Total"
    ]


def test_conform_to_schema_nulls_invalid_values_and_missing_columns(spark):
    raw_df = create_df(spark, "n string, extra string", [("7", "x"), ("7d", "y")])
    assert collect_sorted_tuples(
        reshape.conform_to_schema(raw_df, StructType.fromDDL("n int, d date"))
    ) == [
        (None, None),
        (7, None),
    ]


def test_split_by_marker_separates_rows_with_marker_in_any_column(spark):
    df = create_df(spark, "a string, b string", [("1", "?"), (None, "2"), (None, None)])
    clean_df, marked_df = reshape.split_by_marker(df, ["a", "b"], "?")
    assert (collect_sorted_tuples(clean_df), collect_sorted_tuples(marked_df)) == (
        [(None, None), (None, "2")],
        [("1", "?")],
    )


def test_aggregate_levels_distinguishes_null_keys_from_totals(spark):
    df = create_df(spark, "a string, b int", [("x", 1), (None, 1), ("x", None)])
    levels = {"a": ["a"], "both": ["a", "b"], "all": []}
    agg_exprs = [count("*").alias("n")]
    non_null_keys_df = aggregates.aggregate_levels(
        df, levels, agg_exprs, drop_null_keys=True
    )
    assert collect_sorted_tuples(non_null_keys_df, "level", "n") == [
        ("a", 2),
        ("all", 3),
        ("both", 1),
    ]
    assert aggregates.aggregate_levels(df, levels, agg_exprs).count() == 6


def test_histogram_floors_values_to_bin_start(spark):
    df = create_df(spark, "v double", [(-0.1,), (0.0,), (4.9,), (5.0,), (None,)])
    assert collect_sorted_tuples(aggregates.compute_histogram(df, [], "v", 5)) == [
        (-5, 1),
        (0, 2),
        (5, 1),
    ]


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_df(
        spark, "v int, k int, n int", [(5, 1, 1), (None, 1, 2), (7, 2, None)]
    )
    assert collect_sorted_tuples(aggregates.get_latest_per_key(df, ["k"], ["n"])) == [
        (None, 1, 2),
        (7, 2, None),
    ]


def test_detects_orphan_keys_domain_differences_and_duplicate_keys(spark):
    fact_df = create_df(spark, "k int", [(1,), (2,), (2,), (None,)])
    dim_df = create_df(spark, "k int", [(1,), (3,)])
    assert collect_sorted_tuples(joins.find_orphan_keys(fact_df, dim_df, ["k"])) == [
        (2, 2)
    ]
    diff_df = joins.compare_domains(fact_df.dropna(), dim_df)
    assert collect_sorted_tuples(diff_df) == [(2, "unexpected"), (3, "missing")]
    with pytest.raises(quality.DataQualityError, match="outside its dimension"):
        quality.require_foreign_key(fact_df, dim_df, ["k"], "facts")
    with pytest.raises(quality.DataQualityError, match="repeats a key"):
        quality.require_unique(fact_df, ["k"], "facts")


def test_resolve_codes_accepts_only_unambiguous_matches(spark):
    municipalities_df = create_df(
        spark,
        "codigo_ibge int, municipio string, uf string",
        [(1, "São José", "RS"), (2, "Iporá", "GO"), (3, "Iporã", "GO"), (4, "?", "RS")],
    )
    expected = [
        (None, "RS", "unmatched", None),
        ("!", "RS", "unmatched", None),
        ("Iporá", "GO", "ambiguous", None),
        ("SAO-JOSE", "RS", "matched", 1),
        ("São José", "SC", "unmatched", None),
    ]
    names_df = create_df(
        spark, "name string, state string", [row[:2] for row in expected]
    )
    assert (
        collect_sorted_tuples(
            joins.resolve_codes(names_df, "name", "state", municipalities_df)
        )
        == expected
    )


def test_running_totals_carry_across_partition_boundaries(scattered):
    df = create_df(
        scattered, "k int, n int, w int", [(n % 2, n, n % 7) for n in range(500)]
    )
    totals_df = ordering.with_running_totals(df, ["k"], ["n"], ["w"]).filter("k = 1")
    weights = [n % 7 for n in range(1, 500, 2)]
    assert collect_sorted_tuples(totals_df, "n", "w_before", "w_total") == [
        (n, prefix_sum, sum(weights))
        for n, prefix_sum in zip(range(1, 500, 2), accumulate(weights, initial=0))
    ]


def test_tied_values_share_a_rank(skewed, skewed_values):
    for row in collect_dicts(
        ordering.rank_distinct_values(skewed, ["k"], "v", {"rank": ordering.rank()})
    ):
        assert row["rank"] == 1 + sum(
            other > row["v"] for other in skewed_values[row["k"]]
        )


def test_describe_computes_exact_statistics(skewed, skewed_values):
    stats_by_key = {
        row["k"]: row for row in collect_dicts(quantiles.describe(skewed, ["k"], "v"))
    }
    for key, values in skewed_values.items():
        expected = {f"p{p}": np.percentile(values, p) for p in quantiles.PERCENTILES}
        expected |= {"n": len(values), "mean": np.mean(values), "maximum": max(values)}
        assert {name: stats_by_key[key][name] for name in expected} == pytest.approx(
            expected
        )
    assert stats_by_key["small"]["stddev"] == pytest.approx(
        np.std(skewed_values["small"], ddof=1)
    )
    assert stats_by_key[None]["stddev"] is None


def test_weighted_medians_match_numpy_for_large_and_small_groups(skewed, skewed_values):
    weighted_df = skewed.withColumn("w", expr("if(v > 10, 9, 1)")).repartition(3)
    agg_exprs = [count("*").alias("n")]
    medians_df = quantiles.compute_weighted_medians(
        weighted_df, ["k"], ["v"], "w", agg_exprs
    )
    assert {
        key: (median, n) for key, median, n in collect_sorted_tuples(medians_df)
    } == {
        key: (
            np.median(np.repeat(values, [9 if v > 10 else 1 for v in values])),
            len(values) + 1,
        )
        for key, values in skewed_values.items()
    }


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_df(spark, "k int, v double", [(1, v) for v in (-2.1, 1, 2, 3, 6)])
    [stats] = collect_dicts(quantiles.compute_box_plot_stats(df, ["k"], "v"))
    assert (stats["whisker_low"], stats["whisker_high"]) == (1, 6)
    assert (stats["low_outliers"], stats["high_outliers"]) == (1, 0)


def test_terciles_never_split_equal_values(spark):
    df = create_df(spark, "k int, v double", [(1, v) for v in (1, 1, 1, 2, 3, 3, None)])
    label_col = quantiles.tercile_label("v", "lmh").alias("third")
    labelled_df = df.join(quantiles.compute_tercile_cuts(df, ["k"], "v"), "k").select(
        "v", label_col
    )
    assert collect_sorted_tuples(labelled_df.distinct()) == [
        (None, None),
        (1, "l"),
        (2, "m"),
        (3, "h"),
    ]


def test_forward_fill_carries_values_across_buckets_and_gaps(scattered):
    markers = {3: "a", 4: "b", 8: "c", 41: "d"}
    positions = [*range(20), *range(40, 45)]
    rows = [
        (key, n, markers.get(n) if key else None) for key in (0, 1) for n in positions
    ]
    df = create_df(scattered, "k int, n long, mark string", rows)
    filled_df = ordering.forward_fill(df, ["k"], "n", col("mark"), "current", span=4)
    assert collect_sorted_tuples(filled_df, "k", "n", "current") == [
        (key, n, markers.get(max((m for m in markers if key and m <= n), default=None)))
        for key, n, _ in rows
    ]


def test_sample_is_independent_of_order_partitioning_and_duplicates(spark):
    keys_df = spark.range(200)
    shuffled_df = keys_df.union(keys_df.filter("id < 5")).repartition(7)
    sample = collect_sorted_tuples(ordering.sample_n(keys_df, ["id"], 10, 42))
    assert sample == collect_sorted_tuples(
        ordering.sample_n(shuffled_df, ["id"], 10, 42)
    )
    assert sample != collect_sorted_tuples(ordering.sample_n(keys_df, ["id"], 10, 43))


def test_year_over_year_change_requires_nonzero_previous_year(spark):
    df = create_df(
        spark, "k int, ano int, v double", [(1, 1, 0), (1, 2, 4), (1, 3, 6), (1, 5, 9)]
    )
    changes_df = df.select("ano", trends.step_change_pct("v", ["k"], "ano"))
    assert collect_sorted_tuples(changes_df) == [
        (1, None),
        (2, None),
        (3, 50),
        (5, None),
    ]


def test_linear_regression_handles_constant_and_single_point_series(spark):
    series = {
        "flat": [0.1 + 0.2, 0.3, 0.3],
        "line": [1, 3, 5],
        "one": [4, None],
        "void": [None],
    }
    rows = [(key, x, y) for key, values in series.items() for x, y in enumerate(values)]
    fits_df = trends.fit_linear_regression(
        create_df(spark, "k string, x int, y double", rows), ["k"], "x", "y"
    )
    assert collect_sorted_tuples(fits_df, "k", "n", "slope", "r") == [
        ("flat", 3, 0, None),
        ("line", 3, pytest.approx(2), pytest.approx(1)),
        ("one", 1, None, None),
        ("void", 0, None, None),
    ]


def test_expectations_pass_on_valid_rows_and_count_violations(spark):
    rules = {
        "filled": quality.filled("k", "label"),
        "non_negative": quality.non_negative("k"),
        "unique": quality.unique_key("k"),
        "bounds": quality.expect_exact_bounds("k", 1, 2),
        "set": quality.expect_exact_set("label", ["a", "b"]),
        "count": quality.expect_distinct_count("k", 2),
    }

    def count_violations(rows):
        results_df = quality.check_expectations(
            create_df(spark, "k int, label string", rows), rules
        )
        return dict(collect_sorted_tuples(results_df, "rule", "violations"))

    assert set(count_violations([(1, "a"), (2, "b")]).values()) == {0}
    violations = count_violations([(-1, "a"), (None, "z"), (None, "z"), (None, None)])
    assert violations == {
        "filled": 3,
        "non_negative": 1,
        "unique": 2,
        "bounds": 1,
        "set": 2,
        "count": 1,
    }


def test_duplicate_histogram_distinguishes_rows_by_null_position(spark):
    df = create_df(
        spark, "a string, b string", [("x", None), (None, "x")] + [(None, None)] * 3
    )
    assert collect_sorted_tuples(quality.compute_duplicate_histogram(df)) == [
        (1, 2, 0),
        (3, 1, 2),
    ]


def test_only_constant_columns_are_dropped(spark):
    df = create_df(
        spark, "same int, gappy int, void int", [(1, 2, None), (1, None, None)]
    )
    profile_df = quality.profile_columns(df, df.columns)
    assert quality.drop_constant_columns(df, profile_df).columns == ["gappy"]
    assert collect_sorted_tuples(quality.profile_columns(df.limit(0), ["same"])) == [
        ("same", 0, 0, False, None)
    ]


def test_verify_round_trip_detects_single_changed_value(spark):
    df = create_df(spark, "a int, b string", [(1, "x"), (2, None)])
    quality.verify_round_trip(df, df.orderBy(desc("a")), "rows")
    with pytest.raises(quality.DataQualityError):
        quality.verify_round_trip(df, df.fillna(""), "rows")


def test_score_components_are_inverted_weighted_and_skipped_when_null(spark):
    rows = [(0, 0, 10, 7), (1, 10, 20, 7), (2, 5, None, None), (3, None, None, None)]
    df = create_df(
        spark, "id int, good double, bad double, flat double", rows
    ).selectExpr("*", "1 y")
    components = [
        ScoreComponent("good", weight=2),
        ScoreComponent("bad", inverted=True),
        ScoreComponent("flat"),
    ]
    scored_df = df.join(
        compute_component_ranges(df, ["y"], components), "y"
    ).withColumns(blend_score_components(components))
    assert collect_sorted_tuples(scored_df, "id", "pillars_used", "score") == [
        (0, 3, 37.5),
        (1, 3, 62.5),
        (2, 1, 50),
        (3, 0, None),
    ]


def test_suitability_follows_trapezoidal_function(spark):
    df = create_df(spark, "v double", [(v,) for v in (None, -5, 5, 15, 35, 50)])
    scores_df = df.select("v", ToleranceRange(0, 10, 20, 40).suitability("v"))
    assert [score for _, score in collect_sorted_tuples(scores_df)] == [
        None,
        0,
        0.5,
        1,
        0.25,
        0,
    ]
