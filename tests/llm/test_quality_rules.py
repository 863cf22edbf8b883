"""Test quality metrics against the SQL oracle and check the per-source adaptive thresholds."""

import math
import random

from pyspark.sql.functions import avg, col

from safralake.llm.quality_rules import (
    DEFAULT_RULES,
    apply_quality_rules,
    drop_rule_violations,
    compute_text_metrics,
    merge_sketches,
    sketch_ratios,
)
from safralake.llm.queries import read_corpus_table, quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_source,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    run_oracle_query,
    collect_sorted_tuples,
)


def test_sample_corpus_matches_oracle_and_drops_low_quality_documents(spark, small):
    results_df = quality_verdicts(spark, small)
    assert_rows_equal(
        results_df.drop("kept", "failed_rules"),
        run_oracle_query(small, "quality_measures"),
    )
    labels = read_corpus_table(spark, small, "labels")
    labelled_df = results_df.filter("NOT base_failed").join(labels, "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.3


def test_handles_edge_case_rows(scattered, tmp_path):
    eight_words = "a b c d e f g h "
    rows = EDGE_CASE_ROWS + [
        (20, "x\n \n \nx\nx\r\n\n#*$%&|<>\nx"),
        (21, f"{eight_words}i {eight_words}i " + prose(1, 42)),
        (22, f"{eight_words}i {eight_words}i " + prose(1, 41)),
    ]
    source = make_corpus_source(tmp_path, documents=documents(scattered, rows))
    results_df = quality_verdicts(scattered, source)
    assert_rows_equal(
        results_df.drop("kept", "failed_rules"),
        run_oracle_query(source, "quality_measures"),
    )
    assert results_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    boundary_df = results_df.filter("doc_id IN (21, 22)")
    assert collect_sorted_tuples(boundary_df, "n_repeat_words", "base_failed") == [
        (18, False),
        (18, True),
    ]


def test_thresholds_fall_back_from_source_to_language(scattered):
    def make_markup_text(seed: int) -> str:
        return prose(seed, 60).replace(" ", "# ")

    rows = [(n, prose(n, 60), "en", "news") for n in range(100)]
    rows += [(100 + n, make_markup_text(n), None, None) for n in range(20)]
    group_keys = [
        ("en", "news"),
        (None, None),
        ("en", "rare"),
        (None, "rare"),
        ("xx", "rare"),
    ]
    rows += [
        (1000 + n, make_markup_text(0), *group_key)
        for n, group_key in enumerate(group_keys)
    ]
    schema = "doc_id long, text string, lang string, source string"
    docs = add_conflicting_columns(create_df(scattered, schema, rows))
    failed_df = apply_quality_rules(docs, min_documents=20).filter("NOT kept")
    expected = [(doc_id, ["symbols"]) for doc_id in (1000, 1002, 1004)]
    assert collect_sorted_tuples(failed_df, "doc_id", "failed_rules") == expected


def test_rules_match_python_reference_and_adapt_to_source_iqr(spark):
    rng = random.Random(0)

    def make_text(n_words: int, n_symbols: int) -> str:
        return prose(rng.getrandbits(30), n_words).replace(" ", "# ", n_symbols)

    def approx_quartiles(values: list[float]) -> list[float]:
        bucket_width = 2 * math.log1p(0.01)
        rounded = sorted(
            v and math.exp(round(math.log(v) / bucket_width) * bucket_width)
            for v in values
        )
        return [
            rounded[math.ceil(quantile * len(values)) - 1]
            for quantile in (0.25, 0.5, 0.75)
        ]

    def violates_rule(rule, row: dict, source_rows: list[dict]) -> bool:
        q1, _, q3 = approx_quartiles(
            [r[rule.numerator] / r[rule.denominator] for r in source_rows]
        )
        median_step = approx_quartiles(
            [rule.unit / r[rule.denominator] for r in source_rows]
        )[1]
        step = max(rule.unit / row[rule.denominator], median_step)
        margin = 3 * max((q3 - q1) * math.sqrt(step / median_step), step)
        ratio = row[rule.numerator] / row[rule.denominator]
        return ratio > q3 + margin or rule.two_sided and ratio < q1 - margin

    # Both sources average 20 symbols per 100 words.
    rows = [(n, make_text(100, 19 + n % 3), "en", "steady") for n in range(100)]
    rows += [(100 + n, make_text(100, n % 41), "en", "varied") for n in range(100)]
    rows += [(200 + n, make_text(20 + 9 * n, 3 * n), "en", "steady") for n in range(30)]
    symbol_heavy_text = make_text(100, 40)
    rows += [
        (-1, symbol_heavy_text, "en", "steady"),
        (-2, symbol_heavy_text, "en", "varied"),
    ]
    docs = create_df(
        spark, "doc_id long, text string, lang string, source string", rows
    )
    metric_rows = compute_text_metrics(docs).toArrow().to_pylist()
    expected = {}
    for row in metric_rows:
        source_rows = [r for r in metric_rows if r["source"] == row["source"]]
        expected[row["key"]["doc_id"]] = not any(
            violates_rule(rule, row, source_rows) for rule in DEFAULT_RULES
        )
    assert (
        dict(collect_sorted_tuples(apply_quality_rules(docs), "doc_id", "kept"))
        == expected
    )
    assert expected[-2] and not expected[-1]


def test_merged_partial_sketches_match_full_sketch(spark):
    metrics_df = compute_text_metrics(
        documents(spark, [(n, prose(n, 30)) for n in range(60)])
    )
    even_sketch, odd_sketch = (
        sketch_ratios(metrics_df.filter(f"key.doc_id % 2 = {n}")) for n in (0, 1)
    )
    assert_rows_equal(
        merge_sketches(even_sketch.union(odd_sketch), ["lang", "source"]),
        sketch_ratios(metrics_df),
    )


def test_filtering_preserves_all_columns(spark):
    docs = documents(
        spark, [(1, prose(1, 50)), (1, "short"), (None, prose(2, 50)), (3, None)]
    )
    filtered_df = drop_rule_violations(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
        (None, prose(2, 50)),
        (1, prose(1, 50)),
    ]
    assert drop_rule_violations(documents(spark, [])).collect() == []
