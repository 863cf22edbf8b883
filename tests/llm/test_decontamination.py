"""Test winnowing-based decontamination against a SQL oracle that compares every window."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from safralake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    winnow_fingerprints,
)
from safralake.llm.queries import benchmark_overlap
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_source, documents, prose
from tests.support import (
    assert_rows_equal,
    create_df,
    run_oracle_query,
    collect_sorted_tuples,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_corpus_matches_oracle_without_python_udfs(spark, small):
    result_df = benchmark_overlap(spark, small)
    assert_rows_equal(result_df, run_oracle_query(small, "benchmark_overlap"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_edge_cases_short_items_and_tied_hashes_match_oracle(scattered, tmp_path):
    rng = random.Random(2)

    def generate_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "é"], [5, 3, 1], k=n_words))

    items = [(n, generate_text(n)) for n in (3, 5, 7, 8, 9, 12, 13, 14, 40, 100)]
    items += [
        (200, "ONE!"),
        (None, prose(7, 20)),
        (201, None),
        (202, "?!"),
        (203, "again " * 20),
    ]
    items += [
        (204, prose(1, 15)),
        (204, prose(8, 15)),
        (1000, prose(1, 15)),
        (1000, prose(1, 15)),
    ]
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n)) for n in range(120)]
    source = make_corpus_source(
        tmp_path,
        documents=documents(scattered, rows),
        benchmark=create_df(scattered, ITEMS_SCHEMA, items),
    )
    assert_rows_equal(
        benchmark_overlap(scattered, source),
        run_oracle_query(source, "benchmark_overlap"),
    )


def test_detects_13_word_but_not_12_word_overlap_at_any_offset(scattered):
    item_words = [f"w{n}" for n in range(60)]
    rows = [
        (100 * size + offset, " ".join(["x", *item_words[offset : offset + size], "y"]))
        for size in (12, 13)
        for offset in range(48)
    ]
    benchmark_df = create_df(scattered, ITEMS_SCHEMA, [(1, " ".join(item_words))])
    result_df = find_contamination(
        documents(scattered, rows), benchmark_df, broadcast_bytes=0
    )
    assert collect_sorted_tuples(result_df, "doc_id", "hit_words") == [
        (doc_id, list(range(1, 14)) if doc_id >= 1300 else []) for doc_id, _ in rows
    ]


def test_winnowing_keeps_about_two_sevenths_of_hashes(spark):
    words_df = create_df(
        spark, "words array<string>", [([f"w{n}" for n in range(7000)],)]
    )
    assert (
        1900
        < words_df.select(F.size(winnow_fingerprints(col("words"), 13))).first()[0]
        < 2100
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, "secret " + "x " * 19),
        (1, "secret " + "x " * 20),
        (None, "SECRET"),
        (3, None),
    ]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(
        docs_df, create_df(spark, ITEMS_SCHEMA, [(1, "Secret")])
    )
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == [rows[1], rows[3]]


def test_handles_empty_corpus_or_benchmark(spark):
    empty_items_df = create_df(spark, ITEMS_SCHEMA, [])
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert find_contamination(documents(spark, []), items_df).collect() == []
    result_df = find_contamination(documents(spark, [(1, "a b")]), empty_items_df)
    assert collect_sorted_tuples(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]


def test_repeated_zeros_and_varied_item_lengths_match_oracle(spark, tmp_path):
    items = [
        (n, f"{prose(n, 4)} {'0 ' * (9 + n % 8)}{prose(-n, 4)}") for n in range(50)
    ]
    items += [(100 + n, prose(77, n)) for n in (1, 2, 4, 8)]
    rows = [(1, "0 " * 5000), (2, f"{'0 ' * 12}{prose(77, 30)}"), (3, "0 1 " * 3000)]
    source = make_corpus_source(
        tmp_path,
        documents=documents(spark, rows),
        benchmark=create_df(spark, ITEMS_SCHEMA, items),
    )
    assert_rows_equal(
        benchmark_overlap(spark, source), run_oracle_query(source, "benchmark_overlap")
    )
