"""Test term-mask lexical search against a SQL oracle that scores every document."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from safralake.llm.lexical_search import TermMaskGroups, search, write_search_index
from safralake.llm.queries import benchmark_neighbours
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_source,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, run_oracle_query

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_corpus_matches_oracle(spark, small):
    assert_rows_equal(
        benchmark_neighbours(spark, small),
        run_oracle_query(small, "benchmark_neighbours"),
    )


def test_edge_cases_ties_and_long_queries_match_oracle_across_blocks_and_batches(
    scattered, tmp_path
):
    rng = random.Random(3)

    def generate_text(n_words: int) -> str:
        return " ".join(
            rng.choices("a B, é É x1 _".split(), [9, 5, 3, 2, 1, 1], k=n_words)
        )

    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n % 40)) for n in range(300)]
    rows += [(n, "tied copy") for n in range(1000, 1150)] + [(None, "tied copy")]
    items = [(n, generate_text(n)) for n in range(12)] + [
        (20, "COPY copy"),
        (20, "one"),
        (20, "one"),
    ]
    items += [
        (None, prose(1, 30)),
        (21, None),
        (22, "unheard-of"),
        (23, prose(10, 2000)),
    ]
    docs_df = documents(scattered, rows)
    queries_df = add_conflicting_columns(create_df(scattered, ITEMS_SCHEMA, items))
    source = make_corpus_source(tmp_path, documents=docs_df, benchmark=queries_df)
    index_df = write_search_index(docs_df, block_postings=200)
    assert index_df.select("block").distinct().count() > 6
    assert_rows_equal(
        search(index_df, queries_df, batch_terms=300),
        run_oracle_query(source, "benchmark_neighbours"),
    )


@given(st.lists(st.integers(0, 31), min_size=1, max_size=200), st.integers(1, 20))
def test_masks_meeting_min_score_are_grouped_in_descending_bound_order(
    masks, min_score
):
    term_scores = np.array([7, 5, 5, 2, 1])
    doc_term_matrix = np.array(masks)[:, None] >> np.arange(5) & 1

    def to_bitmap(bits: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view(
            np.uint64
        )

    groups = TermMaskGroups(
        to_bitmap(np.ones(len(masks), int)),
        map(to_bitmap, doc_term_matrix.T),
        term_scores,
        min_score,
    )
    expected = defaultdict(list)
    for doc in np.flatnonzero(doc_term_matrix @ term_scores >= min_score):
        expected[masks[doc]].append(doc)
    actual = [groups.documents(n, n + 1).tolist() for n in range(len(groups.bounds))]
    assert sorted(actual) == sorted(expected.values())
    bounds = [doc_term_matrix[docs[0]] @ term_scores for docs in actual]
    assert groups.bounds.tolist() == bounds == sorted(bounds, reverse=True)


def test_empty_corpus_or_queries_return_no_results(spark):
    for rows, items in ([], [(1, "a")]), ([(1, "a")], []):
        index_df = write_search_index(documents(spark, rows))
        assert search(index_df, create_df(spark, ITEMS_SCHEMA, items)).collect() == []
