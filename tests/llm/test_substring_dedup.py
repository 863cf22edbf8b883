"""Test substring deduplication against brute-force references and the SQL oracle."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from safralake.llm import regrouping, substring_dedup, suffix_trees
from safralake.llm.queries import repeated_passages
from safralake.llm.substring_dedup import (
    drop_duplicate_substrings,
    find_duplicate_substrings,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    prose,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    run_oracle_query,
    collect_sorted_tuples,
)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    first_doc_by_window = {}
    tokenized = [(doc_id, split_words(text)) for doc_id, text in sort_rows(rows)]
    expected = []
    for doc_id, words in tokenized:
        removed = set()
        for pos in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(tuple(words[pos : pos + window]), doc_id)
                < doc_id
            ):
                removed.update(range(pos, pos + window))
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        expected.append(
            (doc_id, len(words), len(removed), remaining_words, sorted(removed))
        )
    return sort_rows(expected)


def find_maximal_repeats(rows: list[tuple], window: int) -> dict[int, list[tuple]]:
    """Find maximal repeats by extending a match from each word against all earlier documents."""
    seen_text, expected = "", {}
    for doc_id, text in sorted(rows):
        words, end, expected[doc_id] = split_words(text), 0, []
        for start in range(len(words)):
            prev_end, end = end, max(end, start)
            while (
                end < len(words)
                and f" {' '.join(words[start : end + 1])} " in seen_text
            ):
                end += 1
            if end > prev_end and end - start >= window:
                expected[doc_id].append((start, end))
        seen_text += f" {' '.join(words)} \n"
    return expected


def collect_repeats(df) -> dict[int, list[tuple]]:
    return {row.doc_id: list(map(tuple, row.repeats)) for row in df.collect()}


def partition_test_suffixes(
    spark, texts: list[str], offsets: list[int], group_suffixes: int
) -> tuple:
    """Return the prefix partitioner, its group sizes and the repeat length it finds per suffix."""
    rows = [(doc_id, 0, 0, offsets, text.encode()) for doc_id, text in enumerate(texts)]
    passages = create_df(spark, suffix_trees.PASSAGE_SCHEMA, rows)
    partitioner = suffix_trees.build_prefix_partitioner(passages, 13, group_suffixes)
    batch = pa.concat_batches(passages.orderBy("doc_id").toArrow().to_batches())
    groups, depths = partitioner.place(suffix_trees.SuffixBatch(batch))
    return partitioner, Counter(groups.tolist()), depths.tolist()


def found(df) -> list[tuple]:
    return sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            split_words(row.text),
            [pos for start, end in row.removed_spans for pos in range(start, end)],
        )
        for row in df.collect()
    )


def test_sample_corpus_matches_oracle(spark, small):
    assert_rows_equal(
        repeated_passages(spark, small), run_oracle_query(small, "repeated_passages")
    )


def test_digest_normalizes_only_ascii_whitespace(spark, tmp_path):
    rows = list(
        enumerate([None, "", " \n", "\ta  b \r\nc\x0bd e\x0c", "\xa0a\x1f \x00 \u2003"])
    )
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(
        repeated_passages(spark, str(tmp_path)), "doc_id", "kept_sha256"
    ) == [
        (doc_id, sha256(" ".join(split_words(text)).encode()).hexdigest())
        for doc_id, text in rows
    ]


def test_handles_edge_case_rows(scattered):
    long_near_duplicate = replace_random_words(prose(10, 30_000), 900, 0)
    rows = EDGE_CASE_ROWS + [
        (30, long_near_duplicate),
        (31, "again " * 13),
        (32, "again " * 12),
    ]
    assert found(
        find_duplicate_substrings(documents(scattered, rows))
    ) == brute_force_dedup(rows, 13)


@pytest.mark.parametrize("window", [1, 6])
def test_handles_small_groups_and_passage_shared_by_all_partitions(scattered, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abcd", [6, 2, 1, 1], k=rng.randrange(40)))
        for _ in range(80)
    ]
    rows = list(
        enumerate(texts + [f"{n} {'z ' * 30}{prose(n % 3, 20)}" for n in range(80)])
    )
    result = find_duplicate_substrings(
        documents(scattered, rows, partitions=8), window, group_suffixes=8
    )
    assert found(result) == brute_force_dedup(rows, window)
    assert collect_repeats(result) == find_maximal_repeats(rows, window)


def test_multi_stage_shuffle_matches_brute_force(scattered, monkeypatch):
    texts = [
        f"{prose(n, 30)} {prose(0, 20)} {replace_random_words(prose(n % 7, 40), 1, n)}"
        for n in range(60)
    ]
    rows = [*enumerate(texts, -30), (5, prose(0, 15)), (99, None), (None, texts[0])]
    monkeypatch.setattr(substring_dedup, "_GROUP_TEXT_BYTES", sum(map(len, texts)) // 4)
    monkeypatch.setattr(regrouping, "_MAX_FAN_OUT", 2)
    assert found(
        find_duplicate_substrings(documents(scattered, rows, partitions=8))
    ) == brute_force_dedup(rows, 13)


def test_window_shared_by_all_documents_does_not_skew_groups():
    constant = np.full(8000, 3, np.int32)
    windows = {
        "group": constant,
        "doc_id": np.arange(8000),
        "position": constant,
        "fingerprint": constant,
    }
    combined = substring_dedup._combine_local_windows(8, windows)
    assert Counter(combined["position"].tolist()) == {3: 1, ~3: 8000}
    assert np.bincount(combined["group"]).max() < 1100


def test_copy_is_one_repeat_and_repeats_from_different_documents_are_not_merged(
    scattered,
):
    def make_word_range(start: int, end: int) -> str:
        return " ".join(f"w{n}" for n in range(start, end))

    texts = [
        make_word_range(0, 200),
        make_word_range(150, 300),
        f"x y {make_word_range(0, 200)} z",
        make_word_range(100, 280),
        make_word_range(120, 250),
    ]
    texts += [
        make_word_range(1000, 6000),
        make_word_range(1000, 5500).replace(" ", "\n"),
    ]
    repeats = collect_repeats(
        find_duplicate_substrings(
            documents(scattered, list(enumerate(texts)), partitions=7)
        )
    )
    assert [repeats[doc_id] for doc_id in range(7)] == [
        [],
        [(0, 50)],
        [(2, 202)],
        [(0, 100), (50, 180)],
        [(0, 130)],
        [],
        [(0, 4500)],
    ]


@pytest.mark.parametrize("group_suffixes", [40, 100_000])
def test_finds_maximal_repeats_in_exact_and_near_duplicates(scattered, group_suffixes):
    rng, texts = random.Random(2), [prose(1, 400)]
    for seed in range(80):
        texts.append(replace_random_words(rng.choice(texts), rng.randrange(3), seed))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = find_duplicate_substrings(
        documents(scattered, rows, partitions=8), 13, group_suffixes
    )
    assert collect_repeats(result) == find_maximal_repeats(rows, 13)


def test_passage_shared_by_all_documents_is_partitioned_by_following_words(spark):
    texts = [f"{prose(1, 60)} w{n}" for n in range(2000)]
    _, group_sizes, depths = partition_test_suffixes(spark, texts, [0], 200)
    assert max(group_sizes.values()) < 200
    assert depths == [0] + [60] * 1999


@pytest.mark.parametrize("max_listed", [1000, 1])
def test_frequent_prefixes_are_extended_until_groups_are_balanced(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(suffix_trees, "_MAX_LONG_PREFIXES", max_listed)
    text = " ".join(f"of the the w{n}" for n in range(2000))
    # Suffixes of this length have an average weight of 126, so this targets 400 per group.
    partitioner, group_sizes, _ = partition_test_suffixes(
        spark, [text], list(range(8000 - 12)), 400 * 126
    )
    assert partitioner.n_groups <= 21
    assert 0 < len(partitioner.crowded) <= max_listed
    assert max(group_sizes.values()) < 600


def test_preserves_whitespace_and_columns_and_drops_fully_duplicated_rows(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ta  b\nc \ty\n"),
        (3, "a b c\n"),
        (4, None),
        (5, " A b  c "),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_duplicate_substrings(docs, window=3)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "others") == [
        (doc_id, text, "others")
        for doc_id, text in [rows[0], (2, " x\n\ty\n"), *rows[3:]]
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_substrings(documents(spark, [])).collect() == []
