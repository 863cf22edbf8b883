"""Test MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from safralake.llm import linking
from safralake.llm.corpus import checkpoint
from safralake.llm.minhash import (
    MinHash,
    _ExactSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from safralake.llm.overlap_filter import find_candidate_blocks
from safralake.llm.queries import near_duplicates
from safralake.operators.graph import find_min_connected_nodes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    prose,
    split_words,
)
from tests.support import create_df, read_input_rows, collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({" ".join(words[i : i + shingle_size]) for i in starts})
    labels = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if labels[a] != labels[b] and 0 < 4 * max_size <= 5 * min_size:
            if 9 * len(left & right) >= 4 * (min_size + max_size):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    min_doc_ids = {}
    for label, (doc_id, _) in zip(labels, rows):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min_doc_ids.get(label),
            min_doc_ids.get(label) == doc_id,
        )
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def test_sample_corpus_matches_brute_force(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_input_rows(small, "documents")]
    assert collect_sorted_tuples(near_duplicates(spark, small)) == brute_force_dedup(
        rows, 2
    )


def test_edge_cases_and_threshold_pairs_match_brute_force(spark):
    words = [f"w{n}" for n in range(9)]
    rows = EDGE_CASE_ROWS + [
        (20, " ".join(words)),
        (21, " ".join(words[:8]).upper()),
        (22, " ".join(words[:7])),
        (23, "ONE"),
        (24, "É"),
        (25, "é"),
        (26, replace_random_words(prose(10, 30_000), 100, 0)),
    ]
    actual = collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows)), *RESULT_COLUMNS
    )
    assert actual == brute_force_dedup(rows, 5)
    assert {
        (21, 4, 20, False),
        (22, 3, 22, True),
        (25, 1, 25, True),
        (3, 0, 3, True),
    } < set(actual)


def test_groups_spanning_many_blocks_stay_connected(scattered):
    rng, base_text = random.Random(1), prose(1, 200)
    texts = [
        replace_random_words(base_text, rng.randint(1, 14), seed) for seed in range(150)
    ] + [base_text] * 100
    for step in range(60):
        texts.append(replace_random_words(texts[-1], 7, 1000 + step))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    minhash = MinHash(2, block_signatures=24, block_texts=12)
    expected = brute_force_dedup(rows, 2)
    assert (
        collect_sorted_tuples(
            find_near_duplicate_groups(documents(scattered, rows), minhash),
            *RESULT_COLUMNS,
        )
        == expected
    )
    assert 1 < sum(is_kept for *_, is_kept in expected) < 60


def test_overlap_filter_has_no_false_negatives(spark):
    rng = random.Random(3)
    token_sets = [set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(200)]
    rows = [
        (0, node, node, sorted(tokens), True) for node, tokens in enumerate(token_sets)
    ]
    schema = "group long, node long, block long, tokens array<long>, asks boolean"
    candidates = set(
        collect_sorted_tuples(
            find_candidate_blocks(create_df(spark, schema, rows), 80), "node", "block"
        )
    )
    for (a, left), (b, right) in combinations(enumerate(token_sets), 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            assert {(a, b), (b, a)} <= candidates
    assert len(candidates) < len(token_sets) ** 2 / 4


def cluster_revisions_and_pages(spark, n: int) -> tuple[list[int], int]:
    """Cluster ``n`` revisions and ``n`` template pages.

    Return the connected component IDs and the number of texts shuffled to comparison tiles.
    """
    shuffled_counts = []
    original_link_fn = linking._link_strays

    def count_and_link(tiles_df, similarity):
        checkpointed_df = checkpoint(tiles_df)
        shuffled_counts.append(checkpointed_df.count())
        return original_link_fn(checkpointed_df, similarity)

    template = " ".join(f"t{i}" for i in range(82))
    texts = [
        " ".join(f"w{i}" for i in range(5 * step, 5 * step + 100)) for step in range(n)
    ]
    texts += [
        template + "".join(f" p{page}.{i}" for i in range(18)) for page in range(n)
    ]
    rows = [(node // n, node, 1, text.encode()) for node, text in enumerate(texts)]
    nodes_df = create_df(
        spark, "group long, node long, weight long, payload binary", rows
    )
    members_df = nodes_df.drop("payload")
    payloads_df = nodes_df.select("node", "payload")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(linking, "_link_strays", count_and_link)
        edges_df = linking.link_within_groups(
            members_df, payloads_df, _ExactSimilarity(MinHash(2)), 128
        )
    return (
        find_min_connected_nodes(2 * n, np.array(edges_df.collect())).tolist(),
        shuffled_counts[0],
    )


@pytest.fixture(scope="module")
def linked(spark) -> dict[int, tuple[list[int], int]]:
    return {n: cluster_revisions_and_pages(spark, n) for n in (1000, 4000)}


def test_clusters_revisions_but_not_template_pages_with_bounded_shuffle(linked):
    for n, (components, n_shuffled) in linked.items():
        assert components == [0] * n + list(range(n, 2 * n))
        assert n_shuffled < 10 * n


def test_shuffled_text_count_scales_linearly(linked):
    assert linked[4000][1] < 5 * linked[1000][1]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("size, common", [(9, 8), (450, 400), (300, 100), (300, 0)])
def test_corrected_jaccard_estimate_is_unbiased_and_within_margin(bits, size, common):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(300):
        union = rng.integers(1 << 63, size=2 * size - common).astype(np.uint64)
        signatures = minhash.pack(minhash.minima([union[:size], union[-size:]]))
        estimates.append(minhash.estimate(signatures, signatures)[0, 1])
    assert signatures[0].nbytes == 32 * bits
    assert np.mean(estimates) == pytest.approx(common / len(union), abs=0.012)
    assert (min(estimates) >= minhash.least_estimate) == (common / len(union) >= 0.8)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    dropped_rows = {(6, prose(1, 60)), (None, prose(1, 60))}
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - dropped_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
