"""Tests for sequence packing: token preservation, lower bounds and exchange rounds."""

import random
import struct
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from safralake.llm.packing import (
    pack_best_fit,
    sequence_count_lower_bound,
    bin_count_lower_bound,
    pack_documents,
    pack_items,
    assemble_sequences,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, library_ids
from tests.support import create_df, collect_sorted_tuples


def compute_optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {tuple(sorted((*loads, first)))} | {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(
        compute_optimal_bin_count(rest, capacity, candidate) for candidate in candidates
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 30), st.data())
def test_lower_bound_is_between_volume_bound_and_optimum(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=8))
    lower_bound = bin_count_lower_bound(
        np.bincount(np.array(lengths, int), minlength=capacity + 1)
    )
    assert (
        -(-sum(lengths) // capacity)
        <= lower_bound
        <= compute_optimal_bin_count(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.bincount([35] * 30, minlength=101)) == 15
    assert (
        bin_count_lower_bound(np.bincount([70] * 10 + [40] * 10, minlength=101)) == 15
    )


def test_best_fit_picks_fullest_bin_with_room():
    bin_ids, offsets = pack_best_fit([12, 9, 9, 2], 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 9, 18])


def compute_sequence_loads(placements: list[tuple[int, int, int]]) -> dict[int, int]:
    loads = {}
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads.get(sequence_id, 0)
        loads[sequence_id] = offset + length
    return loads


def test_packs_every_token_of_edge_case_rows_exactly_once(scattered):
    rows = EDGE_CASE_ROWS + [(20 + n, " a" * (2046 + n)) for n in range(3)]
    packed_df = pack_documents(
        documents(scattered, rows), partition_pieces=20, exchanges=1
    )
    expected = []
    for doc_id, text in rows:
        token_ids = library_ids(text) + [0]
        boundaries = [
            0,
            *range(len(token_ids) % 2048 or 2048, len(token_ids) + 1, 2048),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            crc = zlib.crc32(struct.pack(f"<{end - start}I", *token_ids[start:end]))
            expected.append(
                (doc_id, chunk_index, start, end - start, crc, token_ids[start:end])
            )
    actual = collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32", "ids"
    )
    assert actual == sort_rows(expected)
    loads = compute_sequence_loads(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    )
    assert max(loads.values()) == 2048
    assert {
        row.sequence_id: len(row.ids) for row in assemble_sequences(packed_df).collect()
    } == loads
    assert sequence_count_lower_bound(packed_df) <= len(loads)


def test_exchanges_reduce_sequence_count_regardless_of_partitioning(spark, scattered):
    rng = random.Random(3)
    rows = [(item, rng.randint(15, 70), rng.getrandbits(60)) for item in range(480)]

    def run_packing(session, exchanges: int | None) -> list[tuple]:
        items_df = create_df(session, "item long, length long, lot long", rows)
        placements_df = pack_items(items_df, 100, 60, exchanges).join(items_df, "item")
        return collect_sorted_tuples(placements_df, "sequence_id", "offset", "length")

    baseline = run_packing(spark, 0)
    with_exchanges = run_packing(spark, None)
    assert (
        len(with_exchanges) == len(rows)
        and max(compute_sequence_loads(with_exchanges).values()) <= 100
    )
    assert len(compute_sequence_loads(with_exchanges)) < len(
        compute_sequence_loads(baseline)
    )
    assert run_packing(scattered, None) == with_exchanges


def test_packing_is_certified_only_when_it_meets_lower_bound(spark):
    def get_certified_flags(lengths: list[int]) -> set[bool]:
        items_df = create_df(
            spark, "item long, length long", enumerate(lengths)
        ).selectExpr("*", "0 lot")
        return {row.certified for row in pack_items(items_df, 10, 100, 1).collect()}

    assert get_certified_flags([6, 6, 6]) == {True}
    assert get_certified_flags([4, 4, 3, 3, 3, 3]) == {False}


def test_empty_input_returns_no_sequences(spark):
    packed_df = pack_documents(documents(spark, []))
    assert packed_df.collect() == [] and sequence_count_lower_bound(packed_df) == 0
