"""Tests for word hashing and for shuffling records as arrays."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from safralake.llm import regrouping
from safralake.llm.batches import WordBatch
from safralake.llm.corpus import map_batches


def test_distinct_words_have_distinct_hashes():
    words = {
        f"0000000{a}000{b}000{c}"
        for a, b, c in product(map(chr, range(48, 112)), repeat=3)
    }
    words |= {"a" * n + suffix for n in range(1, 70) for suffix in ("", "\0", "b", "é")}
    words |= {"a" * i + "b" + "a" * (n - i) for n in range(70) for i in range(n)}
    assert len(np.unique(WordBatch(pa.array([" ".join(words)])).hashes())) == len(words)


def test_word_hash_is_independent_of_context():
    words = ["é" * n + "x" * suffix_len for n in range(1, 25) for suffix_len in (0, 1)]
    separate = pa.array([None, *words, ""])
    joined = pa.array(["y", "\n \t".join(words)])[1:]
    assert WordBatch(separate).hashes().tolist() == WordBatch(joined).hashes().tolist()
    assert not len(WordBatch(pa.array(["", None])).hashes())


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_regroup_routes_each_record_to_its_group_exactly_once(
    scattered, monkeypatch, fan_out
):
    def emit_records(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield {"group": (numbers % 11).astype(np.int32), "number": numbers}

    def collect_groups(batches):
        for records in regrouping.iter_groups(batches):
            yield pa.record_batch({"numbers": [sorted(records["number"].tolist())]})

    monkeypatch.setattr(regrouping, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(regrouping, "_MAX_TASKS", 7)
    regrouped_df = regrouping.regroup(
        scattered.range(0, 5000, 1, 5), emit_records, {"number": "long"}, 11
    )
    rows = map_batches(regrouped_df, collect_groups, "numbers array<long>").collect()
    actual = sorted(row.numbers for row in rows)
    assert actual == [list(range(group, 5000, 11)) for group in range(11)]
