"""Test encoding, prefix token counts and the token store against the tokenizers library."""

import os
import random
import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from safralake.llm import tokenizing
from safralake.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
)
from safralake.llm.token_store import read_token_store, write_token_store
from tests.llm.support import (
    REFERENCE_TOKENIZER,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    library_ids,
    prose,
)
from tests.support import collect_sorted_tuples

# Synthetic fragments that exercise edge cases in pre-tokenization (splitting text into words).
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\u180e.,'!<|>-1é日🙂©",
    *(
        "  ",
        "a",
        "the",
        "ing",
        "B",
        "l",
        "ll",
        "re",
        "ve",
        "'ll",
        "'s",
        "<|endoftext|>",
        "<|end",
    ),
]
COUNT_COLUMNS = ("doc_id", "prefix_tokens")
ENCODER = tokenizing.Encoder(REFERENCE_TOKENIZER.to_str())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
)
def test_cached_encoding_matches_reference_tokenizer(texts):
    offsets, ids = ENCODER.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 20)
    for seed in range(4):
        text = prose(seed, 80)
        assert ENCODER.encode(pa.array([text]))[1].tolist() == library_ids(text)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.broadcast_tokenizer(
            spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_prefix_counts_match_encoding_each_prefix(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(2500)]
    texts += [prose(1, 80), "=" * 200, " " * 100 + "a", "1234567890" * 12]
    actual = dict(
        collect_sorted_tuples(
            prefix_token_counts(documents(spark, list(enumerate(texts)))),
            *COUNT_COLUMNS,
        )
    )
    for doc_id, text in enumerate(texts):
        expected = [len(library_ids(text[: end + 1])) for end in range(len(text))]
        assert actual[doc_id] == expected, repr(text)


def test_total_tokens_handles_edge_case_rows(spark):
    prefix_counts_df = prefix_token_counts(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_tuples(
        prefix_counts_df.select("doc_id", "n_bytes", total_tokens())
    ) == sort_rows(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert prefix_token_counts(documents(spark, [])).collect() == []


def test_longer_prefix_can_fit_token_budget_that_shorter_prefix_exceeds(spark):
    prefix_counts_df = prefix_token_counts(
        documents(spark, [(1, "a government plan"), (2, None)])
    )
    selected_counts_df = prefix_counts_df.select(
        "doc_id", *map(tokens_in_prefix, (0, 11, 12, 99))
    )
    assert collect_sorted_tuples(selected_counts_df) == [
        (1, 0, 3, 2, 3),
        (2, 0, 0, 0, 0),
    ]
    prefix_lengths_df = prefix_counts_df.select(
        "doc_id", *map(longest_prefix_within, (0, 2))
    )
    assert collect_sorted_tuples(prefix_lengths_df) == [(1, 0, 12), (2, 0, 0)]


def test_store_round_trips_all_rows_in_doc_id_order(scattered, tmp_path):
    rows = EDGE_CASE_ROWS + [(100 + n, prose(n, n)) for n in range(150)]
    folder = str(tmp_path / "a store 100%")
    write_token_store(documents(scattered, rows), folder, shard_bytes=4000)
    stored_rows = read_token_store(scattered, folder).orderBy("start").collect()
    expected = sort_rows((doc_id, library_ids(text) + [0]) for doc_id, text in rows)
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == expected
    start = 0
    for row in stored_rows:
        crc = zlib.crc32(struct.pack(f"<{len(row.ids)}I", *row.ids))
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(row.ids), crc)
        start += row.n_tokens
    fetched_rows = (
        read_token_store(scattered, folder, [0, 7, 120, 122, 999])
        .orderBy("start")
        .collect()
    )
    assert fetched_rows == [row for row in stored_rows if row.doc_id in (7, 120, 122)]


def test_compression_dictionary_reduces_size_and_reads_detect_corruption(
    spark, tmp_path
):
    docs = documents(spark, [(n, prose(n, 40)) for n in range(1500)])
    sizes = {}
    for name, sample_size in ("with", 1000), ("without", 0):
        folder = str(tmp_path / name)
        write_token_store(
            docs, folder, dictionary_bytes=8192, sample_documents=sample_size
        )
        sizes[name] = sum(
            row.stored_bytes for row in read_token_store(spark, folder).collect()
        )
    assert sizes["with"] < 0.8 * sizes["without"]

    shard = min((tmp_path / "with/shards").glob("*.tok"))
    (tmp_path / "without/shards" / shard.name).write_bytes(shard.read_bytes())
    with pytest.raises(PythonException, match="dictionary"):
        read_token_store(spark, str(tmp_path / "without")).collect()
    # Deliberately corrupt a zstd frame.
    shard.write_bytes(shard.read_bytes()[:70] + bytes(4) + shard.read_bytes()[74:])
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_store(spark, str(tmp_path / "with")).collect()


def test_empty_store_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path))


def test_token_ids_above_uint16_round_trip(spark, tmp_path):
    write_token_store(documents(spark, [(1, "a b")]), str(tmp_path), end_id=70_000)
    assert read_token_store(spark, str(tmp_path)).first().ids == library_ids("a b") + [
        70_000
    ]
