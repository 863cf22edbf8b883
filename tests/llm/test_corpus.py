"""Tests for the helpers shared by the corpus operators."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least

from safralake.llm import corpus
from safralake.llm.batches import rebatch_by_group
from safralake.sources.task_files import create_file
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import create_df, collect_sorted_tuples


@pytest.mark.parametrize("width", [1, 2, 3, 6, 8, 12])
def test_sliding_reduce_computes_window_minima(spark, width):
    values = [5, 3, 8, 9, 7, 6, 4, 9, 9, 1]
    minima_col = corpus.sliding_reduce(col("v"), width, least)
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert (
        create_df(spark, "v array<int>", [(values,)]).select(minima_col).first()[0]
        == expected
    )


def test_filter_by_keys_falls_back_to_sort_merge_join_with_same_result(
    spark, monkeypatch, capsys
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    keys_df = (
        docs_df.filter("length(text) > 300")
        .select(corpus.row_key().alias("key"))
        .select("key.*")
    )
    expected = sort_rows(row for row in EDGE_CASE_ROWS if len(row[1] or "") <= 300)
    for limit, join_strategy in (100, "BroadcastHashJoin"), (2, "SortMergeJoin"):
        monkeypatch.setattr(corpus, "_BROADCAST_KEYS", limit)
        filtered_df = corpus.filter_by_keys(docs_df, keys_df, "left_anti")
        filtered_df.explain()
        assert (
            join_strategy in capsys.readouterr().out
            and collect_sorted_tuples(filtered_df, "doc_id", "text") == expected
        )


def test_map_batches_limits_batch_bytes_for_large_texts(spark):
    def measure_batches(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    texts_df = (
        spark.newSession()
        .range(0, 200, 1, 1)
        .selectExpr("repeat('x', 100000) || id AS text")
    )
    assert max(
        collect_sorted_tuples(
            corpus.map_batches(texts_df, measure_batches, "n_bytes long")
        )
    ) < (5 << 20,)


def test_rebatch_by_group_keeps_each_group_in_one_batch():
    keys = [[1, 1, 2], [], [2], [2, 3, 4], [4]]
    batches = (
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    )
    actual = [
        (batch["key"].to_pylist(), bounds)
        for batch, bounds in rebatch_by_group(batches, "key")
    ]
    assert actual == [([1, 1], [0, 2]), ([2, 2, 2, 3], [0, 3, 4]), ([4, 4], [0, 2])]


def test_create_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(InterruptedError), create_file(
        f"file:{tmp_path}", "a.bin"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with create_file(f"file:{tmp_path}", "a.bin") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
