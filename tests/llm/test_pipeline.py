"""Test the corpus pipeline on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    make_corpus_source,
    documents,
    replace_random_words,
    sort_rows,
    library_ids,
    prose,
    split_words,
)
from tests.support import create_df, collect_sorted_tuples


def make_pipeline_source(spark, folder, rows, labels, benchmark_rows) -> str:
    return make_corpus_source(
        folder,
        documents=documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        labels=create_df(spark, "doc_id long, quality int", labels),
        benchmark=create_df(spark, "item_id long, text string", benchmark_rows),
    )


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = {n: prose(n, 200) for n in range(30)} | {
        None: prose(99, 200),
        98: prose(98, 9000),
    }
    low_quality = {n: prose(n, 200).upper().replace(" ", "!! ") for n in range(30, 45)}
    low_quality |= {45: None, 46: ""}
    duplicates = {50: clean[1], 51: replace_random_words(clean[2], 2, 0)}
    partial_duplicate = {60: f"{prose(60, 150)} {prose(3, 60)}"}
    contaminated = {70: f"{prose(70, 150)} {prose(777, 30)}"}
    rows = [
        *(clean | low_quality | duplicates | partial_duplicate | contaminated).items(),
        (5, clean[5]),
    ]
    labels = [(n, int(n < 30)) for n in range(40)]
    source = make_pipeline_source(spark, tmp_path, rows, labels, [(1, prose(777, 30))])

    docs = spark.read.parquet(f"{source}/documents.parquet")
    expected_ids = set(dict(rows))
    expected_dtypes = docs.dtypes
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [low_quality, duplicates, {}, contaminated]
    ):
        stage(spark, docs, source).write.parquet(f"{tmp_path}/{name}")
        docs, expected_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            expected_ids - dropped.keys(),
        )
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    texts = dict(collect_sorted_tuples(docs, "doc_id", "text"))
    assert (
        docs.count() == len(texts) and docs.filter("n_chars != length(text)").isEmpty()
    )
    assert (
        split_words(texts[60]) == split_words(prose(60, 150))
        and clean.items() < texts.items()
    )

    packed_ids = {}
    for doc_id, _, piece_ids in collect_sorted_tuples(
        corpus_pipeline.run(spark, source), "doc_id", "piece", "ids"
    ):
        packed_ids.setdefault(doc_id, []).extend(piece_ids)
    assert packed_ids == {
        doc_id: library_ids(text) + [0] for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_rows(spark, tmp_path, name, stage):
    rows = [(1, None), (2, ""), (None, None), (None, prose(1, 40))]
    duplicate = (3, prose(2, 40))
    source = make_pipeline_source(
        spark,
        tmp_path,
        [*rows, duplicate, duplicate],
        [],
        [(1, prose(777, 30)), (2, None)],
    )
    docs = spark.read.parquet(f"{source}/documents.parquet")
    result = stage(spark, docs, source)
    expected = rows + [duplicate] * (1 if name == "minhash_near_dedup" else 2)
    if name == "best_fit_packing":
        expected_token_ids = [
            (doc_id, library_ids(text) + [0]) for doc_id, text in expected
        ]
        assert collect_sorted_tuples(result, "doc_id", "ids") == sort_rows(
            expected_token_ids
        )
    else:
        assert result.dtypes == docs.dtypes
        assert collect_sorted_tuples(result, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, make_pipeline_source(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
