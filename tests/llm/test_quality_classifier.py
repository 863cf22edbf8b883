"""Test the line-level CRF against brute-force enumeration and check its held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from safralake.llm.line_crf import LineCrf
from safralake.llm.quality_classifier import (
    drop_low_quality,
    score_documents,
    train_quality_model,
)
from safralake.llm.queries import (
    read_corpus_table,
    fit_quality_model,
    is_held_out,
    quality_scores,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_source,
    documents,
    prose,
    split_words,
)
from tests.support import create_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, n_words: int) -> str:
    """Generate deliberately garbled, low-quality text."""
    return prose(seed, n_words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose if n % 3 else junk)(n, 20 + n)) for n in range(150)]
    rows += [(None, "x"), (200, None)]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (200, 1),
    ]
    return train_quality_model(
        documents(spark, rows + rows[:5]), create_df(spark, LABELS_SCHEMA, labels)
    )


def test_marginals_loss_and_gradient_match_brute_force():
    features = np.random.default_rng(0).normal(size=(9, 2))
    bounds = np.array([0, 5, 5, 6, 9])
    labels = np.array([1, 1, 0, 0, 1, 0, 1, 1, 1.0])
    parameters = np.array([0.7, -1.2, 0.9])

    def compute_by_enumeration(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, marginals = 0, []
        for start, stop in pairwise(np.unique(bounds)):
            labellings = np.array(list(product([0, 1], repeat=stop - start)))
            n_equal_neighbors = (np.diff(labellings) == 0).sum(axis=1)
            unary_scores = labellings @ features[start:stop] @ parameters[:2]
            potentials = np.exp(unary_scores + parameters[2] * n_equal_neighbors)
            loss -= np.log(
                potentials[(labellings == labels[start:stop]).all(axis=1)][0]
                / potentials.sum()
            )
            marginals.extend(potentials @ labellings / potentials.sum())
        return loss, np.array(marginals)

    crf, (loss, marginals) = LineCrf((0.7, -1.2), 0.9), compute_by_enumeration(
        parameters
    )
    numerical_gradient = [
        (compute_by_enumeration(parameters + 1e-7 * step)[0] - loss) / 1e-7
        for step in np.eye(3)
    ]
    assert crf.marginals(features, bounds) == pytest.approx(marginals)
    assert crf.loss(features, bounds, labels)[0] == pytest.approx(loss)
    assert crf.loss(features, bounds, labels)[1] == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_held_out_accuracy(spark, medium):
    scored_df = quality_scores(spark, medium).filter("held_out")
    labelled_df = scored_df.join(read_corpus_table(spark, medium, "labels"), "doc_id")
    acceptance_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, tiny, tmp_path
):
    docs, labels = (
        read_corpus_table(spark, tiny, name) for name in ("documents", "labels")
    )
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    source = make_corpus_source(
        tmp_path, labels=labels.withColumn("quality", flipped_quality)
    )
    retrained_model = fit_quality_model(spark, docs.repartition(5), source)
    assert retrained_model == fit_quality_model(spark, docs, tiny)


def test_training_uses_every_line_and_samples_whole_documents(spark):
    def train(texts: list[str], **kwargs) -> LineCrf:
        labels = create_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(len(texts))])
        return train_quality_model(
            documents(spark, list(enumerate(texts))), labels, **kwargs
        )

    text = "A plain line.\n" * 40
    single_doc_model = train([text])
    assert train([f"$$$ {text}"]) != single_doc_model
    assert train([text] * 3, sample_lines=79) == single_doc_model


def test_document_score_is_weighted_by_line_length(spark, model):
    good_line = prose(500, 200).replace("\n", " ")
    bad_line = junk(501, 30).replace("\n", " ")
    mixed_df = documents(spark, [(1, f"{good_line}\n" * 3 + f"\n{bad_line}" * 3)])
    (row,) = score_documents(mixed_df, model).collect()
    lengths = [len(good_line.encode())] * 3 + [len(bad_line.encode())] * 3
    assert row.line_scores[0] > 0.5 > row.line_scores[-1]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=lengths), abs=1e-6
    )


def test_handles_edge_case_rows(spark, model):
    scores = collect_sorted_tuples(
        score_documents(documents(spark, EDGE_CASE_ROWS), model), "doc_id", "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {
        (doc_id, 0) for doc_id, text in EDGE_CASE_ROWS if not split_words(text)
    } <= set(scores)
    docs = documents(spark, [(1, prose(900, 90)), (1, junk(900, 90)), (2, None)])
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df, "text"
    ) == [(prose(900, 90),)]


def test_empty_training_data_gives_model_that_accepts_every_line(spark):
    default_model = train_quality_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert score_documents(documents(spark, []), default_model).collect() == []
    (row,) = score_documents(documents(spark, [(1, "a")]), default_model).collect()
    assert row.score == pytest.approx(0.88, abs=0.01)
