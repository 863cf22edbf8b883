"""Score document quality as the expected fraction of a text that is in high-quality lines.

A :class:`LineCrf` classifies each line from its own shape features and those of its two neighbours.
The document score is the length-weighted mean of the line marginals and depends only on the text.

Labels are per document, so each line inherits its document's label during training. Documents are
concatenated in pairs into CRF chains so the model learns that quality can change within a text.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from safralake.llm.batches import (
    WordBatch,
    rebatch_by_size,
    lengths_to_bounds,
    expand_lengths,
    extend_hash,
    flat,
    to_list_array,
    find_run_bounds,
)
from safralake.llm.corpus import checkpoint, hash_sample, limit_batch_bytes, map_batches
from safralake.llm.line_crf import LineCrf, fit_line_crf

MIN_SCORE = 0.7

_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]=_~^\\",
)
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 9
# Bias term, first/last line flags, and the features of the current, previous and next lines.
_NUM_FEATURES = 3 + 3 * _NUM_LINE_FEATURES
# The prior assumes that lines are high quality in the absence of labels.
_PRIOR = LineCrf((2.0,) + (0.0,) * (_NUM_FEATURES - 1), 0.0)
_SPLICED_DOCUMENTS = 2
_EXAMPLE_SCHEMA = "lot long, good boolean, n_lines long, shapes array<double>"


def _match_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))[data]


def _flag_duplicates(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same text."""
    codes = (
        pa.array(extend_hash(text_idx.astype(np.uint64), hashes))
        .dictionary_encode()
        .indices
    )
    return np.diff(np.maximum.accumulate(codes.to_numpy()), prepend=-1) == 0


class LineBatch:
    """Byte ``lengths`` and feature vectors (``shapes``) of the non-blank lines in a batch of texts.

    The lines of text ``t`` are at ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        words = WordBatch(texts)
        text_idx, position = expand_lengths(words.counts)
        line_bounds = find_run_bounds(
            text_idx, np.searchsorted(np.flatnonzero(words.data == 0x0A), words.starts)
        )
        first_word = line_bounds[:-1]
        n_words = np.diff(line_bounds)
        starts = words.starts[first_word]
        ends = words.ends[line_bounds[1:] - 1]
        self.text = text_idx[first_word]
        self.lengths = ends - starts
        self.bounds = np.searchsorted(first_word, words.bounds)

        def line_mean(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values, first_word, dtype=np.int64) / n_words

        hashes = words.hashes()
        word_lengths = words.ends - words.starts
        bigrams = extend_hash(
            extend_hash(np.uint64(0), hashes), np.roll(hashes, 1) * (position > 0)
        )
        trigrams = extend_hash(bigrams, np.roll(hashes, 2) * (position > 1))
        is_letter = _match_bytes(words.data, _LETTER_BYTES)
        has_letter_ends = is_letter[words.starts] & is_letter[words.ends - 1]
        features = [
            *(
                np.add.reduceat(
                    _match_bytes(words.data, byte_class), starts, dtype=np.int32
                )
                / self.lengths
                for byte_class in _BYTE_CLASSES
            ),
            1 / np.sqrt(n_words),
            np.log(line_mean(word_lengths)),
            line_mean(has_letter_ends),
            line_mean(has_letter_ends & (word_lengths <= 3)),
            line_mean(is_letter[words.starts]),
            line_mean((hashes == np.roll(hashes, 1)) & (position > 0)),
            line_mean(_flag_duplicates(text_idx, trigrams)),
            _flag_duplicates(self.text, np.add.reduceat(hashes, first_word)),
            _match_bytes(words.data[ends - 1], b".?"),
        ]
        self.shapes = np.column_stack(features)


def add_neighbour_features(line_features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Add a bias term, boundary flags and the previous and next lines' features to each line.

    The first and last lines of a text use their own features in place of the missing neighbour.
    """
    line_idx = np.arange(len(line_features))
    is_first = np.isin(line_idx, bounds)
    is_last = np.isin(line_idx + 1, bounds)
    prev_features = line_features[line_idx - ~is_first]
    next_features = line_features[line_idx + ~is_last]
    return np.column_stack(
        [
            np.ones(len(line_features)),
            is_first,
            is_last,
            line_features,
            prev_features,
            next_features,
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    sample_lines: int = 200_000,
    penalty: float = 1.0,
) -> LineCrf:
    """Fit the model to ``labels`` (``doc_id``, and ``quality`` of 1 for good or 0 for bad).

    Trains on every line of a sample of labelled documents, capped at ``max_documents`` documents
    and ``sample_lines`` lines in total. Line features, not texts, are collected to the driver.

    Null labels and ids are ignored. Duplicate labels are resolved by majority vote, and ties are
    dropped. If several texts share an id, the lexicographically smallest is used. With no labels,
    every non-blank text scores about 0.88.
    """
    votes = checkpoint(
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("vote"))
        .filter("vote != 0.5")
    )
    sample = broadcast(hash_sample(votes, "doc_id", max_documents))
    examples = checkpoint(
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .groupBy(xxhash64("doc_id").alias("lot"))
        .agg((F.min("vote") > 0.5).alias("good"), F.min("text").alias("text"))
        .transform(map_batches, _extract_training_examples, _EXAMPLE_SCHEMA)
        .filter(col("n_lines") <= sample_lines)
    )
    line_counts = examples.select("lot", "n_lines").toArrow().sort_by("lot")
    excluded_keys = line_counts["lot"].to_numpy()[
        np.cumsum(line_counts["n_lines"].to_numpy()) > sample_lines
    ]
    train_set = (
        examples.filter(col("lot") < int(excluded_keys[0]))
        if len(excluded_keys)
        else examples
    )
    train_set = train_set.toArrow().sort_by("lot")
    n_lines = train_set["n_lines"].to_numpy()
    line_features = flat(train_set["shapes"].combine_chunks())
    bounds = lengths_to_bounds(n_lines)
    return fit_line_crf(
        add_neighbour_features(line_features.reshape(-1, _NUM_LINE_FEATURES), bounds),
        np.append(bounds[:-1:_SPLICED_DOCUMENTS], bounds[-1]),
        np.repeat(train_set["good"].to_numpy(), n_lines).astype(float),
        _PRIOR,
        penalty,
    )


def _extract_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        lines = LineBatch(batch["text"])
        yield (
            batch.select(["lot", "good"])
            .append_column("n_lines", pa.array(np.diff(lines.bounds)))
            .append_column(
                "shapes",
                to_list_array(lines.bounds * _NUM_LINE_FEATURES, lines.shapes.ravel()),
            )
        )


def predict_quality(model: LineCrf, text_col: str | Column = "text") -> Column:
    """Return a struct column of the text's ``score`` and ``line_scores``, one per non-blank line.

    All scores range from 0 to 1. Null texts and texts without words score 0. A very long text is
    scored as a single chain of all its lines.
    """

    @arrow_udf("score double, line_scores array<float>")
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})], 1 << 20)
        return pa.concat_arrays(
            [_score_texts(model, batch["text"]) for batch in batches]
        )

    return score_udf(text_col)


def _score_texts(model: LineCrf, texts: pa.Array) -> pa.StructArray:
    lines = LineBatch(texts)
    line_scores = model.marginals(
        add_neighbour_features(lines.shapes, lines.bounds), lines.bounds
    )
    total_bytes = np.bincount(lines.text, lines.lengths, len(texts))
    scores = np.bincount(
        lines.text, line_scores * lines.lengths, len(texts)
    ) / np.maximum(total_bytes, 1)
    return pa.StructArray.from_arrays(
        [scores, to_list_array(lines.bounds, line_scores.astype(np.float32))],
        ["score", "line_scores"],
    )


def score_documents(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_quality` fields for each row.

    Rows with null or duplicate ids are included.
    """
    limit_batch_bytes(docs.sparkSession)
    return docs.select("doc_id", predict_quality(model).alias("quality")).select(
        "doc_id", "quality.*"
    )


def drop_low_quality(
    docs: DataFrame, model: LineCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, with all columns. Requires no shuffle."""
    limit_batch_bytes(docs.sparkSession)
    return docs.filter(predict_quality(model)["score"] >= min_score)
