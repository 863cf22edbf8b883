"""Exact substring deduplication: remove passages that already appear in an earlier document.

Maximal repeats are found with the prefix-partitioned suffix tree in ``suffix_trees``. Shuffling
every suffix would copy each text once per word, so two fingerprint exchanges first prune the
suffixes that cannot start a maximal repeat:

1. A suffix whose first window appears in no other document is a shallow leaf. No repeat can span
   that window either, so the remaining suffixes are truncated at the end of their shared passage.
2. If every occurrence of the first window is preceded by the same word, the repeat extends to the
   left and is not left-maximal. A copied passage therefore needs one suffix, regardless of length.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, octet_length, struct
from pyspark.sql.types import StructType

from safralake.llm.batches import (
    WordBatch,
    rebatch_by_size,
    lengths_to_bounds,
    to_binary_array,
    extend_hash,
    to_list_array,
    null_unless,
    generate_passthrough_keys,
    find_run_bounds,
)
from safralake.llm.corpus import checkpoint, map_batches, row_key
from safralake.llm.regrouping import (
    Records,
    concat_records,
    hash_to_group,
    iter_groups,
    regroup,
    take,
)
from safralake.llm.suffix_trees import (
    PASSAGE_SCHEMA,
    find_longest_repeats,
    exceeds_running_max,
)

_MARK_FIELDS = {"doc_id": "long", "position": "int"}
# A window already known to be shared is flagged by storing the bitwise complement of its position.
_WINDOW_FIELDS = _MARK_FIELDS | {"fingerprint": "int"}
_CONTEXT_FIELDS = {"bundle": "long", "fingerprint": "long", "before": "long"}
_PASSAGE_SCHEMA = "doc_id long, text_hash long, position int, text binary"
_BUNDLE_SCHEMA = f"bundle long, passages array<struct<{_PASSAGE_SCHEMA}>>"
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_DEDUPED_SCHEMA = f"text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}, repeats {_SPANS_TYPE}"
_SPAN_FIELD_NAMES = ("start", "end")
_GROUP_TEXT_BYTES = 8 << 20


def find_duplicate_substrings(
    docs: DataFrame, window: int = 13, group_suffixes: int = 100_000
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, against the original input rather
    than the deduplicated output. Each row contains ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed`` and two lists of word ranges. ``repeats`` holds the maximal repeats: each occurs
    contiguously in a document with a smaller ID and cannot be extended by a word at either end.
    ``removed_spans`` is their union. Words are removed with their trailing whitespace; all other
    text is unchanged. Each task builds a tree of about ``group_suffixes`` suffixes.

    Null text stays null and has zero words. Matches within a text or between texts with the same ID
    are ignored, and rows with a null ID are excluded from matching. ``docs`` is scanned several
    times, so pass a materialized table. Every window is checked, even in very long texts.
    """
    deduped_df = _deduplicate_substrings(
        docs.select("doc_id", "text"), window, group_suffixes
    )
    return deduped_df.select("others.doc_id", *deduped_df.columns[1:])


def drop_duplicate_substrings(
    docs: DataFrame, window: int = 13, group_suffixes: int = 100_000
) -> DataFrame:
    """Deduplicate ``docs`` as in :func:`find_duplicate_substrings`, dropping fully duplicated rows."""
    deduped_df = _deduplicate_substrings(docs, window, group_suffixes).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped_df.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _deduplicate_substrings(
    docs: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    keyed_df = docs.select(
        struct("*").dropFields("text").alias("others"),
        col("doc_id").cast("long"),
        row_key()["text_hash"].alias("text_hash"),
        "text",
    )
    texts = keyed_df.filter("doc_id IS NOT NULL").drop("others")
    n_groups = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _GROUP_TEXT_BYTES + 1
    bundles = _find_candidate_passages(texts, window, n_groups)
    repeats = checkpoint(
        find_longest_repeats(
            _with_left_maximal_offsets(bundles, window, n_groups),
            window,
            group_suffixes,
        )
        .groupBy("doc_id", "text_hash")
        .agg(collect_set(struct(*_SPAN_FIELD_NAMES)).alias("repeats"))
    )
    output_schema = StructType(
        [keyed_df.schema["others"], *StructType.fromDDL(_DEDUPED_SCHEMA)]
    )
    return (
        keyed_df.join(repeats, ["doc_id", "text_hash"], "left")
        .select("others", "text", "repeats")
        .transform(map_batches, _remove_repeated_spans, output_schema)
    )


def _find_candidate_passages(texts: DataFrame, window: int, n_groups: int) -> DataFrame:
    """Find the passages in which every run of ``window`` words may also occur in another document.

    Each row is a ``bundle`` of ``passages``. Sorting passages by minimum fingerprint co-locates
    near duplicates in the same bundles, where most of them can be resolved locally.
    """
    combiner = partial(_combine_local_windows, n_groups)
    marks = checkpoint(
        texts.select("doc_id", "text")
        .transform(
            regroup,
            partial(_emit_window_fingerprints, window, n_groups),
            _WINDOW_FIELDS,
            n_groups,
            combiner,
        )
        .transform(regroup, partial(_match_windows, n_groups), _MARK_FIELDS, n_groups)
        .transform(
            map_batches, _merge_marked_ranges, f"doc_id long, marks {_SPANS_TYPE}"
        )
    )
    return checkpoint(
        texts.join(marks, "doc_id")
        .transform(
            map_batches,
            partial(_extract_passages, window),
            f"{_PASSAGE_SCHEMA}, least long",
        )
        .hint("rebalance", "least")
        .sortWithinPartitions("least")
        .drop("least")
        .transform(map_batches, _bundle_passages, _BUNDLE_SCHEMA)
    )


def _with_left_maximal_offsets(
    bundles: DataFrame, window: int, n_groups: int
) -> DataFrame:
    """Return each passage with the ``offsets`` of windows not always preceded by the same word."""
    left_maximal_df = (
        regroup(
            bundles,
            partial(_emit_left_contexts, window, n_groups),
            _CONTEXT_FIELDS,
            n_groups,
        )
        .transform(
            map_batches, _find_left_maximal_windows, "bundle long, fingerprint long"
        )
        .groupBy("bundle")
        .agg(collect_list("fingerprint").alias("openings"))
    )
    joined_df = bundles.join(left_maximal_df.hint("merge"), "bundle")
    return map_batches(
        joined_df, partial(_mark_left_maximal_offsets, window), PASSAGE_SCHEMA
    )


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return indices of values whose low 32 bits are duplicated. A plain sort is faster than ``argsort``."""
    packed = np.sort(values.astype(np.int64) << 32 | np.arange(len(values)))
    matches_previous = np.zeros(len(values) + 1, bool)
    matches_previous[1:-1] = (packed[1:] ^ packed[:-1]) >> 32 == 0
    return packed[matches_previous[1:] | matches_previous[:-1]] & 0xFFFFFFFF


def _find_shared_values(
    values: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the values shared across documents and for one representative of each."""
    candidates = _find_duplicate_candidates(values)
    order = candidates[np.argsort(values[candidates])]
    bounds, doc_ids = find_run_bounds(values[order]), doc_ids[order]
    min_ids, max_ids = (
        ufunc.reduceat(doc_ids, bounds[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    is_shared, is_representative = np.zeros((2, len(values)), bool)
    is_shared[order] = np.repeat(min_ids < max_ids, np.diff(bounds))
    is_representative[order[bounds[:-1]]] = True
    return is_shared, is_representative


def _doc_id_to_group(doc_ids: np.ndarray, n_groups: int) -> np.ndarray:
    return hash_to_group(extend_hash(np.uint64(1), doc_ids.view(np.uint64)), n_groups)


def _emit_window_fingerprints(
    window: int, n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    for batch in rebatch_by_size(batches):
        words = WordBatch(batch["text"])
        text_idx, starts = words.windows(window)
        (hashes,) = deque(words.prefix_hashes(starts, window), maxlen=1)
        windows = {
            "group": hash_to_group(hashes, n_groups),
            "doc_id": batch["doc_id"].to_numpy()[text_idx],
            "position": (starts - words.bounds[text_idx]).astype(np.int32),
            "fingerprint": hashes.astype(np.int32),
        }
        yield _combine_local_windows(n_groups, windows)


def _combine_local_windows(n_groups: int, windows: Records) -> Records:
    """Resolve locally shared windows before the shuffle so that frequent windows do not cause skew.

    One representative is forwarded for corpus-wide matching. Resolved windows are partitioned by document.
    """
    unresolved = np.flatnonzero(windows["position"] >= 0)
    keys = windows["group"].astype(np.int64) << 32 | windows["fingerprint"].view(
        np.uint32
    )
    is_shared, is_representative = _find_shared_values(
        keys[unresolved], windows["doc_id"][unresolved]
    )
    resolved = take(windows, unresolved[is_shared])
    forward_mask = np.ones(len(keys), bool)
    resolved["position"] = ~resolved["position"]
    resolved["group"] = _doc_id_to_group(resolved["doc_id"], n_groups)
    resolved["fingerprint"][:] = 0
    forward_mask[unresolved[is_shared & ~is_representative]] = False
    return concat_records([take(windows, forward_mask), resolved])


def _match_windows(
    n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    for windows in iter_groups(batches):
        doc_ids = windows["doc_id"]
        positions = windows["position"]
        is_shared = positions < 0
        unresolved = positions >= 0
        is_shared[unresolved], _ = _find_shared_values(
            windows["fingerprint"][unresolved], doc_ids[unresolved]
        )
        doc_ids = doc_ids[is_shared]
        positions = positions[is_shared]
        yield {
            "group": _doc_id_to_group(doc_ids, n_groups),
            "doc_id": doc_ids,
            "position": np.maximum(positions, ~positions),
        }


def _merge_marked_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's consecutive shared-window positions into ranges, stored in ``marks``."""
    for marks in iter_groups(batches):
        encoded_ids = pa.array(marks["doc_id"]).dictionary_encode()
        packed = np.sort(
            encoded_ids.indices.to_numpy().astype(np.int64) << 32 | marks["position"]
        )
        runs = find_run_bounds(np.cumsum(np.diff(packed, prepend=0) > 1))
        start = packed[runs[:-1]]
        end = packed[runs[1:] - 1] + 1
        spans = pc.make_struct(
            start.astype(np.int32), end.astype(np.int32), field_names=_SPAN_FIELD_NAMES
        )
        doc_spans = to_list_array(find_run_bounds(start >> 32), spans)
        yield pa.record_batch({"doc_id": encoded_ids.dictionary, "marks": doc_spans})


def _find_marked_runs(
    words: WordBatch, marks: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text, first-word and last-word indices of each run of consecutive marked windows."""
    text_idx = pc.list_parent_indices(marks).to_numpy()
    start, end = (field.to_numpy() for field in marks.flatten().flatten())
    # Texts with the same ID share their marks, so a range may extend past the end of the shorter text.
    end = np.minimum(end, words.counts[text_idx] - window + 1)
    text_idx, start, end = (values[start < end] for values in (text_idx, start, end))
    return (
        text_idx,
        words.bounds[text_idx] + start,
        words.bounds[text_idx] + end + window - 2,
    )


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = WordBatch(batch["text"])
        text_idx, first, last = _find_marked_runs(words, batch["marks"], window)
        passages = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "text_hash": batch["text_hash"].take(text_idx),
                "position": (first - words.bounds[text_idx]).astype(np.int32),
                "text": pa.array(words.between(first, last), pa.binary()),
            }
        )
        bundle = _PassageBundle(passages.to_struct_array(), window)
        min_fingerprints = np.minimum.reduceat(
            bundle.fingerprints, np.flatnonzero(bundle.offsets == 0)
        )
        yield passages.append_column("least", pa.array(min_fingerprints))


def _bundle_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for passages, key in zip(rebatch_by_size(batches), generate_passthrough_keys()):
        passage_list = to_list_array(
            np.array([0, len(passages)]), passages.to_struct_array()
        )
        yield pa.record_batch({"bundle": [key], "passages": passage_list})


class _PassageBundle:
    """A batch of passages with the fingerprints of all their windows."""

    def __init__(self, passages: pa.StructArray, window: int):
        self.passages = pa.RecordBatch.from_struct_array(passages)
        self.words = WordBatch(self.passages["text"])
        self.passage, self.starts = self.words.windows(window)
        self.offsets = (self.starts - self.words.bounds[self.passage]).astype(np.int32)
        (hashes,) = deque(self.words.prefix_hashes(self.starts, window), maxlen=1)
        self.fingerprints = hashes.view(np.int64)


def _find_common_predecessors(
    fingerprints: np.ndarray, before: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, run bounds of equal windows, and each run's common ``before`` (0 if mixed)."""
    order = np.argsort(fingerprints)
    bounds, before = find_run_bounds(fingerprints[order]), before[order]
    min_hashes, max_hashes = (
        ufunc.reduceat(before, bounds[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    return order, bounds, np.where(min_hashes == max_hashes, min_hashes, 0)


def _emit_left_contexts(
    window: int, n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    """Emit, per bundle and distinct window, the hash of the word that always precedes it (0 if none)."""
    for batch in batches:
        for key, row in zip(batch["bundle"].to_numpy(), batch["passages"]):
            bundle = _PassageBundle(row.values, window)
            before = bundle.words.hashes()[bundle.starts - 1] * (bundle.offsets > 0)
            order, bounds, predecessors = _find_common_predecessors(
                bundle.fingerprints, before.view(np.int64)
            )
            distinct = bundle.fingerprints[order[bounds[:-1]]]
            yield {
                "group": hash_to_group(distinct, n_groups),
                "bundle": np.full(len(distinct), key),
                "fingerprint": distinct,
                "before": predecessors,
            }


def _find_left_maximal_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for contexts in iter_groups(batches):
        order, bounds, predecessors = _find_common_predecessors(
            contexts["fingerprint"], contexts.pop("before")
        )
        yield pa.record_batch(
            take(contexts, order[np.repeat(predecessors == 0, np.diff(bounds))])
        )


def _mark_left_maximal_offsets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_maximal_fingerprints, row in zip(batch["openings"], batch["passages"]):
            bundle = _PassageBundle(row.values, window)
            is_left_maximal = np.asarray(
                pc.is_in(bundle.fingerprints, left_maximal_fingerprints.values)
            )
            bounds = np.searchsorted(
                bundle.passage[is_left_maximal], np.arange(len(bundle.passages) + 1)
            )
            yield bundle.passages.add_column(
                3, "offsets", to_list_array(bounds, bundle.offsets[is_left_maximal])
            )


def _find_maximal_repeats(
    words: WordBatch, repeats: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text, first-word and last-word indices of repeats not contained in another, in order."""
    text_idx = pc.list_parent_indices(repeats).to_numpy()
    first, end = (
        words.bounds[text_idx] + field.to_numpy()
        for field in repeats.flatten().flatten()
    )
    order = np.lexsort((-end, first))
    order = order[exceeds_running_max(end[order])]
    return text_idx[order], first[order], end[order] - 1


def _build_span_array(
    words: WordBatch, text: np.ndarray, first: np.ndarray, last: np.ndarray
) -> pa.ListArray:
    endpoints = [
        (word_idx - words.bounds[text]).astype(np.int32)
        for word_idx in (first, last + 1)
    ]
    bounds = np.searchsorted(text, np.arange(len(words.bounds)))
    return to_list_array(
        bounds, pc.make_struct(*endpoints, field_names=_SPAN_FIELD_NAMES)
    )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = WordBatch(batch["text"])
        text_idx, first, last = repeats = _find_maximal_repeats(words, batch["repeats"])
        runs = find_run_bounds(text_idx, np.cumsum(first > np.roll(last, 1) + 1))
        text_idx = text_idx[runs[:-1]]
        first = first[runs[:-1]]
        last = last[runs[1:] - 1]
        next_word_starts = np.append(words.starts, len(words.data))[last + 1]
        starts = words.starts[first]
        ends = np.minimum(next_word_starts, words.text_bounds[text_idx + 1])
        segment_bounds = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(segment_bounds, prepend=0, append=len(words.data))
        retained_bytes = words.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_bounds = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        deduped = to_binary_array(
            words.text_bounds - lengths_to_bounds(ends - starts)[span_bounds],
            retained_bytes,
        )
        deduped = deduped.view(pa.large_string()).cast(batch["text"].type)
        yield pa.record_batch(
            {
                "others": batch["others"],
                "text": null_unless(np.asarray(batch["text"].is_valid()), deduped),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_bounds(last + 1 - first)[span_bounds]),
                "removed_spans": _build_span_array(words, text_idx, first, last),
                "repeats": _build_span_array(words, *repeats),
            }
        )
