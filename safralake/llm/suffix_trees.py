"""Find cross-document repeats with a word-level suffix tree partitioned by prefix.

The suffix tree of a corpus does not fit on one machine, but suffixes with a common prefix form an
independent subtree. A prefix with too many suffixes is extended one word at a time until each
subtree is small enough, and small subtrees share a group (Mansour, Allam, Skiadopoulos and Kalnis,
2011). The frequent prefixes form the top-level trie, which is broadcast to all tasks as 64-bit
hashes. Each task builds a group's subtrees to full depth, comparing actual words instead of hashes.

The longest repeat starting at a suffix is the deepest internal node it shares with a suffix from a
smaller document ID. That node is either in the suffix's subtree or in the top-level trie.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from safralake.llm.batches import (
    WordBatch,
    rebatch_by_size,
    extend_hash,
    flat,
    to_list_array,
    find_run_bounds,
)
from safralake.llm.corpus import checkpoint, map_batches

PASSAGE_SCHEMA = (
    "doc_id long, text_hash long, position int, offsets array<int>, text binary"
)

_REPEAT_SCHEMA = "doc_id long, text_hash long, start int, end int"
# Each row holds either unresolved suffixes or a resolved repeat from ``position`` to ``end``.
_PARTITIONED_SCHEMA = f"group long, {PASSAGE_SCHEMA}, end int"
_NO_ID_SENTINEL = np.iinfo(np.int64).max
# These limits on the top-level trie only affect partitioning; they never cap the match length.
_MAX_LONG_PREFIXES = 2_000_000
_MAX_PREFIX_DEPTH = 256
# When sizing groups, a suffix has a weight of 1, plus 1 for every ``_SUFFIX_WORDS`` words.
_SUFFIX_WORDS = 32
_SUFFIX_BYTES = 6 * _SUFFIX_WORDS
_STRIDE = 16


def _common_prefix_length(symbols: np.ndarray, left: int, right: int) -> int:
    length, step = 0, 1024
    while True:
        step = min(step, len(symbols) - max(left, right) - length)
        mismatches = symbols[left + length :][:step] != symbols[right + length :][:step]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return length + first_mismatch
        length, step = length + step, 2 * step


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct suffixes.

    ``symbols`` must end in ``_STRIDE`` unique sentinels. Short matches are vectorized across pairs;
    long matches are finished one pair at a time.
    """
    strides = np.lib.stride_tricks.sliding_window_view(symbols, _STRIDE)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, 32 * _STRIDE, _STRIDE):
        mismatches = strides[left[active] + offset] != strides[right[active] + offset]
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
        if not len(active := active[~has_mismatch]):
            break
    for pair in active:
        offset = lengths[pair]
        lengths[pair] += _common_prefix_length(
            symbols, left[pair] + offset, right[pair] + offset
        )
    return lengths


class SuffixBatch:
    """The suffixes of a batch of passages, each running from one of a passage's ``offsets`` to its end."""

    def __init__(self, batch: pa.RecordBatch):
        self._batch = batch
        self.words = WordBatch(batch["text"])
        self.passage = pc.list_parent_indices(batch["offsets"]).to_numpy()
        offsets = flat(batch["offsets"])
        self.starts = self.words.bounds[self.passage] + offsets
        self.lengths = self.words.counts[self.passage] - offsets
        self.positions = batch["position"].to_numpy()[self.passage] + offsets
        self.doc_ids = batch["doc_id"].to_numpy()[self.passage]

    def repeat_depths(self) -> np.ndarray:
        """Return the depth of the deepest node each suffix shares with one from a smaller document ID.

        The tree is built one path at a time. The earliest suffix in a branch creates the edge to its
        leaf, and every other suffix splits that edge with an internal node where it diverges.
        Suffixes that diverge at the same node with the same word form a new branch. Branches with
        a single document contain no repeats and are not expanded.
        """
        words = self.words
        sentinels = -1 - np.arange(len(words.counts) + _STRIDE)
        ends = np.pad(words.bounds[1:], (0, _STRIDE), "edge")
        symbols = np.insert(words.symbols(), ends, sentinels)
        starts = self.starts + self.passage
        depth, repeat_depth = np.zeros((2, len(starts)), np.int64)
        active = np.argsort(self.doc_ids, kind="stable")
        node = np.zeros(len(starts), np.int64)
        while len(active):
            next_symbol = symbols[starts[active] + depth[active]]
            order = np.lexsort((next_symbol, node))
            active = active[order]
            bounds = find_run_bounds(node[order], next_symbol[order])
            first, last = np.repeat(
                active[[bounds[:-1], bounds[1:] - 1]], np.diff(bounds), axis=1
            )
            should_expand = (active != first) & (
                self.doc_ids[first] < self.doc_ids[last]
            )
            active = active[should_expand]
            first = first[should_expand]
            matched = depth[active]
            depth[active] += common_prefix_lengths(
                symbols, starts[active] + matched, starts[first] + matched
            )
            duplicates = active[self.doc_ids[first] < self.doc_ids[active]]
            repeat_depth[duplicates], node = (
                depth[duplicates],
                first << 32 | depth[active],
            )
        return repeat_depth

    def repeats(self, depths: np.ndarray, selected: np.ndarray) -> pa.RecordBatch:
        """Return the repeated word ranges of the selected suffixes, excluding ranges contained in another."""
        selected = np.flatnonzero(selected)
        selected = selected[
            exceeds_running_max(self.starts[selected] + depths[selected])
        ]
        starts = self.positions[selected]
        lengths = depths[selected].astype(np.int32)
        return pa.record_batch(
            self._owners(selected) | {"start": starts, "end": starts + lengths}
        )

    def tails(
        self, selected: np.ndarray, groups: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the selected suffixes as passages with a ``group``, storing text once per passage and group."""
        selected = np.flatnonzero(selected)
        selected = selected[np.argsort(groups[selected], kind="stable")]
        bounds = find_run_bounds(groups[selected], self.passage[selected])
        chunk_ids = np.cumsum(self.lengths[selected[bounds[:-1]]]) >> 18
        for start, stop in pairwise(find_run_bounds(chunk_ids)):
            chunk_bounds = bounds[start : stop + 1]
            longest = selected[chunk_bounds[:-1]]
            first = self.starts[longest]
            offsets = self.starts[
                selected[chunk_bounds[0] : chunk_bounds[-1]]
            ] - np.repeat(first, np.diff(chunk_bounds))
            texts = self.words.between(first, first + self.lengths[longest] - 1)
            yield pa.record_batch(
                {
                    "group": groups[longest],
                    **self._owners(longest),
                    "position": self.positions[longest],
                    "offsets": to_list_array(
                        chunk_bounds - chunk_bounds[0], offsets.astype(np.int32)
                    ),
                    "text": pa.array(texts, pa.binary()),
                }
            )

    def _owners(self, selected: np.ndarray) -> dict[str, pa.Array]:
        passage_idx = self.passage[selected]
        return {
            name: self._batch[name].take(passage_idx)
            for name in ("doc_id", "text_hash")
        }


def exceeds_running_max(ends: np.ndarray) -> np.ndarray:
    """Return a mask of the ranges that end after all preceding ones, given ranges sorted by start."""
    return np.diff(np.maximum.accumulate(ends), prepend=-1) > 0


@dataclass(frozen=True)
class PrefixPartitioner:
    """The top-level trie: all prefixes under ``shortest`` words, plus longer frequent ones in ``crowded``.

    ``least_ids`` holds the minimum document ID in each frequent prefix's subtree.
    """

    shortest: int
    crowded: np.ndarray
    least_ids: np.ndarray
    n_groups: int

    def descend(
        self, suffixes: SuffixBatch, prefixes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the trie, yielding each depth with the suffixes still in the trie and their nodes.

        ``prefixes`` must start as zeros. It is updated in place to the hash of the prefix at which
        each suffix exits the trie.
        """
        word_hashes = suffixes.words.hashes()
        active = np.arange(len(prefixes))
        for depth in range(1, _MAX_PREFIX_DEPTH + 2):
            if not len(active := active[suffixes.lengths[active] >= depth]):
                return
            prefix_hashes = extend_hash(
                prefixes[active], word_hashes[suffixes.starts[active] + depth - 1]
            )
            prefixes[active] = prefix_hashes
            if depth >= self.shortest:
                nodes = self.crowded.searchsorted(prefix_hashes)
                is_frequent = nodes < self.crowded.searchsorted(prefix_hashes, "right")
                active = active[is_frequent]
                yield depth, active, nodes[is_frequent]

    def place(self, suffixes: SuffixBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group (-1 if it ends in the trie) and its longest repeat length in the trie."""
        prefixes = np.zeros(len(suffixes.starts), np.uint64)
        trie_depths, repeat_depths = np.zeros((2, len(prefixes)), np.int64)
        for depth, active, nodes in self.descend(suffixes, prefixes):
            trie_depths[active] = depth
            repeat_depths[active[self.least_ids[nodes] < suffixes.doc_ids[active]]] = (
                depth
            )
        groups = (prefixes % np.uint64(self.n_groups)).astype(np.int64)
        return np.where(trie_depths < suffixes.lengths, groups, -1), repeat_depths


def build_prefix_partitioner(
    passages: DataFrame, min_depth: int, group_suffixes: int
) -> PrefixPartitioner:
    """Build a partitioner that extends prefixes whose estimated weight exceeds a quarter of a group.

    At most two million frequent prefixes are stored. If there are more, the minimum prefix length is
    raised instead, up to ``min_depth`` words; beyond that, only the highest-weight prefixes are stored.
    """
    threshold = max(group_suffixes // 4, 1)
    estimate_weights = partial(_estimate_prefix_weights, max(threshold // 32, 1))
    weights = checkpoint(
        map_batches(passages, estimate_weights, "depth int, prefix long, weight long")
        .groupBy("depth", "prefix")
        .agg(F.sum("weight").alias("weight"))
        .filter((col("weight") > threshold) | (col("depth") == 0))
    )
    depth_stats = weights.groupBy("depth").agg(count("*"), F.sum("weight")).collect()
    total_weight, min_length = (
        sum(weight for depth, _, weight in depth_stats if depth == 0),
        1,
    )
    while min_length < min(min_depth, _MAX_PREFIX_DEPTH):
        if (
            sum(n for depth, n, _ in depth_stats if depth >= min_length)
            <= _MAX_LONG_PREFIXES
        ):
            break
        min_length += 1
    ranked_df = weights.filter(col("depth") >= min_length).orderBy(
        desc("weight"), "depth", "prefix"
    )
    frequent_prefixes = (
        ranked_df.limit(_MAX_LONG_PREFIXES)
        .select("prefix")
        .toArrow()["prefix"]
        .to_numpy()
    )
    min_ids = np.full(len(frequent_prefixes), _NO_ID_SENTINEL)
    n_groups = total_weight // group_suffixes + 1
    partitioner = PrefixPartitioner(
        min_length, np.sort(frequent_prefixes.view(np.uint64)), min_ids, n_groups
    )
    may_contain_repeats = any(depth >= min_depth for depth, _, _ in depth_stats)
    return (
        _with_min_doc_ids(partitioner, passages) if may_contain_repeats else partitioner
    )


def _estimate_prefix_weights(
    unit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit prefix weights with unbiased stochastic rounding to ``unit``, so rare prefixes produce few rows."""
    for batch in rebatch_by_size(batches):
        suffixes = SuffixBatch(batch)
        word_hashes = suffixes.words.hashes()
        rng = np.random.default_rng(suffixes.words.bounds[:64])
        # Suffixes of a very long passage share its text, so cap the length that counts toward the weight.
        weights = 1 + np.minimum(suffixes.lengths, 1 << 14) // _SUFFIX_WORDS
        weights = (weights + rng.integers(unit, size=len(weights))) // unit * unit
        sampled = np.flatnonzero(weights)
        prefixes = np.zeros(len(sampled), np.uint64)
        levels = []
        for depth in range(_MAX_PREFIX_DEPTH + 1):
            depths = np.full(len(sampled), depth, np.int32)
            levels.append((depths, prefixes.view(np.int64), weights[sampled]))
            has_next_word = suffixes.lengths[sampled] > depth
            sampled = sampled[has_next_word]
            prefixes = extend_hash(
                prefixes[has_next_word], word_hashes[suffixes.starts[sampled] + depth]
            )
        columns = list(map(np.concatenate, zip(*levels)))
        yield pa.record_batch(columns, ["depth", "prefix", "weight"])


def _broadcast_partitioner(
    partitioner: PrefixPartitioner, passages: DataFrame
) -> Broadcast:
    return passages.sparkSession.sparkContext.broadcast(vars(partitioner))


def _with_min_doc_ids(
    partitioner: PrefixPartitioner, passages: DataFrame
) -> PrefixPartitioner:
    compute_min_ids = partial(
        _compute_min_doc_ids, _broadcast_partitioner(partitioner, passages)
    )
    node_min_ids = (
        map_batches(passages, compute_min_ids, "node long, doc_id long")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"))
        .toArrow()
    )
    min_ids = partitioner.least_ids.copy()
    min_ids[node_min_ids["node"].to_numpy()] = node_min_ids["doc_id"].to_numpy()
    return replace(partitioner, least_ids=min_ids)


def _compute_min_doc_ids(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partitioner = PrefixPartitioner(**shared.value)
    min_ids = partitioner.least_ids.copy()
    for suffixes in map(SuffixBatch, rebatch_by_size(batches)):
        for _, active, nodes in partitioner.descend(
            suffixes, np.zeros(len(suffixes.starts), np.uint64)
        ):
            np.minimum.at(min_ids, nodes, suffixes.doc_ids[active])
    visited_nodes = np.flatnonzero(min_ids < _NO_ID_SENTINEL)
    yield pa.record_batch({"node": visited_nodes, "doc_id": min_ids[visited_nodes]})


def find_longest_repeats(
    passages: DataFrame, min_depth: int, group_suffixes: int
) -> DataFrame:
    """Find the word range, ``start`` to ``end``, that each suffix shares with one from a smaller ``doc_id``.

    ``passages`` must match ``PASSAGE_SCHEMA``, ideally with overlapping passages adjacent. Each range
    has at least ``min_depth`` words and includes its passage's ``doc_id`` and ``text_hash``. A range
    may be contained in another.
    """
    pruned_df = checkpoint(
        map_batches(passages, _prune_local_duplicates, _PARTITIONED_SCHEMA)
    )
    unresolved_df = pruned_df.filter("end IS NULL").drop("group", "end")
    resolved_df = pruned_df.filter("end IS NOT NULL").select(
        "doc_id", "text_hash", "position", "end"
    )
    partitioner_bc = _broadcast_partitioner(
        build_prefix_partitioner(unresolved_df, min_depth, group_suffixes), passages
    )
    return (
        map_batches(
            unresolved_df,
            partial(_partition_suffixes, partitioner_bc, min_depth),
            _PARTITIONED_SCHEMA,
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .transform(
            map_batches,
            partial(_find_subtree_repeats, min_depth, group_suffixes),
            _REPEAT_SCHEMA,
        )
        .union(resolved_df)
    )


def _build_partitioned_rows(
    suffixes: SuffixBatch, groups: np.ndarray, repeats: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes assigned to a group, then ``repeats`` in negative groups keyed by document."""
    for suffix_rows in suffixes.tails(groups >= 0, groups):
        yield suffix_rows.append_column("end", pa.nulls(len(suffix_rows), pa.int32()))
    yield pa.record_batch(
        {
            "group": -1
            - (repeats["doc_id"].to_numpy() ^ repeats["text_hash"].to_numpy())
            % _NO_ID_SENTINEL,
            "doc_id": repeats["doc_id"],
            "text_hash": repeats["text_hash"],
            "position": repeats["start"],
            "offsets": pa.nulls(len(repeats), pa.list_(pa.int32())),
            "text": pa.nulls(len(repeats), pa.binary()),
            "end": repeats["end"],
        }
    )


def _prune_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve suffixes that are fully duplicated within their own batch.

    Such a suffix cannot have a longer match elsewhere, and the earlier occurrence represents it downstream.
    """
    for suffixes in map(SuffixBatch, rebatch_by_size(batches)):
        is_full_match = suffixes.repeat_depths() == suffixes.lengths
        repeats = suffixes.repeats(suffixes.lengths, is_full_match)
        yield from _build_partitioned_rows(
            suffixes, np.where(is_full_match, -1, 0), repeats
        )


def _partition_suffixes(
    shared: Broadcast, min_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partitioner = PrefixPartitioner(**shared.value)
    for suffixes in map(SuffixBatch, rebatch_by_size(batches)):
        groups, depths = partitioner.place(suffixes)
        yield from _build_partitioned_rows(
            suffixes, groups, suffixes.repeats(depths, depths >= min_depth)
        )


def _iter_group_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        groups = np.maximum(batch["group"].to_numpy(), -1)
        for start, stop in pairwise(find_run_bounds(groups)):
            yield groups[start], batch.slice(start, stop - start)


def _find_subtree_repeats(
    min_depth: int, group_suffixes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group, slices in groupby(_iter_group_slices(batches), itemgetter(0)):
        if group >= 0:
            passages = (rows.drop_columns("end") for _, rows in slices)
            yield from _find_group_repeats(
                passages, min_depth, group_suffixes * _SUFFIX_BYTES
            )
            continue
        for _, rows in slices:
            resolved = rows.select(["doc_id", "text_hash", "position", "end"])
            yield resolved.rename_columns({"position": "start"})


def _find_group_repeats(
    passages: Iterable[pa.RecordBatch], min_depth: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find a group's repeats, pruning duplicates when it grows too large, as no prefix splits equal suffixes."""
    buffer, n_bytes = [], 0
    for rows in passages:
        if n_bytes > max_bytes:
            suffixes = SuffixBatch(pa.concat_batches(buffer))
            is_full_match = suffixes.repeat_depths() == suffixes.lengths
            yield suffixes.repeats(suffixes.lengths, is_full_match)
            unresolved = suffixes.tails(
                ~is_full_match, np.zeros(len(is_full_match), np.int64)
            )
            buffer = [batch.cast(rows.schema) for batch in unresolved]
            n_bytes = sum(batch.nbytes for batch in buffer)
            max_bytes = max(max_bytes, 2 * n_bytes)
        buffer.append(rows)
        n_bytes += rows.nbytes
    suffixes = SuffixBatch(pa.concat_batches(buffer))
    depths = suffixes.repeat_depths()
    yield suffixes.repeats(depths, depths >= min_depth)
