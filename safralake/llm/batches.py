"""NumPy utilities for the Arrow record batches that Spark passes to a task."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

BATCH_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item lengths to each element's item index and its position within that item."""
    item_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        item_indices,
        np.arange(len(item_indices)) - lengths_to_bounds(lengths)[item_indices],
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from ``values``, using ``bounds`` as the offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flat(values: pa.ListArray) -> np.ndarray:
    """Flatten a numeric list array into a NumPy array."""
    return values.flatten().to_numpy()


def null_unless(condition: np.ndarray, values: pa.Array) -> pa.Array:
    """Return ``values`` with nulls where ``condition`` is false."""
    return values.take(pa.array(np.arange(len(values)), mask=~condition))


def to_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array over ``data``, using ``bounds`` as the offsets."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array, treating nulls as empty."""
    if values.null_count:
        values = pc.fill_null(values, "")
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, "i8" if is_large else "i4", values.offset + len(values) + 1
    )
    bounds = bounds[values.offset :].astype(np.int64)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch["text"].nbytes) >= min_bytes:
            yield pa.concat_batches(buffered) if len(buffered) > 1 else batch
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES * 3 // 4
) -> Iterator[pa.RecordBatch]:
    """Resize batches to about ``target_bytes`` of ``text`` each.

    Excluding its last row, a batch holds at most twice the target.
    """
    for batch in _coalesce_batches(batches, target_bytes):
        bounds = lengths_to_bounds(
            pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        )
        slice_ids = bounds[:-1] * (bounds[-1] // target_bytes) // (bounds[-1] + 1)
        for start, stop in pairwise(find_run_bounds(slice_ids)):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Return freed memory to the OS so that a reused worker does not retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def generate_passthrough_keys() -> Iterator[int]:
    """Generate negative keys, unique across tasks, for rows that only pass through a shuffle."""
    return count(-1 - (TaskContext.get().partitionId() << 32), -1)


def iter_group_chunks(
    group_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sort elements by group and yield chunks of about 65,000 elements to keep batches small.

    Each chunk is a tuple of group IDs, group offsets and element indices.
    """
    order = np.argsort(group_ids, kind="stable")
    bounds = find_run_bounds(group_ids[order])
    for start, stop in pairwise(find_run_bounds(bounds[:-1] >> 16)):
        offsets = bounds[start : stop + 1]
        yield group_ids[order[offsets[:-1]]], offsets - offsets[0], order[
            offsets[0] : offsets[-1]
        ]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch input sorted by non-null ``keys`` so that no group spans two batches.

    Yields each batch with its group offsets.
    """
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        *bounds, _ = find_run_bounds(*(batch[key].to_numpy() for key in keys)).tolist()
        if bounds[-1]:
            yield batch.slice(0, bounds[-1]), bounds
        carryover = [batch.slice(bounds[-1])]
    for last_group in carryover:
        yield last_group, [0, len(last_group)]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def extend_hash(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash by one word. The empty sequence hashes to 0."""
    mixed = (prefix_hashes + word_hashes) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


class WordBatch:
    """A batch of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at
    word index ``bounds[t]``. If ``fold_case`` is set, A-Z are lowercased first.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.text_bounds, self.data = get_binary_buffers(texts)
        if fold_case:
            self.data = np.frombuffer(self.data.tobytes().lower(), np.uint8)
        is_space = is_whitespace(self.data)
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] != is_space[:-1]
        is_boundary[self.text_bounds] = True
        self._cuts = np.flatnonzero(is_boundary)
        self._is_word = ~is_space[self._cuts[:-1]]
        self.starts, self.ends = (
            self._cuts[:-1][self._is_word],
            self._cuts[1:][self._is_word],
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return (
            to_binary_array(self._cuts, self.data)
            .filter(self._is_word)
            .dictionary_encode()
        )

    def symbols(self) -> np.ndarray:
        """Return each word's dictionary index. Indices are only comparable within this batch."""
        return self._encoded.indices.to_numpy()

    def vocabulary(self) -> pa.LargeBinaryArray:
        """Return the distinct words, indexed by the values of :meth:`symbols`."""
        return self._encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across batches.

        Hashing is vectorized over all words, eight bytes at a time. The few long words are hashed
        individually.
        """
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        active = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = lengths[active] - offset
            chunks = (
                uint64_view[self.starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            # Mix twice, or the next chunk could cancel out a change in this chunk's last byte.
            hashes[active] = extend_hash(
                extend_hash(hashes[active], chunks), _HASH_MULTIPLIER
            )
            active = active[remaining > 8]
        long_word_hashes = map(xxhash.xxh3_64_intdigest, self.between(active, active))
        hashes[active] = np.fromiter(long_word_hashes, np.uint64, len(active))
        return hashes

    @cached_property
    def _bytes(self) -> bytes:
        return self.data.tobytes()

    def between(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Return the text of each word index range from ``first`` to ``last``, inclusive."""
        data = self._bytes
        starts = self.starts[first].tolist()
        ends = self.ends[last].tolist()
        return [data[start:end] for start, end in zip(starts, ends)]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        text_indices, positions = expand_lengths(np.maximum(self.counts - size + 1, 0))
        return text_indices, self.bounds[text_indices] + positions

    def prefix_hashes(
        self, starts: np.ndarray, max_length: int
    ) -> Iterator[np.ndarray]:
        """Yield hashes of the n-grams at word indices ``starts``, for n = 1 to ``max_length``."""
        word_hashes = self.hashes()
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(max_length):
            ngram_hashes = extend_hash(ngram_hashes, word_hashes[offset:][starts])
            yield ngram_hashes
