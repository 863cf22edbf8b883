"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

1. Convert each text to a set of hashed word shingles. Texts with identical sets share one node.
2. Hash bands of MinHash values into LSH buckets. Nodes in the same bucket are candidates.
3. Pack the low ``bits`` of each MinHash value into a signature. Compare candidates by XOR and
   popcount, correcting for chance collisions in the low bits. Merge those that may meet the
   similarity threshold into candidate groups.
4. Re-read only the texts in candidate groups and verify links on their full shingle sets.

Steps 3 and 4 split large groups into blocks and never materialize all pairs; see ``linking``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from safralake.llm.batches import (
    WordBatch,
    rebatch_by_size,
    to_binary_array,
    expand_lengths,
    extend_hash,
    to_list_array,
    get_binary_buffers,
    find_run_bounds,
)
from safralake.llm.corpus import (
    checkpoint,
    filter_by_keys,
    map_batches,
    row_key,
    salt,
    sanitize_text,
    with_group_aggregate,
)
from safralake.llm.linking import link_within_groups
from safralake.operators.graph import connected_components

_SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>, signature binary"
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent``. With the defaults, a pair at exactly 80% shares no bucket with
    probability 3e-6, and is underestimated by more than ``margin_sigmas`` standard errors with
    probability 1e-6. A task compares about ``block_signatures`` signatures or ``block_texts`` full
    shingle sets at a time.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_rows: int = 6
    bits: int = 2
    margin_sigmas: float = 5.0
    block_signatures: int = 1024
    block_texts: int = 128

    @property
    def permutations(self) -> int:
        """Number of permutations the bands need, rounded up to a multiple of 64."""
        return 64 * math.ceil(self.bands * self.band_rows / 64)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = WordBatch(texts, fold_case=True)
        hashes = words.hashes()
        counts = np.minimum(
            words.counts, np.maximum(words.counts - self.shingle_words + 1, 1)
        )
        text_idx, position = expand_lengths(counts)
        word_idx = words.bounds[text_idx] + position
        text_end = words.bounds[text_idx + 1]
        shingles = np.zeros(len(word_idx), np.uint64)
        for offset in range(self.shingle_words):
            extended = extend_hash(
                shingles, hashes.take(word_idx + offset, mode="clip")
            )
            shingles = np.where(word_idx + offset < text_end, extended, shingles)
        sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
        return [
            np.append(arr[:1], arr[1:][arr[1:] != arr[:-1]]) for arr in sorted_shingles
        ]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash value for each shingle set and permutation."""
        rng = np.random.RandomState(0)
        factors, offsets = (
            rng.randint(1 << 32, size=(2, self.permutations), dtype=np.uint32) | 1
        )
        minima = np.full((len(sets), self.permutations), (1 << 32) - 1, np.uint32)
        for set_minima, shingles in zip(minima, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                        np.uint32
                    )
                    * factors
                )
                permuted += offsets
                np.minimum(set_minima, permuted.min(axis=0), out=set_minima)
        # A product's low bits depend only on the shingle's low bits, so mix in the high bits.
        return minima ^ (minima >> 11)

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low ``bits`` of each set's MinHash values into bit planes of 64-bit words."""
        planes = (
            minima[:, None, :] >> np.arange(self.bits, dtype=np.uint32)[:, None]
        ) & 1
        return np.packbits(planes.astype(bool), axis=2).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the left and right signatures."""
        mismatches = left[:, None, 0] ^ right[:, 0]
        for bit in range(1, self.bits):
            mismatches |= left[:, None, bit] ^ right[:, bit]
        mismatch_rate = (
            np.bitwise_count(mismatches).sum(axis=2, dtype=np.uint16)
            / self.permutations
        )
        return 1 - mismatch_rate / (1 - 0.5**self.bits)

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to remain a candidate."""
        similarity = self.min_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return similarity - self.margin_sigmas * std_error

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its shingle count, shingle set digest, LSH buckets and signature."""
        for batch in rebatch_by_size(batches):
            sets = self.shingle_sets(batch["text"])
            minima = self.minima(sets)
            row_bounds = np.arange(len(sets) + 1)
            buckets = extend_hash(np.uint64(1), np.arange(self.bands, dtype=np.uint64))
            for row in range(self.band_rows):
                buckets = extend_hash(
                    buckets, minima[:, row * self.bands : (row + 1) * self.bands]
                )
            signatures = self.pack(minima)
            sketch = {
                "n_shingles": list(map(len, sets)),
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "buckets": to_list_array(
                    row_bounds * self.bands, buckets.view(np.int64).ravel()
                ),
                "signature": to_binary_array(
                    row_bounds * signatures[0].nbytes, signatures
                ).cast(pa.binary()),
            }
            yield pa.record_batch({"key": batch["key"]} | sketch)


class _EstimatedSimilarity:
    def __init__(self, minhash: MinHash):
        self._method = minhash
        self._least_estimate = minhash.least_estimate

    def decode(self, payloads: pa.Array) -> np.ndarray:
        words = get_binary_buffers(payloads)[1].copy().view(np.uint64)
        return words.reshape(len(payloads), self._method.bits, -1)

    def compare(self, left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
        return (
            self._method.estimate(left, left if right is None else right)
            >= self._least_estimate
        )


class _ExactSimilarity:
    def __init__(self, minhash: MinHash):
        self._method = minhash
        self.min_percent = minhash.min_percent

    def decode(self, payloads: pa.Array) -> list[np.ndarray]:
        batches = rebatch_by_size([pa.record_batch({"text": payloads})])
        return [
            shingles
            for batch in batches
            for shingles in self._method.shingle_sets(batch["text"])
        ]

    def compare(
        self, left: list[np.ndarray], right: list[np.ndarray] | None = None
    ) -> np.ndarray:
        sets = left + (right or [])
        rows = slice(len(left))
        columns = slice(0 if right is None else len(left), None)
        sizes = np.array(list(map(len, sets)))
        intersection = np.zeros((len(left), len(sizes[columns])), np.int64)
        for incidence in _iter_incidence_chunks(sets, sizes):
            intersection += (incidence[rows] @ incidence[columns].T).astype(np.int64)
        union = sizes[rows, None] + sizes[columns] - intersection
        return 100 * intersection >= self._method.min_percent * union


def _iter_incidence_chunks(
    sets: list[np.ndarray], sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column chunks of the set-by-shingle incidence matrix, for shared shingles only."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    counts = np.diff(find_run_bounds(shingles[order]))
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(counts > 1, counts)
    ]
    counts = counts[counts > 1]
    chunk_idx, column_idx = np.divmod(
        np.repeat(np.arange(len(counts)), counts), _SHINGLE_BATCH_SIZE
    )
    for start, stop in pairwise(find_run_bounds(chunk_idx)):
        incidence = np.zeros((len(sets), column_idx[stop - 1] + 1), np.float32)
        incidence[set_idx[start:stop], column_idx[start:stop]] = 1
        yield incidence


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Assign each row to a group of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``is_first`` and ``text_hash``
    for each input row. ``component_id`` is the smallest id in the row's connected component, with
    null ids sorted last, and ``kept`` is true if it equals the row's own id. ``is_first`` marks
    exactly one distinct text per group.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased. Null texts and texts
    without words are never linked. Rows with the same id are linked only if their texts are
    similar. A very long text is shingled in full and counts as several texts toward the block size.
    """
    # Lead the struct with the null flag so that the minimum key prefers rows with a non-null id.
    key = struct(isnull("doc_id").alias("has_no_id"), row_key().alias("row"))
    texts = docs.select(key.alias("key"), sanitize_text())
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_SKETCH_SCHEMA}"
    sketches = map_batches(texts, minhash.sketch, schema)
    sketches = checkpoint(sketches.withColumn("salt", salt("key")))
    nodes = checkpoint(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            collect_set("salt").alias("salts"),
            *(
                first(name).alias(name)
                for name in ("n_shingles", "buckets", "signature")
            ),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    links = _verify_candidate_links(
        docs, nodes, _find_candidate_groups(nodes, minhash), minhash
    )
    components = connected_components(
        nodes.select("node", "key", "digest", "salts"), links
    )
    canonical_keys = with_group_aggregate(
        checkpoint(components), ["component"], F.min, "key", "first"
    )
    canonical_key = coalesce("first", "key")
    salted_keys = canonical_keys.select(
        "digest", explode("salts").alias("salt"), "first"
    )
    return sketches.join(salted_keys, ["digest", "salt"], "left").select(
        "key.row.doc_id",
        "n_shingles",
        canonical_key["row"]["doc_id"].alias("component_id"),
        canonical_key["row"]["doc_id"].eqNullSafe(col("key.row.doc_id")).alias("kept"),
        (canonical_key == col("key")).alias("is_first"),
        "key.row.text_hash",
    )


def _find_candidate_groups(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``node`` and ``group`` for nodes with a candidate that passes the signature check."""
    members = nodes.selectExpr("explode(buckets) AS group", "node", "1L AS weight")
    signatures = nodes.selectExpr("node", "signature AS payload")
    links = link_within_groups(
        members, signatures, _EstimatedSimilarity(minhash), minhash.block_signatures
    )
    links = checkpoint(links.distinct())
    linked_nodes = links.selectExpr("explode(array(a, b)) AS node").distinct()
    return connected_components(linked_nodes, links).withColumnRenamed(
        "component", "group"
    )


def _verify_candidate_links(
    docs: DataFrame, nodes: DataFrame, candidate_groups: DataFrame, minhash: MinHash
) -> DataFrame:
    # Weight texts by shingle count to bound both the number of texts and of shingles per block.
    weight = ceil(col("n_shingles") / (4 * _SHINGLE_BATCH_SIZE)).alias("weight")
    members = checkpoint(
        nodes.select("node", "key.row", weight).join(candidate_groups, "node")
    )
    texts = (
        filter_by_keys(
            docs.select("doc_id", "text"), members.select("row.*"), "left_semi"
        )
        .select(row_key().alias("row"), sanitize_text().cast("binary").alias("payload"))
        .dropDuplicates(["row"])
        .join(members.select("row", "node"), "row")
        .drop("row")
    )
    return link_within_groups(
        members.drop("row"), texts, _ExactSimilarity(minhash), minhash.block_texts
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns."""
    duplicate_keys = checkpoint(
        find_near_duplicate_groups(docs, minhash)
        .groupBy("doc_id", "text_hash", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_docs = filter_by_keys(
        docs, duplicate_keys.select("doc_id", "text_hash"), "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("is_first").select(
        "doc_id", "text_hash"
    )
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, repeated_canonical_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
