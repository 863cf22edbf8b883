"""Exact top-k search with BM25-like integer scores, by grouping documents on the terms they match.

The inverted index is a table of posting lists, partitioned into blocks of documents. Queries are
hashed into batches, and a join on term pairs each batch with the postings it needs from each block.
Within a block, AND and AND-NOT on the term bitmaps split a query's documents into groups that share
a term presence mask. A mask gives an upper bound on the score of its documents, so groups are
scored in descending order of that bound until the next one cannot enter the top k. Block and batch
sizes are bounded, so no term becomes a hot key.
"""

import string
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from safralake.llm.batches import (
    WordBatch,
    rebatch_by_size,
    lengths_to_bounds,
    to_binary_array,
    flat,
    get_binary_buffers,
    find_run_bounds,
    rebatch_by_group,
)
from safralake.llm.corpus import checkpoint, map_batches, sanitize_text
from safralake.operators.joins import bloom_prefilter
from safralake.operators.ordering import top_k_per_group
from safralake.storage import resolve_output_dir

# Every non-alphanumeric ASCII character is a term separator.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATOR_BYTES = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES)
).lower()

# Postings use block-local document indices, from 0 in doc_id order. The empty term is a sentinel:
# its frequency in each document is the document's length, and only its row stores the doc_ids.
_INDEX_SCHEMA = "block long, term string, df long, cf long, docs binary, tfs binary, doc_ids array<long>"
_POSTING_DTYPE = np.dtype("<u4")
_MAX_BLOCK_DOCUMENTS = 1 << 14
_BITMAP_CACHE_SIZE = 1 << 13
_LOOKUP_BATCH_SIZE = 1 << 20


def write_search_index(
    docs: DataFrame, output: str | None = None, block_postings: int = 1 << 20
) -> DataFrame:
    """Write an inverted index of ``docs`` to a new directory, without a shuffle, and return it.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts
    that are null, empty or have no terms are skipped. Very long texts are indexed in full, which
    only makes their block exceed ``block_postings``. Each row is a document, regardless of its id.
    """
    spark = docs.sparkSession
    output_dir = resolve_output_dir(spark, output, "search_index")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    map_batches(
        texts, partial(_build_index_blocks, block_postings), _INDEX_SCHEMA
    ).write.parquet(output_dir)
    return spark.read.schema(_INDEX_SCHEMA).parquet(output_dir)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    saturation: int = 8,
    length_percent: int = 75,
    batch_terms: int = 1 << 16,
) -> DataFrame:
    """Return the top ``k`` documents for each row of ``queries`` (``item_id``, ``text``).

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Given ``N`` documents
    with ``L`` terms in total, a term with document frequency ``df`` has the weight
    ``floor(1000 ln((2N+2) / (2df+1)))``. For a document of length ``n`` with term frequency ``tf``,
    each occurrence of the term in the query adds that weight times
    ``10**9 tf div (1000 tf + saturation m)``, where ``m = 100 - b + b n N div L``. ``saturation``
    is BM25's k1 in tenths, and ``b`` is ``length_percent``, BM25's b as a percentage.

    Only positive scores are returned, so a query without terms or an empty index yields no rows.
    Ties are broken by ascending ``doc_id``, nulls last. Rows with a null or duplicate ``item_id``
    are ranked independently. A batch has about ``batch_terms`` terms, unless a query is longer.
    """
    keyed_queries = checkpoint(
        queries.select(
            monotonically_increasing_id().alias("query"), "item_id", sanitize_text()
        )
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = explode(
        array_append(regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0), "")
    )
    term_counts = checkpoint(
        keyed_queries.select("query", terms.alias("term"))
        .groupBy("query", "term")
        .count()
    )
    batch_id = pmod(
        xxhash64("query"), lit(term_counts.count() // batch_terms + 1)
    ).alias("batch")
    query_terms = term_counts.groupBy(batch_id, "term").agg(
        collect_list(struct("query", "count")).alias("by")
    )
    query_terms = checkpoint(
        query_terms.join(
            _compute_term_weights(index, term_counts.select("term").distinct()), "term"
        )
    )

    # Postings are small but expensive to score, so Spark must not coalesce these partitions.
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matched_postings = (
        bloom_prefilter(index.drop("df", "cf"), query_terms, "term")
        .join(query_terms, "term")
        .withColumns({"queries": col("by.query"), "repeats": col("by.count")})
        .drop("term", "by")
        .repartition(n_partitions, "batch", "block")
        .sortWithinPartitions("batch", "block")
    )
    rank_blocks = partial(_rank_blocks, k, saturation, length_percent)
    candidates = map_batches(
        matched_postings, rank_blocks, "query long, doc_id long, score long"
    )
    top_docs = top_k_per_group(
        candidates, ["query"], [desc("score"), asc_nulls_last("doc_id")], k
    )
    return top_docs.join(keyed_queries, "query").selectExpr(
        "item_id", "position AS rank", "doc_id", "score"
    )


def _compute_term_weights(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``terms`` found in the index, each with its IDF ``weight`` and the corpus size."""
    term_stats = checkpoint(
        index.join(terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))
    )
    n_docs, n_terms = term_stats.filter("term = ''").select("df", "cf").first() or (
        0,
        0,
    )
    return term_stats.selectExpr(
        "term",
        f"if(term = '', 0, floor(1000 * ln({2 * n_docs + 2}D / (2 * df + 1)))) AS weight",
        f"{n_docs}L AS n_docs",
        f"{n_terms}L AS n_terms",
    )


class _Postings:
    """Per-document term frequencies for one batch, excluding documents without terms."""

    def __init__(self, batch: pa.RecordBatch):
        bounds, data = get_binary_buffers(batch["text"])
        words = WordBatch(
            to_binary_array(bounds, data.tobytes().translate(_NORMALIZATION_TABLE))
        )
        doc_lengths = words.counts[words.counts > 0]
        doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
        keys, tfs = np.unique(
            words.symbols().astype(np.int64) << 32 | doc_indices, return_counts=True
        )
        self.doc_ids = batch["doc_id"].filter(words.counts > 0)
        self.vocabulary = pa.concat_arrays(
            [pa.array([b""], pa.large_binary()), words.vocabulary()]
        )
        self.terms = np.append(
            np.zeros(len(doc_lengths), int), (keys >> 32) + 1
        ).astype(_POSTING_DTYPE)
        self.docs = np.append(np.arange(len(doc_lengths)), keys & 0xFFFFFFFF).astype(
            _POSTING_DTYPE
        )
        self.tfs = np.append(doc_lengths, tfs).astype(_POSTING_DTYPE)


def _build_index_blocks(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id, buffered = TaskContext.get().partitionId() << 32, []
    for postings in map(_Postings, rebatch_by_size(batches, min(limit, 1 << 19))):
        if len(postings.docs):
            buffered.append(postings)
        n_docs = sum(len(part.doc_ids) for part in buffered)
        if (
            sum(len(part.docs) for part in buffered) >= limit
            or n_docs >= _MAX_BLOCK_DOCUMENTS
        ):
            yield _build_inverted_block(block_id, buffered)
            block_id, buffered = block_id + 1, []
    if buffered:
        yield _build_inverted_block(block_id, buffered)


def _build_inverted_block(block_id: int, parts: list[_Postings]) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
    id_order = pc.sort_indices(doc_ids).to_numpy()
    doc_maps = np.split(
        np.argsort(id_order),
        lengths_to_bounds([len(part.doc_ids) for part in parts])[1:],
    )
    vocabulary = pa.concat_arrays(
        [part.vocabulary for part in parts]
    ).dictionary_encode()
    term_maps = vocabulary.indices.to_numpy().astype(np.int64)
    term_maps = np.split(
        term_maps, lengths_to_bounds([len(part.vocabulary) for part in parts])[1:]
    )
    mappings = zip(parts, term_maps, doc_maps)
    keys = np.concatenate(
        [
            term_map[part.terms] << 32 | doc_map[part.docs]
            for part, term_map, doc_map in mappings
        ]
    )
    order = np.argsort(keys)
    keys = keys[order]
    tfs = np.concatenate([part.tfs for part in parts])[order]
    bounds = find_run_bounds(keys >> 32)
    id_bounds = pa.array(np.minimum(bounds, len(doc_ids)), pa.int32())
    return pa.record_batch(
        {
            "block": np.full(len(bounds) - 1, block_id),
            "term": vocabulary.dictionary.cast(pa.string()),
            "df": np.diff(bounds),
            "cf": np.add.reduceat(tfs, bounds[:-1], dtype=np.int64),
            "docs": _pack_postings(bounds, keys.astype(_POSTING_DTYPE)),
            "tfs": _pack_postings(bounds, tfs),
            "doc_ids": pa.ListArray.from_arrays(id_bounds, doc_ids.take(id_order)),
        }
    )


def _pack_postings(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return to_binary_array(bounds * _POSTING_DTYPE.itemsize, values).cast(pa.binary())


class _IndexBlock:
    """The posting lists that one query batch needs from one block. Term ids are row indices."""

    def __init__(self, rows: pa.RecordBatch, saturation: int, length_percent: int):
        bounds, docs = get_binary_buffers(rows["docs"])
        self._bounds = bounds // _POSTING_DTYPE.itemsize
        self._docs = docs.view(_POSTING_DTYPE)
        tfs = get_binary_buffers(rows["tfs"])[1].view(_POSTING_DTYPE).astype(np.int64)
        self.doc_ids = rows["doc_ids"].flatten()
        self.everywhere = int(np.argmax(rows["doc_ids"].value_lengths()))
        doc_lengths = tfs[
            self._bounds[self.everywhere] : self._bounds[self.everywhere + 1]
        ]
        n_docs = rows["n_docs"][0].as_py()
        n_terms = rows["n_terms"][0].as_py()
        relative_lengths = length_percent * doc_lengths * n_docs // n_terms
        length_norms = saturation * (100 - length_percent + relative_lengths)
        term_ids = np.repeat(np.arange(len(rows)), np.diff(self._bounds))
        self._keys = term_ids << 32 | self._docs
        self._gains = 10**9 * tfs // (1000 * tfs + length_norms[self._docs])
        self._gains *= rows["weight"].to_numpy()[term_ids]
        self.best_gains = np.maximum.reduceat(self._gains, self._bounds[:-1])

    def bitmap(self, term: int) -> np.ndarray:
        """Return a bitmap of the documents that contain ``term``, packed into 64-bit words."""
        bits = np.zeros(-(-len(self.doc_ids) // 64) * 64, bool)
        bits[self._docs[self._bounds[term] : self._bounds[term + 1]]] = True
        return np.packbits(bits, bitorder="little").view(np.uint64)

    def scores(
        self, terms: np.ndarray, query_tfs: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Compute the exact scores of ``docs`` for the given query terms."""
        scores = np.zeros(len(docs), np.int64)
        step = _LOOKUP_BATCH_SIZE // len(docs) + 1
        for start in range(0, len(terms), step):
            keys = terms[start : start + step, None] << 32 | docs
            indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            scores += query_tfs[start : start + step] @ (
                self._gains[indices] * (self._keys[indices] == keys)
            )
        return scores


class TermMaskGroups:
    """Documents grouped by the query terms they contain, in descending order of score ``bounds``.

    ``all_docs`` and the term ``bitmaps`` have one bit per document, and ``gains`` holds each term's
    maximum score contribution. Each term splits every group in two. A group is a sparse bitmap that
    stores only non-zero words, and is pruned as soon as its upper bound falls below ``min_score``.
    """

    def __init__(
        self,
        all_docs: np.ndarray,
        bitmaps: Iterator[np.ndarray],
        gains: np.ndarray,
        min_score: int,
    ):
        words = all_docs
        word_indices = np.arange(len(all_docs))
        group_ids = np.zeros(len(words), np.int64)
        upper_bounds = np.full(len(words), gains.sum())
        for bitmap, gain in zip(bitmaps, gains.tolist()):
            matched = words & bitmap[word_indices]
            unmatched = words & ~bitmap[word_indices]
            matched_idx = np.flatnonzero(matched)
            unmatched_idx = np.flatnonzero(
                (unmatched != 0) & (upper_bounds - gain >= min_score)
            )
            words = np.concatenate([matched[matched_idx], unmatched[unmatched_idx]])
            word_indices = np.concatenate(
                [word_indices[matched_idx], word_indices[unmatched_idx]]
            )
            upper_bounds = np.concatenate(
                [upper_bounds[matched_idx], upper_bounds[unmatched_idx] - gain]
            )
            # A group's words stay contiguous, so the index of its first word can serve as its id.
            split_ids = np.concatenate(
                [group_ids[matched_idx], group_ids[unmatched_idx] + len(group_ids)]
            )
            group_ids = np.searchsorted(split_ids, split_ids)
            if not len(words):
                break
        order = np.argsort(-upper_bounds, kind="stable")
        self._words = words[order]
        self._places = word_indices[order]
        self._cuts = find_run_bounds(group_ids[order])
        self.bounds = upper_bounds[order][self._cuts[:-1]]

    def documents(self, start: int, stop: int) -> np.ndarray:
        """Return the document indices in groups ``start`` (inclusive) to ``stop`` (exclusive)."""
        word_range = slice(self._cuts[start], self._cuts[stop])
        bits = np.flatnonzero(
            np.unpackbits(self._words[word_range].view(np.uint8), bitorder="little")
        )
        return self._places[word_range][bits >> 6] * 64 + (bits & 63)


def _find_block_top_k(
    block: _IndexBlock,
    get_bitmap: Callable,
    terms: np.ndarray,
    query_tfs: np.ndarray,
    top_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's documents that qualify for a query's running top k, with their scores.

    ``top_scores`` is sorted ascending, starts as all ones and is updated in place. A group whose
    upper bound equals the lowest top score is still scored, because it can win a tie.
    """
    gains = query_tfs * block.best_gains[terms]
    order = np.argsort(-gains)[: np.count_nonzero(gains)]
    terms, query_tfs = terms[order], query_tfs[order]
    groups = TermMaskGroups(
        get_bitmap(block.everywhere),
        map(get_bitmap, terms.tolist()),
        gains[order],
        top_scores[0],
    )
    docs = scores = np.zeros(0, np.int64)
    start = 0
    while start < (
        n_candidate_groups := np.count_nonzero(groups.bounds >= top_scores[0])
    ):
        stop = min(2 * start + len(top_scores), n_candidate_groups)
        new_docs = groups.documents(start, stop)
        new_scores = block.scores(terms, query_tfs, new_docs)
        top_scores[:] = np.sort(np.append(top_scores, new_scores))[-len(top_scores) :]
        docs = np.append(docs, new_docs)
        scores = np.append(scores, new_scores)
        start = stop
    top_indices = np.lexsort([docs, -scores])[
        : min(len(top_scores), np.count_nonzero(scores >= top_scores[0]))
    ]
    return docs[top_indices], scores[top_indices]


def _search_block(
    block: _IndexBlock, rows: pa.RecordBatch, k: int, top_scores_by_query: dict
) -> pa.RecordBatch:
    get_bitmap = lru_cache(_BITMAP_CACHE_SIZE)(block.bitmap)
    queries = flat(rows["queries"])
    query_tfs = flat(rows["repeats"])
    terms = pc.list_parent_indices(rows["queries"]).to_numpy()
    order, results = np.argsort(queries), []
    for start, stop in pairwise(find_run_bounds(queries[order])):
        indices = order[start:stop]
        query = queries[order[start]]
        top_scores = top_scores_by_query.setdefault(query, np.ones(k, np.int64))
        docs, scores = _find_block_top_k(
            block, get_bitmap, terms[indices], query_tfs[indices], top_scores
        )
        results.append((np.full(len(docs), query), docs, scores))
    query, docs, scores = map(np.concatenate, zip(*results))
    return pa.record_batch(
        {"query": query, "doc_id": block.doc_ids.take(docs), "score": scores}
    )


def _rank_blocks(
    k: int, saturation: int, length_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each block in a partition, carrying each query's top scores over to the next block."""
    current_batch_id, top_scores_by_query = None, {}
    for rows, bounds in rebatch_by_group(batches, "batch", "block"):
        for start, stop in pairwise(bounds):
            block_rows = rows.slice(start, stop - start)
            if (batch_id := block_rows["batch"][0].as_py()) != current_batch_id:
                current_batch_id = batch_id
                top_scores_by_query = {}
            yield _search_block(
                _IndexBlock(block_rows, saturation, length_percent),
                block_rows,
                k,
                top_scores_by_query,
            )
