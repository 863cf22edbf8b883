"""Detect benchmark passages in training documents by winnowing, using only DataFrame functions.

Winnowing hashes every ``k``-gram of words and keeps the minimum of each ``w`` consecutive hashes
(Schleimer, Wilkerson and Aiken, 2003). Two texts that share a span of ``k + w - 1`` words select
the same fingerprint within it, so joining on fingerprints finds every such span. Each candidate is
then extended word by word in both directions to verify the match and find its boundaries. The
result is exact.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from safralake.llm.corpus import (
    bind_once,
    checkpoint,
    filter_by_keys,
    row_key,
    sliding_reduce,
    sanitize_text,
)
from safralake.operators.joins import join_lookup

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATOR_CHARS = "".join(char for char in map(chr, range(0x80)) if not char.isalnum())
_CONTEXT_COLUMNS = ["fingerprint", "before", "after"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores ASCII case and punctuation.
    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. The
    result has ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings), ``hit_words``
    (zero-based positions), ``text_hash`` and ``contaminated``, which is true if at least one word
    and at least ``min_percent`` percent of the words match.

    Null or empty texts have no words and never match. Items with the same ID count as one, and a
    null ``item_id`` becomes the empty string. Documents with null or duplicate IDs are evaluated
    independently. The benchmark index is broadcast only if its estimated size is within
    ``broadcast_bytes``. Very long texts are not split, and a repeated passage is extended only once.
    """
    screened_df, hits_df = _find_benchmark_matches(
        docs, benchmark, window, broadcast_bytes
    )
    return (
        screened_df.selectExpr(
            "explode(array_repeat(key, int(copies))) AS key", "n_words"
        )
        .join(hits_df.drop("n_words"), "key", "left")
        .fillna({"n_hit": 0})
        .select(
            "key.doc_id",
            "n_words",
            "n_hit",
            *(
                coalesce(name, array()).alias(name)
                for name in ("item_ids", "hit_words")
            ),
            "key.text_hash",
            _is_contaminated(min_percent).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    _, hits_df = _find_benchmark_matches(docs, benchmark, window, broadcast_bytes)
    contaminated_df = hits_df.filter(_is_contaminated(min_percent))
    return filter_by_keys(docs, contaminated_df.select("key.*"), "left_anti")


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def winnow_fingerprints(words: Column, *spans: int) -> Column:
    """Compute winnowing fingerprints for each match length in ``spans``.

    Two texts that share that many consecutive words are guaranteed to share a fingerprint. Each
    element is a struct of the ``fingerprint`` and the zero-based ``position`` of its first word.
    Words are hashed once, and the hashes for longer spans are built from those for shorter ones.
    """

    def select_window_minima(width: int, hashes: Column) -> Column:
        def unpack_fingerprint(packed_hash: Column) -> Column:
            position = packed_hash.bitwiseAND(0xFFFFFFFF).cast("int")
            return struct(
                hashes[position].alias("fingerprint"), position.alias("position")
            )

        # Pack the position into the low 32 bits so the minimum includes it; the leftmost wins ties.
        packed = transform(
            hashes, lambda hash_value, position: shiftleft(hash_value, 32) + position
        )
        return transform(
            array_distinct(sliding_reduce(packed, width, least)), unpack_fingerprint
        )

    def build_fingerprints(
        prev_hashes: Column, prev_ngram_size: int, span: int, *longer_spans: int
    ) -> Column:
        ngram_size = 1 << min(span, span // 2 + 2).bit_length() - 1

        def winnow_spans(hashes: Column) -> Column:
            minima = select_window_minima(span - ngram_size + 1, hashes)
            return (
                concat(minima, build_fingerprints(hashes, ngram_size, *longer_spans))
                if longer_spans
                else minima
            )

        return bind_once(
            sliding_reduce(prev_hashes, ngram_size, xxhash64, prev_ngram_size),
            winnow_spans,
        )

    return build_fingerprints(
        transform(words, lambda word: xxhash64(word)), 1, *sorted(spans)
    )


def _add_context_words(words: Column, fingerprints: Column, window: int) -> Column:
    """Add ``window`` context words ``before`` (nearest first) and ``after`` each fingerprint."""

    def add_context(entry: Column) -> Column:
        def get_words_at(offsets: range) -> Column:
            return array(
                *(get(words, entry["position"] + offset) for offset in offsets)
            )

        return struct(
            entry["fingerprint"].alias("fingerprint"),
            entry["position"].alias("position"),
            get_words_at(range(-1, -window - 1, -1)).alias("before"),
            get_words_at(range(window)).alias("after"),
            size(words).cast("long").alias("n_words"),
        )

    return transform(fingerprints, add_context)


def _words() -> Column:
    """Split ``text`` into lowercase words. Translate-then-split is much faster than a regex."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATOR_CHARS)
    normalized = translate(
        sanitize_text(), string.ascii_uppercase + _SEPARATOR_CHARS, replacements
    )
    return array_remove(split(normalized, " "), "")


def _guaranteed_span(n_words: Column, window: int) -> Column:
    """Return the match length that winnowing must detect for an item of ``n_words`` words.

    Short items need denser fingerprints. Rounding their length down to a power of two limits the
    number of distinct spans.
    """
    span = when(n_words >= window, window)
    for power in reversed(range((window - 1).bit_length())):
        span = span.when(n_words >= 1 << power, 1 << power)
    return span


def _build_benchmark_index(
    benchmark: DataFrame, spans: Sequence[int], window: int
) -> DataFrame:
    def fingerprint_item(words: Column) -> Column:
        item_span = _guaranteed_span(size(words), window)
        fingerprints = coalesce(
            *(
                when(item_span == span, winnow_fingerprints(words, span))
                for span in spans
            )
        )
        return _add_context_words(words, fingerprints, window)

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    # Deduplicate passages shared by several items so that a document matches each index row once.
    return checkpoint(
        benchmark.select(item_id, inline(bind_once(_words(), fingerprint_item)))
        .groupBy(
            "fingerprint",
            col("before").alias("item_before"),
            col("after").alias("item_after"),
            least("n_words", lit(window)).alias("needed"),
        )
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _estimate_index_bytes(index_df: DataFrame) -> int:
    strings = concat("item_before", "item_after", "item_ids")
    row_bytes = 128 + 16 * size(strings) + octet_length(concat_ws("", strings))
    return index_df.agg(F.sum(row_bytes)).first()[0] or 0


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = zip_with(left, right, lambda a, b: coalesce(a == b, lit(False)))
    return array_position(array_append(is_equal, False), False).cast("int") - 1


def _screen_documents(
    docs: DataFrame, fingerprints_df: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Compute ``copies``, ``n_words`` and ``matches`` per ``key`` in one pass over all words."""

    def summarize_words(words: Column) -> Column:
        n_words = size(words).cast("long").alias("n_words")
        return struct(n_words, winnow_fingerprints(words, *spans).alias("picks"))

    # A sentinel entry at position -1 keeps rows without matches and is used to count duplicates.
    sentinel = expr("array(struct(xxhash64(key) AS fingerprint, -1 AS position))")
    return checkpoint(
        docs.select(row_key().alias("key"), "text")
        .select("key", inline(transform(array(_words()), summarize_words)))
        .select("key", "n_words", inline(concat(sentinel, "picks")))
        .join(fingerprints_df, "fingerprint", "left")
        .filter("position < 0 OR is_known")
        .groupBy("key", "n_words")
        .agg(
            expr("count_if(position < 0) AS copies"),
            expr(
                "collect_set(if(position < 0, NULL, (fingerprint, position))) AS matches"
            ),
        )
    )


def _extract_match_contexts(
    docs: DataFrame, screened_df: DataFrame, window: int
) -> DataFrame:
    """Return each text's distinct match contexts and the ``positions`` where they occur."""
    candidates_df = screened_df.filter("size(matches) > 0").select("key", "matches")
    texts_df = filter_by_keys(
        docs.select("doc_id", "text"), candidates_df.select("key.*"), "left_semi"
    )
    match_contexts = bind_once(
        _words(), lambda words: _add_context_words(words, col("matches"), window)
    )
    return checkpoint(
        texts_df.select(row_key().alias("key"), "text")
        .join(candidates_df, "key")
        .select("key", inline(match_contexts))
        .groupBy("key", "n_words", *_CONTEXT_COLUMNS)
        .agg(collect_set("position").alias("positions"))
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return all screened documents, and the word positions and item IDs of verified matches."""
    item_span = bind_once(
        size(_words()), lambda n_words: _guaranteed_span(n_words, window)
    )
    spans = benchmark.agg(collect_set(item_span)).first()[0] or [window]
    index_df = _build_benchmark_index(benchmark, spans, window)
    join_hint = (
        "broadcast" if _estimate_index_bytes(index_df) <= broadcast_bytes else "merge"
    )
    fingerprints_df = checkpoint(
        index_df.selectExpr("fingerprint", "TRUE AS is_known").distinct()
    )
    screened_df = _screen_documents(docs, fingerprints_df.hint(join_hint), spans)
    contexts_df = _extract_match_contexts(docs, screened_df, window)

    def collect_union(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(column)))).alias(column)

    # A match's extent depends only on its context, so compute it once per distinct context.
    extents_df = (
        contexts_df.select(*_CONTEXT_COLUMNS)
        .distinct()
        .join(index_df.hint(join_hint), "fingerprint")
        .withColumn("back", _common_prefix_length("before", "item_before"))
        .withColumn("ahead", _common_prefix_length("after", "item_after"))
        .filter("back + ahead >= needed")
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(
            F.max("back").alias("back"),
            F.max("ahead").alias("ahead"),
            collect_union("item_ids"),
        )
    )
    hit_positions_expr = (
        "flatten(transform(positions, at -> sequence(at - back, at + ahead - 1)))"
    )
    hits_df = (
        join_lookup(contexts_df, extents_df, _CONTEXT_COLUMNS)
        .withColumn("hit_words", array_distinct(expr(hit_positions_expr)))
        .groupBy("key", "n_words")
        .agg(collect_union("item_ids"), collect_union("hit_words"))
        .withColumn("n_hit", size("hit_words").cast("long"))
    )
    return screened_df, hits_df
