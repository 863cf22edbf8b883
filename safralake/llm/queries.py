"""Queries that run the corpus operators on the tables in a source directory with standard parameters.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as ``<name>.parquet``.
Results contain counts and digests instead of texts and IDs, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from safralake.llm.decontamination import find_contamination
from safralake.llm.lexical_search import search, write_search_index
from safralake.llm.line_crf import LineCrf
from safralake.llm.minhash import MinHash, find_near_duplicate_groups
from safralake.llm.packing import pack_documents
from safralake.llm.quality_classifier import (
    MIN_SCORE,
    score_documents,
    train_quality_model,
)
from safralake.llm.quality_rules import apply_quality_rules
from safralake.llm.substring_dedup import find_duplicate_substrings
from safralake.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    total_tokens,
)
from safralake.llm.token_store import read_token_store, write_token_store
from safralake.llm.warc import read_warc, write_warc
from safralake.storage import resolve_output_dir

# Matches ASCII whitespace other than a single space. Matches are rare, so replacing them is cheap.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def stored_token_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read them back, one row per document."""
    output_dir = resolve_output_dir(spark, output, "stored_token_ids")
    write_token_store(read_corpus_table(spark, source, "documents"), output_dir)
    return read_token_store(spark, output_dir, with_ids=False)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% word-bigram similarity threshold."""
    docs = read_corpus_table(spark, source, "documents")
    groups = find_near_duplicate_groups(docs, MinHash(shingle_words=2))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back and verify each record."""
    output_dir = resolve_output_dir(spark, output, "archived_pages")
    write_warc(read_corpus_table(spark, source, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each chunk."""
    return pack_documents(read_corpus_table(spark, source, "documents")).drop("ids")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    return apply_quality_rules(read_corpus_table(spark, source, "documents")).drop(
        "text_hash"
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_budgets(spark: SparkSession, source: str, limit: int = 512) -> DataFrame:
    """Return each document's token count, whether it exceeds ``limit``, and how many characters fit."""
    return prefix_token_counts(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
        longest_prefix_within(limit).alias("chars_within_limit"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of document IDs held out from training to evaluate accuracy."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(spark: SparkSession, docs: DataFrame, source: str) -> LineCrf:
    """Train the quality model on ``docs`` using the source's labels, excluding the holdout set."""
    return train_quality_model(
        docs, read_corpus_table(spark, source, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the quality model and return each document's score and predicted label."""
    docs = read_corpus_table(spark, source, "documents")
    return score_documents(docs, fit_quality_model(spark, docs, source)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate substrings and return each document's removed word count and remaining text digest."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return find_duplicate_substrings(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_neighbours(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Index all documents and return the top 10 matches for each benchmark item."""
    index = write_search_index(read_corpus_table(spark, source, "documents"), output)
    return search(index, read_corpus_table(spark, source, "benchmark"))
