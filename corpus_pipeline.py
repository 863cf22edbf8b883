"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last return the columns of
``documents``. Every stage processes texts of any length without truncation, accepts extra columns
with any name, and returns an empty DataFrame for empty input.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from safralake.llm.decontamination import drop_contaminated
from safralake.llm.minhash import drop_near_duplicates
from safralake.llm.packing import pack_documents
from safralake.llm.quality_classifier import drop_low_quality
from safralake.llm.queries import read_corpus_table, fit_quality_model
from safralake.llm.substring_dedup import drop_duplicate_substrings
from safralake.storage import make_unique_path, set_local_checkpoint_dir

set_local_checkpoint_dir(f"{tempfile.gettempdir()}/safralake-scratch")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    The filter depends only on the text, so duplicate rows are kept or dropped together and a null
    ID does not cause a row to be dropped.
    """
    return drop_low_quality(docs, fit_quality_model(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID.

    Null IDs sort last, and duplicate rows are reduced to one. Null and empty texts never match
    another document, so they are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a lower ID.

    Documents that lose all their words are dropped. Null and empty texts and rows with a null ID
    are unchanged. Rows with the same ID are not deduplicated against each other. ``n_chars`` is
    recomputed.
    """
    deduped_df = drop_duplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the text overlaps benchmark passages.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its ID.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a sequence.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null ID are
    packed like any other row.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = make_unique_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
