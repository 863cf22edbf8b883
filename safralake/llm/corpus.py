"""DataFrame helpers that the corpus operators share."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from safralake.llm.batches import BATCH_BYTES, release_memory
from safralake.operators.joins import join_lookup
from safralake.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NUM_SALTS = 128
_BROADCAST_KEYS = 1_000_000
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """A text as the operators see it: empty for null, and U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def row_key() -> Column:
    """A join key that tells apart different texts with the same or a null ``doc_id``."""
    return struct("doc_id", xxhash64(coalesce("text", lit(""))).alias("text_hash"))


def salt(*columns: str | Column) -> Column:
    """A small number, fixed by ``columns``, that splits a hot key over many tasks."""
    return pmod(F.hash(*columns), lit(_NUM_SALTS))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row even if a lambda in it uses that."""
    return transform(array(value), lambda bound: body(bound))[0]


def sliding_reduce(
    values: Column,
    width: int,
    combine: Callable[[Column, Column], Column],
    covered: int = 1,
) -> Column:
    """One element for every ``width`` consecutive ``values``, combined from two shorter runs.

    The two overlap unless ``width`` is a power of two. This takes a few passes over the array,
    whereas ``slice`` inside a lambda copies the whole array for each element. If each value already
    stands for a run, ``covered`` is its length.
    """

    def double(step: int, runs: Column) -> Column:
        count = greatest(size(runs) - step, lit(0))
        left = F.slice(runs, 1, count)
        right = F.slice(runs, 1 + step, count)
        return zip_with(left, right, lambda a, b: combine(a, b))

    while step := min(covered, width - covered):
        values = bind_once(values, partial(double, step))
        covered = covered + step
    return values


def checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder, and let Spark release the shuffle files behind it."""
    settings = df.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP_CONF)
    settings.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Spark reads the setting when a frame is made, hence a new one.
        return materialize(df.select("*"))
    finally:
        settings.set(_SHUFFLE_CLEANUP_CONF, before)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 1 MB from now on, unless it has a limit of its own.

    Rows here are whole texts, so Spark's default of 64 MB is reached, and both the JVM and the
    Python worker hold a few such batches outside the heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(BATCH_BYTES))


def map_batches(
    df: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` with small batches both ways, by workers that hand back what they used."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in function(batches):
            n_rows = len(batch) * BATCH_BYTES // (batch.nbytes + 1) + 1
            yield from (
                batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)
            )
        release_memory()

    limit_batch_bytes(df.sparkSession)
    task.__name__ = getattr(function, "func", function).__name__
    return df.mapInArrow(task, schema)


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[str], Column],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``, the ``F.min`` or ``F.max`` of ``value`` in each group, for groups of any size.

    Groups are salted by ``value``, and only one row per salt meets the rest of its group.
    """
    salted = df.withColumn("_salt", salt(value))
    extremes = (
        salted.groupBy(*keys, "_salt")
        .agg(aggregate(value).alias(name))
        .withColumn(name, aggregate(name).over(Window.partitionBy(*keys)))
    )
    return join_lookup(salted, extremes, [*keys, "_salt"]).drop("_salt")


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """A ``left_semi`` or ``left_anti`` join to rows of ``doc_id`` and ``text_hash``.

    The keys are stored and counted. Up to a million are broadcast, sparing the texts a shuffle.
    """
    stored = checkpoint(keys.select(struct("doc_id", "text_hash").alias("key")))
    stored = (
        broadcast(stored) if stored.count() <= _BROADCAST_KEYS else stored.hint("merge")
    )
    rows = docs.select(struct("*").alias("row"), row_key().alias("key"))
    return rows.join(stored, "key", how).select("row.*")


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, drawn evenly by a hash of ``key``."""
    lot = pmod(xxhash64(key, lit("sample")), lit(1 << 52)) / (1 << 52)
    # Thinning first keeps each of very many tasks from sending its own best rows.
    return (
        df.filter(lot * df.count() < 2 * max_rows)
        .orderBy(lot, *df.columns)
        .limit(max_rows)
    )
