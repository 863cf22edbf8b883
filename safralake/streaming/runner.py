"""Helpers for running streaming queries with a ``foreachBatch`` handler."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Process all available input and return, or keep running if ``trigger_interval`` is set.

    The interval is a duration such as "5 minutes". The checkpoint is stored in
    ``<output_dir>/_progress``. On restart Spark replays the unfinished micro-batch with the same
    batch ID, so the handler must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch that a handler reads several times, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def add_up_tallies(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Merge partial aggregates into one row per key."""
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    return rows.groupBy(*keys).agg(
        *sum_exprs, *(F.max(name).alias(name) for name in maxima)
    )
