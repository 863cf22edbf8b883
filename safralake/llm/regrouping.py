"""Group large numbers of small records by shuffling them as arrays instead of individual rows.

Packing into arrays only helps when a batch has many records per destination. With many groups,
records are therefore shuffled to coarse group ranges first and then repartitioned. Each range is
salted across as many parts as it has groups, so every intermediate part is about one group in size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from safralake.llm.batches import (
    iter_group_chunks,
    flat,
    to_list_array,
    find_run_bounds,
)
from safralake.llm.corpus import map_batches

# Equal-length numeric columns, keyed by column name.
Records = dict[str, np.ndarray]
RecordEmitter = Callable[[Iterator[pa.RecordBatch]], Iterable[Records]]

_MAX_FAN_OUT = 1024
_MAX_TASKS = 200_000


def take(records: Records, selection: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: values[selection] for name, values in records.items()}


def concat_records(chunks: list[Records]) -> Records:
    """Concatenate chunks of records that have the same fields."""
    return {
        name: np.concatenate([records[name] for records in chunks])
        for name in chunks[0]
    }


def hash_to_group(hashes: np.ndarray, n_groups: int) -> np.ndarray:
    """Map each 64-bit hash to a group using its upper 32 bits."""
    return ((hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(n_groups)).astype(
        np.int32
    )


def regroup(
    df: DataFrame,
    emit: RecordEmitter,
    fields: dict[str, str],
    n_groups: int,
    combine: Callable[[Records], Records] = dict,
) -> DataFrame:
    """Shuffle the records that ``emit`` produces from ``df``; read them with :func:`iter_groups`.

    Records contain ``fields`` (a mapping of names to SQL types) and a ``group`` below ``n_groups``.
    Each task writes to at most 1,024 ranges, so more groups require an additional shuffle.
    ``combine`` runs between shuffles and can pre-aggregate the intermediate records.
    """
    n_levels = 1
    while _MAX_FAN_OUT**n_levels < n_groups:
        n_levels += 1
    fan_out = math.ceil(n_groups ** (1 / n_levels))
    for level in reversed(range(n_levels)):
        span, shuffle_fields = fan_out**level, fields | (
            {"group": "int"} if level else {}
        )
        columns_ddl = ", ".join(
            f"{name} array<{sql_type}>" for name, sql_type in shuffle_fields.items()
        )
        n_tasks = min(math.ceil(n_groups / span) * span, _MAX_TASKS)
        df = (
            map_batches(
                df,
                partial(_pack_group_ranges, emit, list(shuffle_fields), span),
                f"part int, {columns_ddl}",
            )
            .repartitionById(n_tasks, col("part") % n_tasks)
            .sortWithinPartitions("part")
        )
        emit = partial(_combine_groups, combine)
    return df


def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    """Yield the records of each complete group in one partition of the :func:`regroup` output."""
    for _, slices in groupby(_iter_part_slices(batches), itemgetter(0)):
        yield concat_records([records for _, records in slices])


def _iter_part_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Records]]:
    for batch in batches:
        parts, names = batch["part"].to_numpy(), batch.column_names[1:]
        for start, stop in pairwise(find_run_bounds(parts)):
            yield parts[start], {name: flat(batch[name][start:stop]) for name in names}


def _combine_groups(
    combine: Callable[[Records], Records], batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    return map(combine, iter_groups(batches))


def _pack_group_ranges(
    emit: RecordEmitter, names: list[str], span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack records into one row per range of ``span`` groups. Salting is deterministic across retries."""
    salt = TaskContext.get().partitionId() % span
    for records in emit(batches):
        for range_ids, bounds, indices in iter_group_chunks(records["group"] // span):
            arrays = {
                name: to_list_array(bounds, records[name][indices]) for name in names
            }
            yield pa.record_batch(
                {"part": (range_ids * span + salt).astype(np.int32)} | arrays
            )
