"""Joins and set comparisons on keys and names.

Only the fixed-size Bloom filter has a broadcast hint. For other joins, Spark chooses between a
broadcast and a shuffle from runtime statistics, splitting skewed keys across tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    struct,
    when,
)

from safralake.functions.columns import all_of
from safralake.functions.text import slug
from safralake.operators.reshape import evaluate_once, union_tagged

# With four million keys, a filter of this size still drops nine in ten non-matching rows.
_BLOOM_FILTER_WORDS = 1 << 19


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table on null-safe keys, as an inner, left or anti join.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, which a
    lookup just grouped by the same keys does not. The null-safe join keys are different expressions
    from the grouping keys, so the lookup is reshuffled and the optimization applies.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return df.join(lookup.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling them.

    Use it before a selective join on a large, wide table. Each key in ``keys_df`` sets three bits
    in a blocked Bloom filter (Putze, Sanders and Singler, 2007), which has at most 2**19 rows
    of two numbers, regardless of the number of keys.
    """
    return split_by_bloom_filter(df, keys_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see :func:`bloom_prefilter`) and definite non-matches."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"int(shiftright({key_hash}, 18) & {_BLOOM_FILTER_WORDS - 1})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    by_word = keys_df.groupBy(expr(f"{word_index} AS _word"))
    bloom_filter = broadcast(by_word.agg(expr(f"bit_or({bit_mask}) AS _bits")))
    might_contain = expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0")
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def align_series(frames: Sequence[DataFrame], time_col: str) -> DataFrame:
    """Inner-join time series on ``time_col``, keeping only the rows where all have a value."""
    return reduce(lambda left, right: left.join(right, time_col), frames).dropna()


def find_orphan_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys missing from the dimension, with their ``row_count``. Ignores null keys."""
    key_counts = (
        facts.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(dimension, list(keys), "left_anti")


def compare_domains(observed: DataFrame, expected: DataFrame) -> DataFrame:
    """Return distinct rows found on one side only; ``finding`` is ``missing`` or ``unexpected``."""
    tagged = union_tagged({False: observed, True: expected}, "_expected")
    presence = tagged.groupBy(*observed.columns).agg(
        bool_and("_expected").alias("_only_expected"),
        bool_or("_expected").alias("_expected"),
    )
    finding = when(col("_expected"), "missing").otherwise("unexpected").alias("finding")
    return presence.filter("_only_expected = _expected").select(
        *observed.columns, finding
    )


def merge_by_priority(
    sources: Sequence[DataFrame],
    key: str,
    attributes: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Merge the sources into one row per key, taking attributes from the first source that has it.

    The attributes always come from a single row, the one that sorts first within that source.
    ``aggregates`` are computed over the key's rows from all sources.
    """
    return (
        union_tagged(dict(enumerate(sources)), "_priority")
        .groupBy(key)
        .agg(F.min(struct("_priority", *attributes)).alias("_first"), *aggregates)
        .select("*", "_first.*")
        .drop("_first", "_priority")
    )


def resolve_codes(
    df: DataFrame, name_col: str, state_col: str, municipalities: DataFrame
) -> DataFrame:
    """Add ``status`` and ``codigo_ibge`` by matching a name's slug within its state.

    ``municipalities`` has one row of ``codigo_ibge``, ``municipio`` and ``uf`` per municipality.
    Only a name with exactly one candidate is ``matched``; ``ambiguous`` and ``unmatched`` ones get
    a null code, since a wrong municipality is worse than none. The row count is preserved. Slugs
    are expensive to compute, so deduplicate the names in ``df`` first.
    """
    candidates = (
        evaluate_once(municipalities, "_slug", slug("municipio"))
        .filter(col("_slug") != "")
        .groupBy("_slug", col("uf").alias(state_col))
        .agg(count("*").alias("_candidates"), F.min("codigo_ibge").alias("_code"))
    )
    is_unique = col("_candidates") == 1
    status = (
        when(is_unique, "matched").when(~is_unique, "ambiguous").otherwise("unmatched")
    )
    return (
        evaluate_once(df, "_slug", slug(name_col))
        .join(candidates, ["_slug", state_col], "left")
        .select(
            *df.columns,
            status.alias("status"),
            when(is_unique, col("_code")).alias("codigo_ibge"),
        )
    )
