"""Candidate block pruning for set similarity joins, using size, prefix and positional filters.

With each set's tokens sorted by ascending frequency, the overlap of two sets is at most the number
of tokens either has left from their first common token onward (Xiao, Wang, Lin and Yu, 2008). Each
token of a set therefore has a ``reach``: the size of the largest set that could meet the similarity
threshold if that token were their first common one. Pages built from the same template are pruned
because their first common token has too small a ``reach``, and revisions of a text match only
nearby revisions. The filter is exact: it produces no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
)

from safralake.llm.corpus import checkpoint
from safralake.operators.joins import join_lookup

_TOKEN_KEYS = ["group", "token"]


def find_candidate_blocks(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``group``, ``node`` and each ``block`` that may contain a set similar to the node's.

    ``sets`` is a materialized DataFrame of ``group``, ``node``, ``block``, distinct ``tokens`` and
    ``asks``. Only probe nodes (where ``asks`` is true) appear in the output. Sets are compared
    within a group, against a Jaccard similarity threshold of ``min_percent`` percent.
    """
    prefixes = checkpoint(_select_prefix_tokens(sets, min_percent))
    bound_aggs = F.min("size").alias("least_size"), F.max("reach").alias(
        "longest_reach"
    )
    block_bounds = prefixes.groupBy(*_TOKEN_KEYS, "block").agg(*bound_aggs)
    group_bounds = prefixes.groupBy(*_TOKEN_KEYS).agg(*bound_aggs)
    size_filter = "least_size <= reach AND size <= longest_reach"
    # Filter on group-level bounds first so tokens that cannot match don't fan out across blocks.
    probes = join_lookup(prefixes.filter("asks"), group_bounds, _TOKEN_KEYS).filter(
        size_filter
    )
    candidates = join_lookup(
        probes.select(*_TOKEN_KEYS, "node", "size", "reach"), block_bounds, _TOKEN_KEYS
    )
    return candidates.filter(size_filter).select("group", "node", "block").distinct()


def _select_prefix_tokens(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's shared tokens that could be its first common token with a similar set."""
    set_cols = ["group", "node", "block", "asks"]
    set_tokens = sets.select(
        *set_cols, size("tokens").alias("size"), explode("tokens").alias("token")
    )
    shared_tokens = set_tokens.groupBy(*_TOKEN_KEYS).count().filter("count > 1")
    by_frequency_desc = sort_array(collect_list(struct("count", "token")), asc=False)
    return (
        join_lookup(set_tokens, shared_tokens, _TOKEN_KEYS)
        .groupBy(*set_cols, "size")
        .agg(by_frequency_desc["token"].alias("tokens"))
        .select(*set_cols, "size", posexplode("tokens").alias("n_commoner", "token"))
        .filter(f"100L * (n_commoner + 1) >= {min_percent}L * size")
        .withColumn(
            "reach",
            expr(f"{100 + min_percent}L * (n_commoner + 1) DIV {min_percent} - size"),
        )
        .drop("n_commoner")
    )
