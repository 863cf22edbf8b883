"""Build links that connect all similar members of each group, without enumerating all pairs.

Each group is partitioned into blocks of bounded weight. A task compares the members of one block
and emits one link per member. A few anchor members are replicated to every block of their group.
All members connected to the highest-degree anchor (the hub) are thereby connected across blocks, so
a large cluster of near-duplicates takes linear work. Only members not connected to the hub (strays)
are compared with other blocks, which ensures no link is missed. They are compared with every block
or, if the payloads represent sets, with the candidate blocks selected by ``overlap_filter``.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from safralake.llm.batches import (
    lengths_to_bounds,
    to_list_array,
    null_unless,
    rebatch_by_group,
)
from safralake.llm.corpus import checkpoint, map_batches
from safralake.llm.overlap_filter import find_candidate_blocks
from safralake.operators.graph import find_min_connected_nodes
from safralake.operators.joins import join_lookup

_NUM_ANCHORS = 16
# A block is replicated once per tile, so a candidate tile holds this many blocks' weight of probes.
_PROBE_BLOCKS_PER_TILE = 4
_CLUSTERED_SCHEMA = (
    "group long, block long, n_blocks long, node long, weight long, root long, is_stray boolean, "
    "payload binary"
)


class Similarity(Protocol):
    """A symmetric similarity predicate on payloads."""

    def decode(self, payloads: pa.Array) -> Sequence:
        """Decode the payloads into a sequence whose slices can be passed to :meth:`compare`."""

    def compare(self, left: Sequence, right: Sequence | None = None) -> np.ndarray:
        """Return the boolean similarity matrix of ``left`` with ``right`` (default: itself)."""


@runtime_checkable
class JaccardSimilarity(Similarity, Protocol):
    """A Jaccard similarity of at least ``min_percent`` between sets of sorted 64-bit tokens."""

    min_percent: int


def link_within_groups(
    members: DataFrame, payloads: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return links ``a``-``b`` with the same connected components as all similar in-group pairs.

    ``members`` has ``group``, ``node`` and ``weight``, and ``payloads`` has one binary ``payload``
    per ``node``. The weights in a block sum to about ``block_weight``. A group's strays are
    compared with all of its blocks, unless they exceed one block and ``similarity`` is a
    :class:`JaccardSimilarity`, in which case they are routed only to candidate blocks.
    """
    n_blocks = ceil(F.sum("weight") / block_weight)
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), n_blocks.alias("n_blocks")
    )
    is_anchor = pmod(xxhash64("node", "group"), "size") < _NUM_ANCHORS
    blocks = when(is_anchor, _block_range("n_blocks")).otherwise(
        array(_assign_block("n_blocks"))
    )
    clustered = checkpoint(
        join_lookup(members, group_sizes.filter("size > 1"), ["group"])
        .join(payloads, "node")
        .select("*", is_anchor.alias("is_anchor"), explode(blocks).alias("block"))
        .withColumn(
            "goes_on",
            (col("n_blocks") > 1) & (col("block") == _assign_block("n_blocks")),
        )
        .repartition("group", "block")
        .sortWithinPartitions("group", "block", desc("is_anchor"), "node")
        .transform(map_batches, partial(_cluster_blocks, similarity), _CLUSTERED_SCHEMA)
    )
    links = clustered.filter("node != root").selectExpr("root AS a", "node AS b")
    multi_block = clustered.filter("payload IS NOT NULL")
    stray_sizes = (
        multi_block.filter("is_stray")
        .groupBy("group")
        .agg(n_blocks.alias("n_stray_blocks"))
    )
    unresolved = join_lookup(multi_block, stray_sizes, ["group"])
    has_many_strays = col("n_stray_blocks") > 1
    if (
        isinstance(similarity, JaccardSimilarity)
        and not stray_sizes.filter(has_many_strays).isEmpty()
    ):
        candidate_tiles = _build_candidate_tiles(
            unresolved.filter(has_many_strays), similarity, block_weight
        )
        tiles = candidate_tiles.unionByName(
            _build_all_tiles(unresolved.filter(~has_many_strays))
        )
    else:
        tiles = _build_all_tiles(unresolved)
    return links.union(_link_strays(tiles, similarity))


def _block_range(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), n_blocks_col)


def _build_all_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of a stray block (``row``) and a group block (``column``)."""

    def make_tile(stray_block: Column, block: Column, is_probe: bool) -> Column:
        return struct(
            stray_block.alias("row"), block.alias("column"), lit(is_probe).alias("asks")
        )

    probe_tiles = transform(
        _block_range("n_blocks"),
        lambda block: make_tile(_assign_block("n_stray_blocks"), block, True),
    )
    target_tiles = transform(
        _block_range("n_stray_blocks"), lambda row: make_tile(row, col("block"), False)
    )
    tiles = when(col("is_stray"), concat(probe_tiles, target_tiles)).otherwise(
        target_tiles
    )
    return members.select("group", "root", "payload", inline(tiles))


def _build_candidate_tiles(
    members: DataFrame, similarity: JaccardSimilarity, block_weight: int
) -> DataFrame:
    """For each block, build enough tiles to hold the strays that may have a match in it.

    Sets are reassigned to blocks by their minimum token, so that a set's matches span few blocks.
    """
    projected = members.select(
        "group", "node", "weight", "root", "n_blocks", "is_stray", "payload"
    )
    schema = f"{projected.schema.toDDL()}, tokens array<long>"
    token_sets = map_batches(projected, partial(_with_tokens, similarity), schema)
    token_sets = token_sets.withColumn("least", col("tokens")[0])
    n_parts = ceil(4 * F.sum("weight") / block_weight).alias("n_parts")
    token_sets = checkpoint(
        join_lookup(
            token_sets,
            token_sets.groupBy("group", "least").agg(n_parts),
            ["group", "least"],
        )
        .withColumn(
            "block", pmod(xxhash64("least", _assign_block("n_parts")), "n_blocks")
        )
        .withColumnRenamed("is_stray", "asks")
    )
    candidates = checkpoint(find_candidate_blocks(token_sets, similarity.min_percent))
    probes = candidates.join(token_sets.drop("block"), ["group", "node"])
    tile_counts = probes.groupBy("group", "block").agg(
        ceil(F.sum("weight") / (_PROBE_BLOCKS_PER_TILE * block_weight)).alias("n_rows")
    )

    def assign_tiles(df: DataFrame, row: Column, is_probe: bool) -> DataFrame:
        tile_cols = (
            row.alias("row"),
            col("block").alias("column"),
            lit(is_probe).alias("asks"),
        )
        return join_lookup(df, tile_counts, ["group", "block"]).select(
            "group", "root", "payload", *tile_cols
        )

    probe_row = pmod(xxhash64("node", "block"), "n_rows")
    return assign_tiles(probes, probe_row, True).union(
        assign_tiles(token_sets, explode(_block_range("n_rows")), False)
    )


def _with_tokens(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        token_sets = similarity.decode(batch["payload"])
        tokens = to_list_array(
            lengths_to_bounds(list(map(len, token_sets))),
            np.concatenate(token_sets).view(np.int64),
        )
        yield batch.append_column("tokens", tokens)


def _link_strays(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    return (
        tiles.repartition("group", "row", "column")
        .sortWithinPartitions("group", "row", "column", desc("asks"))
        .transform(map_batches, partial(_link_tiles, similarity), "a long, b long")
    )


def _get_bool_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each member of a block, the lowest index in its connected component."""
    min_neighbour = adjacency.argmax(axis=1)
    if not min_neighbour.any():
        return min_neighbour
    star_edges = np.column_stack([min_neighbour, np.arange(len(min_neighbour))])
    cross_edges = np.argwhere(adjacency & (min_neighbour[:, None] < min_neighbour))
    return find_min_connected_nodes(
        len(min_neighbour), np.concatenate([star_edges, cross_edges])
    )


def _cluster_blocks(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, "group", "block"):
        decoded = similarity.decode(batch["payload"])
        is_anchor = _get_bool_column(batch, "is_anchor")
        is_multi_block = batch["n_blocks"].to_numpy() > 1
        root_indices = np.empty(len(batch), np.int64)
        is_stray = is_multi_block.copy()
        for start, stop in pairwise(bounds):
            adjacency = similarity.compare(decoded[start:stop])
            np.fill_diagonal(adjacency, True)
            root_indices[start:stop] = start + _find_component_roots(adjacency)
            if is_multi_block[start] and (n_anchors := is_anchor[start:stop].sum()):
                # Count only edges between anchors, so that every block selects the same hub.
                hub = start + adjacency[:n_anchors, :n_anchors].sum(axis=1).argmax()
                is_stray[start:stop] = root_indices[start:stop] != root_indices[hub]
        yield (
            batch.select(["group", "block", "n_blocks", "node", "weight"])
            .append_column("root", batch["node"].take(root_indices))
            .append_column("is_stray", pa.array(is_stray))
            .append_column(
                "payload",
                null_unless(_get_bool_column(batch, "goes_on"), batch["payload"]),
            )
        )


def _link_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, "group", "row", "column"):
        decoded = similarity.decode(batch["payload"])
        is_probe = _get_bool_column(batch, "asks")
        roots, root_indices = np.unique(batch["root"].to_numpy(), return_inverse=True)
        components = np.arange(len(roots))
        for start, stop in pairwise(bounds):
            probe_stop = start + is_probe[start:stop].sum()
            matches = similarity.compare(
                decoded[start:probe_stop], decoded[probe_stop:stop]
            )
            edges = components[root_indices[np.argwhere(matches) + [start, probe_stop]]]
            components = find_min_connected_nodes(len(roots), edges)[components]
        is_merged = components != np.arange(len(roots))
        yield pa.record_batch(
            {"a": roots[components[is_merged]], "b": roots[is_merged]}
        )
