"""Connected components and shortest paths on an undirected graph with integer node ids.

Spark partitions the edges into evenly sized blocks. In each iteration a task solves its own block
with NumPy and Spark reconciles the nodes shared between blocks, so the iteration count depends on
the number of blocks on a path, not the number of edges. Each iteration is materialized before the
next one starts.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by, struct

from safralake.operators.ordering import assign_range_slices
from safralake.session import register_pickle_by_value
from safralake.storage import materialize

register_pickle_by_value(__name__)

# About two million edges at Spark's default batch size.
_BATCHES_PER_BLOCK = 200
_ROOT_MAPPING_SCHEMA = "member long, leader long, lot long"


def connected_components(
    nodes: DataFrame, links: DataFrame, block_links: int = 1_000_000
) -> DataFrame:
    """Add a ``component`` id to ``nodes``, given the edges ``a``-``b`` in ``links``.

    Each iteration contracts the nodes connected within a block and remaps the edges to their
    roots, until no edges remain (local contraction; Łącki, Mirrokni and Włodarczyk, 2018). The
    edges left after an iteration are coalesced into blocks of about ``block_links``.
    """
    links = materialize(links.select("a", "b"))
    root_mappings = []
    while n_links := links.count():
        blocks = links.repartitionByRange("a", "b")
        if root_mappings:
            # Only cross-block edges remain. Coalesce so that adjacent ones tend to share a block.
            blocks = blocks.coalesce(math.ceil(n_links / block_links))
        root_mapping = materialize(
            blocks.mapInPandas(
                partial(_find_roots_by_block, salt=len(root_mappings)),
                _ROOT_MAPPING_SCHEMA,
            )
            .groupBy("member")
            .agg(min_by("leader", "lot").alias("leader"))
        )
        root_mappings.append(root_mapping)
        links = materialize(
            _remap_to_roots(
                _remap_to_roots(links, "a", root_mapping), "b", root_mapping
            )
            .where("a != b")
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
    labelled = nodes.withColumn("component", col("node"))
    return (
        _remap_to_roots(
            labelled,
            "component",
            reduce(_compose_root_mappings, reversed(root_mappings)),
        )
        if root_mappings
        else labelled
    )


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two root mappings. Starting from the last (smallest) joins the nodes only once."""
    earlier_roots = earlier.selectExpr("member AS node", "leader AS component")
    return _remap_to_roots(earlier_roots, "component", later).toDF("member", "leader")


def _remap_to_roots(df: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    joined = df.join(root_mapping.withColumnRenamed("member", column), column, "left")
    return joined.withColumn(column, coalesce("leader", column)).select(*df.columns)


def _find_roots_by_block(
    batches: Iterator[pd.DataFrame], salt: int
) -> Iterator[pd.DataFrame]:
    for block in batched(batches, _BATCHES_PER_BLOCK):
        yield _find_block_roots(pd.concat(block).to_numpy(np.int64), salt)


def _find_block_roots(endpoints: np.ndarray, salt: int) -> pd.DataFrame:
    """Map each node to the root of its connected component within one block.

    Roots are chosen by salted hash: picking the smallest id would shorten a sorted chain by only
    one node per iteration.
    """
    nodes, links = np.unique(endpoints, return_inverse=True)
    hashes = pd.util.hash_array(nodes + salt).view(np.int64)
    hash_order = np.argsort(hashes)
    nodes = nodes[hash_order]
    hashes = hashes[hash_order]
    links = np.argsort(hash_order)[links.reshape(-1, 2)]
    roots = find_min_connected_nodes(len(nodes), links)
    return pd.DataFrame({"member": nodes, "leader": nodes[roots], "lot": hashes[roots]})


def find_min_connected_nodes(n_nodes: int, links: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable via ``links`` from each zero-indexed node of a block."""
    parent = np.arange(n_nodes)
    while len(links):
        np.minimum.at(parent, links.max(axis=1), links.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        links = parent[links]
        links = links[links[:, 0] != links[:, 1]]
    return parent


def find_nearest_sources(
    sources: DataFrame, links: DataFrame, locality: list[Column]
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties go to the smallest source. ``sources`` assigns each ``source`` to a ``node`` and ``layer``,
    and each layer is searched independently over the same edges. Edges are range-partitioned into
    blocks by ``locality``, which reduces iterations but never changes the result.
    """
    blocks = assign_range_slices(links, [*locality, "a", "b"], "block").select(
        "block", "a", "b"
    )
    block_nodes = blocks.selectExpr("block AS home", "explode(array(a, b)) AS node")
    block_nodes = materialize(block_nodes.distinct())
    boundary_nodes = block_nodes.groupBy("node").count().where("count > 1")
    initial_labels = sources.selectExpr(
        "int(layer)", "bigint(node)", "0 AS hops", "bigint(source)"
    )
    labels = materialize(_select_best_labels(initial_labels))
    seeds = labels.join(block_nodes, "node")
    while True:
        candidate_labels = (
            blocks.groupBy("block")
            .cogroup(seeds.groupBy("home"))
            .applyInPandas(
                _relax_block_distances, "layer int, node long, hops int, source long"
            )
        )
        # Each iteration materializes only the labels that it improved.
        improved = materialize(_select_best_labels(candidate_labels))
        labels = labels.union(improved)
        boundary_updates = improved.join(boundary_nodes, "node", "left_semi")
        if boundary_updates.isEmpty():
            return _select_best_labels(labels)
        active_blocks = (
            boundary_updates.join(block_nodes, "node")
            .select("layer", "home")
            .distinct()
        )
        seeds = _select_best_labels(
            labels.join(block_nodes, "node").join(
                active_blocks, ["layer", "home"], "semi"
            ),
            "home",
        )


def _select_best_labels(labels: DataFrame, *keys: str) -> DataFrame:
    keys = ("layer", "node", *keys)
    best = labels.groupBy(*keys).agg(F.min(struct("hops", "source")).alias("best"))
    return best.select(*keys, "best.*")


def _relax_block_distances(links: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Propagate the seed distances through one block and return the labels that improved."""
    improved = [seeds.loc[[], ["layer", "node", "hops", "source"]]]
    if seeds.empty:
        return improved[0]
    nodes, endpoints = np.unique(
        links[["a", "b"]].to_numpy(np.int64), return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    directed_edges = np.concatenate([endpoints, endpoints[:, ::-1]])
    src, dst = directed_edges[np.argsort(directed_edges[:, 0])].T
    edge_offsets = np.searchsorted(src, np.arange(len(nodes) + 1))
    for layer, layer_seeds in seeds.groupby("layer"):
        # Encode each label as one integer that sorts by hops, then by source.
        sources, source_rank = np.unique(layer_seeds["source"], return_inverse=True)
        frontier = np.searchsorted(nodes, layer_seeds["node"])
        labels = np.full(len(nodes), np.iinfo(np.int64).max)
        labels[frontier] = (
            layer_seeds["hops"].to_numpy(np.int64) * len(sources) + source_rank
        )
        initial_labels = labels.copy()
        while len(frontier):
            degree = edge_offsets[frontier + 1] - edge_offsets[frontier]
            base_offsets = np.repeat(
                edge_offsets[frontier + 1] - degree.cumsum(), degree
            )
            neighbours = dst[base_offsets + np.arange(len(base_offsets))]
            candidate_labels = np.repeat(labels[frontier] + len(sources), degree)
            is_better = candidate_labels < labels[neighbours]
            np.minimum.at(labels, neighbours[is_better], candidate_labels[is_better])
            frontier = np.unique(neighbours[is_better])
        changed = labels < initial_labels
        hops, rank = np.divmod(labels[changed], len(sources))
        updates = {
            "layer": layer,
            "node": nodes[changed],
            "hops": hops,
            "source": sources[rank],
        }
        improved.append(pd.DataFrame(updates))
    return pd.concat(improved)
