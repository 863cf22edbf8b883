"""A Merkle manifest of a dataset with per-document inclusion proofs, using only the DataFrame API.

A document's leaf is the SHA-256 of its fields. Within each source, leaves are sorted by ``doc_id``,
and each run of ``arity`` nodes (the last may be shorter) is hashed into a parent until one node
remains: the source's subroot. The subroots, sorted by source with nulls first, are combined into
the root in the same way. Digests are hashed as lowercase hex strings.

Each tree is partitioned into aligned blocks, and a block stores each of its levels as one string of
concatenated digests. A parent is then the hash of a fixed-width substring, and a node's siblings
are the substrings on either side of it. The block roots are the nodes of the next tier. Proofs are
propagated down per block, and are expanded to per-document proofs only after the last shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from safralake.llm.corpus import bind_once, checkpoint
from safralake.operators.joins import join_lookup
from safralake.operators.ordering import with_running_totals
from safralake.storage import resolve_output_dir

_DIGEST_LENGTH = 64
_BLOCK_KEYS = ["source", "block"]
_PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The leaf ``fields`` and ``arity`` of a tree. ``block_levels`` does not affect any digest."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    block_levels: int = 6

    @property
    def block_nodes(self) -> int:
        """The number of nodes on the lowest level of a full block."""
        return self.arity**self.block_levels

    def leaf(self) -> Column:
        """Return a row's digest, encoding each field as ``<bytes>:<value>``, or ``-`` if null."""
        values = [col(name).cast("string") for name in self.fields]
        encoded = [
            coalesce(concat(octet_length(v), lit(":"), v), lit("-")) for v in values
        ]
        return sha2(concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in ``folder`` by :func:`write_manifest`, with the tree config ``shape``."""

    spark: SparkSession
    folder: str
    shape: MerkleTreeConfig = MerkleTreeConfig()

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or ``None`` if it is empty."""
        return self._table("blocks").agg(F.min("root")).first()[0]

    def proofs(self) -> DataFrame:
        """Return the inclusion proof of each document.

        The result has ``doc_id``, ``source``, ``leaf``, ``proof``, ``subroot`` and ``root``. A
        proof lists the siblings ``before`` and ``after`` each node on the path from leaf to root.
        """
        return _attach_proofs(self._table("leaves"), self._table("blocks"), self.shape)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with a ``folded_root`` recomputed from each document in ``docs``.

        ``verified`` is true if it matches the stored root. A document missing from ``docs`` has a
        null ``folded_root`` and fails verification. Among rows with the same ``doc_id``, which may
        be null, an unchanged row is used if there is one, otherwise the row with the smallest leaf.
        """
        actual_leaves = checkpoint(
            docs.select("doc_id", self.shape.leaf().alias("leaf"))
        )
        distinct_leaves = actual_leaves.selectExpr(
            "leaf", "TRUE AS unchanged"
        ).distinct()
        min_leaf_by_id = actual_leaves.groupBy("doc_id").agg(
            F.min("leaf").alias("other")
        )
        leaves = join_lookup(self._table("leaves"), distinct_leaves, ["leaf"], "left")
        leaves = join_lookup(leaves, min_leaf_by_id, ["doc_id"], "left").selectExpr(
            "doc_id",
            "source",
            "leaf",
            "position",
            "if(unchanged, leaf, other) AS offered",
        )
        return (
            _attach_proofs(leaves, self._table("blocks"), self.shape)
            .withColumn(
                "folded_root", compute_root_from_proof(col("offered"), col("proof"))
            )
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("offered")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of the rows in ``docs`` that were added or changed."""
        actual_leaves = docs.select("doc_id", self.shape.leaf().alias("leaf"))
        return join_lookup(
            actual_leaves, self._table("leaves").select("leaf"), ["leaf"], "left_anti"
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, siblings: sha2(concat(siblings.before, node, siblings.after), 256),
    )


def write_manifest(
    docs: DataFrame,
    output: str | None = None,
    shape: MerkleTreeConfig = MerkleTreeConfig(),
) -> Manifest:
    """Write the manifest of ``docs`` to a new directory. Texts are read once and never shuffled.

    Every row is a leaf, so duplicate rows are kept. A null ``doc_id`` sorts first, ties are broken
    by leaf digest, and the null source gets its own tree. Null and empty fields hash differently,
    texts of any length are hashed in full, and columns not in ``shape.fields`` are ignored. An
    empty table produces a manifest with no rows and no root.
    """
    spark = docs.sparkSession
    output_dir = resolve_output_dir(spark, output, "manifest")
    digests = checkpoint(docs.select("doc_id", "source", shape.leaf().alias("leaf")))
    _with_positions(digests, ["source"], ["doc_id", "leaf"]).write.parquet(
        f"{output_dir}/leaves"
    )

    def finalize_root(root_node: DataFrame) -> DataFrame:
        return root_node.selectExpr(
            *_BLOCK_KEYS,
            f"CAST(array() AS {_PROOF_TYPE}) AS proof",
            "digest AS subroot",
            "digest AS root",
        )

    def combine_subroots(subroots: DataFrame) -> DataFrame:
        source_digests = subroots.selectExpr("source AS name", "digest", "'' AS source")
        nodes = checkpoint(_with_positions(source_digests, [], ["name"]))
        return _attach_proofs(
            nodes, _build_blocks_with_proofs(nodes, shape, finalize_root), shape
        ).selectExpr(
            "name AS source", "0L AS block", "proof", "digest AS subroot", "root"
        )

    leaves = spark.read.parquet(f"{output_dir}/leaves").withColumnRenamed(
        "leaf", "digest"
    )
    _build_blocks_with_proofs(leaves, shape, combine_subroots).write.parquet(
        f"{output_dir}/blocks"
    )
    return Manifest(spark, output_dir, shape)


def _with_positions(
    nodes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each node's 0-based ``position`` and its tree's ``size``; no task holds a whole tree."""
    with_counts = with_running_totals(
        nodes.withColumn("one", lit(1)), keys, order_by, ["one"]
    )
    return with_counts.selectExpr(
        *nodes.columns, "one_before AS position", "one_total AS size"
    )


def _build_blocks_with_proofs(
    nodes: DataFrame,
    shape: MerkleTreeConfig,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Hash ``nodes`` into blocks and add each block root's ``proof``, ``subroot`` and ``root``.

    Recurses until every tree has a single block root, then calls ``finalize`` for those columns.
    """
    blocks = checkpoint(_hash_blocks(nodes, shape))
    block_roots = blocks.selectExpr(
        *_BLOCK_KEYS,
        "block AS position",
        f"(size - 1) DIV {shape.block_nodes} + 1 AS size",
        "string(element_at(levels, -1)) AS digest",
    )
    if block_roots.agg(F.max("block")).first()[0]:
        block_proofs = _attach_proofs(
            block_roots, _build_blocks_with_proofs(block_roots, shape, finalize), shape
        )
    else:
        block_proofs = finalize(block_roots)
    block_proofs = block_proofs.select(*_BLOCK_KEYS, "proof", "subroot", "root")
    return join_lookup(blocks.drop("size"), block_proofs, _BLOCK_KEYS)


def _node_block_id(shape: MerkleTreeConfig) -> Column:
    return expr(f"position DIV {shape.block_nodes}").alias("block")


def _slice_digests(level: Column, start: Column, count: Column | int) -> Column:
    """Return consecutive digests of a level, which is stored as binary for O(1) offset access."""
    return substring(level, start * _DIGEST_LENGTH + 1, count * _DIGEST_LENGTH)


def _hash_blocks(nodes: DataFrame, shape: MerkleTreeConfig) -> DataFrame:
    """Compute the ``levels`` of each block, from its input nodes up to the block root."""
    arity = shape.arity

    def hash_level(level: Column) -> Column:
        last_index = (octet_length(level) / _DIGEST_LENGTH).cast("int") - 1
        run_starts = sequence(lit(0), last_index, lit(arity))
        hashes = transform(
            run_starts, lambda start: sha2(_slice_digests(level, start, arity), 256)
        )
        return array_join(hashes, "").cast("binary")

    def append_parent_level(levels: Column, _: Column) -> Column:
        return concat(levels, transform(F.slice(levels, -1, 1), hash_level))

    sorted_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    # A single trailing node is still hashed as long as its level has several nodes tree-wide.
    spans = lit([arity**level for level in range(shape.block_levels)])
    steps = F.filter(spans, lambda span: span < col("size"))
    return (
        nodes.groupBy("source", _node_block_id(shape), "size")
        .agg(
            array(array_join(sorted_digests, "")).cast("array<binary>").alias("levels")
        )
        .withColumn("levels", aggregate(steps, "levels", append_parent_level))
    )


def _attach_proofs(
    nodes: DataFrame, blocks: DataFrame, shape: MerkleTreeConfig
) -> DataFrame:
    """Replace each node's ``position`` and ``size`` with ``proof``, ``subroot`` and ``root``."""
    arity = shape.arity
    passthrough_cols = [
        name for name in nodes.columns if name not in ("position", "size")
    ]

    def get_level_siblings(level: Column, height: Column) -> Column:
        def get_siblings(member: Column) -> Column:
            index = (member.position % shape.block_nodes / F.pow(arity, height)).cast(
                "int"
            )
            before = _slice_digests(level, index - index % arity, index % arity).cast(
                "string"
            )
            after = _slice_digests(level, index + 1, arity - 1 - index % arity).cast(
                "string"
            )
            return struct(before.alias("before"), after.alias("after"))

        return transform("members", get_siblings)

    def transpose_to_members(siblings_by_level: Column) -> Column:
        def build_member_proof(member: Column, member_index: Column) -> Column:
            inner_proof = transform(
                siblings_by_level, lambda siblings: siblings[member_index]
            )
            return struct(member.alias("member"), inner_proof.alias("inner_proof"))

        return transform("members", build_member_proof)

    non_root_levels = F.slice("levels", 1, size("levels") - 1)
    members_by_block = (
        nodes.select(
            "source",
            _node_block_id(shape),
            struct(*passthrough_cols, "position").alias("member"),
        )
        .groupBy(*_BLOCK_KEYS)
        .agg(collect_list("member").alias("members"))
    )
    return (
        join_lookup(members_by_block, blocks, _BLOCK_KEYS)
        .select(
            "*",
            inline(
                bind_once(
                    transform(non_root_levels, get_level_siblings), transpose_to_members
                )
            ),
        )
        .select(
            *(col("member")[name].alias(name) for name in passthrough_cols),
            concat("inner_proof", "proof").alias("proof"),
            "subroot",
            "root",
        )
    )
